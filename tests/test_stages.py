import json
from dataclasses import replace

import pytest

from modelmill.cli import main
from modelmill.functions.dates import timestamp_ntz_lit
from modelmill.models import forest
from modelmill.models.search import SearchSpace
from modelmill.plans.loading import TableDefinition, load_table
from modelmill.plans.project import Project
from modelmill.queries import common_sql, preparation_sql
from modelmill.queries.common import CUSTOMER_VALUE_CONFIG, VIEW
from modelmill.queries.features import feature_view_catalog
from modelmill.queries.subscribers import CHURN_CONFIG
from modelmill.queries.training import retrain_and_promote
from modelmill.sources.frames import SchemaError, literal_frame
from modelmill.sources.tables import Table
from tests.support import sort_rows, collect_sorted

SMALL_SEARCH_SPACE = SearchSpace(
    trials=3, choices={"max_depth": [1, 3], "eta": [0.1, 0.8], "n_estimators": [2, 4]}
)


@pytest.fixture
def project(awkward, store):
    return Project(
        replace(CUSTOMER_VALUE_CONFIG, search=SMALL_SEARCH_SPACE), awkward, store
    )


def test_catalog_lists_feature_view_columns_with_counts(spark, awkward, sql):
    view = sql(common_sql.VIEW)
    entries = feature_view_catalog(spark, awkward).orderBy("position").collect()
    non_null_counts = {name: len(view[name].drop_null()) for name in view.schema.names}
    expected = [
        (name, VIEW.descriptions.get(name), len(view), count)
        for name, count in non_null_counts.items()
    ]
    assert [
        (row.column_name, row.description, row.n_rows, row.n_filled) for row in entries
    ] == expected


def test_cli_runs_churn_project(awkward, store, capsys):
    main(
        [
            "--config",
            "subscriber_churn",
            "--sources",
            awkward,
            "--store",
            store.root.path,
        ]
    )
    assert [
        json.loads(line)["status"] for line in capsys.readouterr().out.splitlines()
    ] == ["done"] * 6
    registry = Project(CHURN_CONFIG, awkward, store).registry
    best_run = max(
        sorted(registry.runs().collect()), key=lambda run: run.metrics["roc_auc"]
    )
    assert registry.default_version(CHURN_CONFIG.model.name) == best_run.version_name
    drift_columns = {
        row.column_name
        for row in store.table(CHURN_CONFIG.monitor.drift_table).read().collect()
    }
    assert drift_columns == {
        *CHURN_CONFIG.monitor.drift_numeric,
        *CHURN_CONFIG.monitor.drift_categorical,
    }


def test_retraining_promotes_version_with_lower_mape_on_same_validation_set(
    spark, awkward, sql
):
    champion, challenger = sorted(retrain_and_promote(spark, awkward).collect())
    splits = sql(preparation_sql.MODEL_MATRIX)["split"].to_pylist()
    assert challenger.n_train == splits.count("train")
    assert (
        0
        < champion.n_validation
        == challenger.n_validation
        <= splits.count("validation")
    )
    assert (champion.is_default, challenger.is_default) == (
        champion.mape <= challenger.mape,
        challenger.mape < champion.mape,
    )


def test_load_table_inserts_by_position_and_records_rejection_reasons(spark, store):
    parents = TableDefinition(
        "parents", "id bigint, name string", text_limits={"name": 2}
    )
    children = TableDefinition("children", "id bigint", parents={"id": "parents"})
    rows = [("1", "\U0001f600\U0001f600"), ("1", None), ("2", "ab "), ("x", "ok")]
    for _ in range(2):
        load_table(store, parents, literal_frame(spark, rows, "name string, id string"))
    load_table(
        store, children, literal_frame(spark, zip([1, 1, 2, None]), "anything int")
    )
    assert collect_sorted(store.table("parents").read()) == sort_rows(
        [(1, rows[0][1]), (1, None)]
    )
    expected_rejects = [
        ("2", "ab ", "name is longer than 2"),
        ("x", "ok", "id has the wrong type"),
    ]
    assert collect_sorted(store.table(parents.rejects).read()) == expected_rejects
    assert collect_sorted(store.table("children").read()) == [(1,), (1,)]
    assert store.table(children.rejects).read().count() == 2
    with pytest.raises(SchemaError):
        load_table(store, parents, spark.range(1))
