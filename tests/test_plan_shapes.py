"""Check physical plans for regressions that only matter at scale and would otherwise go unnoticed."""

import re

import pytest

from modelmill.plans.loading import TableDefinition, load_table
from modelmill.queries import features, monitoring, preparation, registry, serving
from modelmill.sources.tables import Table
from tests.support import settings


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


def test_snapshot_limits_activity_before_shuffle_and_pushes_down_filters(
    scattered, small, plan_of
):
    df = preparation.train_val_split(scattered, small)
    plan = plan_of(df)
    assert plan.count("Exchange hashpartitioning") == 2 and re.search(
        r"WindowGroupLimit .* Partial", plan
    )
    formatted_plan = plan_of(df, "formatted")
    assert (
        "LessThanOrEqual(updated_at" in formatted_plan
        and "state:string" not in formatted_plan
    )


def test_point_in_time_join_uses_one_shuffle_and_no_join_operator(
    scattered, small, plan_of
):
    plan = plan_of(features.behavior_at_request(scattered, small))
    assert plan.count("Exchange") == 1 and "Join" not in plan


@pytest.fixture
def splits_skew(scattered, plan_of):
    """Return a function that runs a DataFrame with low skew thresholds and checks whether AQE split a skewed join."""

    def uses_skew_join(df):
        skew_conf = {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
        }
        with settings(scattered, skew_conf):
            df.collect()
            return "SortMergeJoin(skew=true)" in plan_of(df)

    return uses_skew_join


def make_skewed_df(spark):
    return spark.range(0, 9000, 1, 4).selectExpr(
        "if(id % 3 = 0, 0, id) as key", "xxhash64(id) as value"
    )


def test_aqe_splits_hot_customer_in_feature_view(spark, folder, small, splits_skew):
    for name in ("customers", "purchase_behavior"):
        spark.read.parquet(f"{small}/{name}.parquet").repartition(4).write.parquet(
            f"{folder.path}/{name}.parquet"
        )
    assert splits_skew(features.customer_features(spark, folder.path))


def test_aqe_splits_hot_foreign_key_in_table_load(
    spark, store, splits_skew, monkeypatch
):
    written_dfs = []
    store.table("parents").create(spark.range(100).toDF("key"))
    monkeypatch.setattr(Table, "replace", lambda _, df: written_dfs.append(df))
    child_definition = TableDefinition(
        "children", "key bigint, value bigint", parents={"key": "parents"}
    )
    load_table(store, child_definition, make_skewed_df(spark))
    assert list(map(splits_skew, written_dfs)) == [True, True]


def test_aqe_splits_hot_key_in_upserted_table(spark, store, splits_skew):
    table = store.table("rows")
    table.create(make_skewed_df(spark))
    table.upsert(make_skewed_df(spark).filter("key = 1"), ["key"])
    assert splits_skew(table.read())


@pytest.mark.parametrize(
    "query",
    [
        features.most_overdue_customers,
        registry.experiment_leaderboard,
        monitoring.monitor_worst_errors,
    ],
)
def test_top_n_queries_apply_partial_limit_before_every_shuffle(
    scattered, small, plan_of, query
):
    plan = plan_of(query(scattered, small))
    num_partial, num_final = (
        len(re.findall(f"WindowGroupLimit .* {mode}", plan))
        for mode in ("Partial", "Final")
    )
    assert num_partial == num_final > 0


@pytest.mark.parametrize(
    "query",
    [
        monitoring.monitor_segments,
        monitoring.monitor_drift_numeric,
        registry.best_version,
    ],
)
def test_aggregations_use_one_shuffle_and_no_python_udfs(
    scattered, small, plan_of, query
):
    plan = plan_of(query(scattered, small))
    assert (
        plan.count("Exchange hashpartitioning") == plan.count("FileScan") == 1
        and "Python" not in plan
    )


@pytest.mark.parametrize(
    "query",
    [serving.shap_explain, serving.top_prediction_reasons, serving.champion_challenger],
)
def test_trees_are_evaluated_once_on_arrow_batches(scattered, small, plan_of, query):
    plan = plan_of(query(scattered, small))
    assert plan.count("Python") == plan.count("ArrowEvalPython") == 1
