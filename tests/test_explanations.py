import random
import shutil
from collections import defaultdict
from statistics import fmean

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from modelmill.models import forest as forests
from modelmill.models.forest import NODE_TYPE, Forest
from modelmill.queries import common_sql, serving, training
from modelmill.sources.frames import literal_frame
from modelmill.sources.inputs import read_source
from tests import brute_force

FEATURES = ["a", "b", "c", "colour", "unused"]


def random_tree(rng, depth):
    """Generate an unbalanced tree that may split on the same feature several times along a path."""
    nodes = []

    def build_subtree(levels):
        node_index = len(nodes)
        node = dict.fromkeys(NODE_TYPE.names)
        nodes.append(node)
        if levels == 0 or (node_index and rng.random() < 0.3):
            node |= {"leaf_value": rng.uniform(-9, 9), "cover": rng.randint(1, 50)}
        else:
            name = rng.choice(FEATURES[:4])
            right = build_subtree(levels - 1)
            left = build_subtree(levels - 1)
            split_field, candidates = (
                ("category", "xyz") if name == "colour" else ("threshold", [1, 2, 3])
            )
            node[split_field] = rng.choice(candidates)
            node |= {
                "feature": name,
                "null_left": rng.random() < 0.5,
                "left_child": left,
                "right_child": right,
            }
            node["cover"] = nodes[left]["cover"] + nodes[right]["cover"]
        return node_index

    build_subtree(depth)
    return nodes


def build_forest(trees):
    indexes = pa.array(range(len(trees)), pa.int32())
    return Forest(
        pa.table({"tree_index": indexes, "nodes": pa.array(trees, pa.list_(NODE_TYPE))})
    )


def load_stored_trees(sql, version_sql):
    statement = f"select nodes from model_trees where version_name = ({version_sql}) order by tree_index"
    return sql(statement)["nodes"].to_pylist()


def group_by_customer(rows):
    shap_values = defaultdict(dict)
    for row in rows:
        shap_values[row.customer_id][row.feature] = row.shap_value
    return shap_values


@pytest.mark.parametrize(("count", "one_hot"), [(3, ()), (70, ()), (70, ("colour",))])
def test_predictions_and_shap_values_match_brute_force(spark, count, one_hot):
    rng = random.Random(9)
    trees = [random_tree(rng, depth) for depth in (0, 1, 3, 6, 10)]
    rows = [
        [*rng.choices([None, 0, 1, 2, 3], k=3), rng.choice([None, *"xyzX"]), 1]
        for _ in range(count)
    ]
    df = literal_frame(
        spark, rows, "a int, b double, c bigint, colour string, unused int"
    ).coalesce(1)
    forest = build_forest(trees)

    def get_feature_key(node):
        return node["feature"], node["category"] if node["feature"] in one_hot else None

    contributions = forest.contributions(
        {name: F.col(name) for name in FEATURES}, one_hot
    )
    for *inputs, prediction, actual in df.select(
        "*", forest.prediction(), contributions
    ).collect():
        row = dict(zip(FEATURES, inputs))
        expected = brute_force.shapley_values(trees, row, get_feature_key)
        assert prediction == pytest.approx(brute_force.predict(trees, row))
        assert actual == pytest.approx([expected[name] for name in FEATURES], abs=1e-11)
        assert forest.base_value + sum(actual) == pytest.approx(prediction)


def test_rejects_oversized_and_cyclic_trees(spark, small, monkeypatch):
    with pytest.raises(ValueError, match="leads back"):
        build_forest(
            [
                [
                    {
                        "feature": "a",
                        "threshold": 1,
                        "left_child": 0,
                        "right_child": 0,
                        "cover": 1,
                    }
                ]
            ]
        )
    monkeypatch.setattr(forests, "MAX_NODES", 10)
    with pytest.raises(ValueError, match="too many"):
        dict(forests.load_forests(read_source(spark, small, "model_trees")))


@pytest.fixture(scope="module")
def explained(spark, awkward):
    return serving.shap_explain(spark, awkward).collect()


def test_shap_explain_uses_best_version_for_every_customer(explained, sql):
    trees = load_stored_trees(sql, common_sql.BEST_VERSION)
    customers = sql(common_sql.DATASET).to_pylist()
    values = group_by_customer(explained)
    predictions = {
        row["customer_id"]: brute_force.predict(trees, row) for row in customers
    }
    assert len(explained) == 14 * len(customers)
    for row in explained:
        assert row.prediction == pytest.approx(predictions[row.customer_id])
        assert row.base_value + sum(values[row.customer_id].values()) == pytest.approx(
            row.prediction
        )
    for customer in sorted(customers, key=lambda row: -list(row.values()).count(None))[
        ::25
    ]:
        expected = brute_force.shapley_values(trees, customer)
        assert values[customer["customer_id"]] == pytest.approx(
            {name: expected[name] for name in common_sql.INPUTS}
        )


def test_feature_importance_is_mean_absolute_shap_over_training_rows(
    spark, awkward, explained, sql
):
    shap_values = group_by_customer(explained)
    keys = sql(common_sql.TRAIN)["customer_id"].to_pylist()
    scores = {
        name: fmean(abs(shap_values[key][name]) for key in keys)
        for name in common_sql.INPUTS
    }
    ranking = enumerate(sorted(scores, key=lambda name: (-scores[name], name)), 1)
    expected = [
        (name, len(keys), scores[name], scores[name] / sum(scores.values()), rank)
        for rank, name in ranking
    ]
    actual = serving.feature_importance(spark, awkward).orderBy("place").collect()
    assert [row[1:] for row in actual] == list(map(pytest.approx, expected))


def test_explain_training_head_uses_first_rows_in_hash_order(
    spark, awkward, explained, sql
):
    head_ids = sql(f"{common_sql.TRAIN} order by md5('42:' || customer_id) limit 100")[
        "customer_id"
    ].to_pylist()
    actual = serving.explain_training_head(spark, awkward).collect()
    shap_values = group_by_customer(explained)
    assert {(row.row_index, row.customer_id) for row in actual} == set(
        enumerate(head_ids, 1)
    )
    assert group_by_customer(actual) == {
        key: pytest.approx(shap_values[key]) for key in head_ids
    }


def test_top_reasons_are_three_largest_absolute_shap_values(spark, awkward, sql):
    trees = load_stored_trees(sql, common_sql.DEFAULT_VERSION)
    customers = sql(common_sql.DATASET).to_pylist()
    actual = group_by_customer(
        serving.top_prediction_reasons(spark, awkward).orderBy("place").collect()
    )
    assert len(actual) == len(customers) and {
        len(reasons) for reasons in actual.values()
    } == {3}
    customer = max(
        customers,
        key=lambda row: (row["age"] is not None, list(row.values()).count(None)),
    )
    shap_values = brute_force.shapley_values(trees, customer)
    expected = sorted(
        shap_values.items(), key=lambda item: (-round(abs(item[1]), 6), item[0])
    )[:3]
    assert list(actual[customer["customer_id"]].items()) == list(
        map(pytest.approx, expected)
    )


def test_trained_model_explanations_use_original_features(spark, awkward):
    rows = training.trained_model_explain(spark, awkward).collect()
    values = group_by_customer(rows)
    assert values and all(
        set(features) == set(common_sql.INPUTS) for features in values.values()
    )
    assert all(
        row.base_value + sum(values[row.customer_id].values())
        == pytest.approx(row.prediction)
        for row in rows
    )


@pytest.mark.parametrize(
    "query",
    [
        serving.shap_explain,
        serving.feature_importance,
        serving.explain_training_head,
        serving.top_prediction_reasons,
        serving.champion_challenger,
        serving.predicted_value_deciles,
        training.evaluate_stored_versions,
    ],
    ids=lambda query: query.__name__,
)
def test_report_without_stored_trees_is_empty_with_same_schema(
    spark, small, tmp_path, query
):
    for name in ("customers", "purchase_behavior", "model_runs", "model_promotions"):
        shutil.copyfile(f"{small}/{name}.parquet", tmp_path / f"{name}.parquet")
    empty_df = query(spark, str(tmp_path))
    assert (empty_df.dtypes, empty_df.count()) == (query(spark, small).dtypes, 0)
