import math
import random
from collections import Counter, defaultdict
from dataclasses import replace
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from modelmill.models import binning, boosting, growth
from modelmill.models.binning import Resolution
from modelmill.models.boosting import Booster, BoostParams
from modelmill.models.exact_splits import ExactSplitter
from modelmill.models.model import Model, fit_model
from modelmill.models.preparation import ColumnRoles, ModelSpec, TrainingData
from modelmill.queries import common_sql, subscribers, training
from modelmill.queries.common import CUSTOMER_VALUE_CONFIG
from modelmill.sources.frames import SchemaError, literal_frame
from tests import brute_force
from tests.support import connect_duckdb, collect_sorted

SCHEMA = "id bigint, a double, b bigint, empty double, colour string, y double"
NUMERIC = ["a", "b", "empty"]


def generate_rows(count):
    """Generate rows whose label depends on ``a``, ``b``, ``colour`` and whether ``a`` is null."""
    rng, rows = random.Random(5), []
    for index in range(count):
        a = rng.choice([None, None, *range(-4, 5)])
        b = rng.choice([None, *range(6)])
        colour = rng.choice([None, "", "red", "Red"])
        y = (
            (20 if a is None else a * (b or 0))
            + 8 * (colour == "red")
            + rng.gauss(0, 1)
        )
        rows.append(
            {"id": index, "a": a, "b": b, "empty": None, "colour": colour, "y": y}
        )
    return rows


def frame(spark, rows):
    return literal_frame(spark, (row.values() for row in rows), SCHEMA)


def get_trees(forest):
    return forest.table["nodes"].to_pylist()


def soft_threshold_residual_sum(residuals, params):
    return math.copysign(max(abs(sum(residuals)) - params.reg_alpha, 0), sum(residuals))


def worth(residuals, params):
    return soft_threshold_residual_sum(residuals, params) ** 2 / (
        len(residuals) + params.reg_lambda
    )


def compute_split_score(node, samples, params):
    children = [
        [r for row, r in samples if brute_force.goes_left(node, row) == is_left]
        for is_left in (True, False)
    ]
    return (
        sum(worth(child, params) for child in children)
        if min(map(len, children)) >= params.min_child_weight
        else 0.0
    )


def relative_error(trees, rows, label):
    """Return the ensemble's mean absolute error relative to the baseline (tree 0 alone)."""
    errors = [
        fmean(abs(brute_force.predict(ensemble, row) - row[label]) for row in rows)
        for ensemble in (trees, trees[:1])
    ]
    return errors[0] / errors[1]


def nodes_with_rows(trees, rows, label):
    """Yield each node after tree 0 with the rows routed to it and their residuals from the preceding trees."""
    for index, nodes in enumerate(trees[1:], 1):
        samples_by_node = defaultdict(list)
        for row in rows:
            residual = row[label] - brute_force.predict(trees[:index], row)
            for node_index in brute_force.path(nodes, row):
                samples_by_node[node_index].append((row, residual))
        yield from (
            (node, samples_by_node[node_index]) for node_index, node in enumerate(nodes)
        )


def assert_exact_nodes(trees, rows, label, params):
    assert trees[0][0]["leaf_value"] == pytest.approx(fmean(row[label] for row in rows))
    for node, samples in nodes_with_rows(trees, rows, label):
        assert node["cover"] == len(samples) > 0
        if node["feature"] is None:
            expected = (
                params.eta
                * soft_threshold_residual_sum([r for _, r in samples], params)
                / (len(samples) + params.reg_lambda)
            )
            assert node["leaf_value"] == pytest.approx(expected, abs=1e-9)
        else:
            split_score = compute_split_score(node, samples, params)
            assert (
                split_score - worth([residual for _, residual in samples], params)
                > params.gamma
            )
            assert split_score >= compute_split_score(
                node | {"null_left": not node["null_left"]}, samples, params
            ) * (1 - 1e-9)


@pytest.fixture(scope="module")
def rows():
    return generate_rows(300)


@pytest.fixture(scope="module")
def booster(spark, rows):
    with Booster(
        frame(spark, rows), ["id"], "y", NUMERIC, ["colour"]
    ) as shared_booster:
        yield shared_booster


@pytest.mark.parametrize(
    "params",
    [
        BoostParams(max_depth=3, eta=0.8, n_estimators=3, reg_lambda=0),
        BoostParams(max_depth=3, eta=0.8, n_estimators=30, reg_lambda=10),
        BoostParams(max_depth=8, n_estimators=3),
        BoostParams(max_depth=7, n_estimators=3, min_child_weight=25),
        BoostParams(max_depth=7, n_estimators=3, gamma=200),
        BoostParams(max_depth=7, n_estimators=3, reg_alpha=40),
    ],
)
def test_every_split_is_optimal(booster, rows, params, monkeypatch):
    monkeypatch.setattr(boosting, "_LEVELS_PER_CACHE", 9)
    monkeypatch.setattr(boosting, "_CACHES_PER_CHECKPOINT", 3)
    trees = get_trees(booster.fit(params))
    assert_exact_nodes(trees, rows, "y", params)
    numeric_splits = [
        {"feature": name, "threshold": value, "category": None}
        for name in "ab"
        for value in range(-4, 6)
    ]
    paths = (
        [nodes[i] for i in brute_force.path(nodes, row)]
        for nodes in trees
        for row in rows
    )
    depths = {id(node): depth for path in paths for depth, node in enumerate(path)}
    for node, samples in nodes_with_rows(trees, rows, "y"):
        categorical_splits = [
            {"feature": "colour", "category": value}
            for value in {row["colour"] for row, _ in samples} - {None}
        ]
        candidates = (
            split | {"null_left": null_left}
            for split in numeric_splits + categorical_splits
            for null_left in (False, True)
        )
        best_score = max(
            compute_split_score(candidate, samples, params) for candidate in candidates
        )
        if node["feature"] is not None:
            assert compute_split_score(node, samples, params) == pytest.approx(
                best_score
            )
        elif depths[id(node)] != params.max_depth:
            assert (
                best_score - worth([residual for _, residual in samples], params)
                < params.gamma + 1e-4
            )


def test_adding_estimators_preserves_earlier_trees(booster):
    short_ensemble, long_ensemble = (
        get_trees(booster.fit(BoostParams(max_depth=3, n_estimators=count)))
        for count in (19, 40)
    )
    assert long_ensemble[:20] == short_ensemble


def test_colsample_bytree_limits_features_per_tree(booster, rows):
    params = BoostParams(max_depth=6, n_estimators=8, colsample_bytree=0.5)
    trees = get_trees(booster.fit(params))
    assert_exact_nodes(trees, rows, "y", params)
    features_per_tree = [
        frozenset(node["feature"] for node in nodes) - {None} for nodes in trees
    ]
    assert max(map(len, features_per_tree)) == 2 and frozenset.union(
        *features_per_tree
    ) == {"a", "b", "colour"}


@pytest.mark.parametrize(
    ("module", "limit", "value"),
    [
        (growth, "LEVELS_WORTH_A_SHUFFLE", 99),
        (boosting, "_CELLS_PER_PASS", 1),
        (binning, "MAX_HISTOGRAM_CATEGORIES", 1),
    ],
)
def test_execution_plan_thresholds_do_not_affect_trees(
    spark, booster, rows, monkeypatch, module, limit, value
):
    params_by_depth = {
        depth: BoostParams(max_depth=depth, n_estimators=2, subsample=0.8)
        for depth in (4, 8)
    }
    baseline = dict(booster.fit_together(params_by_depth))
    monkeypatch.setattr(module, limit, value)
    with Booster(
        frame(spark, rows), ["id"], "y", NUMERIC, ["colour"]
    ) as patched_booster:
        for depth, forest in patched_booster.fit_together(params_by_depth):
            assert get_trees(forest) == [
                [pytest.approx(node) for node in nodes]
                for nodes in get_trees(baseline[depth])
            ]


def test_deep_models_share_passes_and_use_fewer_passes_than_levels(booster):
    initial_passes = booster.passes
    list(
        booster.fit_together(
            {
                eta: BoostParams(max_depth=25, eta=eta, n_estimators=2)
                for eta in (0.1, 0.2, 0.3)
            }
        )
    )
    assert booster.passes - initial_passes <= 2 * 4


def test_unbalanced_tree_takes_one_pass_and_one_shuffle(spark):
    df = spark.range(40).selectExpr(
        "id", "id as a", "if(id < 32, 0d, pow(4, id - 32)) as y"
    )
    params = BoostParams(max_depth=8, eta=1, n_estimators=1, reg_lambda=0)
    with Booster(df, ["id"], "y", ["a"]) as booster:
        trees = get_trees(booster.fit(params))
    assert (booster.passes, len(trees[1])) == (2, 17)
    assert_exact_nodes(trees, [row.asDict() for row in df.collect()], "y", params)


def test_learns_rare_category_in_high_cardinality_feature(spark):
    df = spark.range(3000).selectExpr(
        "id", "string(if(id = 0, -1, id % 999)) as kind", "if(id = 0, 100d, 0d) as y"
    )
    with Booster(df, ["id"], "y", [], ["kind"]) as booster:
        model = Model(
            booster.fit(BoostParams(max_depth=1, eta=1, n_estimators=1, reg_lambda=0))
        )
    assert all(
        row.prediction == pytest.approx(row.y, abs=1e-9)
        for row in model.predict(df).collect()
    )


def test_fit_together_matches_individual_fits(booster, monkeypatch):
    monkeypatch.setattr(boosting, "_LEVELS_PER_CACHE", 4)
    params_by_name = {
        "long": BoostParams(max_depth=2, n_estimators=20, subsample=0.7),
        "short": BoostParams(max_depth=3, n_estimators=2, reg_lambda=10),
        "none": BoostParams(n_estimators=0),
    }
    actual = [
        (name, get_trees(forest))
        for name, forest in booster.fit_together(params_by_name)
    ]
    assert actual == [
        (name, get_trees(booster.fit(params_by_name[name])))
        for name in ("none", "short", "long")
    ]


def test_subsampling_is_deterministic_per_seed(booster):
    params = BoostParams(max_depth=1, n_estimators=8, subsample=0.5)
    trees = get_trees(booster.fit(params))
    covers = [nodes[0]["cover"] for nodes in trees[1:]]
    assert len(set(covers)) > 1 and all(110 < cover < 190 for cover in covers)
    assert (
        trees
        == get_trees(booster.fit(params))
        != get_trees(booster.fit(replace(params, random_state=1)))
    )


def test_model_is_unaffected_by_partitioning_or_cache_eviction(
    spark, booster, rows, monkeypatch
):
    params = BoostParams(max_depth=2, n_estimators=2, subsample=0.7)
    monkeypatch.setattr(boosting, "_MAX_ROWS_PER_TASK", 9)
    with Booster(
        frame(spark, rows[::-1]), ["id"], "y", NUMERIC, ["colour"]
    ) as repartitioned_booster:
        repartitioned_booster._blocks.unpersist(blocking=True)
        trees = get_trees(repartitioned_booster.fit(params))
    assert trees == [
        [pytest.approx(node) for node in nodes]
        for nodes in get_trees(booster.fit(params))
    ]


def test_handles_large_partitions_with_multiple_narrow_blocks(spark):
    df = spark.range(70_000).selectExpr(
        "id", "id % 7 as a", "nullif(id % 3, 0) as b", "double(id % 7 > 2) as y"
    )
    with Booster(df, ["id"], "y", ["a", "b"]) as booster:
        root, left, right = get_trees(
            booster.fit(BoostParams(max_depth=2, eta=1, n_estimators=1, reg_lambda=0))
        )[1]
    assert (root["feature"], root["threshold"], left["cover"], right["cover"]) == (
        "a",
        3,
        30_000,
        40_000,
    )


@pytest.mark.parametrize(("bins", "threshold"), [(2, 50), (100, 37)])
def test_more_bins_improve_threshold_precision(spark, bins, threshold):
    df = spark.range(100).selectExpr("id", "id as a", "double(id >= 37) as y")
    with Booster(
        df, ["id"], "y", ["a"], resolution=Resolution(numeric_bins=bins)
    ) as booster:
        assert (
            get_trees(booster.fit(BoostParams(max_depth=1, n_estimators=1)))[1][0][
                "threshold"
            ]
            == threshold
        )


@pytest.mark.parametrize("count", [1, 4])
def test_constant_label_yields_zero_feature_contributions(spark, count):
    constant_rows = [row | {"y": 0.1} for row in generate_rows(count)]
    with Booster(
        frame(spark, constant_rows), ["id"], "y", NUMERIC, ["colour"]
    ) as booster:
        model = Model(
            booster.fit(
                BoostParams(max_depth=2, n_estimators=4, subsample=0.3, reg_lambda=0)
            )
        )
    explanations_df = model.explain(frame(spark, constant_rows), [], ["a"])
    assert (
        collect_sorted(explanations_df) == [pytest.approx(("a", 0, 0.1, 0.1))] * count
    )


def test_training_requires_labels(spark):
    with pytest.raises(ValueError, match="at least one row"):
        Booster(frame(spark, [generate_rows(1)[0] | {"y": None}]), ["id"], "y", NUMERIC)


def test_model_round_trips_ignores_validation_labels_and_rejects_unseen_categories(
    spark, rows, folder
):
    spec = ModelSpec(
        "m", "e", ColumnRoles("y", [*NUMERIC, "colour"], ["a", "empty"], ["colour"])
    )
    df = frame(spark, rows)
    params = BoostParams(max_depth=2, n_estimators=3, subsample=0.7)
    corrupted_df = df.withColumn(
        "y", F.when(spec.side(["id"]) == "train", F.col("y")).otherwise(1e6)
    )
    model, corrupted_label_model = (
        fit_model(TrainingData(data, spec, ["id"], "id"), params)
        for data in (df, corrupted_df)
    )
    assert not Model.is_stored(folder)
    model.save(folder)
    loaded = Model.load(folder)
    assert (
        collect_sorted(model.predict(df))
        == collect_sorted(loaded.predict(df))
        == collect_sorted(corrupted_label_model.predict(df))
    )

    unseen_category_df = frame(spark, [rows[0] | {"colour": "green"}])
    assert loaded.predict(unseen_category_df).first().prediction is None
    assert math.isfinite(
        replace(loaded, strict=False).predict(unseen_category_df).first().prediction
    )
    for invalid_df in (df.drop("a"), df.withColumn("a", F.lit("1"))):
        with pytest.raises(SchemaError):
            loaded.predict(invalid_df)


def group_nodes_by_tree(nodes):
    trees = defaultdict(list)
    for node in sorted(nodes, key=lambda node: (node.tree_index, node.node)):
        trees[node.tree_index].append(node.asDict())
    assert list(trees) == list(range(11))
    return list(trees.values())


@pytest.fixture(scope="module")
def sides(medium):
    """Return the train and validation splits of the customer dataset."""
    rows = connect_duckdb(medium).sql(common_sql.SPLIT).to_arrow_table().to_pylist()
    return [
        [row for row in rows if row["split"] == split]
        for split in ("train", "validation")
    ]


def test_regularized_trees_match_reference_on_customer_data(spark, awkward, sql):
    trees = group_nodes_by_tree(training.gbt_regularized(spark, awkward).collect())
    assert_exact_nodes(
        trees,
        sql(common_sql.TRAIN).to_pylist(),
        common_sql.LABEL,
        training.REGULARIZED_MODEL_PARAMS,
    )


def test_regularized_trees_beat_mean_baseline_on_validation_set(spark, medium, sides):
    trees = group_nodes_by_tree(training.gbt_regularized(spark, medium).collect())
    assert relative_error(trees, sides[1], common_sql.LABEL) <= 0.7


def test_search_trials_respect_hyperparameters_and_report_reproducible_metrics(
    spark, medium, sides
):
    nodes = training.search_booster_options(spark, medium).collect()
    label = common_sql.LABEL
    errors = []
    trials = {node.trial: node for node in sorted(nodes, key=lambda node: node.trial)}
    for trial_id, trial in trials.items():
        params = replace(
            training.REGULARIZED_MODEL_PARAMS,
            **{name: trial[name] for name in training.BOOSTER_OPTIONS},
        )
        trees = group_nodes_by_tree([node for node in nodes if node.trial == trial_id])
        assert_exact_nodes(trees, sides[0], label, params)
        assert all(
            len({node["feature"] for node in tree} - {None})
            <= 14 * params.colsample_bytree
            for tree in trees
        )
        assert trial.mae == pytest.approx(
            fmean(abs(brute_force.predict(trees, row) - row[label]) for row in sides[1])
        )
        errors.append(relative_error(trees, sides[1], label))
    assert list(trials) == list(range(1, 11)) and min(errors) <= 0.7
    assert [trial for trial in trials.values() if trial.is_best] == [
        min(trials.values(), key=lambda trial: trial.mape)
    ]


def test_retrained_and_explained_models_beat_mean_baseline_on_validation_set(
    spark, medium, sides
):
    mean = fmean(row[common_sql.LABEL] for row in sides[0])
    labels = {row["customer_id"]: row[common_sql.LABEL] for row in sides[1]}
    predictions = dict(
        training.trained_model_explain(spark, medium)
        .select("customer_id", "prediction")
        .collect()
    )
    max_mae = 0.7 * fmean(
        abs(labels[customer_id] - mean) for customer_id in predictions
    )
    assert (
        fmean(
            abs(labels[customer_id] - value)
            for customer_id, value in predictions.items()
        )
        <= max_mae
    )
    assert all(
        row.mae <= max_mae
        for row in training.retrain_and_promote(spark, medium).collect()
    )


def test_gbt_train_beats_mean_baseline_on_validation_set(spark, medium):
    rows = training.gbt_train(spark, medium).collect()
    mean = fmean(row.monthly_customer_value for row in rows if row.split == "train")
    held_out = [
        (row.monthly_customer_value, row.prediction)
        for row in rows
        if row.split == "validation"
    ]
    assert all(math.isfinite(row.prediction) for row in rows)
    assert fmean(abs(y - p) for y, p in held_out) < 0.7 * fmean(
        abs(y - mean) for y, _ in held_out
    )


def test_churn_classifier_meets_auc_threshold_on_validation_set(spark, medium):
    rows = subscribers.churn_classifier(spark, medium).collect()
    assert all(
        0 < row.churn_probability < 1
        and row.predicted_churn == (row.churn_probability > 0.5)
        for row in rows
    )
    assert all(
        (row.split == "unlabelled") == (row.churned not in (0, 1)) for row in rows
    )
    held_out = [
        (row.churned, row.churn_probability)
        for row in rows
        if row.split == "validation"
    ]
    assert brute_force.roc_auc(held_out) > 0.7


def test_exact_stumps_find_splits_inside_buckets(scattered):
    rng = random.Random(8)
    rows = [
        row | {"a": row["a"] and row["a"] + rng.random()} for row in generate_rows(1500)
    ]
    rows[0] |= {"a": 1e12, "y": 900.0}
    stumps = ExactSplitter(frame(scattered, rows), NUMERIC, "y").boost(4, 0.8)
    assert list(map(tuple, stumps)) == list(
        map(pytest.approx, brute_force.fit_boosted_stumps(rows, NUMERIC, "y", 4, 0.8))
    )


def test_exact_splitter_handles_ties_and_unsplittable_inputs(spark):
    rows = [
        {"id": n, "a": n, "b": 7, "empty": None, "colour": None, "y": 1.0}
        for n in range(4)
    ]
    (split,) = ExactSplitter(frame(spark, rows), NUMERIC, "y").best_per_feature()
    assert split[:6] == ("a", 1.0, False, 0.0, 1, 3)
    assert ExactSplitter(frame(spark, []), NUMERIC, "y").boost(3, 0.8) == []


def test_boosted_stumps_match_brute_force_on_customer_data(spark, awkward, sql):
    rows = sql(common_sql.TRAIN).to_pylist()
    expected = brute_force.fit_boosted_stumps(
        rows, common_sql.NUMERIC_INPUTS, common_sql.LABEL, 10, 0.8
    )
    actual = sorted(map(tuple, training.boosted_stumps(spark, awkward).collect()))
    assert actual == [
        pytest.approx((iteration, *stump))
        for iteration, stump in enumerate(expected, 1)
    ]


def test_search_space_sampling_is_uniform_and_matches_single_model_plan(spark, medium):
    rows = training.search_space_sample(spark, medium).collect()
    assert set(Counter(row.model_name for row in rows).values()) == {10}
    for name, values in CUSTOMER_VALUE_CONFIG.search.choices.items():
        counts = Counter(row[name] for row in rows)
        assert set(counts) == set(values)
        assert all(
            abs(count - len(rows) / len(values)) <= 3 * math.sqrt(len(rows))
            for count in counts.values()
        )
    params_by_trial = {
        row.trial: BoostParams(*row[2:])
        for row in rows
        if row.model_name == "customer_value"
    }
    assert params_by_trial == CUSTOMER_VALUE_CONFIG.search.plan(
        spark, "customer_value", 42
    )
