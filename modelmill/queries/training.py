"""Queries that train and evaluate customer value models."""

from __future__ import annotations

from dataclasses import asdict
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelmill.config import preset
from modelmill.functions.metrics import METRIC_NAMES
from modelmill.functions.rules import decode
from modelmill.models.boosting import Booster, BoostParams
from modelmill.models.evaluation import compare_versions, run_metrics, validation_curves
from modelmill.models.exact_splits import ExactSplitter
from modelmill.models.model import PREDICTION, Model, fit_model
from modelmill.models.preparation import TrainingData
from modelmill.operators.split import SPLIT, TRAIN, VALIDATION, filter_split
from modelmill.plans.feature import backfill
from modelmill.plans.retraining import retrain
from modelmill.queries.common import (
    KEYS,
    MODEL,
    ROLES,
    CUSTOMER_VALUE_CONFIG,
    TARGET,
    VIEW,
    build_customer_dataset,
    create_project,
    create_project_with_registry,
    build_split_dataset,
)
from modelmill.registry.store import Run
from modelmill.session import checkpoint_dataframe, run_concurrently, scratch_folder
from modelmill.sources.frames import literal_frame
from modelmill.sources.inputs import read_source

FAST_MODEL_PARAMS = BoostParams(
    max_depth=4, eta=0.8, n_estimators=10, subsample=0.7, random_state=42
)
REGULARIZED_MODEL_PARAMS = BoostParams(
    max_depth=4, eta=0.8, n_estimators=10, reg_lambda=10.0
)
BOOSTER_OPTIONS = ("min_child_weight", "gamma", "reg_alpha", "colsample_bytree")
STUMP_COUNT, STUMP_SHRINKAGE = 10, 0.8
RETRAINING_DATES = {"V_1": datetime(2024, 5, 1), "V_2": datetime(2024, 7, 1)}


def best_split_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best split and null direction for each numeric feature in the training set."""
    splitter = _build_exact_splitter(spark, data_dir)
    rows = [
        (
            best.feature,
            best.threshold,
            best.null_left,
            best.gain,
            best.n_left,
            best.n_right,
            *splitter.leaves(best),
        )
        for best in splitter.best_per_feature()
    ]
    return literal_frame(
        spark,
        rows,
        "feature string, threshold double, null_left boolean, gain double, n_left bigint, n_right bigint, "
        "left_leaf double, right_leaf double",
    )


def boosted_stumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boost ten decision stumps using exact splits on the residuals, and report the training RMSE after each round."""
    stumps = _build_exact_splitter(spark, data_dir).boost(STUMP_COUNT, STUMP_SHRINKAGE)
    return literal_frame(
        spark,
        [(round_number, *stump) for round_number, stump in enumerate(stumps, 1)],
        "round_number int, feature string, threshold double, null_left boolean, left_leaf double, right_leaf double, "
        "train_rmse double",
    )


def gbt_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit preprocessing and ten boosted trees, save them as one model, and predict with the reloaded model."""
    data = _build_training_data(spark, data_dir)
    model = _save_and_reload(spark, fit_model(data, FAST_MODEL_PARAMS))
    return model.predict(data.accepted).select(*KEYS, SPLIT, TARGET, PREDICTION)


def gbt_regularized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten trees on the raw features with strong L2 regularization and return the saved model's nodes."""
    train_df = checkpoint_dataframe(
        filter_split(build_split_dataset(spark, data_dir), TRAIN)
    )
    with Booster(train_df, KEYS, TARGET, ROLES.numeric, ROLES.text) as booster:
        model = _save_and_reload(spark, Model(booster.fit(REGULARIZED_MODEL_PARAMS)))
    return _nodes(spark, model)


def search_booster_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune minimum leaf size, minimum split gain, L1 penalty and column sampling, and return each trial's nodes."""
    registry = create_project(spark, data_dir).registry
    df = checkpoint_dataframe(build_split_dataset(spark, data_dir))
    trials = preset("booster_options").search.plan(spark, MODEL.name, MODEL.seed)
    versions = {f"trial_{trial}": params for trial, params in trials.items()}
    with Booster(
        filter_split(df, TRAIN), KEYS, TARGET, ROLES.numeric, ROLES.text
    ) as booster:
        forests = dict(booster.fit_together(versions))

    def save_and_evaluate(version: str) -> tuple[Run, DataFrame]:
        registry.save_model(MODEL.name, version, Model(forests[version]))
        model = registry.load_model(MODEL.name, version)
        run = Run(
            version,
            asdict(versions[version]),
            run_metrics(model, filter_split(df, VALIDATION), TARGET),
        )
        return run, _nodes(spark, model).withColumn("version_name", F.lit(version))

    runs, node_dfs = zip(*run_concurrently(spark, save_and_evaluate, list(versions)))
    registry.record_versions(MODEL.experiment, MODEL.name, runs)
    nodes = reduce(DataFrame.union, node_dfs)
    best_version = registry.best_version(MODEL.name, MODEL.metric, MODEL.mode)
    return nodes.join(registry.runs(MODEL.name), "version_name").select(
        decode(F.col("version_name"), dict(zip(versions, trials))).alias("trial"),
        *(F.col("params")[name].cast("double").alias(name) for name in BOOSTER_OPTIONS),
        *nodes.drop("version_name").columns,
        *(F.col("metrics")[METRIC_NAMES[name]].alias(name) for name in ("mae", "mape")),
        (F.col("version_name") == best_version).alias("is_best"),
    )


def search_space_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten hyperparameter sets that a random search would try for each registered model."""
    return CUSTOMER_VALUE_CONFIG.search.draw(
        read_source(spark, data_dir, "model_runs"), MODEL.seed
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the May and July datasets, evaluate both models on July's validation set, and promote the better one."""
    project = create_project(spark, data_dir)
    backfill(project, RETRAINING_DATES)
    result = retrain(project, list(RETRAINING_DATES), FAST_MODEL_PARAMS).details
    default_version = project.registry.default_version(MODEL.name)
    rows = [
        (
            version,
            n_train,
            result["n_validation"],
            *map(result["metrics"][version].get, METRIC_NAMES.values()),
        )
        for version, n_train in result["n_train"].items()
    ]
    schema = "dataset_version string, n_train bigint, n_validation bigint, mae double, mape double, r2 double"
    return literal_frame(spark, rows, schema).withColumn(
        "is_default", F.col("dataset_version") == default_version
    )


def trained_model_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model and attribute its validation predictions to the original features, before scaling and encoding."""
    data = _build_training_data(spark, data_dir)
    return fit_model(data, FAST_MODEL_PARAMS).explain(
        data.validation, KEYS, ROLES.features
    )


def staged_validation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored version's validation error per boosting round, to show where it stops improving."""
    models = create_project_with_registry(spark, data_dir).registry.stored_models(
        MODEL.name
    )
    return validation_curves(
        checkpoint_dataframe(
            filter_split(build_split_dataset(spark, data_dir), VALIDATION)
        ),
        models,
        TARGET,
    )


def evaluate_stored_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every stored version on the current training and validation sets, so their metrics are comparable."""
    models = create_project_with_registry(spark, data_dir).registry.stored_models(
        MODEL.name
    )
    return compare_versions(
        build_split_dataset(spark, data_dir), models, TARGET, [SPLIT]
    )


def _nodes(spark: SparkSession, model: Model) -> DataFrame:
    nodes = model.forest.frame(spark).select(
        "tree_index", F.posexplode("nodes").alias("node", "fields")
    )
    return nodes.select("tree_index", "node", "fields.*")


def _build_exact_splitter(spark: SparkSession, data_dir: str) -> ExactSplitter:
    return ExactSplitter(
        filter_split(build_split_dataset(spark, data_dir), TRAIN), ROLES.numeric, TARGET
    )


def _build_training_data(spark: SparkSession, data_dir: str) -> TrainingData:
    return TrainingData(
        checkpoint_dataframe(build_customer_dataset(spark, data_dir)),
        MODEL,
        KEYS,
        VIEW.time_column,
    )


def _save_and_reload(spark: SparkSession, model: Model) -> Model:
    folder = scratch_folder(spark, "model")
    model.save(folder)
    return Model.load(folder)
