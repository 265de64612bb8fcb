"""Queries that generate, explain and publish predictions from registered versions of the customer value model.

A query returns an empty DataFrame if its model version has no stored trees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelmill.functions.dates import timestamp_ntz_lit
from modelmill.models.evaluation import head_to_head, lift_table
from modelmill.models.explanations import (
    importance,
    main_reasons,
    spot_check,
    spot_check_rows,
)
from modelmill.models.model import Model
from modelmill.monitoring.spec import VERSION, split_first_run
from modelmill.operators.split import TRAIN, filter_split
from modelmill.plans import inference
from modelmill.queries.common import (
    KEYS,
    MODEL,
    ROLES,
    TARGET,
    VIEW,
    build_customer_dataset,
    create_project,
    create_project_with_registry,
    build_split_dataset,
    build_customer_view,
)
from modelmill.registry.store import Registry
from modelmill.sources.frames import literal_frame

REASONS_PER_PREDICTION = 3


def shap_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best version's prediction for each customer, with one SHAP value per feature."""
    _, model = _load_best_model(_create_registry(spark, data_dir))
    if model is None:
        schema = "customer_id bigint, feature string, shap_value double, base_value double, prediction double"
        return literal_frame(spark, [], schema)
    return model.explain(build_customer_dataset(spark, data_dir), KEYS, ROLES.features)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the best version's features by mean absolute SHAP value over the full training set."""
    version, model = _load_best_model(_create_registry(spark, data_dir))
    if model is None:
        schema = "version_name string, feature string, n_rows bigint, mean_abs_shap double, share double, place int"
        return literal_frame(spark, [], schema)
    importance_df = importance(
        model, filter_split(build_split_dataset(spark, data_dir), TRAIN), ROLES.features
    )
    return importance_df.select(F.lit(version).alias(VERSION), "*")


def explain_training_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the best version's SHAP values on 100 shuffled training rows as a spot check before promotion."""
    version, model = _load_best_model(_create_registry(spark, data_dir))
    if model is None:
        schema = "row_index int, customer_id bigint, version_name string, feature string, shap_value double"
        return literal_frame(spark, [], schema)
    shap_df = spot_check(
        model,
        spot_check_rows(build_customer_dataset(spark, data_dir), MODEL, KEYS),
        MODEL,
        KEYS,
    )
    return shap_df.select(
        "row_index", *KEYS, F.lit(version).alias(VERSION), "feature", "shap_value"
    )


def top_prediction_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default version's prediction for each customer, with the top three contributing features."""
    model = _load_default_model(_create_registry(spark, data_dir))
    if model is None:
        schema = "customer_id bigint, place int, feature string, shap_value double, prediction double"
        return literal_frame(spark, [], schema)
    return main_reasons(
        model,
        build_customer_dataset(spark, data_dir),
        KEYS,
        ROLES.features,
        REASONS_PER_PREDICTION,
    )


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the default (champion) and best (challenger) versions across the feature view, by month and gender."""
    registry = _create_registry(spark, data_dir)
    champion, (_, challenger) = _load_default_model(registry), _load_best_model(
        registry
    )
    if champion is None or challenger is None:
        schema = (
            "month_start date, gender string, n_rows bigint, champion_mae double, challenger_mae double, "
            "mean_abs_gap double, n_challenger_better bigint"
        )
        return literal_frame(spark, [], schema)
    features_df = build_customer_view(spark, data_dir).filter(
        F.col(VIEW.time_column).isNotNull()
    )
    month = F.trunc(F.col(VIEW.time_column).cast("date"), "month").alias("month_start")
    return head_to_head(features_df, champion, challenger, TARGET, [month, "gender"])


def predicted_value_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket customers into deciles by descending prediction and compare predicted and actual values per decile."""
    model = _load_default_model(_create_registry(spark, data_dir))
    if model is None:
        scored_df = literal_frame(
            spark, [], f"customer_id bigint, {TARGET} double, prediction double"
        )
    else:
        scored_df = model.predict(
            build_customer_dataset(spark, data_dir).filter(
                F.col(VIEW.time_column).isNotNull()
            )
        )
    return lift_table(scored_df, KEYS, TARGET, 10).withColumnsRenamed(
        {"tier": "decile", "n_rows": "n_customers"}
    )


def baseline_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the first logged run, then all later runs, and return the union of the baseline and prediction tables."""
    project = create_project(spark, data_dir)
    for batch_df in split_first_run(project.source("prediction_log")):
        inference.publish(project, batch_df)
    baseline_df, predictions_df = (
        table.read().select(F.lit(name).alias("table_name"), "*")
        for name, table in (
            ("baseline", project.baseline),
            ("predictions", project.predictions),
        )
    )
    return baseline_df.unionByName(predictions_df)


def prediction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the prediction log in monthly batches, keeping the latest prediction per customer and snapshot."""
    project = create_project(spark, data_dir)
    log_df = project.source("prediction_log")
    scored_at = F.col("scored_at")
    month_bounds_df = log_df.groupBy(F.trunc(scored_at.cast("date"), "month")).agg(
        F.min(scored_at), F.max(scored_at)
    )
    for _, start, end in sorted(month_bounds_df.collect()):
        inference.merge_scoring_runs(
            project,
            log_df.filter(
                scored_at.between(timestamp_ntz_lit(start), timestamp_ntz_lit(end))
            ),
        )
    return project.model_table(inference.CURRENT_TABLE).read(empty_schema=log_df.schema)


def _create_registry(spark: SparkSession, data_dir: str) -> Registry:
    return create_project_with_registry(spark, data_dir).registry


def _load_best_model(registry: Registry) -> tuple[str | None, Model | None]:
    version = registry.best_version(MODEL.name, MODEL.metric, MODEL.mode)
    return version, registry.load_model(MODEL.name, version)


def _load_default_model(registry: Registry) -> Model | None:
    return registry.load_model(MODEL.name, registry.default_version(MODEL.name))
