"""Reports on training runs, promotions and catalog versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelmill.functions.metrics import METRIC_NAMES
from modelmill.queries.common import MODEL, TUNED_PARAMETERS, create_project
from modelmill.registry import catalog, promotions, runs
from modelmill.sources.inputs import read_source

METRIC_MODES = {
    METRIC_NAMES["mae"]: "min",
    METRIC_NAMES["mape"]: "min",
    METRIC_NAMES["r2"]: "max",
}
LEADERBOARD_SIZE = 10


def run_metrics_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record all runs twice to simulate a retried import, and return their parameters and metrics in long format."""
    project = create_project(spark, data_dir)
    runs_df = project.source("model_runs")
    project.registry.record_runs(runs_df)
    project.registry.record_runs(runs_df)
    return runs.run_entries(project.registry.runs())


def best_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's best version per metric (MAE, MAPE and R2)."""
    return runs.best_versions_by_metric(
        read_source(spark, data_dir, "model_runs"), METRIC_MODES
    )


def experiment_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's top ten trials by MAPE, with their hyperparameters."""
    runs_df = read_source(spark, data_dir, "model_runs")
    leaderboard_df = runs.build_leaderboard(
        runs_df, MODEL.metric, TUNED_PARAMETERS, LEADERBOARD_SIZE
    )
    return leaderboard_df.withColumnRenamed("score", "mape")


def hyperparameter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all past trials by hyperparameter value to help narrow the next search space."""
    effects_df = runs.parameter_effects(
        read_source(spark, data_dir, "model_runs"), MODEL.metric
    )
    return effects_df.withColumnsRenamed(
        {"best_score": "best_mape", "median_score": "median_mape"}
    )


def distinct_array_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's distinct model names as a JSON array string."""
    return runs.experiment_models(read_source(spark, data_dir, "model_runs"))


def default_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity intervals of each model's default versions, flagging rollbacks."""
    return promotions.default_periods(read_source(spark, data_dir, "model_promotions"))


def version_list_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the catalog's version lists and parse each version into a prefix and number."""
    return catalog.listed_versions(read_source(spark, data_dir, "version_listing"))


def version_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next available version name for each dataset and model in the catalog."""
    return catalog.next_versions(read_source(spark, data_dir, "version_listing"))


def version_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog object's versions in numeric order, with the latest version and its successor."""
    return catalog.ordered_versions(read_source(spark, data_dir, "version_listing"))
