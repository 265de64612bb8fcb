"""Project and dataset helpers shared by most built-in queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelmill.config import Config, preset
from modelmill.monitoring.spec import WINDOW
from modelmill.operators.reshape import SEGMENT_KEYS, TOTAL_SEGMENT
from modelmill.plans.project import Project
from modelmill.session import scratch_folder
from modelmill.sources.inputs import read_source
from modelmill.sources.store import Store

CUSTOMER_VALUE_CONFIG = preset("customer_value")
VIEW = CUSTOMER_VALUE_CONFIG.view
MODEL = CUSTOMER_VALUE_CONFIG.model
ROLES = CUSTOMER_VALUE_CONFIG.model.columns
MONITOR = CUSTOMER_VALUE_CONFIG.monitor
KEYS, TARGET = list(VIEW.keys), ROLES.target

ACCURACY_COLUMNS = ("n_scored", "mae", "mape", "r2")
TUNED_PARAMETERS = ("max_depth", "eta", "n_estimators", "subsample", "reg_lambda")


def create_project(
    spark: SparkSession, data_dir: str, config: Config = CUSTOMER_VALUE_CONFIG
) -> Project:
    """Create a project with an empty store."""
    return Project(config, data_dir, Store(scratch_folder(spark, "store")))


def create_project_with_registry(
    spark: SparkSession, data_dir: str, config: Config = CUSTOMER_VALUE_CONFIG
) -> Project:
    """Create a project and seed its registry from the run, promotion and tree source tables."""
    project = create_project(spark, data_dir, config)
    project.registry.attach(data_dir)
    return project


def view_sources(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_source(spark, data_dir, source.table)
        for source in (VIEW.profile, VIEW.activity)
    ]


def build_customer_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full customer feature view without materializing it."""
    return VIEW.features(VIEW.rows(*view_sources(spark, data_dir)))


def build_customer_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dataset with one row per customer at the configured as-of time, without materializing it."""
    return VIEW.snapshot(
        *view_sources(spark, data_dir), CUSTOMER_VALUE_CONFIG.dataset.asof
    )


def build_split_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dataset's labelled rows with their train/validation assignment and the model's features."""
    return MODEL.split(build_customer_dataset(spark, data_dir), KEYS)


def format_gender_metrics(
    metrics_df: DataFrame, metric_cols: Sequence[str], leading_cols: Sequence[str] = ()
) -> DataFrame:
    """Format metrics segmented only by gender, replacing the segment name with an ``is_total`` flag."""
    segment_name, segment_value = map(F.col, SEGMENT_KEYS)
    is_total = (segment_name == TOTAL_SEGMENT).alias("is_total")
    return metrics_df.select(
        *leading_cols, WINDOW, is_total, segment_value.alias("gender"), *metric_cols
    )
