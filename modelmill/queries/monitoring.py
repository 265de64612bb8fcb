"""Monitoring reports on the customer value prediction log. The baseline is the log's earliest scoring run."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from modelmill.monitoring import accuracy, audits, drift, volume
from modelmill.monitoring.distance import distribution_distances
from modelmill.monitoring.spec import VERSION, WINDOW, split_first_run
from modelmill.queries.common import KEYS, MODEL, MONITOR, ROLES
from modelmill.queries.features import behavior_history
from modelmill.sources.inputs import read_source

LOGGED_BEHAVIOR_COLUMNS = ("avg_order_value", "purchase_frequency", "return_rate")
LOGGED_NUMERIC_COLUMNS = (
    MONITOR.prediction,
    MONITOR.actual,
    "age",
    *LOGGED_BEHAVIOR_COLUMNS,
)
WORST_PER_DAY = 10


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, MAPE and R-squared for each model version over all of its predictions."""
    return accuracy.accuracy(
        _read_prediction_log(spark, data_dir), MONITOR.errors, [VERSION]
    )


def monitor_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy metrics by day and model version."""
    return accuracy.accuracy(
        MONITOR.windowed(_read_prediction_log(spark, data_dir)),
        MONITOR.errors,
        [WINDOW, VERSION],
    )


def monitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily accuracy metrics overall, by gender and by loyalty tier."""
    return accuracy.segment_accuracy(
        _read_prediction_log(spark, data_dir), replace(MONITOR, segments=ROLES.text)
    )


def monitor_trailing_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the trailing seven-day error with the baseline error for each gender."""
    return accuracy.trailing_error(
        *_read_log_and_baseline(spark, data_dir), MONITOR, "gender", days=7
    )


def monitor_worst_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten predictions with the largest absolute error for each day."""
    return accuracy.worst_errors(
        _read_prediction_log(spark, data_dir),
        MONITOR,
        "prediction_id",
        [*KEYS, VERSION],
        WORST_PER_DAY,
    )


def monitor_error_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of the absolute error for each day."""
    return accuracy.error_quantiles(_read_prediction_log(spark, data_dir), MONITOR)


def monitor_drift_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily drift for the predictions, actuals and numeric features."""
    log, baseline = _read_log_and_baseline(spark, data_dir)
    return drift.NumericDrift(baseline, LOGGED_NUMERIC_COLUMNS).by_window(log, MONITOR)


def monitor_drift_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily drift for gender and loyalty tier, and count rows with categories unseen in the baseline."""
    return drift.categorical_drift(
        *_read_log_and_baseline(spark, data_dir), MONITOR, ROLES.text
    )


def monitor_drift_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily prediction drift as exact distances from the baseline distribution, without binning."""
    log, baseline = _read_log_and_baseline(spark, data_dir)
    return distribution_distances(
        MONITOR.windowed(log), baseline, WINDOW, MONITOR.prediction
    )


def monitor_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, duplicates, customers and missing values for every calendar day, including days with no data."""
    counts = volume.window_volume(
        _read_prediction_log(spark, data_dir), MONITOR, "prediction_id"
    )
    return counts.withColumnsRenamed(
        {"n_entities": "n_customers", "n_no_entity": "n_no_customer"}
    )


def monitor_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers scored per day, over the trailing 30 days and to date."""
    counts = volume.estimate_reach(
        _read_prediction_log(spark, data_dir), "scored_at", "customer_id", days=30
    )
    return counts.toDF(
        "run_date", "n_rows", "customers_day", "customers_30_days", "customers_to_date"
    )


def served_version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the predictions made on each scoring day by the default version at the time and by other versions."""
    promotions = read_source(spark, data_dir, "model_promotions")
    audit = audits.version_audit(
        _read_prediction_log(spark, data_dir), promotions, MODEL.name, "customer_id"
    )
    return audit.withColumnRenamed("n_entities", "n_customers")


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per scoring day, how often the served behaviour features differ from those training would use."""
    snapshots = behavior_history(spark, data_dir)
    return audits.serving_skew(
        _read_prediction_log(spark, data_dir),
        snapshots,
        KEYS,
        MONITOR.time,
        LOGGED_BEHAVIOR_COLUMNS,
    )


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "prediction_log")


def _read_log_and_baseline(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    log = _read_prediction_log(spark, data_dir)
    return log, split_first_run(log)[0]
