"""Prediction accuracy metrics per time window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelmill.functions.metrics import RegressionMetrics
from modelmill.monitoring.spec import PAIR_KEYS, WINDOW, MonitorSpec
from modelmill.operators.joins import join_null_safe
from modelmill.operators.quantiles import SKETCH_ACCURACY
from modelmill.operators.ranking import top_n_distinct_per_group
from modelmill.operators.reshape import SEGMENT_KEYS, explode_segments


def accuracy(
    df: DataFrame, error_metrics: RegressionMetrics, group_keys: Sequence[str]
) -> DataFrame:
    """Compute row counts and regression metrics per group, for a batch or streaming DataFrame."""
    return df.groupBy(*group_keys).agg(
        *error_metrics.counts(), *error_metrics.metrics()
    )


def segment_accuracy(df: DataFrame, spec: MonitorSpec) -> DataFrame:
    """Compute accuracy per window, overall and for each value of each segment column."""
    return accuracy(
        explode_segments(spec.windowed(df), spec.segments),
        spec.errors,
        [WINDOW, *SEGMENT_KEYS],
    )


def pair_accuracy(df: DataFrame, spec: MonitorSpec) -> DataFrame:
    """Compute ``segment_accuracy`` for every (prediction, actual) column pair in a single aggregation."""
    paired_df = explode_segments(spec.by_pair(spec.windowed(df)), spec.segments)
    return accuracy(paired_df, spec.pair_errors, [*PAIR_KEYS, WINDOW, *SEGMENT_KEYS])


def trailing_error(
    df: DataFrame, baseline: DataFrame, spec: MonitorSpec, segment: str, days: int
) -> DataFrame:
    """Compare each segment's rolling error over the last ``days`` calendar days with its baseline error.

    Rows are pre-aggregated by day, so the rolling window processes one row per day and segment.
    """
    error_metrics = spec.errors
    daily_df = (
        _filter_scored(spec.windowed(df), error_metrics)
        .groupBy(WINDOW, segment)
        .agg(
            F.count("*").alias("n"),
            F.sum(error_metrics.absolute).alias("absolute"),
            F.sum(error_metrics.signed).alias("signed"),
        )
    )
    trailing_window = (
        Window.partitionBy(segment)
        .orderBy(F.unix_date(WINDOW))
        .rangeBetween(1 - days, 0)
    )
    count, absolute_sum, signed_sum = (
        F.sum(name).over(trailing_window) for name in ("n", "absolute", "signed")
    )
    trailing_df = daily_df.select(
        WINDOW,
        segment,
        count.alias("n_scored"),
        (absolute_sum / count).alias("mae"),
        (signed_sum / count).alias("bias"),
    )
    baseline_mae_df = baseline.groupBy(segment).agg(
        F.avg(error_metrics.absolute).alias("baseline_mae")
    )
    joined_df = join_null_safe(trailing_df, baseline_mae_df, [segment], "left")
    return joined_df.withColumn("mae_ratio", F.try_divide("mae", "baseline_mae"))


def worst_errors(
    df: DataFrame,
    spec: MonitorSpec,
    row_id: str,
    extra_columns: Sequence[str],
    top_n: int,
) -> DataFrame:
    """Return the ``top_n`` largest absolute errors per window. Duplicate rows with the same ``row_id`` count once."""
    output_columns = [row_id, *extra_columns, spec.actual, spec.prediction]
    scored_df = _filter_scored(spec.windowed(df), spec.errors).select(
        WINDOW, *output_columns, spec.errors.absolute.alias("abs_error")
    )
    top_errors_df = top_n_distinct_per_group(
        scored_df, [WINDOW], [F.desc("abs_error"), row_id], top_n
    )
    return top_errors_df.select(WINDOW, "place", *output_columns, "abs_error")


def error_quantiles(
    df: DataFrame, spec: MonitorSpec, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles and the exact maximum of the absolute error per window."""
    abs_error = spec.errors.absolute
    summary_df = (
        _filter_scored(spec.windowed(df), spec.errors)
        .groupBy(WINDOW)
        .agg(
            F.count("*").alias("n_scored"),
            F.percentile_approx(
                abs_error,
                [percentile / 100 for percentile in percentiles],
                SKETCH_ACCURACY,
            ).alias("found"),
            F.max(abs_error).alias("max_error"),
        )
    )
    percentile_exprs = (
        F.col("found")[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    )
    return summary_df.select(WINDOW, "n_scored", *percentile_exprs, "max_error")


def _filter_scored(df: DataFrame, error_metrics: RegressionMetrics) -> DataFrame:
    return df.filter(error_metrics.signed.isNotNull())
