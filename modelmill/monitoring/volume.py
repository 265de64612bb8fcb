"""Data volume metrics for a monitor's input."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelmill.functions.numbers import finite_or_null
from modelmill.functions.rules import any_null
from modelmill.monitoring.spec import WINDOW, MonitorSpec

# 2^14 HyperLogLog registers give a standard error of about 0.8 percent.
_SKETCH_BITS = 14


def window_volume(df: DataFrame, spec: MonitorSpec, row_id: str) -> DataFrame:
    """Count rows, duplicates, entities and missing or invalid values per window, zero-filling gaps between windows."""
    windowed_df = spec.windowed(df)
    counts_df = windowed_df.groupBy(WINDOW).agg(
        F.count("*").alias("n_rows"),
        (F.count("*") - F.count_distinct(row_id)).alias("n_repeats"),
        F.count_distinct(*spec.ids).alias("n_entities"),
        F.count_if(any_null(spec.ids)).alias("n_no_entity"),
        F.count_if(F.col(spec.actual).isNull()).alias("n_no_actual"),
        F.count_if(finite_or_null(F.col(spec.prediction)).isNull()).alias(
            "n_bad_prediction"
        ),
    )
    window_starts = F.sequence(
        F.unix_date(F.min(WINDOW)), F.unix_date(F.max(WINDOW)), F.lit(spec.window_days)
    )
    date_spine_df = windowed_df.agg(window_starts.alias("span")).select(
        F.explode("span").alias("day")
    )
    return (
        date_spine_df.select(F.date_from_unix_date("day").alias(WINDOW))
        .join(counts_df, WINDOW, "left")
        .fillna(0)
    )


def estimate_reach(
    df: DataFrame, time_column: str, entity: str, days: int
) -> DataFrame:
    """Estimate distinct entity counts per day, over the trailing ``days`` days, and cumulatively.

    Rows are pre-aggregated into one fixed-size HyperLogLog sketch per day, so the window functions only merge sketches.
    """
    daily_df = df.groupBy(F.col(time_column).cast("date").alias("run_date")).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(entity, _SKETCH_BITS).alias("sketch"),
    )
    date_window = Window.orderBy(F.unix_date("run_date"))
    estimate_exprs = (
        F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(date_window.rangeBetween(start, 0))
        ).alias(name)
        for name, start in (
            ("recent", 1 - days),
            ("to_date", Window.unboundedPreceding),
        )
    )
    return daily_df.select(
        "run_date",
        "n_rows",
        F.hll_sketch_estimate("sketch").alias("day"),
        *estimate_exprs,
    )
