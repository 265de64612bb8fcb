"""Column-level profiling of a table and comparison of two snapshots."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from modelmill.functions.dates import seconds_between
from modelmill.operators.ordered import with_running_totals
from modelmill.operators.quantiles import median_from_cumulative_counts, value_counts
from modelmill.operators.reshape import unpivot_columns
from modelmill.sources.frames import literal_frame


def profile_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's null count, exact distinct count, min, max, mean, population stddev and exact median."""
    value, weight = F.col("value"), F.col("n")
    placeholder_df = literal_frame(
        df.sparkSession,
        [(name, None, 0) for name in columns],
        "name string, x double, n bigint",
    )
    counts_df = (
        value_counts(df, columns)
        .union(placeholder_df)
        .selectExpr(
            "column_name",
            "value",
            "n as n_rows",
            "if(value is null, 0, n) as n",
            "coalesce(n * value, 0) as mass",
        )
    )
    mean = F.try_divide("mass_total", "n_total")
    return (
        with_running_totals(counts_df, ["column_name"], ["value"], ["n", "mass"])
        .groupBy("column_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(F.col("n_rows") - weight).alias("n_null"),
            F.count(value).alias("n_distinct"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.max(mean).alias("mean_value"),
            F.sqrt(
                F.try_divide(F.sum(weight * F.pow(value - mean, 2)), F.sum(weight))
            ).alias("stddev_value"),
            median_from_cumulative_counts("value").alias("median_value"),
        )
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, description, row count and non-null count."""
    column_stats = {
        column.name: F.struct(
            F.lit(position).alias("position"),
            F.lit(column.dataType.simpleString()).alias("data_type"),
            F.lit(column.metadata.get("comment")).cast("string").alias("description"),
            F.count("*").alias("n_rows"),
            F.count(column.name).alias("n_filled"),
        )
        for position, column in enumerate(df.schema, 1)
    }
    return _summarize_columns(df, column_stats)


def column_changes(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count the unchanged, changed, newly populated and newly null values per column between two snapshots.

    Both snapshots must have one row per key. An entity missing from one is treated as all null on that side.
    """
    prefixed_dfs = [
        df.select(*keys, *(F.col(name).alias(f"{prefix}_{name}") for name in columns))
        for prefix, df in (("old", old_df), ("new", new_df))
    ]
    change_stats = {}
    for name in columns:
        old_value = F.col(f"old_{name}")
        new_value = F.col(f"new_{name}")
        is_numeric = isinstance(new_df.schema[name].dataType, NumericType)
        abs_change = (
            F.abs(new_value.cast("double") - old_value)
            if is_numeric
            else F.lit(None).cast("double")
        )
        change_stats[name] = F.struct(
            F.count_if(old_value.eqNullSafe(new_value)).alias("n_same"),
            F.count_if(old_value != new_value).alias("n_changed"),
            F.count_if(old_value.isNull() & new_value.isNotNull()).alias("n_filled"),
            F.count_if(old_value.isNotNull() & new_value.isNull()).alias("n_cleared"),
            F.avg(F.when(old_value != new_value, abs_change)).alias("mean_abs_change"),
        )
    return _summarize_columns(
        prefixed_dfs[0].join(prefixed_dfs[1], list(keys), "full"), change_stats
    )


def lookup_freshness(
    lookups_df: DataFrame,
    request_time_column: str,
    feature_time_column: str,
    max_age_minutes: int,
) -> DataFrame:
    """Compute daily match counts and feature age statistics from the result of a point-in-time join."""
    age_seconds = seconds_between(
        F.col(feature_time_column), F.col(request_time_column)
    ).cast("double")
    timestamped_df = lookups_df.filter(F.col(request_time_column).isNotNull())
    ages_df = timestamped_df.select(
        F.col(request_time_column).cast("date").alias("request_date"),
        age_seconds.alias("seconds"),
    )
    return ages_df.groupBy("request_date").agg(
        F.count("*").alias("n_requests"),
        F.count("seconds").alias("n_matched"),
        F.count_if(F.col("seconds") <= max_age_minutes * 60).alias("n_fresh"),
        (F.avg("seconds") / 3600).alias("mean_age_hours"),
        (F.max("seconds") / 3600).alias("max_age_hours"),
    )


def _summarize_columns(df: DataFrame, aggregations: Mapping[str, Column]) -> DataFrame:
    """Compute one struct per column in a single aggregation, then unpivot to one row per column."""
    summary_df = df.agg(*(struct.alias(name) for name, struct in aggregations.items()))
    summary_columns = {name: F.col(name) for name in aggregations}
    return unpivot_columns(summary_df, [], summary_columns, "column_name").select(
        "column_name", "value.*"
    )
