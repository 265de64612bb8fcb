"""Distributed medians and quantiles that avoid collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelmill.operators.reshape import unpivot_columns

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5000


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each value in the numeric ``columns``, including null. Returns ``column_name``, ``value`` and ``n``."""
    # Grouping by position is about twice as fast as grouping by name.
    values_df = df.select(
        F.posexplode(F.array(*(F.col(name).cast("double") for name in columns)))
    )
    counts_df = values_df.groupBy("pos", F.col("col").alias("value")).agg(
        F.count("*").alias("n")
    )
    return counts_df.select(
        F.get(F.lit(list(columns)), "pos").alias("column_name"), "value", "n"
    )


def median_from_cumulative_counts(value_column: str) -> Column:
    """Build an exact median aggregate. Requires ``with_running_totals`` to have been applied to the count ``n``."""
    doubled_running_count = F.col("n_running") * 2
    total_count = F.col("n_total")
    lower = F.min(F.when(doubled_running_count >= total_count, F.col(value_column)))
    upper = F.min(F.when(doubled_running_count > total_count, F.col(value_column)))
    return F.when(lower == upper, lower).otherwise(lower / 2 + upper / 2)


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    num_bins: int,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Estimate each column's cut points for ``num_bins`` equal-frequency bins, in one pass with mergeable sketches.

    Returns ``feature``, a 1-based ``cut_index``, ``cut_value`` and ``n_values``. All-null columns produce no rows.
    """
    probabilities = F.expr(
        f"array({', '.join(f'{index} / {num_bins}' for index in range(1, num_bins))})"
    )
    quantiles_df = df.agg(
        *(
            F.struct(
                F.percentile_approx(
                    F.col(name).cast("double"), probabilities, accuracy
                ).alias("cuts"),
                F.count(name).alias("n_values"),
            ).alias(name)
            for name in columns
        )
    )
    return (
        unpivot_columns(
            quantiles_df, [], {name: F.col(name) for name in columns}, "feature"
        )
        .select(
            "feature",
            F.posexplode("value.cuts").alias("position", "cut_value"),
            "value.n_values",
        )
        .select(
            "feature",
            (F.col("position") + 1).alias("cut_index"),
            "cut_value",
            "n_values",
        )
    )
