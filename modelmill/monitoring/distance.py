"""Exact distances between each group's distribution and a shared baseline.

Comparing the CDFs point by point would cross join every group with every baseline value. Instead, each distinct value
in a group maps to a quantile interval, and its contribution to either distance is computed from a few lookups in the
baseline's cumulative counts and sums. The cost scales with the number of rows rather than the number of pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelmill.functions.numbers import finite_or_null
from modelmill.operators.ordered import with_running_totals
from modelmill.session import checkpoint_dataframe


def distribution_distances(
    df: DataFrame, baseline: DataFrame, group_key: str, column: str
) -> DataFrame:
    """Compute each group's Kolmogorov-Smirnov and Wasserstein distances from the baseline, using finite values only."""
    x = finite_or_null(F.col(column)).alias("x")
    counts_df = (
        df.select(group_key, x)
        .dropna()
        .groupBy(group_key, "x")
        .agg(F.count("*").alias("n"))
    )
    cumulative_df = with_running_totals(counts_df, [group_key], ["x"], ["n"])

    # Emit each baseline row twice, sorting before and after equal group values, so that the running totals count
    # both the baseline rows at or below a value and those strictly below it.
    markers_df = (
        baseline.select(x).dropna().selectExpr("x", "explode(array(0, 2)) as side")
    )
    merged_df = cumulative_df.withColumn("side", F.lit(1)).unionByName(
        markers_df, allowMissingColumns=True
    )
    merged_df = merged_df.selectExpr(
        "*",
        "int(side = 0) as upto",
        "int(side = 2) as below",
        "if(side = 0, x, 0) as mass",
    )
    merged_df = checkpoint_dataframe(
        with_running_totals(merged_df, [], ["x", "side"], ["upto", "below", "mass"])
    )

    # Quantiles are expressed as fractional baseline ranks. The integral of the baseline's quantile function up to a
    # rank is the sum of the preceding values plus a fraction of the next one.
    ranked_df = merged_df.filter("side = 0").selectExpr(
        "upto_running as rank", "x as height", "mass_running as area"
    )
    intervals_df = merged_df.filter("side = 1").selectExpr(
        "*",
        "(n_running - n) / n_total * upto_total as start",
        "n_running / n_total * upto_total as stop",
    )
    for bound in ("start", "stop"):
        joined_df = intervals_df.join(ranked_df, F.col("rank") == F.ceil(bound), "left")
        intervals_df = joined_df.selectExpr(
            *intervals_df.columns,
            f"coalesce(area - (rank - {bound}) * height, 0) as {bound}_area",
        )

    cdf_diff_before = (
        "(n_running - n) / n_total - try_divide(below_running, upto_total)"
    )
    cdf_diff_after = "n_running / n_total - try_divide(upto_running, upto_total)"
    transport_cost = """case
        when before >= 0 and after <= 0 then 0
        when upto_running <= start or upto_running >= stop then abs(stop_area - start_area - x * (stop - start))
        else x * (2 * upto_running - start - stop) + start_area + stop_area - 2 * mass_running end"""
    return (
        intervals_df.selectExpr(
            "*", f"{cdf_diff_before} as before", f"{cdf_diff_after} as after"
        )
        .groupBy(group_key)
        .agg(
            F.max("n_total").alias("n_values"),
            F.max("upto_total").alias("n_baseline"),
            F.max(F.greatest(F.abs("before"), F.abs("after"))).alias("ks"),
            F.try_divide(F.sum(F.expr(transport_cost)), F.max("upto_total")).alias(
                "wasserstein"
            ),
        )
    )
