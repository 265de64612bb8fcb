"""Top-N rows per group.

Spark applies a window rank filter both before and after the shuffle. Each input partition therefore
shuffles only its local top rows for a group, regardless of the group's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    group_columns: Sequence[str],
    order: Sequence[str | Column],
    n: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group sorted by ``order``, with a 1-based rank in ``rank_column``."""
    ranked_df = df.withColumn(
        rank_column,
        F.row_number().over(Window.partitionBy(*group_columns).orderBy(*order)),
    )
    return ranked_df.filter(F.col(rank_column) <= n)


def top_n_distinct_per_group(
    df: DataFrame,
    group_columns: Sequence[str],
    order: Sequence[str | Column],
    n: int,
    rank_column: str = "place",
) -> DataFrame:
    """Like ``top_n_per_group``, but deduplicate rows. Only exact duplicates may tie in ``order``.

    Each input partition is first reduced to its local top rows, so deduplication never shuffles the whole table.
    """
    local_rank = F.dense_rank().over(
        Window.partitionBy("_origin", *group_columns).orderBy(*order)
    )
    ranked_df = df.withColumn("_origin", F.spark_partition_id()).withColumn(
        "_rank", local_rank
    )
    distinct_df = ranked_df.filter(F.col("_rank") <= n).select(df.columns).distinct()
    return top_n_per_group(distinct_df, group_columns, order, n, rank_column)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], recency: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordering by the ``recency`` columns descending with nulls last."""
    return top_n_per_group(
        df, keys, [F.desc_nulls_last(name) for name in recency], 1, "_rank"
    ).drop("_rank")
