"""Order-dependent calculations over groups too large for one task.

A window sorts each group in a single task. These operators range-partition the rows into consecutive slices, apply
the window within each slice, and combine the result with a summary of the preceding slices. Only a slice's first and
last groups can span other slices, so the summary has at most two rows per slice and is safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelmill.operators.sizing import build_hot_key_condition
from modelmill.session import checkpoint_dataframe

_GROUP, _SLICE = "_group", "_slice"


def with_row_number(
    rows: DataFrame,
    order: Sequence[str | Column],
    row_number_column: str,
    total_column: str | None = None,
) -> DataFrame:
    """Add a consecutive, 1-based row number sorted by ``order``, and optionally the total row count."""
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    sliced_df = checkpoint_dataframe(
        sorted_df.withColumns(
            {_SLICE: F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    # IDs are consecutive within a slice, so one offset per slice converts them to global row numbers.
    slice_stats = sorted(
        sliced_df.groupBy(_SLICE).agg(F.min("_id"), F.count("*")).collect()
    )
    slice_starts = list(accumulate((size for _, _, size in slice_stats), initial=1))
    offsets = {
        index: start - first_id
        for (index, first_id, _), start in zip(slice_stats, slice_starts)
    }
    offset_array = F.lit(
        [offsets.get(index, 0) for index in range(max(offsets, default=0) + 1)]
    )
    numbered_df = sliced_df.select(
        *rows.columns,
        (F.col("_id") + F.get(offset_array, F.col(_SLICE))).alias(row_number_column),
    )
    return (
        numbered_df.withColumn(total_column, F.lit(slice_starts[-1] - 1).cast("bigint"))
        if total_column
        else numbered_df
    )


def with_ntile(
    rows: DataFrame, order: Sequence[str | Column], num_buckets: int, bucket_column: str
) -> DataFrame:
    """Assign the ordered rows to ``num_buckets`` buckets whose sizes differ by at most one, larger buckets first."""
    # Compute the bucket index for both the larger and the smaller bucket size; the greater index is correct.
    size = f"(_total div {num_buckets})"
    remainder = f"(_total % {num_buckets})"
    large_bucket_index = f"(_position - 1) div ({size} + 1)"
    small_bucket_index = f"(_position - 1 - {remainder}) div nullif({size}, 0)"
    index = F.expr(f"greatest({large_bucket_index}, {small_bucket_index})")
    return with_row_number(rows, order, "_position", "_total").select(
        *rows.columns, (index + 1).cast("int").alias(bucket_column)
    )


def with_running_totals(
    rows: DataFrame,
    group_columns: Sequence[str],
    order: Sequence[str | Column],
    sum_columns: Sequence[str],
) -> DataFrame:
    """Add ``<column>_running`` (inclusive cumulative sum) and ``<column>_total`` for each of ``sum_columns``.

    Sums are per group, or over the whole table if ``group_columns`` is empty. Summed values must not be null.
    """
    sliced_df = _assign_slices(rows, group_columns, order)
    group_window = Window.partitionBy(_GROUP)
    preceding_window = group_window.orderBy(_SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    cross_slice_totals_df = (
        sliced_df.groupBy(_GROUP, _SLICE)
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
        .select(
            _GROUP,
            _SLICE,
            F.count("*").over(group_window).alias("_slices"),
            F.struct(
                *(
                    F.sum(name).over(preceding_window).alias(name)
                    for name in sum_columns
                )
            ).alias("_earlier"),
            F.struct(
                *(F.sum(name).over(group_window).alias(name) for name in sum_columns)
            ).alias("_whole"),
        )
        .filter(F.col("_slices") > 1)
    )
    slice_window = Window.partitionBy(_GROUP, _SLICE).orderBy(*order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partial_sums, final_sums = {}, {}
    for name in sum_columns:
        running_column = f"{name}_running"
        total_column = f"{name}_total"
        partial_sums |= {
            running_column: F.sum(name).over(running_window),
            total_column: F.sum(name).over(total_window),
        }
        final_sums[running_column] = F.col(running_column) + F.coalesce(
            F.col("_earlier")[name], F.lit(0)
        )
        final_sums[total_column] = F.coalesce(
            F.col("_whole")[name], F.col(total_column)
        )
    joined_df = (
        _repartition_by_slice(sliced_df)
        .withColumns(partial_sums)
        .join(F.broadcast(cross_slice_totals_df), [_GROUP, _SLICE], "left")
    )
    return joined_df.withColumns(final_sums).select(*rows.columns, *final_sums)


def preceding(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    values: Mapping[str, str],
    max_rows_per_key: int | None = None,
) -> DataFrame:
    """For each ``output: source`` column pair in ``values``, add the last non-null value from the key's earlier rows.

    Hot keys are range-partitioned into slices; all other keys use a regular window.
    """
    is_hot_key = build_hot_key_condition(rows, keys, max_rows_per_key)
    if is_hot_key is None:
        return rows.withColumns(_last_non_null_before(values, keys, order))

    sliced_df = _assign_slices(rows.filter(is_hot_key), keys, order)
    last_values_df = sliced_df.groupBy(_GROUP, _SLICE).agg(
        *(
            F.max_by(name, F.when(F.col(name).isNotNull(), F.col("_id"))).alias(name)
            for name in set(values.values())
        )
    )
    fill_values = F.struct(
        *(
            last_value.alias(name)
            for name, last_value in _last_non_null_before(
                values, [_GROUP], [_SLICE]
            ).items()
        )
    )
    has_previous_slice = (
        F.row_number().over(Window.partitionBy(_GROUP).orderBy(_SLICE)) > 1
    )
    forward_fill_df = last_values_df.select(
        _GROUP, _SLICE, fill_values.alias("_carried"), has_previous_slice.alias("_kept")
    ).filter("_kept")
    hot_key_df = (
        _repartition_by_slice(sliced_df)
        .withColumns(_last_non_null_before(values, [_GROUP, _SLICE], ["_id"]))
        .join(F.broadcast(forward_fill_df), [_GROUP, _SLICE], "left")
        .select(
            *rows.columns,
            *(F.coalesce(name, F.col("_carried")[name]).alias(name) for name in values),
        )
    )
    return (
        rows.filter(~is_hot_key)
        .withColumns(_last_non_null_before(values, keys, order))
        .unionByName(hot_key_df)
    )


def _last_non_null_before(
    values: Mapping[str, str], keys: Sequence[str], order: Sequence[str | Column]
) -> dict[str, Column]:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return {
        name: F.last(source, ignorenulls=True).over(preceding_window)
        for name, source in values.items()
    }


def _assign_slices(
    rows: DataFrame, group_columns: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Range-partition the rows and add a group key, a slice ID and a row ID that increases in sort order.

    Range boundaries are sampled, so the result is checkpointed before two branches of a plan read it.
    Ties are broken by input partition ID, so even a large set of duplicates can span several slices.
    """
    sort_columns = [*group_columns, *order, "_origin"]
    sorted_df = (
        rows.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
    )
    helper_columns = {
        _GROUP: F.struct(*group_columns) if group_columns else F.lit(0),
        _SLICE: F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    return checkpoint_dataframe(sorted_df.drop("_origin").withColumns(helper_columns))


def _repartition_by_slice(sliced_df: DataFrame) -> DataFrame:
    """Put each slice in its own partition; a window's shuffle could hash or coalesce several into one task."""
    return sliced_df.repartitionById(max(sliced_df.rdd.getNumPartitions(), 1), _SLICE)
