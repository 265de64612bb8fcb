"""Packs token pieces into training sequences of a fixed capacity.

Only a histogram of piece lengths is collected to the driver. The plan built from it assigns each piece by its rank in
length order, so a single range shuffle to number the pieces packs the corpus globally rather than per partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelmill.llm.packing_plan import plan_packing, plan_size
from modelmill.operators.ordered import with_row_number
from modelmill.session import checkpoint_dataframe
from modelmill.sources.frames import literal_frame

_PLAN_SCHEMA = (
    "first long, length long, count long, sequence long, each long, offset long"
)


def pack(
    pieces: DataFrame,
    capacity: int,
    *,
    id_column: str = "doc_id",
    groups: int = 512,
    small_shares: Sequence[float] = (1 / 4, 1 / 3),
) -> DataFrame:
    """Add ``sequence_id`` and the ``offset`` in that sequence to ``pieces``, which must have an id and a ``length``.

    Offsets are contiguous from 0. More ``groups`` reduce rounding waste but increase planning time. ``small_shares``
    are candidate small-piece thresholds, as fractions of the capacity; the one needing the fewest sequences is used.

    Ties on length are ordered by id, nulls first, and duplicate rows are all placed. Existing output columns are
    overwritten, and empty input returns no rows. Raises ``ValueError`` if a length is null or outside [1, capacity].
    """
    keys = (
        F.col("length").cast("long"),
        F.col(id_column).alias("id"),
        F.monotonically_increasing_id().alias("serial"),
    )
    rows = checkpoint_dataframe(
        pieces.drop("sequence_id", "offset").select(*keys, F.struct("*").alias("row"))
    )
    counts = dict(
        rows.groupBy(F.when(F.col("length").between(1, capacity), F.col("length")))
        .count()
        .collect()
    )
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )

    placements = sorted(
        min(
            (plan_packing(counts, capacity, groups, share) for share in small_shares),
            key=plan_size,
        )
    )
    starts = accumulate((placement.count for placement in placements), initial=1)
    plan = literal_frame(
        pieces.sparkSession,
        [(start, *placement) for start, placement in zip(starts, placements)],
        _PLAN_SCHEMA,
    )
    return (
        with_row_number(rows, ["length", "id", "serial"], "position")
        .join(F.broadcast(plan), "length")
        .withColumn("rank", F.col("position") - F.col("first"))
        .filter(F.col("rank").between(0, F.col("count") - 1))
        .selectExpr(
            "row.*",
            "sequence + rank div each as sequence_id",
            "offset + rank % each * length as offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, the concatenated ``ids`` and the pieces' start ``offsets``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    grouped = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return grouped.select(
        "sequence_id",
        concatenated_ids.alias("ids"),
        F.col("parts.offset").alias("offsets"),
    )
