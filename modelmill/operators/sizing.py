"""Size estimation and hot key detection for choosing between equivalent query plans."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelmill.session import checkpoint_dataframe

MAX_BROADCAST_BYTES = 64 << 20
# Per-row memory overhead in a broadcast table, excluding the values.
ROW_OVERHEAD_BYTES = 48

# Keys with at most this many rows never need skew handling.
MAX_ROWS_PER_KEY = 250_000
# Expected sample size for a key at the row limit, enough to estimate its count to within about five percent.
_SAMPLED_ROWS_PER_KEY = 400
_STORED_BYTES_PER_ROW = 16
_MIN_SPLIT_BYTES = 4 << 20


def fits_broadcast(row_count: int, value_bytes: int) -> bool:
    return row_count * ROW_OVERHEAD_BYTES + value_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize and measure ``df``, and add a broadcast hint if it fits; otherwise a join shuffles it.

    Adaptive query execution would also find the size, but only after it starts shuffling the large side.
    """
    if is_auto_broadcast(df):
        return df
    df = checkpoint_dataframe(df)
    return F.broadcast(df) if is_small(df) else df


def is_small(df: DataFrame) -> bool:
    """Scan ``df`` and return whether it is small enough to broadcast."""
    row_count, value_bytes = df.agg(
        F.count("*"), F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()
    return fits_broadcast(row_count, value_bytes or 0)


def is_auto_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within Spark's auto-broadcast join threshold."""
    return _estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a source across all cores if it is too small for one split per core. Larger ones are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if _estimated_bytes(df) < parallelism * _MIN_SPLIT_BYTES
        else df
    )


def build_hot_key_condition(
    df: DataFrame, keys: Sequence[str], max_rows_per_key: int | None = None
) -> Column | None:
    """Return a predicate on ``keys`` that matches the hot keys of ``df``, or None if there are none."""
    salt_buckets = _estimate_salt_buckets_by_hash(
        df, keys, max_rows_per_key or MAX_ROWS_PER_KEY
    )
    return _key_hash(df, keys).isin(list(salt_buckets)) if salt_buckets else None


def estimate_salt_buckets(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression for each key's salt bucket count (1 for non-hot keys), or None if no key is hot."""
    salt_buckets = _estimate_salt_buckets_by_hash(df, keys, MAX_ROWS_PER_KEY)
    bucket_map = F.from_json(F.lit(json.dumps(salt_buckets)), "map<string, int>")
    key_hash = _key_hash(df, keys)
    return (
        F.when(
            key_hash.isin(list(salt_buckets)), bucket_map[key_hash.cast("string")]
        ).otherwise(1)
        if salt_buckets
        else None
    )


def _estimate_salt_buckets_by_hash(
    df: DataFrame, keys: Sequence[str], max_rows_per_key: int
) -> dict[int, int]:
    """Map each hot key's hash to its salt bucket count: its row count divided by the hot key threshold, rounded up.

    A key is hot if it exceeds ``max_rows_per_key`` and would fill over half an average shuffle partition, so there
    are fewer than two hot keys per partition. Counts are estimated from a sample of the key columns.
    """
    if (
        df.isStreaming
        or _estimated_bytes(df) < max_rows_per_key * _STORED_BYTES_PER_ROW
    ):
        return {}
    max_hot_keys = 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_df = df.select(*keys).sample(
        min(1.0, _SAMPLED_ROWS_PER_KEY / max_rows_per_key), seed=0
    )
    hashes_df = sample_df.select(_key_hash(df, keys).alias("hash"))
    counts = dict(
        hashes_df.rollup("hash").count().orderBy(F.desc("count")).take(max_hot_keys + 1)
    )
    threshold = max(
        min(max_rows_per_key, _SAMPLED_ROWS_PER_KEY), counts.pop(None, 0) / max_hot_keys
    )
    return {
        key_hash: math.ceil(count / threshold)
        for key_hash, count in counts.items()
        if count > threshold
    }


def _key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the keys after casting to their types in ``df``, so hashes match across tables with different key types."""
    return F.xxhash64(*(F.col(key).try_cast(df.schema[key].dataType) for key in keys))


def _estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and does not trigger a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
