"""Null-safe and skew-aware joins."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelmill.operators.sizing import (
    broadcast_if_small,
    estimate_salt_buckets,
    build_hot_key_condition,
    is_auto_broadcast,
)


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    also: Sequence[Column] = (),
) -> DataFrame:
    """Join on null-safe key equality and any extra conditions in ``also``, keeping the key columns from ``left``."""
    right_key_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_key_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_key_aliases), [*conditions, *also], how
    ).drop(*right_key_aliases.values())


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    join_fn: Callable[
        [DataFrame, DataFrame, list[str], str], DataFrame
    ] = DataFrame.join,
) -> DataFrame:
    """Join a potentially skewed ``df`` to a ``lookup_df`` with few rows per key.

    Hot-key rows avoid a shuffle: they stay in their input partitions, and only the matching subset of
    ``lookup_df`` is broadcast. All other rows use a regular join. This scans ``df`` more than once, so it
    should be materialized or checkpointed.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a lookup is an inner, left, left_semi or left_anti join, not {how}"
        )
    keys = list(keys)
    is_hot_key = (
        None if is_auto_broadcast(lookup_df) else build_hot_key_condition(df, keys)
    )
    if is_hot_key is None:
        return join_fn(df, lookup_df, keys, how)
    hot_joined_df = join_fn(
        df.filter(is_hot_key),
        broadcast_if_small(lookup_df.filter(is_hot_key)),
        keys,
        how,
    )
    return join_fn(df.filter(~is_hot_key), lookup_df, keys, how).unionByName(
        hot_joined_df
    )


def join_many(
    parents: DataFrame, children: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a one-to-many inner join, salting skewed keys if needed. Parent columns come first."""
    salt_buckets = _hot_key_salt_counts(parents, children, keys)
    joined_df = (
        parents.join(children, list(keys))
        if salt_buckets is None
        else _salted_join(parents, children, keys, salt_buckets, "inner")
    )
    return joined_df.select(*parents.columns, *children.drop(*keys).columns)


def left_join_many(
    parents: DataFrame, children: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like ``join_many``, but also keep parents with no matching children.

    In a left join Spark can neither broadcast the parents nor split a skewed partition of the children. Unless the
    join is salted, unmatched parents come from a separate anti join on child keys deduplicated before the shuffle.
    """
    salt_buckets = _hot_key_salt_counts(parents, children, keys)
    columns = [*parents.columns, *children.drop(*keys).columns]
    if salt_buckets is not None:
        # Hot keys have children, so their unmatched parent replicas are salting artifacts and must be dropped.
        joined_df = _salted_join(
            parents,
            children.withColumn("_is_child", F.lit(True)),
            keys,
            salt_buckets,
            "left",
        )
        return joined_df.filter(F.col("_is_child") | (salt_buckets == 1)).select(
            columns
        )
    unmatched_df = parents.join(
        children.select(*keys).distinct(), list(keys), "left_anti"
    )
    return (
        parents.join(children, list(keys))
        .select(columns)
        .unionByName(unmatched_df, allowMissingColumns=True)
    )


def _hot_key_salt_counts(
    parents: DataFrame, children: DataFrame, keys: Sequence[str]
) -> Column | None:
    return (
        None
        if is_auto_broadcast(parents)
        else estimate_salt_buckets(children.dropna(subset=list(keys)), keys)
    )


def _salted_join(
    parents: DataFrame,
    children: DataFrame,
    keys: Sequence[str],
    salt_buckets: Column,
    how: str,
) -> DataFrame:
    """Salt children by input partition ID, replicate each parent per salt bucket, and join on the keys and salt."""
    salted_children = children.withColumn(
        "_salt", F.spark_partition_id() % salt_buckets
    )
    return parents.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_buckets - 1))
    ).join(salted_children, [*keys, "_salt"], how)
