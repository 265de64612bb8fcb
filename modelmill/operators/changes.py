"""Idempotent, order-independent merging of change records into keyed tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelmill.functions.rules import any_null
from modelmill.operators.ranking import latest_per_key
from modelmill.session import checkpoint_dataframe
from modelmill.sources.tables import Table

IS_CHANGED = "_is_changed"


def get_affected_keys(
    batch_df: DataFrame, change_column: str, other_column: str, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys in a batch of two interleaved streams. ``IS_CHANGED`` flags keys in ``change_column``."""
    key_exprs = (
        F.coalesce(F.col(change_column)[key], F.col(other_column)[key]).alias(key)
        for key in keys
    )
    return batch_df.groupBy(*key_exprs).agg(
        F.bool_or(F.isnotnull(change_column)).alias(IS_CHANGED)
    )


def upsert_latest(
    table: Table,
    updates_df: DataFrame,
    keys: Sequence[str],
    recency: Sequence[str],
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Upsert the latest row per key into ``table``, and return the resulting rows for the keys in ``updates_df``.

    Only those keys are written, and only their partitions are read. Keys must not be null. New keys are not retracted,
    since every later read would have to shuffle the table to join it with them. Callers that already have the stored
    rows for exactly those keys can pass them as ``existing_df`` to skip reading the table.
    """
    if not table.exists():
        return table.upsert(latest_per_key(updates_df, keys, recency), keys)
    if existing_df is None:
        existing_df = checkpoint_dataframe(
            table.read_near(updates_df).join(
                updates_df.select(*keys).distinct(), list(keys), "left_semi"
            )
        )
    # Null keys never match in the join, so retract them explicitly or they would gain a duplicate on every merge.
    retract_keys_df = existing_df.select(*keys).union(
        updates_df.filter(any_null(keys)).select(*keys)
    )
    return table.upsert(
        latest_per_key(existing_df.unionByName(updates_df), keys, recency),
        keys,
        retract=retract_keys_df,
    )


@dataclass(frozen=True)
class ChangeFeed:
    """Column configuration for a change data capture (CDC) feed in which each record is a full row image.

    The record with the latest ``time`` takes precedence. Ties prefer a change over the initial row, then the higher
    ``sequence``. Deletes are stored as tombstones, so a late-arriving older change cannot undo them.
    """

    keys: Sequence[str]
    time: str = "updated_at"
    sequence: str = "change_id"
    deleted: str = "is_deleted"

    def initial_state(self, initial_df: DataFrame) -> DataFrame:
        """Convert a table's initial rows to the change feed schema."""
        return initial_df.withColumns(
            {self.sequence: F.lit(None).cast("bigint"), self.deleted: F.lit(False)}
        )

    def history(self, initial_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Return the full history of each key: its initial row and all changes."""
        return self.initial_state(initial_df).unionByName(changes_df)

    def merge(
        self, table: Table, changes_df: DataFrame, existing_df: DataFrame | None = None
    ) -> DataFrame:
        """Apply inserts, updates and deletes to the state table, and return the state of the affected keys."""
        return upsert_latest(
            table, changes_df, self.keys, [self.time, self.sequence], existing_df
        )

    def live_rows(self, state_df: DataFrame) -> DataFrame:
        """Return the non-deleted rows in the table's original schema."""
        return state_df.filter(~F.col(self.deleted)).drop(self.sequence, self.deleted)
