"""Incremental feature table updates. Each batch writes only its delta, and readers always see a consistent snapshot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from modelmill.operators.feature_view import HAS_ACTIVITY, FeatureView
from modelmill.sources.frames import literal_frame
from modelmill.sources.tables import MicroBatch, Table
from modelmill.streaming.sinks import RefreshConfig, for_each_batch, upsert_groups


def follow_activity(
    activity: DataFrame,
    refresh: RefreshConfig,
    *,
    view: FeatureView,
    profiles: DataFrame,
    table: Table,
) -> StreamingQuery:
    """Add a view row for each incoming activity row, deleting an entity's placeholder row on its first activity.

    ``profiles`` is static while the query runs, and activity without a matching profile is dropped. The materialized
    view is never read. If profiles also change, use ``StreamingFeatureView``.
    """
    if not table.exists():
        table.create(
            view.rows(profiles, literal_frame(table.spark, [], activity.schema))
        )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        # Duplicate source rows are kept, so a replay can only be detected by its batch ID.
        if not table.has_applied(batch):
            placeholder_keys_df = batch_df.select(
                *view.keys, F.lit(False).alias(HAS_ACTIVITY)
            )
            table.upsert(
                view.active_rows(profiles, batch_df),
                [*view.keys, HAS_ACTIVITY],
                placeholder_keys_df,
                batch,
            )

    return for_each_batch(activity, process_batch, refresh)


def follow_latest(
    rows: DataFrame,
    refresh: RefreshConfig,
    *,
    keys: Sequence[str],
    recency: Sequence[str],
    table: Table,
) -> StreamingQuery:
    """Maintain the latest row per key, with no lateness limit. ``recency`` must start with the time column.

    The latest rows so far are held in streaming state, so the table is never read for comparison.
    """
    latest_row = F.max_by(F.struct(*rows.columns), F.struct(*recency)).alias("row")
    latest_df = (
        rows.dropna(subset=[*keys, recency[0]])
        .groupBy(*keys)
        .agg(latest_row)
        .select("row.*")
    )
    return upsert_groups(latest_df, table, keys, refresh)
