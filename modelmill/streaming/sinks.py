"""Streaming sinks that write micro-batches to tables using ``foreachBatch``."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from modelmill.sources.frames import literal_frame
from modelmill.sources.tables import MicroBatch, Table


@dataclass(frozen=True)
class RefreshConfig:
    """Checkpoint, trigger and state settings for a streaming query.

    ``every`` sets a processing-time trigger, such as ``"60 minutes"``. If unset, the query processes the available data
    and stops, which suits scheduled jobs. Either way, restarting from the same ``checkpoint`` resumes the previous run.
    Tables also use that path as the stream ID, so a query that restarts from scratch needs a new path.

    ``state_partitions`` sets the number of state store partitions and defaults to the shuffle partition count. It
    cannot be changed after the first run, so size it for the expected state growth.
    """

    checkpoint: str
    every: str | None = None
    state_partitions: int | None = None


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, MicroBatch], object],
    refresh: RefreshConfig,
    output_mode: str = "append",
    cache: bool = True,
) -> StreamingQuery:
    """Call ``process_batch`` on every micro-batch. Disable ``cache`` if it reads the batch only once.

    Batches are replayed after a failure, so ``process_batch`` must be idempotent.
    """
    # Micro-batches use the query's cloned session, where adaptive query execution may be disabled. A union inherits
    # the session of its left side, so putting this empty DataFrame there restores the caller's settings.
    caller_session_df = literal_frame(stream_df.sparkSession, [], stream_df.schema)

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = caller_session_df.union(batch_df)
        try:
            process_batch(
                batch_df.persist() if cache else batch_df,
                MicroBatch(refresh.checkpoint, batch_id),
            )
        finally:
            batch_df.unpersist()

    if refresh.state_partitions:
        stream_df = _with_shuffle_partitions(stream_df, refresh.state_partitions)
    trigger = (
        {"processingTime": refresh.every} if refresh.every else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", refresh.checkpoint
    )
    return writer.trigger(**trigger).foreachBatch(run_batch).start()


def upsert_groups(
    aggregated_df: DataFrame, table: Table, keys: Sequence[str], refresh: RefreshConfig
) -> StreamingQuery:
    """Upsert a streaming aggregation into ``table``, writing only the groups updated in each batch."""
    table.create_empty(aggregated_df.schema)
    return for_each_batch(
        aggregated_df,
        lambda batch_df, _: table.upsert(batch_df, keys),
        refresh,
        "update",
        cache=False,
    )


def _with_shuffle_partitions(stream_df: DataFrame, num_partitions: int) -> DataFrame:
    """Return the stream in a new session with the given shuffle partition count, leaving the caller's config intact."""
    spark = stream_df.sparkSession
    view_name = f"stream_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for setting, value in (
        spark.conf.getAll | {"spark.sql.shuffle.partitions": num_partitions}
    ).items():
        if isolated_session.conf.isModifiable(setting):
            isolated_session.conf.set(setting, value)
    stream_df.createGlobalTempView(view_name)
    try:
        return isolated_session.readStream.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
