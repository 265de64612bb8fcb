"""Monitors and leaderboards as streaming aggregations.

Predictions are windowed by the event time of the scored snapshot, which can be months old. The update-mode monitors
therefore use no watermark; their state is a few aggregates per window and segment, regardless of row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from modelmill.functions.dates import utc_date, ntz_to_utc_timestamp
from modelmill.monitoring.accuracy import pair_accuracy, segment_accuracy
from modelmill.monitoring.drift import NumericDrift
from modelmill.monitoring.spec import PAIR_KEYS, WINDOW, MonitorSpec
from modelmill.operators.reshape import SEGMENT_KEYS
from modelmill.registry.runs import best_versions
from modelmill.sources.tables import Table
from modelmill.streaming.sinks import RefreshConfig, for_each_batch, upsert_groups


def follow_accuracy(
    predictions: DataFrame, refresh: RefreshConfig, *, spec: MonitorSpec, table: Table
) -> StreamingQuery:
    """Maintain accuracy per window and segment, and per prediction/actual pair if the spec has column lists."""
    if spec.predictions:
        return upsert_groups(
            pair_accuracy(predictions, spec),
            table,
            [*PAIR_KEYS, WINDOW, *SEGMENT_KEYS],
            refresh,
        )
    return upsert_groups(
        segment_accuracy(predictions, spec), table, [WINDOW, *SEGMENT_KEYS], refresh
    )


def follow_drift(
    predictions: DataFrame,
    refresh: RefreshConfig,
    *,
    spec: MonitorSpec,
    baseline: DataFrame,
    columns: Sequence[str],
    table: Table,
) -> StreamingQuery:
    """Maintain per-window drift metrics against a fixed baseline."""
    drift_df = NumericDrift(baseline, columns).by_window(predictions, spec)
    return upsert_groups(drift_df, table, [WINDOW, "column_name"], refresh)


def follow_best_versions(
    runs: DataFrame, refresh: RefreshConfig, *, metric: str, mode: str, table: Table
) -> StreamingQuery:
    """Update each model's best version as trial results arrive."""
    return upsert_groups(
        best_versions(runs, metric, mode), table, ["model_name"], refresh
    )


def close_windows(
    predictions: DataFrame,
    refresh: RefreshConfig,
    *,
    spec: MonitorSpec,
    grace: str,
    ledger: Table,
) -> StreamingQuery:
    """Emit each window's accuracy once and evict its state when the maximum event time is ``grace`` past its end.

    The watermark silently drops late rows. To track them, every row also bypasses the aggregation, and ``ledger``
    records arrival counts per window in the same commit. Read it with ``get_closed_window_metrics``. If the spec has
    column lists, each row also identifies its prediction/actual pair.
    """
    errors, pair_keys = spec.errors, ()
    if spec.predictions:
        predictions, errors, pair_keys = (
            spec.by_pair(predictions),
            spec.pair_errors,
            PAIR_KEYS,
        )
    timestamped_df = spec.windowed(predictions).withColumn(
        "_instant", ntz_to_utc_timestamp(F.col(spec.time))
    )
    closed_windows_df = (
        timestamped_df.withWatermark("_instant", grace)
        .groupBy(*pair_keys, F.window("_instant", f"{spec.window_days} days"))
        .agg(F.struct(*errors.counts(), *errors.metrics()).alias("final"))
        .select(*pair_keys, utc_date(F.col("window.start")).alias(WINDOW), "final")
    )

    def build_ledger_entries(events_df: DataFrame, batch_id: int) -> DataFrame:
        n_arrived = F.count_if(F.col("final").isNull()).alias("n_arrived")
        aggregated_df = events_df.groupBy(*pair_keys, WINDOW).agg(
            n_arrived, F.first("final", ignorenulls=True).alias("final")
        )
        return aggregated_df.withColumn("batch", F.lit(batch_id).cast("bigint"))

    combined_df = closed_windows_df.unionByName(
        timestamped_df.select(*pair_keys, WINDOW), allowMissingColumns=True
    )
    ledger.create_empty(build_ledger_entries(combined_df, 0).schema)
    return for_each_batch(
        combined_df,
        lambda batch_df, batch: ledger.upsert(
            build_ledger_entries(batch_df, batch.number), ["batch"]
        ),
        refresh,
    )


def get_closed_window_metrics(ledger: Table) -> DataFrame:
    """Return each closed window's final accuracy and ``n_late``, the number of rows that arrived after it closed.

    Windows close in order, so a window that was never emitted but precedes an emitted one received only late rows.
    """
    ledger_df = ledger.read()
    keys = [name for name in (*PAIR_KEYS, WINDOW) if name in ledger_df.columns]
    last_closed_window = (
        ledger_df.filter(F.col("final").isNotNull()).agg(F.max(WINDOW)).scalar()
    )
    windows_df = (
        ledger_df.filter(F.col(WINDOW) <= last_closed_window)
        .groupBy(keys)
        .agg(
            F.sum("n_arrived").alias("n_arrived"),
            F.first("final", ignorenulls=True).alias("final"),
        )
        .select(*keys, "final.*", "n_arrived")
        .fillna(0, ["n_rows", "n_scored"])
    )
    return windows_df.withColumn("n_late", F.col("n_arrived") - F.col("n_rows")).drop(
        "n_arrived"
    )
