"""Recompute accuracy metrics when actuals for logged predictions arrive or are corrected, with no lateness limit.

A stream-stream join would need unbounded state for both sides. Instead, both are stored in tables partitioned by the
event time that a prediction shares with its snapshot, and each batch reads and rewrites only the affected periods.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from modelmill.monitoring.spec import VERSION, WINDOW, MonitorSpec
from modelmill.operators.changes import IS_CHANGED, upsert_latest, get_affected_keys
from modelmill.operators.joins import lookup_join
from modelmill.session import checkpoint_dataframe
from modelmill.sources.files import Folder
from modelmill.sources.partitioning import partition_by_days
from modelmill.sources.tables import MicroBatch, Table
from modelmill.streaming.sinks import RefreshConfig, for_each_batch
from modelmill.streaming.sources import multiplex_streams, demultiplex_batch

RECONCILED_ACTUAL = "settled_actual"

_WINDOWS_PER_PARTITION = 7


class LateActualsReconciler:
    """Maintains the latest ``actuals`` and the ``predictions``, with logged and reconciled actuals, under ``folder``.

    Snapshots match predictions on IDs and event time. If several match, the highest by ``tie_breakers`` is used, even
    if its actual is null. Unmatched predictions fall back to the logged actual. The spec's task determines the metrics.
    """

    def __init__(
        self,
        spec: MonitorSpec,
        tie_breakers: Sequence[str],
        folder: Folder,
        metrics: Table,
    ):
        self._spec = spec
        self._tie_breakers = list(tie_breakers)
        self._metrics = metrics
        self._identity = [*spec.ids, spec.time]
        self._groups = [VERSION] if spec.by_version else []
        partitioning = partition_by_days(
            spec.time, _WINDOWS_PER_PARTITION * spec.window_days
        )
        self.actuals, self.predictions = (
            Table(folder / name, partitioning) for name in ("actuals", "predictions")
        )

    def follow(
        self, predictions: DataFrame, snapshots: DataFrame, refresh: RefreshConfig
    ) -> StreamingQuery:
        """Start reconciling the two streams. Both must use the same ID, time and actual column names."""
        spec = self._spec
        logged_df = predictions.select(
            *self._identity, *self._groups, spec.prediction, spec.actual
        )
        actuals_df = snapshots.select(
            *self._identity,
            *self._tie_breakers,
            F.col(spec.actual).alias(RECONCILED_ACTUAL),
        )
        reconciled_df = logged_df.withColumn(RECONCILED_ACTUAL, F.col(spec.actual))
        self.actuals.create_empty(actuals_df.schema)
        self.predictions.create_empty(reconciled_df.schema)
        self._metrics.create_empty(self._accuracy(reconciled_df).schema)
        multiplexed_df = multiplex_streams(
            logged=logged_df, known=actuals_df.dropna(subset=self._identity)
        )
        return for_each_batch(multiplexed_df, self._apply, refresh)

    def _apply(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        spec = self._spec
        join_keys = self._identity
        new_actuals_df = demultiplex_batch(batch_df, "known")
        affected_keys_df = get_affected_keys(batch_df, "known", "logged", join_keys)
        windows_df = checkpoint_dataframe(
            spec.windowed(affected_keys_df).select(WINDOW).distinct()
        )
        # Windows never span partitions, so their start dates prune to the same partitions as the batch's event times.
        window_starts_df = windows_df.withColumnRenamed(WINDOW, spec.time)
        # Read the stored actuals once for both the merge and the lookup for incoming predictions.
        stored_actuals_df = checkpoint_dataframe(
            self.actuals.read_near(window_starts_df).join(affected_keys_df, join_keys)
        )
        previous_df = stored_actuals_df.filter(IS_CHANGED).drop(IS_CHANGED)
        unchanged_df = stored_actuals_df.filter(~F.col(IS_CHANGED))
        upserted_df = upsert_latest(
            self.actuals,
            new_actuals_df,
            join_keys,
            [*self._tie_breakers, RECONCILED_ACTUAL],
            previous_df,
        )
        # Duplicate log rows all count, so a replay can only be detected by its batch ID.
        if not self.predictions.has_applied(batch):
            latest_actuals_df = upserted_df.withColumn(
                IS_CHANGED, F.lit(True)
            ).unionByName(unchanged_df)
            self._settle(
                self.predictions.read_near(new_actuals_df),
                demultiplex_batch(batch_df, "logged"),
                latest_actuals_df,
                batch,
            )
        accuracy_df = self._accuracy(self.predictions.read_near(window_starts_df))
        self._metrics.upsert(
            accuracy_df.join(windows_df, WINDOW, "left_semi"), [WINDOW]
        )

    def _settle(
        self,
        stored_df: DataFrame,
        incoming_df: DataFrame,
        actuals_df: DataFrame,
        batch: MicroBatch,
    ) -> None:
        """Reconcile incoming predictions, and stored ones with a snapshot in this batch, in a single join."""
        join_keys = self._identity
        is_new = F.col("_is_new")
        existing_df = stored_df.drop(RECONCILED_ACTUAL).withColumn(
            "_is_new", F.lit(False)
        )
        candidates_df = existing_df.unionByName(
            incoming_df.withColumn("_is_new", F.lit(True))
        )
        joined_df = lookup_join(
            candidates_df,
            actuals_df.select(*join_keys, RECONCILED_ACTUAL, IS_CHANGED),
            join_keys,
            "left",
        )
        actual = F.when(F.isnull(IS_CHANGED), F.col(self._spec.actual)).otherwise(
            F.col(RECONCILED_ACTUAL)
        )
        reconciled_df = checkpoint_dataframe(
            joined_df.filter(is_new | F.col(IS_CHANGED))
            .withColumn(RECONCILED_ACTUAL, actual)
            .drop(IS_CHANGED)
        )
        # Most snapshots match no stored prediction, so write deletes only for the keys of updated rows.
        self.predictions.upsert(
            reconciled_df.drop("_is_new"),
            join_keys,
            reconciled_df.filter(~is_new),
            batch,
        )

    def _accuracy(self, reconciled_df: DataFrame) -> DataFrame:
        errors = replace(self._spec.errors, actual=RECONCILED_ACTUAL)
        logged_actual = F.col(self._spec.actual)
        n_rows, n_scored = errors.counts()
        n_filled = F.count_if(
            logged_actual.isNull() & F.isnotnull(RECONCILED_ACTUAL)
        ).alias("n_filled")
        n_corrected = F.count_if(logged_actual != F.col(RECONCILED_ACTUAL)).alias(
            "n_corrected"
        )
        grouped = self._spec.windowed(reconciled_df).groupBy(WINDOW, *self._groups)
        return grouped.agg(n_rows, n_filled, n_corrected, n_scored, *errors.metrics())
