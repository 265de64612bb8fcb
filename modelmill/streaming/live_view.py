"""Incrementally maintain a materialized feature view so it matches a full recompute as profiles and activity change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from modelmill.functions.rules import any_null
from modelmill.operators.changes import IS_CHANGED, ChangeFeed, get_affected_keys
from modelmill.operators.feature_view import HAS_ACTIVITY, FeatureView
from modelmill.operators.joins import lookup_join
from modelmill.operators.sizing import broadcast_if_small
from modelmill.session import checkpoint_dataframe
from modelmill.sources.frames import literal_frame
from modelmill.sources.origin import Origin, file_identity, rows_of_files
from modelmill.sources.tables import MicroBatch, Table
from modelmill.streaming.sinks import RefreshConfig, for_each_batch
from modelmill.streaming.sources import multiplex_streams, demultiplex_batch


class StreamingFeatureView:
    """Applies streaming updates to a view materialized by the feature stage.

    Two state tables share the view's bucketing: ``profiles`` holds the latest state of each profile, including
    tombstones, and ``waiting`` buffers activity with no matching profile. Every activity row is in the view or the
    buffer, so the sources are never rescanned. State is scoped to one materialization and resets after a recompute.
    """

    def __init__(self, view: FeatureView, feed: ChangeFeed, table: Table):
        if table.origin is None:
            raise FileNotFoundError(
                f"the feature stage has not stored the view {view.name} yet"
            )
        self._view = view
        self._feed = feed
        self._table = table
        self._origin = table.origin
        self.folder = table.folder / "refreshes" / table.origin
        self.profiles, self.waiting = (
            Table(self.folder / name, view.partitioning)
            for name in ("profiles", "waiting")
        )

    def follow(
        self, activity: DataFrame, changes: DataFrame, refresh: RefreshConfig
    ) -> StreamingQuery:
        """Start updating the view from an activity file stream and a profile change stream.

        The activity stream may include files the view was built from; rows already processed are skipped. The source
        must be append-only: files may be added but never rewritten.
        """
        view = self._view
        spark = self._table.spark
        origin = Origin.of(self._table)
        self._take_over(origin, activity, changes)
        processed_files_df = literal_frame(
            spark, zip(origin.activity_files), "_file string"
        )
        processed_files_df = broadcast_if_small(
            processed_files_df.select(file_identity("_file").alias("_held"))
        )
        is_processed = (F.col("_file") == F.col("_held")) & origin.is_in_time(
            view.source_time_column
        )

        def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
            if self._table.origin != self._origin:
                raise RuntimeError(
                    f"the view {view.name} was computed anew; start its refresh again"
                )
            self._apply(batch_df, batch)

        with_file_df = activity.select(
            *view.activity_columns, file_identity("_metadata.file_path").alias("_file")
        )
        # Each batch is cached and read many times, so drop already processed rows and the file name column first.
        new_activity_df = (
            with_file_df.dropna(subset=list(view.keys))
            .join(processed_files_df, is_processed, "left_anti")
            .drop("_file")
        )
        return for_each_batch(
            multiplex_streams(activity=new_activity_df, change=changes),
            process_batch,
            refresh,
        )

    def _take_over(
        self, origin: Origin, activity: DataFrame, changes: DataFrame
    ) -> None:
        spark = self._table.spark
        keys = list(self._view.keys)
        if not self.profiles.exists():
            initial_profiles_df = rows_of_files(
                spark, origin.profile_files, self._feed.live_rows(changes).schema
            )
            self.profiles.create(self._feed.initial_state(initial_profiles_df))
        if not self.waiting.exists():
            initial_activity_df = rows_of_files(
                spark, origin.activity_files, activity.schema
            ).select(self._view.activity_columns)
            initial_activity_df = initial_activity_df.dropna(subset=keys).filter(
                origin.is_in_time(self._view.source_time_column)
            )
            self.waiting.create(
                lookup_join(
                    initial_activity_df,
                    self._table.read().select(keys).distinct(),
                    keys,
                    "left_anti",
                )
            )

    def _apply(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        """Apply a micro-batch. Rows are added to one table before being deleted from the other, so retries are safe."""
        view = self._view
        feed = self._feed
        keys = list(self._view.keys)
        affected_keys_df, changed_df, unchanged_df = self._merge_profiles(batch_df)
        changed_keys_df = changed_df.select(keys)
        live_keys_df = feed.live_rows(changed_df).select(keys)
        ready_df = checkpoint_dataframe(
            lookup_join(
                self.waiting.read_near(live_keys_df), live_keys_df, keys, "left_semi"
            )
        )
        if not self._table.has_applied(batch):
            profiles_df = feed.live_rows(
                unchanged_df.unionByName(changed_df.filter(~any_null(keys)))
            )
            existing_df = lookup_join(
                view.activity_of(self._table.read_near(changed_keys_df)),
                changed_keys_df,
                keys,
                "left_semi",
            )
            activity_df = checkpoint_dataframe(
                existing_df.union(demultiplex_batch(batch_df, "activity"))
            )
            if not self.waiting.has_applied(batch):
                self.waiting.append(
                    lookup_join(
                        activity_df, profiles_df.select(keys), keys, "left_anti"
                    ),
                    batch,
                )
            stale_keys_df = affected_keys_df.withColumn(
                HAS_ACTIVITY, F.lit(False)
            ).union(changed_keys_df.withColumn(HAS_ACTIVITY, F.lit(True)))
            self._table.upsert(
                view.rows(profiles_df, activity_df.union(ready_df)),
                [*keys, HAS_ACTIVITY],
                stale_keys_df,
                batch,
            )
        if not ready_df.isEmpty():
            self.waiting.upsert(ready_df.limit(0), keys, retract=ready_df)

    def _merge_profiles(
        self, batch_df: DataFrame
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Upsert profile changes. Return the batch's keys and their changed and unchanged profile states.

        The stored profiles are read once for both the merge and the lookup for incoming activity.
        """
        keys = list(self._view.keys)
        affected_keys_df = get_affected_keys(batch_df, "change", "activity", keys)
        profiles_df = self.profiles.read_near(affected_keys_df)
        joined_df = checkpoint_dataframe(
            affected_keys_df.join(
                profiles_df.withColumn("_is_stored", F.lit(True)), keys, "left"
            )
        )
        stored_df = joined_df.filter("_is_stored")
        is_changed = F.col(IS_CHANGED)
        previous_df, unchanged_df = (
            stored_df.filter(condition).select(profiles_df.columns)
            for condition in (is_changed, ~is_changed)
        )
        return (
            joined_df.select(keys),
            self._feed.merge(
                self.profiles, demultiplex_batch(batch_df, "change"), previous_df
            ),
            unchanged_df,
        )
