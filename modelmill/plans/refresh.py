"""Streaming jobs that refresh a project's tables between stage runs as new rows arrive in a landing directory."""

from __future__ import annotations

from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from modelmill.operators.changes import ChangeFeed
from modelmill.plans.feature import materialize_view
from modelmill.plans.project import Project
from modelmill.sources.frames import literal_frame
from modelmill.sources.inputs import CATALOG_PREFIX, source_path
from modelmill.sources.partitioning import partition_by_days
from modelmill.streaming import monitors, predictions
from modelmill.streaming.actuals import LateActualsReconciler
from modelmill.streaming.live_view import StreamingFeatureView
from modelmill.streaming.sinks import RefreshConfig
from modelmill.streaming.sources import file_stream

LOG_TABLE = "prediction_log"
BACKLOG_TABLE = "scoring_backlog"
ACCURACY_TABLE = "live_accuracy"
DRIFT_TABLE = "live_drift"
SETTLED_TABLE = "settled_accuracy"


def follow_view(
    project: Project, landing: str, once: bool = False, changes: str | None = None
) -> StreamingQuery:
    """Apply new activity and profile changes to the materialized view so that it matches a full recompute.

    ``landing`` may be the activity source directory itself. Profile updates come from new files in the profile source
    and from the change feed in ``changes``; only the change feed can delete profiles. If the view is not materialized
    yet, it is initialized from the profiles with no activity.
    """
    view = project.config.view
    spark = project.spark
    feed = ChangeFeed(project.config.view.keys)
    profiles, activity = project.view_sources()
    if not project.view_table.exists():
        materialize_view(project, (profiles, literal_frame(spark, [], activity.schema)))
    # On a timestamp tie, an updated source row takes precedence over the row it replaces, but not over a feed change.
    source_updates = feed.initial_state(
        _read_source_stream(project, view.profile.table)
    )
    source_updates = source_updates.withColumn(feed.sequence, F.lit(-(2**63)))
    streaming_view = StreamingFeatureView(view, feed, project.view_table)
    # A streaming query cannot add a source on restart, so use an empty placeholder directory until there is a feed.
    (placeholder_dir := streaming_view.folder / "no_changes").make()
    profile_changes = source_updates.union(
        file_stream(spark, changes or placeholder_dir.path, source_updates.schema)
    )
    refresh = RefreshConfig(
        (streaming_view.folder / "progress").qualified(),
        None if once else f"{view.refresh_minutes} minutes",
    )
    return streaming_view.follow(
        _read_activity_stream(project, landing), profile_changes, refresh
    )


def follow_scores(project: Project, landing: str, once: bool = False) -> StreamingQuery:
    """Score each incoming activity row once with the default model version and append it to the prediction log."""
    config, view = project.config, project.config.view
    if len(view.tie_breakers) != 1:
        raise ValueError(
            "scoring each row once needs a view whose only tie-breaker is the activity's row id"
        )
    return predictions.score_arrivals(
        _read_activity_stream(project, landing),
        _build_refresh_config(
            project, f"{config.model.name}_{LOG_TABLE}", view.refresh_minutes, once
        ),
        config=config,
        profiles=partial(_read_current_profiles, project),
        registry=project.registry,
        row_id=view.tie_breakers[0],
        log=project.model_table(LOG_TABLE, partition_by_days(view.time_column)),
        backlog=project.model_table(BACKLOG_TABLE),
    )


def follow_accuracy(
    project: Project, landing: str, once: bool = False
) -> StreamingQuery:
    """Update accuracy metrics by window and segment as predictions arrive."""
    spec = project.config.monitor
    return monitors.follow_accuracy(
        _read_prediction_stream(project, landing),
        _build_refresh_config(
            project,
            f"{project.config.model.name}_{ACCURACY_TABLE}",
            spec.refresh_minutes,
            once,
        ),
        spec=spec,
        table=project.model_table(ACCURACY_TABLE),
    )


def follow_drift(project: Project, landing: str, once: bool = False) -> StreamingQuery:
    """Update drift metrics against the baseline for incoming predictions, actuals and configured numeric columns."""
    spec = project.config.monitor
    if project.baseline is None:
        raise ValueError("drift needs a baseline_table in the monitor's settings")
    return monitors.follow_drift(
        _read_prediction_stream(project, landing),
        _build_refresh_config(
            project,
            f"{project.config.model.name}_{DRIFT_TABLE}",
            spec.refresh_minutes,
            once,
        ),
        spec=spec,
        baseline=project.baseline.read(),
        columns=list(dict.fromkeys(chain(*spec.pairs, spec.drift_numeric))),
        table=project.model_table(DRIFT_TABLE),
    )


def follow_actuals(
    project: Project, landing: str, once: bool = False
) -> StreamingQuery:
    """Update accuracy metrics by reconciling incoming predictions with actuals arriving in the activity source."""
    view = project.config.view
    spec = project.config.monitor
    table = project.model_table(SETTLED_TABLE)
    return LateActualsReconciler(spec, view.tie_breakers, table.folder, table).follow(
        _read_prediction_stream(project, landing),
        _read_source_stream(project, view.activity.table).withColumnsRenamed(
            view.activity.rename
        ),
        _build_refresh_config(
            project,
            f"{project.config.model.name}_{SETTLED_TABLE}",
            spec.refresh_minutes,
            once,
        ),
    )


REFRESH_JOBS = {
    "view": follow_view,
    "scores": follow_scores,
    "accuracy": follow_accuracy,
    "drift": follow_drift,
    "actuals": follow_actuals,
}


def _read_current_profiles(project: Project) -> DataFrame:
    """Read the current profiles from the streaming view's state, or from the source table if there is no state."""
    view = project.config.view
    feed = ChangeFeed(project.config.view.keys)
    table = project.view_table
    if (
        table.origin
        and (state_table := StreamingFeatureView(view, feed, table).profiles).exists()
    ):
        return feed.live_rows(state_table.read())
    return project.source(view.profile.table)


def _read_source_stream(project: Project, table_name: str) -> DataFrame:
    if project.sources.startswith(CATALOG_PREFIX):
        return project.spark.readStream.table(
            f"{project.sources.removeprefix(CATALOG_PREFIX)}.{table_name}"
        )
    # Spark file streams need a directory or a glob, but a source may be a single file, so convert the path to a glob.
    path = source_path(project.sources, table_name)
    return file_stream(
        project.spark, f"{path[:-1]}[{path[-1]}]", project.source(table_name).schema
    )


def _read_activity_stream(project: Project, landing: str) -> DataFrame:
    return file_stream(
        project.spark,
        landing,
        project.source(project.config.view.activity.table).schema,
    )


def _read_prediction_stream(project: Project, landing: str) -> DataFrame:
    predictions_df = project.predictions.read()
    project.config.monitor.check(predictions_df)
    return file_stream(project.spark, landing, predictions_df.schema)


def _build_refresh_config(
    project: Project, checkpoint_name: str, refresh_minutes: int, once: bool
) -> RefreshConfig:
    interval = None if once else f"{refresh_minutes} minutes"
    return RefreshConfig(
        project.store.stream_checkpoint(checkpoint_name),
        interval,
        project.config.monitor.state_partitions,
    )
