"""Queries that backfill each streaming job from a full source table and return its stored output.

In production the same jobs read ``file_stream`` or any other streaming source.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from modelmill.functions.dates import timestamp_ntz_lit
from modelmill.monitoring.spec import split_first_run
from modelmill.plans.feature import materialize_view
from modelmill.plans.project import Project
from modelmill.queries.common import (
    ACCURACY_COLUMNS,
    KEYS,
    MODEL,
    MONITOR,
    CUSTOMER_VALUE_CONFIG,
    VIEW,
    create_project,
    create_project_with_registry,
    format_gender_metrics,
)
from modelmill.queries.features import PROFILE_CHANGES
from modelmill.sources.partitioning import partition_by_days
from modelmill.sources.schemas import SCHEMAS
from modelmill.streaming import features, monitors, predictions
from modelmill.streaming.actuals import LateActualsReconciler
from modelmill.streaming.live_view import StreamingFeatureView
from modelmill.streaming.sources import (
    ReplaySource,
    assign_batches_out_of_order,
    assign_batches_by_time,
    replay,
)

NUM_BATCHES = 3
ALLOWED_LATENESS = "1 day"
CUTOVER_TIME = datetime(2024, 4, 1)


def feature_view_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the feature view as behaviour snapshots arrive."""
    project = create_project(spark, data_dir)
    table = project.view_table
    job = partial(
        features.follow_activity,
        view=VIEW,
        profiles=project.source("customers"),
        table=table,
    )
    _backfill(project, "purchase_behavior", job)
    return VIEW.features(table.read())


def feature_view_profile_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the feature view from customer inserts, updates and deletes."""
    project = create_project(spark, data_dir)
    materialize_view(project)
    empty_activity = ReplaySource(
        project.source("purchase_behavior").limit(0),
        SCHEMAS["purchase_behavior"],
        F.lit(0),
    )
    streaming_view = StreamingFeatureView(VIEW, PROFILE_CHANGES, project.view_table)
    replay([empty_activity, _feed(project, "customer_updates")], streaming_view.follow)
    return VIEW.features(project.view_table.read())


def feature_view_live_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the feature view as of ``CUTOVER_TIME``, then stream both sources into it in a single refresh."""
    project = create_project(spark, data_dir)
    behavior = _feed(project, "purchase_behavior")
    behavior = behavior._replace(
        arrival=F.when(
            F.col("updated_at") < timestamp_ntz_lit(CUTOVER_TIME), -1
        ).otherwise(behavior.arrival)
    )
    replay(
        [behavior, _feed(project, "customer_updates")],
        start=lambda *streams: StreamingFeatureView(
            VIEW, PROFILE_CHANGES, project.view_table
        ).follow(*streams),
        prepare=lambda initial_df, _: materialize_view(
            project, (project.source("customers"), initial_df)
        ),
    )
    return VIEW.features(project.view_table.read())


def latest_features_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each customer's latest behaviour snapshot, handling late, corrected and duplicate records."""
    project = create_project(spark, data_dir)
    table = project.store.table("latest_behavior")
    job = partial(
        features.follow_latest,
        keys=KEYS,
        recency=["updated_at", "behavior_id"],
        table=table,
    )
    _backfill(project, "purchase_behavior", job)
    latest_df = table.read()
    return latest_df.select(*KEYS, *latest_df.drop(*KEYS).columns)


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming behaviour snapshots with the default version and log one prediction per snapshot."""
    project = create_project_with_registry(spark, data_dir)
    log_table = project.model_table(
        "prediction_log", partition_by_days(VIEW.time_column)
    )
    job = partial(
        predictions.score_arrivals,
        config=CUSTOMER_VALUE_CONFIG,
        profiles=partial(project.source, "customers"),
        registry=project.registry,
        row_id="behavior_id",
        log=log_table,
        backlog=project.model_table("scoring_backlog"),
    )
    _backfill(project, "purchase_behavior", job)
    return log_table.read()


def prediction_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate predictions, and return accepted and quarantined rows with their validation status."""
    project = create_project(spark, data_dir)
    table_names = MONITOR.prediction_table, f"{MODEL.name}_prediction_quarantine"
    accepted, quarantine = (
        project.store.table(name, partition_by_days("scored_at"))
        for name in table_names
    )
    job = partial(
        predictions.ingest_predictions,
        spec=MONITOR,
        entity=VIEW.entity,
        row_id="prediction_id",
        accepted=accepted,
        quarantine=quarantine,
    )
    _backfill(project, "prediction_log", job)
    ingested_df = (
        accepted.read().withColumn("status", F.lit("ok")).unionByName(quarantine.read())
    )
    return ingested_df.select(
        "prediction_id", "scored_at", *KEYS, MONITOR.time, "status"
    )


def monitor_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh daily accuracy metrics, overall and by gender, with no cutoff for late-arriving predictions."""
    project = create_project(spark, data_dir)
    _backfill(
        project,
        "prediction_log",
        partial(monitors.follow_accuracy, spec=MONITOR, table=project.metrics),
    )
    return format_gender_metrics(project.metrics.read(), ["n_rows", *ACCURACY_COLUMNS])


def monitor_late_actuals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute daily accuracy by version whenever a prediction's source snapshot arrives or is corrected."""
    project = create_project(spark, data_dir)
    reconciler = LateActualsReconciler(
        MONITOR, VIEW.tie_breakers, project.metrics.folder, project.metrics
    )
    replay(
        [_feed(project, "prediction_log"), _feed(project, "purchase_behavior")],
        lambda log_df, behavior_df, refresh: reconciler.follow(
            log_df, behavior_df.withColumnsRenamed(VIEW.activity.rename), refresh
        ),
    )
    return project.metrics.read()


def drift_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily drift of predictions and actuals against a stored baseline as predictions arrive."""
    project = create_project(spark, data_dir)
    project.baseline.create(split_first_run(project.source("prediction_log"))[0])
    table = project.store.table(MONITOR.drift_table)
    columns = [MONITOR.prediction, MONITOR.actual]
    job = partial(
        monitors.follow_drift,
        spec=MONITOR,
        baseline=project.baseline.read(),
        columns=columns,
        table=table,
    )
    _backfill(project, "prediction_log", job)
    return table.read()


def best_version_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each model's best version as trial results arrive."""
    project = create_project(spark, data_dir)
    table = project.store.table("best_versions")
    job = partial(
        monitors.follow_best_versions, metric=MODEL.metric, mode=MODEL.mode, table=table
    )
    _backfill(project, "model_runs", job)
    return table.read().drop("n_qualified")


def monitor_closed_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each closed daily window's final accuracy and the number of rows that exceeded ``ALLOWED_LATENESS``.

    Lateness depends on arrival order, so the log is replayed in ``scored_at`` order.
    """
    project = create_project(spark, data_dir)
    log_df = project.source("prediction_log")
    ledger_table = project.model_table("window_ledger")
    job = partial(
        monitors.close_windows,
        spec=MONITOR,
        grace=ALLOWED_LATENESS,
        ledger=ledger_table,
    )
    replay(
        [
            ReplaySource(
                log_df,
                SCHEMAS["prediction_log"],
                assign_batches_by_time(log_df, "scored_at", NUM_BATCHES),
            )
        ],
        job,
    )
    return monitors.get_closed_window_metrics(ledger_table)


def _feed(project: Project, source_name: str) -> ReplaySource:
    source_df = project.source(source_name)
    return ReplaySource(
        source_df,
        SCHEMAS[source_name],
        assign_batches_out_of_order(source_df.columns[0], NUM_BATCHES),
    )


def _backfill(
    project: Project, source_name: str, job: Callable[..., StreamingQuery]
) -> None:
    replay([_feed(project, source_name)], job)
