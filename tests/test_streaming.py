"""Streams restarted after a stop or a post-write failure must produce the same results as a single batch run."""

import math
from dataclasses import replace
from datetime import date, datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from modelmill.monitoring.accuracy import segment_accuracy
from modelmill.monitoring.spec import CLASSIFICATION, PAIR_KEYS, MonitorSpec
from modelmill.plans.project import Project
from modelmill.queries import streams, streams_sql
from modelmill.queries.common import (
    ACCURACY_COLUMNS,
    MONITOR,
    CUSTOMER_VALUE_CONFIG,
    VIEW,
    format_gender_metrics,
)
from modelmill.sources.frames import literal_frame
from modelmill.sources.partitioning import partition_by_days
from modelmill.sources.tables import Table
from modelmill.streaming import features, monitors, predictions
from modelmill.streaming.actuals import LateActualsReconciler
from modelmill.streaming.sinks import RefreshConfig, for_each_batch
from modelmill.streaming.sources import file_stream
from tests.support import assert_same_rows, collect_sorted


@pytest.fixture
def project(awkward, store):
    return Project(CUSTOMER_VALUE_CONFIG, awkward, store)


@pytest.fixture
def deliver(spark, folder, store):
    """Return a helper that appends rows to the landing folder and runs a job on all available data."""

    def run(job, df):
        landing_path = (folder / "landing").path
        df.write.mode("append").parquet(landing_path)
        job(
            file_stream(spark, landing_path, df.schema),
            RefreshConfig(store.stream_checkpoint("job")),
        ).awaitTermination()

    return run


@pytest.fixture
def deliver_with_crash(deliver, monkeypatch):
    """Return a helper that delivers rows in two batches, with duplicates across them.

    The second batch fails after its first commit and is replayed on restart.
    """

    def run(job, df):
        first_df, second_df = split_in_half(df)
        deliver(job, first_df)
        original_commit = Table._commit
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(
                Table, "_commit", lambda *args: original_commit(*args) or 1 / 0
            )
            deliver(job, second_df)
        deliver(job, df.limit(0))

    return run


def split_in_half(df):
    return [
        df.filter(F.col("_metadata.row_index") % 2 == parity).select(df.columns)
        for parity in (0, 1)
    ]


def test_stateful_stream_batches_use_adaptive_query_execution(spark, deliver, capsys):
    def explain_shuffle(batch_df, _):
        shuffled_df = batch_df.repartition(2)
        shuffled_df.collect()
        shuffled_df.explain()

    deliver(
        lambda stream, refresh: for_each_batch(
            stream.distinct(), explain_shuffle, refresh
        ),
        spark.range(3),
    )
    assert "AdaptiveSparkPlan" in capsys.readouterr().out


def test_replayed_batch_does_not_duplicate_view_rows(project, deliver_with_crash, sql):
    profiles_df, activity_df = project.view_sources()
    job = partial(
        features.follow_activity,
        view=VIEW,
        profiles=profiles_df,
        table=project.view_table,
    )
    deliver_with_crash(job, activity_df)
    assert_same_rows(
        VIEW.features(project.view_table.read()).toArrow(),
        sql(streams_sql.VIEW_AFTER_ACTIVITY),
    )


def test_latest_rows_match_batch_result_after_restart(project, deliver_with_crash, sql):
    table = project.store.table("latest")
    job = partial(
        features.follow_latest,
        keys=VIEW.keys,
        recency=["updated_at", "behavior_id"],
        table=table,
    )
    deliver_with_crash(job, project.source("purchase_behavior"))
    expected = sql(streams_sql.LATEST_BEHAVIOR)
    assert_same_rows(table.read().select(expected.column_names).toArrow(), expected)


def test_best_versions_match_batch_result_after_restart(
    project, deliver_with_crash, sql
):
    table = project.store.table("best")
    job = partial(
        monitors.follow_best_versions,
        metric=CUSTOMER_VALUE_CONFIG.model.metric,
        mode=CUSTOMER_VALUE_CONFIG.model.mode,
        table=table,
    )
    deliver_with_crash(job, project.source("model_runs"))
    assert_same_rows(
        table.read().drop("n_qualified").toArrow(),
        sql(streams_sql.CURRENT_BEST_VERSIONS),
    )


def test_state_partitions_apply_without_changing_session_config(spark, folder):
    observed = []
    conf_key = "spark.sql.shuffle.partitions"
    spark.range(50).write.parquet((folder / "landing").path)
    stream = file_stream(spark, (folder / "landing").path, "id long").distinct()
    refresh = RefreshConfig((folder / "progress").path, state_partitions=11)
    query = for_each_batch(
        stream,
        lambda batch_df, _: observed.append(
            (batch_df.count(), spark.conf.get(conf_key))
        ),
        refresh,
    )
    query.awaitTermination()
    assert (
        observed == [(50, "8")]
        and sum(map(str.isdigit, (folder / "progress" / "state" / "0").names())) == 11
    )


@pytest.mark.parametrize("job", ["activity", "latest"])
def test_micro_batch_does_not_read_target_table(project, deliver, monkeypatch, job):
    (profiles_df, activity_df), table = project.view_sources(), project.store.table(
        "kept"
    )
    jobs = {
        "activity": partial(
            features.follow_activity, view=VIEW, profiles=profiles_df, table=table
        ),
        "latest": partial(
            features.follow_latest, keys=VIEW.keys, recency=["updated_at"], table=table
        ),
    }
    monkeypatch.setattr(Table, "_rows", lambda *_: pytest.fail("the table was read"))
    for batch_df in split_in_half(activity_df):
        deliver(jobs[job], batch_df)


def test_ingest_is_exactly_once_after_crash_between_table_writes(
    project, deliver_with_crash
):
    log_df, accepted, quarantine = project.source("prediction_log"), *map(
        project.store.table, ("accepted", "quarantine")
    )
    job = partial(
        predictions.ingest_predictions,
        spec=MONITOR,
        entity="customer",
        row_id="prediction_id",
    )
    deliver_with_crash(partial(job, accepted=accepted, quarantine=quarantine), log_df)
    assert_same_rows(
        accepted.read().union(quarantine.read().drop("status")).toArrow(),
        log_df.distinct().toArrow(),
    )


def test_monitor_counts_replayed_batch_once(project, deliver_with_crash, sql):
    job = partial(monitors.follow_accuracy, spec=MONITOR, table=project.metrics)
    deliver_with_crash(job, project.source("prediction_log"))
    metrics_df = format_gender_metrics(
        project.metrics.read(), ["n_rows", *ACCURACY_COLUMNS]
    )
    assert_same_rows(metrics_df.toArrow(), sql(streams_sql.CURRENT_ACCURACY))


def test_rows_are_backlogged_until_default_version_exists_then_scored_once(
    project, deliver, sql
):
    (profiles_df, activity_df), log, backlog = project.view_sources(), *map(
        project.store.table, ("log", "backlog")
    )
    job = partial(
        predictions.score_arrivals,
        config=CUSTOMER_VALUE_CONFIG,
        profiles=lambda: profiles_df,
        registry=project.registry,
    )
    job = partial(job, row_id="behavior_id", log=log, backlog=backlog)
    first_df, second_df = split_in_half(activity_df)
    deliver(job, first_df)
    assert log.read().isEmpty()
    project.registry.attach(project.sources)
    deliver(job, second_df)
    unmatched_df = activity_df.dropna(subset="customer_id").join(
        profiles_df, "customer_id", "left_anti"
    )
    assert collect_sorted(backlog.read().select("behavior_id")) == collect_sorted(
        unmatched_df.select("behavior_id").distinct()
    )
    assert_same_rows(log.read().toArrow(), sql(streams_sql.SCORED_SNAPSHOTS))


def test_rows_with_late_arriving_profiles_are_scored_across_restart(
    project, deliver_with_crash, sql
):
    (profiles_df, activity_df), backlog = project.view_sources(), project.store.table(
        "backlog"
    )
    log = project.store.table("log", partition_by_days(VIEW.time_column, 30))

    def get_available_profiles():
        """Return about half of the customer profiles for the first batch, and all of them afterwards."""
        has_backlog = backlog.exists() and not backlog.read().isEmpty()
        return (
            profiles_df if has_backlog else profiles_df.filter("hash(customer_id) > 0")
        )

    project.registry.attach(project.sources)
    job = partial(
        predictions.score_arrivals,
        config=CUSTOMER_VALUE_CONFIG,
        profiles=get_available_profiles,
        registry=project.registry,
    )
    deliver_with_crash(
        partial(job, row_id="behavior_id", log=log, backlog=backlog), activity_df
    )
    assert_same_rows(log.read().toArrow(), sql(streams_sql.SCORED_SNAPSHOTS))


def test_window_closes_once_after_grace_period_and_counts_late_rows(
    spark, store, deliver
):
    ledger = store.table("ledger")
    job = partial(monitors.close_windows, spec=MONITOR, grace="1 day", ledger=ledger)

    def run_batch(*events):
        rows = [
            (datetime(2024, 3, day, hour), 10.0, 10.0 + error)
            for day, hour, error in events
        ]
        schema = "behavior_updated_at timestamp_ntz, monthly_customer_value double, prediction double"
        deliver(job, literal_frame(spark, rows, schema))
        return collect_sorted(
            monitors.get_closed_window_metrics(ledger).select(
                "window_date", "n_rows", "mae", "n_late"
            )
        )

    assert run_batch((5, 0, 1), (6, 23, 0)) == []
    assert run_batch((5, 23, 3), (7, 1, 0)) == [(date(2024, 3, 5), 2, 2.0, 0)]
    assert run_batch((5, 9, 50), (2, 0, 50)) == [
        (date(2024, 3, 2), 0, None, 1),
        (date(2024, 3, 5), 2, 2.0, 1),
    ]


def test_classifier_windows_close_per_prediction_actual_pair(spark, store, deliver):
    spec = MonitorSpec(
        "at",
        [],
        "left",
        predictions=["old", "new"],
        actuals=["left"] * 2,
        task=CLASSIFICATION,
    )
    ledger = store.table("ledger")
    schema = "at timestamp_ntz, left long, old double, new double"
    job = partial(monitors.close_windows, spec=spec, grace="1 day", ledger=ledger)

    def run_batch(*days):
        deliver(
            job,
            literal_frame(
                spark, [(datetime(2024, 3, day), 1, 0.25, 0.75) for day in days], schema
            ),
        )
        return collect_sorted(
            monitors.get_closed_window_metrics(ledger).select(
                *PAIR_KEYS, "n_rows", "accuracy", "n_late"
            )
        )

    assert run_batch() == []
    assert run_batch(5, 5, 7) == [
        ("new", "left", 2, 1.0, 0),
        ("old", "left", 2, 0.0, 0),
    ]
    assert run_batch(5) == [("new", "left", 2, 1.0, 1), ("old", "left", 2, 0.0, 1)]


def test_late_labels_update_classification_metrics(spark, folder, store, deliver):
    spec = MonitorSpec("at", ["id"], "left", task=CLASSIFICATION, by_version=False)
    metrics = store.table("metrics")
    event_time = datetime(2024, 3, 5)
    schema = "id long, at timestamp_ntz, left long"
    log_df = literal_frame(
        spark,
        [(row_id, event_time, None, 0.8) for row_id in range(4)],
        f"{schema}, prediction double",
    )
    log_df.write.parquet((folder / "log").path)
    log_stream = file_stream(spark, (folder / "log").path, log_df.schema)
    job = partial(
        LateActualsReconciler(spec, [], metrics.folder, metrics).follow, log_stream
    )
    deliver(
        job,
        literal_frame(
            spark, [(0, event_time, 1), (1, event_time, 0), (2, event_time, 7)], schema
        ),
    )
    (metrics_row,) = collect_sorted(
        metrics.read().select("n_rows", "n_scored", "accuracy", "log_loss")
    )
    assert metrics_row == pytest.approx((4, 2, 0.5, -math.log(0.8 * 0.2) / 2))


def test_closed_windows_count_all_on_time_and_late_rows(spark, awkward, sql):
    closed_windows = streams.monitor_closed_windows_stream(spark, awkward).collect()
    counts_by_day = {row.window_date: row.n_rows + row.n_late for row in closed_windows}
    expected_sql = """
        select behavior_updated_at::date as day, count(*) as n from prediction_log
        where day + 2 <= (select max(behavior_updated_at) from prediction_log) group by all"""
    assert counts_by_day == {
        row["day"]: row["n"] for row in sql(expected_sql).to_pylist()
    }
