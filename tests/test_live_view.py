"""Two-source streaming jobs must match a full recompute after every batch, wherever they were interrupted."""

from dataclasses import replace
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from modelmill.cli import main
from modelmill.operators.ranking import latest_per_key
from modelmill.plans.project import Project
from modelmill.queries import streams_sql
from modelmill.queries.common import MONITOR, CUSTOMER_VALUE_CONFIG, VIEW
from modelmill.queries.features import PROFILE_CHANGES
from modelmill.sources.inputs import read_source
from modelmill.sources.schemas import SCHEMAS
from modelmill.sources.tables import Table
from modelmill.streaming.actuals import LateActualsReconciler
from modelmill.streaming.sinks import RefreshConfig
from modelmill.streaming.sources import file_stream
from tests.support import assert_same_rows


@pytest.fixture
def project(folder, store):
    """Return a project with no source data yet."""
    return Project(CUSTOMER_VALUE_CONFIG, (folder / "sources").path, store)


@pytest.fixture
def land(spark, awkward, project):
    """Return a function that appends the given hash buckets (0-2) of a table to the project's sources."""

    def append_buckets(table_name, *buckets):
        df = read_source(spark, awkward, table_name)
        batch_df = df.filter(
            F.pmod(F.hash(df.columns[0]), F.lit(3)).isin(list(buckets))
        )
        batch_df.write.mode("append").parquet(f"{project.sources}/{table_name}.parquet")

    return append_buckets


@pytest.fixture
def stop_after(monkeypatch):
    """Return a function that makes the job fail once, right after the given number of additional commits."""
    commit = Table._commit

    def inject_failure(num_commits):
        counter = count(1)
        monkeypatch.setattr(
            Table,
            "_commit",
            lambda *args: commit(*args) or 1 / (next(counter) - num_commits),
        )

    return inject_failure


def follow(project):
    path_args = ["--landing", f"{project.sources}/purchase_behavior.parquet"]
    path_args += ["--changes", f"{project.sources}/customer_updates.parquet"]
    main(
        [
            "follow",
            "view",
            "--once",
            *path_args,
            "--sources",
            project.sources,
            "--store",
            project.store.root.path,
        ]
    )


def assert_equals_recompute(project):
    (profiles, activity), feed = project.view_sources(), PROFILE_CHANGES
    history_df = feed.history(profiles, project.source("customer_updates"))
    expected_df = VIEW.rows(
        feed.live_rows(
            latest_per_key(history_df, VIEW.keys, [feed.time, feed.sequence])
        ),
        activity,
    )
    assert_same_rows(project.view_table.read().toArrow(), expected_df.toArrow())


def test_late_actuals_update_accuracy_across_restarts(
    spark, project, land, stop_after, sql
):
    def run_stream():
        names = "prediction_log", "purchase_behavior"
        log, behavior = (
            file_stream(spark, f"{project.sources}/{name}.parquet", SCHEMAS[name])
            for name in names
        )
        reconciler = LateActualsReconciler(
            MONITOR, VIEW.tie_breakers, project.metrics.folder, project.metrics
        )
        refresh_config = RefreshConfig(project.store.stream_checkpoint("actuals"))
        reconciler.follow(
            log, behavior.withColumnsRenamed(VIEW.activity.rename), refresh_config
        ).awaitTermination()

    land("prediction_log", 0, 1)
    land("purchase_behavior", 0)
    run_stream()
    land("prediction_log", 2)
    land("purchase_behavior", 1, 2)
    for num_commits in (1, 2):
        stop_after(num_commits)
        with pytest.raises(StreamingQueryException):
            run_stream()
    run_stream()
    assert_same_rows(
        project.metrics.read().toArrow(), sql(streams_sql.SETTLED_ACCURACY)
    )
