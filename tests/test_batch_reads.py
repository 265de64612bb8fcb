"""Test that each micro-batch reads a stored table at most once and handles edge-case rows consistently."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.types import StructType

from modelmill.monitoring.spec import MonitorSpec
from modelmill.queries.common import VIEW
from modelmill.sources.frames import literal_frame
from modelmill.sources.tables import Table
from modelmill.streaming.actuals import RECONCILED_ACTUAL, LateActualsReconciler
from modelmill.streaming.sources import ReplaySource, replay
from tests.support import sort_rows, collect_sorted


@pytest.fixture
def reads(monkeypatch):
    """Count reads of stored tables by table name."""
    counts, original_read = Counter(), Table._rows

    def read_spy(table, *args):
        counts[table.folder.path.rpartition("/")[2]] += 1
        return original_read(table, *args)

    monkeypatch.setattr(Table, "_rows", read_spy)
    return counts


def create_replay_source(spark, schema, columns, rows):
    """Build a replay source from ``(batch, *columns)`` rows, filling all other columns with null."""
    batch_schema = StructType.fromDDL(f"batch int, {schema}")
    records = (dict(zip(["batch", *columns], row, strict=True)) for row in rows)
    history_df = literal_frame(
        spark, (map(row.get, batch_schema.names) for row in records), batch_schema
    ).coalesce(1)
    return ReplaySource(history_df, schema, history_df["batch"])


@pytest.mark.parametrize("window_days", [1, 3])
def test_late_actuals_are_read_once_per_batch(spark, store, reads, window_days):
    july = datetime(2024, 7, 3, 23)
    pre_epoch = datetime(1969, 12, 31, 12)
    schema = "id int, at timestamp_ntz, y double"
    columns = ["id", "at", "y"]
    log = [
        (0, 1, july, None),
        (0, 1, july, None),
        (0, 2, july, 2.0),
        (0, None, july, 3.0),
        (0, 1, None, 4.0),
    ]
    log += [(1, 3, pre_epoch, 1.0), (1, 2, july, 2.0), (2, 1, None, 4.0)]
    snapshots = [
        (0, 1, july, 5.0, 5),
        (0, 2, july, 6.0, 1),
        (0, 3, pre_epoch, 7.0, 2),
        (0, None, july, 9.0, 3),
    ]
    snapshots += [
        (1, 1, july, 9.0, 4),
        (1, 2, july, None, 6),
        (1, 2, july, None, 6),
        (2, 1, None, 9.0, 7),
    ]
    metrics = store.table("metrics")
    spec = MonitorSpec("at", ["id"], "y", window_days=window_days, by_version=False)
    reconciler = LateActualsReconciler(spec, ["number"], metrics.folder, metrics)
    replay(
        [
            create_replay_source(
                spark,
                f"{schema}, prediction double",
                [*columns, "prediction"],
                [(*row, 1.0) for row in log],
            ),
            create_replay_source(
                spark, f"{schema}, number int", [*columns, "number"], snapshots
            ),
        ],
        reconciler.follow,
    )
    expected = [*[(1, 5.0), (1, 4.0), (2, None)] * 2, (None, 3.0), (3, 7.0)]
    assert collect_sorted(
        reconciler.predictions.read().select("id", RECONCILED_ACTUAL)
    ) == sort_rows(expected)
    counts_df = metrics.read().select("n_rows", "n_filled", "n_corrected", "n_scored")
    assert collect_sorted(counts_df) == [(1, 0, 1, 1), (5, 2, 0, 3)]
    assert reads["actuals"] <= 3
