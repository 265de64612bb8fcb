"""Every table read joins against the retracted keys, so a write must retract only the keys it replaces."""

from datetime import datetime

from modelmill.monitoring.spec import MonitorSpec
from modelmill.operators.changes import upsert_latest
from modelmill.sources.frames import literal_frame
from modelmill.streaming.actuals import RECONCILED_ACTUAL, LateActualsReconciler
from modelmill.streaming.sources import ReplaySource, replay
from tests.support import collect_sorted


def get_retracted_ids(table):
    head = table._head()
    return collect_sorted(
        table._scan(head, [part.retracted for part in head.parts if part.keys]).select(
            "id"
        )
    )


def test_upsert_does_not_retract_new_keys(spark, store):
    table = store.table("latest")
    for rows in ([(1, 1), (2, 1), (None, 1)], [(2, 2), (3, 2), (None, 2)]):
        upsert_latest(
            table, literal_frame(spark, rows, "id int, step int"), ["id"], ["step"]
        )
    assert collect_sorted(table.read()) == [(1, 1), (2, 2), (3, 2), (None, 2)]
    assert get_retracted_ids(table) == [(2,), (None,)]


def test_late_actuals_retract_only_matched_predictions(spark, store):
    def make_replay_source(rows, last_column_ddl):
        timestamped_rows = [(datetime(2024, 7, 1), *row) for row in rows]
        history_df = literal_frame(
            spark,
            timestamped_rows,
            f"at timestamp_ntz, batch int, id int, y double, {last_column_ddl}",
        )
        return ReplaySource(history_df, history_df.schema, history_df["batch"])

    metrics = store.table("metrics")
    reconciler = LateActualsReconciler(
        MonitorSpec("at", ["id"], "y", by_version=False),
        ["number"],
        metrics.folder,
        metrics,
    )
    prediction_source = make_replay_source(
        [(0, 1, None, 4.0), (0, 2, 6.0, 4.0), (1, 1, None, 4.0)], "prediction double"
    )
    replay(
        [
            prediction_source,
            make_replay_source([(1, key, 5.0, key) for key in (1, 3, 4)], "number int"),
        ],
        reconciler.follow,
    )
    assert collect_sorted(
        reconciler.predictions.read().select("id", RECONCILED_ACTUAL)
    ) == [(1, 5.0), (1, 5.0), (2, 6.0)]
    assert get_retracted_ids(reconciler.predictions) == [(1,)]
