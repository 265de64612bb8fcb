"""Tests that results are unchanged when all of an executor's data is lost mid-job."""

from itertools import count

from modelmill.models import boosting, growth
from modelmill.models.boosting import Booster, BoostParams
from modelmill.operators.ordered import with_row_number, with_running_totals
from tests.support import sort_rows, collect_sorted


def test_row_numbers_and_running_totals_are_stable_after_executor_loss(
    scattered, lose_executor
):
    numbered_df = with_row_number(scattered.range(3000).repartition(5), ["id"], "n")
    lose_executor()
    totals_df = with_running_totals(numbered_df, [], ["id"], ["n"]).select(
        "n", "n_running"
    )
    lose_executor()
    assert collect_sorted(totals_df) == sort_rows(
        (n, n * (n + 1) // 2) for n in range(1, 3001)
    )


def test_fit_recovers_scores_from_last_checkpoint(spark, lose_executor, monkeypatch):
    monkeypatch.setattr(boosting, "_LEVELS_PER_CACHE", 4)
    monkeypatch.setattr(boosting, "_CACHES_PER_CHECKPOINT", 3)
    df = spark.range(500).selectExpr(
        "id", "id % 17 as a", "nullif(id % 5, 0) as b", "sin(id % 17) + id % 5 as y"
    )
    params = BoostParams(max_depth=6, n_estimators=20, subsample=0.7)
    calls = count()
    best_splits = growth.best_splits

    def best_splits_with_executor_loss(*args):
        if next(calls) % 5 == 0:
            lose_executor()
        return best_splits(*args)

    with Booster(df, ["id"], "y", ["a", "b"]) as booster:
        baseline_model = booster.fit(params)
        monkeypatch.setattr(growth, "best_splits", best_splits_with_executor_loss)
        assert booster.fit(params).table == baseline_model.table
