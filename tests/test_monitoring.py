import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from dataclasses import replace
from datetime import date, datetime
from itertools import pairwise

import pytest

from modelmill.monitoring.accuracy import segment_accuracy
from modelmill.monitoring.distance import distribution_distances
from modelmill.monitoring.spec import MonitorSpec
from modelmill.monitoring.volume import estimate_reach, window_volume
from modelmill.queries import common_sql, monitoring
from modelmill.sources.frames import literal_frame
from tests.support import sort_rows, collect_sorted

SPEC = MonitorSpec("at", ["id"], "actual", segments=["colour"], by_version=False)
SCHEMA = "at timestamp_ntz, id bigint, colour string, actual double, prediction double"
DAY = datetime(2024, 1, 1)


def make_prediction_log(spark, colours_and_predictions):
    return literal_frame(
        spark,
        [(DAY, 1, colour, None, value) for colour, value in colours_and_predictions],
        SCHEMA,
    )


def test_ks_and_wasserstein_distances_match_empirical_cdfs(scattered):
    rng = random.Random(10)
    samples = {
        group: sorted(
            rng.choice([0.0, round(rng.gauss(group, 3), 1)]) for _ in range(size)
        )
        for group, size in {0: 210, 1: 1, 2: 7, 3: 500, 40: 30, -40: 3}.items()
    }
    baseline, expected = samples[0], []
    for group, values in samples.items():
        points = sorted({*values, *baseline})
        diffs = [
            abs(
                bisect_right(values, x) / len(values)
                - bisect_right(baseline, x) / len(baseline)
            )
            for x in points
        ]
        wasserstein = sum(
            diff * (next_x - x) for diff, (x, next_x) in zip(diffs, pairwise(points))
        )
        expected.append(
            (group, len(values), len(baseline), max(diffs), float(wasserstein))
        )
    rows = [
        (group, value)
        for group, values in samples.items()
        for value in (*values, None, math.inf)
    ]
    df = literal_frame(scattered, rows, "day int, value double")
    distances_df = distribution_distances(df, df.filter("day = 0"), "day", "value")
    assert collect_sorted(distances_df) == list(map(pytest.approx, sort_rows(expected)))
    no_baseline_df = distribution_distances(
        df.filter("day = 2"), df.limit(0), "day", "value"
    )
    assert collect_sorted(no_baseline_df) == [(2, 7, 0, None, None)]


def test_volume_includes_empty_days_and_days_with_only_null_keys(spark):
    df = literal_frame(
        spark,
        [(datetime(2024, 1, day), None, "x", 1.0, math.inf) for day in (1, 1, 3)],
        SCHEMA,
    )
    assert collect_sorted(window_volume(df, SPEC, "colour")) == [
        (date(2024, 1, 1), 2, 1, 0, 2, 0, 2),
        (date(2024, 1, 2), 0, 0, 0, 0, 0, 0),
        (date(2024, 1, 3), 1, 0, 0, 1, 0, 1),
    ]
    assert collect_sorted(window_volume(df.limit(0), SPEC, "colour")) == []
    assert collect_sorted(estimate_reach(df, "at", "id", 30)) == [
        (date(2024, 1, 1), 2, 0, 0, 0),
        (date(2024, 1, 3), 1, 0, 0, 0),
    ]


def test_approx_error_quantiles_are_within_rank_tolerance(spark, awkward, sql):
    statement = f"""
        select window_date, list(abs({common_sql.ERROR})) as errors
        from ({common_sql.DATED_LOG}) where {common_sql.ERROR} is not null group by all"""
    expected = {
        row["window_date"]: sorted(row["errors"]) for row in sql(statement).to_pylist()
    }
    results = monitoring.monitor_error_quantiles_approx(spark, awkward).collect()
    assert len(results) == len(expected)
    for day, count, *quantiles, max_error in results:
        errors = expected[day]
        tolerance = 0.001 * count + 1
        assert (count, max_error) == (len(errors), errors[-1])
        for prob, value in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                bisect_left(errors, value) + 1 - tolerance
                <= prob * count
                <= bisect_right(errors, value) + tolerance
            )


def test_approx_distinct_customer_counts_are_within_five_percent(spark, medium):
    customers_by_day = defaultdict(set)
    for row in (
        spark.read.parquet(f"{medium}/prediction_log.parquet")
        .select("scored_at", "customer_id")
        .collect()
    ):
        customers_by_day[row.scored_at.date()].add(row.customer_id)
    results = monitoring.monitor_customers_approx(spark, medium).collect()
    assert {row.run_date for row in results} == set(customers_by_day)
    for day, _, *estimates in results:
        for window_days, estimate in zip((1, 30, math.inf), estimates):
            window_ids = (
                ids
                for log_day, ids in customers_by_day.items()
                if 0 <= (day - log_day).days < window_days
            )
            exact_count = len(set().union(*window_ids) - {None})
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)
