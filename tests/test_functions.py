import math
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from modelmill.functions import dates, versions
from modelmill.functions.draws import choice, uniform_int
from modelmill.functions.metrics import RegressionMetrics
from modelmill.functions.numbers import finite_or_null, percent, round_half_away
from modelmill.functions.retail import purchase_pattern_features
from modelmill.functions.subscriptions import churn_rule, price_band
from modelmill.sources.frames import literal_frame


def evaluate(spark, schema, rows, *columns):
    results = literal_frame(spark, rows, schema).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in results]


def test_round_half_away_matches_decimal_rounding(spark):
    values = [
        50000.5,
        -2.5,
        1.5,
        -0.3,
        0.49999999999999994,
        2.0**52 + 1,
        1e300,
        math.inf,
        None,
    ]
    results = evaluate(
        spark, "x double", zip(values), round_half_away(F.col("x")), F.round("x")
    )
    assert [repr(actual) for actual, _ in results] == [
        repr(expected) for _, expected in results
    ]
    assert [actual for actual, _ in results[:3]] == [50001, -3, 2]


def test_finite_or_null(spark):
    values = [1.0, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, "x double", zip(values), finite_or_null(F.col("x"))) == [
        1.0,
        None,
        None,
        None,
        None,
    ]


def test_percent_rounds_ties_exactly(spark):
    rows = [(1, 16), (-1, 16), (29, 2000), (1234999999, 10**10), (0, 5), (None, 0)]
    actual = evaluate(
        spark, "total bigint, n bigint", rows, percent(F.col("total"), F.col("n"))
    )
    assert actual == [6.3, -6.3, 1.5, 12.3, 0.0, None]


def test_purchase_pattern_features_use_calendar_days_and_handle_zero_divisors(spark):
    schema = (
        "annual_income double, total_orders bigint, tenure_months bigint, purchase_frequency double, "
        "last_purchase_date date, signup_date date, behavior_updated_at timestamp_ntz"
    )
    rows = [
        (
            10.5,
            6,
            4,
            4.0,
            date(2024, 1, 1),
            date(2023, 12, 31),
            datetime(2024, 1, 6, 0, 1),
        ),
        (None, 6, 0, 0.0, date(2024, 1, 9), None, datetime(2024, 1, 6, 23, 59)),
    ]
    actual = evaluate(spark, schema, rows, *purchase_pattern_features().values())
    assert actual == [(11.0, 1.5, 5, 6, 7.5, -3.0), (None, None, -3, None, None, None)]


def test_date_shifts_clamp_to_month_end_and_return_null_on_overflow(spark):
    rows = [
        (date(2024, 1, 31), 1),
        (date(2024, 2, 29), 1),
        (date(2024, 3, 31), -13),
        (date(9999, 12, 1), 1),
    ]
    rows += [(date(2024, 1, 1), 2**63 - 1), (date(1, 1, 5), -1), (None, 1)]
    actual = evaluate(
        spark, "day date, n bigint", rows, dates.shift_months(F.col("day"), F.col("n"))
    )
    assert actual == [
        date(2024, 2, 29),
        date(2024, 3, 29),
        date(2023, 2, 28),
        None,
        None,
        None,
        None,
    ]
    week_before = dates.shift_days(F.col("day"), F.lit(-7))
    assert evaluate(
        spark, "day date", zip([date(1, 1, 7), date(1, 1, 8)]), week_before
    ) == [None, date.min]


def test_timestamp_functions_ignore_session_timezone_dst(spark):
    start = dates.timestamp_ntz_lit(datetime(2024, 3, 10, 1))
    end = dates.timestamp_ntz_lit(datetime(2024, 3, 10, 4, 0, 0, 1))
    start_utc = dates.ntz_to_utc_timestamp(start)
    columns = [
        dates.seconds_between(start, end).cast("double"),
        F.unix_seconds(start_utc),
        dates.utc_date(start_utc),
    ]
    assert tuple(spark.range(1).select(columns).first()) == (
        10800.000001,
        1710032400,
        date(2024, 3, 10),
    )
    assert dates.as_utc("2024-07-01T08:00:00+02:00") == datetime(2024, 7, 1, 6)


def test_parses_version_lists(spark):
    expected = {
        """ [ "V_1" ,'a,b', ""] """: ["V_1", "a,b", ""],
        "[]": [],
        "[" + ", ".join(["'V_1'"] * 50_000) + "]": ["V_1"] * 50_000,
        **dict.fromkeys(
            [
                "['V_1',]",
                """["V_1']""",
                '["V_1"',
                '["a\\b"]',
                '["V_1"]\n',
                "[V_1]",
                "",
                None,
            ]
        ),
    }
    assert evaluate(
        spark, "text string", zip(expected), versions.parse_list(F.col("text"))
    ) == list(expected.values())


def test_parses_version_prefix_and_number(spark):
    expected = {
        "nightly_build_007": ("nightly_build", 7),
        "_3": ("", 3),
        "V_" + "9" * 18: ("V", 10**18 - 1),
    }
    expected |= dict.fromkeys(
        ["V_" + "9" * 19, "V_", "V_2b", "7", "V_-1", "V_1\n", "V_٣"], (None, None)
    )
    parts = versions.version_prefix(F.col("name")), versions.version_number(
        F.col("name")
    )
    assert evaluate(spark, "name string", zip(expected), *parts) == list(
        expected.values()
    )


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        (
            [(1, 2), (2, 2), (4, 2), (None, 1), (1, math.nan), (1, math.inf)],
            (6, 3, 1, 0.5, -1 / 14),
        ),
        ([(0, 1)], (1, 1, 1, 2.0**52, None)),
        ([(0.1, 0.1)] * 3, (3, 3, 0, 0, 1)),
        ([(-2, -1), (-2, -2)], (2, 2, 0.5, 0.25, 0)),
        ([(1e9 + 1, 1e9 + 2), (1e9 + 3, 1e9 + 2)], (2, 2, 1, 1e-9, 0)),
        ([(1, None)], (1, 0, None, None, None)),
    ],
)
def test_regression_metrics(spark, pairs, expected):
    evaluator = RegressionMetrics("y", "p")
    actual = evaluate(
        spark, "y double, p double", pairs, *evaluator.counts(), *evaluator.metrics()
    )
    assert actual == [pytest.approx(expected)]


def test_random_draws_are_uniform_independent_and_deterministic(spark):
    def collect_draws(seed, num_partitions):
        columns = uniform_int(1, 3, seed, "a", ["id"]), choice("xy", seed, "b", ["id"])
        return [
            tuple(row)
            for row in spark.range(0, 6000, 1, num_partitions)
            .select(*columns)
            .collect()
        ]

    counts = Counter(collect_draws(42, 1))
    assert set(counts) == {(number, letter) for number in (1, 2, 3) for letter in "xy"}
    assert all(abs(count - 1000) < 120 for count in counts.values())
    assert collect_draws(42, 1) == collect_draws(42, 5) != collect_draws(43, 1)


def test_churn_rule_requires_score_above_threshold(spark):
    schema = (
        "satisfaction_score bigint, support_tickets bigint, avg_monthly_sessions double, contract_type string, "
        "tenure_months bigint, plan_type string, draw int"
    )
    rows = [(3, 4, 5.0, "month-to-month", 6, "Basic", noise) for noise in (0, 1)]
    rows += [
        (None, None, None, None, None, None, 30),
        (0, 5, 4.9, "month-to-month", 5, "basic", 0),
    ]
    actual = evaluate(spark, schema, rows, *churn_rule(F.col("draw")).values())
    assert actual == [
        (70, 0, 0, 30 / 31),
        (70, 1, 1, 30 / 31),
        (0, 30, 0, 0),
        (140, 0, 1, 1),
    ]


def test_price_bands(spark):
    rows = [
        ("basic", 19.98),
        ("basic", 19.99),
        ("standard", 59.99),
        (None, 100.0),
        ("BASIC", None),
    ]
    band = price_band(F.col("plan"), F.col("charge"))["band"]
    assert evaluate(spark, "plan string, charge double", rows, band) == [
        "below",
        "base",
        "within",
        "above",
        "unknown",
    ]
