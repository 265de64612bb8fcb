"""Compare skew-safe operators with plain Python results on data dominated by a hot key and duplicate rows."""

import random

import pytest
from pyspark.sql import functions as F
from modelmill.operators.joins import join_null_safe, left_join_many
from modelmill.operators.ordered import with_ntile, with_row_number, with_running_totals
from modelmill.operators.profiling import column_changes, profile_numbers
from modelmill.operators.ranking import latest_per_key, top_n_distinct_per_group
from modelmill.operators.reshape import unpivot_columns
from modelmill.registry.promotions import default_periods
from modelmill.sources.frames import literal_frame
from tests.support import sort_rows, collect_sorted


def generate_skewed_keys(rng, count):
    return rng.choices([0, None, *range(1, 40)], [30, 5, *[1] * 39], k=count)


@pytest.mark.parametrize("groups", [["key"], []])
def test_running_totals(scattered, groups):
    rng = random.Random(2)
    rows = [
        (key, index, rng.randint(-5, 9))
        for index, key in enumerate(generate_skewed_keys(rng, 400))
    ]
    expected = []
    for key, index, amount in rows:
        group = [row for row in rows if row[0] == key or not groups]
        expected.append(
            (
                key,
                index,
                amount,
                sum(n for _, at, n in group if at >= index),
                sum(n for *_, n in group),
            )
        )
    df = literal_frame(scattered, rows, "key int, at int, n int")
    assert collect_sorted(
        with_running_totals(df, groups, [F.desc("at")], ["n"])
    ) == sort_rows(expected)


@pytest.mark.parametrize("count", [0, 1, 7, 203])
def test_row_number_and_ntile(scattered, count):
    df = scattered.range(count).repartition(3)
    ranked_df = with_row_number(df, [F.desc("id")], "position", "total")
    assert collect_sorted(ranked_df) == sort_rows(
        (index, count - index, count) for index in range(count)
    )
    bucket_sizes = [count // 10 + (bucket < count % 10) for bucket in range(10)]
    expected = enumerate(
        bucket for bucket, size in enumerate(bucket_sizes, 1) for _ in range(size)
    )
    assert collect_sorted(with_ntile(df, ["id"], 10, "tier")) == sort_rows(expected)


def test_default_periods_are_unchanged_when_hot_model_key_is_split(scattered):
    rng = random.Random(3)
    rows = [
        (index, rng.choice("aaab"), rng.choice("xyz"), rng.randrange(90))
        for index in range(200)
    ]
    log_df = literal_frame(
        scattered,
        rows,
        "promotion_id int, model_name string, version_name string, promoted_at int",
    )
    assert collect_sorted(
        default_periods(log_df, max_rows_per_key=5)
    ) == collect_sorted(default_periods(log_df))


def test_latest_per_key_keeps_whole_row_and_treats_nulls_as_oldest(spark):
    rows = [
        (1, None, 9, "a"),
        (1, 2, None, "b"),
        (1, 2, 1, None),
        (None, None, None, "c"),
    ]
    latest = latest_per_key(
        literal_frame(spark, rows, "key int, at int, id int, value string"),
        ["key"],
        ["at", "id"],
    )
    assert collect_sorted(latest) == sort_rows(rows[2:])


def test_top_n_distinct_ranks_duplicates_once(scattered):
    df = literal_frame(
        scattered,
        [("g", value) for value in [9] * 50 + [8, 8, 7, 6] * 3],
        "g string, value int",
    )
    assert collect_sorted(
        top_n_distinct_per_group(df, ["g"], [F.desc("value")], 3)
    ) == [("g", 7, 3), ("g", 8, 2), ("g", 9, 1)]


def test_one_to_many_and_null_safe_joins(scattered):
    parent_df = literal_frame(
        scattered, [(0, "a"), (1, "b"), (None, "c")], "key int, name string"
    )
    child_df = literal_frame(
        scattered, [(0, 1), (0, 1), (0, None), (None, 2), (5, 3)], "key int, value int"
    )
    assert collect_sorted(
        left_join_many(parent_df, child_df, ["key"])
    ) == collect_sorted(parent_df.join(child_df, "key", "left"))
    assert (None, "c", 2) in collect_sorted(
        join_null_safe(parent_df, child_df, ["key"])
    )


def test_unpivot_preserves_nulls_when_first_struct_field_is_non_nullable(spark):
    structs = {
        "always": F.struct(F.col("id").alias("x")),
        "never": F.struct(F.lit(None).cast("bigint").alias("x")),
    }
    counts_df = (
        unpivot_columns(spark.range(2), [], structs, "name")
        .groupBy("name")
        .agg(F.count("value.x"))
    )
    assert collect_sorted(counts_df) == [("always", 2), ("never", 0)]


def test_profile_numbers_with_even_odd_and_zero_value_counts(scattered):
    rows = [(1, 5.0, None), (2, 5.0, None), (4, -1.0, None), (9, None, None)]
    df = literal_frame(scattered, rows, "even int, odd double, empty double")
    assert collect_sorted(profile_numbers(df, df.columns)) == [
        ("empty", 4, 4, 0, None, None, None, None, None),
        pytest.approx(("even", 4, 0, 4, 1, 9, 4, 9.5**0.5, 3)),
        pytest.approx(("odd", 4, 1, 2, -1, 5, 3, 8**0.5, 5)),
    ]
    assert collect_sorted(profile_numbers(df.limit(0), ["odd"])) == [
        ("odd", 0, 0, 0, None, None, None, None, None)
    ]


def test_column_changes_counts_added_and_removed_keys(spark):
    old_df = literal_frame(
        spark, [(1, 1.0), (2, 2.0), (3, None), (4, 4.0)], "key int, x double"
    )
    new_df = literal_frame(
        spark, [(1, 1.0), (2, 5.0), (3, None), (5, 1.0)], "key int, x double"
    )
    assert collect_sorted(column_changes(old_df, new_df, ["key"], ["x"])) == [
        ("x", 2, 1, 1, 1, 3.0)
    ]
