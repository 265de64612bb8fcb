"""Tests that hot keys are detected and distributed across tasks without changing results."""

from collections import Counter
from functools import partial

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelmill.operators import sizing
from modelmill.operators.encoding import OneHotEncoder
from modelmill.operators.joins import (
    join_many,
    join_null_safe,
    left_join_many,
    lookup_join,
)
from modelmill.operators.ordered import preceding
from modelmill.queries import (
    features,
    features_sql,
    streams,
    streams_sql,
    subscribers,
    subscribers_sql,
)
from tests.support import assert_same_rows, settings, collect_sorted


@pytest.fixture
def sensitive(scattered, monkeypatch):
    """Return a session with the hot-key threshold lowered to 20 rows."""
    monkeypatch.setattr(sizing, "MAX_ROWS_PER_KEY", 20)
    return scattered


def skewed_df(spark):
    """Build a DataFrame where a third of the rows are duplicates of one row and a sixth have a null key."""
    key_expr = (
        "case when id % 3 = 0 then 0 when id % 6 = 1 then null else id end as key"
    )
    return spark.range(0, 1800, 1, 6).selectExpr(
        key_expr, "if(id % 3 = 0, 0, id) as value"
    )


def test_hot_keys_must_exceed_both_count_and_share_thresholds(scattered):
    df = skewed_df(scattered)
    assert collect_sorted(
        df.filter(sizing.build_hot_key_condition(df, ["key"], 20))
        .select("key")
        .distinct()
    ) == [(0,), (None,)]
    assert collect_sorted(
        df.filter(sizing.build_hot_key_condition(df, ["key"], 450))
        .select("key")
        .distinct()
    ) == [(0,)]
    assert sizing.build_hot_key_condition(df, ["key"], 900) is None
    assert (
        sizing.build_hot_key_condition(
            scattered.range(9000).selectExpr("id % 100 as key"), ["key"], 20
        )
        is None
    )
    assert sizing.build_hot_key_condition(df.filter("value < 0"), ["key"], 20) is None


@pytest.mark.parametrize("join", [DataFrame.join, join_null_safe])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join_with_narrower_key_type(sensitive, how, join):
    df = skewed_df(sensitive)
    lookup_df = sensitive.range(900).selectExpr(
        "int(nullif(id div 2, 7)) as key", "id as found"
    )
    assert collect_sorted(
        lookup_join(df, lookup_df, ["key"], how, join)
    ) == collect_sorted(join(df, lookup_df, ["key"], how))


def test_lookup_join_does_not_shuffle_hot_key_rows(sensitive):
    joined_df = lookup_join(
        skewed_df(sensitive), sensitive.range(1800).toDF("key"), ["key"], "left"
    )
    partition_sizes = Counter(
        row[0] for row in joined_df.select(F.spark_partition_id(), "value").collect()
    )
    assert (
        sum(partition_sizes.values()) == 1800 and max(partition_sizes.values()) <= 150
    )


@pytest.mark.parametrize(
    ("join", "how"), [(join_many, "inner"), (left_join_many, "left")]
)
def test_salted_joins_match_plain_joins_and_distribute_hot_key(sensitive, join, how):
    parent_df = sensitive.range(900).selectExpr(
        "int(nullif(id, 7)) as key", "id as own"
    )
    child_df = skewed_df(sensitive)
    joined_df = join(parent_df, child_df, ["key"])
    assert collect_sorted(joined_df) == collect_sorted(
        parent_df.join(child_df, ["key"], how)
    )
    hot_counts = Counter(
        pid
        for pid, key in joined_df.select(F.spark_partition_id(), "key").collect()
        if key == 0
    )
    assert len(hot_counts) >= 3 and max(hot_counts.values()) <= 300


def test_feature_view_scans_activity_once_with_hot_key(sensitive, awkward, capsys):
    features.customer_features(sensitive, awkward).explain()
    plan = capsys.readouterr().out
    assert "_salt" in plan and plan.count("FileScan") == 2


def test_lookup_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="not full"):
        lookup_join(spark.range(1), spark.range(1), ["id"], "full")


def test_few_rows_exceeding_byte_limit_are_not_broadcast(
    scattered, monkeypatch, capsys
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 5000)
    for length, expected in ((10, "BroadcastHashJoin"), (2000, "SortMergeJoin")):
        lookup_df = scattered.range(3).withColumn("text", F.repeat(F.lit("x"), length))
        scattered.range(9).join(sizing.broadcast_if_small(lookup_df), "id").explain()
        assert expected in capsys.readouterr().out


def test_hot_category_is_distributed_when_vocabulary_is_too_large_to_broadcast(
    sensitive, monkeypatch
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 1000)
    df = skewed_df(sensitive).selectExpr("string(key) as category")
    encoder = OneHotEncoder.fit(df, ["category"])
    actual = (
        encoder.indexed(df)
        .select("category", encoder.index("category"), F.spark_partition_id())
        .collect()
    )
    vocabulary = [*sorted({category for category, *_ in actual} - {None}), None]
    assert len(actual) == 1800 and all(
        vocabulary[index] == category for category, index, _ in actual
    )
    assert max(Counter(partition_id for *_, partition_id in actual).values()) <= 150


def test_multiple_hot_keys_can_share_range_partitions(scattered):
    df = scattered.range(900).selectExpr(
        "nullif(id % 13, 0) as key", "id", "if(id % 50 = 0, id, null) as value"
    )
    run_preceding = partial(preceding, df, ["key"], ["id"], {"earlier": "value"})
    with settings(scattered, {"spark.sql.shuffle.partitions": "20"}):
        assert df.filter(sizing.build_hot_key_condition(df, ["key"], 1)).count() == 900
        assert collect_sorted(run_preceding(max_rows_per_key=1)) == collect_sorted(
            run_preceding()
        )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (features.customer_features, features_sql.CUSTOMER_FEATURES),
        (features.multi_view_dataset, features_sql.MULTI_VIEW_DATASET),
        (streams.feature_view_refresh, streams_sql.VIEW_AFTER_ACTIVITY),
        (streams.feature_view_profile_refresh, streams_sql.VIEW_AFTER_PROFILE_CHANGES),
        (streams.score_stream, streams_sql.SCORED_SNAPSHOTS),
        (subscribers.churn_tables_load, subscribers_sql.LOAD_SUMMARY),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_queries_match_reference_sql_when_hot_keys_are_split(
    sensitive, awkward, sql, query, statement
):
    assert_same_rows(query(sensitive, awkward).toArrow(), sql(statement))
