import hashlib
import math
from bisect import bisect_left, bisect_right
from collections import Counter
from dataclasses import replace

import pytest

from modelmill.models.preparation import (
    ColumnRoles,
    ColumnTransform,
    ModelSpec,
    TrainingData,
)
from modelmill.operators import encoding, sizing
from modelmill.operators.encoding import MinMaxScaler, OneHotEncoder
from modelmill.operators.split import split_by_exact_size, assign_split_by_hash
from modelmill.queries import common_sql, preparation
from modelmill.sources.frames import SchemaError, literal_frame
from tests.support import sort_rows, collect_sorted

ROLES = ColumnRoles(
    "y", ["extra", "tier", "colour", "x"], ["x"], ["colour"], {"tier": ["low", "high"]}
)
SPEC = ModelSpec("model", "experiment", ROLES)
SCHEMA = "id bigint, at int, x double, colour string, tier string, extra int, y double"


def is_validation(key):
    return hashlib.md5(f"42:{key}".encode()).hexdigest() < "33333334"


def test_hash_split_depends_only_on_key_and_seed(spark):
    assignments = (
        spark.range(-50, 500)
        .select("id", assign_split_by_hash(["id"], 0.2, 42))
        .collect()
    )
    assert all(
        (split == "validation") == is_validation(key) for key, split in assignments
    )


@pytest.mark.parametrize("count", [0, 1, 15, 101])
def test_exact_size_split_has_expected_validation_count(scattered, count):
    rows = split_by_exact_size(scattered.range(count), ["id"], 0.2, 42).collect()
    assert sum(row.split == "validation" for row in rows) == math.ceil(count / 5)
    assert all(row.n_validation == math.ceil(count / 5) for row in rows)


def test_exact_size_split_depends_on_seed_not_partitioning(scattered):
    def collect_split(seed, num_partitions):
        return collect_sorted(
            split_by_exact_size(
                scattered.range(200).repartition(num_partitions), ["id"], 0.2, seed
            )
        )

    assert collect_split(42, 1) == collect_split(42, 5) != collect_split(43, 1)


def test_exact_size_split_on_customer_dataset(spark, awkward, sql):
    rows = preparation.train_val_split_sized(spark, awkward).collect()
    labels = {
        row["customer_id"]: row["monthly_customer_value"]
        for row in sql(common_sql.SPLIT).to_pylist()
    }
    assert sorted(row[:2] for row in rows) == sorted(labels.items())
    assert sum(row.split == "validation" for row in rows) == math.ceil(len(labels) / 5)


def test_min_max_scaler_does_not_clip_or_divide_by_zero(spark):
    schema = "wide int, constant double, empty double"
    train_df = literal_frame(spark, [(10, 5, None), (20, 5, None)], schema)
    scaler = MinMaxScaler.fit(train_df, train_df.columns)
    scaled_df = scaler.transform(
        literal_frame(spark, [(25, 7, 1), (None, 5, None)], schema)
    )
    assert collect_sorted(scaled_df) == sort_rows([(1.5, 2.0, None), (None, 0.0, None)])


@pytest.mark.parametrize(
    ("count", "length", "room"), [(100, 9, 10**6), (2, 9, 0), (100, 2, 10**6)]
)
def test_categories_sort_by_code_point_with_or_without_broadcast(
    scattered, monkeypatch, count, length, room
):
    monkeypatch.setattr(encoding, "MAX_LOCAL_CATEGORIES", count)
    monkeypatch.setattr(encoding, "MAX_LOCAL_CATEGORY_BYTES", length)
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", room)
    categories = ["", "B", "a", "a ", "￿", "\U0001f600", None]
    encoder = OneHotEncoder.fit(
        literal_frame(scattered, zip(categories[::-1] * 2), "c string"), ["c"]
    )
    assert (encoder.sizes, encoder.text_bytes) == ({"c": 7}, {"c": 11})
    indexed_df = encoder.indexed(
        literal_frame(scattered, zip([*categories, "new"]), "c string")
    )
    expected = {
        value: [int(value == category) for category in categories]
        for value in categories
    } | {"new": None}
    assert dict(indexed_df.select("c", encoder.indicators("c")).collect()) == expected


def test_row_checks_apply_in_order_and_transform_fits_only_on_training_rows(
    spark, folder
):
    train_keys = iter(key for key in range(100) if not is_validation(key))
    validation_keys = iter(filter(is_validation, range(100)))
    expected_statuses = {
        (next(train_keys), 1, 0.0, "red", "low", 7, 1.0): "ok",
        (next(train_keys), 1, 10.0, None, "high", None, -1.0): "ok",
        (next(validation_keys), 1, 30.0, "red", "high", 8, 0.0): "ok",
        (next(train_keys), None, 99.0, "blue", None, 0, None): "no_features",
        (next(train_keys), 1, 99.0, "blue", None, 0, None): "no_label",
        (next(train_keys), 1, 99.0, "blue", "LOW", 0, 1.0): "bad_tier",
        (next(validation_keys), 1, 99.0, "blue", "low", 0, 1.0): "unseen_colour",
    }
    df = literal_frame(spark, expected_statuses, SCHEMA)
    training_data = TrainingData(df, SPEC, ["id"], "at")
    assert {
        tuple(row[:7]): row.status for row in training_data.rows.collect()
    } == expected_statuses

    training_data.transform.save(folder)
    matrix_df = ColumnTransform.load(folder).matrix(training_data.accepted)
    assert matrix_df.columns == ["x", "colour_indicators", "tier_code", "extra"]
    assert collect_sorted(matrix_df) == sort_rows(
        [(0.0, [1, 0], 0, 7), (1.0, [0, 1], 1, None), (3.0, [1, 0], 1, 8)]
    )
    assert (
        TrainingData(df, replace(SPEC, strict=False), ["id"], "at").accepted.count()
        == 5
    )


def test_column_roles_are_validated_against_schema(spark):
    with pytest.raises(SchemaError, match="lacks the columns colour"):
        ROLES.check(literal_frame(spark, [], SCHEMA).drop("colour"))
    with pytest.raises(SchemaError, match="x must hold numbers"):
        ROLES.check(literal_frame(spark, [], SCHEMA.replace("x double", "x string")))


def test_approx_split_candidates_are_within_rank_tolerance(spark, awkward, sql):
    train_table = sql(common_sql.TRAIN)
    candidates = preparation.split_candidates_approx(spark, awkward).collect()
    assert Counter(candidate.feature for candidate in candidates) == dict.fromkeys(
        common_sql.NUMERIC_INPUTS, 31
    )
    for feature, index, value, count in candidates:
        values = sorted(train_table[feature].drop_null().to_pylist())
        tolerance = 0.001 * count + 1
        assert count == len(values) and value in values
        assert (
            bisect_left(values, value) + 1 - tolerance
            <= index * count / 32
            <= bisect_right(values, value) + tolerance
        )
