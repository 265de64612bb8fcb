"""Deterministic train/validation splits."""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelmill.functions.draws import shuffle_key
from modelmill.operators.ordered import with_row_number

SPLIT = "split"
TRAIN = "train"
VALIDATION = "validation"


def _split_name(is_validation: Column) -> Column:
    return F.when(is_validation, VALIDATION).otherwise(TRAIN)


def check_validation_fraction(fraction: float) -> None:
    if not 0 < fraction < 1:
        raise ValueError(
            f"the validation share must lie between 0 and 1, not {fraction}"
        )


def assign_split_by_hash(
    keys: Sequence[str], validation_fraction: float, seed: int
) -> Column:
    """Assign splits by a seeded hash of the key, so an entity stays in the same split across dataset versions."""
    check_validation_fraction(validation_fraction)
    return _split_name(
        shuffle_key(seed, keys)
        < f"{min(math.ceil(validation_fraction * 2**32), 2**32 - 1):08x}"
    )


def split_by_exact_size(
    df: DataFrame, keys: Sequence[str], validation_fraction: float, seed: int
) -> DataFrame:
    """Randomly assign exactly ``ceil(validation_fraction * row_count)`` rows to validation.

    Adds the assignment as ``split`` and the validation row count as ``n_validation``.
    """
    check_validation_fraction(validation_fraction)
    shuffled_df = with_row_number(
        df, [F.xxhash64(F.lit(seed), *keys), *keys], "_position", "_total"
    )
    validation_count = F.ceil(
        F.col("_total") * F.lit(Decimal(str(validation_fraction)))
    ).cast("bigint")
    split_name = _split_name(F.col("_position") <= validation_count)
    return shuffled_df.select(
        *df.columns, split_name.alias(SPLIT), validation_count.alias("n_validation")
    )


def filter_split(df: DataFrame, split_name: str) -> DataFrame:
    return df.filter(F.col(SPLIT) == split_name)


def sample_n_rows(df: DataFrame, keys: Sequence[str], seed: int, n: int) -> DataFrame:
    """Return the first ``n`` rows in a seeded random order, with a 1-based ``row_index``."""
    order = ["_draw", *keys]
    sample_df = df.withColumn("_draw", shuffle_key(seed, keys)).orderBy(order).limit(n)
    return sample_df.select(
        F.row_number().over(Window.orderBy(order)).alias("row_index"), *df.columns
    )
