"""Numeric expressions with well-defined handling of rounding ties, NaN and infinity."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: Column) -> Column:
    """Replace NaN and positive or negative infinity with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, value)


def round_half_away(value: Column) -> Column:
    """Round to the nearest integer, with ties rounded away from zero.

    Equivalent to ``F.round`` on doubles, which is much slower because it converts every value to a decimal.
    """
    nearest = F.rint(value)
    return F.when(F.abs(value - nearest) == 0.5, value + F.signum(value) / 2).otherwise(
        nearest + 0.0
    )


def exact_integer_sum(column: str) -> Column:
    """Sum an integer column exactly, even if the total would overflow a bigint."""
    return F.sum(F.col(column).cast("decimal(20, 0)"))


def percent(total: Column, count: Column) -> Column:
    """Return ``100 * total / count`` to one decimal place, rounding ties away from zero; null when ``count`` is 0.

    Both inputs are integers. Uses integer arithmetic because floating-point error can round a tie the wrong way.
    """
    numerator = F.abs(total.cast("decimal(30, 0)")) * 2000 + count
    denominator = F.nullif(count * 2, F.lit(0))
    tenths = ((numerator - numerator % denominator) / denominator).cast("double")
    return F.signum(total) * tenths / 10 + 0.0
