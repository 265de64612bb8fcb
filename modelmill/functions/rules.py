"""Declarative business rules: ordered conditions, code lookups and point scores."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the result of the first case whose condition is true. Null conditions are treated as false."""
    case_expr = None
    for condition, result in cases:
        case_expr = (
            F.when(condition, result)
            if case_expr is None
            else case_expr.when(condition, result)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def any_null(columns: Iterable[str]) -> Column:
    return first_match(((F.col(name).isNull(), True) for name in columns), False)


def decode(code: Column, mapping: Mapping[Any, Any], default: Any = None) -> Column:
    """Look up ``code`` by exact match, returning ``default`` for null and unknown codes."""
    return first_match(
        ((code == key, value) for key, value in mapping.items()), default
    )


def point_score(rules: Iterable[tuple[Column, int]]) -> Column:
    """Sum the points of all matching rules."""
    return sum(
        (F.when(condition, points).otherwise(0) for condition, points in rules),
        F.lit(0),
    )
