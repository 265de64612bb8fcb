"""Unpivot columns into rows so that a single aggregation covers many columns or segments."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOTAL_SEGMENT = "all"
SEGMENT_KEYS = ("segment_column", "segment_value")


def unpivot_columns(
    df: DataFrame,
    id_columns: Sequence[str],
    values: Mapping[str, Column],
    name_column: str,
    value_column: str = "value",
) -> DataFrame:
    """Return one row per input row and entry in ``values``, with ``id_columns`` and the entry's name and value."""
    # ``unpivot`` infers field nullability from the first struct, which loses nulls in the others.
    structs = (
        F.struct(F.lit(label).alias(name_column), column.alias(value_column))
        for label, column in values.items()
    )
    return df.select(*id_columns, F.inline(F.array(*structs)))


def explode_segments(df: DataFrame, segment_columns: Sequence[str]) -> DataFrame:
    """Emit each row once for the overall total and once per segment column, without segment combinations."""
    values = {TOTAL_SEGMENT: F.lit(None)} | {
        segment: F.col(segment) for segment in segment_columns
    }
    return unpivot_columns(
        df,
        df.columns,
        {name: value.cast("string") for name, value in values.items()},
        *SEGMENT_KEYS,
    )
