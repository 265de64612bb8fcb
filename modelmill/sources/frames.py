"""Helpers for creating and validating DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def require_columns(df: DataFrame, required: Iterable[str], source_name: str) -> None:
    """Fail fast with a ``SchemaError`` listing any required columns missing from ``df``."""
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise SchemaError(f"{source_name} lacks the columns {', '.join(missing)}")


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so that reading it launches no Python tasks."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
