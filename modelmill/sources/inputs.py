"""Read source tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CATALOG_PREFIX = "catalog:"


def source_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read ``<location>/<name>.parquet``, or a catalog table if ``location`` is ``catalog:<database>``."""
    if location.startswith(CATALOG_PREFIX):
        return spark.table(f"{location.removeprefix(CATALOG_PREFIX)}.{name}")
    return spark.read.parquet(source_path(location, name))
