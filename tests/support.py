"""Helpers shared by the tests."""

from __future__ import annotations

import math
import os
from collections.abc import Callable
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa

from modelmill.sources.schemas import SCHEMAS


def get_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each source table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        connection.execute(
            f"create view {name} as select * from '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session configuration within a ``with`` block."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def count_rows_read(spark, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows its tasks read from files, checkpoints and caches."""
    context = spark.sparkContext._jsc.sc()
    first_job_id = context.dagScheduler().numTotalJobs()
    action()
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, context.dagScheduler().numTotalJobs()),
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def collect_sorted(df) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=_sort_key)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert [_type_name(dtype) for dtype in actual.schema.types] == [
        _type_name(dtype) for dtype in expected.schema.types
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    actual_rows, expected_rows = (
        sort_rows(zip(*(column.to_pylist() for column in table.columns)))
        for table in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} is not {expected_row}"


def _type_name(dtype: pa.DataType) -> str:
    return f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)


def _sort_key(row: tuple) -> tuple:
    non_float_key = repr([value for value in row if not isinstance(value, float)])
    return non_float_key, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _is_close(value, other) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(value) and math.isnan(other)
        )
    return value == other
