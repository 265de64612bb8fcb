from __future__ import annotations

import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from modelmill.llm import frames
from modelmill.operators import sizing

TABLES = ("documents", "pages", "labels", "benchmark")


@pytest.fixture(scope="session")
def corpus(small, tmp_path_factory):
    """Write a copy of the small text tables with nulls injected into every column except the ID."""
    output_dir = tmp_path_factory.mktemp("corpus")
    for name in TABLES:
        table = pq.read_table(f"{small}/{name}.parquet")
        rows = table.to_pylist()
        for index, column in enumerate(table.column_names[1:]):
            for row in rows[3 * index + 1 :: 23]:
                row[column] = None
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def corpus_sql(corpus):
    connection = duckdb.connect()
    connection.create_function(
        "crc32", lambda text: zlib.crc32(text.encode()), ["varchar"], "bigint"
    )
    for name in TABLES:
        connection.execute(
            f"create view {name} as select * from '{corpus}/{name}.parquet'"
        )
    return lambda statement: connection.sql(statement).to_arrow_table()


@pytest.fixture
def at_scale(scattered, lose_executor, monkeypatch):
    """Simulate a large cluster with no broadcast joins, hot keys, and executor loss between steps."""

    def is_small_after_executor_loss(df):
        lose_executor()
        return sizing.is_small(df)

    monkeypatch.setattr(frames, "is_small", is_small_after_executor_loss)
    monkeypatch.setattr(sizing, "MAX_ROWS_PER_KEY", 20)
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", -1)
    return scattered
