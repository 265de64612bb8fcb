from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from modelmill.session import build_session
from modelmill.sources.files import Folder
from modelmill.sources.schemas import SCHEMAS
from modelmill.sources.store import Store
from tests.support import get_data_dir, connect_duckdb, settings

NON_NULL_COLUMNS = {
    "customers": {"customer_id"},
    "customer_updates": {"change_id", "customer_id", "updated_at", "is_deleted"},
    "purchase_behavior": {"behavior_id"},
    "spine_requests": {"request_id"},
    "prediction_log": {"prediction_id", "scored_at"},
    "model_runs": {"run_id", "model_name", "version_name", "created_at"},
    "version_listing": {"object_name"},
    "subscribers": {"subscriber_id"},
    "usage_behavior": set(),
}
TABLES_ALLOWING_DUPLICATES = {
    "customer_updates",
    "purchase_behavior",
    "prediction_log",
    "version_listing",
    "usage_behavior",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session with a non-UTC time zone to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def scattered(spark):
    """Disable partition coalescing and automatic broadcast joins so that small inputs behave like large ones."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides):
        yield spark


@pytest.fixture
def lose_executor(spark):
    """Return a function that simulates executor loss by dropping all shuffle output and cached partitions."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()

    def simulate_executor_loss():
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(java_context.getPersistentRDDs().keys()):
            spark_env.blockManager().master().removeRdd(rdd_id, True)

    return simulate_executor_loss


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


@pytest.fixture
def store(folder):
    return Store(folder / "store")


@pytest.fixture(scope="session")
def small():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(small, tmp_path_factory):
    """Write a dirty copy of the small dataset, with nulls in nullable columns and one heavily duplicated row."""
    output_dir = tmp_path_factory.mktemp("awkward")
    rng = np.random.default_rng(7)
    for name in SCHEMAS:
        table = pq.read_table(f"{small}/{name}.parquet")
        # Rows that share an ID are exact duplicates and must stay identical after nulls are injected.
        _, id_indices = np.unique(table.column(0).to_numpy(), return_inverse=True)
        for index, field in enumerate(table.schema):
            if name in NON_NULL_COLUMNS and field.name not in NON_NULL_COLUMNS[name]:
                null_mask = rng.random(len(table))[id_indices] < 0.04
                table = table.set_column(
                    index,
                    field,
                    pc.if_else(null_mask, pa.scalar(None, field.type), table[index]),
                )
        if name in TABLES_ALLOWING_DUPLICATES:
            row_indices = np.arange(len(table))
            table = table.take(
                rng.permutation(
                    [
                        *row_indices,
                        *row_indices[::9],
                        *[len(table) // 2] * (len(table) // 2),
                    ]
                )
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def sql(awkward):
    """Return a function that runs DuckDB SQL against the dirty dataset and returns an Arrow table."""
    connection = connect_duckdb(awkward)
    return lambda statement: connection.sql(statement).to_arrow_table()
