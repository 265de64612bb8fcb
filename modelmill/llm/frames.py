"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelmill.operators.joins import lookup_join
from modelmill.operators.sizing import is_small
from modelmill.session import checkpoint_dataframe, scratch_folder

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "8m"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a size.

    Several copies of each batch are held outside the JVM heap, and a batch of 10,000 documents can be large.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def null_to_empty(text: str | Column) -> Column:
    return F.coalesce(text, F.lit(""))


def select_id_and_text(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only ``id`` and ``text`` (null becomes empty) to avoid name collisions with intermediate columns."""
    return df.select(
        F.col(id_column).alias("id"), null_to_empty(text_column).alias("text")
    )


def schema_with_id(df: DataFrame, fields: str) -> str:
    """Build a DDL schema string with ``id``, typed as in ``df``, followed by ``fields``."""
    return f"id {df.schema['id'].dataType.simpleString()}, {fields}"


def digest(text: str | Column) -> Column:
    """Return the first 16 bytes of the text's SHA-256 hash, for use as a join key."""
    return F.unhex(F.substring(F.sha2(null_to_empty(text), 256), 1, 32))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. The optimizer would otherwise inline it into array lambdas."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back. Unlike a checkpoint, this allows column pruning."""
    path = scratch_folder(df.sparkSession, label).path
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_bucketed(df: DataFrame, key: str, label: str) -> DataFrame:
    """Like ``stored``, with one bucket per shuffle partition, so a join on ``key`` shuffles only the other side.

    Bucketing requires a catalog table. It is dropped immediately, which leaves the files and the DataFrame intact.
    """
    spark = df.sparkSession
    table_name = f"{label}_{uuid.uuid4().hex}"
    writer = df.write.format("parquet").bucketBy(
        int(spark.conf.get("spark.sql.shuffle.partitions")), key
    )
    writer.saveAsTable(
        table_name, path=scratch_folder(spark, label).path, compression="zstd"
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"drop table {table_name}")


def attach(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Checkpoint and join ``lookup_df``: broadcast it if its measured size is small, else use a skew-aware shuffle."""
    lookup_df = checkpoint_dataframe(lookup_df)
    if is_small(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return lookup_join(df, lookup_df.hint("merge"), keys, how)


def exclude_keys(df: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``df`` on ``key`` against the single-column ``excluded_keys``, preserving all columns."""
    keyed_df = df.select(key.alias("key"), F.struct("*").alias("row"))
    return attach(
        keyed_df, excluded_keys.toDF("key").distinct(), ["key"], "left_anti"
    ).select("row.*")
