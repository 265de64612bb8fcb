"""Streaming sources for Parquet files, either ingested live or replayed from a stored table."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from modelmill.functions.dates import timestamp_ntz_lit, seconds_between
from modelmill.session import checkpoint_folder
from modelmill.streaming.sinks import RefreshConfig


class ReplaySource(NamedTuple):
    """Historical data to replay as a stream with the given ``schema``; ``arrival`` is each row's batch number."""

    history: DataFrame
    schema: StructType | str
    arrival: Column


def file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``path``, reading at most ``max_files`` per micro-batch."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(path)


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union several streams, wrapping each row in a struct column named after its source stream."""
    struct_dfs = (df.select(F.struct("*").alias(name)) for name, df in streams.items())
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), struct_dfs)


def demultiplex_batch(batch_df: DataFrame, stream_name: str) -> DataFrame:
    """Extract one stream's rows from a micro-batch of ``multiplex_streams`` output."""
    return batch_df.filter(F.col(stream_name).isNotNull()).select(f"{stream_name}.*")


def replay(
    sources: Sequence[ReplaySource],
    start: Callable[..., StreamingQuery],
    prepare: Callable | None = None,
) -> None:
    """Backfill a streaming job by replaying all historical rows batch by batch, then stop the query.

    ``start`` receives one stream per source and a ``RefreshConfig``. Rows with a negative batch number land before it
    is called. ``prepare``, if given, runs first and receives one DataFrame of those rows per source.
    """
    spark = sources[0].history.sparkSession
    with checkpoint_folder(spark).temporary("replay") as temp_dir:
        landing_dirs = [temp_dir / f"landing-{index}" for index in range(len(sources))]
        pending_moves = defaultdict(list)
        for index, (source, landing_dir) in enumerate(zip(sources, landing_dirs)):
            staging_dir = temp_dir / f"waiting-{index}"
            source.history.withColumn("arrival", source.arrival).write.partitionBy(
                "arrival"
            ).parquet(staging_dir.path)
            landing_dir.make()
            for batch_number in (
                int(name.partition("=")[2])
                for name in staging_dir.names()
                if name.startswith("arrival=")
            ):
                pending_moves[max(batch_number, -1)].append(
                    (
                        staging_dir / f"arrival={batch_number}",
                        landing_dir / f"batch{batch_number}",
                    )
                )

        def land_batch(batch_number: int) -> None:
            for source_dir, target_dir in pending_moves.pop(batch_number, ()):
                source_dir.move_to(target_dir)

        land_batch(-1)
        inputs = [
            (landing_dir.path, source.schema)
            for source, landing_dir in zip(sources, landing_dirs)
        ]
        if prepare:
            prepare(
                *(
                    spark.read.schema(schema).parquet(path, recursiveFileLookup=True)
                    for path, schema in inputs
                )
            )
        streams = (file_stream(spark, path, schema) for path, schema in inputs)
        query = start(
            *streams, RefreshConfig((temp_dir / "progress").path, "0 seconds")
        )
        try:
            for batch_number in sorted(pending_moves):
                land_batch(batch_number)
                query.processAllAvailable()
        finally:
            query.stop()


def assign_batches_out_of_order(key_col: str, num_batches: int) -> Column:
    """Assign batch numbers by key hash, ignoring event time, so that batches contain late-arriving rows."""
    return F.pmod(F.xxhash64(key_col), F.lit(num_batches))


def assign_batches_by_time(
    history_df: DataFrame, time_col: str, num_batches: int
) -> Column:
    """Assign batch numbers by equal-width time intervals. Rows with a null timestamp go in the first batch."""
    min_time, max_time = history_df.agg(F.min(time_col), F.max(time_col)).first()
    if min_time == max_time:
        return F.lit(0)
    elapsed_fraction = (
        seconds_between(timestamp_ntz_lit(min_time), F.col(time_col))
        / (max_time - min_time).total_seconds()
    )
    return F.least(
        F.coalesce(F.floor(elapsed_fraction * num_batches), F.lit(0)),
        F.lit(num_batches - 1),
    )
