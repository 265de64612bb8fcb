"""Sort-based exact deduplication using only built-in Spark functions.

The normalised bytes are range-partitioned on sampled boundaries. An external sort within each partition makes
duplicates adjacent, and each text is compared in full with the previous one. Equality never depends on a hash.

Boundary keys have a fixed length and combine a text prefix, a text hash to spread texts that share a prefix, and a row
hash. The row hash acts as a salt, letting a very large duplicate group span many partitions. Only a text that matches a
boundary can span partitions, so merging the partial groups takes about two rows per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelmill.llm.frames import attach, let, null_to_empty
from modelmill.session import checkpoint_dataframe

_PREFIX_BYTES = 16
_SAMPLED_ROWS_PER_RANGE = 32


def loosely(text: Column) -> Column:
    """Normalise text by lowercasing, collapsing whitespace and trimming."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def find_duplicate_groups(
    df: DataFrame,
    passthrough_columns: Sequence[str | Column] = (),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalise: Callable[[Column], Column] | None = None,
    keep_largest: bool = False,
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``passthrough_columns`` for each input row.

    Each duplicate group keeps the row with the smallest id, or the largest if ``keep_largest`` is set. Null text is
    treated as empty. A null id is kept only if its group has no non-null id. Identical rows are counted separately, and
    exactly one row per group is marked ``kept``. Texts are compared in full regardless of length, other columns are
    ignored, and empty input produces an empty result.
    """
    grouped_df = _group_duplicates(
        df,
        F.struct(*passthrough_columns),
        id_column,
        text_column,
        normalise,
        keep_largest,
    )
    return grouped_df.select(
        F.col("id").alias(id_column), "keep_id", "group_size", "kept", "carried.*"
    )


def drop_exact_duplicates(
    df: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalise: Callable[[Column], Column] | None = None,
    keep_largest: bool = False,
) -> DataFrame:
    """Return the rows that ``find_duplicate_groups`` marks ``kept``, preserving all columns regardless of name."""
    payload = F.struct("*").withField(text_column, F.lit(None).cast("string"))
    deduped_df = _group_duplicates(
        df, payload, id_column, text_column, normalise, keep_largest, with_text=True
    ).filter("kept")
    return deduped_df.select(
        deduped_df.carried.withField(text_column, deduped_df.text).alias("row")
    ).select("row.*")


def _group_duplicates(
    df: DataFrame,
    payload: Column,
    id_column: str,
    text_column: str,
    normalise: Callable[[Column], Column] | None,
    keep_largest: bool,
    with_text: bool = False,
) -> DataFrame:
    df = df.select(
        F.col(id_column).alias("id"),
        F.col(text_column).alias("text"),
        payload.alias("carried"),
    )
    content = (
        normalise(null_to_empty("text")) if normalise else null_to_empty("text")
    ).cast("binary")
    id_order = F.desc_nulls_last("id") if keep_largest else F.asc_nulls_last("id")

    range_window = Window.partitionBy("range").orderBy("content", id_order)
    cumulative_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    run_window = Window.partitionBy("range", "run")
    runs_df = checkpoint_dataframe(
        _partition_by_range(df, content)
        .withColumn("content", content)
        .withColumn(
            "leads", ~F.col("content").eqNullSafe(F.lag("content").over(range_window))
        )
        .withColumn("run", F.count_if("leads").over(cumulative_window))
        .select(
            "id",
            "carried",
            "range",
            "run",
            "leads",
            F.when(F.col("leads") & F.col("at_splitter"), F.col("content")).alias(
                "border"
            ),
            F.when(F.col("leads") & F.lit(with_text), F.col("text")).alias("text"),
        )
        .withColumns(
            {
                "leader": F.max(F.when(F.col("leads"), F.col("id"))).over(run_window),
                "size": F.count("*").over(run_window),
            }
        )
    )

    boundary_window = Window.partitionBy("border").orderBy(id_order, "range")
    merged_runs_df = runs_df.filter(F.col("border").isNotNull()).select(
        "range",
        "run",
        F.first("id").over(boundary_window).alias("overall_leader"),
        F.sum("size").over(Window.partitionBy("border")).alias("overall_size"),
        (F.row_number().over(boundary_window) == 1).alias("leads_overall"),
    )
    return attach(runs_df, merged_runs_df, ["range", "run"], "left").select(
        "id",
        F.coalesce("overall_leader", "leader").alias("keep_id"),
        F.coalesce("overall_size", "size").alias("group_size"),
        (F.col("leads") & F.coalesce("leads_overall", F.lit(True))).alias("kept"),
        "text",
        "carried",
    )


def _partition_by_range(df: DataFrame, content: Column) -> DataFrame:
    """Repartition ``df`` into one partition per ``range`` and flag rows whose text may span partitions."""
    prefix = F.rpad(
        F.hex(F.substring(content, 1, _PREFIX_BYTES)), 2 * _PREFIX_BYTES, "0"
    )
    keyed_df = df.withColumn(
        "text_key", F.concat(prefix, _hex_hash(content))
    ).withColumn(
        "key", F.concat("text_key", _hex_hash(F.col("id"), F.spark_partition_id()))
    )
    boundaries = _sample_range_boundaries(keyed_df)
    boundary_array = F.split(F.lit(",".join(boundaries)), ",")
    steps = F.lit(
        [1 << power for power in reversed(range(len(boundaries).bit_length()))]
    )

    def binary_search(key):
        def advance(low, step):
            return F.when(
                F.get(boundary_array, low + step - 1) <= key, low + step
            ).otherwise(low)

        return F.aggregate(steps, F.lit(0), advance)

    at_lower_bound, at_upper_bound = (
        F.get(boundary_array, F.col("range") + offset).startswith(F.col("text_key"))
        for offset in (-1, 0)
    )
    ranged_df = keyed_df.withColumn(
        "range", let(F.col("key"), binary_search)
    ).withColumn("at_splitter", at_lower_bound | at_upper_bound)
    return ranged_df.drop("text_key", "key").repartitionById(
        len(boundaries) + 1, "range"
    )


def _sample_range_boundaries(keyed_df: DataFrame) -> list[str]:
    """Sample fewer boundary keys than shuffle partitions, but at least one. They only affect load balancing."""
    num_partitions = int(keyed_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fraction = min(
        1.0, num_partitions * _SAMPLED_ROWS_PER_RANGE / max(keyed_df.count(), 1)
    )
    sample = sorted(
        row.key for row in keyed_df.sample(fraction, seed=0).select("key").collect()
    ) or [""]
    return sorted(
        {
            sample[len(sample) * index // num_partitions]
            for index in range(1, num_partitions)
        }
    ) or [""]


def _hex_hash(*values: Column) -> Column:
    return F.lpad(F.hex(F.xxhash64(*values)), 16, "0")
