"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the source directory. Every stage except the last
returns a subset of its input rows with all columns unchanged, including any extra columns. Empty input produces empty
output. Texts are never truncated, and a null in any column other than ``text`` never causes a row to be dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelmill.llm.contamination import drop_contaminated
from modelmill.llm.exact_copies import drop_exact_duplicates
from modelmill.llm.frames import configure_arrow_batch_size
from modelmill.llm.language_id import TrigramModel, filter_by_language
from modelmill.llm.queries import packing_manifest
from modelmill.llm.similarity_join import drop_near_duplicates
from modelmill.session import scratch_folder, scratch_scope
from modelmill.sources.files import Folder
from modelmill.sources.inputs import read_source
from modelmill.sources.tables import Table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose detected language has labelled examples in the source table.

    Texts that are null, contain no letters, use an unknown script or are too ambiguous are dropped. A null ``lang`` or
    ``source`` does not cause a row to be dropped, and duplicate rows are either all kept or all dropped.
    """
    configure_arrow_batch_size(spark)
    return filter_by_language(
        docs, TrigramModel.fit(read_source(spark, sf_dir, "documents"))
    )


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id.

    Null text is treated as empty. Non-null ids take precedence over null ids, and only one copy of a row is kept.
    """
    return drop_exact_duplicates(docs, keep_largest=True)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id in each cluster.

    Null and blank texts form one cluster. Non-null ids take precedence over null ids, and only one row is kept among
    ties or duplicates.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item. Null and empty texts are kept; duplicates get the same result."""
    configure_arrow_batch_size(spark)
    return drop_contaminated(docs, read_source(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a training sequence.

    Null or empty text becomes a single end token. Duplicate rows are packed separately, chunks of equal length are
    placed in id order, and extra columns are ignored.
    """
    configure_arrow_batch_size(spark)
    return packing_manifest(docs)


STAGES = [
    ("language_id", known_languages),
    ("exact_dedup", distinct_texts),
    ("jaccard_join", dissimilar_texts),
    ("decontamination", uncontaminated),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. Each result is written as Parquet and read by the next stage.

    Results are written to ``output``, or to a new scratch directory by default. Rerunning with the same ``output``
    resumes after the last completed stage.
    """
    output_dir = Folder(spark, output) if output else scratch_folder(spark, "pipeline")
    docs = read_source(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_table = Table(output_dir / name)
        if not stage_table.exists():
            with scratch_scope(spark):
                stage_table.create(stage(spark, docs, sf_dir))
        docs = stage_table.read()
    return docs
