"""Deduplicates the texts of a corpus, so that expensive processing runs once per distinct text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelmill.llm.frames import attach, materialize_bucketed, digest, null_to_empty


@dataclass(frozen=True)
class DistinctTexts:
    """``rows`` has each document's ``id`` and ``digest``. ``texts`` has each distinct ``text`` with its ``digest``, a
    surrogate key (``number``), its minimum ``id`` and its occurrence count (``copies``).

    Texts are deduplicated map-side, shuffled once and materialized in ``buckets``. They are never shuffled again.
    """

    rows: DataFrame
    buckets: DataFrame

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        id_column: str,
        text_column: str,
        carry: Column | None = None,
    ) -> DistinctTexts:
        """Deduplicate by text. If ``carry`` is given, store its value from each text's lowest-id row as ``carried``."""
        columns = [
            F.col(id_column).alias("id"),
            null_to_empty(text_column).alias("text"),
        ]
        agg_exprs = [
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            F.first("text").alias("text"),
        ]
        if carry is not None:
            columns.append(carry.alias("carried"))
            agg_exprs.append(
                F.min_by("carried", F.struct(F.isnull("id"), "id")).alias("carried")
            )
        source = documents.select(columns).withColumn("digest", digest("text"))
        distinct = (
            source.groupBy("digest")
            .agg(*agg_exprs)
            .withColumn("number", F.monotonically_increasing_id())
        )
        return cls(
            source.select("id", "digest"),
            materialize_bucketed(distinct, "digest", "originals"),
        )

    @property
    def texts(self) -> DataFrame:
        return self.buckets.drop("carried")

    @property
    def table(self) -> DataFrame:
        """Metadata for each distinct text, without the ``text`` column."""
        return self.texts.drop("text")

    def texts_with(self, metadata: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``metadata``, keyed by ``number``, to the bucketed texts without shuffling them."""
        by_digest = attach(
            self.texts.select("number", "digest"), metadata, ["number"]
        ).drop("number")
        return self.texts.join(by_digest.hint("merge"), "digest", how)
