"""A self-join of documents on the Jaccard similarity of their word n-grams.

Exact duplicates share one n-gram set. ``ChosenPaths`` finds candidate sets, and only their n-grams are fetched for
exact intersection, one block pair at a time. Links are stored as an adjacency list per set and block pair, so
thousands of near-duplicates never explode into millions of rows. N-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelmill.llm.arrays import (
    Words,
    binary_array,
    counts_to_offsets,
    ngram_hashes,
    list_array,
    mix64,
    segment_ids,
    ranges,
    raw_bytes,
    run_offsets,
    text_chunks,
    rebatch_by_group,
)
from modelmill.llm.chosen_paths import ChosenPaths, find_candidates
from modelmill.llm.components import connected_components
from modelmill.llm.frames import attach, stored
from modelmill.llm.originals import DistinctTexts
from modelmill.operators.joins import lookup_join
from modelmill.session import checkpoint_dataframe, register_pickle_by_value

register_pickle_by_value(__name__)

_SHARED_TOKENS_PER_STEP = 2048
_LINKS_SCHEMA = "set long, partners array<long>, similarities array<double>, linked_rows long, near long"


@dataclass(frozen=True)
class SimilarityJoin:
    """The result of ``similarity_join``. Null ids sort last whenever the smallest id is selected."""

    originals: DistinctTexts
    verified: DataFrame
    members: DataFrame

    def classes(self) -> DataFrame:
        """Return one row per document: ``doc_id``, ``class_id``, ``class_size`` and ``n_links``.

        A class is a near-duplicate cluster (connected component), identified by its smallest id. ``n_links`` counts the
        other documents that meet the similarity threshold, including exact duplicates.
        """
        rows = attach(self.originals.rows, self.members, ["digest"], "left")
        return rows.select(
            F.col("id").alias("doc_id"),
            F.coalesce("class_id", "id").alias("class_id"),
            F.coalesce("class_size", F.lit(1)).alias("class_size"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )

    def links(self) -> DataFrame:
        """Return ``doc_id``, ``other_id`` and ``similarity`` per linked pair of distinct texts, using their min ids."""
        pairs = self.verified.select(
            "set", F.inline(F.arrays_zip("partners", "similarities"))
        )
        for join_key, id_column in (("set", "one"), ("partners", "another")):
            pairs = lookup_join(
                pairs,
                self.originals.table.select("number", "id").toDF(join_key, id_column),
                [join_key],
            )
        ids = F.array_sort(F.array("one", "another"))
        return pairs.select(ids[0], ids[1], "similarities").toDF(
            "doc_id", "other_id", "similarity"
        )


def similarity_join(
    documents: DataFrame,
    method: ChosenPaths = ChosenPaths(),
    *,
    words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> SimilarityJoin:
    """Link documents whose Jaccard similarity over n-grams of length ``words`` is at least ``method.threshold``.

    Texts are not normalized or truncated. A text with fewer words forms one n-gram, so null, empty and blank texts
    match only each other. Null ids and repeated rows are treated like any other, other columns are ignored, and empty
    input yields empty output.
    """
    return _join_distinct_texts(
        DistinctTexts.of(documents, id_column, text_column), method, words
    )


def drop_near_duplicates(
    documents: DataFrame,
    method: ChosenPaths = ChosenPaths(),
    *,
    words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each ``similarity_join`` cluster, with all columns unchanged.

    Each row's other columns are stored with its text in the join's buckets, and the result is read from there. This
    avoids a second shuffle of the text, regardless of how many rows are dropped.
    """
    # Truncate the payload's text to zero length, which still distinguishes null from an empty string.
    payload = F.struct("*").withField(text_column, F.left(text_column, F.lit(0)))
    distinct = DistinctTexts.of(documents, id_column, text_column, payload)
    duplicates = (
        _join_distinct_texts(distinct, method, words)
        .members.filter("not leads")
        .select("digest")
    )
    deduped = distinct.buckets.join(
        duplicates.hint("shuffle_hash"), "digest", "left_anti"
    )
    restored_row = F.col("carried").withField(
        text_column, F.concat(f"carried.{text_column}", "text")
    )
    return deduped.select(restored_row.alias("row")).select("row.*")


def _join_distinct_texts(
    distinct: DistinctTexts, method: ChosenPaths, ngram_size: int
) -> SimilarityJoin:
    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, 1 << 18):
            tokens, offsets = shingle_sets(batch["text"], ngram_size)
            sampled, row_offsets = method.sample_tokens(tokens, offsets), np.arange(
                len(batch) + 1
            )
            sketches = binary_array(
                sampled.astype(np.uint8).ravel(), row_offsets * method.samples
            )
            paths = [
                list_array(level.ravel(), row_offsets * method.runs)
                for level in method.paths(sampled)
            ]
            columns = [batch["number"], np.diff(offsets), sketches, *paths]
            yield pa.record_batch(columns, ["set", "size", "sketch", *path_columns])

    def add_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            yield batch.drop_columns("text").append_column(
                "tokens", binary_array(*shingle_sets(batch["text"], ngram_size))
            )

    path_columns = [f"paths{level}" for level in range(method.depth)]
    path_fields = (f"{name} array<int>" for name in path_columns[1:])
    schema = ", ".join(
        ["set long, size long, sketch binary, paths0 array<long>", *path_fields]
    )
    sets = stored(
        distinct.texts.select("number", "text").mapInArrow(compute_sketches, schema),
        "sketches",
    )

    candidates = distinct.texts_with(
        find_candidates(method, sets).withColumnRenamed("set", "number")
    ).drop("digest", "id")
    tiles = (
        candidates.mapInArrow(
            add_tokens, candidates.drop("text").withColumn("tokens", F.lit(b"")).schema
        )
        .withColumn("other", F.explode("others"))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select("low", "high", "block", "number", "copies", "tokens")
        .repartition("low", "high")
        .sortWithinPartitions("low", "high", "number")
    )
    verified = stored(
        tiles.mapInArrow(
            lambda batches: _verify_candidates(batches, method.threshold), _LINKS_SCHEMA
        ),
        "links",
    )
    return SimilarityJoin(distinct, verified, _cluster_members(distinct, verified))


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct word n-gram hashes and the per-text offsets into it."""
    words = Words.of(texts)
    counts = np.maximum(words.counts - n + 1, 1)
    padded = np.insert(
        words.hashes(), np.repeat(words.bounds[1:], np.maximum(n - words.counts, 0)), 0
    )
    tokens = mix64(
        ngram_hashes(padded, range(n))[
            ranges(counts_to_offsets(counts + n - 1)[:-1], counts)
        ]
        + 1
    )
    offsets = counts_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        tokens[start:end].sort()
    unique_indices = run_offsets(tokens, segment_ids(counts))[:-1]
    return tokens[unique_indices], np.searchsorted(unique_indices, offsets)


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Compute exact Jaccard similarities per block pair. For each linked set, yield its higher-numbered neighbors,
    the total row count of all its neighbors, and the smallest set id in its local connected component.
    """
    for batch, tile_offsets in rebatch_by_group(batches, ["low", "high"]):
        ids, row_counts, blocks = (
            batch[name].to_numpy() for name in ("number", "copies", "block")
        )
        is_same_block = batch["low"].to_numpy() == batch["high"].to_numpy()
        data, byte_offsets = raw_bytes(batch["tokens"])
        tokens = data.view(np.uint64)
        offsets = byte_offsets // 8
        results = []
        for start, end in pairwise(tile_offsets.tolist()):
            tile = slice(start, end)
            sizes = np.diff(offsets[start : end + 1])
            intersections = _intersection_sizes(
                tokens[offsets[start] : offsets[end]], sizes
            )
            similarity = intersections / (sizes[:, None] + sizes - intersections)
            adjacency = (similarity >= threshold) & (
                is_same_block[start] | (blocks[tile, None] != blocks[tile])
            )
            np.fill_diagonal(adjacency, False)
            upper_tri = np.triu(adjacency)
            neighbors, roots = (
                ids[tile][upper_tri.nonzero()[1]],
                ids[tile][_label_components(adjacency)],
            )
            results.append(
                (
                    upper_tri.sum(axis=1),
                    neighbors,
                    similarity[upper_tri],
                    adjacency @ row_counts[tile],
                    roots,
                )
            )
        counts, neighbors, similarities, linked_rows, roots = map(
            np.concatenate, zip(*results)
        )
        list_columns = [
            list_array(values, counts_to_offsets(counts))
            for values in (neighbors, similarities)
        ]
        names = ["set", "partners", "similarities", "linked_rows", "near"]
        yield pa.record_batch([ids, *list_columns, linked_rows, roots], names).filter(
            linked_rows > 0
        )


def _intersection_sizes(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute intersection sizes between different sets as a product of incidence matrices over the shared tokens."""
    order = np.argsort(tokens)
    runs = run_offsets(tokens[order])
    starts = runs[:-1][np.diff(runs) > 1]
    counts = np.diff(runs)[np.diff(runs) > 1]
    set_indices = segment_ids(sizes)[order]
    intersections = np.zeros((len(sizes), len(sizes)))
    for chunk_start in range(0, len(starts), _SHARED_TOKENS_PER_STEP):
        chunk = slice(chunk_start, chunk_start + _SHARED_TOKENS_PER_STEP)
        incidence = np.zeros((len(starts[chunk]), len(sizes)), np.float32)
        incidence[
            segment_ids(counts[chunk]),
            set_indices[ranges(starts[chunk], counts[chunk])],
        ] = 1
        intersections += incidence.T @ incidence
    return intersections


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]


def _cluster_members(distinct: DistinctTexts, verified: DataFrame) -> DataFrame:
    """Return the distinct texts in clusters of two or more rows. ``leads`` flags each cluster's representative."""
    roots = connected_components(verified.select("set", "near")).toDF("number", "root")
    link_counts = verified.groupBy(F.col("set").alias("number")).agg(
        F.sum("linked_rows").alias("linked_rows")
    )
    members = checkpoint_dataframe(
        attach(
            distinct.table,
            link_counts.join(roots, "number", "left"),
            ["number"],
            "left",
        )
        .withColumn(
            "n_links", F.col("copies") - 1 + F.coalesce("linked_rows", F.lit(0))
        )
        .filter("n_links > 0")
        .withColumn("root", F.coalesce("root", "number"))
    )
    clusters = members.groupBy("root").agg(
        F.min("id").alias("class_id"),
        F.sum("copies").alias("class_size"),
        F.min_by("number", F.struct(F.isnull("id"), "id", "digest")).alias("leader"),
    )
    is_leader = (F.col("number") == F.col("leader")).alias("leads")
    return attach(members, clusters, ["root"]).select(
        "digest", "copies", "class_id", "class_size", "n_links", is_leader
    )
