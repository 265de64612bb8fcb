"""Substring deduplication with prefix-partitioned suffix trees (based on Mansour et al., 2011).

Corpus suffixes are partitioned by prefix, using a longer prefix wherever a group would not fit in memory. Each group
is a subtree of the corpus suffix tree and is built independently. Leaves under an internal node at least one window
deep are repeats, and overlapping repeats within a document are merged into maximal repeated passages.

Two optimizations keep the trees small. Nodes deeper than one window are irrelevant, so each suffix is truncated there
and encoded as a few symbols, each a 64-bit hash of several words. Suffixes that cannot repeat are pruned: equal windows
share a minimizer (smallest n-gram hash; Schleimer et al., 2003), so a window with a unique minimizer is itself unique.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelmill.functions.rules import decode
from modelmill.llm.arrays import (
    Words,
    binary_array,
    counts_to_offsets,
    ngram_hashes,
    list_array,
    mix64,
    segment_ids,
    ranges,
    run_offsets,
    text_chunks,
    rebatch_by_group,
)
from modelmill.llm.frames import attach, schema_with_id, let, stored
from modelmill.llm.originals import DistinctTexts
from modelmill.session import checkpoint_dataframe, register_pickle_by_value

register_pickle_by_value(__name__)

_SAMPLED_SUFFIXES_PER_GROUP = 64
_ALL_WORDS = 2**31 - 1


@dataclass(frozen=True)
class SuffixTrees:
    """Settings to find repeats of ``window`` words, encoded as ``symbols`` hashes, in trees of about ``group_size`` leaves."""

    window: int = 35
    symbols: int = 3
    group_size: int = 8192

    @property
    def depths(self) -> list[int]:
        """Node depth in words for each prefix length in symbols, starting at zero."""
        return sorted(
            {self.window * count // self.symbols for count in range(self.symbols + 1)}
        )

    @property
    def symbol_names(self) -> list[str]:
        return [f"symbol{index}" for index in range(len(self.depths) - 1)]


def remove_repeats(
    documents: DataFrame,
    method: SuffixTrees = SuffixTrees(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document: its id, ``n_words``, ``n_removed``, ``n_passages`` and the deduplicated ``text``.

    A word is removed if it lies in a window that also occurs elsewhere, even in the same document. All occurrences are
    removed, including the first, and the remaining words are joined by single spaces. Null texts have no words, and
    texts shorter than the window lose none. Null ids pass through, repeated rows count as duplicates, texts are never
    truncated, other columns are ignored, and empty input yields empty output.
    """

    def dedup_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            yield _remove_passages(batch, method.window)

    def dedup_texts(df: DataFrame, key: str) -> DataFrame:
        rows = df.select(F.col(key).alias("id"), "text", "starts", "ends")
        deduped = rows.mapInArrow(
            dedup_batches,
            schema_with_id(
                rows, "n_words long, n_removed long, n_passages long, text string"
            ),
        )
        return deduped.withColumnRenamed("id", key)

    distinct = DistinctTexts.of(documents, id_column, text_column)
    unique = distinct.texts_with(
        find_repeated_passages(method, distinct), "left"
    ).filter("copies = 1")
    duplicated = distinct.texts.filter("copies > 1").withColumns(
        {"starts": F.lit([0]), "ends": F.lit([_ALL_WORDS])}
    )
    duplicate_rows = attach(
        distinct.rows, dedup_texts(duplicated, "digest"), ["digest"]
    ).drop("digest")
    return (
        dedup_texts(unique, "id")
        .union(duplicate_rows)
        .withColumnRenamed("id", id_column)
    )


def find_repeated_passages(method: SuffixTrees, distinct: DistinctTexts) -> DataFrame:
    """Return word offsets (``starts``, ``ends``) of repeats by text ``number``, for texts with no exact duplicate."""
    candidates = distinct.texts_with(_find_candidate_windows(method, distinct)).drop(
        "digest", "id"
    )
    group_key = _suffix_group_key(method)
    partitioned = _with_prefix_lengths(method, candidates).repartition(group_key)
    leaves = partitioned.withColumn("group", group_key).sortWithinPartitions("group")
    repeats = leaves.mapInArrow(
        partial(_find_repeated_suffixes, method), "number long, position int"
    ).filter("position >= 0")
    positions = repeats.groupBy("number").agg(
        F.sort_array(F.collect_list("position")).alias("positions")
    )

    def find_boundaries(step: int) -> Column:
        """Return positions whose window neither overlaps nor abuts the previous (``step=-1``) or next (``step=1``)."""

        def filter_positions(arr):
            return F.filter(
                arr,
                lambda pos, i: ~(
                    F.abs(F.get(arr, i + step) - pos) <= method.window
                ).eqNullSafe(True),
            )

        return let(F.col("positions"), filter_positions)

    ends = F.transform(find_boundaries(1), lambda position: position + method.window)
    return positions.select(
        "number", find_boundaries(-1).alias("starts"), ends.alias("ends")
    )


def _find_candidate_windows(method: SuffixTrees, distinct: DistinctTexts) -> DataFrame:
    """For each text ``number``, return the window runs (``stretches``) whose minimizer is selected more than once."""
    schema = "number long, gram array<long>, first array<int>, count array<int>"
    texts = distinct.texts.select("number", "text")
    minimizers = stored(
        texts.mapInArrow(partial(_compute_minimizers, method), schema), "least-grams"
    )
    shared = (
        minimizers.select(F.explode("gram").alias("gram"))
        .groupBy("gram")
        .count()
        .filter("count > 1")
        .select("gram")
    )
    runs = minimizers.select("number", F.inline(F.arrays_zip("gram", "first", "count")))
    candidates = attach(runs, shared, ["gram"], "left_semi")
    return candidates.groupBy("number").agg(
        F.collect_list(F.struct("first", "count")).alias("stretches")
    )


def _compute_minimizers(
    method: SuffixTrees, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group each text's windows into consecutive runs that share the same minimizer occurrence."""
    n = -(-method.window // 3)
    for batch in text_chunks(batches):
        words = Words.of(batch["text"])
        ngrams = ngram_hashes(words.hashes(), range(n))
        counts = np.maximum(words.counts - method.window + 1, 0)
        min_indices = _sliding_argmin(ngrams, method.window - n + 1)[
            ranges(words.bounds[:-1], counts)
        ]
        run_bounds = run_offsets(min_indices)
        run_starts = run_bounds[:-1]
        columns = (
            ngrams[min_indices[run_starts]].view(np.int64),
            ranges(0, counts)[run_starts],
            np.diff(run_bounds),
        )
        offsets = np.searchsorted(run_starts, counts_to_offsets(counts))
        list_columns = [
            list_array(values.astype(dtype), offsets)
            for values, dtype in zip(columns, ("i8", "i4", "i4"))
        ]
        yield pa.record_batch(
            [batch["number"], *list_columns], ["number", "gram", "first", "count"]
        )


def _extract_suffixes(
    method: SuffixTrees, candidates: DataFrame, sample_every: int = 1
) -> DataFrame:
    """Return the ``number``, ``position`` and symbols of candidate suffixes, sampling about 1 in ``sample_every``.

    Exact duplicate texts are repeats in full. Their suffixes are only used to match other texts and get position -1.
    """
    names = method.symbol_names
    spans = list(pairwise(method.depths))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            words = Words.of(batch["text"])
            runs = batch["stretches"].flatten()
            counts = runs.field("count").to_numpy()
            row_ids = np.repeat(
                segment_ids(batch["stretches"].value_lengths().to_numpy()), counts
            )
            text_ids = batch["number"].to_numpy()[row_ids]
            positions = ranges(runs.field("first").to_numpy(), counts)
            hashes, word_indices = words.hashes(), words.bounds[row_ids] + positions
            ngrams = {
                size: ngram_hashes(hashes, range(size)).view(np.int64)
                for size in {b - a for a, b in spans}
            }
            symbols = [
                ngrams[end - start][word_indices + start] for start, end in spans
            ]
            masked_positions = np.where(
                batch["copies"].to_numpy()[row_ids] > 1, -1, positions
            ).astype(np.int32)
            suffixes = pa.record_batch(
                [text_ids, masked_positions, *symbols], ["number", "position", *names]
            )
            yield suffixes.filter(
                mix64((text_ids + positions).view(np.uint64)) % sample_every == 0
            )

    return candidates.mapInArrow(
        encode,
        ", ".join(["number long, position int", *(f"{name} long" for name in names)]),
    )


def _with_prefix_lengths(method: SuffixTrees, candidates: DataFrame) -> DataFrame:
    """Assign each suffix the shortest ``prefix`` length whose group is not oversized.

    Group sizes are estimated from a sample, which only affects load balancing. A group still oversized at full length
    is itself a node at window depth, so its leaves are known repeats and are flagged with the full length plus one.
    """
    sample_every = max(method.group_size // _SAMPLED_SUFFIXES_PER_GROUP, 1)
    lengths = range(1, len(method.depths))
    sample = _extract_suffixes(method, candidates, sample_every).withColumn(
        "prefix", F.explode(F.lit(list(lengths)))
    )
    group_sizes = sample.groupBy(
        "prefix", _suffix_group_key(method).alias("group")
    ).count()
    oversized = checkpoint_dataframe(
        group_sizes.filter(F.col("count") > max(method.group_size // sample_every, 1))
    )

    suffixes = _extract_suffixes(method, candidates).withColumn("prefix", F.lit(1))
    for length in lengths:
        groups_to_split = oversized.filter(F.col("prefix") == length).select(
            "group", F.lit(length + 1).alias("longer")
        )
        joined = attach(
            suffixes.withColumn("group", _suffix_group_key(method)),
            groups_to_split,
            ["group"],
            "left",
        )
        suffixes = joined.withColumn("prefix", F.coalesce("longer", "prefix")).drop(
            "group", "longer"
        )
    return suffixes


def _suffix_group_key(method: SuffixTrees) -> Column:
    """Return a suffix's partition key: its prefix hash, or its text number for known repeats, which need no tree."""
    prefix_hashes = (
        F.xxhash64(*method.symbol_names[:length])
        for length in range(1, len(method.depths))
    )
    return decode(F.col("prefix"), dict(enumerate(prefix_hashes, 1)), F.col("number"))


def _find_repeated_suffixes(
    method: SuffixTrees, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build the subtrees and yield the leaves under internal nodes at window depth.

    Each subtree is stored as a suffix array and a longest common prefix (LCP) array. An internal node is a maximal
    run of leaves whose LCP is at least the node's depth (Abouelhoda et al., 2004).
    """
    for batch, group_offsets in rebatch_by_group(batches, ["group"]):
        keys = [
            segment_ids(np.diff(group_offsets)),
            *(batch[name].to_numpy() for name in method.symbol_names),
        ]
        leaves = np.lexsort(keys[::-1])
        prefix_matches = np.logical_and.accumulate(
            [key[leaves[1:]] == key[leaves[:-1]] for key in keys]
        )
        lcp = np.array(method.depths)[prefix_matches[1:].sum(axis=0)]
        node_sizes = np.diff(
            np.flatnonzero(np.concatenate([[True], lcp < method.window, [True]]))
        )
        is_repeat = np.repeat(node_sizes > 1, node_sizes) | (
            batch["prefix"].to_numpy()[leaves] == len(keys)
        )
        yield batch.select(["number", "position"]).take(leaves[is_repeat])


def _remove_passages(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = Words.of(batch["text"])
    row_ids = segment_ids(batch["starts"].value_lengths().fill_null(0).to_numpy())
    starts, ends = (batch[name].flatten().to_numpy() for name in ("starts", "ends"))
    lengths = np.where(
        words.counts[row_ids] < window,
        0,
        np.minimum(ends, words.counts[row_ids]) - starts,
    )
    keep_indices = np.delete(
        np.arange(len(words.starts)), ranges(words.bounds[row_ids] + starts, lengths)
    )
    row_offsets = np.searchsorted(keep_indices, words.bounds)

    # Keep one whitespace byte after each retained word except a text's last, and normalize it to a space.
    byte_starts = words.starts[keep_indices]
    sizes = words.lengths[keep_indices] + 1
    sizes[row_offsets[1:][np.diff(row_offsets) > 0] - 1] -= 1
    edges = np.concatenate(
        [
            [0],
            np.stack([byte_starts, byte_starts + sizes], axis=1).ravel(),
            [len(words.data)],
        ]
    )
    data = words.data[np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))]
    offsets = counts_to_offsets(sizes)
    data[offsets[1:][sizes > words.lengths[keep_indices]] - 1] = ord(" ")
    return pa.record_batch(
        {
            "id": batch["id"],
            "n_words": words.counts,
            "n_removed": words.counts - np.diff(row_offsets),
            "n_passages": np.bincount(row_ids[lengths > 0], minlength=len(batch)),
            "text": binary_array(data, offsets[row_offsets]).view(pa.string()),
        }
    )


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each window of ``width`` values, doubling the span at each step."""
    indices = np.arange(len(values), dtype=np.int32)
    span = 1
    while span < width:
        shift = min(span, width - span)
        is_right_smaller = values[shift:] < values[:-shift]
        indices = indices[:-shift] + is_right_smaller * (
            indices[shift:] - indices[:-shift]
        )
        values = np.minimum(values[shift:], values[:-shift])
        span = span + shift
    return indices
