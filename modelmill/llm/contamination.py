"""Benchmark decontamination using spaced seeds.

A spaced seed hashes a subset of the words in a short window, so it tolerates word substitutions. The seeds at every
document position are joined with the benchmark's seeds, and each hit is verified by comparing the surrounding text
word by word.

The benchmark is indexed in blocks of bounded size. Each block is broadcast and matched against the whole corpus in one
scan, so matching never shuffles document text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelmill.llm.arrays import (
    ALPHANUMERIC,
    Words,
    ngram_hashes,
    segment_ids,
    slice_by_cost,
    ranges,
    run_offsets,
    text_chunks,
)
from modelmill.llm.frames import (
    digest,
    schema_with_id,
    select_id_and_text,
    null_to_empty,
    exclude_keys,
)
from modelmill.session import checkpoint_dataframe, register_pickle_by_value

register_pickle_by_value(__name__)

# A 1 marks a hashed word. At least one mask is guaranteed to hit when 13 of 17 aligned words match.
MASKS = ("1110111", "1101001011", "1100010001011", "11001000100101")
BENCHMARK_BYTES_PER_BLOCK = 8 << 20

_FILTER_BITS = 24
_HITS_PER_STEP = 20_000


@dataclass(frozen=True)
class SpacedSeeds:
    """Two texts overlap when at least ``matches`` of ``window`` aligned words match, ignoring case and punctuation.

    A benchmark item with fewer than ``matches`` words must appear in full. Items with fewer than ``min_item_words``
    words are too generic to indicate contamination and never match.
    """

    window: int = 17
    matches: int = 13
    min_item_words: int = 8
    masks: tuple[str, ...] = MASKS

    def seeds(self, hashes: np.ndarray) -> Iterator[np.ndarray]:
        for mask in self.masks:
            yield ngram_hashes(
                hashes, [offset for offset, bit in enumerate(mask) if bit == "1"]
            )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    method: SpacedSeeds = SpacedSeeds(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BENCHMARK_BYTES_PER_BLOCK,
) -> DataFrame:
    """Return the id, ``item_id``, ``matched_words`` and ``item_words`` for each overlapping document-item pair.

    ``benchmark`` must have ``item_id`` and ``text`` columns. ``matched_words`` counts the item's words that match
    within verified overlaps. Uncontaminated documents, including those with null or empty text, produce no rows. Null
    ids are preserved, duplicate document rows are reported separately, texts are not truncated, and other columns are
    ignored. The result is empty if either input is empty.
    """
    overlaps = _find_overlaps(
        select_id_and_text(documents, id_column, text_column),
        _blocks(benchmark, block_bytes),
        method,
    )
    return overlaps.withColumnRenamed("id", id_column)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    method: SpacedSeeds = SpacedSeeds(),
    *,
    text_column: str = "text",
    block_bytes: int = BENCHMARK_BYTES_PER_BLOCK,
) -> DataFrame:
    """Drop the documents that ``find_contamination`` would flag, preserving all columns.

    The last benchmark block, usually the only one, is applied as a map-side filter. Matches from any other blocks are
    removed with an anti join, so a task never holds more than one index.
    """
    *other_blocks, last_block = _blocks(benchmark, block_bytes)
    if other_blocks:
        keyed_df = documents.select(
            digest(text_column).alias("id"), null_to_empty(text_column).alias("text")
        )
        documents = exclude_keys(
            documents,
            digest(text_column),
            _find_overlaps(keyed_df, other_blocks, method).select("id"),
        )
    return documents.filter(
        _is_clean(null_to_empty(text_column), _broadcast_block(last_block), method)
    )


def _blocks(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Hash-partition the distinct benchmark items into one or more blocks of up to roughly ``block_bytes``."""
    items = select_id_and_text(benchmark, "item_id", "text")
    num_blocks = (
        items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    ) // block_bytes + 1
    return [
        items.filter(
            F.pmod(F.xxhash64("id", "text"), F.lit(num_blocks)) == block_id
        ).distinct()
        for block_id in range(num_blocks)
    ]


def _broadcast_block(block: DataFrame) -> Broadcast:
    return block.sparkSession.sparkContext.broadcast(block.toArrow())


def _find_overlaps(
    documents: DataFrame, blocks: list[DataFrame], method: SpacedSeeds
) -> DataFrame:
    item_id_type = blocks[0].schema["id"].dataType.simpleString()
    overlap_dfs = []
    schema = schema_with_id(
        documents, f"item_id {item_id_type}, matched_words long, item_words long"
    )
    for broadcast_items in map(_broadcast_block, blocks):
        overlap_dfs.append(
            checkpoint_dataframe(
                documents.mapInArrow(_make_scanner(broadcast_items, method), schema)
            )
        )
        broadcast_items.unpersist()
    return reduce(DataFrame.union, overlap_dfs)


def _make_scanner(broadcast_items: Broadcast, method: SpacedSeeds):
    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _SeedIndex(
            _Tokens.of(broadcast_items.value["text"].combine_chunks()), method
        )
        item_ids = broadcast_items.value["id"].combine_chunks()
        for batch in text_chunks(batches):
            doc_indices, item_indices, match_counts = index.overlaps(
                _Tokens.of(batch["text"])
            )
            columns = (
                batch["id"].take(doc_indices),
                item_ids.take(item_indices),
                match_counts,
                np.diff(index.items.bounds)[item_indices],
            )
            yield pa.record_batch(
                list(columns), ["id", "item_id", "matched_words", "item_words"]
            )

    return scan_batches


def _is_clean(text: Column, broadcast_items: Broadcast, method: SpacedSeeds) -> Column:
    def has_no_overlap(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = _SeedIndex(
            _Tokens.of(broadcast_items.value["text"].combine_chunks()), method
        )
        for batch in text_chunks(pa.record_batch({"text": texts}) for texts in batches):
            doc_indices, _, _ = index.overlaps(_Tokens.of(batch["text"]))
            yield pa.array(np.bincount(doc_indices, minlength=len(batch)) == 0)

    return F.arrow_udf(has_no_overlap, "boolean")(text)


@dataclass(frozen=True)
class _Tokens:
    """Flattened word hashes for a batch of texts, with each word's text index (``owner``) and the text bounds."""

    hashes: np.ndarray
    owner: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Tokens:
        normalised = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
        )
        words = Words.of(normalised, ALPHANUMERIC)
        return cls(words.hashes(), segment_ids(words.counts), words.bounds)

    def around(
        self, positions: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word hashes at ``offsets`` from each position, and a mask of those within the same text."""
        indices = positions[:, None] + offsets
        text_indices = self.owner[positions, None]
        return self.hashes.take(indices, mode="clip"), (
            indices >= self.bounds[text_indices]
        ) & (indices < self.bounds[text_indices + 1])


class _SeedIndex:
    """Sorted benchmark seeds and their positions per mask, with a bitmap prefilter that rejects most non-matches."""

    def __init__(self, items: _Tokens, method: SpacedSeeds):
        self.items, self.method = items, method
        self._shift = 64 - min(len(items.hashes).bit_length() + 8, _FILTER_BITS)
        self._may_hit = np.zeros(1 << 64 - self._shift, bool)
        self._tables = []
        for seeds in method.seeds(items.hashes):
            order = np.argsort(seeds).astype(np.int32)
            self._tables.append((seeds[order], order))
            self._may_hit[seeds >> self._shift] = True

    def overlaps(
        self, doc_tokens: _Tokens
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the document index, item index and number of matched item words for each overlapping pair."""
        stride = max(len(self.items.hashes), 1)
        match_keys = np.empty(0, np.int64)
        for doc_positions, item_positions in self._hits(doc_tokens):
            hit_indices, matched_positions = self._verified(
                doc_tokens, doc_positions, item_positions
            )
            match_keys = np.union1d(
                match_keys,
                doc_tokens.owner[doc_positions[hit_indices]] * stride
                + matched_positions,
            )
        doc_indices = match_keys // stride
        item_indices = self.items.owner[match_keys % stride]
        pair_offsets = run_offsets(doc_indices, item_indices)
        return (
            doc_indices[pair_offsets[:-1]],
            item_indices[pair_offsets[:-1]],
            np.diff(pair_offsets),
        )

    def _hits(self, doc_tokens: _Tokens) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all pairs of document and item positions with equal seeds, in batches of bounded size."""
        for seeds, (item_seeds, positions) in zip(
            self.method.seeds(doc_tokens.hashes), self._tables
        ):
            candidates = np.flatnonzero(
                self._may_hit[(seeds >> self._shift).view(np.int64)]
            )
            starts = np.searchsorted(item_seeds, seeds[candidates])
            counts = (
                np.searchsorted(item_seeds, seeds[candidates], side="right") - starts
            )
            for chunk in slice_by_cost(counts, _HITS_PER_STEP):
                yield np.repeat(candidates[chunk], counts[chunk]), positions[
                    ranges(starts[chunk], counts[chunk])
                ]

    def _verified(
        self, doc_tokens: _Tokens, doc_positions: np.ndarray, item_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hit index and item position of each matching word in a window that meets the match threshold."""
        window = self.method.window
        offsets = np.arange(1 - window, window)
        doc_hashes, within_doc = doc_tokens.around(doc_positions, offsets)
        item_hashes, within_item = self.items.around(item_positions, offsets)
        is_match = (doc_hashes == item_hashes) & within_doc & within_item
        cumulative_matches = np.pad(np.cumsum(is_match, axis=1), ((0, 0), (1, 0)))
        item_lengths = np.diff(self.items.bounds)[
            self.items.owner[item_positions], None
        ]
        min_matches = np.clip(
            item_lengths, self.method.min_item_words, self.method.matches
        )
        meets_threshold = (
            cumulative_matches[:, window:] - cumulative_matches[:, :window]
            >= min_matches
        )
        # Every window contains the hit, so the qualifying windows form one contiguous span.
        span_start = meets_threshold.argmax(axis=1) + offsets[0]
        span_end = offsets[-1] - meets_threshold[:, ::-1].argmax(axis=1)
        in_span = (
            meets_threshold.any(axis=1)[:, None]
            & (offsets >= span_start[:, None])
            & (offsets <= span_end[:, None])
        )
        hit_indices, offset_indices = np.nonzero(is_match & in_span)
        return hit_indices, item_positions[hit_indices] + offsets[offset_indices]
