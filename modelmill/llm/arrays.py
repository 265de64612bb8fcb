"""Vectorized array helpers for Python workers: word tokenization and hashing, ragged ranges, and sorted-row grouping."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa

from modelmill.session import register_pickle_by_value

register_pickle_by_value(__name__)

Item = TypeVar("Item")

# Lookup tables marking which byte values are part of a word.
NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# The increment and multipliers of the SplitMix64 generator.
GOLDEN, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(counts)), counts)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def slice_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split items into consecutive slices, each exceeding ``budget`` by at most the cost of its last item."""
    for start, end in pairwise(
        run_offsets(counts_to_offsets(costs)[:-1] // budget).tolist()
    ):
        yield slice(start, end)


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, along with the value offsets."""
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offsets_buffer, data_buffer = values.buffers()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(
        offsets_buffer,
        np.int64 if is_large else np.int32,
        values.offset + len(values) + 1,
    )
    offsets = offsets[values.offset :].astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one entry per segment of ``values``."""
    buffers = [
        None,
        *map(
            pa.py_buffer,
            (offsets.astype(np.int64) * values.itemsize, np.ascontiguousarray(values)),
        ),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def text_chunks(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``target_bytes`` bytes in the ``text`` column."""
    for batch in batches:
        for row_slice in slice_by_cost(
            np.diff(raw_bytes(batch["text"])[1]), target_bytes
        ):
            yield batch[row_slice]


def batch_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Batch consecutive items, flushing as soon as a batch reaches ``target_size``. The last batch may be smaller."""
    pending, size = [], 0
    for item in items:
        pending.append(item)
        if (size := size + size_fn(item)) >= target_size:
            yield pending
            pending, size = [], 0
    if pending:
        yield pending


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``keys`` so that no group spans batches. Yield each batch with its group offsets."""

    def concat_with_offsets(chunks):
        batch = pa.concat_batches(chunks)
        return batch, run_offsets(*(batch[key].to_numpy() for key in keys))

    pending = []
    for batch in filter(len, batches):
        last_group_start = int(
            run_offsets(*(batch[key].to_numpy() for key in keys))[-2]
        )
        if last_group_start or (
            pending and any(pending[-1][key][0] != batch[key][0] for key in keys)
        ):
            yield concat_with_offsets([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield concat_with_offsets(pending)


@dataclass(frozen=True)
class Words:
    """Tokenized texts, with words as byte ranges in ``data``. Text ``i`` spans words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> Words:
        data, offsets = raw_bytes(texts)
        in_word = np.frombuffer(data.tobytes().translate(word_bytes), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:])
        return cls(data, starts, ends + 1 - starts, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over the full length of each word, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_chunk(starts, remaining):
            return mix64(
                (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                + remaining.view(np.uint64) * GOLDEN
            )

        hashes = hash_chunk(self.starts, self.lengths)
        long_word_idx = np.flatnonzero(self.lengths > 8)
        num_extra_chunks = (self.lengths[long_word_idx] - 1) >> 3
        word_idx = np.repeat(long_word_idx, num_extra_chunks)
        offsets = 8 * ranges(1, num_extra_chunks)
        np.add.at(
            hashes,
            word_idx,
            hash_chunk(
                self.starts[word_idx] + offsets, self.lengths[word_idx] - offsets
            ),
        )
        return hashes


def ngram_hashes(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the n-gram formed by the ascending ``offsets`` from each position, zero-padding past the end."""
    padded = np.concatenate([hashes, np.zeros(offsets[-1], np.uint64)])
    ngrams = np.zeros(len(hashes), np.uint64)
    for offset in offsets:
        ngrams += padded[offset : offset + len(hashes)]
        ngrams *= GOLDEN
    return ngrams
