"""Tokenize documents and split them into pieces that fit in a training sequence."""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from modelmill.llm.arrays import (
    binary_array,
    counts_to_offsets,
    segment_ids,
    slice_by_cost,
    ranges,
    raw_bytes,
    text_chunks,
)
from modelmill.llm.frames import schema_with_id, select_id_and_text
from modelmill.session import register_pickle_by_value

register_pickle_by_value(__name__)

_BYTES_PER_BATCH = 2 << 20
_BYTES_PER_CALL = 1 << 11
_REMEMBERED_BYTES = 8 << 20

_LETTER, _SIGN, _SPACE, _BREAK, _OTHER = range(5)
_KINDS = {
    _LETTER: string.ascii_letters,
    _SIGN: string.digits + string.punctuation,
    _SPACE: " ",
    _BREAK: "\t\n\r",
}
_BYTE_KINDS = bytes(
    next((kind for kind in _KINDS if chr(byte) in _KINDS[kind]), _OTHER)
    for byte in range(256)
)
_SPLIT_PAIRS = {
    (_LETTER, _SIGN),
    (_LETTER, _SPACE),
    (_LETTER, _BREAK),
    (_SIGN, _SPACE),
    (_SIGN, _BREAK),
}
_SPLITS_BETWEEN = bytes(divmod(pair, 8) in _SPLIT_PAIRS for pair in range(256))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    max_length: int,
    eos_token_id: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per piece: the ID, zero-based ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32).

    Each document is tokenized and terminated with ``eos_token_id``. Only documents longer than ``max_length`` are
    split, and only their first piece may be shorter than that. Special token strings are encoded as ordinary text.
    Null or empty text produces just ``eos_token_id``. Null IDs and duplicate rows get no special handling, other
    columns are ignored, and empty input produces no rows. The tokenizer file only needs to exist on the driver.
    """
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = None
        for batch in text_chunks(batches, _BYTES_PER_BATCH):
            encoder = encoder or CachingEncoder(tokenizer_broadcast.value)
            token_ids, token_offsets = encoder.encode(batch["text"])
            yield _split_into_pieces(
                batch["id"],
                np.insert(token_ids, token_offsets[1:], eos_token_id),
                np.diff(token_offsets) + 1,
                max_length,
            )

    texts_df = select_id_and_text(documents, id_column, text_column)
    pieces_df = texts_df.mapInArrow(
        tokenize_partition,
        schema_with_id(texts_df, "piece int, start long, length long, ids binary"),
    )
    return pieces_df.withColumnRenamed("id", id_column)


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // max_length)
    doc_index = segment_ids(piece_counts)
    piece_index = ranges(0, piece_counts)
    ends = (
        doc_lengths[doc_index]
        - (piece_counts[doc_index] - 1 - piece_index) * max_length
    )
    starts = np.maximum(ends - max_length, 0)
    return pa.record_batch(
        {
            "id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": binary_array(token_ids, counts_to_offsets(ends - starts)),
        }
    )


class CachingEncoder:
    """Wraps a tokenizer with a size-bounded cache to avoid re-encoding repeated words. The token IDs are unchanged.

    Per-word caching is safe for byte-level tokenizers, which pre-tokenize text into words before merging bytes. Other
    tokenizers receive whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._is_byte_level = _is_plain_byte_level(self._tokenizer)
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._token_bytes = np.fromiter(
            (len(token or "") for token in tokens), np.int32
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of ``texts`` and the offsets that delimit each text."""
        data, byte_offsets = raw_bytes(texts)
        word_offsets = (
            _word_bounds(data, byte_offsets) if self._is_byte_level else byte_offsets
        )
        words = binary_array(data, word_offsets).dictionary_encode()
        cache_indices = self._entries(words.dictionary.cast(pa.string()))[
            words.indices.to_numpy()
        ]
        token_counts = np.diff(self._bounds)[cache_indices]
        return (
            self._ids[ranges(self._bounds[cache_indices], token_counts)],
            counts_to_offsets(token_counts)[
                np.searchsorted(word_offsets, byte_offsets)
            ],
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the distinct ``words``, tokenizing and caching any misses."""
        if self._words.nbytes > _REMEMBERED_BYTES:
            self._forget()
        cache_indices = np.array(pc.index_in(words, self._words).fill_null(-1))
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        token_ids, token_offsets = self._word_ids(new_words)
        self._bounds = np.concatenate(
            [self._bounds, len(self._ids) + token_offsets[1:]]
        )
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), np.concatenate([self._ids, token_ids])
        return cache_indices

    def _forget(self) -> None:
        self._words, self._ids, self._bounds = (
            pa.array([], pa.string()),
            np.empty(0, "<u4"),
            np.zeros(1, np.int64),
        )

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of ``words`` and the offsets that delimit each word."""
        byte_offsets, id_arrays = raw_bytes(words)[1], []
        for batch_slice in slice_by_cost(np.diff(byte_offsets), _BYTES_PER_CALL):
            batch = words[batch_slice].to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                [batch] if self._is_byte_level else batch,
                is_pretokenized=self._is_byte_level,
                add_special_tokens=False,
            )
            id_arrays += [np.array(encoding.ids, "<u4") for encoding in encodings]
        token_ids = np.concatenate([np.empty(0, "<u4"), *id_arrays])
        if self._is_byte_level:
            return token_ids, np.searchsorted(
                counts_to_offsets(self._token_bytes[token_ids]), byte_offsets
            )
        return token_ids, counts_to_offsets([len(id_array) for id_array in id_arrays])


def _word_bounds(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Return text boundaries plus offsets where adjacent ASCII bytes guarantee that a byte-level tokenizer splits."""
    kinds = np.frombuffer(data.tobytes().translate(_BYTE_KINDS), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = np.frombuffer(
        (kinds[:-1] * 8 + kinds[1:]).tobytes().translate(_SPLITS_BETWEEN), bool
    )
    is_boundary[:-2] |= (kinds[:-1] == _SPACE) & (kinds[1:] <= _SIGN)
    is_boundary[byte_offsets] = True
    return np.flatnonzero(is_boundary)


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    is_byte_level = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        is_byte_level
        and tokenizer.normalizer is None
        and all(token.special for token in added_tokens)
    )
