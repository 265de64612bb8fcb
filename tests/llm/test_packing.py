import math
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from modelmill.llm import queries
from modelmill.llm.packing import pack, assemble_sequences
from modelmill.llm.packing_plan import linear_groups, plan_packing, plan_size
from modelmill.llm.tokens import (
    CachingEncoder,
    tokenize_into_pieces,
    resolve_tokenizer_path,
)
from tests.llm.support import documents, generate_text, add_conflicting_columns
from tests.support import collect_sorted

FRAGMENTS = [
    *"ab1.'- \n\t\r\x0b\x1c\0é語\u00a0\u2003😀",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@cache
def tokenizers_of(name):
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    reference_tokenizer.encode_special_tokens = True
    return reference_tokenizer, CachingEncoder(
        Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    )


def reference_token_ids(text, name=queries.TOKENIZER):
    return tokenizers_of(name)[0].encode(text or "", add_special_tokens=False).ids


def check_and_count_sequences(placements, capacity):
    """Assert (sequence, offset, length) placements are contiguous and within capacity; return the sequence count."""
    sequence_lengths = Counter()
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    assert all(total <= capacity for total in sequence_lengths.values())
    return len(sequence_lengths)


def count_planned_sequences(counts, capacity, groups, small_share):
    plan = plan_packing(counts, capacity, groups, small_share)
    placements = [
        (sequence + rank // per_sequence, offset + rank % per_sequence * length, length)
        for length, count, sequence, per_sequence, offset in plan
        for rank in range(count)
    ]
    assert Counter(length for *_, length in placements) == counts
    assert check_and_count_sequences(placements, capacity) == plan_size(plan)
    return plan_size(plan)


@pytest.mark.parametrize("name", [queries.TOKENIZER, "word_bpe_49k.json"])
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=8,
    )
)
@settings(deadline=None, database=None, max_examples=400)
def test_caching_encoder_matches_reference_tokenizer(name, texts):
    ids, bounds = tokenizers_of(name)[1].encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == [
        reference_token_ids(text, name) for text in texts
    ]


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 40)),
    st.integers(1, 30),
    st.sampled_from([0.0, 0.1, 0.25]),
)
@settings(deadline=None, database=None)
def test_packing_plan_assigns_every_piece(counts, groups, small_share):
    count_planned_sequences(counts, 60, groups, small_share)


def test_linear_groups_are_equal_sized_and_ordered():
    assert linear_groups({9: 1, 8: 3, 7: 1, 5: 4}, 3) == [
        {9: 1, 8: 2},
        {8: 1, 7: 1, 5: 1},
        {5: 3},
    ]


def test_configuration_packing_outperforms_best_fit_on_adversarial_input():
    counts = {51: 60, 27: 60, 26: 60, 23: 120}
    assert (
        count_planned_sequences(counts, 100, 5, 0.2) == 90
        and count_planned_sequences(counts, 100, 5, 1.0) == 110
    )


def test_packed_sequences_round_trip_all_documents(scattered):
    rows = [
        (1, None),
        (2, ""),
        (3, "a" + " a" * 62),
        (4, "a" + " a" * 63),
        (5, generate_text(1, 9000)),
        (None, "no id"),
    ]
    rows += [
        (6, "twice"),
        (6, "twice"),
        *((doc_id, generate_text(doc_id, doc_id % 25)) for doc_id in range(10, 90)),
    ]
    pieces_df = tokenize_into_pieces(
        documents(scattered, rows), resolve_tokenizer_path(queries.TOKENIZER), 64, 0
    )
    packed_df = pack(add_conflicting_columns(pieces_df), 64)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    placements = packed_df.collect()
    expected = {doc_id: [*reference_token_ids(text), 0] for doc_id, text in rows}
    assert check_and_count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in placements], 64
    ) == len(sequences)
    assert sum(row.length for row in placements) == sum(
        len(expected[doc_id]) for doc_id, _ in rows
    )
    assert len(placements) == sum(
        math.ceil(len(expected[doc_id]) / 64) for doc_id, _ in rows
    )
    for row in placements:
        assert (
            sequences[row.sequence_id][row.offset :][: row.length]
            == expected[row.doc_id][row.start :][: row.length]
        )


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert collect_sorted(queries.packing_manifest(documents(spark, []))) == []
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack(spark.range(10).selectExpr("id as doc_id", "id as length"), 8)


def test_sequence_packing_query_splits_documents_and_packs_near_optimally(
    spark, corpus, corpus_sql
):
    placements = queries.sequence_packing(spark, corpus).collect()
    pieces_by_doc = defaultdict(list)
    for row in sorted(placements):
        pieces_by_doc[row.doc_id].append(
            (row.piece, row.start, row.length, row.ids_crc32)
        )
    for row in corpus_sql("select doc_id, text from documents").to_pylist():
        ids = np.array([*reference_token_ids(row["text"]), 0], "<u4")
        bounds = [
            (max(end - 2048, 0), end) for end in reversed(range(len(ids), 0, -2048))
        ]
        assert pieces_by_doc.pop(row["doc_id"]) == [
            (n, a, b - a, zlib.crc32(ids[a:b])) for n, (a, b) in enumerate(bounds)
        ]
    num_sequences = check_and_count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in placements], 2048
    )
    assert (
        not pieces_by_doc
        and num_sequences <= math.ceil(sum(row.length for row in placements) / 2048) + 1
    )
