import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from modelmill.llm.arrays import Words, slice_by_cost, rebatch_by_group


@given(st.lists(st.text("ab\0é \n\x0b\u00a0", max_size=40), max_size=6))
@settings(deadline=None, database=None)
def test_words_split_on_ascii_whitespace_and_hash_without_collisions(texts):
    words = Words.of(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    tokens = sum(expected, [])
    hashes = words.hashes().tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 7))
@settings(deadline=None, database=None)
def test_groups_are_never_split_between_batches(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    groups = [
        group.tolist()
        for batch, offsets in rebatch_by_group(batches, ["key"])
        for group in np.split(batch["key"].to_numpy(), offsets[1:-1])
    ]
    assert groups == [[key] * keys.count(key) for key in sorted(set(keys))]


def test_slice_by_cost_covers_all_items_and_respects_budget():
    costs = np.array([3, 0, 50, 1, 1, 9, 2])
    slices = list(slice_by_cost(costs, 10))
    assert np.concatenate([costs[chunk] for chunk in slices]).tolist() == costs.tolist()
    assert all(costs[chunk][:-1].sum() < 10 for chunk in slices)
    assert list(slice_by_cost(np.array([], int), 10)) == []
