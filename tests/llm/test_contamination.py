import re
from itertools import combinations

import numpy as np
import pytest

from modelmill.llm import queries
from modelmill.llm.contamination import (
    SpacedSeeds,
    drop_contaminated,
    find_contamination,
)
from modelmill.llm.frames import stored
from tests.llm.support import replace_words, documents, get_physical_plan, generate_text
from tests.support import sort_rows, collect_sorted

# Synthetic benchmark data.
BENCHMARK_TEXT = generate_text(1, 40)
BENCHMARK_ITEMS = [
    (1, BENCHMARK_TEXT),
    (1, BENCHMARK_TEXT),
    (2, generate_text(2, 9)),
    (3, "too short"),
    (4, None),
    (5, ""),
    (None, "É la " * 10),
]
ROWS = [
    *[
        (1, None),
        (2, ""),
        (3, "too short"),
        (4, generate_text(9, 300)),
        (5, BENCHMARK_TEXT),
        (5, BENCHMARK_TEXT),
        (None, f"{BENCHMARK_TEXT} {generate_text(2, 9)}"),
    ],
    *[
        (6, replace_words(BENCHMARK_TEXT, range(0, 40, 4))),
        (7, replace_words(BENCHMARK_TEXT, range(0, 40, 3))),
        (8, BENCHMARK_TEXT.upper().replace(" ", "”, “")),
    ],
    *[
        (9, " ".join(BENCHMARK_TEXT.split()[-13:])),
        (10, " ".join(BENCHMARK_TEXT.split()[:12])),
        (11, " ".join(BENCHMARK_TEXT.split()[12:24])),
    ],
    *[
        (12, replace_words(generate_text(2, 9), [4])),
        (13, f"{generate_text(3, 60_000)} {BENCHMARK_TEXT}"),
        (14, "é LA " * 200),
    ],
]


def create_benchmark_df(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def brute_force_contamination(rows, items):
    """Find overlaps by comparing every benchmark item with every document at every offset."""
    overlaps = []
    for doc_id, doc_text in rows:
        doc_hashes = np.array(
            list(map(hash, re.findall(r"[^\W_]+", (doc_text or "").lower())))
        )
        for item_id, item_text in set(items):
            item_hashes = np.array(
                list(map(hash, re.findall(r"[^\W_]+", (item_text or "").lower())))
            )
            doc_positions, item_positions = np.nonzero(
                doc_hashes[:, None] == item_hashes
            )
            offsets, counts = np.unique(
                doc_positions - item_positions, return_counts=True
            )
            min_matches, matched = min(max(len(item_hashes), 8), 13), set()
            for offset in offsets[counts >= min_matches]:
                aligned = item_positions[doc_positions - item_positions == offset]
                windows = (
                    aligned[(aligned >= start) & (aligned < start + 17)]
                    for start in aligned
                )
                matched.update(
                    *(window for window in windows if len(window) >= min_matches)
                )
            overlaps += [(doc_id, item_id, len(matched), len(item_hashes))] * bool(
                matched
            )
    return sort_rows(overlaps)


def test_seed_masks_cover_every_allowed_substitution_pattern():
    seeds = SpacedSeeds()
    mask_regex = re.compile("|".join(mask.replace("0", ".") for mask in seeds.masks))
    for replaced in combinations(range(seeds.window), seeds.window - seeds.matches):
        assert mask_regex.search(
            "".join(
                "0" if position in replaced else "1" for position in range(seeds.window)
            )
        )
    assert mask_regex.search("1" * seeds.min_item_words)


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_overlaps_match_brute_force(spark, block_bytes):
    actual = collect_sorted(
        find_contamination(
            documents(spark, ROWS),
            create_benchmark_df(spark, BENCHMARK_ITEMS),
            block_bytes=block_bytes,
        )
    )
    assert actual == brute_force_contamination(ROWS, BENCHMARK_ITEMS)
    assert {row[0] for row in actual} == {None, 5, 6, 8, 9, 13, 14}


@pytest.mark.parametrize("block_bytes", [1 << 20, 250])
def test_drop_contaminated_preserves_clean_rows(spark, block_bytes):
    docs_df = documents(spark, ROWS)
    clean_df = drop_contaminated(
        docs_df, create_benchmark_df(spark, BENCHMARK_ITEMS), block_bytes=block_bytes
    )
    assert collect_sorted(clean_df) == collect_sorted(
        docs_df.filter("doc_id in (1, 2, 3, 4, 7, 10, 11, 12)")
    )


def test_drop_contaminated_uses_single_scan_without_join_or_shuffle(at_scale):
    rows = [
        *ROWS,
        *((doc_id, generate_text(doc_id, 40_000)) for doc_id in range(20, 32)),
    ]
    docs_df = stored(documents(at_scale, rows), "documents")
    clean_df = drop_contaminated(
        docs_df, create_benchmark_df(at_scale, BENCHMARK_ITEMS)
    )
    assert (
        "Join" not in get_physical_plan(clean_df)
        and "Exchange" not in get_physical_plan(clean_df)
        and get_physical_plan(clean_df).count("FileScan") == 1
    )
    assert collect_sorted(clean_df) == collect_sorted(
        docs_df.filter("doc_id in (1, 2, 3, 4, 7, 10, 11, 12) or doc_id >= 20")
    )


@pytest.mark.parametrize(("rows", "items"), [([], BENCHMARK_ITEMS), (ROWS, [])])
def test_empty_documents_or_benchmark(spark, rows, items):
    rows = documents(spark, rows)
    items = create_benchmark_df(spark, items)
    assert collect_sorted(find_contamination(rows, items)) == []
    assert collect_sorted(drop_contaminated(rows, items)) == collect_sorted(rows)


def test_query_matches_brute_force(spark, corpus, corpus_sql):
    tables = corpus_sql("select doc_id, text from documents"), corpus_sql(
        "select item_id, text from benchmark"
    )
    expected = brute_force_contamination(
        *([tuple(row.values()) for row in table.to_pylist()] for table in tables)
    )
    assert (
        expected and collect_sorted(queries.decontamination(spark, corpus)) == expected
    )
