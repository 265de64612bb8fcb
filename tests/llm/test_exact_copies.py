from collections import Counter

import pytest
from pyspark.sql import functions as F

from modelmill.llm import exact_copies, queries, queries_sql
from modelmill.llm.exact_copies import (
    find_duplicate_groups,
    drop_exact_duplicates,
    loosely,
)
from tests.llm.support import documents, generate_text
from tests.support import assert_same_rows, sort_rows, collect_sorted

LONG_TEXT = generate_text(1, 60_000)
ROWS = [
    *((doc_id, "a third of all rows") for doc_id in range(100, 300)),
    *(
        (doc_id, f"the same long beginning {doc_id % 170}")
        for doc_id in range(300, 700)
    ),
    *[
        (1, None),
        (2, ""),
        (3, " "),
        (4, LONG_TEXT + "a"),
        (5, LONG_TEXT + "b"),
        (6, LONG_TEXT + "a"),
        (7, "é"),
        (8, "e\u0301"),
    ],
    *[
        (9, "repeated"),
        (9, "repeated"),
        (None, "repeated"),
        (None, "no id"),
        (None, "no id"),
        (10, "\0"),
    ],
]


def expected_groups(rows, select_id):
    result, seen = [], set()
    for doc_id, text in rows:
        ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = select_id(
            (other_id for other_id in ids if other_id is not None), default=None
        )
        result.append(
            (
                doc_id,
                keep_id,
                len(ids),
                doc_id == keep_id and (doc_id, text or "") not in seen,
            )
        )
        seen.add((doc_id, text or ""))
    return sort_rows(result)


@pytest.mark.parametrize("pick", [min, max])
def test_duplicate_groups_match_brute_force(spark, pick):
    assert collect_sorted(
        find_duplicate_groups(documents(spark, ROWS), keep_largest=pick is max)
    ) == expected_groups(ROWS, pick)


def test_duplicate_groups_are_correct_with_hash_collisions_at_scale(
    at_scale, monkeypatch
):
    original_hex_hash = exact_copies._hex_hash
    monkeypatch.setattr(
        exact_copies,
        "_hex_hash",
        lambda *values: original_hex_hash(*values[:-1], F.lit(0)),
    )
    assert collect_sorted(
        find_duplicate_groups(documents(at_scale, ROWS))
    ) == expected_groups(ROWS, min)


def test_skewed_duplicate_group_spans_range_partitions(spark):
    skewed_df = spark.range(8000).selectExpr(
        "id", "if(id % 2 = 0, 'hot', string(id)) as text"
    )
    partitioned_df = exact_copies._partition_by_range(
        skewed_df, F.col("text").cast("binary")
    )
    assert (
        max(
            Counter(
                collect_sorted(partitioned_df.select(F.spark_partition_id()))
            ).values()
        )
        < 2000
    )


def test_deduplication_with_normalisation_preserves_original_rows(spark):
    docs_df = documents(
        spark,
        [
            (3, "Some  Text"),
            (4, " some\ttext\n"),
            (5, None),
            (6, " "),
            (3, "Some  Text"),
        ],
    )
    deduplicated_df = drop_exact_duplicates(docs_df, normalise=loosely)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted(deduplicated_df) == collect_sorted(
        docs_df.filter("doc_id in (3, 5)").distinct()
    )


def test_empty_input(spark):
    assert collect_sorted(find_duplicate_groups(documents(spark, []))) == []


def test_query_matches_reference_sql(spark, corpus, corpus_sql):
    assert_same_rows(
        queries.exact_dedup(spark, corpus).toArrow(),
        corpus_sql(queries_sql.DUPLICATE_GROUPS),
    )
