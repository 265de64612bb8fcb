import re
from collections import Counter

import pytest

from modelmill.llm import queries, queries_sql, repeats
from modelmill.llm.originals import DistinctTexts
from modelmill.llm.repeats import SuffixTrees, remove_repeats
from tests.llm.support import replace_words, documents, generate_text
from tests.support import assert_same_rows, sort_rows, collect_sorted

PASSAGE = generate_text(1, 60)
ROWS = [
    *(
        (
            doc_id,
            f"{generate_text(doc_id, 9)} {PASSAGE}\n{generate_text(-doc_id - 500, 40, 90)}",
        )
        for doc_id in range(100, 160)
    ),
    *[
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "short text"),
        (5, "short text"),
        (None, generate_text(2, 50)),
        (None, generate_text(3, 50)),
    ],
    *[
        (6, generate_text(4, 35)),
        (7, f"é\t{generate_text(4, 35)}\x0b ü "),
        (8, generate_text(5, 34)),
        (9, f"a {generate_text(5, 34)} b"),
    ],
    *[
        (10, generate_text(6, 80)),
        (10, generate_text(6, 80)),
        (11, replace_words(generate_text(6, 80), [40])),
        (11, "same id, other text"),
    ],
    *[
        (12, "la " * 36),
        (13, "lu " * 35),
        (14, f"{generate_text(7, 40)} and {generate_text(7, 40)}{' mi' * 3000}"),
    ],
    *[(15, generate_text(8, 60_000)), (16, generate_text(8, 60_000)[-400:])],
]


def brute_force_repeats(rows, window):
    tokenized_docs = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    doc_ngrams = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in tokenized_docs
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    result = []
    for (doc_id, _), words, ngrams in zip(rows, tokenized_docs, doc_ngrams):
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        result.append(
            (
                doc_id,
                len(words),
                len(removed),
                sum(i - 1 not in removed for i in removed),
                deduplicated_text,
            )
        )
    return sort_rows(result)


@pytest.mark.parametrize(
    "method", [SuffixTrees(), SuffixTrees(window=2, group_size=16)]
)
def test_remove_repeats_matches_brute_force(spark, method):
    assert collect_sorted(
        remove_repeats(documents(spark, ROWS), method)
    ) == brute_force_repeats(ROWS, method.window)


def test_matches_brute_force_with_small_groups_large_scale_plans_and_executor_loss(
    at_scale,
):
    rows = list(dict(ROWS).items())
    assert collect_sorted(
        remove_repeats(documents(at_scale, rows), SuffixTrees(group_size=8))
    ) == brute_force_repeats(rows, 35)


def test_prefix_length_increases_until_groups_fit_size_limit(spark):
    rows = [
        (
            doc_id,
            f"{doc_id} {generate_text(1, 30)} {generate_text(doc_id // 2 + 9, 40)}",
        )
        for doc_id in range(60)
    ]
    method = SuffixTrees(group_size=8)
    distinct_texts = DistinctTexts.of(documents(spark, rows), "doc_id", "text")
    suffixes_df = repeats._with_prefix_lengths(
        method,
        distinct_texts.texts_with(
            repeats._find_candidate_windows(method, distinct_texts)
        ),
    )
    group_sizes = Counter(
        collect_sorted(
            suffixes_df.filter("prefix <= 3").select(
                "prefix", repeats._suffix_group_key(method)
            )
        )
    )
    assert {prefix for prefix, _ in group_sizes} == {1, 2, 3} and 2 <= max(
        group_sizes.values()
    ) <= 8


def test_texts_are_shuffled_only_once(at_scale):
    distinct_texts = DistinctTexts.of(documents(at_scale, ROWS), "doc_id", "text")
    plan = (
        distinct_texts.texts_with(at_scale.range(9).toDF("number"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert re.search(r"FileScan parquet \S*text#.*Bucketed: true", plan)


def test_handles_empty_input(spark):
    assert collect_sorted(remove_repeats(documents(spark, []))) == []


def test_substring_dedup_query_matches_reference_sql(spark, corpus, corpus_sql):
    assert_same_rows(
        queries.substring_dedup(spark, corpus).toArrow(),
        corpus_sql(queries_sql.WORDS_OUTSIDE_REPEATS),
    )
