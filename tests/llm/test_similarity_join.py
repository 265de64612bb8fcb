import random
from itertools import combinations

import pytest

from modelmill.llm import chosen_paths, queries
from modelmill.llm.chosen_paths import ChosenPaths
from modelmill.llm.components import connected_components
from modelmill.llm.similarity_join import drop_near_duplicates, similarity_join
from modelmill.sources.frames import literal_frame
from tests.llm.support import replace_words, documents, get_physical_plan, generate_text
from tests.support import sort_rows, collect_sorted

BASE = generate_text(1, 150)
LONG = generate_text(2, 40_000)
ROWS = [
    *(
        (
            n,
            replace_words(
                BASE, random.Random(n).sample(range(150), 1 + n % 4), f"v{n}"
            ),
        )
        for n in range(100, 220)
    ),
    *((n, f"{generate_text(3, 40)} {generate_text(n, 40)}") for n in range(300, 360)),
    *((n, generate_text(4, 300)[40 * (n - 400) :]) for n in range(400, 430)),
    *[
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "two words"),
        (5, "two  words"),
        (6, "two other words"),
        (7, LONG),
    ],
    *[
        (8, replace_words(LONG, range(39_000, 40_000))),
        (9, replace_words(LONG, range(30_000, 40_000))),
        (None, BASE),
    ],
    *[
        (10, generate_text(5, 14)),
        (10, generate_text(5, 14)),
        (11, " ".join(generate_text(5, 14).split()[:12])),
        (None, "no id"),
    ],
]


def brute_force_similarity_join(rows, threshold=0.8):
    """Return each row's cluster ID, cluster size and link count, and the Jaccard similarity of each linked pair."""
    tokenized_docs = [(text or "").split() for _, text in rows]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenized_docs
    ]
    intersection_sizes = {
        (a, b): len(shingles[a] & shingles[b])
        for a, b in combinations(range(len(rows)), 2)
    }
    similarity = {
        (a, b): count / (len(shingles[a]) + len(shingles[b]) - count)
        for (a, b), count in intersection_sizes.items()
    }
    links, cluster_labels = {
        pair: value for pair, value in similarity.items() if value >= threshold
    }, list(range(len(rows)))
    for a, b in links:
        cluster_labels = [
            cluster_labels[a] if label == cluster_labels[b] else label
            for label in cluster_labels
        ]
    result = []
    for index, (doc_id, _) in enumerate(rows):
        member_ids = [
            rows[i][0]
            for i, label in enumerate(cluster_labels)
            if label == cluster_labels[index]
        ]
        cluster_id = min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        result.append(
            (doc_id, cluster_id, len(member_ids), sum(index in pair for pair in links))
        )
    return sort_rows(result), links


def test_clusters_match_brute_force(spark):
    assert (
        collect_sorted(similarity_join(documents(spark, ROWS)).classes())
        == brute_force_similarity_join(ROWS)[0]
    )


def test_finds_all_links_with_small_blocks_and_large_scale_plans(at_scale):
    rows = ROWS[:210]
    result = similarity_join(
        documents(at_scale, rows), ChosenPaths(depth=2, small_bucket=4, block_sets=16)
    )
    expected_clusters, expected_links = brute_force_similarity_join(rows)
    assert collect_sorted(result.classes()) == expected_clusters
    assert collect_sorted(result.links()) == sort_rows(
        (rows[a][0], rows[b][0], value) for (a, b), value in expected_links.items()
    )


def test_meets_target_recall_at_similarity_threshold(spark):
    texts = [generate_text(seed, 104) for seed in range(300)]
    rows = [
        *enumerate(texts),
        *enumerate((" ".join(text.split()[:84]) for text in texts), 1000),
    ]
    assert ChosenPaths(recall=0.9).runs < ChosenPaths().runs
    method = ChosenPaths(recall=0.9, depth=3, small_bucket=1)
    assert similarity_join(documents(spark, rows), method).links().count() > 260


def test_prunes_boilerplate_matches_from_large_buckets_without_losing_links(
    spark, monkeypatch
):
    rows = [
        (doc_id, f"{generate_text(0, 44)} {generate_text(doc_id, 60)}")
        for doc_id in range(1, 3000)
    ]
    rows += [(-doc_id, replace_words(text, [70])) for doc_id, text in rows[:50]]
    pair_counts = []
    original_prune = chosen_paths._without_bystanders

    def prune_spy(method, leaves_df):
        pruned_df = original_prune(method, leaves_df)
        pair_counts.extend(
            df.filter("members > 16").groupBy().sum("members").first()[0] or 0
            for df in (leaves_df, pruned_df)
        )
        return pruned_df

    monkeypatch.setattr(chosen_paths, "_without_bystanders", prune_spy)
    links_df = similarity_join(
        documents(spark, rows), ChosenPaths(small_bucket=16, block_sets=16)
    ).links()
    assert collect_sorted(links_df.drop("similarity")) == sort_rows(
        (-doc_id, doc_id) for doc_id in range(1, 51)
    )
    assert pair_counts[1] < pair_counts[0] / 20


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    docs_df = documents(spark, ROWS[210:])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted(deduplicated_df) == collect_sorted(
        docs_df.filter("doc_id in (1, 4, 6, 7, 9, 10) or doc_id is null").distinct()
    )


@pytest.mark.parametrize(("first", "second"), [(None, ""), ("", None)])
def test_drop_near_duplicates_uses_bucketed_scan_and_preserves_columns(
    scattered, first, second
):
    rows = [
        (1, first, "a"),
        (2, second, "b"),
        (None, BASE, "c"),
        (5, BASE, "d"),
        (4, BASE, None),
    ]
    rows += [(6, replace_words(BASE, [9]), "e")]
    deduplicated_df = drop_near_duplicates(
        literal_frame(scattered, rows, "doc_id long, text string, carried string")
    )
    assert get_physical_plan(deduplicated_df).count(
        "Exchange hashpartitioning"
    ) == 1 and "Bucketed: true" in get_physical_plan(deduplicated_df)
    assert collect_sorted(deduplicated_df) == [rows[0], rows[4]]


def test_connected_components_on_long_chains(spark):
    nodes = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(nodes[:119], nodes[1:120]),
        *zip(nodes[120:], nodes[121:]),
        (500, 500),
    ]
    roots = {
        node: min(component)
        for component in (nodes[:120], nodes[120:])
        for node in component
    }
    components_df = connected_components(literal_frame(spark, edges, "a long, b long"))
    assert collect_sorted(components_df) == sort_rows(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_handles_empty_input_and_rejects_invalid_recall(spark):
    assert collect_sorted(similarity_join(documents(spark, [])).classes()) == []
    with pytest.raises(ValueError, match="recall"):
        ChosenPaths(recall=1)


def test_jaccard_join_query_matches_brute_force(spark, corpus, corpus_sql):
    rows = [
        tuple(row.values())
        for row in corpus_sql("select doc_id, text from documents").to_pylist()
    ]
    assert (
        collect_sorted(queries.jaccard_join(spark, corpus))
        == brute_force_similarity_join(rows)[0]
    )
