import math
import random

import numpy as np
import pytest

from modelmill.llm import language_model, queries, queries_sql, recurrent
from modelmill.llm.arrays import counts_to_offsets
from modelmill.llm.language_model import LanguageModel
from modelmill.llm.recurrent import Network
from modelmill.session import scratch_scope
from tests.llm.support import documents, generate_text
from tests.support import assert_same_rows, collect_sorted

TINY_NETWORK = Network(hidden=5, classes=3, class_size=2)


def random_weights():
    return np.random.default_rng(0).normal(
        0, 0.7, len(TINY_NETWORK.initial(np.ones(TINY_NETWORK.end + 1)))
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    weights = random_weights()
    window = *rng.integers(0, TINY_NETWORK.end + 1, (2, 6, 4)), rng.normal(
        0, 0.5, (TINY_NETWORK.hidden, 4)
    )
    steps = 1e-6 * np.eye(len(weights))
    loss_deltas = [
        TINY_NETWORK.gradient(weights + step, *window)[0]
        - TINY_NETWORK.gradient(weights - step, *window)[0]
        for step in steps
    ]
    assert TINY_NETWORK.gradient(weights, *window)[1] == pytest.approx(
        np.array(loss_deltas) / 2e-6, abs=1e-6
    )


def test_next_token_probabilities_sum_to_one():
    sequences = [
        [2, 0, 5],
        *([2, 0, 5, token] for token in range(TINY_NETWORK.end + 1)),
    ]
    offsets = counts_to_offsets(list(map(len, sequences)))
    prefix_log_prob, *extended_log_probs = TINY_NETWORK.log_probabilities(
        random_weights(), np.concatenate(sequences), offsets
    )
    assert np.exp(
        np.array(extended_log_probs) - prefix_log_prob
    ).sum() == pytest.approx(1)


def test_hidden_state_carries_across_windows_and_resets_between_documents(monkeypatch):
    rng = np.random.default_rng(2)
    weights = random_weights()
    sequences = [
        np.append(rng.integers(0, TINY_NETWORK.end, size), TINY_NETWORK.end)
        for size in (7, 0, 90, 7, 31)
    ]
    individual_scores = [
        -TINY_NETWORK.gradient(
            weights, np.roll(tokens, 1)[:, None], tokens[:, None], np.zeros((5, 1))
        )[0]
        for tokens in sequences
    ]
    monkeypatch.setattr(recurrent, "_TOKENS_PER_SCORED_WINDOW", 8)
    batched_scores = TINY_NETWORK.log_probabilities(
        weights, np.concatenate(sequences), counts_to_offsets(list(map(len, sequences)))
    )
    assert batched_scores == pytest.approx(individual_scores)


def test_model_averaged_across_partitions_learns_word_order(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_MODELS_PER_AVERAGE", 2)
    phrases = ["ra ra ti", "ko ra mu", "ti mu ko ko"]
    rng = random.Random(0)
    rows = [(doc_id, " ".join(rng.choices(phrases, k=100))) for doc_id in range(600)]
    model = LanguageModel.fit(
        documents(spark, rows[1:]), Network(classes=2, class_size=2)
    )
    words = rows[0][1].split()
    test_rows = [rows[0], (1, " ".join(rng.sample(words, len(words))))]
    ordered, shuffled = sorted(model.score(documents(spark, test_rows)).collect())
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert (
        ordered.score > 0.7 * ordered.base_score
        and shuffled.score < shuffled.base_score
    )


def test_scores_edge_case_rows_and_looks_up_rare_words_with_join(at_scale):
    rows = [
        (1, None),
        (2, ""),
        (3, "A a\x0bÉ é"),
        (3, "A a\x0bÉ é"),
        (None, generate_text(1, 20_000, 40)),
    ]
    model = LanguageModel.fit(documents(at_scale, rows), TINY_NETWORK, common_words=10)
    assert (model.tokens, model.distinct) == (20_013, 44)
    null_row, empty_row, original_row, duplicate_row, long_row = collect_sorted(
        model.score(documents(at_scale, rows))
    )
    assert null_row[1:] == pytest.approx(empty_row[1:]) and null_row[
        1:4
    ] == pytest.approx((1, 1, math.log10(6 / 20_058)))
    assert original_row == pytest.approx(duplicate_row) and long_row[:3] == (
        None,
        20_001,
        20_001,
    )

    # Words outside the network's vocabulary, plus one unseen word, share the unknown token's probability.
    words = ["a", "É", "é", "unseen", *(f"w{index}" for index in range(40))]
    scores = sorted(
        row.score
        for row in model.score(documents(at_scale, list(enumerate(words)))).collect()
    )
    single_token_docs = np.array(
        [[token, TINY_NETWORK.end] for token in range(TINY_NETWORK.end)]
    ).ravel()
    expected = np.exp(
        TINY_NETWORK.log_probabilities(
            model.weights,
            single_token_docs,
            np.arange(0, len(single_token_docs) + 1, 2),
        )
    ).sum()
    assert sum(10**score for score in scores) == pytest.approx(expected, rel=1e-4)


@pytest.mark.parametrize("rows", [[], [(1, generate_text(1, 500, 40)), (2, None)]])
def test_saved_model_gives_same_scores_after_scratch_cleanup(spark, folder, rows):
    test_df = documents(spark, [(1, generate_text(2, 100, 60))])
    with scratch_scope(spark):
        model = LanguageModel.fit(documents(spark, rows), TINY_NETWORK, common_words=10)
        model.save(folder)
        expected = model.score(test_df).first()
    assert tuple(LanguageModel.load(folder).score(test_df).first()) == pytest.approx(
        tuple(expected), rel=1e-12
    )


def test_empty_input(spark):
    model = LanguageModel.fit(documents(spark, []), TINY_NETWORK)
    assert collect_sorted(model.score(documents(spark, []))) == []
    assert model.score(documents(spark, [(1, "new")])).first().score == pytest.approx(
        math.log10(0.25)
    )


def test_query_matches_reference_sql_and_beats_unigram_baseline_on_held_out_documents(
    spark, corpus, corpus_sql
):
    actual = queries.language_model_scores(spark, corpus).toArrow()
    expected = corpus_sql(queries_sql.WORD_COUNT_SCORES)
    assert_same_rows(actual.select(expected.column_names), expected)
    held_out = actual.filter(actual["held_out"]).to_pydict()
    assert sum(held_out["score"]) > 0.98 * sum(held_out["base_score"])
