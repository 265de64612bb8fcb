"""All addresses, numbers and credentials in these tests are synthetic."""

import hashlib
import random
import re

import pytest

from modelmill.llm import queries
from modelmill.llm.personal_data import find_personal_data
from modelmill.llm.span_examples import generate_synthetic_examples
from modelmill.llm.span_model import SpanModel
from modelmill.sources.inputs import read_source
from tests.llm.support import documents
from tests.support import sort_rows, collect_sorted


def passes_luhn(value):
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    return (
        12 <= len(digits) <= 19
        and sum([*digits[::2], *(sum(divmod(2 * d, 10)) for d in digits[1::2])]) % 10
        == 0
    )


STRICT_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= sum(map(str.isdigit, value)) <= 15,
    ),
}


def find_strict_spans(text):
    matches = (
        (kind, match)
        for kind, (pattern, _) in STRICT_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
    )
    return sorted(
        (
            (kind, *match.span())
            for kind, match in matches
            if STRICT_PII_RULES[kind][1](match[0])
        ),
        key=lambda s: s[1],
    )


@pytest.fixture(scope="module")
def model(spark, corpus):
    return SpanModel.fit(
        generate_synthetic_examples(read_source(spark, corpus, "documents"))
    )


def test_rule_based_spans_match_reference_regexes(spark, model):
    fragments = [
        " ",
        *"a@b.c @ x_y . +1 (234) 567-8901 - 1.2.3 0255 256 4111111111111111 😀é".split(),
    ]
    rng = random.Random(0)
    rows = [(doc_id, "".join(rng.choices(fragments, k=25))) for doc_id in range(400)]
    results = find_personal_data(documents(spark, rows), model).collect()
    rule_based_spans = {
        row.doc_id: [span[:3] for span in row.spans if span.certain] for row in results
    }
    assert rule_based_spans == {
        doc_id: find_strict_spans(text) for doc_id, text in rows
    }


def test_context_distinguishes_pii_from_similar_values(spark, model):
    redactions = {
        "😀 write jo [at] example [dot] org today": "😀 write [EMAIL] today",
        "my phone: 4155550123 thanks": "my phone: [PHONE] thanks",
        "or try (415) 555-0123, any day": "or try [PHONE], any day",
        "the ssn 123-45-6789 is old": "the ssn [NATIONAL_ID] is old",
        "use password=9f8e7d6c5b4a3f2e1d now": "use password=[SECRET] now",
        "from 10.20.3.142 4111111111111111 came": "from [IP] [CARD] came",
        "dial +1 (415) 555-0123 4111111111111111 now": "dial [PHONE] [CARD] now",
        "1.2.3.4@example.com": "[EMAIL]",
    }
    non_pii = [
        "see order 4155550123 first",
        "due on 04.05.1999 at 10:45:30",
        "in version 4.2.3000.711",
        "CC BY 4.0.",
    ]
    rows = list(enumerate([*redactions, *non_pii]))
    results = sorted(find_personal_data(documents(spark, rows), model).collect())
    assert [row.redacted for row in results] == [*redactions.values(), *non_pii]


def test_recall_and_false_positive_rate_on_held_out_examples(spark, model):
    held_out_df = documents(
        spark, [(doc_id, f"quite other words here {doc_id}") for doc_id in range(30)]
    )
    examples_df = generate_synthetic_examples(held_out_df, 1500).withColumnRenamed(
        "spans", "planted"
    )
    rows = find_personal_data(examples_df, model, ["planted", "text"]).collect()
    detected = [
        tuple(row.planted[0]) in [span[:3] for span in row.spans]
        for row in rows
        if row.planted
    ]
    false_positives = [
        any(not span.certain for span in row.spans) for row in rows if not row.planted
    ]
    assert sum(detected) > 0.9 * len(detected) and sum(false_positives) < 0.05 * len(
        false_positives
    )


def test_handles_edge_case_rows_and_pathological_regex_inputs(spark, model):
    pathological_texts = [
        "a" * 200_000 + "@",
        "7" * 200_000,
        "1 " * 100_000,
        "+1" + "(" * 100_000,
        "x@" + "a." * 100_000,
    ]
    rows = [
        (1, None),
        (2, ""),
        (None, "a@b.c"),
        (3, "a@b.c"),
        (3, "a@b.c"),
        (4, "é a@b.c " * 20_000),
    ]
    rows += enumerate(pathological_texts, 5)
    result_df = find_personal_data(documents(spark, rows), model)
    expected = [
        (
            doc_id,
            (
                len(find_strict_spans(text))
                if doc_id is None or doc_id < 5
                else int(doc_id == 9)
            ),
        )
        for doc_id, text in rows
    ]
    assert collect_sorted(result_df.selectExpr("doc_id", "size(spans)")) == sort_rows(
        expected
    )
    assert result_df.where("doc_id = 4").first().redacted == "é [EMAIL] " * 20_000
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_saved_model_round_trips_and_cannot_be_overwritten(model, folder):
    model.save(folder)
    assert repr(SpanModel.load(folder)) == repr(model)
    with pytest.raises(FileExistsError):
        model.save(folder)


def test_handles_empty_input_and_empty_training_set(spark):
    untrained_model = SpanModel.fit(generate_synthetic_examples(documents(spark, [])))
    assert (
        collect_sorted(find_personal_data(documents(spark, []), untrained_model)) == []
    )
    result_df = find_personal_data(
        documents(spark, [(1, "a@b.c 415-555-0123")]), untrained_model
    )
    assert result_df.first().redacted == "[EMAIL] 415-555-0123"


def test_personal_data_query_matches_reference_regexes(spark, corpus, corpus_sql):
    results_by_doc = {
        row.doc_id: row for row in queries.personal_data(spark, corpus).collect()
    }
    for document in corpus_sql("select doc_id, text from documents").to_pylist():
        row, spans = results_by_doc.pop(document["doc_id"]), find_strict_spans(
            document["text"]
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in STRICT_PII_RULES
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9@]|AKIA", document["text"])
    assert not results_by_doc
