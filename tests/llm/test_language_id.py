import pytest
from pyspark.sql import functions as F

from modelmill.llm import language_id, queries
from modelmill.llm.language_id import (
    TrigramModel,
    declared_language,
    identify_languages,
    filter_by_language,
)
from modelmill.sources.frames import literal_frame
from modelmill.sources.inputs import read_source
from tests.llm.support import add_conflicting_columns
from tests.support import collect_sorted

# Two synthetic languages that share one word.
GERMAN = "zuch keit "
FRENCH = "eaux oien "
EITHER = "taxi"
SCHEMA = "doc_id long, text string, source string, tag string"


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (GERMAN + EITHER, "de"),
        (FRENCH + EITHER, "fr"),
        ("ignored", None),
        (None, "fr"),
    ]
    return TrigramModel.fit(literal_frame(spark, examples, "text string, lang string"))


def run_language_id(spark, model, rows):
    docs_df = add_conflicting_columns(literal_frame(spark, rows, SCHEMA))
    return identify_languages(docs_df, model, ["doc_id"], host="source", declared="tag")


def test_host_and_declared_language_resolve_ambiguous_text(at_scale, model):
    background_rows = [(None, GERMAN, "de.mixed.com", "de")] * 30 + [
        (None, FRENCH, "fr.mixed.com", "fr")
    ] * 20
    background_rows += [(None, FRENCH, "www.paris.org", None)] * 20 + [
        (None, GERMAN, f"site{n}.com", None) for n in range(60)
    ]
    cases = {
        (EITHER, None, None): "de",
        (EITHER, "fr.mixed.com", None): "fr",
        (EITHER, "de.mixed.com", None): "de",
        (EITHER, "new.paris.org", None): "fr",
        (EITHER, "new.org", None): "fr",
        (EITHER, "new.fr", None): "fr",
        (EITHER, "new.com", "FR-ca"): "fr",
        (GERMAN * 3, "fr.mixed.com", "fr"): "de",
    }
    rows = [*background_rows, *((doc_id, *case) for doc_id, case in enumerate(cases))]
    result_df = (
        run_language_id(at_scale, model, rows)
        .filter("doc_id is not null")
        .select("doc_id", "language")
    )
    assert collect_sorted(result_df) == list(enumerate(cases.values()))


def test_unreliable_declared_language_is_downweighted(spark, model):
    rows = (
        [(None, GERMAN, None, "de")] * 50
        + [(None, FRENCH, None, "de")] * 150
        + [(1, EITHER, None, "de")]
    )
    assert (
        run_language_id(spark, model, rows).filter("doc_id = 1").first().language
        == "fr"
    )


def test_filter_drops_unidentified_text_and_preserves_accepted_rows(spark, model):
    texts = [
        None,
        "",
        "12 34 !!",
        "совсем другой язык",
        GERMAN * 20 + FRENCH * 50_000,
        GERMAN,
        GERMAN,
    ]
    docs_df = add_conflicting_columns(
        literal_frame(spark, [(None, text, None, "xx") for text in texts], SCHEMA)
    )
    assert collect_sorted(filter_by_language(docs_df, model)) == collect_sorted(
        docs_df.filter(F.col("text").startswith(GERMAN))
    )
    assert [
        row.text for row in filter_by_language(docs_df, model, ["fr"]).collect()
    ] == [texts[4]]


def test_empty_input_empty_training_set_and_language_limit(spark, model, monkeypatch):
    assert collect_sorted(run_language_id(spark, model, [])) == []
    empty_model = TrigramModel.fit(literal_frame(spark, [], "text string, lang string"))
    assert collect_sorted(
        run_language_id(spark, empty_model, [(1, GERMAN, "a", "de")])
    ) == [(1, "und", 1.0, "und", False)]
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 3)
    with pytest.raises(ValueError, match="more than 3"):
        TrigramModel.fit(spark.range(9).selectExpr("'a' as text", "id as lang"))


def test_model_save_load_round_trip(model, folder):
    model.save(folder)
    loaded = TrigramModel.load(folder)
    assert (
        loaded.languages == model.languages
        and loaded.log_shares.shape == model.log_shares.shape
    )
    assert loaded.log_shares.tobytes() == model.log_shares.tobytes()


def test_extracts_declared_language_from_html(spark):
    cases = {
        "<!doctype html><HTML class=a LANG='de-AT'>": "de",
        '<html xml:lang="fr">': "fr",
        '<html><meta content="es" http-equiv="Content-Language">': "es",
        '<html data-lang="de"><p lang="en">': None,
        None: None,
    }
    result_df = literal_frame(spark, [(page,) for page in cases], "html string").select(
        declared_language("html")
    )
    assert [row[0] for row in result_df.collect()] == list(cases.values())


def test_accuracy_on_held_out_documents(spark, medium):
    docs_df = read_source(spark, medium, "documents")
    model = TrigramModel.fit(docs_df.filter("doc_id % 2 = 0"))
    rows = identify_languages(
        docs_df.filter("doc_id % 2 = 1"), model, ["lang"], host="source"
    ).collect()
    assert sum(row.accepted and row.language == row.lang for row in rows) > 0.99 * len(
        rows
    )


def test_query_labels_every_document_and_page(spark, corpus, corpus_sql):
    actual = {
        (row.doc_id, row.page_id): row.language
        for row in queries.language_id(spark, corpus).collect()
    }
    expected = corpus_sql(
        """select doc_id, null as page_id, if(text is null, 'und', lang) as lang from documents
        union all select null, page_id, coalesce(regexp_extract(html, 'lang="(..)', 1), 'und') from pages"""
    ).to_pylist()
    assert len(actual) == len(expected)
    assert sum(
        row["lang"] in (None, actual[row["doc_id"], row["page_id"]]) for row in expected
    ) > 0.99 * len(expected)
