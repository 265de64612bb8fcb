import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from modelmill.llm.frames import stored
from modelmill.sources.frames import literal_frame
from tests.llm.support import replace_words, add_conflicting_columns
from tests.support import collect_sorted

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_drops_only_expected_documents(spark, small):
    benchmark_texts = pq.read_table(f"{small}/benchmark.parquet")["text"].to_pylist()
    # Reversing the benchmark's word order yields corpus-like text with no n-gram overlap.
    text_a, text_b, text_c = (
        " ".join(" ".join(benchmark_texts[start::3]).split()[::-1])
        for start in range(3)
    )
    texts = [
        text_a,
        text_a,
        replace_words(text_a, [5]),
        f"{text_b} {benchmark_texts[0]}",
        text_c * 40,
        None,
        "",
        "совсем другой язык",
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, "the and of the")]
    docs_df = source_df = add_conflicting_columns(
        literal_frame(spark, [(*row, None, None, None) for row in rows], SCHEMA)
    )
    expected = [
        [0, 1, 2, 3, 4, 4, None],
        [1, 2, 3, 4, None],
        [1, 3, 4, None],
        [1, 4, None],
    ]
    for (name, stage), ids in zip(corpus_pipeline.STAGES, expected):
        docs_df = stored(stage(spark, docs_df, small), name)
        assert docs_df.dtypes == source_df.dtypes and set(
            collect_sorted(docs_df)
        ) <= set(collect_sorted(source_df))
        assert [row[0] for row in collect_sorted(docs_df)] == ids
    assert {
        row.doc_id for row in corpus_pipeline.packed(spark, docs_df, small).collect()
    } == {1, 4, None}


def test_preserves_extra_columns_with_arbitrary_names(spark, small):
    extra_columns = ["meta.title", "back`tick", "ID", "carried", "two words"]
    docs_df = literal_frame(spark, [(1, "the and of the", None, None, 14)] * 2, SCHEMA)
    docs_df = source_df = docs_df.withColumns(
        {name: F.lit(name) for name in extra_columns}
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, small), name)
    assert (
        docs_df.dtypes == source_df.dtypes
        and collect_sorted(docs_df) == collect_sorted(source_df)[:1]
    )
    assert corpus_pipeline.packed(spark, docs_df, small).count() == 1


def test_all_stages_handle_empty_input(spark, small):
    docs_df = literal_frame(spark, [], SCHEMA)
    for name, stage in corpus_pipeline.STAGES:
        docs_df = stored(stage(spark, docs_df, small), name)
    assert docs_df.isEmpty() and "sequence_id" in docs_df.columns


def test_pipeline_resumes_after_failure_and_packs_deduplicated_clean_documents(
    spark, corpus, corpus_sql, folder, monkeypatch
):
    texts = dict(
        zip(*corpus_sql("select doc_id, text from documents").to_pydict().values())
    )
    benchmark_texts = corpus_sql("select text from benchmark where text is not null")[
        "text"
    ].to_pylist()
    clean_texts = {
        text
        for text in texts.values()
        if text and not any(item in text for item in benchmark_texts)
    }
    *upstream_stages, final_stage = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*upstream_stages, (final_stage[0], lambda *_: 1 / 0)],
    )
    with pytest.raises(ZeroDivisionError):
        corpus_pipeline.run(spark, corpus, folder.path)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, None) for name, _ in upstream_stages), final_stage],
    )
    packed_texts = [
        texts[row.doc_id]
        for row in corpus_pipeline.run(spark, corpus, folder.path)
        .filter("piece = 0")
        .collect()
    ]
    assert (
        len(set(packed_texts)) == len(packed_texts) > 0.95 * len(clean_texts)
        and set(packed_texts) <= clean_texts
    )
