"""Queries that run each text operator over a full source table, given a SparkSession and the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelmill.llm.addresses import extract_host, extract_path
from modelmill.llm.contamination import find_contamination
from modelmill.llm.exact_copies import find_duplicate_groups
from modelmill.llm.frames import attach, null_to_empty, configure_arrow_batch_size
from modelmill.llm.host_reputation import UrlRule, classify_urls
from modelmill.llm.language_id import (
    TrigramModel,
    declared_language,
    identify_languages,
)
from modelmill.llm.language_model import LanguageModel
from modelmill.llm.main_text import extract_pages, main_text
from modelmill.llm.packing import pack
from modelmill.llm.personal_data import find_personal_data, format_spans
from modelmill.llm.repeats import remove_repeats
from modelmill.llm.similarity_join import similarity_join
from modelmill.llm.span_examples import generate_synthetic_examples
from modelmill.llm.span_model import SpanModel
from modelmill.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from modelmill.operators.sizing import repartition_if_small
from modelmill.sources.inputs import read_source

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on about 6/7 of the corpus and with a unigram baseline."""
    documents = _load_source(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = LanguageModel.fit(documents.filter(~is_held_out))
    return model.score(repartition_if_small(documents)).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a checksum of the format-validated spans."""
    documents = _load_source(spark, data_dir, "documents")
    pii = find_personal_data(
        repartition_if_small(documents),
        SpanModel.fit(generate_synthetic_examples(documents)),
    )
    validated_spans = F.filter("spans", lambda span: span.certain)
    counts = (
        (F.size(validated_spans) - F.size(F.array_remove(validated_spans.kind, kind)))
        .cast("long")
        .alias(f"n_{kind}")
        for kind in ("email", "ip", "card", "phone")
    )
    checksum = F.sha2(format_spans(validated_spans), 256).alias("base_sha256")
    return pii.select(
        "doc_id", *counts, checksum, format_spans(F.col("spans")).alias("spans")
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing_manifest(_load_source(spark, data_dir, "documents"))


def packing_manifest(documents: DataFrame) -> DataFrame:
    """Tokenize and pack ``documents``, replacing each piece's token ids with their checksum."""
    pieces = tokenize_into_pieces(
        repartition_if_small(documents),
        resolve_tokenizer_path(TOKENIZER),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )
    return pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and page using a model trained on the labeled documents.

    Pages also supply their HTML language declaration and URL host. Documents use their source as the host.
    """
    documents, pages = (
        repartition_if_small(_load_source(spark, data_dir, name))
        for name in ("documents", "pages")
    )
    page_texts = pages.select(
        "page_id", main_text("html"), extract_host("url"), declared_language("html")
    )
    texts = documents.select(
        "doc_id", "text", F.col("source").alias("host")
    ).unionByName(
        page_texts.toDF("page_id", "text", "host", "declared"), allowMissingColumns=True
    )
    model = TrigramModel.fit(documents)
    return identify_languages(
        texts, model, ["doc_id", "page_id"], host="host", declared="declared"
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and count its characters."""
    articles = extract_pages(
        repartition_if_small(_load_source(spark, data_dir, "pages"))
    )
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it is linked to."""
    return similarity_join(
        repartition_if_small(_load_source(spark, data_dir, "documents"))
    ).classes()


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its group of exact duplicates: the one with the largest id."""
    checksum = F.sha2(null_to_empty("text"), 256).alias("text_sha256")
    return find_duplicate_groups(
        _load_source(spark, data_dir, "documents"), [checksum], keep_largest=True
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated passages and compute a checksum of the remaining text."""
    deduped = remove_repeats(
        repartition_if_small(_load_source(spark, data_dir, "documents"))
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2("text", 256).alias("kept_sha256"),
        "n_passages",
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to host reputation.

    The last number in a page's URL path is its document id. A page is bad if that document is low-quality or toxic.
    """
    pages = _load_source(spark, data_dir, "pages")
    doc_id = F.regexp_extract(
        extract_path("url"), r"(?<![0-9])([0-9]++)[^0-9]*+\z", 1
    ).try_cast("long")
    is_bad = F.max((F.col("quality") == 0) | (F.col("toxic") == 1))
    doc_labels = (
        _load_source(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(is_bad.alias("bad"))
    )
    return classify_urls(
        pages,
        attach(pages.select("url", doc_id.alias("doc_id")), doc_labels, ["doc_id"]),
        URL_RULES,
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents containing benchmark passages, with one row per document and overlapping benchmark item."""
    documents = repartition_if_small(_load_source(spark, data_dir, "documents"))
    return find_contamination(documents, _load_source(spark, data_dir, "benchmark"))


def _load_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure_arrow_batch_size(spark)
    return read_source(spark, data_dir, name)
