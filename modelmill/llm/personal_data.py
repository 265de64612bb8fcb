"""Detects and redacts personal data (PII) in one projection of built-in functions, with no shuffle or Python UDFs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelmill.llm.frames import let, null_to_empty
from modelmill.llm.span_candidates import KINDS, find_candidate_spans, prefix_scan
from modelmill.llm.span_model import SpanModel


def find_personal_data(
    documents: DataFrame,
    model: SpanModel,
    carry: Sequence[str] = ("doc_id",),
    text_column: str = "text",
) -> DataFrame:
    """Return each document's ``carry`` columns, its ``spans`` sorted by start and kind, and its ``redacted`` text.

    A span has ``kind``, ``start``, ``end`` and ``certain``. Spans marked ``certain`` passed strict format validation
    and are always kept. The rest were selected by ``model`` and are not contained in another span. Null or empty text
    yields no spans and an empty ``redacted`` string. Texts are never truncated, null ids and duplicate rows pass
    through, other columns are ignored, and empty input returns no rows.
    """
    texts = documents.select(
        F.struct(*carry).alias("carried"), null_to_empty(text_column).alias("text")
    )
    selected = F.filter(
        find_candidate_spans(F.col("text")),
        lambda span: span["certain"] | model.selects(span),
    )
    with_spans = texts.withColumn(
        "spans", _order_by_start_and_kind(_drop_covered_spans(selected))
    )
    return with_spans.select(
        "carried.*", "spans", redacted(F.col("text"), F.col("spans")).alias("redacted")
    )


def redacted(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a placeholder such as ``[EMAIL]``. Overlapping spans share the first one's."""

    def replace_spans(sorted_spans, max_ends, characters):
        def slice_text(start, end):
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def render_segment(span, index):
            position = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            segment = F.concat(
                slice_text(position, span.start),
                F.lit("["),
                F.upper(span.kind),
                F.lit("]"),
            )
            return F.when(span.start >= position, segment)

        suffix = slice_text(F.array_max(max_ends), F.size(characters))
        return F.concat(
            F.array_join(F.transform(sorted_spans, render_segment), ""), suffix
        )

    def redact(sorted_spans):
        max_ends = prefix_scan(sorted_spans.end, F.greatest)
        redacted_text = let(
            max_ends,
            lambda ends: let(
                F.split(text, ""),
                lambda chars: replace_spans(sorted_spans, ends, chars),
            ),
        )
        return F.when(F.size(sorted_spans) > 0, redacted_text).otherwise(text)

    return let(spans, redact)


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def _drop_covered_spans(spans: Column) -> Column:
    """Drop spans contained in another span, unless they are marked ``certain``.

    Spans are sorted by start, longer and ``certain`` ones first, so a span is contained if an earlier one ends at or
    after its end.
    """

    def drop_covered(sorted_spans):
        def filter_spans(max_ends):
            return F.filter(
                sorted_spans,
                lambda span, i: span.certain
                | (i == 0)
                | (span.end > F.get(max_ends, i - 1)),
            )

        return let(prefix_scan(sorted_spans.end, F.greatest), filter_spans)

    return let(
        _sort_spans_by(
            spans, lambda span: (span.start, -span.end, ~span.certain, span.kind)
        ),
        drop_covered,
    )


def _order_by_start_and_kind(spans: Column) -> Column:
    def decode_kind(span):
        kind = F.get(F.lit(list(KINDS)), span.kind).alias("kind")
        return F.struct(
            kind, *(span[name].alias(name) for name in ("start", "end", "certain"))
        )

    return F.transform(
        _sort_spans_by(spans, lambda span: (span.start, span.kind)), decode_kind
    )


def _sort_spans_by(spans: Column, key: Callable[[Column], Sequence[Column]]) -> Column:
    keyed = F.transform(
        spans,
        lambda span: F.struct(F.struct(*key(span)).alias("key"), span.alias("span")),
    )
    return F.sort_array(keyed)["span"]
