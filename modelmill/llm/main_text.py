"""Main-text extraction based on line-block text density.

Stripping the markup turns a page into a list of lines, with blank lines at container boundaries. Text density is the
sum of text lengths over a sliding window of lines. The main text starts where density rises sharply and ends where it
drops to zero. Link text is excluded from the sum, so menus count as blank even when the markup does not label them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelmill.llm.frames import null_to_empty
from modelmill.llm.markup import (
    BY_NAME,
    BOILERPLATE_WORDS,
    IN_ARTICLE,
    IN_MAIN,
    Container,
    Line,
    extract_text_lines,
)
from modelmill.session import register_pickle_by_value

register_pickle_by_value(__name__)

_MENU_LINK_DENSITY = 0.7
_MIN_MENU_BAR_LINKS = 3
# Declared content with less than this share of the page's text and no headline is treated as a teaser.
_MIN_CONTENT_SHARE = 0.1
_HEADLINE_ADVANTAGE, _FIRST_SURGE_ADVANTAGE = 3, 2
_WRAPPER_WORDS = frozenset("ads menu nav side sidebar widget".split())


class _DensityRegion(NamedTuple):
    """A run of lines with nonzero density, with its maximum window sum (``peak``) and total text length (``mass``)."""

    first: int
    last: int
    peak: int
    mass: int


@dataclass(frozen=True)
class LineBlocks:
    """Line-block extractor. A block of ``window`` lines is dense if it has at least ``surge`` characters.

    The highest-scoring region of a page always qualifies, so that very short articles are not dropped.
    """

    window: int = 3
    surge: int = 120

    def extract(self, html: str) -> str:
        article = self._article(extract_text_lines(html))
        if not article and "<h1" in html.lower():
            # A page-level wrapper may be named after boilerplate it also contains, so retry without those keywords.
            article = self._article(
                extract_text_lines(html, BOILERPLATE_WORDS - _WRAPPER_WORDS)
            )
            if not (
                article
                and article[0].place.in_headline
                and sum(map(_line_weight, article)) >= self.surge
            ):
                return ""
        return "\n".join(line.text for line in article)

    def _article(self, lines: list[Line]) -> list[Line]:
        lines = _filter_to_declared_content(lines)
        regions, link_only_indices = self._hills(lines)
        if not regions:
            return []
        main = self._main_hill(lines, regions)
        main_container, bounds = _content_container(lines[main.first]), [
            main.first,
            main.last,
        ]
        for region in regions:
            # An article continues after a gap in the same non-root container, or at a dense region in a related one.
            container = _content_container(lines[region.first])
            is_related = (
                container.kind == main_container.kind
                or container.whole is main_container
                or container is main_container.whole
            )
            if (container is main_container and main_container.parent) or (
                is_related and region.peak >= self.surge
            ):
                bounds += region.first, region.last
        if lines[main.first].place.rank == IN_ARTICLE:
            bounds += (
                index
                for index, line in enumerate(lines)
                if _content_container(line) is main_container
            )

        # Trim short lines at either end whose wrapper differs from the longest line's: they are windowing artifacts.
        body_kind = max(
            lines[main.first : main.last + 1], key=_line_weight
        ).place.box.kind
        body_indices = [
            index
            for index, line in enumerate(
                lines[min(bounds) : max(bounds) + 1], min(bounds)
            )
            if line.place.box.kind in (body_kind, _content_container(line).kind)
            or line.place.rank
            or _line_weight(line) >= self.surge
        ]
        first = body_indices[0] - (
            body_indices[0] > 0 and lines[body_indices[0] - 1].place.in_headline
        )
        candidates = (
            lines[index]
            for index in range(first, body_indices[-1] + 1)
            if index not in link_only_indices
        )
        return [
            line
            for line in candidates
            if _line_weight(line) or line.links < _MIN_MENU_BAR_LINKS
        ]

    def _main_hill(
        self, lines: list[Line], regions: list[_DensityRegion]
    ) -> _DensityRegion:
        """Return the region with the most text, boosting headline regions and the first dense multi-line region."""
        leading = next(
            (
                region
                for region in regions
                if region.peak >= self.surge and region.first < region.last
            ),
            None,
        )

        def score_region(region: _DensityRegion) -> int:
            has_headline = any(
                line.place.in_headline
                for line in lines[max(region.first - 1, 0) : region.last]
            )
            return (
                region.mass
                * _HEADLINE_ADVANTAGE**has_headline
                * _FIRST_SURGE_ADVANTAGE ** (region is leading)
            )

        return max(regions, key=score_region)

    def _hills(self, lines: list[Line]) -> tuple[list[_DensityRegion], set[int]]:
        """Return the regions between zero-density gaps, and the indices of link-only lines that form such a gap."""
        padded_indices = []
        for index, line in enumerate(lines):
            if index and _content_container(line) is not _content_container(
                lines[index - 1]
            ):
                padded_indices += [None] * self.window
            padded_indices.append(index)
        padded_indices += [None] * self.window
        lengths = [
            0 if index is None else _line_weight(lines[index])
            for index in padded_indices
        ]

        regions = []
        link_only_indices = set()
        start = None
        peak = 0
        for row, length in enumerate(lengths):
            density = sum(lengths[row : row + self.window])
            peak = max(peak, density)
            if start is None and length:
                start = row
            elif not density:
                if None not in padded_indices[row : row + self.window]:
                    link_only_indices.update(padded_indices[row : row + self.window])
                if start is not None:
                    regions.append(
                        _DensityRegion(
                            padded_indices[start],
                            padded_indices[row - 1],
                            peak,
                            sum(lengths[start:row]),
                        )
                    )
                start, peak = None, 0
        return regions, link_only_indices


def main_text(html: str | Column, method: LineBlocks = LineBlocks()) -> Column:
    """Return each page's main text: one block per line in page order, with entities decoded and whitespace collapsed.

    Null, empty and boilerplate-only pages return an empty string. Pages are never truncated.
    """

    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array(
                (method.extract(page.as_py()) for page in pages),
                pa.string(),
                size=len(pages),
            )

    return F.arrow_udf(extract, "string")(null_to_empty(html))


def extract_pages(
    pages: DataFrame,
    carry: Sequence[str] = ("page_id", "url"),
    html_column: str = "html",
    method: LineBlocks = LineBlocks(),
) -> DataFrame:
    """Return the ``carry`` columns, nulls included, and the main ``text`` of every row, without a shuffle.

    Duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    return pages.select(*carry, main_text(html_column, method).alias("text"))


def _line_weight(line: Line) -> int:
    """Return the line's contribution to text density."""
    if line.place.in_headline or line.link_chars < _MENU_LINK_DENSITY * sum(
        map(len, _words(line))
    ):
        return max(len(line.text) - line.link_chars, 1)
    return 0


def _words(line: Line) -> list[str]:
    """Return the text used for link density, dropping separators between links so menus are not mistaken for prose."""
    return (
        [word for word in line.text.split() if any(map(str.isalnum, word))]
        if line.links
        else [line.text]
    )


def _content_container(line: Line) -> Container:
    return line.place.box if line.place.rank == IN_ARTICLE else line.place.box.home


def _filter_to_declared_content(lines: list[Line]) -> list[Line]:
    """Filter to the highest content rank that has enough text or a headline, falling back to all lines."""
    min_weight = _MIN_CONTENT_SHARE * sum(map(_line_weight, lines))
    for rank in (IN_ARTICLE, IN_MAIN, BY_NAME):
        content = [line for line in lines if line.place.rank >= rank]
        if sum(map(_line_weight, content)) > min_weight or (
            len(content) > 1 and any(line.place.in_headline for line in content)
        ):
            return content
    return lines
