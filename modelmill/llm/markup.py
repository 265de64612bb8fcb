"""Strips a page's markup, leaving one line of text per block. Runs in linear time, even on malformed HTML."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import cache, cached_property
from html import unescape
from typing import NamedTuple

from modelmill.session import register_pickle_by_value

register_pickle_by_value(__name__)

# HTML elements grouped by role.
CONTAINER_TAGS = frozenset("article center div main section td".split())
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    """address aside blockquote body br caption dd details dialog dl dt fieldset figcaption figure footer form h1 h2 h3
    h4 h5 h6 header hr html li menu nav ol p pre summary table tbody tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg template video".split()
)
IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li td th tr".split())

# Keywords in class names, ids and roles that indicate boilerplate, and modifiers that cancel a match ("has-sidebar").
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert alert announcement aside banner breadcrumb comment complementary consent contentinfo
    cookie copyright dialog disclaimer discussion feedback foot footer gdpr legal login masthead menu modal nav navbar
    navigation newsletter notice notification overlay pager pagination paywall popular popup promo recommended related
    replies reply respond responses search share sharing side sidebar signup social sponsor subscribe toolbar topbar
    trending widget""".split()
)
MODIFIER_WORDS = frozenset("category has no open tag with without".split())
CONTENT_WORDS = frozenset("article content entry main post story".split())

BY_NAME, IN_MAIN, IN_ARTICLE = 1, 2, 3

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
      | <(?P<closes>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_BOILERPLATE_STEM = re.compile(
    "advert|breadcrumb|comment(?!ar)|cookie|footer|menu|sidebar|sponsor"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integer strings with thousands of digits; eight digits already exceed the Unicode range.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Container:
    """A container element. Siblings with the same tag and keywords share a ``kind``; ``lines`` is capped at two."""

    kind: tuple = ()
    parent: Container | None = None
    lines: int = 0

    def count_line(self) -> None:
        container = self
        while container and container.lines < 2:
            container.lines, container = container.lines + 1, container.parent

    @cached_property
    def home(self) -> Container:
        """The nearest multi-line container. A single-line wrapper is treated as one of its paragraphs."""
        container = self
        while container.parent and container.lines < 2:
            container = container.parent
        return container

    @property
    def whole(self) -> Container:
        """The parent container for a ``<section>``, otherwise this container."""
        return self.parent if self.kind[:1] == ("section",) else self


class ElementContext(NamedTuple):
    """Context for the text inside an element, derived from the element and its ancestors.

    ``rank`` is how strongly the markup declares the text to be content, or 0 if it does not.
    """

    name: str
    box: Container
    rank: int = 0
    in_furniture: bool = False
    in_form: bool = False
    in_header: bool = False
    in_headline: bool = False
    in_link: bool = False

    @property
    def is_shown(self) -> bool:
        is_header = self.in_header and not (self.in_headline and self.rank >= IN_MAIN)
        return not (self.in_furniture or self.in_form or is_header)


class Line(NamedTuple):
    text: str
    link_chars: int
    links: int
    place: ElementContext


def extract_text_lines(
    html: str, boilerplate_words: frozenset[str] = BOILERPLATE_WORDS
) -> list[Line]:
    """Return the non-empty text blocks of ``html``, excluding scripts, hidden elements, forms and boilerplate."""
    lines = []
    fragments = []
    stack = [ElementContext("", Container())]
    open_count = Counter()
    parse_attributes = cache(_parse_attributes)

    def flush_line():
        if text := " ".join("".join(fragment for fragment, _ in fragments).split()):
            link_lengths = [
                len(fragment.strip())
                for fragment, context in fragments
                if context.in_link
            ]
            lines.append(
                Line(text, sum(link_lengths), len(link_lengths), fragments[0][1])
            )
            lines[-1].place.box.count_line()
        fragments.clear()

    def add_text(text):
        if text and stack[-1].is_shown:
            fragments.append(
                (
                    (
                        unescape(_LONG_REFERENCE.sub(r"&#\1", text))
                        if "&" in text
                        else text
                    ),
                    stack[-1],
                )
            )

    def close_element(name):
        remaining = open_count[name] - 1
        while open_count[name] > remaining >= 0:
            open_count[stack.pop().name] -= 1

    position = 0
    for tag in _TAG.finditer(html):
        add_text(html[position : tag.start()])
        position, name = tag.end(), (tag["name"] or "").lower()
        if name in BLOCK_TAGS and (tag["closes"] or stack[-1].is_shown):
            flush_line()
        if tag["closes"]:
            close_element(name)
        elif (
            name
            and name not in VOID_TAGS
            and not (
                name not in BLOCK_TAGS and tag[0].endswith(('"/>', " />", f"<{name}/>"))
            )
        ):
            if name in BLOCK_TAGS:
                close_element("p")
            if name in IMPLICITLY_CLOSED_TAGS and stack[-1].name == name:
                close_element(name)
            words, is_hidden = parse_attributes(
                "" if name in ("html", "body") else tag["attributes"]
            )
            is_boilerplate = (
                is_hidden
                or name in BOILERPLATE_TAGS
                or (name != "main" and not words.isdisjoint(boilerplate_words))
            )
            stack.append(
                _child_context(stack[-1], name, words, is_boilerplate, len(stack))
            )
            open_count[name] += 1
    add_text(html[position:])
    flush_line()
    return lines


def _parse_attributes(attributes: str) -> tuple[frozenset[str], bool]:
    """Return the words in an element's class, id, role and itemprop attributes, and whether it is hidden."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    labels = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    ).split()
    label_words = (
        {
            *map(str.lower, _NAME_WORD.findall(label)),
            *_BOILERPLATE_STEM.findall(label.lower()),
        }
        for label in labels
    )
    hidden_flags = (
        "hidden" in values,
        values.get("aria-hidden") == "true",
        _HIDDEN_STYLE.search(values.get("style", "")),
    )
    return frozenset().union(
        *(words for words in label_words if not words & MODIFIER_WORDS)
    ), any(hidden_flags)


def _child_context(
    parent: ElementContext,
    name: str,
    words: frozenset[str],
    is_boilerplate: bool,
    depth: int,
) -> ElementContext:
    has_content_label = name in CONTAINER_TAGS and not words.isdisjoint(CONTENT_WORDS)
    rank = {"article": IN_ARTICLE, "main": IN_MAIN}.get(
        name, BY_NAME if has_content_label else 0
    )
    is_container = name in CONTAINER_TAGS and parent.rank < IN_ARTICLE
    return ElementContext(
        name,
        box=Container((name, words, depth), parent.box) if is_container else parent.box,
        rank=max(rank, parent.rank),
        in_furniture=is_boilerplate or (parent.in_furniture and name != "main"),
        in_form=name == "form" or (parent.in_form and not rank),
        in_header=name == "header"
        or "header" in words
        or (parent.in_header and rank < IN_MAIN),
        in_headline=parent.in_headline or name == "h1",
        in_link=name == "a" or (parent.in_link and name != "p"),
    )
