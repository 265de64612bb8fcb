import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from modelmill.llm import queries
from modelmill.llm.main_text import LineBlocks, extract_pages
from modelmill.sources.frames import literal_frame
from tests.llm.support import generate_text, add_conflicting_columns
from tests.support import sort_rows, collect_sorted

FIRST = generate_text(1, 40)
SECOND = generate_text(2, 30)
CHATTER = generate_text(3, 90)
BODY = f"<p>{FIRST}<p>So.</p><h2>Next</h2><p>{SECOND}</p><ul><li>One<li>Two</ul><p>End.</p>"
ARTICLE = "\n".join(["Title", FIRST, "So.", "Next", SECOND, "One", "Two", "End."])
LINKS = "".join(
    f'<li><a href="/{index}">Section {index}</a></li>' for index in range(6)
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header><h1>Title</h1></header>{BODY}
        <footer>Tags</footer></article><section id="comments"><article><p>{CHATTER}</p></article></section></main>
        <aside><p>{CHATTER}</p></aside><form><p>{CHATTER}</p></form><footer>{CHATTER}</footer>""",
    "named": f"""<body class="sidebar"><div class="cookieNotice">{CHATTER}</div><div class="page has-sidebar">
        <div class="post"><h1>Title</h1><div>{BODY}</div></div><div class="reader-comments"><p>{CHATTER}</div></div>""",
    "unnamed": f"""<div><ul>{LINKS}</ul></div><div>We ship worldwide</div><div class="c1"><h1>Title</h1>{BODY}</div>
        <div><div><p>{CHATTER}</p></div></div><div><p>All rights reserved</p></div>""",
    "wrapped lines": "<div>We ship worldwide</div><div><h1>Title</h1>"
    + "".join(
        f'<div class="{"x" * index}"><p>{line}</div>'
        for index, line in enumerate(ARTICLE.split("\n")[1:-1])
    )
    + "<p>End.</div><div><p>All rights reserved</p></div>",
    "misnamed wrapper": f'<div class="sidebar-left"><div><h1>Title</h1>{BODY}</div><p id="comments">{CHATTER}</div>',
    "sections": f"<main><div><h1>Title</h1>{BODY.replace('<h2>', '<section><h2>')}</section></div>"
    + f"<div><div><b>Kim</b><p>{CHATTER}</div></div><ol class=commentlist><li>{CHATTER}</ol></main>",
    "table": f"<table><tr><td>{LINKS}</td><td><h1>Title</h1>{BODY}</td><td>Buy now</td></tr></table>",
    "flat": f"<a href=a>Home</a> | <a href=b>News</a> | <a href=c>Shop</a><h1>Title</h1>{BODY}{LINKS}<p>Imprint</p>",
    "in a form": f"<form><input name=q><div>Search</div><article><h1>Title</h1>{BODY}</article></form>",
    "interrupted": "<article><h1>Title</h1>"
    + BODY.replace(
        "<h2>",
        f'<div class="ad"><div>{CHATTER}</div></div><p hidden>no</p><ul>{LINKS}</ul><h2>',
    ),
}

TAGS = "a article br div form h1 header li main nav p section td".split()
HTML_FRAGMENTS = [
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
    "<div class=menu>",
    "<",
    "|",
    " ",
    "x",
    FIRST,
]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert LineBlocks().extract(LAYOUTS[layout]) == ARTICLE


def test_single_paragraph_and_boilerplate_only_pages():
    assert (
        LineBlocks().extract(
            f"<div id=a>Sale!</div><div id=b><p>{FIRST}</p></div><div id=c>2024</div>"
        )
        == FIRST
    )
    assert (
        LineBlocks().extract(
            f'<div class="header"><h1>Site</h1></div><div class="sidebar">{CHATTER}</div>'
        )
        == ""
    )


def test_strips_markup_decodes_entities_and_normalises_whitespace():
    page = """<title>no</title><script>if (a < b) write("</p>")</script><style>p {}</style><!-- <p>no</p> -->
        <p title="a > b">Fish &amp;amp; <b>ch</b>ips\n\t &#233;&nbsp; 1 < 2 &lt;p&gt; <a href=x>see</a><br>more"""
    assert LineBlocks().extract(page) == "Fish &amp; chips é 1 < 2 <p> see\nmore"


@pytest.mark.parametrize(
    "trap", ["<div>", "<a ", "<!--", "<script>", "</b>", '<p a="', "&#1", "<b><p>x"]
)
def test_parses_malformed_html_in_linear_time(trap):
    start_time = time.process_time()
    LineBlocks().extract(trap * 40_000 + "&#" + "9" * 9000)
    assert time.process_time() - start_time < 10


@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join))
@settings(deadline=None, database=None, max_examples=2000)
def test_arbitrary_html_yields_trimmed_non_empty_lines(page):
    text = LineBlocks().extract(page)
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_extract_pages_handles_edge_case_rows(spark):
    long_html = "".join(f"<p>{generate_text(seed, 20)}</p>" for seed in range(5000))
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<nav>menu</nav>"),
        *[(3, "u", "Hi")] * 2,
        (4, "u", long_html),
    ]
    pages_df = literal_frame(spark, rows, "page_id long, url string, html string")
    pages_df = add_conflicting_columns(pages_df.selectExpr("*", "1 as text"))
    expected_texts = [
        "",
        "",
        "",
        "Hi",
        "Hi",
        "\n".join(generate_text(seed, 20) for seed in range(5000)),
    ]
    assert collect_sorted(extract_pages(pages_df)) == sort_rows(
        (*row[:2], text) for row, text in zip(rows, expected_texts)
    )
    assert collect_sorted(extract_pages(pages_df.limit(0))) == []


def test_query_returns_exact_article_text(spark, corpus, corpus_sql):
    expected = []
    for page in corpus_sql("select * from pages").to_pylist():
        article = "".join(
            re.findall(r"(?s)<article>(.*)</article>", page["html"] or "")
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted(queries.html_extraction(spark, corpus)) == sort_rows(expected)
