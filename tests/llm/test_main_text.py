"""Tests for main text extraction from HTML, using synthetic pages and reader comments."""

import html
import random
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridloom.llm.main_text import extract_main_text, extract_page_text
from gridloom.llm.queries import page_texts
from gridloom.llm.tag_paths import Page
from tests.comparison import get_physical_plan
from tests.llm.corpus import (
    assert_preserves_other_columns,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)

# Three layouts of the same page: with semantic tags, with descriptive class/ID names, and with neither.
LAYOUTS = {
    "tags": """<header><h1>Site</h1><p>{short}</p></header><nav>{menu}</nav><main>
        <article class="post tag-ads"><header><h1>{title}</h1></header><div>{body}</div>
        <footer>{short}</footer><section id="comments">{comments}</section></article>
        <form><p>{long}</p><button>Go</button></form></main><aside><p>{long}</p></aside>""",
    "names": """<div id="topMenu">{menu}</div><div class="cookie-notice">{long}</div>
        <div class="page has-sidebar"><div class="post"><h1><a href="/">{title}</a></h1>
        <div class="text">{body}<div class="ad_slot"><p>{long}</p></div></div></div>
        <div class="comment-list">{comments}</div><div class=sidebar><p>{long}</div></div>""",
    "neither": """<form><div class="a">{menu}</div><div class="b">{short}</div><div class="c">
        <div class="d"><h1>{title}</h1>{body}{menu}</div><div class="e"><h3>More</h3>{comments}
        </div></div><div class="f"><p>{short}</p>{menu}</div></form>""",
}


def generate_sentences(rng, n):
    return " ".join(
        f"{generate_text(rng.random(), 5)}, {generate_text(rng.random(), 6)}."
        for _ in range(n)
    )


def generate_page(layout, seed):
    rng = random.Random(seed)
    title = generate_text(seed, 4)
    lines = [generate_sentences(rng, rng.randint(2, 6)) for _ in range(4)]
    body = (
        "<p>{}<p class=lead>{}</p><h2>Part</h2><ol><li>one<li>two</ol><blockquote><p>{}"
    )
    body += "</blockquote><table><tr><td>1<td>2</table><p>{}<p>Yes"
    source = LAYOUTS[layout].format(
        title=title,
        body=body.format(*lines),
        menu="<ul>"
        + f"<li><a href='/x'>{generate_sentences(rng, 1)}</a>" * 30
        + "</ul>",
        short=generate_sentences(rng, 1),
        long=generate_sentences(rng, 40),
        comments=f"<div><b>Reader</b><p>{generate_sentences(rng, 2)}</p></div>" * 6,
    )
    return source, [
        title,
        *lines[:2],
        "Part",
        "one",
        "two",
        lines[2],
        "1",
        "2",
        lines[3],
        "Yes",
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    for seed in range(30):
        source, expected_lines = generate_page(layout, seed)
        assert extract_page_text(source).split("\n") == expected_lines


@pytest.mark.parametrize(
    "title", ["Comments", "12 replies", "Reader <b>comments</b> (40):"]
)
@pytest.mark.parametrize("box", ["<div>", "<div class=e>"])
def test_removes_section_with_comments_heading_regardless_of_length(title, box):
    rng = random.Random(0)
    article = generate_sentences(rng, 3)
    comments = f"<p>{generate_sentences(rng, 5)}</p>" * 40
    source = f"<div><h1>News</h1><p>{article}</div>{box}<h3>{title}</h3>{comments}</div><div><p>End."
    assert extract_page_text(source).split("\n") == ["News", article, "End."]


@pytest.mark.parametrize(
    "source",
    [
        "<div><p>First, this.<h2>Comments</h2><p>They begin with a hash.</div>",
        "<div><p>First, this.</div><div><h1>Comments</h1><p>They begin with a hash.</div>",
        "<div><p>First, this.</div><div><h2>Comments in code</h2><p>They begin with a hash.</div>",
        "<div><h2>Comments</h2><p>They begin with a hash.</div>",
    ],
)
def test_keeps_article_about_comments(source):
    assert extract_page_text(source) == re.sub("(<[^>]*>)+", "\n", source).strip()


def test_punctuation_distinguishes_prose_from_keyword_list():
    text = generate_sentences(random.Random(0), 12)
    keywords = re.sub("[.,]", "", text)
    assert (
        extract_page_text(f"<div class=a>{keywords}</div><div class=b>{text}</div>")
        == text
    )


def test_aggregates_block_statistics_by_tag_path():
    page = Page(
        "<div id=x1><p>a, <a href=/>bc</a>.<p><b>d!<br></div><div id=x2><p>e</div><p>f"
    )
    totals = [
        (p.tag, p.n_blocks, p.n_chars, p.n_link_chars, p.n_marks)
        for p in page.paths[1:]
    ]
    assert totals == [("div", 0, 0, 0, 0), ("p", 3, 9, 2, 3), ("p", 1, 1, 0, 0)]


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("plain  text", "plain text"),
        ("<p> a\n\t b&nbsp;c 1 < 2", "a b c 1 < 2"),
        ("&amp;lt; &#233;&#x1F642; &nosuch;", "&lt; é🙂 &nosuch;"),
        (
            "<P>un<EM>broken</EM> <span>wo</span>rd<BR/>on<br> <br>next",
            "unbroken word on\nnext",
        ),
        (
            "<title>t</title><script>w('</p>x')</script><style>p{}</style><p>a<!-- <p>b -->c",
            "ac",
        ),
        (
            "<p title='a>b'>x <span hidden><span>y</span>z</span>w<button>Go</button>",
            "x w",
        ),
        (
            "<p>a<svg/>b<svg><path d='m'/><text>c</text></svg><p style='display: none'>d",
            "ab",
        ),
        ("</div></p><p>kept</i><script>never closed <p>lost", "kept"),
        ("<p>kept<a href='cut off", "kept"),
        ("<nav>Home</nav><ul><li><a href=/>Link</a></ul><footer>Rights.</footer>", ""),
        (
            "<div class=ad>Buy now, or later, or never.</div><article><p>Hi</article>",
            "Hi",
        ),
        (
            "<div class=a>Tied, yes.</div><div class=b>Tied, too.</div>",
            "Tied, yes.\nTied, too.",
        ),
    ],
)
def test_markup_edge_cases(source, text):
    assert extract_page_text(source) == text


@pytest.mark.parametrize(
    "tag", ["<div>", "<span>", "<div><h1></h1>", "<b x='", "<!-- ", "</p>"]
)
def test_deep_nesting_parses_in_linear_time(tag):
    assert extract_page_text("<p>Kept." + tag * 30_000) == "Kept."


HTML_FRAGMENTS = "< > </ /> <!-- --> = ' p li td div article h1 a br nav script class href text &amp; ."


@given(st.lists(st.sampled_from([*HTML_FRAGMENTS.split(), " ", "\n"])).map("".join))
@settings(deadline=None, max_examples=500, database=None)
def test_malformed_html_yields_whitespace_normalised_lines(source):
    text = extract_page_text(source)
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_edge_case_rows(spark):
    paragraphs = [f"{generate_text(seed, 20)}." for seed in range(20_000)]
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, "<p>x", "x"),
        (3, "<p>x", "x"),
        (None, "y", "y"),
    ]
    cases.append((4, "<p>".join(["", *paragraphs]), "\n".join(paragraphs)))
    pages_df = documents(
        spark, [(*case[:2], 0) for case in cases], "page long, html string, text int"
    )

    result = extract_main_text(pages_df)

    assert collect_sorted_rows(result, "page", "html", "text") == sort_rows(cases)
    assert_preserves_other_columns(result)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_articles_from_sample_pages_without_shuffle(spark, sample_dir):
    def extract_article(source):
        blocks = re.split(
            "<p>|</h1>", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    expected = [
        (page["page_id"], page["url"], extract_article(page["html"])) for page in pages
    ]
    result = page_texts(spark, sample_dir)
    assert collect_sorted_rows(result, *result.columns) == sort_rows(
        (*row, len(row[2])) for row in expected
    )
    assert "Exchange" not in get_physical_plan(result)
