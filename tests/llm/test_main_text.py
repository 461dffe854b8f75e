"""Tests for HTML main text extraction. All pages are synthetic, some intentionally malformed."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import read_sample_rows, with_conflicting_columns
from tests.support import create_df, values
from tidewharf.llm.main_text import extract_main_text, main_text
from tidewharf.llm.queries import html_main_text

FIRST, SECOND = (" ".join([word] * 60) + "." for word in ("harbour", "lantern"))
MENU_HTML = "<ul>" + '<li><a href="/x">Some section of the site</a>' * 8 + "</ul>"
TAG_SOUP_PATTERN = r"</?(p|div|b|li|td|br|article|nav|h1|form)>|[x <&\"]"
ARTICLE_HTML = f"<p>{FIRST}<p>Yes.<p>No.<p>Hm.<h2>Later</h2><p>{SECOND}</p><p>End.</p>"
ARTICLE_TEXT = f"{FIRST}\nYes.\nNo.\nHm.\nLater\n{SECOND}\nEnd."


@pytest.mark.parametrize(
    "page, dense_text_above",
    [
        pytest.param(
            f"""<div><div>The Daily Site</div>{MENU_HTML}</div><div>Buy one, get one.</div>
            <div><h1>Title</h1><div>{ARTICLE_HTML}</div></div>
            <div><p>Nice post!</p><p>I disagree with this.</p></div>
            <div>All rights reserved</div>""",
            "",
            id="density alone",
        ),
        pytest.param(
            f"""<head><title>Other</title><style>p>a{{}}</style><script>let a="</p><p>x";</script>
            </head><header><h1>Site</h1></header><nav>{MENU_HTML}</nav><div>{FIRST * 3}</div><main>
            <article><header><h1>Title</h1></header><aside>{FIRST}</aside>{ARTICLE_HTML}{MENU_HTML}
            <form><label>Mail</label><input></form><footer>Tags</footer></article>
            <section id=comments><article>{SECOND * 9}</article></section></main>""",
            f"{FIRST * 3}\n",
            id="semantic elements",
        ),
        pytest.param(
            f"""<body class="has-sidebar"><form id=all><div class=cookieNotice>{FIRST}</div>
            <div class="layout with-sidebar"><div class="entry-header"><h1>Title</h1></div>
            <div>{ARTICLE_HTML.replace("<h2>", '<div class="ad-slot">Buy!</div><h2>')}</div>
            <div class='sidebar'>About me</div></div><p hidden>Secret</form>""",
            "",
            id="named boxes inside a page-wide form",
        ),
        pytest.param(
            f"<table><tr><td>{MENU_HTML}<td><h1>Title</h1>{ARTICLE_HTML}<td>Weather<br>Sunny</table>",
            "",
            id="table layout",
        ),
    ],
)
def test_keeps_dense_text_and_removes_boilerplate(page, dense_text_above):
    assert main_text(page) == f"{dense_text_above}Title\n{ARTICLE_TEXT}"


@pytest.mark.parametrize(
    "page, text",
    [
        pytest.param(
            f"<article><h1>Title</h1>{ARTICLE_HTML}</article>{MENU_HTML}<article>{ARTICLE_HTML}</article>",
            f"Title\n{ARTICLE_TEXT}\n{ARTICLE_TEXT}",
            id="story in two articles",
        ),
        pytest.param(
            f"<article><h1>Title</h1><p>A teaser.</article><div>{ARTICLE_HTML}</div>",
            f"Title\nA teaser.\n{ARTICLE_TEXT}",
            id="story beside a teaser",
        ),
        pytest.param(
            f"<main><h1>Title</h1>{ARTICLE_HTML}</main>{MENU_HTML}<div><p>{SECOND[:239]}</div>",
            f"Title\n{ARTICLE_TEXT}\n{SECOND[:239]}",
            id="story that goes on less densely after main",
        ),
    ],
)
def test_keeps_dense_text_regardless_of_parent_element(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("tag", ["div", "article", "main"])
@pytest.mark.parametrize("between", ["", MENU_HTML], ids=["box edges", "links"])
def test_extraction_stops_at_density_drop_within_any_element(tag, between):
    page = f"<{tag}><div><h1>Title</h1>{ARTICLE_HTML}</div>{between}<div>Weather<br>Sunny</div></{tag}>"
    assert main_text(page) == f"Title\n{ARTICLE_TEXT}"


def test_keeps_article_headline_byline_and_short_sections():
    page = f"""<article><header><h1>Title</h1><p>By us</header><div><section>{ARTICLE_HTML}</section>
        <section><h2>Outlook</h2><p>Fine.</section></div></article>"""
    assert main_text(page) == f"Title\nBy us\n{ARTICLE_TEXT}\nOutlook\nFine."


@pytest.mark.parametrize(
    "tag, is_kept", [("div", False), ("article", True), ("main", True)]
)
def test_semantic_content_tags_lower_the_density_threshold(tag, is_kept):
    short_text = SECOND[:79]
    page = f"<div>{ARTICLE_HTML}</div><{tag}><p>{short_text}</{tag}>"
    assert main_text(page) == (
        f"{ARTICLE_TEXT}\n{short_text}" if is_kept else ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p> a\n\t b&nbsp;&amp;&#x41;&eacute; <b>c</b><i>d</i> &lt;p&gt;",
            "a b &Aé cd <p>",
        ),
        ("<P title='a>b'>one<BR>two<!-- <p>no --></P>", "one\ntwo"),
        ("<article><p><b>open<br><p>1 < 2 &am</article><footer>x", "open\n1 < 2 &am"),
        ('<article><p>a</p><p><a href="/">link</a></p><p>b</article>', "a\nlink\nb"),
        ("plain text", "plain text"),
        (f"<nav>only</nav>{MENU_HTML}<script>cut off", ""),
        ("&#" + "9" * 5000 + ";", "�"),
    ],
)
def test_blocks_are_decoded_trimmed_and_joined(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    "piece", ["<div>x", "<b></i>", "<a b='", "<!--", "<script>", "<p><td>"]
)
def test_handles_large_malformed_markup(piece):
    assert isinstance(main_text(piece * 30_000), str)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.from_regex(TAG_SOUP_PATTERN, fullmatch=True)))
def test_arbitrary_markup_yields_trimmed_non_empty_lines(fragments):
    assert all(
        line and line == line.strip()
        for line in main_text("".join(fragments)).splitlines()
    )


def test_returns_text_for_every_edge_case_row(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>a"),
        (3, "<p>b"),
        (3, "<p>b"),
        (4, "<p>word " * 200_000),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, "page_id bigint, html string", rows)
    )
    actual = values(extract_main_text(pages_df), "page_id", "length(text)")
    assert actual == [(None, 1), (1, 0), (2, 0), (3, 1), (3, 1), (4, 999_999)]
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_extracts_article_text_from_sample_pages(spark, data_dir):
    def extract_article(page):
        inner_html = (
            re.search("<article>(.*)</article>", page, re.DOTALL)[1] if page else ""
        )
        blocks = re.split("</?(?:h1|p|br)>", re.sub("</?b>", "", inner_html))
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = [
        (r["page_id"], r["url"], extract_article(r["html"]))
        for r in read_sample_rows(data_dir, "pages")
    ]
    assert values(html_main_text(spark, data_dir)) == sorted(
        (*p, len(p[2])) for p in pages
    )
