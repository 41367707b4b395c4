"""Tests for main text extraction across HTML page layouts. All pages are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.frames import create_literal_df
from ledgerlake.llm import queries
from ledgerlake.llm.html_extraction import (
    extract_main_text,
    extract_page_text,
    two_means_threshold,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    text,
    with_conflicting_columns,
)
from tests.support import collect_as_dict, rows

BLOCKS = ["Title", text(1, 80), "Short.", text(2, 60), "End."]
ARTICLE_HTML = f"<h1>{BLOCKS[0]}</h1>" + "".join(
    f"<p>{block}</p>" for block in BLOCKS[1:]
)
NAV_LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))
    + "</ul>"
)
BOILERPLATE_HTML = f"<p>{text(3, 300)}</p>"

PAGE_LAYOUTS = {
    "semantic": f"<header>Site</header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<aside>{BOILERPLATE_HTML}</aside></main><footer>Imprint</footer>",
    "no hints at all": f"<div>{NAV_LINKS_HTML}</div><div><b>Buy</b> <i>now</i></div><div>{NAV_LINKS_HTML}</div>"
    f"<div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div><div>&copy; Site</div>",
    "short notes next to the story": f"<div>{NAV_LINKS_HTML}</div><div>Buy our fine things today</div>"
    f"<div>{ARTICLE_HTML}</div><div>All rights are reserved by us</div><div>{NAV_LINKS_HTML}</div>",
    "long comments": f'<div class="post">{ARTICLE_HTML}</div><div id="comments">{BOILERPLATE_HTML * 3}</div>',
    "names that say nothing": f'<div class="a">{text(4, 40)}</div><div class="b">{ARTICLE_HTML}</div>'
    f'<div class="c">{f"<div><b>Reader</b>{BOILERPLATE_HTML}</div>" * 3}</div>'
    f'<div class="d">{text(5, 90)}</div>',
    "a menu and a table in the story": "<div>"
    + ARTICLE_HTML.replace(
        "<p>Short.</p>", f"<table><tr><td>Short.</td></tr></table>{NAV_LINKS_HTML}"
    ),
    "comments as articles": f"<article>{ARTICLE_HTML}<section class='comment-list'><article>{BOILERPLATE_HTML}"
    "</article></section></article>",
    "interrupted": "<article>"
    + ARTICLE_HTML.replace(
        "<p>Short", "<div class='adSlot'>Buy</div><script>'</p>'</script><p>Short"
    )
    + "<form><label>Your mail</label></form><p hidden>Secret</p></article>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td>{NAV_LINKS_HTML}</table>",
    "unclosed": "<article><header><h1>"
    + "</h1></header><p><b>".join(BLOCKS[:2])
    + "".join(f"<br><p>{block}" for block in BLOCKS[2:]),
    "a wrapper for each block": f"<div>{NAV_LINKS_HTML}</div><div>"
    + "".join(f"<div><p>{block}</p></div>" for block in BLOCKS)
    + f"</div><div>{NAV_LINKS_HTML}</div>",
    "all in a form": f"<form><nav>{NAV_LINKS_HTML}</nav><main>{ARTICLE_HTML}</main></form>",
    "state classes": f'<body class="sidebar"><div class="has-sidebar tag-ads">{ARTICLE_HTML}</div>',
    "all in a form, without main": f"<form><nav>{NAV_LINKS_HTML}</nav><div>{ARTICLE_HTML}</div>"
    f'<div class="comments">{BOILERPLATE_HTML}</div></form>',
    "a layout named after its sidebar": f'<div class="sidebar-left"><div class="sidebar">{BOILERPLATE_HTML}'
    f"</div><div>{ARTICLE_HTML}</div></div><div>&copy; Site</div>",
    "the headline above the body": f"<div>{NAV_LINKS_HTML}</div><div>"
    + ARTICLE_HTML.replace("</h1>", '</h1><div class="body">')
    + f"</div></div><div>{NAV_LINKS_HTML}</div>",
}

SITE_NAMES = {
    "in a masthead": '<div class="masthead"><h1>Site</h1><p>All the news</p></div>',
    "in a wordy header": f'<header><div class="banner"><h1>Site</h1>{BOILERPLATE_HTML * 3}</div></header>',
    "as a link": '<div><h1><a href="/">Site</a></h1></div>',
    "above a menu": f"<div><h1>Site</h1></div><nav>{NAV_LINKS_HTML}</nav>",
}


@pytest.mark.parametrize("design", PAGE_LAYOUTS)
def test_extracts_article_without_boilerplate(design):
    assert extract_page_text(f"<title>Tab</title>{PAGE_LAYOUTS[design]}") == " ".join(
        BLOCKS
    )


@pytest.mark.parametrize("design", SITE_NAMES)
def test_site_name_is_not_treated_as_headline(design):
    assert (
        extract_page_text(f"{SITE_NAMES[design]}<article><p>{BLOCKS[1]}</p></article>")
        == BLOCKS[1]
    )


def test_decodes_entities_and_keeps_words_intact_across_inline_tags():
    page = "<p> a&amp;b\n\t&lt;i&gt; un<b>bro</b>ken <a href=x>&#233;</a>&nbsp;&amp;lt; </p>"
    assert extract_page_text(page) == "a&b <i> unbroken é &lt;"


def test_two_means_threshold_separates_clusters():
    assert two_means_threshold(np.array([0.1, 9.0, 0.3, 7.5, 1.0, 0.0])) == 7.5


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([*'<>/&#;![]-= "x', "<p>", "</p>", "<a ", "<![", "<script>"])
    )
)
def test_malformed_html_does_not_raise(fragments):
    assert isinstance(extract_page_text("".join(fragments)), str)


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = collect_as_dict(
        spark.read.parquet(f"{sample_dir}/pages.parquet"), "page_id", "html"
    )
    expected = [
        (page_id, extract_article(page), len(extract_article(page)))
        for page_id, page in pages.items()
    ]
    assert (
        rows(queries.html_main_text(spark, sample_dir), "page_id", "text", "n_chars")
        == expected
    )


def test_replaces_invalid_utf8_bytes(spark):
    # The invalid UTF-8 byte is synthetic test data.
    page_df = spark.sql("SELECT CAST(X'6162FF' AS string) AS html")
    assert rows(extract_main_text(page_df), "text") == [("ab\ufffd",)]


def test_handles_edge_case_rows(spark):
    long_text = text(0, 300_000)
    pages = [
        (1, None),
        (2, ""),
        (3, f"<nav>{NAV_LINKS_HTML}</nav>"),
        (4, "plain"),
        (4, "plain"),
    ]
    pages.append((None, "<div>" * 20_000 + long_text))
    df = with_conflicting_columns(
        create_literal_df(spark, pages, "page_id long, html string")
    )
    result_df = extract_main_text(df.selectExpr("*", "1 AS text"))
    texts = ["", "", "", "plain", "plain", long_text]
    assert rows(result_df, "page_id", "text") == [
        (page[0], expected) for page, expected in zip(pages, texts)
    ]
    assert_conflicting_columns_preserved(result_df)
    assert extract_main_text(df.limit(0)).collect() == []


@pytest.mark.parametrize(
    "layout",
    [
        '<div class="lead"><h1>Title</h1>{}</div><div class="body">{}</div><section>{}</section>',
        '<h1>Title</h1><div class="lead">{}</div><div class="body"><div>{}</div></div>'
        '<div class="ad">Buy</div><div class="end">{}</div>',
    ],
)
def test_extracts_full_article_split_across_containers(layout):
    paragraphs = [text(1, 30), text(2, 400), text(3, 25)]
    article_html = layout.format(*(f"<p>{paragraph}</p>" for paragraph in paragraphs))
    page = f"<div>{NAV_LINKS_HTML}</div><div>{article_html}</div><div>{NAV_LINKS_HTML}</div>"
    assert extract_page_text(page) == " ".join(["Title", *paragraphs])


@pytest.mark.parametrize("around, tag", [("article", "li"), ("div", "p")])
def test_preserves_link_text_within_article(around, tag):
    links = "".join(f'<{tag}><a href="/{n}">Source {n}</a></{tag}>' for n in range(2))
    page = f"<div>{NAV_LINKS_HTML}</div><{around}>{ARTICLE_HTML}{links}<p>{BLOCKS[1]}</p></{around}>"
    assert extract_page_text(page) == " ".join(
        [*BLOCKS, "Source 0", "Source 1", BLOCKS[1]]
    )
