"""Tests for HTML text extraction. All pages defined here, even malformed ones, are synthetic."""

import html
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offerloom.llm.html_text import (
    dense_line_mask,
    extract_main_text,
    html_to_main_text,
)
from offerloom.llm.queries import extract_articles
from offerloom.llm.tables import read_table
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    prose,
    add_colliding_columns,
)
from tests.support import rows_of, table

FIRST, SECOND, THIRD = (prose(random.Random(seed), 70) for seed in range(3))
BLOCKS = ["Title", FIRST, "Short.", SECOND, "End."]
ARTICLE = f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p><p>End.</p>"
MENU = "<ul>" + '<li><a href="/">Section</a></li>' * 6 + "</ul>"
FRAGMENTS = ["<", "</", ">", "<![", "<!", "p", "div", "a href", "&#", " ", "x"]

PAGES = {
    "semantic tags": (
        f"<title>Site</title><header>Site</header><nav>{MENU}</nav><div>Buy now, pay later</div>"
        f"<article>{ARTICLE}<footer>Filed under news</footer></article><aside>{THIRD}</aside>"
    ),
    "class names": (
        f'<body class="sidebar"><div id="cookieNotice">{THIRD}</div><div class="post has-sidebar">'
        f'{ARTICLE}<div class="ad-slot">Buy</div><form><p>Join us</p><input></form></div>'
        f'<section id="comments"><article><p>{THIRD}</p></article></section>'
    ),
    "density alone": (
        f"<div><div><b>Site</b></div>{MENU}</div><div>Buy now, pay later</div><div>{ARTICLE}</div>"
        f"<div><h3>More</h3>{MENU}</div><div>All rights reserved by the owners of this site</div>"
    ),
    "a table layout": f"<table><tr><td>{MENU}<td>{ARTICLE}<td><i>Weather</i> fine<tr><td>Imprint",
    "a div per block": f"{MENU}<div><h1>Title</h1></div><div>{FIRST}</div><div>Short.</div>"
    f"<div><p>{SECOND}<p>End.</div>{MENU}<div>Imprint</div>",
    "sections": f"<main><h1>Title</h1><section><p>{FIRST}<p>Short.<p>{SECOND}</section>"
    "<section>End.</section></main><div>Imprint</div>",
    "a table at the end": f"<div><h1>Title</h1><p>{FIRST}<p>Short.<p>{SECOND}"
    "<table><tr><td>End.</table></div><div>Imprint</div>",
    "a form around everything": f"<form>{MENU}<main>{ARTICLE}</main></form>",
    "a form and no main part": f"<form><nav>{MENU}</nav><div>{ARTICLE}</div></form><p>Imprint",
    "a wrapper named after its sidebar": (
        f'<div class="content-sidebar-wrap"><article>{ARTICLE}</article>'
        f'<aside>{THIRD}</aside></div><div id="comments">{THIRD * 9}</div>'
    ),
    "an article open for comments": f'<article class="post comments-open">{ARTICLE}</article>',
    "a header left open": f"<header>{MENU}<div>{ARTICLE}</div><footer>Imprint</footer>",
    "comments within the article": f"<article>{ARTICLE}<article><p>{THIRD}</article></article>",
    "a long sidebar with a title": f"<div>{ARTICLE}</div><aside><h1>More</h1>{THIRD * 20}</aside>",
}


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_from_each_layout(layout):
    assert html_to_main_text(PAGES[layout]).split("\n\n") == BLOCKS


@pytest.mark.parametrize("tag", ["main", "div"])
@pytest.mark.parametrize("n_teasers", [4, 12])
def test_prefers_dense_content_over_teasers_in_article_tags(tag, n_teasers):
    teaser = f'<article><h3><a href="/">Read on</a></h3><p>{THIRD[:90]}</p></article>'
    page = f"<{tag}>{ARTICLE}</{tag}><div>{teaser * n_teasers}</div>"
    assert html_to_main_text(page).split("\n\n") == BLOCKS


def test_boilerplate_only_page_returns_empty_text():
    page = (
        f'<div class="header"><h1>Site</h1><p>News of the day</p></div><nav>{MENU}</nav>'
        f'<article></article><div id="comments"><h2>Comments</h2><p>{THIRD}</div>'
    )
    assert html_to_main_text(page) == ""


def test_heading_anchors_and_syntax_highlighting_are_not_boilerplate():
    page = (
        f'<article><h2 id="social-history">Social history</h2><p>{FIRST}'
        '<pre>x = 1 <span class="comment"># why</span></pre><h3 class="share">Share</h3></article>'
    )
    assert html_to_main_text(page).split("\n\n") == [
        "Social history",
        FIRST,
        "x = 1 # why",
    ]


def test_strips_markup_and_decodes_entities():
    page = (
        "<article><header><h1>A &amp;amp; B</h1></header><p><b>un</b>closed&nbsp; \n&#x41;<br>next"
        '<script>var p = "</p>";</script><style>p{}</style><!-- note --><span hidden>no</span>'
        '<p><a href="/">1 &lt; 2</a></article>'
    )
    assert html_to_main_text(page) == "A &amp; B\n\nunclosed A next\n\n1 < 2"


def test_smoothing_keeps_consecutive_dense_lines_and_drops_isolated_ones():
    ratios = np.array([0, 0, 0, 90, 0, 0, 0, 0, 100, 90, 110, 100, 120, 2, 0.0])
    assert list(np.flatnonzero(dense_line_mask(ratios))) == [8, 9, 10, 11, 12]


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_html_does_not_raise(parts):
    text = html_to_main_text("".join(parts))
    assert text == text.strip()


def test_handles_edge_case_duplicate_and_long_pages(spark):
    long_page = "<div>" * 5_000 + f"<p>{FIRST} &eacute;</p>" * 3_000
    emoji = "\N{ELECTRIC LIGHT BULB}"
    cases = [(None, ""), ("", ""), (MENU, ""), (emoji, emoji), (emoji, emoji)]
    cases += [("<p>cut<![x]> off<a href=", "cut off"), (f"&#{'9' * 5_000};", "\ufffd")]
    cases.append((long_page, "\n\n".join([f"{FIRST} é"] * 3_000)))
    pages_df = add_colliding_columns(
        table(spark, "html string, expected string", cases), "text"
    )
    extracted_df = extract_main_text(pages_df)
    assert extracted_df.filter(
        "text = expected AND n_chars = length(expected)"
    ).count() == len(cases)
    assert_colliding_columns_preserved(extracted_df)


@pytest.mark.parametrize("marked", [True, False])
def test_extracts_articles_from_sample_pages(spark, sample_dir, marked):
    def get_expected_text(page):
        blocks = re.split("<p>|<h1>", re.search("(?s)<article>(.*)</article>", page)[1])
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    def strip_semantic_markup(page):
        return re.sub("<(/?)(?:article|nav|footer|div)[^>]*>", r"<\1div>", page)

    pages = [
        page
        for _, page in rows_of(
            read_table(spark, sample_dir, "pages"), "page_id", "html"
        )
    ]
    if marked:
        articles_df = extract_articles(spark, sample_dir)
        actual = [text for _, text in rows_of(articles_df, "page_id", "text")]
    else:
        actual = [html_to_main_text(strip_semantic_markup(page)) for page in pages]
    match_rate = np.mean(
        [
            text == get_expected_text(page)
            for text, page in zip(actual, pages, strict=True)
        ]
    )
    assert match_rate >= (1 if marked else 0.8)
