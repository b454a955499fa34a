"""HTML extraction tests. The pages here are synthetic, some with deliberately malformed markup."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storeloss.llm import jobs
from storeloss.llm.html_extraction import (
    composite_density,
    extract_main_text,
    extract_page_text,
)
from tests.llm.corpus import collect_by_id, random_text, table, with_conflicting_columns

A, B, C, D = (random_text(60, seed) for seed in range(4))
NOISE = random_text(14, 9)
LINK_LIST = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>Section {n}</a></li>" for n in range(8))
    + "</ul>"
)
NAV_BAR = " | ".join(f"<a href='/{n}'>Section {n}</a>" for n in range(4))
ARTICLE_HTML = f"<h1>Title</h1><p>{A}</p><p>Short.</p><p>{B}</p>"
EXPECTED_BLOCKS = ["Title", A, "Short.", B]
COMMENT_HTML = f"<div><div><a href='/u'>Someone</a></div><div>Monday</div><p>{random_text(40, 8)}</p></div>"

PAGES = {
    "declared": (
        f"<header>Site</header><nav>{LINK_LIST}</nav><article>{ARTICLE_HTML}</article><aside>{C}",
        EXPECTED_BLOCKS,
    ),
    "unnamed": (
        f"<div>{LINK_LIST}</div><div>{NOISE}</div><div>{ARTICLE_HTML}</div><div><p>{NOISE}</div>",
        EXPECTED_BLOCKS,
    ),
    "table": (
        f"<table><tr><td>{LINK_LIST}<td>{ARTICLE_HTML}<tr><td>{NOISE}</table>",
        EXPECTED_BLOCKS,
    ),
    "long comments": (
        f"<div>{ARTICLE_HTML}</div><div id='userComments'>{f'<p>{C}' * 9}</div>",
        EXPECTED_BLOCKS,
    ),
    "unnamed comments": (
        f"{LINK_LIST}<div>{ARTICLE_HTML}</div><div>{COMMENT_HTML * 3}</div>",
        EXPECTED_BLOCKS,
    ),
    "more comment than article": (
        f"<div>{ARTICLE_HTML}</div><div>{COMMENT_HTML * 12}</div>{LINK_LIST}",
        EXPECTED_BLOCKS,
    ),
    "nested articles": (
        f"<article>{ARTICLE_HTML}{f'<article><p>{C}</article>' * 3}</article>",
        EXPECTED_BLOCKS,
    ),
    "headed comments": (
        f"<div>{ARTICLE_HTML}<div><h3>2 Comments</h3><p>{C}<p>{D}</div></div>",
        EXPECTED_BLOCKS,
    ),
    "links inside": (
        f"<div>{ARTICLE_HTML}{LINK_LIST}<div class='ad-slot'>{NOISE}</div></div>",
        EXPECTED_BLOCKS,
    ),
    "form inside": (
        f"<div>{ARTICLE_HTML}<form><label>Mail</label><input><p>{NOISE}</form></div>",
        EXPECTED_BLOCKS,
    ),
    "form around": (
        f"<form>{LINK_LIST}<div class='has-sidebar'>{ARTICLE_HTML}</div></form>",
        EXPECTED_BLOCKS,
    ),
    "headline apart": (
        f"{LINK_LIST}<div><h1>Title</h1><div><p>{A}<p>Short.<p>{B}</div></div>",
        EXPECTED_BLOCKS,
    ),
    "in parts": (
        f"{LINK_LIST}<div class='t'><p>{A}<p>{B}</div><div>{LINK_LIST}</div><div class='t'><p>{C}</div>",
        [A, B, C],
    ),
    "sections": (
        f"<article><header><h1>Title</h1></header><section><p>{A}<p>{B}</section>"
        "<section><h2>End</h2><ul><li>one<li>two</ul></section><footer>Tags</footer></article>",
        ["Title", A, B, "End", "one", "two"],
    ),
    "wrapped paragraphs": (
        f"{LINK_LIST}<div><h1>Title</h1>{''.join(f'<div><p>{line}</div>' for line in EXPECTED_BLOCKS[1:])}</div>",
        EXPECTED_BLOCKS,
    ),
    "short last section": (
        f"{LINK_LIST}<main><h1>Title</h1><div><p>{A}<p>{B}</div><div><h2>End</h2><p>Short.</div>",
        ["Title", A, B, "End", "Short."],
    ),
    "boxed headline": (
        f"<div><div class='post-header'><h1>Title</h1></div><div><p>{A}<p>Short.<p>{B}</div></div>",
        EXPECTED_BLOCKS,
    ),
    "site name as h1": (
        f"<div><h1>Site</h1>{LINK_LIST}</div><div>{ARTICLE_HTML.replace('h1', 'h2')}</div>",
        EXPECTED_BLOCKS,
    ),
    "no container": (
        f"<p>{NAV_BAR}</p>{ARTICLE_HTML}<div>{NOISE} {NAV_BAR}</div>",
        EXPECTED_BLOCKS,
    ),
    "unnamed comments inside": (
        f"<article>{ARTICLE_HTML}<section>{COMMENT_HTML * 2}</section></article>",
        EXPECTED_BLOCKS,
    ),
    "comments after a heading": (
        f"<div>{ARTICLE_HTML}<h2>Comments (2)</h2><p>{C}<p>{D}</div>",
        EXPECTED_BLOCKS,
    ),
    "commentary": (
        f"<div>{ARTICLE_HTML}<div><h2>Commentary</h2><p>{C}</div></div>",
        [*EXPECTED_BLOCKS, "Commentary", C],
    ),
    "labelled advert": (
        f"<div>{ARTICLE_HTML}<div><small>Sponsored</small><p>{NOISE}</div></div>",
        EXPECTED_BLOCKS,
    ),
    "unclosed": (
        f"<div><p><b>{A} {B}<br><p>Short.</p><p><i>{C}</div>",
        [f"{A} {B}", "Short.", C],
    ),
    "inline": (
        "<p> a&amp;b&nbsp;&#233;\n un<b>believ</b>able <a href='/x'>link</a>. </p>",
        ["a&b é unbelievable link."],
    ),
    "invisible": (
        "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c --><![if x]>"
        "<p>seen<span hidden>no</span></p><div style='display: none'><p>no</div>",
        ["seen"],
    ),
    "only furniture": (
        f"<nav>{LINK_LIST}</nav><div class='ad'>{A}</div><footer>{B}</footer>",
        [],
    ),
    "plain text": ("just < words", ["just < words"]),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_article_text(name):
    page, expected_lines = PAGES[name]
    assert extract_page_text(page).splitlines() == expected_lines


def test_density_decreases_with_more_tags_and_links():
    baseline = composite_density(500, 5, 0, 0, 0.2)
    assert baseline > composite_density(500, 50, 0, 0, 0.2)
    assert (
        baseline
        > composite_density(500, 5, 50, 1, 0.2)
        > composite_density(500, 5, 400, 4, 0.2)
    )
    assert (
        composite_density(500, 5, 500, 5, 0.2) == composite_density(0, 0, 0, 0, 0) == 0
    )


TAGS = "a b p li td tr div form article nav h1 br svg script body".split()
MARKUP = [f"<{end}{tag}>" for tag in TAGS for end in ("", "/")]
MARKUP += "< > & x Comments <![ <!--".split()


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from([*MARKUP, " ", "\n"]), max_size=30).map("".join))
def test_arbitrary_markup_yields_non_empty_normalized_lines(page):
    assert all(
        line and line == " ".join(line.split())
        for line in extract_page_text(page).splitlines()
    )


def test_extracts_exact_article_text_from_supplied_pages(spark, supplied):
    expected = {}
    for page in jobs.read(spark, supplied, "pages").collect():
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected[page.page_id] = (page.url, text, len(text))
    assert collect_by_id(jobs.extract_pages(spark, supplied)) == expected


def test_handles_edge_case_rows(spark):
    nested_html = "<div>" * 20_000 + "deep"
    long_html = f"<p>{A}" * 5_000
    rows = [
        (1, None),
        (2, ""),
        (3, nested_html),
        (4, long_html),
        (None, "<p>😀"),
        (None, "<p>😀"),
    ]
    pages = with_conflicting_columns(table(spark, rows, "page_id long, html string"))
    assert Counter(
        map(tuple, pages.select("page_id", extract_main_text()).collect())
    ) == Counter(
        [
            (1, ""),
            (2, ""),
            (3, "deep"),
            (4, "\n".join([A] * 5_000)),
            (None, "😀"),
            (None, "😀"),
        ]
    )
    assert pages.filter("page_id < 0").select(extract_main_text()).collect() == []
