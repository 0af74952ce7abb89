"""Tests for main text extraction on page layouts not seen during training."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quintet.llm import queries
from quintet.llm.corpus import load
from quintet.llm.extraction.dom import Dom
from quintet.llm.extraction.extract import (
    decode,
    extract_main_text,
    fit_extractor,
    generate_synthetic_pages,
)
from quintet.llm.extraction.layouts import SyntheticPage
from tests.compare import assert_rows_equal
from tests.llm.texts import read_table_columns

PAGES_SCHEMA = "page_id bigint, html string"
# A synthetic article and page boilerplate written for these tests.
TITLE = "Otters return to the valley"
FIRST_PARAGRAPH = "After thirty years away, otters have been seen again on the upper river, where volunteers counted six of them."
SECOND_PARAGRAPH = "The water is cleaner than at any time since the mills closed, and the fish have come back in great numbers."
THIRD_PARAGRAPH = "More counts will follow."
ARTICLE = f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p>"
MENU = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href='/a>b'>About us</a></ul>"
READER_COMMENT = "I walked there last Sunday with my dog and we saw nothing at all, but it was a lovely day out all the same."
HTML_FRAGMENTS = '<p> </p> <div </div> <li> <a> </a> <b> </b> <td> <tr> <!-- <script> =" > &#9 x <'.split()
PAGE_LAYOUTS = {
    "semantic": f"""<header><h1><a href=/>Valley Post</a></h1><nav>{MENU}</nav></header><main><article>{ARTICLE}
        </article><section id=comments><h2>Comments</h2><article><p>{READER_COMMENT}</p></article></section></main>
        <aside><p>{READER_COMMENT}</p></aside><footer><p>All rights reserved.</p></footer>""",
    "named": f"""<div class="cookie-bar"><p>We use cookies to improve your visit.</p></div><div id=topNav>{MENU}</div>
        <div class="page has-sidebar"><div class=post-body>{ARTICLE}</div><div class=sidebar><p>{READER_COMMENT}</p></div></div>
        <div class=comments><div class=comment><div class=content><p>{READER_COMMENT}</p></div></div></div>""",
    "interrupted": f"""<nav>{MENU}</nav><article><header><h1>{TITLE}</h1></header><p>{FIRST_PARAGRAPH}</p>
        <div class="ad-slot">Buy two kettles and pay for one, this week only.</div><p>{SECOND_PARAGRAPH}</p>
        <form><p>Get our letter every week.</p><button>Send</button></form><p hidden>Not shown.</p><p>{THIRD_PARAGRAPH}</p>
        <div class=share><a href=#>Share</a> <a href=#>Print</a></div></article>""",
    "unnamed": f"""<div class=x1>{MENU}</div><div class=x2><div class=x3>{ARTICLE}</div>
        <div class=x4><h3>Read on</h3>{MENU}</div></div><div class=x5>Printed in the valley since 1901</div>""",
    "table": f"""<table><tr><td colspan=2>{MENU}<tr><td>{MENU}<td>{ARTICLE}
        <tr><td colspan=2>Last changed in May</table>""",
    "wrapped in a form": f"""<form id=all><div id=menu>{MENU}</div><div>{ARTICLE}</div>
        <div id=sitefooter>Imprint</div></form>""",
    "bare, after an open anchor": f"<a name=top>{ARTICLE}",
}


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return fit_extractor(generate_synthetic_pages(load(spark, data_dir, "pages")))


def extract_text_blocks(page: str) -> list[str]:
    return [text for text in Dom(page).texts if text]


def test_parses_html_into_text_blocks():
    page = """<!DOCTYPE html><title>No</title><script>var t="</p>";</script><style>p{}</style><!-- <p>no</p> -->
        <P>Fish &amp;\n <b>ch</B>ips&nbsp;&#x41;&lt;b&gt;<p>1 < 2<br>next<select><option>no</select>
        <ul><li>one<li style="display: none">no<li><i>two</ul><svg><text>no</text></svg>end"""
    assert extract_text_blocks(page) == [
        "Fish & chips A<b>",
        "1 < 2",
        "next",
        "one",
        "two",
        "end",
    ]


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_parses_malformed_html_into_tree_in_document_order(fragments):
    dom, path = Dom("".join(fragments)), [0]
    for node, parent in enumerate(dom.parents[1:], 1):
        assert dom.tags[parent]
        path = [*path[: path.index(parent) + 1], node]


@pytest.mark.parametrize("seed", range(20))
def test_decode_finds_optimal_consistent_labeling(seed):
    parents = [0, 0, 1, 1, 3, 3, 0, 6, 0]
    is_text = [False, False, True, False, True, True, False, True, False]
    margins = np.random.default_rng(seed).normal(0.3, 2, len(parents))

    def is_consistent(labels: tuple) -> bool:
        parents_of_selected = {
            parent
            for node, parent in enumerate(parents)
            if labels[node] and node != parent
        }
        return all(
            is_text_node or selected == (node in parents_of_selected)
            for node, (is_text_node, selected) in enumerate(zip(is_text, labels))
        )

    best_labels = max(
        filter(is_consistent, product([False, True], repeat=len(parents))),
        key=lambda labels: margins @ labels,
    )
    assert decode(parents, is_text, margins) == list(best_labels)


def test_extracts_article_from_handwritten_layouts(table, model):
    actual = extract_main_text(
        table(list(PAGE_LAYOUTS.items()), "design string, html string"), model
    )
    assert dict(actual.select("design", "text").collect()) == dict.fromkeys(
        PAGE_LAYOUTS,
        "\n".join([TITLE, FIRST_PARAGRAPH, SECOND_PARAGRAPH, THIRD_PARAGRAPH]),
    )


def test_classifies_blocks_in_unseen_synthetic_layouts(table, model):
    layouts = [
        SyntheticPage(
            [FIRST_PARAGRAPH, SECOND_PARAGRAPH, THIRD_PARAGRAPH, READER_COMMENT], seed
        )
        for seed in range(300)
    ]
    pages = table(
        [(page_id, layout.page) for page_id, layout in enumerate(layouts)], PAGES_SCHEMA
    )
    text_by_page = dict(
        extract_main_text(pages, model).select("page_id", "text").collect()
    )
    actual = {
        (page_id, block)
        for page_id, text in text_by_page.items()
        for block in text.split("\n")
    }
    expected = {
        (page_id, block)
        for page_id, layout in enumerate(layouts)
        for block in layout.main_text
    }
    assert len(actual & expected) / len(actual | expected) > 0.97


def test_handles_edge_case_duplicate_and_long_pages(table, model):
    cases = {
        None: "",
        "": "",
        "<script>never closed": "",
        "<div>" * 20_000
        + f"<article>{ARTICLE}&#{'9' * 5000};": "\n".join(
            [TITLE, FIRST_PARAGRAPH, SECOND_PARAGRAPH, THIRD_PARAGRAPH, "\ufffd"]
        ),
        f"<nav>{MENU}</nav><article><h1>{TITLE}</h1>"
        + f"<p>{FIRST_PARAGRAPH}"
        * 20_000: "\n".join([TITLE] + [FIRST_PARAGRAPH] * 20_000),
    }
    pages = table([(None, page, 7) for page in cases] * 2, f"{PAGES_SCHEMA}, text int")
    assert_rows_equal(
        extract_main_text(pages, model),
        [(None, page, text, len(text)) for page, text in cases.items()] * 2,
    )
    empty_df = table([], PAGES_SCHEMA)
    assert extract_main_text(
        empty_df, fit_extractor(generate_synthetic_pages(empty_df))
    ).isEmpty()


def test_extracts_articles_from_standard_pages(spark, data_dir):
    expected = []
    for page_id, url, page in read_table_columns(
        data_dir, "pages", "page_id", "url", "html"
    ):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.main_texts(spark, data_dir), expected)
