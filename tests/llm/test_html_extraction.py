"""Test main-text extraction on synthetic pages that differ from the tree's training data."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickreel.llm import queries
from clickreel.llm.decision_tree import DecisionTree
from clickreel.llm.html_extraction import (
    default_block_tree,
    extract_main_text,
    extract_main_text_batch,
    train_block_tree,
)
from clickreel.llm.html_layouts import generate_labelled_pages
from tests.support import rows

ARTICLE_TEXT = " ".join(
    ["The river rose through the night and by morning the town was flooded."] * 3
)
BOILERPLATE_TEXT = " ".join(
    ["Readers have plenty to say about this and none of it is part of the story."] * 6
)
MENU = "<ul>" + "<li><a href='/x'>Section</a>" * 5 + "</ul>"
BODY = f"<h1>Flood</h1><p>{ARTICLE_TEXT}</p><p>{ARTICLE_TEXT} Again.</p>"
EXPECTED_TEXT = f"Flood\n{ARTICLE_TEXT}\n{ARTICLE_TEXT} Again."

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{MENU}</header><main><article>{BODY}<footer>{BOILERPLATE_TEXT}</footer>"
    f"</article><aside><article><p>{BOILERPLATE_TEXT}</article></aside></main><footer>{BOILERPLATE_TEXT}</footer>",
    "comments": f"<article>{BODY}</article><section id='comments'><h2>Comments</h2>"
    f"{f'<article class=comment><p>{BOILERPLATE_TEXT}</p></article>' * 9}</section>",
    "inside": f"<article><h1>Flood</h1><div class='ad-slot'>{BOILERPLATE_TEXT}</div><p>{ARTICLE_TEXT}<p class=promo>"
    f"{BOILERPLATE_TEXT}<p>{ARTICLE_TEXT} Again.<form><label>{BOILERPLATE_TEXT}</label><button>Go</button></form></article>",
    "unnamed notice": f"<div>{BOILERPLATE_TEXT}</div><article>{BODY}</article><div>{BOILERPLATE_TEXT}</div>",
    "classes": f"<body class='sidebar-left'><div id='topNav'>{MENU}</div><div class='cookieBar'>"
    f"{BOILERPLATE_TEXT}</div><div class='entry has-ads'>{BODY}</div><div id='sidebar'>{BOILERPLATE_TEXT}</div>",
    "wrapped in a form": f"<form><nav>{MENU}</nav><div class='post'>{BODY}</div></form>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<td>{MENU}</table><p>All rights reserved",
    "meaningless names": f"<div class=x1>{BOILERPLATE_TEXT}</div><div class=x2>{MENU}</div><div class=x3>"
    f"{BODY}</div><div class=x4>{f'<div><b>Sam</b><p>{BOILERPLATE_TEXT}</div>' * 5}</div><div>Legal</div>",
    "sections": f"<div>{MENU}</div><div><h1>Flood</h1><section><p>{ARTICLE_TEXT}</section><section>"
    f"<p>{ARTICLE_TEXT} Again.</section></div><div class=z><p>{BOILERPLATE_TEXT}</div>",
    "hidden": f"<article>{BODY}<p hidden>{BOILERPLATE_TEXT}<p style='display: none'>{BOILERPLATE_TEXT}</article>",
    "upper case": f"<NAV>{MENU}</NAV><ARTICLE><HEADER><H1>Flood</H1></HEADER>{BODY[14:]}",
}


@pytest.fixture(scope="module")
def tree():
    return default_block_tree()


@pytest.mark.parametrize("page", LAYOUTS.values(), ids=LAYOUTS)
def test_extracts_only_article_text(tree, page):
    assert extract_main_text_batch(
        [f"<html><head><title>Flood news</title></head>{page}"], tree
    ) == [EXPECTED_TEXT]


def test_classifies_short_lines_and_links_by_adjacent_blocks(tree):
    line = "<p>Read on</p>"
    link = "<p><a href=x>A source</a></p>"
    among_menus = f"{MENU}{line}{link}{MENU}<p>{ARTICLE_TEXT}<p>{ARTICLE_TEXT}"
    among_prose = f"<p>{ARTICLE_TEXT}{line}<p>{ARTICLE_TEXT}{link}<p>{ARTICLE_TEXT}"
    assert extract_main_text_batch([among_menus, among_prose], tree) == [
        f"{ARTICLE_TEXT}\n{ARTICLE_TEXT}",
        f"{ARTICLE_TEXT}\nRead on\n{ARTICLE_TEXT}\nA source\n{ARTICLE_TEXT}",
    ]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p> a \n\t b&nbsp;c </p><p> </p><p>d", "a b c\nd"),
        (
            "&lt;p&gt; &amp;amp; &#233;&#xE9; &bogus; 1 < 2",
            "<p> &amp; éé &bogus; 1 < 2",
        ),
        (
            "un<b>broken</b> <i>and <a href=x title='a>b'>linked</a>",
            "unbroken and linked",
        ),
        ("a<script>var t = '</p><p>x';</script><style>p{}</style><!-- <p>c -->b", "ab"),
        ("one<br>line<br> <br/>two", "one line\ntwo"),
        (
            "<ul><li>x<li><a href=y>only a link</a></ul></div></span>z",
            "x\nonly a link\nz",
        ),
        (
            "<pre>x <span class=comment># one</span></pre><svg><text>t</text></svg>",
            "x # one",
        ),
        ("<b>bold<div>block</b> on</div>after", "bold\nblock on\nafter"),
        ("cut off <a href='x", "cut off"),
    ],
)
def test_blocks_are_decoded_and_normalized(tree, markup, text):
    assert extract_main_text_batch([f"<article>{markup}"], tree) == [text]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<,>,</,<!--,p,a,nav,script,=,',&,&#,99999999,;,x,/, ".split(",")
        )
    )
)
def test_arbitrary_markup_produces_trimmed_blocks(tree, fragments):
    (text,) = extract_main_text_batch(["".join(fragments)], tree)
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_tree_generalizes_to_unseen_content_in_training_layouts(tree):
    pages, expected = zip(*generate_labelled_pages(seed=7))
    line_sets = [
        set("\n".join(texts).split("\n"))
        for texts in (expected, extract_main_text_batch(pages, tree))
    ]
    assert len(line_sets[0] & line_sets[1]) > 0.96 * len(line_sets[0] | line_sets[1])


def test_decision_tree_learns_nested_thresholds():
    features = np.random.default_rng(1).integers(0, 10, (500, 3))
    labels = (features[:, 0] > 3) & (features[:, 2] < 6)
    assert (
        DecisionTree.grow(features[:400], labels[:400], 4, 1).predict(features)
        == labels
    ).all()


def test_trains_tree_on_custom_labelled_pages(frame):
    pages = [
        (f"<nav>keep {n}</nav><article>{ARTICLE_TEXT}</article>", f"keep {n}")
        for n in range(9)
    ]
    labelled_df = frame(
        [*pages, (None, "x"), ("<p>x", None)], "html string, main_text string"
    )
    extracted_df = extract_main_text(
        labelled_df.dropna(), train_block_tree(labelled_df, max_pages=5)
    )
    assert rows(extracted_df, "text") == rows(extracted_df, "main_text")
    assert extract_main_text_batch([BODY], train_block_tree(labelled_df.limit(0))) == [
        ""
    ]


def test_handles_edge_case_rows_and_empty_tables(frame, with_clashes):
    pages = [
        None,
        "",
        f"<nav>{MENU}</nav>",
        BODY,
        BODY,
        "<article>" + "<div><b>deep" * 30_000,
    ]
    input_rows = [(n, page, "stale") for n, page in enumerate(pages)]
    input_df = with_clashes(frame(input_rows, "n int, html string, text string"))
    expected = ["", "", "", EXPECTED_TEXT, EXPECTED_TEXT, "\n".join(["deep"] * 30_000)]
    assert rows(extract_main_text(input_df), "n", "text") == list(enumerate(expected))
    assert rows(extract_main_text(input_df.limit(0))) == []


def test_report_returns_article_text_for_each_page(spark, corpus_dir, supplied):
    def extract_article(page):
        blocks = re.split(
            r"</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        block_texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, block_texts))

    articles = {
        page_id: extract_article(page)
        for page_id, page in supplied("pages", "html").items()
    }
    expected = [
        (page_id, text, len(text)) for page_id, text in sorted(articles.items())
    ]
    assert rows(queries.page_main_texts(spark, corpus_dir).drop("url")) == expected
