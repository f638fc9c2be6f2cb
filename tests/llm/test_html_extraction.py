"""Tests for main-text extraction on synthetic pages held out from decision tree training."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import sort_rows
from tillsight.llm.decision_tree import classify, grow_tree
from tillsight.llm.html_blocks import FEATURES, page_blocks
from tillsight.llm.html_extraction import (
    extract_main_text,
    fit_block_tree,
    label_blocks,
)
from tillsight.llm.starter_pages import generate_starter_pages

LONG_TEXT = (
    "The river rose through the night and by morning the lower fields lay under a sheet of brown water. "
    * 3
)
PARAGRAPHS = f"<p>{LONG_TEXT}</p><p>Nobody was hurt.</p><h2>Next</h2><p>{LONG_TEXT}See <a href='/m'>the map</a>."
ARTICLE_HTML = f"<h1>Flood &amp; fields</h1>{PARAGRAPHS}"
MAIN_TEXT = f"Flood & fields\n{LONG_TEXT.strip()}\nNobody was hurt.\nNext\n{LONG_TEXT}See the map."
MENU = "<ul><li><a href='/'>Home</a><li><a href='/n'>Local news</a><li><a href='/s'>Sport</a></ul>"
COMMENT_HTML = "<p>I have lived here for forty years and never seen the water come up so fast, not even in the big one.</p>"
LAYOUTS = [
    f"<header><h1>Daily</h1><nav>{MENU}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f"<section id='comments'><article>{COMMENT_HTML * 9}</article></section></main><aside>{COMMENT_HTML}</aside><footer>© Daily",
    f"<body class='has-sidebar'><div class='cookieBanner'>{COMMENT_HTML}</div><div id='top-menu'>{MENU}</div>"
    f"<div class='entry-content'>{ARTICLE_HTML}<div class='ad ad-wide'>{COMMENT_HTML}</div></div>"
    f"<div class='comment'>{COMMENT_HTML}</div>",
    f"<table><tr><td>{MENU}<td>{ARTICLE_HTML}<td><a href='/b'>Buy boots now</a></table><div>All rights reserved.</div>",
    f"<div class='x1'>{MENU}</div><div class='x2'>{ARTICLE_HTML}</div><div class='x3'>{f'<div>{COMMENT_HTML}</div>' * 20}",
    f"<form><div class='content-sidebar'>{MENU}<article>{ARTICLE_HTML}<form>{COMMENT_HTML}<button>Send</button></form></article>",
    f"<title>No</title><script>let a = '<p>no</p>'</script><style>p {{}}</style><!-- <p>no -->{ARTICLE_HTML}<p hidden>no",
    f"<article><header><h1>Flood &#38; fields</h1><p>By A. Writer</p></header>{PARAGRAPHS}{MENU}<footer>Tags</footer>",
    f"{MENU}<article><div>{ARTICLE_HTML.replace('<h2>', '</div><div><h2>')}</div></article><div>{COMMENT_HTML}</div>",
]


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(label_blocks(generate_starter_pages(spark)))


def test_blocks_decode_entities_and_include_neighbour_features():
    html = "<p> a\n\t<b>b</b>c&nbsp;&lt;d&gt; <br>caf&eacute;<div><a href=x>e f</a> g h</div></p>"
    texts, features = page_blocks(html)
    assert texts == ["a bc <d>", "café", "e f g h"]
    assert features[:, :6].tolist() == [
        [3, 0, 0, 0, 1, 0],
        [1, 0, 3, 0, 4, 0.5],
        [4, 0.5, 1, 0, 0, 0],
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/&#;='! x",
                "<p>",
                "</p>",
                "<a href>",
                "</a>",
                "<li>",
                "<![",
                "<svg>",
                "</div>",
            ]
        )
    )
)
def test_parses_arbitrary_markup(fragments):
    texts, features = page_blocks("".join(fragments))
    assert features.shape == (len(texts), len(FEATURES)) and all(
        text == " ".join(text.split()) for text in texts
    )


def test_decision_tree_learns_two_split_rule():
    features = np.random.default_rng(0).integers(0, 10, (600, 3)).astype(float)
    labels = (features[:, 0] > 3) & (features[:, 2] <= 6)
    assert (
        classify(grow_tree(features[:400], labels[:400], 2, 1), features[400:])
        == labels[400:]
    ).all()


def test_classifies_held_out_blocks_accurately(spark, tree):
    blocks = np.array(
        label_blocks(generate_starter_pages(spark, 100, seed=7)).collect()
    )
    assert (classify(tree, blocks[:, :-1]) == blocks[:, -1]).mean() > 0.97


@pytest.mark.parametrize("html", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_article_from_unseen_layouts(tree, html):
    texts, features = page_blocks(html)
    assert "\n".join(np.array(texts)[classify(tree, features)]) == MAIN_TEXT


def test_handles_edge_case_pages_and_empty_input(table, tree):
    schema = "page_id long, html string, text string"
    cases = [
        (None, None, ""),
        (1, "", ""),
        (2, f"<nav>{MENU}</nav>", ""),
        *[(3, LAYOUTS[0], MAIN_TEXT)] * 2,
    ]
    cases += [
        (
            4,
            "<article>" + f"<p>{LONG_TEXT}" * 9000,
            "\n".join([LONG_TEXT.strip()] * 9000),
        )
    ]
    cases += [
        (
            5,
            f"{'<div>' * 5000}<p>{LONG_TEXT}&#{'9' * 5000};{'</span>' * 5000}",
            f"{LONG_TEXT}\ufffd",
        )
    ]
    pages_df = table(
        [(page_id, html, "replaced") for page_id, html, _ in cases], schema
    )
    assert sort_rows(
        extract_main_text(pages_df, tree).select("page_id", "html", "text").collect()
    ) == sort_rows(cases)
    assert extract_main_text(table([], schema), tree).collect() == []
    assert (
        fit_block_tree(
            label_blocks(table([(None, None)], "html string, main_text string"))
        )
        is True
    )
