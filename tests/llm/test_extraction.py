"""Tests for main-text extraction: parsing, decoding against brute force, and held-out accuracy.

The HTML pages in this module are synthetic.
"""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from liftline.llm import extraction, jobs, page_layouts
from liftline.llm.dom import WEAK_KEYWORDS, STRONG_KEYWORDS, NodeFlag, parse_pages
from liftline.llm.dom_features import DomForest
from liftline.runtime import create_local_df
from tests.llm import articles, sites
from tests.llm.articles import render_page_and_blocks, render_sections
from tests.llm.corpus import PAGE_SCHEMA, by_id, get_executed_plan, generate_text
from tests.support import query_duckdb

TEMPLATES = articles.TEMPLATES | sites.TEMPLATES
BLOCKS = [
    "A headline",
    generate_text(60, 1) + ".",
    "Short.",
    generate_text(35, 2) + ".",
]
ARTICLE = "<h1>{}</h1><p>{}</p><p>{}<p>{}</p>".format(*BLOCKS)
LINK_LIST_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(2, n)}</a>' for n in range(5))
    + "</ul>"
)
COMMENT_HTML = f"<p>{generate_text(90, 3)}.</p>"
SAMPLE_PAGES = [
    ARTICLE,
    f"<header><h1>Site</h1><nav>{LINK_LIST_HTML}</nav></header><main><article>{ARTICLE}</article>"
    f'<section id="comments"><h2>Replies</h2><article>{COMMENT_HTML * 3}</article></section></main>'
    f"<aside><h1>More</h1>{COMMENT_HTML}</aside><footer>Legal</footer>",
    f'<div id="cookieNotice">{COMMENT_HTML}</div><div class="page has-sidebar"><div class="post-body">'
    f'{ARTICLE}<div class="ad-slot">Buy now</div></div><div class="sidebar">{LINK_LIST_HTML}</div></div>',
    f'<div class="x1">{LINK_LIST_HTML}</div><div class="x2">{ARTICLE}</div><div class="x3">© Site</div>',
    f"<table><tr><td>{LINK_LIST_HTML}<td>{ARTICLE}<tr><td>All rights reserved</table>",
    f'<form><div role="navigation">{LINK_LIST_HTML}</div><div role="main">{ARTICLE}</div></form>',
    f"<article>{ARTICLE}<form><p>Join our list</p><input><button>Go</button></form>"
    f'<div class="comment">{COMMENT_HTML}</div></article>',
]


def all_blocks(page):
    forest = DomForest(parse_pages([page]))
    return [text for text, _ in forest.blocks(np.ones(len(forest.index), bool))[0]]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("", []),
        (
            "a < b &amp; c&#33;&#x1F600;&nbsp;&lt;p&gt; &bogus;",
            ["a < b & c!😀 <p> &bogus;"],
        ),
        ("<P>one<b>word</B> \n two<br>three<p>next", ["oneword two three", "next"]),
        ("<div>before<p>in</p>after</div>", ["before", "in", "after"]),
        ('<p title="a>b" x=it\'s>text</p></div></b>', ["text"]),
        (
            '<script>w("</p>")</SCRIPT ><style>p{}</style><!-- <p>no --><title>no</title>ok',
            ["ok"],
        ),
        (
            '<p hidden>no<p style="display: none">no</p><svg><text>no</text></svg><svg/>yes',
            ["yes"],
        ),
        ('<span class="text">a</span> <span class="text">b</span>c', ["a bc"]),
        ("<b><p>one</b> block<li>x<li>y", ["one block", "x", "y"]),
        ("kept<script>never closed", ["kept"]),
        ('<script src="a"/>code()</script><title/> <p>kept', ["kept"]),
        (
            '<p class="not-sr-only md:sr-only">seen<p class="big sr-only">heard',
            ["seen"],
        ),
        ('<p>C# <a href="/"><s>#</s>tag</a> <a href="#here">#</a>', ["C# #tag"]),
        ("kept<p class='cut off", ["kept"]),
        pytest.param("&#" + "9" * 5_000 + ";", ["�"], id="huge reference"),
    ],
)
def test_parser_extracts_text_blocks(page, expected):
    assert all_blocks(page) == expected


HTML_FRAGMENTS = (
    "<p> </p> <div> </div> <li> <ul> <td> <tr> <a> </a> <svg> </svg> <!-- -->".split()
)
HTML_FRAGMENTS += "<>='x&"


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=3,
    )
)
def test_batch_parsing_matches_per_page_parsing(pages):
    batch_forest = DomForest(parse_pages(pages))
    per_page_features = np.hstack(
        [DomForest(parse_pages([page])).feature_matrix() for page in pages]
    )
    assert np.array_equal(batch_forest.feature_matrix(), per_page_features)
    blocks = batch_forest.blocks(np.ones(len(batch_forest.index), bool))
    assert [[text for text, _ in page] for page in blocks] == list(
        map(all_blocks, pages)
    )


@pytest.mark.parametrize("seed", range(10))
def test_decode_returns_most_likely_valid_mask(seed):
    forest = DomForest(parse_pages(["<div><p>a</p><ul><li>b<li>c</ul></div>d"]))
    log_odds = np.random.default_rng(seed).normal(0.3, 2, len(forest.index))
    masks = map(np.array, product([False, True], repeat=len(log_odds)))
    valid_masks = (
        mask for mask in masks if not (mask & ~mask[forest.nodes.parent]).any()
    )
    assert np.array_equal(forest.decode(log_odds), max(valid_masks, key=log_odds.dot))


def test_decode_drops_node_with_zero_log_odds():
    forest = DomForest(parse_pages(["<p>likely</p><p>even</p>"]))
    ((block,),) = forest.blocks(forest.decode(np.array([1, 1, 1, 0, 0])))
    assert block[0] == "likely"


def test_extracts_main_text_from_unseen_layouts(spark, extractor):
    long_article = f"<article>{ARTICLE}{COMMENT_HTML * 5_000}</article>"
    pages = [
        *SAMPLE_PAGES,
        "<div>" * 5_000 + ARTICLE,
        long_article,
        None,
        "",
        f"<nav>{LINK_LIST_HTML}</nav>",
    ]
    pages_df = create_local_df(
        spark, [(i, None, page) for i, page in enumerate(pages)], PAGE_SCHEMA
    )
    extracted_df = extraction.with_main_text(pages_df, extractor)
    texts = [text.split("\n") for text in by_id(extracted_df, "text")]
    assert texts[:-4] == [BLOCKS] * (len(SAMPLE_PAGES) + 1)
    assert len(texts[-4]) == 5_004 and texts[-3:] == [[""]] * 3


@pytest.fixture(scope="module")
def hand_written(spark, extractor):
    rows = [
        (None, name, render_page_and_blocks(template)[0])
        for name, template in TEMPLATES.items()
    ]
    extracted_df = extraction.with_main_text(
        create_local_df(spark, rows, PAGE_SCHEMA), extractor
    )
    return dict(extracted_df.select("url", "text").collect())


@pytest.mark.parametrize("name", TEMPLATES)
def test_extracts_full_article_regardless_of_section_names(hand_written, name):
    assert hand_written[name].splitlines() == render_page_and_blocks(TEMPLATES[name])[1]


@pytest.mark.parametrize(
    "frame",
    [
        '<h1 id="@-design">A headline</h1><p>{}</p><p>{}</p>',
        '<h1>A headline</h1><p>{}</p><h2 id="@">A part</h2><p>{}</p>',
        '<h1>A headline</h1><p>{}</p><section id="the-@"><h2>Part</h2><p>{}</p></section><p>{}</p>',
        '<h1>A headline</h1>|<section id="@"><h2>A part</h2><p>{}</p></section>|',
    ],
)
def test_layout_keyword_in_id_does_not_drop_article_content(spark, extractor, frame):
    frame = frame.replace("|", "<section><h2>Another part</h2><p>{}</p></section>")
    keywords = " ".join([*STRONG_KEYWORDS.values(), *WEAK_KEYWORDS.values()]).split()
    cases = [
        render_page_and_blocks(f"<article>{frame.replace('@', keyword)}</article>")
        for keyword in keywords
    ]
    pages_df = create_local_df(
        spark, [(i, None, page) for i, (page, _) in enumerate(cases)], PAGE_SCHEMA
    )
    texts = by_id(extraction.with_main_text(pages_df, extractor), "text")
    assert [text.split("\n") for text in texts] == [blocks for _, blocks in cases]


def test_keeps_last_section_when_id_is_derived_from_heading(spark, extractor):
    topics = [
        names
        for flag, names in STRONG_KEYWORDS.items()
        if flag not in NodeFlag.COMMENT | NodeFlag.ADVERT
    ]
    template = "<section id=@><h2>#</h2><p>{}</p></section>"
    cases = [
        render_page_and_blocks(
            f"<article><h1>A guide</h1>{render_sections(template, ['basic-usage', keyword])}"
        )
        for keyword in " ".join([*topics, *WEAK_KEYWORDS.values()]).split()
    ]
    pages_df = create_local_df(
        spark, [(i, None, page) for i, (page, _) in enumerate(cases)], PAGE_SCHEMA
    )
    texts = by_id(extraction.with_main_text(pages_df, extractor), "text")
    assert [text.split("\n") for text in texts] == [blocks for _, blocks in cases]


def test_precision_and_recall_on_held_out_layouts(spark, extractor):
    extracted_df = extraction.with_main_text(
        page_layouts.generate_labelled_pages(spark, 300, seed=7), extractor
    )
    pairs = [
        (set(row.text.split("\n")), set(row.main_text.split("\n")))
        for row in extracted_df.collect()
    ]
    n_correct = sum(len(actual & expected) for actual, expected in pairs)
    assert n_correct > 0.97 * sum(len(actual) for actual, _ in pairs)
    assert n_correct > 0.97 * sum(len(expected) for _, expected in pairs)


def test_fit_raises_without_labelled_pages(spark, out):
    unlabelled_df = create_local_df(
        spark, [("<p>x", None)], "html string, main_text string"
    )
    with pytest.raises(ValueError, match="no labelled pages"):
        extraction.fit_extractor(unlabelled_df, out)


def test_refit_overwrites_saved_model(spark, out):
    pages_df = page_layouts.generate_labelled_pages(spark, 20)
    for n_trees in (2, 1):
        config = extraction.BoostingConfig(n_trees=n_trees, max_depth=2)
        assert len(extraction.fit_extractor(pages_df, out, config)) == n_trees


def test_page_texts_on_sample_data(spark, large_dir, extractor_dir):
    texts_df = jobs.page_texts(spark, large_dir, model_dir=extractor_dir)
    assert get_executed_plan(texts_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(texts_df)
    pages = query_duckdb(large_dir, "FROM pages ORDER BY page_id")
    for row, page in zip(sorted(texts_df.collect()), pages, strict=True):
        parts = re.split(
            "<[^>]*>", re.search("<article>.*</article>", page["html"], re.DOTALL)[0]
        )
        text = "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        assert row == (page["page_id"], page["url"], text, len(text))
