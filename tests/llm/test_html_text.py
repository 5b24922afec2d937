"""Tests for main-text extraction on unseen page layouts. The pages are synthetic."""

import html
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support.compare import collect_sorted
from tests.support.tables import make_df
from tillbook.llm.boosting import fit_trees
from tillbook.llm.corpus import TABLES, read_corpus_table
from tillbook.llm.html_text.extraction import (
    decode_tree,
    extract_main_text,
    fit_extractor,
    extract_page_text,
)

ONE, TWO, THREE, FOUR, OTHER = (generate_text(seed, 45, 45) for seed in range(5))
ARTICLE_HTML = (
    f"<h1>A title</h1><p>{ONE}</p><p>{TWO}</p><h2>More</h2><p>{THREE}</p><p>{FOUR}</p>"
)
ARTICLE_TEXT = "\n".join(["A title", ONE, TWO, "More", THREE, FOUR])
NAV_LINKS = "".join(
    f'<li><a href="/{name}">{name}</a></li>'
    for name in ("Home", "World news", "Sport", "Contact")
)

LAYOUTS = {
    "bare": ARTICLE_HTML,
    "tags": f"""<header><h1>The Daily Site</h1><nav><ul>{NAV_LINKS}</ul></nav></header><main><article>{ARTICLE_HTML}
        <section id="comments"><h2>2 comments</h2><article><p>{OTHER}</p></article><p>{OTHER}</p></section></article>
        <aside><p>{OTHER}</p></aside></main><form><label>Mail</label><input><button>Join</button></form>
        <footer><p>{OTHER}</p></footer>""",
    "classes": f"""<body class="single comments-open"><div id="cookieBanner"><p>{OTHER}</p></div>
        <div class="wrap has-sidebar"><div class="site-menu"><ul>{NAV_LINKS}</ul></div><div class="entry-content">{ARTICLE_HTML}
        <div class="share-bar">Share this</div></div><div class="right_sidebar"><h3>About</h3><p>{OTHER}</p></div>
        <div class="comment-list">{f'<div class="comment"><b>Sam</b><p>{OTHER}</p></div>' * 8}</div></div>
        <div role="contentinfo">{OTHER}</div>""",
    "interrupted": f"""<article><header><h1>A title</h1></header><p>{ONE}</p><div class="ad-slot">{OTHER}</div>
        <p>{TWO}</p><aside>{OTHER}</aside><h2>More</h2><p>{THREE}</p><p style="display: none">{OTHER}</p>
        <form><p>Get our letter every week.</p></form><p>{FOUR}</p><footer>Filed under news</footer></article>""",
    "unnamed": f"""<div class="x1"><ul>{NAV_LINKS}</ul></div><div class="x2"><div class="x3">{ARTICLE_HTML}</div>
        <div class="x4"><h3>See also</h3><ul>{NAV_LINKS}</ul></div></div>
        <div class="x5">&copy; 2020 The Daily Site</div>""",
    "only_the_article": f"""<div>{OTHER}</div><article class="post tag-ads">{ARTICLE_HTML}<div><ul>{NAV_LINKS}</ul></div></article>
        <div><div><b>Sam</b><p>{OTHER}</p></div></div>""",
    "table": f"""<table><tr><td><ul>{NAV_LINKS}</ul><td>{ARTICLE_HTML}<tr><td colspan=2>&copy; 2020 The Daily Site</table>""",
}


@pytest.fixture(scope="module")
def trees(spark, small_dir):
    return fit_extractor(read_corpus_table(spark, small_dir, "pages"))


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).random((4000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    assert (
        np.mean(
            (fit_trees(features[:3000], labels[:3000]).log_odds(features[3000:]) > 0)
            == labels[3000:]
        )
        > 0.95
    )


def test_decode_tree_finds_best_consistent_labelling():
    rng = random.Random(0)
    for _ in range(50):
        parents, log_odds = [0, *(rng.randrange(node) for node in range(1, 8))], [
            rng.gauss(0, 1) for _ in range(8)
        ]
        candidates = [(True, *rest) for rest in product([False, True], repeat=7)]
        consistent = [
            mask
            for mask in candidates
            if all(mask[parents[node]] for node in range(8) if mask[node])
        ]
        assert tuple(decode_tree(parents, log_odds)) == max(
            consistent, key=lambda mask: np.dot(mask, log_odds)
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(trees, layout):
    assert extract_page_text(LAYOUTS[layout], trees) == ARTICLE_TEXT


def test_strips_markup_and_decodes_html_entities(trees):
    page = """<!DOCTYPE html><title>No</title><script>var end = "</p>";</script><ARTICLE data-x="a>b"><!-- <p>No -->
        <p>Fish &amp; chips,\n\t caf&eacute;&nbsp;&#x1F600; &lt;b&gt; 1 < 2<p>un<b>broken</b> <i>words</i><br>next
        <style>p {}</style>line<ul><li>first item<li>second item</ul>
        <p>Read <span class="ad">Buy now</span> on</ARTICLE>"""
    expected_blocks = [
        "Fish & chips, café 😀 <b> 1 < 2",
        "unbroken words",
        "next line",
        "first item",
        "second item",
        "Read on",
    ]
    assert extract_page_text(page, trees).split("\n") == expected_blocks


def test_extracts_exact_article_text_from_unseen_pages(spark, medium_dir, trees):
    pages = read_corpus_table(spark, medium_dir, "pages")
    for row in extract_main_text(pages, trees).join(pages, "page_id").collect():
        article = (
            row.html.partition("<article>")[2]
            .partition("</article>")[0]
            .replace("<b>", "")
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]+>", article)
        )
        assert row.text == "\n".join(filter(None, blocks))


def test_handles_edge_case_pages(trees):
    long_text = generate_text(0, 50_000)
    cases = {
        None: "",
        "": "",
        f"<nav><ul>{NAV_LINKS}</ul></nav><script>never closed": "",
        "<article><p>😀 &#"
        + "9" * 5000
        + ";</div></p></article><a href='never closed": "😀 \ufffd",
        f"<article><p>{long_text.replace(chr(10), '<p>')}": long_text,
        "<div>" * 5000 + f"<article>{ARTICLE_HTML}": ARTICLE_TEXT,
    }
    pages = with_conflicting_columns(
        make_df(TABLES["pages"], [(None, None, page) for page in cases] * 2)
    )
    expected = Counter([(None, None, text, len(text)) for text in cases.values()] * 2)
    assert (
        Counter(
            collect_sorted(
                extract_main_text(pages.withColumn("text", pages["html"]), trees)
            )
        )
        == expected
    )
