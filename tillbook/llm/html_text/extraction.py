"""Main text extraction from HTML pages using gradient-boosted trees over DOM nodes.

The model predicts the log odds that each node's subtree contains main text. Decoding then selects the set of nodes that
maximizes the total log odds for the page, with the constraint that a node can only be selected if its parent is.
"""

from dataclasses import replace
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import evaluate_once
from tillbook.llm.boosting import BoostedTrees, fit_trees
from tillbook.llm.html_text.dom import CUE_FLAGS, Node, parse
from tillbook.llm.html_text.features import BOILERPLATE_CUES, compute_node_features
from tillbook.llm.html_text.layouts import MAIN_WORD, generate_synthetic_page
from tillbook.llm.per_text import apply_text_udf
from tillbook.llm.sampling import sample_per_label


def fit_extractor(
    pages: DataFrame,
    max_sampled_pages: int = 60,
    nodes_per_page: int = 200,
    num_synthetic_pages: int = 600,
) -> BoostedTrees:
    """Train the extractor on a sample of the ``html`` column plus synthetic pages.

    Samples up to ``max_sampled_pages`` rows and at most ``nodes_per_page`` nodes from each. A sampled page is used only
    if it marks its main text with a single ``article`` element. It is included both with and without its cues, so the
    model also learns the structure of pages that have none. If no page qualifies or the input is empty, only the
    synthetic pages are used.
    """
    has_article = F.when(F.col("html").contains("<article"), True).alias("has_article")
    sample = sample_per_label(
        pages.select("html", has_article), "has_article", "html", max_sampled_pages
    )
    examples = apply_text_udf(
        lambda: lambda page: _sample_labelled_examples(page, nodes_per_page),
        "array<array<double>>",
        "html",
    )
    real_examples = sorted(
        sample.select(F.explode(examples).alias("example"))
        .toArrow()["example"]
        .to_pylist()
    )
    synthetic_pages = (
        parse(generate_synthetic_page(seed)) for seed in range(num_synthetic_pages)
    )
    train_data = np.vstack(
        [
            *(
                _build_examples(nodes, [MAIN_WORD in node.text for node in nodes])
                for nodes in synthetic_pages
            ),
            *real_examples,
        ]
    )
    return fit_trees(train_data[:, 1:], train_data[:, 0])


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Extract the main text from each row's full ``html``, without a shuffle.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``. Character references are decoded, whitespace within a block
    is collapsed to a single space, and blocks are joined with newlines in document order. The text is empty if the page
    is null, empty or has no main text. A subtree with zero total log odds is dropped. Malformed markup and any nesting
    depth are supported. Null ids, null URLs and duplicate rows are preserved.
    """
    text = apply_text_udf(
        lambda: lambda page: extract_page_text(page, model), "string", "html"
    )
    extracted = pages.select("page_id", "url", evaluate_once(text).alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def extract_page_text(page: str, model: BoostedTrees) -> str:
    """Extract the main text from a single HTML page."""
    nodes = parse(page)
    keep_mask = decode_tree(
        [node.parent for node in nodes],
        model.log_odds(compute_node_features(nodes)).tolist(),
    )
    text_nodes = (
        node for node, keep in zip(nodes, keep_mask, strict=True) if keep and node.text
    )
    blocks = (
        "".join(node.text for node in block)
        for _, block in groupby(text_nodes, lambda node: node.block)
    )
    return "\n".join(" ".join(block.split()) for block in blocks)


def decode_tree(parents: list[int], log_odds: list[float]) -> list[bool]:
    """Return the node mask that maximizes total log odds while including the root (node 0) and each selected node's parent."""
    subtree_scores = log_odds.copy()
    for node in range(len(parents) - 1, 0, -1):
        if subtree_scores[node] > 0:
            subtree_scores[parents[node]] += subtree_scores[node]
    keep_mask = [True]
    for node in range(1, len(parents)):
        keep_mask.append(keep_mask[parents[node]] and subtree_scores[node] > 0)
    return keep_mask


def _sample_labelled_examples(page: str, limit: int) -> list[list[float]]:
    nodes = parse(page)
    if sum(node.tag == "article" for node in nodes) != 1:
        return []
    article_mask = [False]
    for node in nodes[1:]:
        is_boilerplate = node.cues & BOILERPLATE_CUES & ~CUE_FLAGS["header"]
        article_mask.append(
            node.tag == "article" or article_mask[node.parent] and not is_boilerplate
        )
    is_main = [
        in_article and bool(node.text)
        for node, in_article in zip(nodes, article_mask, strict=True)
    ]
    examples = np.vstack(
        [
            _build_examples(nodes, is_main),
            _build_examples([replace(node, cues=0) for node in nodes], is_main),
        ]
    )
    return np.random.default_rng(0).permutation(examples)[:limit].tolist()


def _build_examples(nodes: list[Node], is_main: list[bool]) -> np.ndarray:
    """Build one training row per node: the label (whether its subtree contains main text), then its features."""
    labels = is_main.copy()
    for index in range(len(nodes) - 1, 0, -1):
        labels[nodes[index].parent] |= labels[index]
    return np.column_stack([labels, compute_node_features(nodes)])
