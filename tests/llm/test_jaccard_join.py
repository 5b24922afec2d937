"""Tests for the Jaccard similarity join, using a brute-force all-pairs comparison as the reference."""

from collections import Counter
from itertools import combinations

import pytest

from tests.llm.corpora import (
    documents,
    replace_words,
    component_labels,
    edge_case_rows,
    generate_text,
    smallest_id,
    split_words,
)
from tests.support.compare import collect_sorted
from tillbook.llm import queries
from tillbook.llm.corpus import read_corpus_table
from tillbook.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
)
from tillbook.llm.minhash import Banding, choose_banding, make_sketcher


def brute_force_clusters(rows: list[tuple]) -> Counter:
    word_lists = [split_words((row[1] or "").lower()) for row in rows]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        for words in word_lists
    ]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    labels = component_labels(len(rows), edges)
    degrees = Counter(node for edge in edges for node in edge)
    clusters = [
        [
            row[0]
            for row, row_label in zip(rows, labels, strict=True)
            if row_label == label
        ]
        for label in labels
    ]
    return Counter(
        (rows[i][0], smallest_id(ids), len(ids), degrees[i])
        for i, ids in enumerate(clusters)
    )


def test_query_matches_brute_force_clusters(spark, small_dir):
    rows = collect_sorted(
        read_corpus_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    assert Counter(
        collect_sorted(queries.near_duplicate_classes(spark, small_dir))
    ) == brute_force_clusters(rows)


def test_splitting_large_group_into_blocks_preserves_all_edges(either_join):
    similar_rows = [
        (
            100 + i,
            replace_words(generate_text(50, 120), i, *range(7, 7 + i % 4 * 20, 20)),
        )
        for i in range(60)
    ]
    # The shorter texts share 80 and 79 of the first text's 100 n-grams.
    threshold_rows = [
        (200 + length, " ".join(split_words(generate_text(51, 104))[:length]))
        for length in (104, 84, 83)
    ]
    short_rows = [(400, "Two words"), (401, "two  WORDS"), (402, "two words more")]
    rows = [
        *edge_case_rows(),
        *similar_rows,
        *similar_rows[:5],
        *threshold_rows,
        *short_rows,
    ]
    assert Counter(
        collect_sorted(jaccard_join(documents(rows), SimilarityConfig(block_texts=16)))
    ) == brute_force_clusters(rows)


def test_keeps_one_row_per_cluster_with_all_columns():
    docs = documents(edge_case_rows())
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [doc_id for (doc_id,) in collect_sorted(deduplicated_df, "doc_id")] == [
        None,
        -6,
        1,
        4,
        8,
        8,
        *range(9, 16),
    ]


def test_banding_meets_target_recall_at_threshold():
    banding = choose_banding(0.8, 0.99, 128)
    assert (
        banding.recall(0.8)
        >= 0.99
        > Banding(banding.bands - 1, banding.rows).recall(0.8)
    )
    sketch = make_sketcher(5, banding)
    texts = [generate_text(seed, 104) for seed in range(1000)]
    band_matches = [
        (sketch(text)[1] == sketch(" ".join(split_words(text)[:84]))[1]).any()
        for text in texts
    ]
    assert sum(band_matches) >= 980


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        choose_banding(0.1, 0.999, 4)
