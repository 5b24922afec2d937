"""Tests for source mixing: targets must match an iterative reallocation, and sampled sizes must meet the targets."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents, edge_case_rows, generate_text, split_words
from tests.support.compare import collect_sorted
from tillbook.llm import queries
from tillbook.llm.corpus import read_corpus_table
from tillbook.llm.mixing import MixConfig, plan_mix, apply_mix


def expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        words_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        targets |= {source: 2 * sizes[source] for source in capped_sources}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_sources
        }


def assert_meets_targets(plan: list, rows: list[tuple]) -> None:
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    sizes = {
        source: sum(len(split_words(row[1])) for row in rows if row[2] == source)
        for _, _, source in rows
    }
    for source, target in expected_targets(sizes).items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        epochs = target // sizes[source]
        assert all(
            row.taken == row.copies * row.size and row.copies <= 2
            for row in source_rows
        )
        assert {row.copies for row in source_rows if row.size} <= {epochs, epochs + 1}


def test_query_meets_source_targets(spark, small_dir):
    rows = collect_sorted(
        read_corpus_table(spark, small_dir, "documents"), "doc_id", "text", "source"
    )
    assert_meets_targets(queries.source_mix(spark, small_dir).collect(), rows)


def test_edge_case_sample_matches_plan_regardless_of_input_order(either_join):
    plan = plan_mix(documents(edge_case_rows())).collect()
    assert_meets_targets(plan, edge_case_rows())
    docs = documents(reversed(edge_case_rows()))
    sampled_df = apply_mix(docs)
    expected = Counter(
        (row.doc_id, row.source) for row in plan for _ in range(row.copies)
    )
    assert (
        sampled_df.columns == docs.columns
        and Counter(collect_sorted(sampled_df, "doc_id", "source")) == expected
    )


def test_partial_epoch_favours_high_quality_and_excludes_unlisted_sources():
    docs = documents(
        (doc_id, generate_text(doc_id, 10), "web" if doc_id < 900 else "spam")
        for doc_id in range(1000)
    )
    quality = F.get(F.lit([9.0, 1.0, None]), (F.col("doc_id") % 3).cast("int"))
    sampled_rows = (
        plan_mix(docs, MixConfig({"web": 1}, volume=0.1), quality)
        .filter("copies > 0")
        .collect()
    )
    counts_by_quality = Counter(row.doc_id % 3 for row in sampled_rows)
    assert len(sampled_rows) == 100 and {row.source for row in sampled_rows} == {"web"}
    assert 78 <= counts_by_quality[0] <= 97 and counts_by_quality[2] == 0
