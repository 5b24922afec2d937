"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpora import documents, edge_case_rows, generate_text, write_corpus
from tests.support.compare import collect_sorted
from tillbook.storage.scratch import materialize


def test_each_stage_processes_previous_stage_output(spark, small_dir):
    # The corrupted text is synthetic.
    docs = documents(
        [*edge_case_rows(), (20, generate_text(20).replace(" ", "$$$ "), "web")]
    )
    columns = docs.columns
    input_rows = set(collect_sorted(docs))
    ids_by_stage = {}
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, small_dir))
        rows = collect_sorted(docs)
        assert docs.columns == columns and set(rows) <= input_rows
        ids_by_stage[name] = [row[0] for row in rows]
    assert ids_by_stage["quality_rules"] == [
        None,
        None,
        -6,
        4,
        5,
        7,
        8,
        8,
        8,
        *range(10, 16),
        2**62,
    ]
    assert ids_by_stage["exact_dedup"] == [None, -6, 4, 5, 8, 8, *range(10, 16), 2**62]
    assert ids_by_stage["jaccard_join"] == [None, -6, 4, 8, 8, *range(10, 16)]
    # The book dominates the word count, so its target is under 1.5 epochs while the other sources hit the 2-epoch cap.
    assert Counter(ids_by_stage["source_mixing"]) == Counter(
        ids_by_stage["jaccard_join"] * 2
    ) - Counter([4])
    first_chunks_df = pack_stage(spark, docs, small_dir).filter("start = 0")
    assert [
        doc_id for (doc_id,) in collect_sorted(first_chunks_df, "doc_id")
    ] == ids_by_stage["source_mixing"]


def test_empty_corpus_returns_no_chunks(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
