"""Tests for the quality filter: metrics against a pure-Python reference, and the labeller on held-out documents."""

from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents, edge_case_rows, generate_text, split_words
from tests.support.compare import collect_sorted
from tests.support.tables import make_df
from tillbook.llm.corpus import read_corpus_table
from tillbook.llm.crf import ChainCrf, fit_crf
from tillbook.llm.quality import (
    drop_low_quality_documents,
    fit_line_labeller,
    evaluate_quality,
)


@pytest.fixture(scope="module")
def labelled(spark, medium_dir):
    docs, labels = (
        read_corpus_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    return docs.join(labels, "doc_id").withColumn("good", F.col("quality") == 1)


@pytest.fixture(scope="module")
def labeller(labelled):
    return fit_line_labeller(labelled.filter(F.crc32("text") % 2 == 0))


def expected_quality_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    duplicate_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    base_failed = len(words) < 20 or 100 * repeated_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        symbol_count,
        duplicate_lines,
        repeated_words,
        base_failed,
    )


def test_viterbi_finds_highest_scoring_labelling():
    rng = np.random.default_rng(0)
    for length in [1, 2, 7] * 20:
        crf, features = ChainCrf(
            rng.normal(size=3), rng.normal(size=(2, 2)).tolist()
        ), rng.normal(size=(length, 3))
        scores = {
            labels: features @ crf.weights @ labels
            + sum(crf.transitions[a][b] for a, b in pairwise(labels))
            for labels in product([0, 1], repeat=length)
        }
        assert tuple(crf.decode(features)) == max(scores, key=scores.get)


def test_crf_corrects_noisy_positions_using_neighbours():
    rng = np.random.default_rng(0)
    labels = (
        np.cumsum(rng.random((400, 20)) < 0.05, axis=1) + rng.integers(2, size=(400, 1))
    ) % 2
    features = np.stack(
        [np.ones_like(labels), labels ^ (rng.random(labels.shape) < 0.2)], axis=-1
    )
    crf = fit_crf(features[:200], labels[:200])
    assert (
        np.mean([crf.decode(sequence) for sequence in features[200:]] == labels[200:])
        > 0.88
    )


def test_predicts_labels_of_held_out_documents(labelled, labeller):
    held_out_df = labelled.filter(F.crc32("text") % 2 == 1)
    evaluated_df = (
        evaluate_quality(held_out_df, labeller)
        .filter("NOT base_failed")
        .join(held_out_df, "doc_id")
    )
    confusion_matrix = Counter(collect_sorted(evaluated_df, "good", "kept"))
    assert confusion_matrix[True, True] > 100 and confusion_matrix[True, False] == 0
    assert (
        confusion_matrix[False, False] >= 9 * confusion_matrix[False, True]
        and confusion_matrix[False, False] > 5
    )


def test_edge_case_metrics_match_python_reference(labeller):
    repeated_line = generate_text(0, 15)
    boundary_texts = [
        generate_text(1, 19),
        generate_text(1, 20),
        *(
            f"{repeated_line}\n{generate_text(2, num_words)}\n{repeated_line}"
            for num_words in (69, 70)
        ),
    ]
    rows = [
        *edge_case_rows(),
        *enumerate(
            [*boundary_texts, "a " * 8, "a " * 9, "x\n \n \nx\nx \nx\r\n<#>\x1c|"], 100
        ),
    ]
    results = evaluate_quality(documents(rows), labeller).collect()
    assert Counter(row[:7] for row in results) == Counter(
        expected_quality_metrics(*row[:2]) for row in rows
    )
    assert all(row.kept != row.base_failed for row in results)


def test_filters_documents_by_content_share(labeller):
    # The corrupted lines are synthetic.
    corrupted_lines = [
        " ".join(f"{word}###" for word in split_words(generate_text(seed, 25)))
        for seed in (1, 2, 3)
    ]
    docs = documents(
        [
            (1, "\n".join([corrupted_lines[0], "", generate_text(4, 75)])),
            (2, "\n".join([generate_text(4, 25), *corrupted_lines])),
        ]
        * 2
    )
    results = set(
        map(
            str,
            collect_sorted(
                evaluate_quality(docs, labeller),
                "doc_id",
                "content_share",
                "boilerplate_lines",
            ),
        )
    )
    assert results == {"(1, 0.75, [0])", "(2, 0.25, [1, 2, 3])"}
    assert collect_sorted(drop_low_quality_documents(docs, labeller)) == collect_sorted(
        docs.filter("doc_id = 1")
    )


def test_falls_back_to_base_rules_when_training_data_has_one_class():
    training_df = make_df(
        "text string, quality int",
        [
            *((generate_text(seed), 1) for seed in range(9)),
            (None, 0),
            (generate_text(9), None),
        ],
    )
    labeller = fit_line_labeller(training_df.withColumn("good", F.col("quality") == 1))
    docs = documents([(1, generate_text(1).replace(" ", " | ")), (2, "short")])
    assert collect_sorted(evaluate_quality(docs, labeller), "doc_id", "kept") == [
        (1, True),
        (2, False),
    ]
