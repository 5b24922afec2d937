"""Quality filtering using two heuristic rules and the share of a text that a line labeller classifies as content.

The labeller is a linear-chain conditional random field (CRF) over the lines of a text, trained on document-level
labels: lines of low-quality documents count as boilerplate, and lines of good documents count as content unless they
are legal or site notices. Line spans from different documents are concatenated so that it also learns the transitions.
"""

import operator
import re
import string
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import evaluate_once
from tillbook.llm.corpus import SYMBOLS
from tillbook.llm.crf import ChainCrf, fit_crf
from tillbook.llm.per_text import apply_text_udf
from tillbook.llm.sampling import sample_per_label

_METRICS_SCHEMA = """struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint,
    base_failed: boolean, kept: boolean, content_share: double, boilerplate_lines: array<int>>"""

_REPEAT_WINDOW = 8
_RUN_LINES, _SEQUENCE_LINES = 6, 16
_WHITE_SPACE = string.whitespace.encode()
_SYMBOLS = SYMBOLS.encode()
_CAPITALS = string.ascii_uppercase.encode()
_DIGITS = string.digits.encode()
# Common phrases in legal and site notices. Only applied to short lines.
_BOILERPLATE_PATTERN = re.compile(
    rb"all rights reserved|copyright|licensed? under|released under|privacy policy|terms of (?:use|service)"
    rb"|uses? cookies|subscribe to|click here"
)
_MAX_BOILERPLATE_WORDS = 20

# Each line metric yields one binary feature per threshold: whether the metric exceeds that threshold.
_THRESHOLDS_BY_METRIC = {
    "constant": [0],
    "words": [1, 3, 7, 15, 40],
    "bytes per word": [4, 10, 20],
    "symbols per word": [0.05, 0.2, 0.4, 1.5],
    "exclamation marks per word": [0.1, 0.5, 1],
    "share of capitals": [0.15, 0.4],
    "share of digits": [0.15, 0.4],
    "share of words that repeat the last": [0.1, 0.3, 0.6],
    "ends a sentence": [0],
    "repeats an earlier line": [0],
    "is a notice": [0],
}
_METRIC_INDICES = np.repeat(
    np.arange(len(_THRESHOLDS_BY_METRIC)),
    [len(cutoffs) for cutoffs in _THRESHOLDS_BY_METRIC.values()],
)
_THRESHOLDS = np.concatenate(list(_THRESHOLDS_BY_METRIC.values()))


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A text needs at least ``min_words`` words, with at most ``max_repeat_percent`` in repeated 8-grams.

    A text that passes both rules is kept if at least ``min_content_share`` of its words are on content lines.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    min_content_share: float = 0.5


def fit_line_labeller(labelled_df: DataFrame, texts_per_label: int = 1000) -> ChainCrf:
    """Train the line labeller on ``text`` and the boolean label ``good``. Rows with a null in either are ignored.

    Samples a random span of six lines from each of up to ``texts_per_label`` texts per label. If the sample lacks
    either label or has fewer than sixteen lines, the returned labeller classifies every line as content.
    """
    span_features = apply_text_udf(
        lambda: _sample_training_sequence, "array<array<boolean>>", "text"
    ).alias("run")
    sample_df = sample_per_label(labelled_df, "good", "text", texts_per_label)
    spans = (
        sample_df.select(F.hash("text").alias("order"), "good", span_features)
        .toArrow()
        .to_pylist()
    )
    lines = [
        (row["good"], *line)
        for row in sorted(spans, key=lambda row: list(row.values()))
        for line in row["run"]
    ]
    training_data = np.array(lines[: len(lines) - len(lines) % _SEQUENCE_LINES], bool)
    sequences = training_data.reshape(-1, _SEQUENCE_LINES, 1 + len(_THRESHOLDS))
    is_good = sequences[..., 0]
    features = sequences[..., 1:]
    is_notice = sequences[..., -1]
    if is_good.all() or not is_good.any():
        return ChainCrf(np.zeros(len(_THRESHOLDS)), [[0.0, 0.0], [0.0, 0.0]])
    return fit_crf(features, is_good & ~is_notice)


def evaluate_quality(
    docs: DataFrame, labeller: ChainCrf, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and a keep/drop decision for each row's full ``text``, without a shuffle.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
    earlier one), ``n_repeat_words``, ``base_failed`` (failed a heuristic rule), ``kept``, ``content_share`` and the
    zero-based ``boilerplate_lines``. Null and empty texts have all-zero metrics and are not kept. Labelling ties resolve
    to content. Null ids and duplicate rows are preserved.
    """
    return docs.select(
        "doc_id",
        evaluate_once(_compute_quality_metrics(labeller, rules)).alias("report"),
    ).select("doc_id", "report.*")


def drop_low_quality_documents(
    docs: DataFrame, labeller: ChainCrf, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` marks as kept, with all columns unchanged."""
    return docs.filter(_compute_quality_metrics(labeller, rules)["kept"])


def _compute_quality_metrics(labeller: ChainCrf, rules: QualityRules) -> Column:
    def evaluate_text(text: str) -> tuple:
        data = text.encode()
        line_numbers, lines = _split_nonblank_lines(data)
        words_by_line = [line.split() for line in lines]
        words = [word for line in words_by_line for word in line]
        is_content = (
            labeller.decode(_compute_line_features(lines, words_by_line))
            if lines
            else []
        )
        n_content_words = sum(
            len(line)
            for line, label in zip(words_by_line, is_content, strict=True)
            if label
        )
        boilerplate = [
            line_no
            for line_no, label in zip(line_numbers, is_content, strict=True)
            if not label
        ]

        n_repeated = _count_repeated_words(words)
        content_share = n_content_words / max(1, len(words))
        failed = len(
            words
        ) < rules.min_words or 100 * n_repeated > rules.max_repeat_percent * len(words)
        word_chars = len(text) - _count_characters(data, _WHITE_SPACE)
        n_dup_lines = len(lines) - len(set(lines))
        kept = not failed and content_share >= rules.min_content_share
        return (
            len(words),
            word_chars,
            _count_characters(data, _SYMBOLS),
            n_dup_lines,
            n_repeated,
            failed,
            kept,
            content_share,
            boilerplate,
        )

    return apply_text_udf(lambda: evaluate_text, _METRICS_SCHEMA, "text")


def _sample_training_sequence(text: str) -> list[list[bool]]:
    _, lines = _split_nonblank_lines(data := text.encode())
    start = zlib.crc32(data) % max(1, len(lines) - _RUN_LINES + 1)
    return (
        _compute_line_features(lines, [line.split() for line in lines])[
            start : start + _RUN_LINES
        ].tolist()
        if lines
        else []
    )


def _split_nonblank_lines(data: bytes) -> tuple[list[int], list[bytes]]:
    """Return the line numbers and contents of the non-blank lines."""
    lines = {
        line_no: line for line_no, line in enumerate(data.split(b"\n")) if line.strip()
    }
    return list(lines), list(lines.values())


def _compute_line_features(
    lines: list[bytes], words_by_line: list[list[bytes]]
) -> np.ndarray:
    metrics, seen = [], set()
    for line, words in zip(lines, words_by_line, strict=True):
        n_words = len(words)
        metrics.append(
            (
                1,
                n_words,
                len(line) / n_words,
                _count_characters(line, _SYMBOLS) / n_words,
                line.count(b"!") / n_words,
                _count_characters(line, _CAPITALS) / len(line),
                _count_characters(line, _DIGITS) / len(line),
                sum(map(operator.eq, words, words[1:])) / n_words,
                words[-1].endswith((b".", b"?", b"!", b'."')),
                line in seen,
                n_words <= _MAX_BOILERPLATE_WORDS
                and _BOILERPLATE_PATTERN.search(line.lower()) is not None,
            )
        )
        seen.add(line)
    return np.array(metrics)[:, _METRIC_INDICES] > _THRESHOLDS


def _count_characters(data: bytes, characters: bytes) -> int:
    return len(data) - len(data.translate(None, characters))


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by an n-gram that occurs more than once."""
    ngrams = list(
        zip(*(words[start:] for start in range(_REPEAT_WINDOW)), strict=False)
    )
    if len(set(ngrams)) == len(ngrams):
        return 0
    counts, covered, end = Counter(ngrams), 0, 0
    for start, ngram in enumerate(ngrams):
        if counts[ngram] > 1:
            covered += start + _REPEAT_WINDOW - max(start, end)
            end = start + _REPEAT_WINDOW
    return covered
