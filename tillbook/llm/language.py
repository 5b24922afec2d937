"""Language identification with a nearest-centroid classifier.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Spherical k-means fits several
centroids per language to cover its different scripts, registers and text lengths. The prediction is the language of the
nearest centroid by cosine similarity. It is rejected if the similarity is below a threshold derived from that
centroid's training texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import evaluate_once
from tillbook.llm.per_text import (
    decode_texts,
    apply_text_udf,
    configure_arrow_batch_size,
)
from tillbook.llm.sampling import sample_per_label

UNDETERMINED_LANGUAGE = "und"
# The model is shipped to every task. At 256 kB per centroid, this caps its size at 256 MB.
MAX_CENTROIDS = 1024

_NUM_FEATURES = 2**16
_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# A centroid's rejection threshold is a fraction of the 5th-percentile cosine of its training texts, with a lower bound.
_ACCEPTED_SHARE = 0.8
_OWN_QUANTILE = 0.05
_LEAST_COSINE = 0.05


@dataclass(frozen=True)
class LanguageModel:
    """Per-feature ``idf`` weights, plus the language and minimum accepted cosine for each column of ``centroids``."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    min_cosines: list[float]

    def classify(self, text: str) -> tuple[str, float, bool]:
        """Return the nearest centroid's language, the cosine similarity, and whether the prediction is rejected."""
        indices, weights = _tfidf_vector(text, self.idf)
        if not len(indices) or not self.languages:
            return UNDETERMINED_LANGUAGE, 0.0, True
        cosines = weights @ self.centroids.take(indices, axis=0)
        nearest = int(cosines.argmax())
        cosine = min(1.0, float(cosines[nearest]))
        return self.languages[nearest], cosine, cosine < self.min_cosines[nearest]


def fit_language_model(
    docs: DataFrame, centroids_per_language: int = 4, texts_per_language: int = 1000
) -> LanguageModel:
    """Train on the rows that have a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies are computed over all such rows. Each language's centroids are fitted in a single task on up to
    ``texts_per_language`` distinct texts. Raises ``ValueError`` if the model would exceed :data:`MAX_CENTROIDS`.
    """
    labelled_docs = docs.select("lang", "text").filter(F.col("lang").isNotNull())
    if (
        labelled_docs.select("lang").distinct().count() * centroids_per_language
        > MAX_CENTROIDS
    ):
        raise ValueError(
            f"too many languages for {centroids_per_language} centroids each; the model holds {MAX_CENTROIDS}"
        )
    idf = _compute_idf(labelled_docs)
    samples_by_lang = sample_per_label(
        labelled_docs, "lang", "text", texts_per_language
    ).groupBy("lang")
    schema = "lang string, number bigint, centroid array<double>, min_cosine double"
    centroid_table = samples_by_lang.applyInArrow(
        lambda sample: _fit_centroids(sample, idf, centroids_per_language), schema
    ).toArrow()
    centroid_table = centroid_table.sort_by(
        [("lang", "ascending"), ("number", "ascending")]
    )
    matrix = (
        centroid_table["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
    )
    centroids = np.ascontiguousarray(matrix.T, np.float32)
    return LanguageModel(
        idf,
        centroids,
        centroid_table["lang"].to_pylist(),
        centroid_table["min_cosine"].to_pylist(),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify the full ``text`` of each row. Returns ``doc_id``, ``lang_pred``, ``score`` and ``rejected``.

    ``score`` is the cosine similarity to the nearest centroid; ties go to the language that sorts first. A rejected
    text is probably in none of the trained languages, but the nearest one is still reported. Null texts and texts with
    no letters are rejected as ``und`` with score 0, as is every text if the model is empty. Null ids and duplicate rows
    are preserved.
    """
    prediction = apply_text_udf(
        lambda: model.classify,
        "struct<lang_pred: string, score: double, rejected: boolean>",
        "text",
    )
    return docs.select("doc_id", evaluate_once(prediction).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature indices and counts of the text's lowercased n-grams. Non-letters are treated as spaces."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    code_points = np.where(is_letter, code_points, np.uint32(ord(" ")))
    hashes = code_points * _HASH_MULTIPLIER
    has_letter = is_letter
    ngram_hashes = [hashes[has_letter]]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
        has_letter = has_letter[:-1] | is_letter[offset:]
        ngram_hashes.append(hashes[has_letter])
    return np.unique(
        np.concatenate(ngram_hashes) // np.uint32(2**32 // _NUM_FEATURES),
        return_counts=True,
    )


def _tfidf_vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    indices, counts = _count_ngrams(text)
    weights = (1 + np.log(counts)) * idf.take(indices)
    return indices, weights / np.sqrt(weights @ weights)


def _compute_idf(docs: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra last element holds the number of documents with at least one n-gram.
        doc_freqs = np.zeros(_NUM_FEATURES + 1, np.int64)
        for batch in batches:
            for indices, _ in map(_count_ngrams, decode_texts(batch["text"])):
                doc_freqs[indices] += 1
                doc_freqs[_NUM_FEATURES] += len(indices) > 0
        yield pa.record_batch(
            {"dimension": np.flatnonzero(doc_freqs), "texts": doc_freqs[doc_freqs > 0]}
        )

    configure_arrow_batch_size()
    partition_counts = docs.select("text").mapInArrow(
        count_doc_freqs, "dimension bigint, texts bigint"
    )
    totals = (
        partition_counts.groupBy("dimension")
        .agg(F.sum("texts").alias("texts"))
        .toArrow()
    )
    doc_freqs = np.zeros(_NUM_FEATURES + 1)
    doc_freqs[totals["dimension"].to_numpy()] = totals["texts"].to_numpy()
    return 1 + np.log((1 + doc_freqs[_NUM_FEATURES]) / (1 + doc_freqs[:_NUM_FEATURES]))


def _fit_centroids(sample: pa.Table, idf: np.ndarray, num_clusters: int) -> pa.Table:
    """Fit the centroids for one language and compute the minimum cosine similarity that each accepts."""
    vectors = [
        _tfidf_vector(text, idf) for text in sorted(decode_texts(sample["text"]))
    ]
    vectors = sorted(
        (vector for vector in vectors if len(vector[0])),
        key=lambda vector: len(vector[0]),
    )
    rows = []
    for cluster_id, (cluster_sum, dot_products) in enumerate(
        _spherical_kmeans(vectors, num_clusters) if vectors else []
    ):
        # Use leave-one-out cosines so that each training text is scored as an unseen text would be.
        cosines = (dot_products - 1) / np.sqrt(
            np.maximum(cluster_sum @ cluster_sum - 2 * dot_products + 1, 1)
        )
        min_cosine = max(
            _LEAST_COSINE, _ACCEPTED_SHARE * np.quantile(cosines, _OWN_QUANTILE)
        )
        rows.append(
            (
                sample["lang"][0].as_py(),
                cluster_id,
                cluster_sum / np.linalg.norm(cluster_sum),
                min_cosine,
            )
        )
    fields = {
        "lang": pa.string(),
        "number": pa.int64(),
        "centroid": pa.list_(pa.float64()),
        "min_cosine": pa.float64(),
    }
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(fields)))


def _spherical_kmeans(
    vectors: list[tuple[np.ndarray, np.ndarray]], num_clusters: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Cluster sparse unit vectors and return each cluster's vector sum and its members' dot products with that sum.

    Clusters are initialized as equal-sized contiguous slices of ``vectors``.
    """
    indices, weights = (np.concatenate(parts) for parts in zip(*vectors, strict=True))
    row_ids = np.repeat(np.arange(len(vectors)), [len(vector[0]) for vector in vectors])
    labels, prev_objective = np.arange(len(vectors)) * num_clusters // len(vectors), 0.0
    while True:
        cluster_ids = np.unique(labels)
        cluster_sums = np.array(
            [
                np.bincount(indices, weights * (labels[row_ids] == k), _NUM_FEATURES)
                for k in cluster_ids
            ]
        )
        dot_products = np.array(
            [
                np.bincount(row_ids, weights * cluster_sum[indices])
                for cluster_sum in cluster_sums
            ]
        )
        norms = np.linalg.norm(cluster_sums, axis=1)
        # The sum of norms equals the total cosine similarity. It increases with each iteration and is bounded by the
        # number of vectors, so the loop terminates.
        if norms.sum() - prev_objective < 1e-4 * len(vectors):
            return [
                (cluster_sum, dots[labels == k])
                for k, cluster_sum, dots in zip(
                    cluster_ids, cluster_sums, dot_products, strict=True
                )
            ]
        labels, prev_objective = (
            cluster_ids[(dot_products / norms[:, None]).argmax(axis=0)],
            norms.sum(),
        )
