"""Find the most correlated peers of each series.

Correlation is the dot product of centred unit vectors, so this is an approximate nearest-neighbour search. Some series
are sampled as pivots, and each series is indexed in the *cell* of its nearest pivot. A query is then compared only with
the members of its few nearest cells. Dense regions get many pivots, and a cell that is still too large for one task is
split into tiles.

The number of cells to probe is calibrated first, by finding the true peers of a fixed-size sample in one exact scan.
"""

import logging
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import evaluate_once
from tillbook.operators.figures import collect_series
from tillbook.operators.lookups import Lookup, materialize_lookup, join_lookup
from tillbook.operators.ordering import top_n_per_group
from tillbook.storage.scratch import materialize

log = logging.getLogger(__name__)

_PAIRS_SCHEMA = "category string, peer string, correlation double"
_RECALL_SAMPLE_SIZE = 400
_MATMUL_BATCH_ROWS = 256


def build_growth_vectors(
    figures: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Build a ``vector`` for each series that is complete over the given years and has non-constant growth.

    The vector holds the month-over-month log differences, centred and normalized to unit length.
    """
    num_diffs = (last_year - first_year + 1) * 12 - 1

    def array_sum(values: Column | str) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)

    log_diffs = F.zip_with(
        F.slice("sales", 2, num_diffs),
        F.slice("sales", 1, num_diffs),
        lambda a, b: F.log(a) - F.log(b),
    )
    return (
        collect_series(figures.where(F.col("year").between(first_year, last_year)))
        .where(F.size("sales") == num_diffs + 1)
        .select("category", log_diffs.alias("changes"))
        .where(F.array_min("changes") < F.array_max("changes"))
        .withColumn("mean", evaluate_once(array_sum("changes") / num_diffs))
        .withColumn(
            "centred", F.transform("changes", lambda change: change - F.col("mean"))
        )
        .withColumn(
            "length",
            evaluate_once(
                F.sqrt(array_sum(F.transform("centred", lambda value: value * value)))
            ),
        )
        .select(
            "category",
            F.transform("centred", lambda value: value / F.col("length")).alias(
                "vector"
            ),
        )
    )


def find_nearest_peers(
    vectors: DataFrame, k: int = 5, block_size: int = 1024, recall: float = 0.94
) -> DataFrame:
    """Return ``k`` peers for each series from :func:`build_growth_vectors`, with their exact ``correlation``.

    Each series probes enough cells to cover about ``block_size`` candidates, or more if the calibration sample needs
    more to reach the target ``recall``. The number of cells is twice the square root of the number of series, so the
    pivots for a billion series take 18 MB.
    """
    vectors = materialize(vectors)
    # Keep only k + 1 series per duplicate vector, since no query can need more of them as peers.
    candidates = materialize(
        top_n_per_group(vectors, ["vector"], ["category"], k + 1).drop("position")
    )
    num_candidates = candidates.count()
    if num_candidates < 2:
        return _top_k_peers(vectors.sparkSession.createDataFrame([], _PAIRS_SCHEMA), k)

    pivots = np.unique(
        _sample_vectors(candidates, math.ceil(2 * math.sqrt(num_candidates)), seed=0)[
            1
        ],
        axis=0,
    )
    required_probes = max(
        _estimate_cells_to_probe(vectors, candidates, pivots, k, recall),
        block_size * len(pivots) / num_candidates,
    )
    num_probes = min(len(pivots), math.ceil(required_probes))
    log.info("each series visits %d of %d cells", num_probes, len(pivots))
    query_df = materialize(
        vectors.withColumn("cells", _nearest_cells(pivots, num_probes))
    )
    index_df = query_df.join(candidates, "category", "left_semi").withColumn(
        "cells", F.slice("cells", 1, 1)
    )
    return _top_k_peers(
        _compare_in_cells(query_df, materialize(index_df), k, block_size), k
    )


def _top_k_peers(pairs: DataFrame, k: int) -> DataFrame:
    ranked = top_n_per_group(pairs, ["category"], [F.desc("correlation"), "peer"], k)
    return ranked.select("category", "position", "peer", "correlation")


def _sample_vectors(
    vectors: DataFrame, sample_size: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the names and vectors of a deterministic random sample of series."""
    rows = vectors.orderBy(F.xxhash64(F.lit(seed), "category")).take(sample_size)
    return np.array([row.category for row in rows], dtype=object), np.array(
        [row.vector for row in rows]
    )


def _estimate_cells_to_probe(
    vectors: DataFrame, candidates: DataFrame, pivots: np.ndarray, k: int, recall: float
) -> int:
    """Estimate from a sample of series how many nearest cells must be probed to reach the target ``recall``."""
    names, sample_vectors = _sample_vectors(vectors, _RECALL_SAMPLE_SIZE, seed=1)
    pairs = candidates.mapInPandas(
        lambda batches: (
            _top_k_neighbours(names, sample_vectors, batch, k) for batch in batches
        ),
        _PAIRS_SCHEMA,
    )
    true_peers = join_lookup(
        candidates.withColumnRenamed("category", "peer"), _top_k_peers(pairs, k), "peer"
    ).collect()
    vector_by_name = dict(zip(names, sample_vectors, strict=True))
    cell_ranks = []
    for peer in true_peers:
        similarities = pivots @ vector_by_name[peer.category]
        cell_ranks.append(
            (similarities >= similarities[(pivots @ peer.vector).argmax()]).sum()
        )
    return int(np.quantile(cell_ranks, recall, method="higher"))


def _nearest_cells(pivots: np.ndarray, num_probes: int) -> Column:
    @F.pandas_udf("array<long>")
    def nearest(batch: pd.Series) -> pd.Series:
        chunks = np.array_split(
            np.stack(batch), math.ceil(len(batch) / _MATMUL_BATCH_ROWS)
        )
        return pd.Series(
            [
                cells
                for chunk in chunks
                for cells in (-chunk @ pivots.T).argsort(axis=1)[:, :num_probes].copy()
            ]
        )

    return nearest("vector")


def _compare_in_cells(
    query_df: DataFrame, index_df: DataFrame, k: int, block_size: int
) -> DataFrame:
    """Split both sides of each cell into blocks, and compare every query block with every index block.

    The query side is labelled ``visitor`` and the index side ``resident``.
    """
    sides = {"visitor": query_df, "resident": index_df}
    sides = {
        side: df.select("category", "vector", F.explode("cells").alias("cell"))
        for side, df in sides.items()
    }
    num_blocks = F.ceil(F.count("*") / block_size)
    query_block_counts, index_block_counts = (
        df.groupBy("cell").agg(num_blocks.alias(f"{side}_blocks"))
        for side, df in sides.items()
    )
    block_counts = materialize_lookup(
        query_block_counts.join(index_block_counts, "cell")
    )

    def compare(query_pdf: pd.DataFrame, index_pdf: pd.DataFrame) -> pd.DataFrame:
        if query_pdf.empty or index_pdf.empty:
            return pd.DataFrame()
        return _top_k_neighbours(
            query_pdf["category"].to_numpy(),
            np.stack(query_pdf["vector"]),
            index_pdf,
            k,
        )

    tile_keys = ["cell", *sides]
    left = _assign_tiles(sides["visitor"], block_counts, "visitor", "resident").groupBy(
        tile_keys
    )
    right = _assign_tiles(
        sides["resident"], block_counts, "resident", "visitor"
    ).groupBy(tile_keys)
    return left.cogroup(right).applyInPandas(compare, _PAIRS_SCHEMA)


def _assign_tiles(
    df: DataFrame, block_counts: Lookup, side: str, other_side: str
) -> DataFrame:
    block_id = F.pmod(F.xxhash64("category"), F.col(f"{side}_blocks")).alias(side)
    other_block_ids = F.explode(
        F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)
    ).alias(other_side)
    return join_lookup(df, block_counts, "cell").select(
        "cell", block_id, other_block_ids, "category", "vector"
    )


def _top_k_neighbours(
    query_names: np.ndarray, query_vectors: np.ndarray, candidates: pd.DataFrame, k: int
) -> pd.DataFrame:
    """Return at least the ``k`` most correlated ``candidates`` for each query vector, excluding self-matches."""
    candidate_names = candidates["category"].to_numpy()
    candidate_vectors = np.stack(candidates["vector"])
    num_neighbours = min(k + 1, len(candidates))
    top_indices, correlations = [], []
    for start in range(0, len(query_vectors), _MATMUL_BATCH_ROWS):
        similarities = (
            query_vectors[start : start + _MATMUL_BATCH_ROWS] @ candidate_vectors.T
        )
        top_indices.append(
            np.argpartition(similarities, -num_neighbours, axis=1)[
                :, -num_neighbours:
            ].copy()
        )
        correlations.append(
            np.take_along_axis(similarities, top_indices[-1], axis=1).clip(-1, 1)
        )
    pairs = pd.DataFrame(
        {
            "category": query_names.repeat(num_neighbours),
            "peer": candidate_names[np.concatenate(top_indices).ravel()],
            "correlation": np.concatenate(correlations).ravel(),
        }
    )
    return pairs[pairs["category"] != pairs["peer"]]
