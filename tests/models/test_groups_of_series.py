"""Tests for nearest-neighbour search and clustering of series, checked against brute-force results."""

import numpy as np
import pytest

from tests.support.compare import run_sql
from tests.support.tables import make_df
from tillbook.models.peers import find_nearest_peers
from tillbook.models.shapes import cluster_shapes
from tillbook.operators.figures import clean_figures
from tillbook.queries import models, shared_sql
from tillbook.schemas import FIGURES_SCHEMA


def test_peer_search_is_exact_for_small_inputs(spark, data_dir):
    sql = f"""WITH {shared_sql.FIGURES_CTE} SELECT category, list(ln(sales) ORDER BY n) AS logs FROM figures
              WHERE year BETWEEN 2022 AND 2024 GROUP BY 1 HAVING count(*) = 36"""
    log_diffs = {
        row["category"]: np.diff(row["logs"])
        for row in run_sql(sql, data_dir).to_pylist()
    }
    log_diffs = {name: values for name, values in log_diffs.items() if np.ptp(values)}
    expected = {}
    for name, query_vector in log_diffs.items():
        ranked_peers = sorted(
            (-np.corrcoef(query_vector, values)[0, 1], peer)
            for peer, values in log_diffs.items()
            if peer != name
        )
        expected |= {
            (name, rank): (peer, pytest.approx(-neg_corr))
            for rank, (neg_corr, peer) in enumerate(ranked_peers[:5], 1)
        }
    actual = models.approx_similar_series(spark, data_dir).collect()
    assert (
        expected
        and {
            (row.category, row.position): (row.peer, row.correlation) for row in actual
        }
        == expected
    )


def test_blocked_peer_search_has_high_recall_with_many_duplicates():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(40, 35)).repeat(30, axis=0) + 0.4 * rng.normal(
        size=(1200, 35)
    )
    vectors = np.vstack([vectors, vectors[:1].repeat(600, axis=0)])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors_df = make_df(
        "category string, vector array<double>",
        [(str(i), list(row)) for i, row in enumerate(vectors)],
    )
    peers_pdf = (
        find_nearest_peers(vectors_df, block_size=128)
        .toPandas()
        .astype({"category": int, "peer": int})
    )

    exact_similarities = vectors @ vectors.T
    np.fill_diagonal(exact_similarities, -np.inf)
    assert peers_pdf.groupby("category")["peer"].nunique().tolist() == [5] * len(
        vectors
    )
    assert np.allclose(
        peers_pdf["correlation"],
        exact_similarities[peers_pdf["category"], peers_pdf["peer"]],
    )
    fifth_best = np.sort(exact_similarities, axis=1)[:, -5]
    assert (
        peers_pdf["correlation"] >= fifth_best[peers_pdf["category"]] - 0.005
    ).mean() >= 0.9


def test_peer_search_probes_well_under_half_of_cells_on_unclustered_data(caplog):
    vectors = np.random.default_rng(0).normal(size=(5000, 20))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors_df = make_df(
        "category string, vector array<double>",
        [(str(i), list(row)) for i, row in enumerate(vectors)],
    )
    with caplog.at_level("INFO", "tillbook"):
        peers_pdf = find_nearest_peers(vectors_df).toPandas().astype({"category": int})
    probed_cells, total_cells = caplog.records[-1].args
    fifth_best = np.partition(vectors @ vectors.T, -6, axis=1)[:, -6]
    assert (
        len(peers_pdf) == 25_000
        and (
            peers_pdf["correlation"] >= fifth_best[peers_pdf["category"]] - 1e-9
        ).mean()
        >= 0.9
    )
    assert probed_cells < 0.4 * total_cells


def test_each_series_is_assigned_to_nearest_centroid(spark, medium_dir):
    sql = f"""
    WITH {shared_sql.FIGURES_CTE}, shares AS (
        SELECT *, sales / sum(sales) OVER whole AS share FROM figures
        WINDOW whole AS (PARTITION BY category, year) QUALIFY count(*) OVER whole = 12
    )
    SELECT category, max(years) AS years, list(share ORDER BY month) AS shape
    FROM (SELECT category, month, count(*) AS years, median(share) AS share FROM shares GROUP BY ALL) GROUP BY 1
    """
    result_pdf = models.seasonal_shape_clusters(spark, medium_dir).toPandas()
    result_pdf = result_pdf.merge(run_sql(sql, medium_dir).to_pandas(), how="outer")
    shapes = np.stack(result_pdf["shape"])
    clusters = result_pdf["cluster"].to_numpy()
    centroids = np.stack(
        [shapes[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = np.linalg.norm(shapes[:, None] - centroids, axis=2)
    assert (result_pdf["complete_years"] == result_pdf["years"]).all()
    assert (distances.argmin(axis=1) == clusters).all()
    assert np.allclose(distances.min(axis=1), result_pdf["distance"])
    assert (result_pdf["distance"] ** 2).sum() <= 0.35 * (
        (shapes - shapes.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("shapes", [2, 5])
def test_rare_shapes_get_separate_clusters_when_few_are_distinct(shapes):
    peaks = [1] * 200 + list(range(2, shapes + 1))
    months = range(1, 13)
    rows = [
        (str(i), 1.0 + (month == peak), None, 2024, month)
        for i, peak in enumerate(peaks)
        for month in months
    ]
    centroids_df = cluster_shapes(clean_figures(make_df(FIGURES_SCHEMA, rows))).centres
    assert sorted(row.series for row in centroids_df.collect()) == [1] * (
        shapes - 1
    ) + [200]


def test_clustering_runs_to_convergence_after_unconverged_trial(monkeypatch):
    monkeypatch.setattr("tillbook.models.shapes._TRIAL_STEPS", 1)
    sales = np.random.default_rng(0).uniform(1, 2, size=(80, 12))
    rows = [
        (f"{i:02d}", sales[i, month], None, 2024, month + 1)
        for i, month in np.ndindex(sales.shape)
    ]
    members_pdf = (
        cluster_shapes(clean_figures(make_df(FIGURES_SCHEMA, rows)), starts=1)
        .members.toPandas()
        .sort_values("category")
    )
    shapes = sales / sales.sum(axis=1, keepdims=True)
    clusters = members_pdf["cluster"].to_numpy()
    centroids = np.stack(
        [shapes[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    assert (
        np.linalg.norm(shapes[:, None] - centroids, axis=2).argmin(axis=1) == clusters
    ).all()
