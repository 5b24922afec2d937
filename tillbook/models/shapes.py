"""K-means clustering of series by seasonal shape."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.calendar import value_in_month, build_monthly_array
from tillbook.storage.scratch import materialize

_TRIAL_STEPS = 10
# Squared distances that differ by less than this are treated as equal.
_DISTANCE_TOLERANCE = 1e-18


class ShapeClusters(NamedTuple):
    """Clustering result: each series' ``cluster`` and centroid ``distance``, and each cluster's ``mean_shape``."""

    members: DataFrame
    centres: DataFrame


def compute_seasonal_shapes(figures_df: DataFrame) -> DataFrame:
    """Compute each series' ``shape``: every month's median share of annual sales over its ``complete_years``."""
    monthly_sales = build_monthly_array(
        lambda month: F.sum(value_in_month(month, F.col("sales")))
    )
    shape = build_monthly_array(
        lambda month: F.median(F.element_at("months", month) / F.col("total"))
    )
    return (
        figures_df.groupBy("category", "year")
        .agg(
            F.count("*").alias("figures"),
            F.sum("sales").alias("total"),
            monthly_sales.alias("months"),
        )
        .filter(F.col("figures") == 12)
        .groupBy("category")
        .agg(F.count("*").cast("int").alias("complete_years"), shape.alias("shape"))
    )


def cluster_shapes(
    figures_df: DataFrame,
    num_clusters: int = 5,
    starts: int = 3,
    max_misassigned_fraction: float = 0.001,
) -> ShapeClusters:
    """Run k-means on the seasonal shapes until at most ``max_misassigned_fraction`` are closer to another centroid.

    Each of ``starts`` initializations runs for a few iterations. The one with the most non-empty clusters, with ties
    broken by lowest cost, is then run to convergence.
    """
    shapes_df = materialize(compute_seasonal_shapes(figures_df)).withColumn(
        "features", array_to_vector("shape")
    )
    if shapes_df.isEmpty():
        assignments_df = shapes_df.withColumn("cluster", F.lit(0))
    else:
        k_means = KMeans(
            k=num_clusters,
            initSteps=num_clusters,
            tol=1e-4,
            maxIter=_TRIAL_STEPS,
            predictionCol="cluster",
        )
        models = [
            k_means.fit(shapes_df, {k_means.seed: seed}) for seed in range(starts)
        ]
        best_model = max(
            models,
            key=lambda model: (
                sum(map(bool, model.summary.clusterSizes)),
                -model.summary.trainingCost,
            ),
        )
        assignments_df = _refine_clusters(
            best_model.transform(shapes_df), max_misassigned_fraction
        )
    centroids_df = _compute_centroids(assignments_df)
    distance = F.sqrt(_squared_distance(F.col("mean_shape")))
    # Safe to broadcast: there is at most one row per cluster.
    members_df = assignments_df.join(F.broadcast(centroids_df), "cluster")
    return ShapeClusters(
        members_df.select(
            "category", "complete_years", "cluster", distance.alias("distance")
        ),
        centroids_df,
    )


def _refine_clusters(
    assignments_df: DataFrame, max_misassigned_fraction: float
) -> DataFrame:
    """Reassign shapes to their nearest centroid until few enough are misassigned. Each iteration lowers the cost."""
    while True:
        centroids = _compute_centroids(assignments_df).collect()
        distances = {
            centroid.cluster: _squared_distance(F.lit(centroid.mean_shape))
            for centroid in centroids
        }
        candidates = (
            F.struct(distance.alias("distance"), F.lit(k).alias("cluster"))
            for k, distance in distances.items()
        )
        nearest = F.array_min(F.array(*candidates))
        current_distance = F.coalesce(
            *(
                F.when(F.col("cluster") == k, distance)
                for k, distance in distances.items()
            )
        )
        is_misassigned = nearest["distance"] < current_distance - _DISTANCE_TOLERANCE
        if (
            assignments_df.agg(F.avg(is_misassigned.cast("int"))).first()[0]
            <= max_misassigned_fraction
        ):
            return assignments_df
        assignments_df = assignments_df.withColumn("cluster", nearest["cluster"])


def _compute_centroids(assignments_df: DataFrame) -> DataFrame:
    mean_shape = build_monthly_array(
        lambda month: F.avg(F.element_at("shape", month))
    ).alias("mean_shape")
    return assignments_df.groupBy("cluster").agg(
        F.count("*").alias("series"), mean_shape
    )


def _squared_distance(centroid: Column) -> Column:
    squared_diffs = F.zip_with("shape", centroid, lambda x, y: (x - y) * (x - y))
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
