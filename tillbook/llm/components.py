"""Connected components of a graph, using only DataFrame operations.

Large-star and small-star steps alternate until every component is a star (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014). Neither step increases the edge count, and long chains shrink geometrically. A node's
neighbours are only ever aggregated to their minimum, so high-degree nodes are not a bottleneck.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillbook.operators.lookups import Lookup, materialize_lookup, join_lookup
from tillbook.storage.scratch import materialize


def connected_components(edges: DataFrame) -> Lookup:
    """Map each ``node`` that has an edge to its ``component``: the smallest reachable node id, possibly its own.

    ``edges`` has two columns of node ids. Self-loops and edges with a null endpoint are ignored.
    """
    src, dst = edges.columns
    edges = _materialize_edges(
        edges.select(F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low"))
    )
    while True:
        min_neighbours, converged = _find_min_neighbours(edges)
        if converged:
            return min_neighbours
        edges = _materialize_edges(_small_star(_large_star(edges, min_neighbours)))


def with_component(df: DataFrame, components: Lookup) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    return join_lookup(df, components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter(F.col("high") != F.col("low")).distinct())


def _find_min_neighbours(edges: DataFrame) -> tuple[Lookup, bool]:
    """Return the minimum of each node and its neighbours, and whether the graph has converged to stars around them."""
    neighbours = edges.select(
        F.stack(F.lit(2), "high", "low", "low", "high").alias("node", "other")
    )
    bounds = neighbours.groupBy("node").agg(
        F.min("other").alias("least"), F.max("other").alias("greatest")
    )
    not_converged = (F.col("least") < F.col("node")) & (
        F.col("least") != F.col("greatest")
    )
    observation = Observation()
    observed = bounds.observe(observation, F.count_if(not_converged).alias("unsettled"))
    min_neighbours = materialize_lookup(
        observed.select("node", F.least("node", "least").alias("component"))
    )
    return min_neighbours, not observation.get["unsettled"]


def _large_star(edges: DataFrame, min_neighbours: Lookup) -> DataFrame:
    """Replace each edge's lower endpoint with the minimum of that node and its neighbours."""
    joined = join_lookup(
        edges.select("high", F.col("low").alias("node")), min_neighbours, "node"
    )
    return joined.select("high", F.col("component").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    joined = join_lookup(
        edges, edges.groupBy("high").agg(F.min("low").alias("least")), "high"
    )
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return joined.select(high.alias("high"), F.col("least").alias("low"))
