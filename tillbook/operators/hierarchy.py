"""Reports over the category hierarchy, which may reference missing parents and may contain cycles.

Both reports take the output of :func:`tillbook.operators.figures.pivot_figures_by_year`, and join at the yearly grain
before exploding to months.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillbook.functions.calendar import build_monthly_array
from tillbook.functions.windows import lag_year
from tillbook.operators.figures import explode_months
from tillbook.operators.lookups import Lookup, materialize_lookup, join_lookup
from tillbook.schemas import CATEGORY_MONTH_KEY


def share_of_parent(yearly_df: DataFrame, hierarchy_df: DataFrame) -> DataFrame:
    """Compute each figure's share of its parent and percentage-point contribution to the parent's YoY growth."""
    history = materialize_lookup(
        yearly_df.withColumn("prior", lag_year("sales", "category"))
    )
    parents_df = history.rows.withColumnsRenamed(
        {name: f"parent_{name}" for name in ("category", "sales", "prior")}
    )
    children_df = history.rows.join(hierarchy_df, "category")
    joined_df = join_lookup(
        children_df, Lookup(parents_df, history.is_small), ["parent_category", "year"]
    )
    return (
        explode_months(joined_df, "sales", "prior", "parent_sales", "parent_prior")
        .dropna(subset=["sales", "parent_sales"])
        .select(
            *CATEGORY_MONTH_KEY,
            "parent_category",
            (F.col("sales") / F.col("parent_sales")).alias("share"),
            (100 * (F.col("sales") - F.col("prior")) / F.col("parent_prior")).alias(
                "contribution_pct"
            ),
        )
    )


def find_ancestors(hierarchy_df: DataFrame) -> DataFrame:
    """Compute the transitive closure: each ``category``, each listed ``ancestor`` and the minimum ``steps`` to it.

    Each iteration doubles the path length covered, so a tree of depth d takes log2(d) iterations. Keeping only the
    shortest path to each ancestor guarantees termination when there are cycles.
    """
    steps = F.col("steps")
    nodes_df = hierarchy_df.select(F.col("category").alias("ancestor"))
    edges_df = hierarchy_df.select(
        "category", F.col("parent_category").alias("ancestor"), F.lit(1).alias("steps")
    )
    paths_df = join_lookup(edges_df, nodes_df, "ancestor", "left_semi")
    depth = 1
    while True:
        max_steps_observation = Observation()
        paths_df, is_small = materialize_lookup(
            paths_df.observe(max_steps_observation, F.max(steps).alias("steps"))
        )
        if max_steps_observation.get["steps"] != depth:
            return paths_df
        frontier_df = paths_df.filter(steps == depth).select(
            "category", F.col("ancestor").alias("via")
        )
        extensions_df = paths_df.select(
            F.col("category").alias("via"), "ancestor", (steps + depth).alias("steps")
        )
        extended_paths_df = join_lookup(
            frontier_df, Lookup(extensions_df, is_small), "via"
        ).drop("via")
        paths_df = (
            paths_df.unionByName(extended_paths_df)
            .groupBy("category", "ancestor")
            .agg(F.min(steps).alias("steps"))
        )
        depth *= 2


def roll_up_leaves(yearly_df: DataFrame, hierarchy_df: DataFrame) -> DataFrame:
    """Roll leaf series up to each of their ancestors, and compare the total with the ancestor's own figure."""

    def sales_in_month(month: int) -> Column:
        return F.element_at("sales", month)

    parents_df = hierarchy_df.select(
        F.col("parent_category").alias("category")
    ).distinct()
    leaf_ancestors_df = find_ancestors(hierarchy_df).join(
        parents_df, "category", "left_anti"
    )
    measures = {
        "leaf_count": build_monthly_array(lambda month: F.count(sales_in_month(month))),
        "leaf_sales": build_monthly_array(lambda month: F.sum(sales_in_month(month))),
        "deepest_leaf": build_monthly_array(
            lambda month: F.max(
                F.when(sales_in_month(month).isNotNull(), F.col("steps"))
            )
        ),
    }
    rollup_df = (
        join_lookup(yearly_df, leaf_ancestors_df, "category")
        .groupBy(F.col("ancestor").alias("category"), "year")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .join(
            yearly_df.withColumnRenamed("sales", "own_sales"),
            ["category", "year"],
            "left",
        )
    )
    return (
        explode_months(rollup_df, *measures, "own_sales")
        .filter(F.col("leaf_count") > 0)
        .select(
            *CATEGORY_MONTH_KEY,
            *measures,
            "own_sales",
            (F.col("leaf_sales") / F.col("own_sales")).alias("coverage"),
        )
    )
