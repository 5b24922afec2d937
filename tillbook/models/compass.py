"""Compass search over many rows in parallel, where each Spark job runs one iteration for every row."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.session import get_shuffle_partitions
from tillbook.storage.scratch import materialize

# Multiplicative step sizes, coarse to fine. Each is applied to one parameter at a time while the cost improves enough.
_STEP_FACTORS = [10.0, 10 ** (1 / 3)]
_MIN_IMPROVEMENT = 0.05


def compass_search(
    df: DataFrame,
    key_col: str,
    initial_params: Sequence[float],
    cost_fn: Callable[[Column], Column],
    batch_cost_fn: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """Add ``best``, each row's optimized array of positive parameters. A row converges when no move lowers its cost.

    ``key_col`` uniquely identifies a row. ``cost_fn`` receives a column of candidate parameters and may reference the
    row's other columns. When evaluation is expensive, ``batch_cost_fn`` returns the costs of an array of candidates,
    and may stop early at the first one below a target cost.
    """
    batch_cost_fn = batch_cost_fn or (
        lambda candidates, target_cost: F.transform(candidates, cost_fn)
    )
    num_partitions = get_shuffle_partitions(df.sparkSession)
    initial_array = F.lit(list(initial_params))
    initial_cols = {
        "best": initial_array,
        "least": cost_fn(initial_array),
        "scale": F.lit(0),
        "turn": F.lit(0),
    }
    state = materialize(
        df.repartition(num_partitions, key_col).withColumns(initial_cols)
    )
    is_active = F.col("scale") < len(_STEP_FACTORS)
    converged_dfs = []
    while not state.filter(is_active).isEmpty():
        converged_dfs.append(state.filter(~is_active))
        state = materialize(
            _search_step(
                state.filter(is_active).repartition(num_partitions, key_col),
                batch_cost_fn,
            )
        )
    return reduce(DataFrame.unionByName, converged_dfs, state).select(
        *df.columns, "best"
    )


def _search_step(
    state: DataFrame, batch_cost_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Try decreasing and increasing each parameter in round-robin order, and accept the first improving move.

    If no move improves the cost, advance to the next finer step factor.
    """
    num_params = F.size("best")
    factor = F.get(F.lit(_STEP_FACTORS), "scale")
    target_cost = F.col("least") - _MIN_IMPROVEMENT

    def build_candidate(move: Column) -> Column:
        multiplier = F.when(move % 2 == 1, factor).otherwise(1 / factor)
        param_idx = F.floor(move / 2) % num_params
        return F.transform(
            "best",
            lambda value, i: F.when(i == param_idx, value * multiplier).otherwise(
                value
            ),
        )

    candidates_df = state.withColumn(
        "trials",
        F.transform(
            F.sequence("turn", F.col("turn") + 2 * num_params - 1), build_candidate
        ),
    )
    evaluated_df = candidates_df.withColumn(
        "reached", batch_cost_fn(F.col("trials"), target_cost)
    )
    first_improving_pos = F.array_position(
        F.transform("reached", lambda cost: cost < target_cost), True
    ).cast("int")
    accepted_pos = F.col("taken")
    has_improved = F.col("taken") > 0
    updated_cols = {
        "best": F.when(has_improved, F.get("trials", accepted_pos - 1)).otherwise(
            F.col("best")
        ),
        "least": F.when(has_improved, F.get("reached", accepted_pos - 1)).otherwise(
            F.col("least")
        ),
        "scale": F.when(has_improved, F.col("scale")).otherwise(F.col("scale") + 1),
        "turn": F.when(has_improved, F.col("turn") + accepted_pos).otherwise(0),
    }
    return (
        evaluated_df.withColumn("taken", first_improving_pos)
        .withColumns(updated_cols)
        .select(state.columns)
    )
