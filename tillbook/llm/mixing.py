"""Mix data sources to target weights using weighted sampling without replacement.

Each source first contributes as many full epochs as fit in its target. The remainder is filled in order of exponential
sampling keys divided by document quality, so higher-quality documents tend to be selected first
(Efraimidis and Spirakis, "Weighted random sampling with a reservoir", 2006).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.corpus import SYMBOLS, WORD_PATTERN, count_matches
from tillbook.llm.row_keys import row_key, replicate_rows
from tillbook.llm.sampling import deterministic_uniform
from tillbook.operators.lookups import join_lookup
from tillbook.operators.ordering import with_prefix_sums
from tillbook.storage.scratch import materialize

_CONTENT_COLUMNS = ("text", "source")


@dataclass(frozen=True)
class MixConfig:
    """The word budget and source weights for a mix.

    ``weights`` is either a sequence cycled over the sources in code point order (nulls last), or a mapping from source
    name to weight, where unlisted sources get weight 0. The budget is ``volume`` times the corpus word count. Each source
    is capped at ``max_epochs`` times its own word count, and any shortfall is redistributed to the others by weight.
    """

    weights: Sequence[float] | Mapping[str, float] = (5, 2, 1)
    volume: float = 1.5
    max_epochs: int = 2
    seed: int = 0


def plan_mix(
    docs: DataFrame, config: MixConfig = MixConfig(), quality: Column | None = None
) -> DataFrame:
    """Compute how many ``copies`` of each row (``doc_id``, ``text``, ``source``) to include in the mix.

    Returns ``doc_id``, ``size`` in words, ``source_size``, the source's ``target``, the words ``taken``, ``copies``,
    ``source`` and ``row_key``. Documents are never truncated, so a source can miss its target by up to half of one
    document.

    ``quality`` is a per-row sampling weight. The default decreases with the symbol-to-word ratio. Rows with a null or
    non-positive weight are selected last. A null source is treated as a separate source. Null and empty texts have size
    0 and are never selected. Duplicate rows count individually, and null ids are allowed. Sampling keys depend only on
    the row and the seed, so the result is deterministic.
    """
    keyed_df = materialize(_add_sampling_key(docs, quality, config.seed))
    # A single range-partitioned sort over all sources spreads a large source across many tasks.
    ordered_df = with_prefix_sums(
        keyed_df, ["origin", "key", "row_key"], {"words_before": F.col("size")}
    )
    joined_df = join_lookup(
        ordered_df, _compute_source_targets(keyed_df, config), "origin"
    )

    full_epochs = F.floor(F.try_divide("target", "source_size"))
    remaining_words = F.col("target") - full_epochs * F.col("source_size")
    midpoint = F.col("words_before") - F.col("source_start") + F.col("size") / 2
    copies = F.when(
        F.col("size") > 0, full_epochs + (midpoint < remaining_words).cast("long")
    ).otherwise(0)
    sampled_words = (copies * F.col("size")).alias("taken")
    return joined_df.select(
        "row_key.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        copies.alias("copies"),
        "origin.source",
        "row_key",
    )


def apply_mix(
    docs: DataFrame, config: MixConfig = MixConfig(), quality: Column | None = None
) -> DataFrame:
    """Replicate or drop rows according to :func:`plan_mix`, preserving all columns. Copies keep their ``doc_id``."""
    return replicate_rows(
        docs,
        row_key(_CONTENT_COLUMNS),
        plan_mix(docs, config, quality),
        F.sum("copies"),
    )


def _add_sampling_key(docs: DataFrame, quality: Column | None, seed: int) -> DataFrame:
    source_key = F.struct(F.isnull("source").alias("unknown"), "source").alias("origin")
    base_columns = [
        row_key(_CONTENT_COLUMNS),
        source_key,
        count_matches(WORD_PATTERN).alias("size"),
    ]
    if quality is None:
        counts_df = docs.select(
            *base_columns, count_matches(f"[{SYMBOLS}!]").alias("symbols")
        )
        scored_df = counts_df.withColumn(
            "quality", F.try_divide("size", F.col("size") + 10 * F.col("symbols"))
        )
    else:
        scored_df = docs.select(*base_columns, quality.alias("quality"))
    exponential = -F.log(deterministic_uniform(F.lit(seed), "row_key"))
    sampling_key = F.when(
        F.col("quality") > 0, exponential / F.col("quality")
    ).otherwise(float("inf"))
    return scored_df.select("row_key", "origin", "size", sampling_key.alias("key"))


def _compute_source_targets(keyed_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's size, ``target`` and ``source_start`` (the total word count of all preceding sources)."""
    sources = keyed_df.groupBy("origin").agg(F.sum("size").alias("source_size"))
    offsets_df = with_prefix_sums(
        sources,
        ["origin"],
        {"position": F.lit(1), "source_start": F.col("source_size")},
    )
    limit = F.col("source_size") * float(config.max_epochs)
    weighted_df = materialize(
        offsets_df.withColumns(
            {"weight": _source_weight(config.weights), "limit": limit}
        )
    )
    target = F.least(
        F.col("weight") * _solve_words_per_weight(weighted_df, config.volume), "limit"
    )
    return weighted_df.select(
        "origin", "source_size", "source_start", target.alias("target")
    )


def _source_weight(weights: Sequence[float] | Mapping[str, float]) -> Column:
    if isinstance(weights, Mapping):
        weight_by_source = F.map_from_arrays(
            F.lit(list(weights)), F.lit([float(weight) for weight in weights.values()])
        )
        return F.zeroifnull(F.try_element_at(weight_by_source, "origin.source"))
    return F.get(
        F.lit([float(weight) for weight in weights]),
        F.pmod("position", len(weights)).cast("int"),
    )


def _solve_words_per_weight(sources: DataFrame, volume: float) -> float:
    """Solve for the words per unit of weight after redistribution (the water-filling level).

    Sources reach their caps in order of limit divided by weight. Capping any prefix of that order gives a lower bound
    on the level, and the correct prefix gives the maximum.
    """
    total_words, total_weight = sources.agg(
        F.zeroifnull(F.sum("source_size")), F.zeroifnull(F.sum("weight"))
    ).first()
    active_df = sources.filter(F.col("weight") > 0).withColumn(
        "full_at", F.col("limit") / F.col("weight")
    )
    cumulative_df = with_prefix_sums(
        active_df,
        ["full_at", "origin"],
        {"given": F.col("limit"), "held": F.col("weight")},
    )
    words_per_weight = F.try_divide(
        volume * total_words - F.col("given"), total_weight - F.col("held")
    )
    return cumulative_df.agg(F.max(words_per_weight)).first()[0] or 0.0
