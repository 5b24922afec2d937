"""Exact and near-duplicate line removal across a corpus, using only DataFrame operations.

Each line is normalised to its lower-cased alphanumeric words, and identical lines collapse into one graph *node*. Two
nodes share an edge if their edit similarity meets the threshold. Only the first occurrence in each connected component
is kept.

Since only connectivity matters, large clusters do not need an all-pairs comparison. Each node is first compared with
the most frequent line in its SimHash buckets, which connects much of a cluster. Next, all unconnected pairs that could
be similar become candidates, regardless of their fingerprints. Two pairs per node are verified first, followed by any
pairs that are still unconnected.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import evaluate_once
from tillbook.llm.components import connected_components, with_component
from tillbook.llm.edit_join import allowed_edits, possibly_similar
from tillbook.llm.row_keys import row_sort_key, row_key
from tillbook.llm.simhash import BlockIndex, simhashes
from tillbook.operators.lookups import Lookup, materialize_lookup, join_lookup
from tillbook.session import get_shuffle_partitions, using_settings
from tillbook.storage.scratch import materialize

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Matches consecutive words separated only by spaces.
_PHRASE_PATTERN = r"[\p{L}\p{M}\p{N}][ \p{L}\p{M}\p{N}]*(?<! )"
_PAIR_COLUMNS = ("line", "other")
_WORDS_PER_CHUNK = 100
# Every step is materialized, so its shuffle files can be deleted without waiting for garbage collection on the driver.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class LineMatchConfig:
    """Line matching settings. Two lines match if their edit similarity is at least ``min_similarity``.

    Similarity is 1 minus the Levenshtein distance divided by the length of the longer normalised line. Lines whose
    fingerprints are within a Hamming distance of ``max_distance`` are compared first, which affects only performance.
    """

    max_distance: int = 4
    min_similarity: float = 0.9

    def __post_init__(self):
        if not 0 < self.min_similarity <= 1:
            raise ValueError(
                f"min_similarity must be above 0 and at most 1, not {self.min_similarity}"
            )


def split_line_words(line: Column) -> Column:
    """Split a line into lower-cased alphanumeric words."""
    return F.regexp_extract_all(F.lower(line), F.lit(_WORD_PATTERN), 0)


def hash_words(words: Column) -> Column:
    """Hash each word in an array."""
    return F.transform(words, lambda word: F.xxhash64(word))


def dedup_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Remove lines from each ``text`` that are exact or near duplicates of an earlier line in the corpus.

    Returns ``doc_id``, the remaining ``text``, the original ``n_lines``, and the zero-based ``dropped_lines``. Lines
    are split on line feeds, compared in full, and ordered by ``doc_id`` (nulls last, ties broken by text hash) and then
    by position. Lines with no letter or digit are always kept, so empty text is unchanged. Null text stays null and has
    no lines. Rows with the same id and text are treated as one document, and all receive the same result.
    """
    keyed_df = docs.select(row_key(), "text")
    occurrences = _explode_lines(keyed_df)
    nodes = occurrences.groupBy("line").agg(
        F.min(row_sort_key("line_no")).alias("first"), F.count("*").alias("copies")
    )
    nodes = nodes.withColumns(
        {"node": F.monotonically_increasing_id(), "length": F.length("line")}
    )
    with using_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        nodes = materialize(nodes.sortWithinPartitions("length"))
        components = _cluster_lines(nodes, config)

    digest = F.unhex(F.md5("line")).alias("digest")
    joined_df = join_lookup(
        nodes.select("node", "first", "copies", digest), components, "node", "left"
    )
    duplicates_df = joined_df.filter(
        F.col("component").isNotNull() | (F.col("copies") > 1)
    )
    clustered_df = materialize(
        duplicates_df.withColumn("component", F.coalesce("component", "node"))
    )
    earliest_df = clustered_df.groupBy("component").agg(F.min("first").alias("keeper"))
    canonical_lookup = materialize_lookup(
        join_lookup(clustered_df, earliest_df, "component").select("digest", "keeper")
    )
    positions_df = occurrences.select("row_key", "line_no", digest)
    if not canonical_lookup.is_small:
        # With a large lookup the join scans the positions twice. Materialize to avoid normalising the corpus twice.
        positions_df = materialize(positions_df)
    dropped_df = join_lookup(positions_df, canonical_lookup, "digest").filter(
        row_sort_key("line_no") != F.col("keeper")
    )
    dropped_by_doc = dropped_df.groupBy("row_key").agg(
        F.sort_array(F.collect_set("line_no")).alias("dropped_lines")
    )
    return _rebuild_documents(join_lookup(keyed_df, dropped_by_doc, "row_key", "left"))


def _explode_lines(keyed_df: DataFrame) -> DataFrame:
    """Return each non-empty normalised ``line`` with its position. Phrases are cheaper to extract than single words."""
    lines = keyed_df.select(
        "row_key", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    joined = F.array_join(
        F.regexp_extract_all(F.lower("line"), F.lit(_PHRASE_PATTERN), 0), " "
    )
    phrases = F.col("phrases")
    non_empty_df = lines.withColumn("phrases", evaluate_once(joined)).filter(
        phrases != ""
    )
    normalised = F.when(
        phrases.contains("  "), F.array_join(split_line_words(F.col("line")), " ")
    ).otherwise(phrases)
    return non_empty_df.select("row_key", "line_no", normalised.alias("line"))


def _cluster_lines(nodes: DataFrame, config: LineMatchConfig) -> Lookup:
    """Return the connected ``component`` of each ``node`` that has at least one edge."""
    components = connected_components(
        _verify_pairs(_find_candidate_pairs(nodes, config.max_distance), nodes, config)
    )
    lines = with_component(nodes.select("node", "line", "length"), components)
    candidates = materialize(possibly_similar(lines, config.min_similarity))
    sampled = materialize(_sample_two_pairs_per_node(candidates))
    components = _merge_components(components, _verify_pairs(sampled, nodes, config))
    remaining = materialize(
        _filter_unconnected_pairs(candidates, components).join(
            sampled, ["node", "partner"], "left_anti"
        )
    )
    return (
        components
        if remaining.isEmpty()
        else _merge_components(components, _verify_pairs(remaining, nodes, config))
    )


def _merge_components(components: Lookup, edges: DataFrame) -> Lookup:
    new_edges = materialize(edges)
    return (
        components
        if new_edges.isEmpty()
        else connected_components(new_edges.union(components.rows))
    )


def _sample_two_pairs_per_node(pairs: DataFrame) -> DataFrame:
    """Sample up to two pairs per node by hash, which is enough to connect most of a large cluster."""
    pair = F.struct(F.xxhash64("node", "partner").alias("draw"), "node", "partner")
    endpoints_df = pairs.withColumn("end", F.explode(F.array("node", "partner")))
    sampled_df = endpoints_df.groupBy("end").agg(
        F.array(F.min(pair), F.max(pair)).alias("pairs")
    )
    return sampled_df.select(F.inline("pairs")).drop("draw").distinct()


def _filter_unconnected_pairs(pairs: DataFrame, components: Lookup) -> DataFrame:
    """Return the pairs whose nodes belong to different components."""
    joined_df = join_lookup(
        with_component(pairs, components),
        _rename_lookup_columns(components, "partner", "other"),
        "partner",
        "left",
    )
    return joined_df.filter(
        F.col("component") != F.coalesce("other", "partner")
    ).select("node", "partner")


def _find_candidate_pairs(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Pair each ``node`` with its SimHash bucket's most frequent line (``partner``) if their fingerprints are close."""
    # Deduplicate the word hashes, or common words would give all long lines similar fingerprints.
    hashes = F.array_distinct(hash_words(F.split("line", " ")))
    fingerprints = materialize(
        simhashes(nodes.select("copies", "node", hashes.alias("hashes")))
    )
    fingerprint_counts = materialize(fingerprints.groupBy("fingerprint").count())
    near_matches = BlockIndex(
        fingerprint_counts.select("fingerprint"), max_distance
    ).with_a_neighbour()
    candidate_fingerprints = near_matches.union(
        fingerprint_counts.filter(F.col("count") > 1).select("fingerprint")
    ).distinct()
    candidate_nodes = materialize(
        join_lookup(fingerprints, candidate_fingerprints, "fingerprint", "left_semi")
    )
    leaders_df = BlockIndex(candidate_nodes, max_distance).with_leaders(
        "copies", "node"
    )
    return leaders_df.select("node", F.col("leader.node").alias("partner")).filter(
        F.col("node") != F.col("partner")
    )


def _verify_pairs(
    pairs: DataFrame, nodes: DataFrame, config: LineMatchConfig
) -> DataFrame:
    """Return the pairs that meet the similarity threshold. Exact distance is computed only if cheaper bounds are inconclusive."""
    repartitioned_df = materialize(
        pairs.repartition(get_shuffle_partitions(pairs.sparkSession), "node", "partner")
    )
    node_ids = repartitioned_df.select(
        F.explode(F.array("node", "partner")).alias("node")
    ).distinct()
    texts = materialize_lookup(
        join_lookup(nodes.select("node", "line"), node_ids, "node", "left_semi")
    )
    joined_df = join_lookup(
        join_lookup(repartitioned_df, texts, "node"),
        _rename_lookup_columns(texts, "partner", "other"),
        "partner",
    )
    lengths = F.length("line"), F.length("other")
    max_edits = allowed_edits(F.greatest(*lengths), config.min_similarity)
    words_df = joined_df.filter(F.abs(lengths[0] - lengths[1]) <= max_edits).select(
        "node",
        "partner",
        max_edits.alias("allowed"),
        *(F.split(side, " ").alias(side) for side in _PAIR_COLUMNS),
    )
    trimmed_df = _strip_prefix_and_reverse(
        _strip_prefix_and_reverse(words_df)
    ).withColumn("pair", evaluate_once(F.struct(*_PAIR_COLUMNS)))

    left = F.col("pair.line")
    right = F.col("pair.other")
    max_edits = F.col("allowed")
    exact_distance = F.call_function(
        "levenshtein", _join_words(left), _join_words(right), max_edits
    )
    within_bound = (_wordwise_distance_bound(left, right) <= max_edits) | (
        _chunkwise_distance_bound(left, right, max_edits) <= max_edits
    )
    return trimmed_df.filter(within_bound | (exact_distance >= 0)).select(
        "node", "partner"
    )


def _strip_prefix_and_reverse(pairs: DataFrame) -> DataFrame:
    """Strip the common prefix from both word arrays, which preserves their edit distance, and reverse the rest."""
    first_difference = F.array_position(
        F.zip_with(*_PAIR_COLUMNS, F.equal_null), False
    ).cast("int")
    reversed_suffixes = {
        side: F.reverse(F.slice(side, F.col("start"), F.size(side)))
        for side in _PAIR_COLUMNS
    }
    return pairs.withColumn("start", first_difference).withColumns(reversed_suffixes)


def _wordwise_distance_bound(left: Column, right: Column) -> Column:
    """Return an upper bound on the edit distance of two word arrays. It is close when words were only substituted."""

    def word_distance(left_word: Column, right_word: Column) -> Column:
        unmatched_cost = F.length(F.coalesce(left_word, right_word)) + 1
        return F.when(left_word == right_word, 0).otherwise(
            F.coalesce(F.levenshtein(left_word, right_word), unmatched_cost)
        )

    return F.aggregate(
        F.zip_with(left, right, word_distance), F.lit(0), lambda acc, x: acc + x
    )


def _chunkwise_distance_bound(left: Column, right: Column, max_edits: Column) -> Column:
    """Return a linear-time upper bound on the edit distance of long word arrays, or null for short ones.

    The bound tolerates a few shifted words. Accumulation stops once the total exceeds ``max_edits``.
    """

    def add_chunk_distance(acc: Column, start: Column) -> Column:
        distance = F.levenshtein(
            *(
                _join_words(F.slice(words, start, _WORDS_PER_CHUNK))
                for words in (left, right)
            )
        )
        return F.when(acc > max_edits, acc).otherwise(acc + distance)

    word_count = F.greatest(F.size(left), F.size(right))
    chunk_starts = F.sequence(F.lit(1), word_count, F.lit(_WORDS_PER_CHUNK))
    return F.when(
        word_count > 4 * _WORDS_PER_CHUNK,
        F.aggregate(chunk_starts, F.lit(0), add_chunk_distance),
    )


def _join_words(words: Column) -> Column:
    """Concatenate the words with a space after each one."""
    return F.concat_ws(" ", words, F.lit(""))


def _rename_lookup_columns(lookup: Lookup, *names: str) -> Lookup:
    return lookup._replace(rows=lookup.rows.toDF(*names))


def _rebuild_documents(docs: DataFrame) -> DataFrame:
    split_df = docs.withColumn("lines", F.split("text", "\n"))
    remaining_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped_lines"
    )
    deduplicated_text = F.array_join(
        F.transform(remaining_indices, lambda index: F.get("lines", index)), "\n"
    )
    return split_df.select(
        "row_key.doc_id",
        F.coalesce(deduplicated_text, "text").alias("text"),
        F.zeroifnull(F.array_size("lines")).cast("long").alias("n_lines"),
        F.coalesce("dropped_lines", F.array().cast("array<int>")).alias(
            "dropped_lines"
        ),
    )
