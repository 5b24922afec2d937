"""Document self-join on the Jaccard similarity of word n-grams, using MinHash LSH.

1. Texts with identical n-gram sets are deduplicated into one *node*, so exact duplicates add no further cost.
2. Nodes are shuffled by their MinHash band hashes. Nodes that share an LSH *bucket* are candidate pairs.
3. Each connected component of candidates is partitioned into *blocks* of bounded size. A *tile* is one block, or two
   blocks that share a bucket. Every candidate pair belongs to exactly one tile, so a text is shuffled once per tile
   rather than once per band or pair, and a large cluster of near-duplicates is spread across many tasks.
4. Each tile verifies its candidates on the full n-gram sets and returns match counts and a spanning forest, not pairs.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.components import connected_components, with_component
from tillbook.llm.minhash import choose_banding, make_sketcher, word_ngrams
from tillbook.llm.per_text import decode_texts, apply_text_udf
from tillbook.llm.row_keys import (
    join_representatives,
    row_sort_key,
    select_representatives,
    row_key,
    replicate_rows,
)
from tillbook.operators.lookups import materialize_lookup, join_lookup
from tillbook.session import get_shuffle_partitions
from tillbook.storage.scratch import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity join settings. Texts match if their word ``n``-gram sets have a Jaccard similarity >= ``threshold``.

    A pair exactly at the threshold is found with probability at least ``recall``, and more similar pairs almost always.
    ``block_texts`` and ``block_bytes`` are approximate block size limits that bound memory without affecting results.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_hashes: int = 160
    block_texts: int = 512
    block_bytes: int = 2 * 1024**2


def jaccard_join(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Match similar rows of ``doc_id`` and ``text``, and cluster them into connected components.

    Returns ``doc_id``, ``class_id`` (the smallest id in the cluster), ``class_size`` and ``n_links`` (the number of
    other rows this row matches). Words are lowercased and compared over the full text. A text with fewer than ``n``
    words only matches texts with the same words, and null and empty texts match each other. Duplicate rows match like
    any other identical texts. Null ids sort last, so ``class_id`` is null only if every id in the cluster is null.
    """
    return _cluster_documents(docs, config).select(
        "row_key.doc_id", "class_id", "class_size", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per :func:`jaccard_join` cluster, the one with the smallest id, with all its columns."""
    return replicate_rows(
        docs,
        row_key(),
        _cluster_documents(docs, config),
        F.max(F.col("row_key") == F.col("keeper")),
    )


def _cluster_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    banding = choose_banding(config.threshold, config.recall, config.max_hashes)
    sketch = apply_text_udf(
        lambda: make_sketcher(config.n, banding),
        "struct<digest: binary, bands: array<bigint>>",
        "text",
    )
    keyed_docs = docs.select(row_key(), "text")
    sketched_docs = keyed_docs.select(
        "row_key",
        F.zeroifnull(F.octet_length("text")).alias("bytes"),
        sketch.alias("sketch"),
    )
    signatures = materialize(sketched_docs.select("row_key", "bytes", "sketch.*"))
    nodes = select_representatives(
        signatures, ["digest"], row_sort_key(), ["bands", "bytes"]
    )
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))

    matches = materialize(
        _verify_candidates(
            keyed_docs, join_lookup(nodes, _assign_tiles(nodes, config), "node"), config
        )
    )
    match_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links")
    nodes_with_counts = join_lookup(nodes, match_counts, "node", "left").select(
        "node", "digest", "row_key", "copies", n_links
    )
    components = connected_components(matches.select("node", "root"))
    cluster_members = materialize(
        with_component(nodes_with_counts.filter(F.col("n_links") > 0), components)
    )
    clusters = cluster_members.groupBy("component").agg(
        F.min(row_sort_key())["row_key"].alias("keeper"),
        F.sum("copies").alias("class_size"),
    )
    clusters_by_digest = join_lookup(cluster_members, clusters, "component").select(
        "digest", "keeper", "class_size", "n_links"
    )
    return (
        join_lookup(
            signatures.select("row_key", "digest"), clusters_by_digest, "digest", "left"
        )
        .fillna({"class_size": 1, "n_links": 0})
        .withColumn("keeper", F.coalesce("keeper", "row_key"))
        .withColumn("class_id", F.col("keeper.doc_id"))
    )


def _assign_tiles(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each candidate ``node`` with its ``component``, ``block`` and the blocks it shares a bucket with (``meets``)."""
    postings = nodes.select("node", F.explode("bands").alias("bucket"))
    buckets = postings.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.count("*").alias("nodes")
    )
    collisions = materialize(
        join_lookup(
            postings, buckets.filter(F.col("nodes") > 1).drop("nodes"), "bucket"
        )
    )

    node_components = join_lookup(
        nodes.select("node", "bytes"),
        connected_components(collisions.select("node", "hub")),
        "node",
    )
    num_blocks = F.ceil(
        F.greatest(
            F.count("*") / config.block_texts, F.sum("bytes") / config.block_bytes
        )
    )
    with_block_counts = join_lookup(
        node_components,
        node_components.groupBy("component").agg(num_blocks.alias("blocks")),
        "component",
    )
    node_blocks = materialize_lookup(
        with_block_counts.select(
            "node", "component", F.pmod(F.xxhash64("node"), "blocks").alias("block")
        )
    )

    block_postings = join_lookup(collisions, node_blocks, "node")
    blocks_by_bucket = block_postings.groupBy("bucket").agg(
        F.collect_set("block").alias("others")
    )
    grouped_by_node = join_lookup(block_postings, blocks_by_bucket, "bucket").groupBy(
        "node", "component", "block"
    )
    return grouped_by_node.agg(
        F.array_distinct(F.flatten(F.collect_list("others"))).alias("meets")
    )


def _verify_candidates(
    keyed_docs: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return, per tile and matched ``node``, the number of rows it matches (``links``) and its spanning tree ``root``."""
    tile_keys = ["component", "low", "high"]
    tile_rows = (
        join_representatives(keyed_docs, candidates.drop("digest", "bytes"))
        .withColumn("other", F.explode("meets"))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(*tile_keys, "block", "node", "copies", "bands", "text")
    )
    # Tiles are far more expensive than their byte size suggests, so set the partition count to prevent AQE coalescing.
    tiles = tile_rows.repartition(
        get_shuffle_partitions(keyed_docs.sparkSession), *tile_keys
    ).groupBy(*tile_keys)
    return tiles.applyInArrow(
        lambda tile: _verify_tile(tile, config),
        "node bigint, links bigint, root bigint",
    )


def _verify_tile(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    node_ids, block_ids, copies = (
        tile[name].to_numpy() for name in ("node", "block", "copies")
    )
    bands = (
        tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(node_ids), -1)
    )
    # A two-block tile only compares pairs across blocks; pairs within a block are verified in that block's own tile.
    join_side = node_ids if tile["low"][0] == tile["high"][0] else block_ids

    vocab: dict[tuple, int] = {}
    ngram_sets = [
        np.fromiter(
            {
                vocab.setdefault(ngram, len(vocab))
                for ngram in word_ngrams(text, config.n)
            },
            np.intp,
        )
        for text in decode_texts(tile["text"])
    ]
    sizes = np.array([len(ngrams) for ngrams in ngram_sets])
    match_counts = np.zeros_like(copies)
    roots = node_ids.copy()
    ngram_mask = np.zeros(len(vocab), bool)
    for i in range(1, len(node_ids)):
        candidates = np.flatnonzero(
            (bands[:i] == bands[i]).any(axis=1) & (join_side[:i] != join_side[i])
        )
        if not len(candidates):
            continue
        ngram_mask[ngram_sets[i]] = True
        hits = ngram_mask[np.concatenate([ngram_sets[j] for j in candidates.tolist()])]
        ngram_mask[ngram_sets[i]] = False
        intersection_sizes = np.add.reduceat(
            hits, sizes[candidates].cumsum() - sizes[candidates], dtype=np.int64
        )
        matches = candidates[
            intersection_sizes / (sizes[i] + sizes[candidates] - intersection_sizes)
            >= config.threshold
        ]
        match_counts[i] += copies[matches].sum()
        match_counts[matches] += copies[i]
        roots_to_merge = np.append(roots[matches], roots[i])
        roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"node": node_ids, "links": match_counts, "root": roots}).filter(
        match_counts > 0
    )
