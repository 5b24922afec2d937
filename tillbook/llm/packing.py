"""Pack documents into fixed-length training sequences.

Documents are split into full-length chunks and a remainder. Packing patterns are computed from the histogram of chunk
lengths alone, using shortest-pack-first (Krell et al., "Efficient Sequence Packing without Cross-contamination", 2021).
The sizes of the histogram and the pattern list are bounded by the sequence length, regardless of corpus size. Chunks
are then assigned to slots in the patterns by rank.
"""

import heapq
from collections.abc import Mapping
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.corpus import text_or_empty
from tillbook.llm.token_ids import ID_BYTES, pack_ids, token_ids
from tillbook.operators.lookups import join_lookup
from tillbook.operators.ordering import with_position
from tillbook.storage.scratch import materialize

SEQUENCE_LENGTH = 2048

_SLOT_COLUMNS = (
    "length",
    "first_sequence",
    "first_offset",
    "repeats",
    "first_rank",
    "pieces",
)


class PackingPattern(NamedTuple):
    """A sequence layout: the ordered chunk ``lengths``, their sum ``used``, and the number of ``sequences`` using it."""

    used: int
    lengths: tuple[int, ...]
    sequences: int


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = 1,
) -> DataFrame:
    """Tokenize each row's full ``text``, append ``eos_id``, and split the ids into chunks of at most ``capacity``.

    Returns one row per chunk: ``doc_id``, ``start``, ``length``, ``doc_tokens``, and ``ids`` as little-endian unsigned
    32-bit integers. Null or empty text yields only the EOS token. Null document ids are kept, and duplicate rows are
    chunked once per occurrence. The tokenizer file is read where the job is submitted and shipped with the tasks.
    """
    all_ids = F.concat(
        token_ids(text_or_empty(), tokenizer_file), F.lit(pack_ids([eos_id]))
    )
    token_count = F.call_function("div", F.length("all_ids"), F.lit(ID_BYTES))
    start = F.col("start")
    ids = F.substr(
        "all_ids", (start * ID_BYTES + 1).cast("int"), F.lit(capacity * ID_BYTES)
    )
    length = F.least(token_count - start, F.lit(capacity))
    return (
        docs.select("doc_id", all_ids.alias("all_ids"))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), token_count - 1, F.lit(capacity)))
        )
        .select(
            "doc_id",
            "start",
            length.alias("length"),
            token_count.alias("doc_tokens"),
            ids.alias("ids"),
        )
    )


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` based on its ``length``. Both are contiguous from 0.

    All other columns are preserved. Equal-length chunks are ranked by a hash of their columns, so the result is
    deterministic and adjacent input rows are shuffled. Raises if a length is null or not between 1 and ``capacity``.
    """
    chunk_struct = F.struct("*").alias("piece")
    row_id = F.monotonically_increasing_id().alias("serial")
    indexed_df = materialize(
        chunks.select(row_id, "length", F.xxhash64("*").alias("draw"), chunk_struct)
    )

    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(indexed_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    slots_df = chunks.sparkSession.createDataFrame(
        _build_slot_table(shortest_pack_first(histogram, capacity))
    )

    ranked_df = with_position(
        indexed_df.drop("piece"), [F.desc("length"), "draw", "serial"]
    )
    slot_index = F.col("position") - F.col("first_rank")
    assignments_df = (
        join_lookup(
            ranked_df.withColumn("length", F.col("length").cast("long")),
            slots_df,
            "length",
        )
        .filter((slot_index >= 0) & (slot_index < F.col("pieces")))
        .select(
            "serial",
            (
                F.col("first_sequence") + F.call_function("div", slot_index, "repeats")
            ).alias("sequence_id"),
            (
                F.col("first_offset") + slot_index % F.col("repeats") * F.col("length")
            ).alias("offset"),
        )
    )
    packed_chunk = (
        F.col("piece")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return (
        join_lookup(indexed_df, assignments_df, "serial")
        .select(packed_chunk.alias("placed"))
        .select("placed.*")
    )


def assemble_sequences(
    packed_df: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded ``ids`` and the chunk ``lengths`` for an attention mask."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    padded_ids = F.rpad(
        concatenated_ids, capacity * ID_BYTES, F.lit(pack_ids([pad_id]))
    )
    sequences = packed_df.groupBy("sequence_id").agg(chunks)
    return sequences.select(
        "sequence_id", padded_ids.alias("ids"), F.col("pieces.length").alias("lengths")
    )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack lengths in descending order into the shortest packs with room, opening new packs when none fits.

    Each distinct length adds at most two patterns.
    """
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if patterns and patterns[0].used + length <= capacity:
                shortest = heapq.heappop(patterns)
                n_packed = min(remaining, shortest.sequences)
                heapq.heappush(
                    patterns,
                    PackingPattern(
                        shortest.used + length, (*shortest.lengths, length), n_packed
                    ),
                )
                if n_packed < shortest.sequences:
                    heapq.heappush(
                        patterns,
                        shortest._replace(sequences=shortest.sequences - n_packed),
                    )
            else:
                repeats = min(remaining, capacity // length)
                n_packed = remaining - remaining % repeats
                heapq.heappush(
                    patterns,
                    PackingPattern(
                        repeats * length, (length,) * repeats, n_packed // repeats
                    ),
                )
            remaining -= n_packed
    return sorted(patterns, reverse=True)


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Build one row per pattern and chunk length, with the range of chunk ranks assigned to it (1-based, longest first)."""
    runs, sequence_id = [], 0
    for pattern in patterns:
        offset = 0
        for length, group in groupby(pattern.lengths):
            repeats = len(list(group))
            runs.append(
                (length, sequence_id, offset, repeats, repeats * pattern.sequences)
            )
            offset += repeats * length
        sequence_id += pattern.sequences

    slots, rank = [], 1
    for *slot_fields, n_chunks in sorted(runs, reverse=True):
        slots.append(
            dict(zip(_SLOT_COLUMNS, (*slot_fields, rank, n_chunks), strict=True))
        )
        rank += n_chunks
    return pa.Table.from_pylist(
        slots, pa.schema((name, pa.int64()) for name in _SLOT_COLUMNS)
    )
