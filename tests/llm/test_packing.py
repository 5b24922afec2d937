"""Tests for sequence packing: packed sequences must round-trip exactly to the tokenizer's ids."""

import os
import random
import struct
import zlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import documents, edge_case_rows, generate_text
from tests.support.compare import collect_sorted
from tests.support.tables import make_df
from tillbook.llm import queries
from tillbook.llm.corpus import read_corpus_table
from tillbook.llm.packing import (
    PackingPattern,
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    shortest_pack_first,
)
from tillbook.llm.recipes import TOKENIZER_NAME
from tillbook.llm.token_ids import pack_ids, make_text_encoder


def tokenizer_file(name: str = TOKENIZER_NAME) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file())
    chunks = []
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        chunks += [
            (doc_id, start, len(ids), tuple(ids[start : start + capacity]))
            for start in range(0, len(ids), capacity)
        ]
    return chunks


@pytest.mark.parametrize("name", [TOKENIZER_NAME, "byte_bpe_50k.json"])
def test_per_word_encoding_matches_tokenizer(name):
    tokenizer_json = Path(tokenizer_file(name)).read_text(encoding="utf-8")
    rng = random.Random(0)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encode = make_text_encoder(tokenizer_json)
    fragments = [
        *" \t\n\v\x1c\x85\u00a0.,!#'<|>7ßÉÿİΣ東😀\u0301",
        "'s",
        "'LL",
        "Word",
        "the",
        "e",
        "<|endoftext|>",
        "  ",
    ]
    texts = ["".join(rng.choices(fragments, k=i % 13)) for i in range(3000)]
    for text, ids in zip(texts, encode(pa.array(texts)).to_pylist(), strict=True):
        assert ids == pack_ids(
            tokenizer.encode(text, add_special_tokens=False).ids
        ), text


def test_assigns_each_length_to_shortest_pack_that_fits():
    patterns = shortest_pack_first({7: 1, 5: 3, 2: 1}, 10)
    assert patterns == [
        PackingPattern(10, (5, 5), 1),
        PackingPattern(7, (7,), 1),
        PackingPattern(7, (5, 2), 1),
    ]


def test_packs_large_histogram_exactly_with_bounded_pattern_count():
    rng = random.Random(0)
    histogram = {length: rng.randint(1, 10**9) // length for length in range(1, 513)}
    patterns = shortest_pack_first(histogram, 512)
    packed_counts = Counter()
    for pattern in patterns:
        assert sum(pattern.lengths) == pattern.used <= 512
        for length in pattern.lengths:
            packed_counts[length] += pattern.sequences
    assert packed_counts == histogram and len(patterns) <= 2 * 512


def test_query_packs_every_token_once_without_gaps_and_with_low_padding(
    spark, small_dir
):
    rows = collect_sorted(
        read_corpus_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    packed_rows = (
        queries.packed_pieces(spark, small_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    chunks = expected_pieces(rows, 2048)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(pack_ids(ids)), total)
        for doc_id, start, total, ids in chunks
    ]
    assert sorted(row[:5] for row in packed_rows) == expected
    sequence_lengths = Counter()
    for row in packed_rows:
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        list(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= 2048
    )
    assert sequence_lengths.total() > 0.97 * 2048 * len(sequence_lengths)


def test_edge_case_rows_round_trip_regardless_of_input_order(either_join):
    rows = [*edge_case_rows(), *((100, generate_text(0, 3)) for _ in range(40))]
    packed_dfs = (
        pack_chunks(
            tokenize_and_chunk(documents(input_rows), tokenizer_file(), 128), 128
        )
        for input_rows in (rows, rows[::-1])
    )
    sequences, sequences_from_reversed = (
        collect_sorted(assemble_sequences(df, 128, pad_id=7)) for df in packed_dfs
    )
    chunks = []
    for _, data, lengths in sequences:
        ids = struct.unpack("<128I", data)
        chunks += [ids[sum(lengths[:i]) :][:length] for i, length in enumerate(lengths)]
        assert set(ids[sum(lengths) :]) <= {7}
    assert Counter(chunks) == Counter(chunk[3] for chunk in expected_pieces(rows, 128))
    assert sequences == sequences_from_reversed


def test_rejects_chunks_with_oversized_or_null_length():
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(make_df("length int", [(3,), (9,), (None,)]), capacity=8)
