"""Tests for exact deduplication, using SQL and plain Python grouping as references."""

import re
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.corpora import (
    document_rows,
    documents,
    edge_case_rows,
    smallest_id,
    write_corpus,
)
from tests.support.compare import assert_same_rows, collect_sorted
from tillbook.llm import queries, queries_sql
from tillbook.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates


def normalise_whitespace(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0d]+", " ", text or "")


def test_query_matches_reference_sql(spark, small_dir, tmp_path):
    whitespace_rows = [
        (100 + i, text)
        for i, text in enumerate(
            ["a b", "a\vb", "a  b", "a\f\r b", " a b", "a\u00a0b", "A b"]
        )
    ]
    for data_dir in (
        small_dir,
        write_corpus(
            tmp_path, documents=document_rows([*edge_case_rows(), *whitespace_rows])
        ),
    ):
        with duckdb.connect() as connection:
            connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
                "documents"
            )
            expected = pa.table(connection.sql(queries_sql.EXACT_COPIES))
        assert_same_rows(queries.exact_copies(spark, data_dir).toArrow(), expected)


def test_hash_collisions_do_not_merge_distinct_texts():
    docs = documents((doc_id, f"text {doc_id % 3}") for doc_id in range(30))
    result_df = find_exact_duplicates(
        docs, digest=lambda content: F.lit("always the same")
    )
    assert collect_sorted(result_df, "doc_id", "keep_id", "group_size", "kept") == [
        (n, n % 3, 10, n < 3) for n in range(30)
    ]


def test_keeps_one_row_per_text_with_all_columns(either_join):
    rows = [
        *edge_case_rows(),
        *((doc_id, "a third of all rows") for doc_id in range(100, 112)),
    ]
    docs = documents(rows)
    deduplicated_df = drop_exact_duplicates(docs)
    distinct_texts = {normalise_whitespace(row[1]) for row in rows}
    expected = [
        (
            smallest_id(row[0] for row in rows if normalise_whitespace(row[1]) == text),
            text,
        )
        for text in distinct_texts
    ]
    assert deduplicated_df.columns == docs.columns
    assert Counter(
        (row.doc_id, normalise_whitespace(row.text))
        for row in deduplicated_df.collect()
    ) == Counter(expected)
