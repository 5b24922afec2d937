"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support.tables import make_arrow_table, make_df
from tillbook.llm.corpus import TABLES
from tillbook.sources.tables import get_table_location

# Column names the operators use internally. Added to every input as string columns to catch name collisions.
CONFLICTING_COLUMNS = """row_key row rows copies kept keep_id digest content salt size count key node component bytes bands line
    lines line_no words blob spans rules start length ids offset origin quality report verdict host path""".split()


def generate_text(seed: int, num_words: int = 100, words_per_line: int = 25) -> str:
    """Generate sentences of random words. Texts from different seeds have no phrases in common."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aeioubdfgklmnprst", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]
    lines = (
        " ".join(words[start : start + words_per_line])
        for start in range(0, num_words, words_per_line)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    parts = re.split(r"(\s+)", text)
    for position in positions:
        parts[2 * position] = f"edit{position}"
    return "".join(parts)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text, source)`` rows with nulls, empty and very long texts, and duplicate texts, ids and rows."""
    long_text = generate_text(1, 30_000, 10_000)
    return [
        (1, None, "web"),
        (2, "", None),
        (3, " \t\n", "web"),
        (4, long_text, "books"),
        (5, replace_words(long_text, 7), "books"),
        (-6, generate_text(2), "web"),
        (7, generate_text(2).replace(" ", " \t"), None),
        (None, generate_text(2), "web"),
        (None, generate_text(3), "news"),
        (None, None, None),
        (8, generate_text(4), "Web"),
        (8, generate_text(4), "Web"),
        (8, generate_text(5), "news"),
        (9, "東京 naïve\u00a0café 😀\r\nİ", "news"),
        (2**62, replace_words(generate_text(5), 50), "web"),
        *((doc_id, generate_text(doc_id), "web") for doc_id in range(10, 16)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def documents(rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows, with the documents schema plus conflicting columns."""
    return with_conflicting_columns(
        make_df(TABLES["documents"], document_rows(rows))
    ).repartition(3)


def document_rows(rows: Iterable[tuple]) -> list[tuple]:
    return [
        (doc_id, text, None, source[0] if source else None, None)
        for doc_id, text, *source in rows
    ]


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            get_table_location(str(data_dir), name),
        )
    return str(data_dir)


def component_labels(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Label each node with the smallest node id in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels


def smallest_id(ids: Iterable[int | None]) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)
