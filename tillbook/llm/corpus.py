"""Table schemas and tokenisation helpers for a text corpus."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.sources.tables import read_parquet, get_table_location

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

# Words are delimited by ASCII whitespace, matching Python's bytes.split().
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table using its schema from :data:`TABLES`."""
    return read_parquet(spark, get_table_location(data_dir, name), TABLES[name])


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def count_matches(pattern: str) -> Column:
    """Count the regex matches in the ``text`` column; 0 for null."""
    return F.regexp_count(text_or_empty(), F.lit(pattern)).cast("long")
