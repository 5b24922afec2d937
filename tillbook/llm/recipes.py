"""Operator setup for a data directory, shared by the queries and the corpus pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.corpus import read_corpus_table
from tillbook.llm.crf import ChainCrf
from tillbook.llm.packing import tokenize_and_chunk
from tillbook.llm.quality import fit_line_labeller
from tillbook.llm.url_filter import UrlRule
from tillbook.operators.lookups import join_lookup

TOKENIZER_NAME = "word_bpe_49k.json"

URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

_DOC_ID_PATTERN = r"://[^?#]*/([0-9]+)(?:\.html|/)?(?:[?#]|$)"


def load_labelled_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each page's ``url`` with its ``unwanted`` label.

    A path ending in a number inherits the quality label of the document with that id. Other pages have a null label.
    """
    doc_id = (
        F.regexp_extract("url", _DOC_ID_PATTERN, 1).try_cast("long").alias("doc_id")
    )
    pages = read_corpus_table(spark, data_dir, "pages").select("url", doc_id)
    labelled_df = join_lookup(
        pages, _load_quality_labels(spark, data_dir), "doc_id", "left"
    )
    return labelled_df.select("url", (~F.col("good")).alias("unwanted"))


def train_line_labeller(spark: SparkSession, data_dir: str) -> ChainCrf:
    """Train the line labeller on the documents and quality labels in ``data_dir``."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return fit_line_labeller(
        join_lookup(documents, _load_quality_labels(spark, data_dir), "doc_id")
    )


def build_token_chunks(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split documents into token chunks with an ``ids_crc32`` checksum. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    chunks = tokenize_and_chunk(
        docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def _load_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a ``good`` flag for each labelled ``doc_id``, using the lowest quality if it has several labels."""
    labels = read_corpus_table(spark, data_dir, "labels").dropna(
        subset=["doc_id", "quality"]
    )
    return labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))
