"""Turn raw documents into packed training sequences: quality filtering, exact and fuzzy deduplication, mixing, packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. Every stage except the last returns
unmodified rows of ``docs``, so extra columns pass through regardless of their names. All columns are nullable, texts
are never truncated, and empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm import recipes
from tillbook.llm.corpus import read_corpus_table
from tillbook.llm.exact_dedup import drop_exact_duplicates
from tillbook.llm.jaccard_join import drop_near_duplicates
from tillbook.llm.mixing import apply_mix
from tillbook.llm.packing import assemble_sequences, pack_chunks
from tillbook.llm.quality import drop_low_quality_documents
from tillbook.session import build_session
from tillbook.storage.scratch import materialize, temporary_copies


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short, repetitive and mostly boilerplate texts. Duplicate rows are kept or dropped together.

    The line labeller is trained on the labelled documents in the data directory.
    """
    return drop_low_quality_documents(docs, recipes.train_line_labeller(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, treating null as empty. Keep the smallest id (nulls last)."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster rows by 5-gram Jaccard similarity >= 0.8 and keep the smallest id (nulls last) in each cluster.

    Duplicate rows belong to the same cluster, as do all texts with no words.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times to match the source weights. Null is treated as its own source.

    Texts with no words are dropped, and every duplicate row counts towards its source.
    """
    return apply_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a 2048-token sequence.

    Duplicate rows are packed separately. A null or empty text produces only the end-of-text token.
    """
    return pack_chunks(recipes.build_token_chunks(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write the padded sequences."""
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into packed training sequences."
    )
    parser.add_argument(
        "data_folder", help="holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output_folder", help="where to write the sequences; must not exist"
    )
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    with temporary_copies(spark):
        assemble_sequences(run(spark, args.data_folder)).write.parquet(
            args.output_folder
        )


if __name__ == "__main__":
    main()
