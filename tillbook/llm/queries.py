"""Query entry points. Each takes ``(spark, data_dir)`` and runs one operator on a full table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import recipes
from tillbook.llm.corpus import read_corpus_table
from tillbook.llm.exact_dedup import find_exact_duplicates
from tillbook.llm.html_text.extraction import extract_main_text, fit_extractor
from tillbook.llm.jaccard_join import jaccard_join
from tillbook.llm.language import fit_language_model, identify_languages
from tillbook.llm.line_dedup import dedup_lines
from tillbook.llm.mixing import plan_mix
from tillbook.llm.packing import pack_chunks
from tillbook.llm.quality import evaluate_quality
from tillbook.llm.url_filter import classify_urls, learn_templates
from tillbook.storage.scratch import allocate_scratch_dir


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching URL rule, falling back to the labels of its path template."""
    templates = learn_templates(recipes.load_labelled_urls(spark, data_dir))
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"), templates, recipes.URL_RULES
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training to measure accuracy."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    languages = identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return languages.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count, at a Jaccard threshold of 0.8 on word 5-grams."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, without menus, adverts, notices, comments and markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_extractor(pages))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, after whitespace normalisation."""
    duplicates_df = find_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )
    return duplicates_df.select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, its content share, and whether it is kept."""
    return evaluate_quality(
        read_corpus_table(spark, data_dir, "documents"),
        recipes.train_line_labeller(spark, data_dir),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are exact or near duplicates of an earlier line in the corpus."""
    return dedup_lines(read_corpus_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, with source weights cycling 5, 2, 1 and a budget of 150% of the corpus."""
    return plan_mix(read_corpus_table(spark, data_dir, "documents")).drop("row_key")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence and offset of each document chunk after packing into 2048-token sequences."""
    return pack_chunks(
        recipes.build_token_chunks(
            read_corpus_table(spark, data_dir, "documents")
        ).drop("ids")
    )


def _filter_spans(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span.kind.isin(*kinds))


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )
