"""CLI commands that publish to or consume from topics, and run file-source streams."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.cli.reports import show_or_save
from tillbook.operators.releases import CurationRules
from tillbook.plans import figures
from tillbook.schemas import FIGURES_SCHEMA, SALE_TRANSACTIONS
from tillbook.sinks.catalog import TableName
from tillbook.sources.tables import read_parquet, read_parquet_stream
from tillbook.sources.topics import StartingOffsets, Topic
from tillbook.streaming import compaction, ingest
from tillbook.streaming.arrivals import CuratedOnArrival, CuratedTable, TotalsOnArrival
from tillbook.streaming.enrichment import FigureEnrichmentJob
from tillbook.streaming.ordered import OffsetOrderedJob
from tillbook.streaming.revisions import LiveTotalsJob
from tillbook.streaming.runs import TableJob
from tillbook.streaming.topic_jobs import TOPIC_JOBS


def stream(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    start: StartingOffsets = "latest",
    interval: str | None = None,
    dead_letters: str | None = None,
) -> None:
    """Append a topic's valid messages exactly once to a directory partitioned by year and month."""
    messages = topic.stream(spark, start, checkpoint)
    if dead_letters:
        ingest.start_ingest_with_dead_letters(
            messages, output, dead_letters, checkpoint, interval
        ).awaitTermination()
    else:
        ingest.start_figures_ingest(
            messages, output, checkpoint, interval
        ).awaitTermination()


def enrich(
    spark: SparkSession,
    topic: Topic,
    curated: str,
    tree: str,
    output: str,
    checkpoint: str,
    start: StartingOffsets = "latest",
    interval: str | None = None,
) -> None:
    """Append a topic's valid messages, enriched with parent series and year-over-year growth against stored data."""
    job = FigureEnrichmentJob(spark, output, curated, tree)
    job.start(
        topic.stream(spark, start, checkpoint), checkpoint, interval
    ).awaitTermination()


def follow(
    spark: SparkSession,
    job: str,
    topic: Topic,
    state: str,
    checkpoint: str,
    start: StartingOffsets = "latest",
    interval: str | None = None,
    save: str | None = None,
) -> None:
    """Consume a topic to maintain a table of latest figures, distinct figures, alerts or traffic metrics."""
    topic_job = TOPIC_JOBS[job](spark, state)
    messages = topic.stream(
        spark, start, checkpoint, in_order=isinstance(topic_job, OffsetOrderedJob)
    )
    _run_streaming_job(topic_job, messages, checkpoint, interval, save)


def curate_on_arrival(
    spark: SparkSession,
    raw: str,
    curated: str,
    table: TableName,
    state: str,
    checkpoint: str,
    interval: str | None = None,
    category: str | None = None,
) -> None:
    """Upsert figures from files landed since the last run into the curated table and its views."""
    job = CuratedOnArrival(
        spark,
        state,
        CuratedTable(curated, table),
        rules=CurationRules(category=category),
    )
    job.follow(raw, checkpoint, interval)


def totals_on_arrival(
    spark: SparkSession,
    uploads: str,
    processed: str,
    database: str,
    interval: str | None = None,
) -> None:
    """Update the monthly totals and both marts with sales files (*.csv) landed since the last run.

    The processed directory also holds the checkpoint and earlier versions of the totals, so query it through the
    database instead of reading it directly.
    """
    TotalsOnArrival(spark, processed, database).follow(
        uploads, f"{processed}/_checkpoint", interval
    )


def live_totals(
    spark: SparkSession,
    sales: str,
    state: str,
    checkpoint: str,
    interval: str | None = None,
    save: str | None = None,
) -> None:
    """Update the monthly totals as files of sales and corrections arrive."""
    sales_stream = read_parquet_stream(spark, sales, SALE_TRANSACTIONS)
    _run_streaming_job(
        LiveTotalsJob(spark, state), sales_stream, checkpoint, interval, save
    )


def publish(spark: SparkSession, curated: str, topic: Topic) -> None:
    """Publish the curated figures to a topic as JSON."""
    figures.publish_figures(read_parquet(spark, curated, FIGURES_SCHEMA), topic)


def backfill(spark: SparkSession, topic: Topic, curated: str) -> None:
    """Rebuild a curated directory from all messages retained in a topic."""
    figures.backfill_from_topic(spark, topic, curated)


def compact(
    spark: SparkSession, curated: str, output: str, save: str | None = None
) -> None:
    """Refresh a compacted copy of a stream's output, and report the month partitions that were rewritten."""
    show_or_save(compaction.compact(spark, curated, output), save)


def _run_streaming_job(
    job: TableJob,
    df: DataFrame,
    checkpoint: str,
    interval: str | None,
    save: str | None,
) -> None:
    job.start(df, checkpoint, interval).awaitTermination()
    show_or_save(job.read(), save)


COMMANDS = (
    stream,
    enrich,
    follow,
    curate_on_arrival,
    totals_on_arrival,
    live_totals,
    publish,
    backfill,
    compact,
)
