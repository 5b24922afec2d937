"""Queries that run the streaming jobs over stored tables until all available data is processed.

Most read their table directly as a file stream. Where the result depends on behaviour across batches, the table is
replayed in several deliveries, and the job is stopped after each one and restarted from its checkpoint.
"""

from collections.abc import Callable, Iterable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.calendar import utc_midnight
from tillbook.operators.figures import summarize_month_partitions
from tillbook.operators.releases import extract_ingest_date
from tillbook.queries.workspace import Workspace
from tillbook.schemas import MONTH_PARTITION_COLUMNS
from tillbook.sources.replay import replay, replay_scattered, replay_topic
from tillbook.sources.tables import (
    BYTES_PER_BATCH,
    read_parquet,
    read_table,
    read_table_stream,
    get_table_location,
)
from tillbook.sources.topics import ParquetTopic
from tillbook.storage.scratch import materialize
from tillbook.streaming import ingest
from tillbook.streaming.arrivals import CuratedOnArrival, CuratedTable, TotalsOnArrival
from tillbook.streaming.compaction import compact
from tillbook.streaming.daily_counts import DailyCountsJob
from tillbook.streaming.enrichment import FigureEnrichmentJob
from tillbook.streaming.monitors import (
    HourlyThroughputJob,
    LatenessJob,
    ProducerSessionsJob,
)
from tillbook.streaming.revisions import (
    LatestFiguresJob,
    LiveTotalsJob,
    RevisionAlertsJob,
)
from tillbook.streaming.runs import TableJob


def stream_messages_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each valid message exactly once to a table partitioned by year and month, and return the table.

    Invalid messages are skipped without failing the stream. There is no further validation or deduplication, so a
    message sent twice appears twice.
    """
    workspace = Workspace(spark)
    topic = ParquetTopic(get_table_location(data_dir, "topic_messages"))
    output_dir = workspace.folder("figures")
    ingest.start_topic_ingest(
        spark, topic, "earliest", output_dir, workspace.folder("checkpoint")
    ).awaitTermination()
    return ingest.read_figures(spark, output_dir)


def stream_resume_after_stop(
    spark: SparkSession, data_dir: str, stopped_at: date = date(2025, 8, 1)
) -> DataFrame:
    """Return monthly row counts after stopping the message stream and after restarting it twice.

    The first run processes messages produced before ``stopped_at``, the second the rest, and the third no new data.
    Comparing ``rows_before_stop`` with the final ``row_count`` shows that restarts neither lose nor duplicate rows.
    """
    workspace = Workspace(spark)
    run_summaries = []
    for stream in replay(
        _read_messages(spark, data_dir),
        F.col("produced_at") >= utc_midnight(stopped_at),
        deliveries=3,
    ):
        ingest.start_figures_ingest(
            stream, workspace.folder("figures"), workspace.folder("checkpoint")
        ).awaitTermination()
        run_summaries.append(
            summarize_month_partitions(
                ingest.read_figures(spark, workspace.folder("figures"))
            ).drop("categories")
        )
    before_stop_df = run_summaries[0].select(
        *MONTH_PARTITION_COLUMNS, F.col("row_count").alias("rows_before_stop")
    )
    return (
        run_summaries[-1]
        .join(before_stop_df, MONTH_PARTITION_COLUMNS, "left")
        .fillna(0, "rows_before_stop")
    )


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected messages from the dead-letter table, which ensures that none is silently dropped.

    ``reason`` is the first that applies of ``empty``, ``not_an_object``, ``bad_year``, ``bad_month`` and ``bad_sales``.
    The stored table also retains each message's raw payload.
    """
    workspace = Workspace(spark)
    stream = _build_topic_source(spark, data_dir)
    dead_letter_dir = workspace.folder("dead_letters")
    query = ingest.start_ingest_with_dead_letters(
        stream,
        workspace.folder("main"),
        dead_letter_dir,
        workspace.folder("checkpoint"),
    )
    query.awaitTermination()
    return read_parquet(spark, dead_letter_dir, ingest.DEAD_LETTERS).drop(
        "value", "batch"
    )


def stream_live_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each valid message on arrival with its parent series and its growth over the stored prior-year figure.

    Messages with no match in ``series_tree`` or ``monthly_figures`` are retained, with nulls in the corresponding
    columns.
    """
    figures_path = get_table_location(data_dir, "monthly_figures")
    tree_path = get_table_location(data_dir, "series_tree")
    open_job = partial(
        FigureEnrichmentJob, figures_location=figures_path, tree_location=tree_path
    )
    return _process_deliveries(spark, open_job, [_build_topic_source(spark, data_dir)])


def stream_output_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the output of three batches and return row counts, sales totals and file counts per month.

    Each batch adds a small file to every month partition it writes to, which slows down reads. The compacted copy is
    published only after its row counts have been validated.
    """
    workspace = Workspace(spark)
    for stream in replay_topic(_read_messages(spark, data_dir), deliveries=3):
        ingest.start_figures_ingest(
            stream, workspace.folder("figures"), workspace.folder("checkpoint")
        ).awaitTermination()
    return compact(spark, workspace.folder("figures"), workspace.folder("compacted"))


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated valid messages, each with its ``produced_day``.

    Producers resend the same payload when a delivery is unconfirmed. Identical payloads on the same UTC day count as
    one message, regardless of partition or batch.
    """
    return _process_deliveries(
        spark, ingest.FigureDeduplicationJob, [_build_topic_source(spark, data_dir)]
    )


def stream_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed revisions and return the latest figure for each series and month.

    The message with the latest event time is kept, regardless of arrival order. ``messages`` counts all versions.
    """
    return _process_deliveries(
        spark, LatestFiguresJob, [_build_topic_source(spark, data_dir)]
    )


def stream_revision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that revise a month's figure by more than five percent, each with its ``previous_sales``.

    Messages are compared in event-time order, including those that arrive late.
    """
    return _process_deliveries(
        spark, RevisionAlertsJob, [_build_topic_source(spark, data_dir)]
    )


def stream_hourly_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's message count, byte count and rejection rate per UTC hour of event time.

    A spike in ``rejected_share`` is an early sign that a producer has changed its message format.
    """
    return _process_deliveries(
        spark, HourlyThroughputJob, [_build_topic_source(spark, data_dir)]
    )


def stream_producer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each partition's messages to show when producers were active and how much they sent.

    A gap of more than thirty minutes ends a session. Each session has start and end times and message and byte counts.
    """
    return _process_deliveries(
        spark, ProducerSessionsJob, [_build_topic_source(spark, data_dir)]
    )


def stream_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure out-of-order arrival per partition, to help choose a watermark delay.

    A message is ``late`` by the amount its event time trails the maximum seen earlier in its partition. Messages over
    an hour late and over a day late are counted separately, and the maximum delay is reported in seconds.
    """
    return _process_deliveries(
        spark, LatenessJob, [_build_topic_source(spark, data_dir, in_order=True)]
    )


def stream_windows_with_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per UTC day and series, with a lateness cutoff after which a day's count is final.

    ``messages`` counts those that arrived within two days of their event day, and ``late_messages`` counts the rest.
    ``is_final`` marks days whose cutoff has passed in every partition.
    """
    return _process_deliveries(
        spark,
        DailyCountsJob,
        replay_topic(_read_messages(spark, data_dir), deliveries=2),
    )


def stream_transaction_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update monthly totals per category as ``sale_transactions`` arrive in any order.

    Unlike the batch totals, these include only the latest version of each sale id, so a correction retracts the
    version it replaces. All sales without an id are included. Revenue is rounded to cents.
    """
    return _process_deliveries(
        spark, LiveTotalsJob, [read_table_stream(spark, data_dir, "sale_transactions")]
    )


def survey_curate_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the curated figures as ``landing_lines`` files arrive in any order.

    Each run processes only new files. The result matches a full rebuild, and each figure includes the ``ingest_date``
    of its source release.
    """
    file_streams = replay_scattered(
        read_table(spark, data_dir, "landing_lines"), 3, "file_path"
    )
    return _process_deliveries(spark, CuratedOnArrival, file_streams)


def survey_arrival_to_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the yearly growth view after each ``run`` of the incremental curation job.

    Run 1 processes releases from before 2026 and run 2 processes the rest. Each run upserts into the registered table
    by year and month; the views on that table are created only once.
    """
    workspace = Workspace(spark)
    curated_table = CuratedTable(
        workspace.folder("curated"), workspace.table("retail_sales")
    )
    job = CuratedOnArrival(spark, workspace.folder("state"), curated_table)
    job.register()
    delivery_index = F.when(
        extract_ingest_date(F.col("file_path")) < date(2026, 1, 1), 0
    ).otherwise(1)
    growth_view = workspace.table("retail_sales_yoy_growth")
    snapshots = []
    for run_number, stream in enumerate(
        replay(read_table(spark, data_dir, "landing_lines"), delivery_index, 2), 1
    ):
        job.start(stream, workspace.folder("checkpoint")).awaitTermination()
        snapshots.append(
            materialize(
                growth_view.read(spark).select(F.lit(run_number).alias("run"), "*")
            )
        )
    return reduce(DataFrame.unionByName, snapshots)


def uploads_arrival_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``upload_lines`` files into monthly totals over three runs and return both mart views on those totals.

    The ``by_category`` ``mart`` has one row per category, with no name length limit, and ``over_time`` has one per
    ``sale_month``. Null keys form their own groups, duplicates are counted, and file arrival order does not matter.
    """
    workspace = Workspace(spark)
    job = TotalsOnArrival(
        spark,
        workspace.folder("processed"),
        workspace.table("sales_processed").database,
    )
    job.register()
    for stream in replay_scattered(
        read_table(spark, data_dir, "upload_lines"), 3, "file_path", batch_bytes=None
    ):
        job.start(stream, workspace.folder("checkpoint")).awaitTermination()
    return job.read()


def _process_deliveries(
    spark: SparkSession,
    open_job: Callable[[SparkSession, str], TableJob],
    deliveries: Iterable[DataFrame],
) -> DataFrame:
    workspace = Workspace(spark)
    job = open_job(spark, workspace.folder("tables"))
    for stream in deliveries:
        job.start(stream, workspace.folder("checkpoint")).awaitTermination()
    return job.read()


def _build_topic_source(
    spark: SparkSession, data_dir: str, in_order: bool = False
) -> DataFrame:
    """Stream ``topic_messages``. Files may not be in offset order, so ``in_order`` leaves batching to the job."""
    return read_table_stream(
        spark,
        data_dir,
        "topic_messages",
        batch_bytes=None if in_order else BYTES_PER_BATCH,
    )


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages")
