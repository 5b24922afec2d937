"""Streaming enrichment of incoming figures with stored figures and the series hierarchy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.calendar import month_index
from tillbook.operators.lookups import lookup_from_stored
from tillbook.operators.messages import parse_valid_messages, enrich_messages
from tillbook.schemas import CATEGORY_MONTH_KEY, FIGURES_SCHEMA, SERIES_HIERARCHY_SCHEMA
from tillbook.sinks.parquet import write_batch
from tillbook.sinks.versioned import BatchId
from tillbook.sources.tables import read_parquet
from tillbook.storage.folders import make_directory
from tillbook.storage.scratch import cached
from tillbook.streaming.runs import TableJob

_ENRICHED_SCHEMA = (
    "topic_partition bigint, msg_offset bigint, category string, year int, month int, sales double, "
    "parent_category string, prior_year_sales double, yoy_growth_pct double"
)
# Messages can contain any year, so month indexes are taken modulo a century to bound the partition filter's size.
_MONTHS_PER_CENTURY = 1200


class FigureEnrichmentJob(TableJob):
    """Appends each valid message, enriched with its parent series and year-over-year growth against stored figures.

    A stream-static join would scan all stored figures for every micro-batch. This job prunes to the month partitions
    that a batch needs and reloads them each time, so it also picks up a rebuilt table without a restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        figures_location: str,
        tree_location: str,
    ):
        self._spark = spark
        self._folder = folder
        self._figures_location = figures_location
        self._tree_location = tree_location
        make_directory(spark, folder)

    def apply(self, messages_df: DataFrame, batch_id: BatchId) -> None:
        """Enrich and write a micro-batch. Each batch overwrites its own directory, so replays are idempotent."""
        figures_df = parse_valid_messages(messages_df).select(
            "topic_partition", "msg_offset", *CATEGORY_MONTH_KEY, "sales"
        )
        hierarchy_lookup = lookup_from_stored(
            read_parquet(self._spark, self._tree_location, SERIES_HIERARCHY_SCHEMA)
        )
        with cached(figures_df) as incoming_df:
            enriched_df = enrich_messages(
                incoming_df, self._stored_a_year_before(incoming_df), hierarchy_lookup
            )
            write_batch(
                enriched_df, self._folder, f"{batch_id.source}-{batch_id.number}"
            )

    def read(self) -> DataFrame:
        """Return one enriched row per valid message."""
        return read_parquet(self._spark, self._folder, _ENRICHED_SCHEMA).drop("batch")

    def _stored_a_year_before(self, incoming_df: DataFrame) -> DataFrame:
        prior_year_months = [
            row[0]
            for row in incoming_df.select(
                F.pmod(month_index() - 12, _MONTHS_PER_CENTURY)
            )
            .distinct()
            .collect()
        ]
        stored_df = read_parquet(self._spark, self._figures_location, FIGURES_SCHEMA)
        return stored_df.filter(
            F.pmod(month_index(), _MONTHS_PER_CENTURY).isin(prior_year_months)
        )
