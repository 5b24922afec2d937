"""Streaming jobs in which later records can revise earlier ones at any time.

Their state cannot be expired by a watermark, so it is persisted in tables, and each batch reads only the affected
buckets. Results are independent of arrival order and batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.calendar import month_index
from tillbook.functions.numbers import to_cents
from tillbook.operators.lookups import materialize_lookup, join_lookup
from tillbook.operators.messages import (
    MESSAGE_ORDER,
    to_revisions,
    find_large_revisions,
    latest_revisions,
    parse_series_messages,
    parse_valid_messages,
)
from tillbook.operators.sales import to_versions, monthly_totals, totals_aggregates
from tillbook.plans.transactions import current_sales_table, upsert_versions
from tillbook.schemas import CATEGORY_MONTH_KEY, MONTHLY_TOTALS_SCHEMA
from tillbook.sinks.versioned import BatchId, VersionedTable
from tillbook.storage.scratch import cached
from tillbook.streaming.runs import TableJob

_MESSAGE_METADATA_SCHEMA = (
    "topic_partition bigint, msg_offset bigint, produced_at timestamp"
)
_FIGURE_SCHEMA = "category string, year int, month int, sales double"
# One bucket per month, wrapping around after 40 years.
_NUM_MONTH_BUCKETS = 480


def _build_monthly_table(
    spark: SparkSession, folder: str, schema: str
) -> VersionedTable:
    return VersionedTable(spark, folder, schema, month_index(), _NUM_MONTH_BUCKETS)


class LatestFiguresJob(TableJob):
    """Upserts the latest figure for each series and month from the topic's messages."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = _build_monthly_table(
            spark,
            folder,
            f"{_MESSAGE_METADATA_SCHEMA}, {_FIGURE_SCHEMA}, messages bigint",
        )

    def apply(self, messages: DataFrame, batch_id: BatchId) -> None:
        """Deduplicate the batch to one row per series and month, then upsert those rows into the affected months."""
        with cached(
            latest_revisions(to_revisions(parse_valid_messages(messages)))
        ) as updates:
            self._table.merge(
                updates, latest_revisions, batch_id, on=CATEGORY_MONTH_KEY
            )

    def read(self) -> DataFrame:
        """Return one row per series and month."""
        return self._table.read().select(
            *CATEGORY_MONTH_KEY, "sales", "produced_at", "messages"
        )


class RevisionAlertsJob(TableJob):
    """Emits an alert for each message that changes a monthly figure by more than ``threshold`` of its previous value.

    A late message changes the baseline for the next message, so it may add or retract an alert retroactively. Alerts
    for every key in a batch are therefore recomputed from that key's message history.
    """

    def __init__(self, spark: SparkSession, folder: str, threshold: float = 0.05):
        self._threshold = threshold
        self._history = _build_monthly_table(
            spark, f"{folder}/history", f"{_MESSAGE_METADATA_SCHEMA}, {_FIGURE_SCHEMA}"
        )
        self._alerts = _build_monthly_table(
            spark,
            f"{folder}/alerts",
            f"{_MESSAGE_METADATA_SCHEMA}, {_FIGURE_SCHEMA}, previous_sales double",
        )

    def apply(self, messages: DataFrame, batch_id: BatchId) -> None:
        """Recompute the affected alerts. History is committed last, so a retried batch does not read its own messages."""
        with cached(
            parse_series_messages(messages).select(
                *MESSAGE_ORDER, *CATEGORY_MONTH_KEY, "sales"
            )
        ) as new_messages:
            affected_keys = materialize_lookup(
                new_messages.select(CATEGORY_MONTH_KEY).distinct()
            )
            buckets = self._history.buckets_of(affected_keys.rows)
            prior_messages = join_lookup(
                self._history.read(buckets),
                affected_keys,
                CATEGORY_MONTH_KEY,
                "left_semi",
            )
            recomputed_alerts = find_large_revisions(
                prior_messages.unionByName(new_messages), self._threshold
            )
            unaffected_alerts = join_lookup(
                self._alerts.read(buckets),
                affected_keys,
                CATEGORY_MONTH_KEY,
                "left_anti",
            )
            self._alerts.replace(
                buckets, unaffected_alerts.unionByName(recomputed_alerts), batch_id
            )
            self._history.append(new_messages, batch_id)

    def read(self) -> DataFrame:
        """Return the active alerts, based on all messages processed so far."""
        return self._alerts.read()


class LiveTotalsJob(TableJob):
    """Maintains monthly totals over the current version of every sale.

    A correction retracts the previous version by re-aggregating its bucket of sales. Subtracting the old version
    instead would never recover from a NaN or an extreme price. Sales without an id cannot be corrected, so they are
    append-only and accumulate in subtotals with a null bucket.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._sales = current_sales_table(spark, f"{folder}/sales")
        self._subtotals = VersionedTable(
            spark, f"{folder}/subtotals", f"{MONTHLY_TOTALS_SCHEMA}, sales_bucket int"
        )
        self._totals = VersionedTable(spark, f"{folder}/totals", MONTHLY_TOTALS_SCHEMA)

    def apply(self, sales: DataFrame, batch_id: BatchId) -> None:
        """Upsert the sales, re-aggregate the changed buckets, and roll up all subtotals into monthly totals."""
        with cached(sales):
            upsert_versions(self._sales, sales, batch_id)
            self._recount(sales, batch_id)
        self._totals.overwrite(
            self._subtotals.read()
            .groupBy(CATEGORY_MONTH_KEY)
            .agg(*totals_aggregates()),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return one row per category and month that still has sales, with revenue rounded to cents."""
        return self._totals.read().withColumn(
            "total_revenue", to_cents(F.col("total_revenue"))
        )

    def _recount(self, sales: DataFrame, batch_id: BatchId) -> None:
        has_id = F.col("id").isNotNull()
        buckets = self._sales.last_written_buckets()
        sales_to_aggregate = self._sales.read(buckets).unionByName(
            to_versions(sales.filter(~has_id))
        )
        new_subtotals = monthly_totals(
            sales_to_aggregate.withColumn(
                "sales_bucket", F.when(has_id, self._sales.bucket)
            ),
            also_by=["sales_bucket"],
        )
        retained_subtotals = self._subtotals.read().filter(
            ~F.col("sales_bucket").isin(buckets).eqNullSafe(True)
        )
        subtotals = (
            retained_subtotals.unionByName(new_subtotals)
            .groupBy(*CATEGORY_MONTH_KEY, "sales_bucket")
            .agg(*totals_aggregates())
        )
        self._subtotals.overwrite(subtotals, batch_id)
