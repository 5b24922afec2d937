"""Transformations on typed sales: date parsing, revenue, monthly totals and deduplication of corrected records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tillbook.functions.calendar import extract_date_prefix, leading_date
from tillbook.functions.columns import evaluate_once
from tillbook.functions.numbers import is_finite, is_positive, snap_to_zero, to_cents
from tillbook.schemas import CATEGORY_MONTH_KEY

TOTALS_COLUMNS = [
    "category",
    "total_quantity",
    "total_revenue",
    "transaction_count",
    "year",
    "month",
]

# Deduplication keeps the greatest version in this sort order. All columns are included, so ties break deterministically.
_VERSION_ORDER = [
    "uploaded_at",
    "quantity",
    "unit_price",
    "sale_date",
    "category",
    "product",
]
_SALE_COLUMNS = [
    "id",
    "product",
    "category",
    "quantity",
    "unit_price",
    "sale_date",
    "uploaded_at",
]


def revenue() -> Column:
    """Return quantity times unit price: negative for a return, and null if either input is null."""
    return F.col("quantity") * F.col("unit_price")


def with_sale_day(sales: DataFrame) -> DataFrame:
    """Add ``sale_day``, ``year`` and ``month``. They are null where ``sale_date`` does not start with a valid date."""
    sale_date = F.col("sale_date")
    is_date_type = isinstance(sales.schema["sale_date"].dataType, DateType)
    dated_sales = sales.withColumn(
        "sale_day",
        sale_date if is_date_type else evaluate_once(leading_date(sale_date)),
    )
    return dated_sales.withColumns(
        {"year": F.year("sale_day"), "month": F.month("sale_day")}
    )


def filter_dated_sales(sales: DataFrame) -> DataFrame:
    """Add the parsed date columns and keep only the sales with a valid date."""
    return with_sale_day(sales).filter(F.col("sale_day").isNotNull())


def aggregate_by_day(
    sales: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate sales with a valid date by ``keys`` and day. Dates are parsed after aggregation, once per group."""
    by_date_prefix = sales.groupBy(
        *keys, extract_date_prefix(F.col("sale_date")).alias("sale_date")
    ).agg(*aggregates)
    return filter_dated_sales(by_date_prefix).drop("sale_date")


def filter_valued_sales(sales: DataFrame) -> DataFrame:
    """Add ``revenue`` and keep only the sales where it is finite, including returns."""
    return sales.withColumn("revenue", revenue()).filter(is_finite(F.col("revenue")))


def filter_purchases(sales: DataFrame) -> DataFrame:
    """Keep the sales usable for price analysis, excluding returns, free items and null products."""
    return sales.filter(
        F.col("product").isNotNull()
        & (F.col("quantity") > 0)
        & is_positive(F.col("unit_price"))
    )


def monthly_totals(sales: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """Aggregate quantity, revenue and transaction count per category and month.

    No rows are dropped. Sales with an unparseable date are grouped under a null year and month, so they stay
    visible and ``transaction_count`` sums to the input row count.
    """
    return (
        to_totals(sales)
        .groupBy(*CATEGORY_MONTH_KEY, *also_by)
        .agg(*totals_aggregates())
        .select(*TOTALS_COLUMNS, *also_by)
    )


def to_totals(sales: DataFrame) -> DataFrame:
    """Convert each sale to a single-transaction total that :func:`totals_aggregates` can roll up."""
    return with_sale_day(sales).withColumns(
        {
            "total_quantity": F.col("quantity"),
            "total_revenue": revenue(),
            "transaction_count": F.lit(1),
        }
    )


def totals_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll totals up to a coarser grain."""
    return [
        snap_to_zero(F.sum("total_revenue")).alias("total_revenue"),
        F.sum("total_quantity").alias("total_quantity"),
        F.sum("transaction_count").alias("transaction_count"),
    ]


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Sum unrounded ``revenue`` per category and day, over sales with a valid date and finite revenue."""
    return aggregate_by_day(
        filter_valued_sales(sales), ["category"], F.sum("revenue").alias("revenue")
    )


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Roll :func:`daily_revenue` up to category and month, rounded to cents."""
    return (
        daily_revenue(sales)
        .groupBy(CATEGORY_MONTH_KEY)
        .agg(to_cents(F.sum("revenue")).alias("revenue"))
    )


def to_versions(sales: DataFrame) -> DataFrame:
    """Convert uploaded rows to the input schema of :func:`get_latest_versions`, each with a version count of 1."""
    return sales.select(*_SALE_COLUMNS, F.lit(1).cast("long").alias("versions"))


def get_latest_versions(
    versions: DataFrame, partition_columns: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by id, keeping the latest upload and the total ``versions`` count.

    Supports incremental use: passing the output back in with newer rows gives the same result as a full recompute.
    ``partition_columns`` must be determined by the id and are retained. Input partitioned by them is not reshuffled.
    """
    return (
        versions.groupBy(*partition_columns, "id")
        .agg(
            F.max(F.struct(*_VERSION_ORDER)).alias("latest"),
            F.sum("versions").alias("versions"),
        )
        .select(*partition_columns, "id", "latest.*", "versions")
        .select(*_SALE_COLUMNS, "versions", *partition_columns)
    )
