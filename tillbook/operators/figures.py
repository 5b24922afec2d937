"""Clean and reshape the stored long-format table of trade figures, which enforces no constraints."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.calendar import (
    value_in_month,
    month_label,
    month_index,
    build_monthly_array,
)
from tillbook.functions.numbers import is_finite, is_positive
from tillbook.operators.releases import DEFAULT_CURATION_RULES, to_curated_schema
from tillbook.schemas import (
    CATEGORY_MONTH_KEY,
    FIRST_YEAR,
    LAST_YEAR,
    MONTH_PARTITION_COLUMNS,
)
from tillbook.session import get_shuffle_partitions

_MISSING_CELL = "(NA)"


def has_valid_category_month() -> Column:
    """Return whether a row has a non-null category and a valid month within the published years."""
    return (
        F.col("category").isNotNull()
        & F.col("year").between(FIRST_YEAR, LAST_YEAR)
        & F.col("month").between(1, 12)
    )


def is_valid_figure() -> Column:
    """Return whether a row has a valid category and month, and finite, positive sales."""
    return has_valid_category_month() & is_positive(F.col("sales"))


def get_latest_year(df: DataFrame) -> int | None:
    """Return the latest year with a valid figure, or None if there is none."""
    return df.filter(is_valid_figure()).agg(F.max("year")).first()[0]


def deduplicate_by_max_sales(df: DataFrame) -> DataFrame:
    """Deduplicate by category and month, keeping the maximum sales because the table has no load timestamp."""
    return df.groupBy(CATEGORY_MONTH_KEY).agg(F.max("sales").alias("sales"))


def pivot_figures_by_year(df: DataFrame) -> DataFrame:
    """Pivot rows that pass :func:`is_valid_figure` to one row per category and year, with a 12-element ``sales`` array.

    Missing months are null, and duplicate months keep their maximum value. In this layout, shuffles and joins process
    a twelfth as many rows.
    """
    monthly_sales = build_monthly_array(
        lambda month: F.max(value_in_month(month, F.col("sales")))
    )
    return (
        df.filter(is_valid_figure())
        .groupBy("category", "year")
        .agg(monthly_sales.alias("sales"))
    )


def explode_months(yearly_df: DataFrame, *array_columns: str) -> DataFrame:
    """Explode each yearly row into twelve ``month`` rows, replacing each array column with that month's element."""
    monthly_df = yearly_df.withColumn("month", F.explode(build_monthly_array(F.lit)))
    return monthly_df.withColumns(
        {name: F.element_at(name, F.col("month")) for name in array_columns}
    )


def clean_figures(df: DataFrame) -> DataFrame:
    """Return one positive figure per category and month, with ``month_no``, as input for series reports and models.

    Each category ends up with at most 468 rows, one per published month, which makes it safe to sort or collect a
    series in a single task. The data is repartitioned by category while it still has one row per year, so later windows
    and aggregations by category need no further shuffle. The partition count is explicit because AQE would size the
    partitions by their small byte size rather than by the downstream compute cost.
    """
    monthly_df = explode_months(
        pivot_figures_by_year(df).repartition(
            get_shuffle_partitions(df.sparkSession), "category"
        ),
        "sales",
    )
    return monthly_df.filter(F.col("sales").isNotNull()).select(
        *CATEGORY_MONTH_KEY, "sales", month_index().alias("month_no")
    )


def collect_series(figures_df: DataFrame) -> DataFrame:
    """Collect :func:`clean_figures` output into per-category ``month_no`` and ``sales`` arrays, sorted by month."""
    points = F.sort_array(F.collect_list(F.struct("month_no", "sales"))).alias("points")
    return (
        figures_df.groupBy("category")
        .agg(points)
        .select("category", "points.month_no", "points.sales")
    )


def finite_figures(df: DataFrame) -> DataFrame:
    """Return the maximum finite sales per category and month, without range validation."""
    return deduplicate_by_max_sales(
        df.dropna(subset=CATEGORY_MONTH_KEY).filter(is_finite(F.col("sales")))
    )


def repair_figures(df: DataFrame) -> DataFrame:
    """Deduplicate by category and month, rebuild ``date``, count the ``copies`` and flag ``conflicting`` values."""
    return (
        df.filter(has_valid_category_month() & is_finite(F.col("sales")))
        .groupBy(CATEGORY_MONTH_KEY)
        .agg(
            F.max("sales").alias("sales"),
            month_label().alias("date"),
            F.count("*").alias("copies"),
            (F.min("sales") != F.max("sales")).alias("conflicting"),
        )
    )


def restated_year(df: DataFrame, year: int) -> DataFrame:
    """Reapply curation to one year: drop invalid or out-of-range rows and deduplicate by category and month."""
    is_valid = (
        F.col("category").isNotNull()
        & F.col("month").between(1, 12)
        & DEFAULT_CURATION_RULES.allows_sales(F.col("sales"))
    )
    return to_curated_schema(
        deduplicate_by_max_sales(df.filter((F.col("year") == year) & is_valid))
    )


def summarize_month_partitions(df: DataFrame) -> DataFrame:
    """Return the row count, distinct category count and total sales of each year/month partition."""
    return df.groupBy(MONTH_PARTITION_COLUMNS).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("category").alias("categories"),
        F.sum("sales").alias("total_sales"),
    )


def format_wide_lines(yearly_df: DataFrame) -> DataFrame:
    """Format each :func:`pivot_figures_by_year` row as a release-format ``line``: the year and twelve integers."""
    rounded_sales = F.transform("sales", lambda sales: F.round(sales))
    cells = F.transform(
        rounded_sales,
        lambda value: F.when(value.isNull(), _MISSING_CELL).otherwise(
            _format_whole_number(value)
        ),
    )
    months_filled = F.size(F.array_compact("sales")).alias("months_filled")
    return yearly_df.select(
        "category", "year", months_filled, F.concat_ws(" ", "year", cells).alias("line")
    )


def format_titled_tables(lines_df: DataFrame) -> DataFrame:
    """Render :func:`format_wide_lines` output as text: a JSON title per category, then its lines in year order."""
    title = F.to_json(F.struct("category"))
    is_first = F.row_number().over(Window.partitionBy("category").orderBy("year")) == 1
    text = F.concat_ws("\n", F.when(is_first, title), "line")
    return (
        lines_df.withColumn("text", text)
        .sortWithinPartitions("category", "year")
        .select("text")
    )


def _format_whole_number(value: Column) -> Column:
    return F.when(value < 1e18, value.cast("long").cast("string")).otherwise(
        F.format_string("%.0f", value)
    )
