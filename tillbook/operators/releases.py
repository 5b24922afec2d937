"""Parse and curate trade figure releases: text files with a year and twelve monthly values per line.

Files are stored at ``.../ingest_date=DAY/CATEGORY.csv`` or ``.txt``. Each release contains a series' history with some
values revised. Data lines are interleaved with titles, notes and tables of seasonal factors.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.functions.calendar import exact_date, month_label
from tillbook.functions.columns import evaluate_once, first_matching_rule
from tillbook.functions.numbers import decimal_number
from tillbook.functions.paths import file_name, folder_name
from tillbook.schemas import (
    CATEGORY_MONTH_KEY,
    FIRST_YEAR,
    LAST_YEAR,
    SALES_CEILING,
    SALES_FLOOR,
)

SUFFIXES = ("csv", "txt")
MONTH_COLUMNS = [f"m{month:02d}" for month in range(1, 13)]

_PARTITION_PREFIX = "ingest_date="
_LINE_FIELDS = ("origin", "ingest_date", "sales")


@dataclass(frozen=True)
class CurationRules:
    """Validation rules that determine which values in the release files are curated.

    Lower ``min_months`` to keep incomplete years. Set ``category`` to assign all files to one series instead of
    deriving the category from each file name.
    """

    min_months: int = 12
    first_year: int = FIRST_YEAR
    last_year: int = LAST_YEAR
    sales_floor: float = SALES_FLOOR
    sales_ceiling: float = SALES_CEILING
    category: str | None = None

    def allows_year(self, year: Column) -> Column:
        """Check that ``year`` is between ``first_year`` and ``last_year``, inclusive."""
        return year.between(self.first_year, self.last_year)

    def allows_sales(self, sales: Column) -> Column:
        """Check that ``sales`` is between ``sales_floor`` and ``sales_ceiling``, exclusive."""
        return (sales > self.sales_floor) & (sales < self.sales_ceiling)


DEFAULT_CURATION_RULES = CurationRules()


def extract_ingest_date(path: Column) -> Column:
    """Return the partition date from a file path, or null if the file is not in a valid date partition."""
    folder = folder_name(path)
    return F.when(
        folder.startswith(_PARTITION_PREFIX),
        exact_date(F.substr(folder, F.lit(len(_PARTITION_PREFIX) + 1))),
    )


def extract_category(path: Column) -> Column:
    """Return a data file's name without its extension, or null for any other file."""
    name = file_name(path)
    suffix = F.substring_index(path, ".", -1)
    stem_length = F.length(name) - F.length(suffix) - 1
    return F.when(suffix.isin(*SUFFIXES) & (stem_length > 0), F.left(name, stem_length))


def year_lines(lines: DataFrame, min_months: int = 12) -> DataFrame:
    """Keep lines that start with a four-digit year, adding ``ingest_date``, ``category``, ``year`` and ``cells``.

    ``cells`` holds up to twelve tokens after the year. Lines with fewer than ``min_months`` such tokens are dropped.
    """
    tokens = F.col("tokens")
    return (
        _filter_partitioned_files(lines.filter(F.col("line").rlike(r"^\s*+[0-9]{4}\s")))
        .filter(F.col("category").isNotNull())
        .withColumn(
            "tokens", evaluate_once(F.array_remove(F.split("line", r"\s+"), ""))
        )
        .filter(F.size(tokens) > min_months)
        .withColumns({"year": tokens[0].cast("int"), "cells": F.slice(tokens, 2, 12)})
        .drop("tokens")
    )


def parse_wide_table(lines: DataFrame) -> DataFrame:
    """Parse each complete year line into its source metadata and the string columns ``m01`` to ``m12``."""
    month_cols = [
        F.col("cells")[index].alias(name) for index, name in enumerate(MONTH_COLUMNS)
    ]
    return year_lines(lines).select(
        "file_path", "line_no", "ingest_date", "category", "year", *month_cols
    )


def unpivot_months(wide_df: DataFrame, value_name: str) -> DataFrame:
    """Unpivot ``m01`` to ``m12`` into a ``month`` column and a ``value_name`` column, dropping null values."""
    missing_cols = [name for name in MONTH_COLUMNS if name not in wide_df.columns]
    if missing_cols:
        raise ValueError(
            f"a wide table needs a column for every month, but lacks {', '.join(missing_cols)}"
        )
    return (
        wide_df.select(
            *wide_df.drop(*MONTH_COLUMNS).columns,
            F.posexplode(F.array(*MONTH_COLUMNS)).alias("month", value_name),
        )
        .filter(F.col(value_name).isNotNull())
        .withColumn("month", F.col("month") + 1)
    )


def validate_cells(
    lines: DataFrame, rules: CurationRules = DEFAULT_CURATION_RULES
) -> DataFrame:
    """Return one row per cell of each year line, with a ``verdict`` of ``ok`` or the first curation rule it fails."""
    sales = F.col("sales")
    verdict = first_matching_rule(
        {
            "bad_year": ~rules.allows_year(F.col("year")),
            "not_a_number": sales.isNull(),
            "too_small": sales <= rules.sales_floor,
            "too_large": sales >= rules.sales_ceiling,
            "short_year": F.col("months") < rules.min_months,
        }
    ).otherwise("ok")
    return (
        year_lines(lines, min_months=1)
        .withColumn("months", F.size("cells"))
        .select("*", F.posexplode("cells").alias("index", "cell"))
        .withColumns(
            {"month": F.col("index") + 1, "sales": decimal_number(F.col("cell"))}
        )
        .select(
            "file_path",
            "line_no",
            "month",
            "category",
            "year",
            "cell",
            sales,
            verdict.alias("verdict"),
        )
    )


def parse_valid_values(
    lines: DataFrame, rules: CurationRules = DEFAULT_CURATION_RULES
) -> DataFrame:
    """Parse the year lines that pass the rules into a ``sales`` array of monthly values, with null for invalid cells.

    ``origin`` is a string key that sorts by ingest date, file path and line text. When several lines have a value for
    the same month, the one with the greatest ``origin`` takes precedence.
    """
    category = (
        F.col("category")
        if rules.category is None
        else F.lit(rules.category).alias("category")
    )
    origin = F.concat_ws("\0", "ingest_date", "file_path", "line").alias("origin")
    parsed_cells = F.transform("cells", decimal_number)
    sales = evaluate_once(
        F.transform(
            parsed_cells, lambda value: F.when(rules.allows_sales(value), value)
        )
    )
    valid_df = year_lines(lines, rules.min_months).filter(
        rules.allows_year(F.col("year"))
    )
    return valid_df.select(
        category, "year", origin, "ingest_date", sales.alias("sales")
    )


def select_candidate_lines(values_df: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Deduplicate :func:`parse_valid_values` output by category, year and set of non-null months.

    The line with the greatest ``origin`` is kept, using partial aggregation before the shuffle. A year usually retains
    one or two lines, and never more than one per distinct set of months.
    """
    grouped = values_df.groupBy(
        "category", "year", *per, F.transform("sales", F.isnotnull).alias("months")
    )
    return grouped.agg(F.max(F.struct(*_LINE_FIELDS)).alias("line")).select(
        "category", "year", "line.*"
    )


def select_latest_cells(
    values_df: DataFrame, per: Sequence[str] = (), known_df: DataFrame | None = None
) -> DataFrame:
    """Return the latest non-null ``sales`` for each category and month in :func:`parse_valid_values` output.

    Each year's lines are ranked once, and each month uses the first line that has a value for it. ``ingest_date`` and
    ``line_hash`` identify that line.

    If ``known_df`` is given, its lines are ranked together with the new ones. Only months whose latest value comes from
    a new line are returned, with the previous value in ``known_sales``. Neither input is deduplicated in this case, so
    both must come from :func:`select_candidate_lines`.
    """
    if known_df is None:
        lines = select_candidate_lines(values_df, per)
        fields = _LINE_FIELDS
    else:
        lines = values_df.withColumn("is_known", F.lit(False)).unionByName(
            known_df.withColumn("is_known", F.lit(True))
        )
        fields = (*_LINE_FIELDS, "is_known")
    ranked_lines = F.sort_array(
        F.collect_list(F.struct(*fields, line_hash())), asc=False
    ).alias("lines")
    yearly_df = lines.groupBy("category", "year", *per).agg(ranked_lines)
    index = F.col("month") - 1
    cells_df = (
        yearly_df.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .select(
            *CATEGORY_MONTH_KEY,
            "lines",
            F.inline(_first_with_value(F.col("lines"), index)),
        )
        .select(
            *CATEGORY_MONTH_KEY,
            "lines",
            F.get("sales", index).alias("sales"),
            "ingest_date",
            "line_hash",
        )
    )
    if known_df is not None:
        known_lines = F.filter("lines", lambda line: line.is_known)
        known_sales = F.get(
            F.get(_first_with_value(known_lines, index), 0).sales, index
        )
        is_new = ~F.array_contains(known_lines.line_hash, F.col("line_hash"))
        cells_df = cells_df.filter(is_new).withColumn("known_sales", known_sales)
    return cells_df.drop("lines")


def line_hash() -> Column:
    """Hash ``origin`` into a compact identifier for a line within its category and year."""
    return F.xxhash64("origin").alias("line_hash")


def to_curated_schema(figures: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the curated table's columns, deriving ``date`` from the year and month."""
    return figures.select(
        "category", "sales", month_label().alias("date"), "year", "month", *extra_cols
    )


def revision_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each figure, with release dates as ``valid_from`` and ``valid_to``."""
    return (
        _release_values(lines)
        .filter(~F.col("sales").eqNullSafe(F.col("last_sales")))
        .select(
            *CATEGORY_MONTH_KEY,
            F.row_number().over(_release_window()).alias("version"),
            "sales",
            F.col("ingest_date").alias("valid_from"),
            F.lead("ingest_date").over(_release_window()).alias("valid_to"),
        )
    )


def figures_as_of(history: DataFrame, as_of_date: date) -> DataFrame:
    """Return a snapshot of the curated table at the end of ``as_of_date``, from :func:`revision_history` output."""
    is_effective = (F.col("valid_from") <= as_of_date) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > as_of_date)
    )
    return to_curated_schema(history.filter(is_effective), "version")


def diff_releases(lines: DataFrame) -> DataFrame:
    """Count the months added, withdrawn, revised and unchanged since the previous release, per series and release.

    Months are grouped by the release in which they were last seen. The withdrawn count is the previous release's total
    minus the months carried over, which avoids a self-join.
    """
    months = F.col("months")
    is_changed = F.col("sales") != F.col("last_sales")
    revised = F.col("revised")
    carried = F.col("carried")
    series_window = Window.partitionBy("category").orderBy(F.unix_date("ingest_date"))
    in_previous_release = F.col("last_seen") == F.col("previous_date")
    return (
        _release_values(lines)
        .groupBy("category", "ingest_date", "last_seen")
        .agg(
            F.count("*").alias("months"),
            F.count_if(is_changed).alias("revised"),
            F.max(
                F.when(is_changed, F.abs(F.col("sales") - F.col("last_sales")))
            ).alias("revision"),
        )
        .withColumn(
            "previous_date",
            F.max("ingest_date").over(
                series_window.rangeBetween(Window.unboundedPreceding, -1)
            ),
        )
        .groupBy("category", "ingest_date", "previous_date")
        .agg(
            F.sum(months).alias("months"),
            F.sum(F.when(in_previous_release, months).otherwise(0)).alias("carried"),
            F.sum(F.when(in_previous_release, revised).otherwise(0)).alias("revised"),
            F.max(F.when(in_previous_release, F.col("revision"))).alias(
                "largest_revision"
            ),
        )
        .select(
            "category",
            "ingest_date",
            "previous_date",
            (months - carried).alias("added"),
            (F.lag(months, default=0).over(series_window) - carried).alias("withdrawn"),
            revised,
            (carried - revised).alias("unchanged"),
            "largest_revision",
        )
    )


def summarize_raw_partitions(lines: DataFrame) -> DataFrame:
    """Count the files, series, lines and bytes in each raw ``ingest_date`` partition."""
    is_data_file = F.col("category").isNotNull()
    file_stats = lines.groupBy("file_path").agg(
        F.count("*").alias("line_count"),
        F.sum(F.octet_length("line") + 1).alias("byte_count"),
    )
    return (
        _filter_partitioned_files(file_stats)
        .groupBy("ingest_date")
        .agg(
            F.count_if(is_data_file).alias("data_files"),
            F.count_if(~is_data_file).alias("other_files"),
            F.count_distinct("category").alias("categories"),
            *(
                F.sum(F.when(is_data_file, F.col(name)).otherwise(0)).alias(name)
                for name in ("line_count", "byte_count")
            ),
        )
    )


def _filter_partitioned_files(df: DataFrame) -> DataFrame:
    """Keep rows from files in a date partition, adding ``ingest_date`` and ``category`` from the file path."""
    path = F.col("file_path")
    path_fields = F.struct(
        extract_ingest_date(path).alias("ingest_date"),
        extract_category(path).alias("category"),
    )
    parsed_df = df.withColumn("origin", evaluate_once(path_fields)).select(
        *df.columns, "origin.*"
    )
    return parsed_df.filter(F.col("ingest_date").isNotNull())


def _first_with_value(lines: Column, index: Column) -> Column:
    """Return an array holding the first line with non-null sales at ``index``, or an empty array if there is none."""
    return F.slice(
        F.filter(lines, lambda line: F.isnotnull(F.get(line.sales, index))), 1, 1
    )


def _release_window() -> WindowSpec:
    return Window.partitionBy(CATEGORY_MONTH_KEY).orderBy("ingest_date")


def _release_values(lines: DataFrame) -> DataFrame:
    """Return each release's monthly values, with the date and value of the last earlier release to have that month."""
    return select_latest_cells(
        parse_valid_values(lines), per=["ingest_date"]
    ).withColumns(
        {
            "last_seen": F.lag("ingest_date").over(_release_window()),
            "last_sales": F.lag("sales").over(_release_window()),
        }
    )
