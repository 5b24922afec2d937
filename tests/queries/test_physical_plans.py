"""Physical plan checks for performance problems that run times on small tables would not reveal."""

import re

import pytest

from tests.support.compare import assert_matches_sql, get_final_plan
from tillbook.operators.lookups import BROADCAST_BYTES_KEY
from tillbook.queries import (
    messages,
    releases,
    revenue,
    revenue_sql,
    series,
    uploads,
    uploads_sql,
)
from tillbook.queries.registry import all_queries
from tillbook.schemas import TEXT_LINES
from tillbook.session import using_settings

REPORT_QUERIES = [
    query
    for query in all_queries().values()
    if query.__module__ in (revenue.__name__, series.__name__)
]


@pytest.mark.parametrize("report", REPORT_QUERIES)
def test_reports_avoid_python_udfs_cross_joins_and_single_partition_stages(
    spark, small_dir, report
):
    plan = get_final_plan(report(spark, small_dir))
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_figure_range_filters_are_pushed_down_to_scan(spark, small_dir):
    with using_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        pushed_filters = get_final_plan(
            series.series_gap_fill(spark, small_dir)
        ).partition("PushedFilters")[2]
    assert (
        "GreaterThanOrEqual(year,1992)" in pushed_filters
        and "GreaterThan(sales,0.0)" in pushed_filters
    )


@pytest.mark.parametrize(
    ("query", "parse"),
    [
        (messages.json_parse_filter, "from_json(StructField(year"),
        (releases.survey_wide_parse, "split(line"),
        (uploads.uploads_union_by_name, "split(line"),
    ],
)
def test_raw_input_is_parsed_once_without_shuffle(spark, small_dir, query, parse):
    plan = get_final_plan(query(spark, small_dir))
    assert plan.count(parse) == 1
    assert "ShuffleQueryStage" not in plan


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (uploads.uploads_to_processed, uploads_sql.UPLOADS_TO_PROCESSED),
        (revenue.price_outliers, revenue_sql.PRICE_OUTLIERS),
    ],
    ids=["uploads", "outliers"],
)
def test_results_match_reference_sql_with_broadcast_disabled(
    spark, awkward_dir, query, sql
):
    with using_settings(
        spark, {BROADCAST_BYTES_KEY: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)
