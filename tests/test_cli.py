"""End-to-end tests that chain CLI commands as a scheduler would."""

from datetime import timedelta
from pathlib import Path

import pytest

from tests.support.compare import collect_sorted
from tests.support.tables import (
    BASE_TIME,
    downloads,
    make_df,
    make_message,
    write_files,
    make_year_line,
)
from tillbook.cli import build_parser, main
from tillbook.operators.downloads import RAW_PREFIX
from tillbook.queries.registry import all_queries
from tillbook.schemas import (
    FIGURES_SCHEMA,
    SALE_TRANSACTIONS,
    SERIES_HIERARCHY_SCHEMA,
    TOPIC_MESSAGES_SCHEMA,
)
from tillbook.sources.topics import KafkaTopic
from tillbook.storage.scratch import SCRATCH_DIR_CONF_KEY
from tillbook.streaming.compaction import read_compacted


def run(*arguments: object) -> int:
    return main([str(argument) for argument in arguments])


def append_rows(path: Path, schema: str, *rows: tuple) -> Path:
    make_df(schema, list(rows)).write.parquet(str(path), mode="append")
    return path


@pytest.fixture
def saved(spark):
    """Return a function that reads the given columns of a Parquet directory as sorted tuples."""
    return lambda path, *columns: collect_sorted(
        spark.read.parquet(str(path)), *columns
    )


def test_pipeline_from_downloads_through_topic_to_compacted_table(
    spark, tmp_path, table
):
    names = (
        "attempts",
        "lake",
        "curated",
        "topic",
        "streamed",
        "compacted",
        "backfill",
        "arrived",
    )
    attempts, lake, curated, topic, streamed, compacted, backfill, arrived = (
        tmp_path / name for name in names
    )
    downloads(
        (1, "toys", 200, make_year_line(2024, 2500, rest=0)), (1, "tea", 503, None)
    ).write.parquet(str(attempts))

    assert run("land", attempts, lake) == 1
    assert (
        run("curate", lake / RAW_PREFIX, curated, f"{table.database}.{table.table}")
        == 0
    )
    assert run("merge-release", lake / RAW_PREFIX, "2026-03-01", curated) == 0
    state_dirs = [tmp_path / "arrival_state", tmp_path / "arrival_checkpoint"]
    assert (
        run(
            "curate-on-arrival",
            lake / RAW_PREFIX,
            arrived,
            f"{table.database}.arrived",
            *state_dirs,
        )
        == 0
    )
    assert run("publish", curated, topic) == 0
    assert (
        run("stream", topic, streamed, tmp_path / "checkpoint", "--start", "earliest")
        == 0
    )
    assert run("compact", streamed, compacted) == 0
    assert run("backfill", topic, backfill) == 0

    output_dfs = [
        read_compacted(spark, str(compacted)),
        spark.read.parquet(str(backfill)),
    ]
    for figures_df in (*output_dfs, spark.table(f"{table.database}.arrived")):
        assert collect_sorted(figures_df, "category", "sales", "date") == [
            ("toys", 2500, "2024-01-01")
        ]


def test_daily_run_and_table_maintenance_commands(spark, tmp_path, table, saved):
    attempts, lake, curated = (
        tmp_path / name for name in ("attempts", "lake", "curated")
    )
    downloads((1, "toys", 200, make_year_line(2024, 2500, rest=0))).write.parquet(
        str(attempts)
    )
    raw, database = lake / RAW_PREFIX, table.database

    assert run("daily-run", attempts, lake, curated, f"{database}.figures") == 0
    assert run("restate-year", curated, 2024) == 0
    assert run("create-views", curated, f"{database}.figures") == 0
    assert run("crawl", curated, f"{database}.crawled") == 0
    assert run("store-history", raw, f"{database}.history", tmp_path / "tables") == 0
    for name in ("retail_sales_monthly", "crawled", "history"):
        assert collect_sorted(
            spark.table(f"{database}.{name}"), "category", "month", "sales"
        ) == [("toys", 1, 2500)]

    assert (
        run("crawl-raw", raw, f"{database}.landed", "--save", tmp_path / "dates") == 0
    )
    assert saved(tmp_path / "dates", "data_files", "line_count") == [(1, 1)]
    assert run("check-cells", raw, tmp_path / "cells") == 0
    assert saved(tmp_path / "cells", "verdict") == [("ok",)] + [("too_small",)] * 11
    assert (
        run(
            "curate",
            raw,
            tmp_path / "renamed",
            f"{database}.renamed",
            "--category",
            "all",
        )
        == 0
    )
    assert saved(tmp_path / "renamed", "category") == [("all",)]
    assert run("export-text", curated, tmp_path / "text") == 0
    assert make_year_line(2024, 2500, rest="(NA)") in "".join(
        file.read_text() for file in tmp_path.glob("text/*.txt")
    )


def test_upload_pipeline_exports_same_tiles_from_both_backends(spark, tmp_path, table):
    uploads = write_files(
        tmp_path / "raw", {"a.csv": "category,quantity,unit_price\nToys,2,1.5\n"}
    )
    processed = tmp_path / "processed"
    warehouse = tmp_path / "warehouse"
    database = table.database
    assert run("process-uploads", uploads, processed) == 0
    assert (
        run("export-tiles", processed, f"{database}.processed", tmp_path / "tiles") == 0
    )
    assert run("load-warehouse", processed, warehouse) == 0
    assert run("export-mart-tiles", warehouse, tmp_path / "mart_tiles") == 0
    for export_dir in ("tiles", "mart_tiles"):
        (export_file,) = (tmp_path / export_dir / "by_category").glob("*.csv")
        assert (
            export_file.read_text() == "position,category,total_revenue\n1,Toys,3.0\n"
        )

    assert (
        run(
            "screen-uploads",
            uploads,
            tmp_path / "records",
            f"{database}.clean",
            f"{database}.bad",
        )
        == 0
    )
    assert collect_sorted(spark.table(f"{database}.bad"), "reason") == [("bad_id",)]
    assert (
        run("sync-columns", uploads, f"{database}.uploads", tmp_path / "uploads") == 0
    )
    assert spark.table(f"{database}.uploads").columns == [
        "category",
        "quantity",
        "unit_price",
    ]


def test_command_cleans_up_scratch_files(spark, tmp_path):
    scratch_dir = Path(spark.conf.get(SCRATCH_DIR_CONF_KEY))
    paths_before = set(scratch_dir.glob("*/*"))
    uploads = write_files(
        tmp_path / "raw", {"a.csv": "category,quantity,unit_price\nToys,2,1.5\n"}
    )
    assert (
        run("sales-flow", uploads, tmp_path / "processed", tmp_path / "warehouse") == 0
    )
    assert set(scratch_dir.glob("*/*")) == paths_before
    assert collect_sorted(spark.table("analytics.fct_sales_by_category")) == [
        ("Toys", 3.0, 2, 1)
    ]


def test_sale_correction_propagates_to_downstream_tables(tmp_path, saved):
    sales = tmp_path / "sales"
    for batch, quantity in enumerate([1, 3]):
        append_rows(
            sales,
            SALE_TRANSACTIONS,
            (
                7,
                "Kite",
                "Toys",
                quantity,
                2.0,
                "2024-01-05",
                BASE_TIME + timedelta(batch),
            ),
        )
        output_dir = tmp_path / str(batch)
        assert (
            run(
                "upsert-sales",
                sales,
                tmp_path / "ledger",
                batch,
                "--save",
                output_dir / "ledger",
            )
            == 0
        )
        assert (
            run(
                "refresh-totals",
                sales,
                tmp_path / "totals",
                "--save",
                output_dir / "totals",
            )
            == 0
        )
        assert (
            run(
                "live-totals",
                sales,
                tmp_path / "live",
                tmp_path / "checkpoint",
                "--save",
                output_dir / "live",
            )
            == 0
        )
    assert saved(output_dir / "ledger", "id", "quantity") == [(7, 3)]
    assert saved(output_dir / "totals", "total_quantity", "change") == [(4, "updated")]
    assert saved(output_dir / "live", "total_quantity") == [(3,)]


def test_multiple_jobs_consume_same_topic(tmp_path, saved):
    messages = [
        make_message(1),
        make_message(2, hours=1, sales=3000),
        make_message(3, year=""),
    ]
    topic = append_rows(tmp_path / "topic", TOPIC_MESSAGES_SCHEMA, *messages)
    figures_dir = append_rows(
        tmp_path / "stored", FIGURES_SCHEMA, ("toys", 1000.0, None, 2023, 1)
    )
    hierarchy_dir = append_rows(
        tmp_path / "tree", SERIES_HIERARCHY_SCHEMA, ("toys", "goods")
    )

    def make_stream_args(name: str) -> list:
        return [tmp_path / name, tmp_path / f"{name}_checkpoint", "--start", "earliest"]

    assert (
        run(
            "stream",
            topic,
            *make_stream_args("figures"),
            "--dead-letters",
            tmp_path / "dead",
        )
        == 0
    )
    assert (
        run("enrich", topic, figures_dir, hierarchy_dir, *make_stream_args("enriched"))
        == 0
    )
    assert (
        run(
            "follow",
            "latest-figures",
            topic,
            *make_stream_args("state"),
            "--save",
            tmp_path / "latest",
        )
        == 0
    )
    assert saved(tmp_path / "figures", "sales") == [(2000,), (3000,)]
    assert saved(tmp_path / "dead", "reason") == [("bad_year",)]
    assert saved(tmp_path / "enriched", "parent_category", "yoy_growth_pct") == [
        ("goods", 100),
        ("goods", 200),
    ]
    assert saved(tmp_path / "latest", "sales", "messages") == [(3000, 2)]


def test_parses_kafka_url_into_servers_topic_and_connector_options():
    url = "kafka://a.example:9092,b.example:9092/figures?maxOffsetsPerTrigger=500"
    parsed = build_parser().parse_args(["backfill", url, "curated"])
    assert parsed.topic == KafkaTopic(
        "a.example:9092,b.example:9092", "figures", {"maxOffsetsPerTrigger": "500"}
    )


def test_queries_can_be_listed_described_and_saved(spark, tmp_path, small_dir, capsys):
    assert run("list") == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
    assert run("describe", "transactions_profile") == 0
    assert "distinct_count" in capsys.readouterr().out
    assert (
        run("query", "transactions_profile", small_dir, "--save", tmp_path / "profile")
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "profile")).count() == 6
