"""Helpers for building DataFrames, data directories and text files from inline test data."""

import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.tables import TABLE_SCHEMAS, get_table_location

BASE_TIME = datetime(2025, 3, 1, 12, tzinfo=UTC)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}


def make_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    arrow_schema = pa.schema(
        (column, _ARROW_TYPES[type_name])
        for column, type_name in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(schema: str, rows: list[tuple]) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(schema, rows))


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            get_table_location(str(data_dir), name),
        )
    return str(data_dir)


def write_files(base_dir: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(text.encode())
    return str(base_dir)


def list_parquet_files(base_dir: Path | str) -> set[str]:
    """Return relative Parquet file paths. Spark never reuses file names, so an unchanged name means no rewrite."""
    return {
        str(path.relative_to(base_dir)) for path in Path(base_dir).rglob("*.parquet")
    }


def make_year_line(
    year: int, *cells: object, rest: object = 2000, gap: str = " "
) -> str:
    """Build a release file line from the year and the given cells, padded to 12 months with ``rest``."""
    return gap.join(map(str, [year, *cells, *[rest] * (12 - len(cells))]))


def make_message(
    offset: int, hours: float = 0, partition: int = 0, **fields: object
) -> tuple:
    """Build a topic record produced ``hours`` after :data:`BASE_TIME`. ``fields`` override the valid default payload."""
    payload = {
        "year": 2024,
        "month": 1,
        "category": "toys",
        "sales": 2000.0,
        "date": "2024-01-01",
        **fields,
    }
    return (
        partition,
        offset,
        BASE_TIME + timedelta(hours=hours),
        json.dumps(payload).encode(),
    )


def downloads(*attempts: tuple) -> DataFrame:
    """Build a DataFrame of download attempts, numbered in order, from (day in March 2026, category, HTTP status, body)."""
    rows = [
        (
            attempt_id,
            date(2026, 3, day),
            category,
            "https://figures.example/",
            status,
            body,
            None,
        )
        for attempt_id, (day, category, status, body) in enumerate(attempts)
    ]
    return make_df(TABLE_SCHEMAS["survey_downloads"], rows)


def sale(
    price: float | None, day: str | None = "2024-01-05", **fields: object
) -> tuple:
    """Build a sale transaction row with the given unit price. ``fields`` override the defaults."""
    defaults = {"id": 1, "product": "Kite", "category": "Toys", "quantity": 1}
    return tuple(
        {
            **defaults,
            "unit_price": price,
            "sale_date": day,
            "uploaded_at": BASE_TIME,
            **fields,
        }.values()
    )


def make_monthly_rows(
    category: str | None, first_year: int, sales: list[float | None]
) -> list[tuple]:
    """Build monthly figure rows for one series, starting in January of ``first_year``. A None value skips that month."""
    months = (
        (first_year + index // 12, index % 12 + 1, value)
        for index, value in enumerate(sales)
    )
    return [
        (category, float(value), None, year, month)
        for year, month, value in months
        if value is not None
    ]
