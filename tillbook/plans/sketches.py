"""Persisted sketches for estimating distinct products sold over any period without rescanning the sales."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.estimates import SKETCH_AGGREGATION_CONF, build_product_sketches
from tillbook.session import using_settings
from tillbook.sinks.parquet import write_parquet
from tillbook.sources.tables import read_parquet

_SKETCH_SCHEMA = (
    "category string, year int, month int, sale_count bigint, sketch binary"
)


def store_product_sketches(sales: DataFrame, folder: str) -> int:
    """Overwrite the folder with one sketch per category and month, and return the number of sketches written."""
    with using_settings(sales.sparkSession, SKETCH_AGGREGATION_CONF):
        return write_parquet(build_product_sketches(sales), folder)


def read_product_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored sketches in the schema expected by :func:`tillbook.operators.estimates.distinct_products`."""
    return read_parquet(spark, folder, _SKETCH_SCHEMA)
