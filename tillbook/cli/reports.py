"""The query command and the shared helper for printing or saving results."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.queries.registry import all_queries


def query(
    spark: SparkSession, name: str, data_dir: str, save: str | None = None
) -> None:
    """Run a registered query by name against a directory of tables."""
    show_or_save(all_queries()[name](spark, data_dir), save)


def show_or_save(df: DataFrame, output_dir: str | None) -> None:
    """Write all rows as Parquet to ``output_dir``, which must not exist yet. If it is unset, print the first rows."""
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show()


COMMANDS = (query,)
