"""CSV exports."""

from pyspark.sql import DataFrame


def write_csv(df: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with CSV files, writing headers, doubling embedded quotes and preserving whitespace."""
    df.write.csv(
        folder,
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
