"""Deterministic random numbers and size-capped training samples for classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.lookups import join_lookup
from tillbook.operators.ordering import top_n_per_group

# Oversample by this factor during the scan, so that selecting the exact sample only needs a small sort.
_OVERSAMPLING_FACTOR = 1.25


def deterministic_uniform(*cols: Column | str) -> Column:
    """Hash the columns to a uniform value in the open interval (0, 1), so that task retries give the same result."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / float(2**52)


def sample_per_label(
    df: DataFrame, label_col: str, text_col: str, sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` distinct texts per non-null label, uniformly across the whole table."""
    label_counts = df.groupBy(label_col).agg(F.count("*").alias("_rows"))
    uniform = deterministic_uniform(text_col)
    oversampled_df = join_lookup(
        df.select(label_col, text_col), label_counts, label_col
    ).filter(uniform * F.col("_rows") < _OVERSAMPLING_FACTOR * sample_size)
    return top_n_per_group(
        oversampled_df.select(label_col, text_col).distinct(),
        [label_col],
        [uniform],
        sample_size,
    ).select(label_col, text_col)
