"""Apply a Python function to a text column using a batched Arrow UDF."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Maximum number of rows in a batch that are held as Python objects at once.
_SLICE_ROWS = 256
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size() -> None:
    """Limit the active session's Arrow batches to about 2 MB, unless already configured. Results are unaffected.

    Each task holds several copies of a batch off-heap, which uses too much memory at Spark's default batch size.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONF_KEY, "2m")


def apply_text_udf(
    func_factory: Callable[[], Callable],
    result_type: str,
    text_col: str,
    *extra_cols: str
) -> Column:
    """Evaluate ``func_factory()(text, *extras)`` on each row. The factory runs once per task; null text is treated as empty."""
    configure_arrow_batch_size()
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            for start in range(0, len(batch), _SLICE_ROWS):
                texts, *extra_arrays = batch.slice(start, _SLICE_ROWS).flatten()
                results = map(
                    func,
                    decode_texts(texts),
                    *(values.to_pylist() for values in extra_arrays)
                )
                yield pa.array(list(results), arrow_type)

    return apply(F.struct(text_col, *extra_cols))


def decode_texts(texts: pa.Array | pa.ChunkedArray) -> Iterator[str]:
    """Decode texts lazily. Nulls become empty strings, and invalid UTF-8 bytes become replacement characters."""
    return (
        (text.as_py() or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary())
    )
