"""SparkSession creation and configuration helpers."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # By default each month partition is listed in its own task, and the task overhead outweighs the listing.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# Memory that Spark reserves for internal use in every JVM heap.
_RESERVED_MEMORY_BYTES = 300 * 1024**2


def build_session(
    app_name: str = "tillbook",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. Results don't depend on them, so any session works."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_task_memory_bytes(spark: SparkSession) -> int:
    """Return the execution memory in bytes available to a task for joins and sorts when all executor cores are busy.

    On a cluster, assumes one core per executor unless ``spark.executor.cores`` is set.
    """
    sc = spark.sparkContext
    get_conf = spark.sparkContext.getConf().get
    if sc.master.partition("[")[0] == "local":
        heap_size = get_conf("spark.driver.memory", "1g")
        cores = sc.defaultParallelism
    else:
        heap_size = get_conf("spark.executor.memory", "1g")
        cores = int(get_conf("spark.executor.cores", "1"))
    amount, unit = re.match(r"(\d+)([bkmgt]?)", heap_size.strip().lower()).groups()
    usable_bytes = (
        int(amount) * 1024 ** "bkmgt".index(unit or "m") - _RESERVED_MEMORY_BYTES
    )
    return int(usable_bytes * float(get_conf("spark.memory.fraction", "0.6")) / cores)


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Streaming queries started inside the block keep the overrides."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
