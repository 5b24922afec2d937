"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillbook.storage.folders import DirectoryManager

SCRATCH_DIR_CONF_KEY = "spark.checkpoint.dir"

_temp_dir_manager: ContextVar[DirectoryManager | None] = ContextVar(
    "temporary", default=None
)


def allocate_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that all executors can access."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage. The result is on shared storage and survives executor loss."""
    spark = rows.sparkSession
    dir_manager = _temp_dir_manager.get()
    path = (
        f"{dir_manager.parent}/{dir_manager.new_name()}"
        if dir_manager
        else allocate_scratch_dir(spark, "rows")
    )
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_copies(spark: SparkSession) -> Iterator[None]:
    """On exit, delete what :func:`materialize` wrote within the block. Streams need this after every micro-batch."""
    dir_manager = DirectoryManager(spark, _get_scratch_root(spark))
    token = _temp_dir_manager.set(dir_manager)
    try:
        yield
    finally:
        _temp_dir_manager.reset(token)
        dir_manager.remove_all()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a block. Lost partitions are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(SCRATCH_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SCRATCH_DIR_CONF_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/tillbook"
