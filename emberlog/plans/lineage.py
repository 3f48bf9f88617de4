"""Materialization and caching of intermediate results, tolerant of executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from emberlog.session import is_local, session_defaults
from emberlog.storage import WRITE_DEFAULTS, remove_own_folder

# Compression is not worth the cost for a cache that is read only a few times. Also let Spark
# coalesce the cached partitions to suit the data size.
_CACHE_DEFAULTS = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("written_in_scope")


@cache
def _local_scratch_dir() -> str:
    return f"file:{tempfile.mkdtemp(prefix='emberlog-')}"


def scratch_path(spark: SparkSession) -> str:
    """An unused path inside the shared folder named by `spark.checkpoint.dir`."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _local_scratch_dir()
    return f"{root.rstrip('/')}/emberlog-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing `rows` to Parquet in the checkpoint directory and reading it back.

    Unlike `DataFrame.checkpoint`, this preserves column pruning, filter pushdown and size statistics.
    """
    spark = rows.sparkSession
    path = scratch_path(spark)
    with session_defaults(spark, WRITE_DEFAULTS):
        rows.write.parquet(path)
    _scoped_scratch_paths.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that `materialize` wrote within this context."""
    paths: list[str] = []
    token = _scoped_scratch_paths.set(paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in paths:
            remove_own_folder(spark, path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` while the block writes to multiple sinks. Lost partitions are recomputed."""
    with session_defaults(rows.sparkSession, _CACHE_DEFAULTS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
