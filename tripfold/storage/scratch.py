"""Checkpointing and caching of intermediate results, resilient to executor loss."""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfold.settings import CHECKPOINT_DIR
from tripfold.storage.paths import StagingPath

MAX_BROADCAST_ROWS = 1_000_000


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """An unused folder under ``spark.checkpoint.dir``, which every executor can reach."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_workspace(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new scratch directory that is deleted when the context exits."""
    scratch_dir = StagingPath(spark, new_scratch_dir(spark, purpose))
    try:
        yield str(scratch_dir)
    finally:
        scratch_dir.discard()


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to a reliable checkpoint so that it can be reused.

    Unlike a cache, a checkpoint survives executor loss and later changes to the source tables.
    """
    spark = rows.sparkSession
    checkpoint_dir = _get_checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialise the DataFrame and add a broadcast hint if it is within the row limit.

    Only the row count is checked, so the input should have just a few fixed-width columns.
    """
    rows = materialise(rows)
    return F.broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame until the context exits. Blocks on a lost executor are recomputed.

    Populate the cache with one action before running others concurrently, or each recomputes it.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def caching() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that eagerly caches DataFrames until the context exits.

    Use it instead of :func:`materialise` in long-running jobs, as it leaves no checkpoint files.
    """
    with ExitStack() as stack:

        def cache_eagerly(rows: DataFrame) -> DataFrame:
            stack.enter_context(cached(rows)).count()
            return rows

        yield cache_eagerly


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    temp_dir = tempfile.TemporaryDirectory(
        prefix="tripfold-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()
