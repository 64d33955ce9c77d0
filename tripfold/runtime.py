"""Helpers for creating Spark sessions and running actions concurrently."""

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Action = Callable[[], object]

# Defaults tuned for this workload; no job depends on them for correctness.
_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this encoding has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Clean up checkpointed intermediate results once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Micro-batches reuse the same generated classes, and evicted classes must be recompiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column expression would slow each micro-batch down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_spark(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library defaults, overridden by ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def with_isolated_session(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Bind a batch or streaming DataFrame to a cloned session, applying ``settings`` only there."""
    spark = df.sparkSession
    view_name = f"handover_{uuid.uuid4().hex}"
    isolated_spark = spark.newSession()
    runtime_overrides = dict(
        spark.conf.getAll.items() - isolated_spark.conf.getAll.items()
    )
    for key, value in (runtime_overrides | dict(settings)).items():
        if isolated_spark.conf.isModifiable(key):
            isolated_spark.conf.set(key, value)
    df.createGlobalTempView(view_name)
    try:
        return isolated_spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(spark: SparkSession, *actions: Action) -> None:
    """Run the actions concurrently so that straggler tasks do not leave the cluster idle.

    Waits for all actions to finish, then raises the first failure in argument order. The actions
    inherit the caller's job group, so stopping a streaming query cancels them.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
