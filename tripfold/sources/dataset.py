"""Readers for a dataset: a directory with one ``<name>.parquet`` table per name listed below."""

from pyspark.sql import DataFrame, SparkSession

from tripfold.schemas import (
    DELIVERED_EVENT_SCHEMA,
    EVENT_SCHEMA,
    MESSAGE_SCHEMA,
    MESSAGE_PARTITION_SCHEMA,
    SAVED_RIDE_SCHEMA,
    SUMMARY_SCHEMA,
    USER_EVENT_SCHEMA,
)
from tripfold.sources.feeds import create_file_stream_reader

TABLE_SCHEMAS = {
    "ride_messages": MESSAGE_SCHEMA,
    "message_partitions": MESSAGE_PARTITION_SCHEMA,
    "ride_events": DELIVERED_EVENT_SCHEMA,
    "ride_archive": EVENT_SCHEMA,
    "session_history": SUMMARY_SCHEMA,
    "open_rides": SAVED_RIDE_SCHEMA,
    "events": USER_EVENT_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table with its declared schema. Timestamps without a time zone are UTC."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int = 64 << 30
) -> DataFrame:
    """Stream a table's files in arbitrary order, for jobs that do not depend on ordering."""
    # The braces make the path a glob, which matches either a single file or a directory.
    return (
        create_file_stream_reader(spark, TABLE_SCHEMAS[name])
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(f"{data_dir}/{{{name}}}.parquet")
    )
