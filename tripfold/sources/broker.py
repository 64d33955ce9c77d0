"""Kafka streaming source, and a heartbeat that advances time when the feed is idle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfold.settings import get_max_batch_rows

# Kafka header that carries a copy of the payload's timestamp.
TIME_HEADER = "ts"

# Column present only in partitioned feeds. Arrival order is guaranteed within each partition.
PARTITION = "partition"

_MAX_PARTITIONS = 1 << 16


def subscribe(
    spark: SparkSession, servers: str, topic: str, **options: str
) -> DataFrame:
    """Read a Kafka topic as a message stream. Requires the ``spark-sql-kafka-0-10`` package.

    The topic should timestamp records with the broker's append time (``LogAppendTime``).
    """
    kafka_options = build_kafka_options(spark, servers, topic, **options)
    return kafka_records_to_messages(
        spark.readStream.format("kafka").options(**kafka_options).load()
    )


def build_kafka_options(
    spark: SparkSession, servers: str, topic: str, **options: str
) -> dict[str, str]:
    """Build Kafka source options, defaulting to the earliest offsets and a bounded batch size."""
    defaults = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "includeHeaders": "true",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(get_max_batch_rows(spark)),
    }
    overridden = {name.lower() for name in options}
    return {
        name: value
        for name, value in defaults.items()
        if name.lower() not in overridden
    } | options


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert one topic's Kafka records to messages, deriving IDs from offset and partition."""
    arrival_seq = F.col("offset") * _MAX_PARTITIONS + F.col(PARTITION)
    time_headers = F.filter("headers", lambda header: header["key"] == TIME_HEADER)
    return records.select(
        arrival_seq.alias("arrival_seq"),
        arrival_seq.alias("message_id"),
        F.col("timestamp").alias("publish_time"),
        F.try_element_at(time_headers, F.lit(-1))["value"]
        .cast("string")
        .alias("ts_attribute"),
        F.col("value").cast("string").alias("payload"),
        PARTITION,
    )


def with_heartbeat(deliveries: DataFrame) -> DataFrame:
    """Add one heartbeat row per second, with only ``publish_time`` set (to the current time).

    Spark runs no micro-batch without input, so sessions would never time out on an idle feed.
    """
    heartbeats = (
        deliveries.sparkSession.readStream.format("rate")
        .option("numPartitions", 1)
        .load()
    )
    heartbeats = heartbeats.select(F.col("timestamp").alias("publish_time"))
    return deliveries.unionByName(heartbeats, allowMissingColumns=True)


def is_delivery() -> Column:
    """Return a predicate that is true for feed rows and false for heartbeats."""
    return F.col("arrival_seq").isNotNull()
