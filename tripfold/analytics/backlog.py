"""Identify lagging broker partitions, which delay the feed and therefore session timeouts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripfold.functions.times import DAY, MINUTE, period_number, seconds_between
from tripfold.storage.scratch import materialise


def compute_partition_backlog(messages: DataFrame, partitions: DataFrame) -> DataFrame:
    """Count messages published but not yet readable at the end of each minute, per partition.

    Only minutes with at least one published message are reported. ``is_slowest`` marks the
    partitions whose oldest message has waited longest.

    Messages are pre-aggregated by the first and last minute of their wait. These intervals are
    joined to the reported minutes by day, so a bad timestamp years ahead adds negligible cost.
    """
    wait_intervals = materialise(
        messages.select("arrival_seq", "publish_time")
        .join(partitions, "arrival_seq")
        .groupBy(
            "partition_id",
            (period_number("publish_time", MINUTE) + 1).alias("first"),
            period_number("ready_time", MINUTE).alias("last"),
        )
        .agg(F.count("*").alias("messages"), F.min("publish_time").alias("oldest"))
    )
    first_minute = F.col("first")
    last_minute = F.col("last")
    minutes_by_day = wait_intervals.groupBy(_day(first_minute).alias("day")).agg(
        F.collect_set(first_minute).alias("minutes")
    )
    capped_last_minute = F.least(
        last_minute, wait_intervals.agg(F.max(first_minute)).scalar()
    )
    backlog_minutes = F.filter(
        "minutes", lambda minute: minute.between(first_minute, last_minute)
    )
    backlog = (
        wait_intervals.filter(first_minute <= last_minute)
        .withColumn("last", capped_last_minute)
        .withColumn("day", F.explode(F.sequence(_day(first_minute), _day(last_minute))))
        .join(minutes_by_day, "day")
        .withColumn("minute", F.explode(backlog_minutes))
        .groupBy(
            F.timestamp_seconds(F.col("minute") * MINUTE).alias("minute_end"),
            "partition_id",
        )
        .agg(
            F.sum("messages").alias("waiting_messages"), F.min("oldest").alias("oldest")
        )
    )
    is_slowest = F.col("oldest") == F.min("oldest").over(
        Window.partitionBy("minute_end")
    )
    return backlog.withColumns(
        {
            "oldest_wait_seconds": seconds_between("oldest", "minute_end"),
            "is_slowest": is_slowest,
        }
    ).drop("oldest")


def _day(minute: Column) -> Column:
    return F.floor(minute / (DAY // MINUTE))
