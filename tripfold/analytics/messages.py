"""Data quality checks on the raw message feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripfold.functions.json_text import json_type, with_json_members
from tripfold.functions.times import parse_instant, seconds_between, utc_day
from tripfold.operators.decoding import PAYLOAD_KEYS, decode_messages, is_accepted


def parse_attribute_times(messages: DataFrame) -> DataFrame:
    """Parse each message's ``ts_attribute`` into a UTC timestamp and date, with a validity flag."""
    return messages.withColumn("event_time", _parse_ts_attribute()).select(
        "arrival_seq",
        F.col("event_time").isNotNull().alias("is_valid"),
        "event_time",
        utc_day("event_time").alias("event_date"),
    )


def find_attribute_mismatches(messages: DataFrame) -> DataFrame:
    """Find valid messages whose ``ts_attribute`` does not match the payload's event time."""
    difference = F.col("difference_seconds")
    mismatch_reason = (
        F.when(F.isnull("ts_attribute"), "missing")
        .when(difference.isNull(), "invalid")
        .otherwise("different")
    )
    return (
        decode_messages(messages)
        .withColumn(
            "difference_seconds", seconds_between("event_time", _parse_ts_attribute())
        )
        .filter(is_accepted() & ~difference.eqNullSafe(0))
        .select(
            "arrival_seq",
            "ride_id",
            "event_time",
            mismatch_reason.alias("problem"),
            difference,
        )
    )


def profile_payload_keys(messages: DataFrame) -> DataFrame:
    """Profile top-level payload keys by JSON type, with counts and first and last seen times."""
    parsed = with_json_members(messages, "members", F.col("payload"), PAYLOAD_KEYS)
    return (
        parsed.select("publish_time", F.inline_outer("members"))
        .filter(F.col("key").isNotNull())
        .groupBy(
            F.col("key").alias("field_name"),
            json_type(F.col("value")).alias("json_type"),
        )
        .agg(
            F.count("*").alias("messages"),
            F.min("publish_time").alias("first_seen"),
            F.max("publish_time").alias("last_seen"),
        )
        .withColumn("expected", F.col("field_name").isin(*PAYLOAD_KEYS))
        .select(
            "field_name", "json_type", "expected", "messages", "first_seen", "last_seen"
        )
    )


def _parse_ts_attribute() -> Column:
    return parse_instant(F.col("ts_attribute"))
