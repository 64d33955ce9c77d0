"""Queries on the raw message feed."""

from pyspark.sql import DataFrame, SparkSession

from tripfold.analytics.messages import (
    find_attribute_mismatches,
    parse_attribute_times,
    profile_payload_keys,
)
from tripfold.operators.decoding import (
    accepted_events,
    decode_messages,
    refused_messages,
)
from tripfold.sources.dataset import read_table
from tripfold.storage.day_table import open_quarantine
from tripfold.storage.scratch import new_scratch_dir


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid messages into typed events, keeping their arrival order columns."""
    return accepted_events(
        decode_messages(read_table(spark, data_dir, "ride_messages"))
    )


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message's time attribute into a UTC timestamp and date; null if invalid."""
    return parse_attribute_times(read_table(spark, data_dir, "ride_messages"))


def reject_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages and return them with their rejection reasons."""
    quarantine = open_quarantine(spark, new_scratch_dir(spark, "quarantine"))
    decoded_df = decode_messages(read_table(spark, data_dir, "ride_messages"))
    quarantine.append(refused_messages(decoded_df))
    return quarantine.read().select(
        "arrival_seq", "publish_time", "reject_reason", "payload"
    )


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload keys and their JSON types to detect schema drift."""
    return profile_payload_keys(read_table(spark, data_dir, "ride_messages"))


def time_attribute_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid messages whose time attribute is missing, invalid or differs from event time."""
    return find_attribute_mismatches(read_table(spark, data_dir, "ride_messages"))
