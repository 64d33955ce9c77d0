"""Batch queries that sessionise stored events and summarise each session."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfold.analytics import clocks, journeys, speed
from tripfold.analytics.users import build_user_sessions
from tripfold.functions.numbers import meter_speed
from tripfold.functions.times import period_start, seconds_between
from tripfold.operators.sessions import RIDE_RULES, SessionRules
from tripfold.operators.summaries import RideSessions, summarise_deduplicated_events
from tripfold.sources.dataset import read_table

SESSION_KEY = ("first_arrival_seq", "ride_id")
FIGURES = (
    "total_meter_reading",
    "passenger_count",
    "journey_length_seconds",
    "number_of_ride_events",
)
TIME_SPAN = ("session_start_time", "session_end_time")
SESSION_COLUMNS = (*SESSION_KEY, *FIGURES, "session_reason", *TIME_SPAN)

TWO_MINUTES_OF_GRACE = SessionRules(delay_seconds=120)


def load_sessions(
    spark: SparkSession, data_dir: str, rules: SessionRules = RIDE_RULES
) -> RideSessions:
    """Read the dataset's decoded ride events and sessionise them using ``rules``."""
    return RideSessions(read_table(spark, data_dir, "ride_events"), rules)


def ride_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise sessions that close on a dropoff or after five minutes of inactivity."""
    return load_sessions(spark, data_dir).summaries().select(*SESSION_COLUMNS)


def ride_sessions_delayed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise sessions with a two-minute watermark delay for late events."""
    return (
        load_sessions(spark, data_dir, TWO_MINUTES_OF_GRACE)
        .summaries()
        .select(*SESSION_COLUMNS)
    )


def ride_sessions_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise sessions after deduplication, so resent events neither count nor open sessions."""
    summaries = summarise_deduplicated_events(
        read_table(spark, data_dir, "ride_events")
    )
    return summaries.select(*SESSION_COLUMNS)


def ride_sessions_clock_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise sessions after correcting meter clock skew that could otherwise split rides."""
    summaries = clocks.build_clock_corrected_summaries(
        read_table(spark, data_dir, "ride_events")
    )
    return summaries.select(*SESSION_COLUMNS, "correction_seconds")


def replay_safe_session_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deterministic session IDs that are stable across retries and replays."""
    summaries = load_sessions(spark, data_dir).summaries()
    return summaries.select(*SESSION_KEY, "session_id", "number_of_ride_events")


def session_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's speed as its final meter reading divided by its length in seconds."""
    summaries = (
        load_sessions(spark, data_dir).summaries().withColumn("speed", meter_speed())
    )
    return summaries.select(
        *SESSION_KEY, "total_meter_reading", "journey_length_seconds", "speed"
    )


def speed_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum, min, max and mean of speed across all sessions."""
    return speed.speed_distribution(load_sessions(spark, data_dir).summaries())


def session_emit_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each summary's event timestamp for downstream stages and the time it is emitted."""
    summaries = load_sessions(spark, data_dir).summaries()
    return summaries.select(
        *SESSION_KEY,
        "session_reason",
        period_start("session_end_time", seconds=1).alias("output_time"),
        F.col("closed_at").alias("emit_time"),
        seconds_between("session_end_time", "closed_at").alias("wait_seconds"),
    )


def session_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event to its session so that raw events can be traced to summaries."""
    return journeys.number_session_events(load_sessions(spark, data_dir))


def session_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's earliest and latest event by event time."""
    return journeys.get_session_endpoints(load_sessions(spark, data_dir))


def session_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each session's positions into a single track for maps and replay."""
    return journeys.build_tracks(load_sessions(spark, data_dir))


def session_track_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split tracks into segments of at most 100 positions to keep row size bounded."""
    return journeys.build_track_segments(load_sessions(spark, data_dir))


def session_path_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's driven distance and speed from its positions."""
    return journeys.compute_path_distances(load_sessions(spark, data_dir))


def meter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each session's meter readings for decreases and consistency with their increments."""
    return journeys.audit_meters(load_sessions(spark, data_dir))


def user_sessions_until_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build user sessions that close on a purchase or after twelve hours of inactivity."""
    return build_user_sessions(read_table(spark, data_dir, "events"))
