"""Reporting queries on the feed, the archive and the summary table."""

from pyspark.sql import DataFrame, SparkSession

from tripfold.analytics import archive, arrivals, backlog, history, maps, speed, tuning
from tripfold.plans.sessions import load_sessions
from tripfold.sources.dataset import read_table


def arrival_disorder_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late, early and out-of-order events per hour, to help tune the clock delay."""
    return arrivals.count_hourly_arrival_anomalies(
        read_table(spark, data_dir, "ride_events")
    )


def approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the latency from event time to publish time."""
    return arrivals.estimate_lateness_percentiles(
        read_table(spark, data_dir, "ride_events")
    )


def partition_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each broker partition's backlog per minute and identify the slowest partition."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("ride_messages", "message_partitions")
    )
    return backlog.compute_partition_backlog(*tables)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status transitions within rides, to check that dropoff is a terminal status."""
    return arrivals.count_status_transitions(read_table(spark, data_dir, "ride_events"))


def timeout_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rides split across sessions under each of eight timeout and delay settings."""
    return tuning.sweep_settings(read_table(spark, data_dir, "ride_events"))


def timeout_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify why each timed-out session had no dropoff."""
    return tuning.classify_timeout_causes(read_table(spark, data_dir, "ride_events"))


def live_vs_replay_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ride's sessions in arrival order with those in event-time order."""
    return tuning.compare_with_replay(read_table(spark, data_dir, "ride_events"))


def open_sessions_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open sessions and their events at each minute, for capacity planning."""
    return tuning.compute_load_per_minute(read_table(spark, data_dir, "ride_events"))


def session_day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each daily summary partition takes to become complete and safe to read."""
    return tuning.compute_daily_completeness(load_sessions(spark, data_dir).summaries())


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed rides between grid cells and compute their mean duration."""
    return maps.compute_origin_destination_flows(load_sessions(spark, data_dir))


def signal_loss_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the grid cells where rides stop sending events."""
    return maps.compute_signal_loss(load_sessions(spark, data_dir))


def dropoff_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas with high dropoff counts."""
    return maps.find_dropoff_hotspots(read_table(spark, data_dir, "ride_events"))


def archive_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily data quality issues in the unvalidated archive."""
    return archive.compute_daily_quality(read_table(spark, data_dir, "ride_archive"))


def missing_point_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report telemetry gaps as ranges of missing point indices."""
    return archive.missing_points(read_table(spark, data_dir, "ride_archive"))


def approx_distinct_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct archived rides per day and per trailing week."""
    return archive.estimate_distinct_rides(read_table(spark, data_dir, "ride_archive"))


def reconcile_history_with_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each ride's event count between the summary table and the archive."""
    return archive.reconcile_event_counts(
        read_table(spark, data_dir, "session_history"),
        read_table(spark, data_dir, "ride_archive"),
    )


def trace_sessions_to_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each stored summary to its archived source events by ride and time range."""
    return archive.trace_sessions(
        read_table(spark, data_dir, "session_history"),
        read_table(spark, data_dir, "ride_archive"),
    )


def daily_session_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sessions, revenue and journey durations by day and closing reason, with totals."""
    return history.build_daily_report(read_table(spark, data_dir, "session_history"))


def stitch_session_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge session fragments caused by late events and timeouts into whole trips."""
    return history.stitch_trips(read_table(spark, data_dir, "session_history"))


def session_speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find completed sessions whose meter rate is an outlier for that day."""
    return speed.find_speed_outliers(read_table(spark, data_dir, "session_history"))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of session speed by closing reason."""
    return speed.estimate_speed_percentiles(
        read_table(spark, data_dir, "session_history")
    )
