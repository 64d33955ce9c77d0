"""Queries that run a streaming job over a stored feed and return its output.

Feeds are replayed in arrival order unless the job's result is order-independent.
"""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tripfold.analytics.arrivals import build_lateness_measures
from tripfold.functions.times import DAY, period_number
from tripfold.operators.decoding import accepted_events, decode_messages
from tripfold.operators.sessions import RIDE_RULES, SessionAggregate, SessionRules
from tripfold.operators.summaries import has_dropoff, with_session_number
from tripfold.plans.sessions import (
    FIGURES,
    SESSION_COLUMNS,
    SESSION_KEY,
    TIME_SPAN,
    TWO_MINUTES_OF_GRACE,
)
from tripfold.schemas import (
    ARRIVAL_ORDER,
    DETAILED_SUMMARY_SCHEMA,
    EVENT_SCHEMA,
    INTEGER,
    MESSAGE_SCHEMA,
    NUMBER,
    record,
)
from tripfold.settings import get_replay_batches
from tripfold.sources.dataset import read_table, stream_table
from tripfold.sources.feeds import publish, replay, stream_feed
from tripfold.storage.checkpoints import Checkpoint
from tripfold.storage.day_table import (
    DayPartitionedTable,
    open_deliveries,
    open_summaries,
)
from tripfold.storage.scratch import new_scratch_dir, temporary_workspace
from tripfold.streaming import dashboards
from tripfold.streaming.hot_rides import HotRideMonitor
from tripfold.streaming.redeliveries import start_deduplication_stream
from tripfold.streaming.session_job import IngestJob, SessionJob, run_session_job
from tripfold.streaming.sinks import MetricsSink, create_append_sink
from tripfold.streaming.tracker import SessionTracker, Sink
from tripfold.streaming.upserts import (
    RIDE_TOTAL,
    HourlyTotals,
    LatestPositions,
    RideTotals,
)


def stream_session_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the session job over the message stream and return its summary table."""
    work_dir = new_scratch_dir(spark, "session-job")
    with replay(read_table(spark, data_dir, "ride_messages")) as messages:
        job = run_session_job(
            messages,
            f"{work_dir}/sessions",
            quarantine_table=f"{work_dir}/quarantine",
            checkpoint=f"{work_dir}/checkpoint",
            input_ends=True,
        )
    return job.summaries.read()


def stream_session_job_with_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the session job with archiving enabled and return daily archive and summary counts."""
    with replay(read_table(spark, data_dir, "ride_messages")) as messages:
        job = _run_with_archive(
            messages, new_scratch_dir(spark, "session-job"), input_ends=True
        )

    def count_by_day(
        table_name: str, table: DayPartitionedTable, events_per_row: Column
    ) -> DataFrame:
        return (
            table.read()
            .groupBy(
                F.lit(table_name).alias("table_name"),
                F.col(table.day).alias("partition_date"),
            )
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct("ride_id").alias("ride_count"),
                F.sum(events_per_row).alias("event_count"),
            )
        )

    return count_by_day("archive", job.archive, F.lit(1)).unionByName(
        count_by_day("sessions", job.summaries, F.col("number_of_ride_events"))
    )


def stream_session_job_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the session job, restart it before the feed's last day, and return its summary table."""
    work_dir = new_scratch_dir(spark, "session-job")
    messages = read_table(spark, data_dir, "ride_messages")
    day = period_number("publish_time", DAY)
    (last_day,) = messages.agg(F.max(day)).first()

    with temporary_workspace(spark, "feed") as feed_dir:

        def run_job(df: DataFrame, num_batches: int, input_ends: bool) -> SessionJob:
            stream = stream_feed(
                spark,
                feed_dir,
                MESSAGE_SCHEMA,
                files_per_batch=publish(df, feed_dir, num_batches),
            )
            return _run_with_archive(stream, work_dir, input_ends)

        run_job(
            messages.filter(day < last_day),
            max(get_replay_batches(spark) - 1, 1),
            input_ends=False,
        )
        return run_job(
            messages.filter(day == last_day), 1, input_ends=True
        ).summaries.read()


def stream_broker_session_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live job until its sessions time out on the idle feed, and return the summaries.

    A replayed feed simulates the broker, and the job receives no end-of-input signal. A replay
    never pauses, so the feed is considered idle at the first empty micro-batch.
    """
    work_dir = new_scratch_dir(spark, "live-job")
    paths = f"{work_dir}/checkpoint", f"{work_dir}/sessions", f"{work_dir}/quarantine"
    job = SessionJob(spark, *paths, idle_seconds=0)
    with replay(read_table(spark, data_dir, "ride_messages")) as messages:
        query = job.start_live(messages, "1 second")
        try:
            terminated = False
            while not (terminated or job.has_caught_up.is_set()):
                terminated = query.awaitTermination(timeout=0.05)
        finally:
            query.stop()
    return job.summaries.read()


def stream_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job over the message stream and return the raw event archive."""
    work_dir = new_scratch_dir(spark, "archive-job")
    job = IngestJob(
        spark, f"{work_dir}/checkpoint", f"{work_dir}/quarantine", f"{work_dir}/archive"
    )
    job.start(stream_table(spark, data_dir, "ride_messages")).awaitTermination()
    return job.archive.read()


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the message stream into Spark's built-in file sink and return the accepted events."""
    work_dir = new_scratch_dir(spark, "ingest")
    events = accepted_events(
        decode_messages(stream_table(spark, data_dir, "ride_messages"))
    )
    writer = events.writeStream.format("parquet").trigger(availableNow=True)
    writer.start(
        f"{work_dir}/events", checkpointLocation=f"{work_dir}/checkpoint"
    ).awaitTermination()
    return spark.read.schema(events.schema).parquet(f"{work_dir}/events")


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sessions from the event stream, matching the result of the batch query."""
    table = _create_summary_table(spark)
    _run_session_tracker(spark, data_dir, create_append_sink(table)).end_input()
    return table.read().select(*SESSION_COLUMNS)


def stream_sessions_with_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise the event stream with a two-minute watermark delay for late events."""
    table = _create_summary_table(spark)
    _run_session_tracker(
        spark, data_dir, create_append_sink(table), TWO_MINUTES_OF_GRACE
    ).end_input()
    return table.read().select(*SESSION_COLUMNS)


def stream_dropoff_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed sessions, each emitted by the micro-batch that contained its dropoff."""
    table = _create_summary_table(spark)
    _run_session_tracker(spark, data_dir, create_append_sink(table, only=has_dropoff()))
    emit_time = F.col("closed_at").alias("emit_time")
    return table.read().select(
        "dropoff_seq", "ride_id", emit_time, *FIGURES, *TIME_SPAN
    )


def stream_timeout_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions that timed out while the stream was running."""
    table = _create_summary_table(spark)
    _run_session_tracker(
        spark, data_dir, create_append_sink(table, only=~has_dropoff())
    )
    return table.read().select(*SESSION_KEY, "deadline", *FIGURES, *TIME_SPAN)


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions that contain at least one late event."""
    table = _create_summary_table(
        spark, late_events=INTEGER, max_lateness_seconds=NUMBER
    )
    sink = create_append_sink(table, only=F.col("late_events") > 0)
    _run_session_tracker(spark, data_dir, sink, **build_lateness_measures()).end_input()
    return table.read().select(
        *SESSION_KEY,
        "number_of_ride_events",
        "late_events",
        "max_lateness_seconds",
        "session_end_time",
        "session_reason",
    )


def stream_open_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions still open in the checkpoint after the stream has stopped."""
    checkpoint_dir = new_scratch_dir(spark, "checkpoint")
    with _replay_events(spark, data_dir) as events:
        SessionTracker(Checkpoint(spark, checkpoint_dir)).start(
            events
        ).awaitTermination()
    restored_tracker = SessionTracker(Checkpoint(spark, checkpoint_dir))
    return restored_tracker.open_sessions().select(
        "ride_id", "deadline", *FIGURES, *TIME_SPAN
    )


def stream_resume_saved_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise the event stream using a stopped job's open rides as the initial state."""
    table = _create_summary_table(spark, saved_count=INTEGER)
    saved_count = SessionAggregate(F.sum, F.isnull("arrival_seq").cast("int"))
    tracker = SessionTracker(
        _create_checkpoint(spark),
        create_append_sink(table),
        extra_measures={"saved_count": saved_count},
    )
    tracker.take_over(read_table(spark, data_dir, "open_rides"))
    with _replay_events(spark, data_dir) as events:
        tracker.start(events).awaitTermination()
    tracker.end_input()
    return with_session_number(table.read()).select(
        "ride_id",
        "session_number",
        *FIGURES,
        "session_reason",
        *TIME_SPAN,
        "saved_count",
    )


def stream_job_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job's counters and speed distribution, aggregated across micro-batches."""
    metrics = MetricsSink(spark, new_scratch_dir(spark, "metrics"))
    _run_session_tracker(spark, data_dir, metrics)
    return metrics.totals()


def stream_ride_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert per-ride totals as sessions close and return the resulting table."""
    totals = RideTotals(spark, new_scratch_dir(spark, "ride-totals"))
    _run_session_tracker(spark, data_dir, totals).end_input()
    return totals.table.read().select(*RIDE_TOTAL.names)


def stream_hourly_session_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly totals, updated incrementally by a downstream stage as sessions close."""
    totals = HourlyTotals(spark, new_scratch_dir(spark, "hourly-totals"))
    _run_session_tracker(spark, data_dir, totals).end_input()
    return totals.table.read()


def stream_latest_position_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each ride's latest event from the stream and return the resulting table."""
    positions = LatestPositions(spark, new_scratch_dir(spark, "positions"))
    with replay(read_table(spark, data_dir, "ride_events")) as events:
        positions.start(events, _create_checkpoint(spark)).awaitTermination()
    return positions.table.read().select(*EVENT_SCHEMA.names, "events_seen")


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the message stream, returning one row per published message."""
    table = open_deliveries(spark, new_scratch_dir(spark, "messages"), MESSAGE_SCHEMA)
    with replay(read_table(spark, data_dir, "ride_messages")) as messages:
        start_deduplication_stream(
            messages, _create_checkpoint(spark), table
        ).awaitTermination()
    return table.read().select(*MESSAGE_SCHEMA.names)


def stream_ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected messages per hour, by reject reason."""
    with replay(read_table(spark, data_dir, "ride_messages")) as messages:
        health = dashboards.aggregate_ingest_health(
            messages, new_scratch_dir(spark, "health")
        )
        health.start(_create_checkpoint(spark)).awaitTermination()
    return dashboards.with_hourly_share(health.current())


def stream_meter_run_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fleet revenue over one-hour windows that slide every 15 minutes."""
    required_columns = (*ARRIVAL_ORDER, "event_time", "ride_status", "meter_increment")
    with replay(
        read_table(spark, data_dir, "ride_events").select(*required_columns)
    ) as events:
        revenue = dashboards.aggregate_quarter_hour_revenue(
            events, new_scratch_dir(spark, "takings")
        )
        revenue.start(_create_checkpoint(spark)).awaitTermination()
    return dashboards.aggregate_sliding_hours(revenue.current())


def stream_approx_hot_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ride IDs estimated to account for at least 1% of the stream."""
    monitor = HotRideMonitor(_create_checkpoint(spark))
    monitor.start(stream_table(spark, data_dir, "ride_events")).awaitTermination()
    return monitor.hot_rides()


def _run_with_archive(
    messages: DataFrame, work_dir: str, input_ends: bool
) -> SessionJob:
    return run_session_job(
        messages,
        f"{work_dir}/sessions",
        f"{work_dir}/archive",
        quarantine_table=f"{work_dir}/quarantine",
        checkpoint=f"{work_dir}/checkpoint",
        input_ends=input_ends,
    )


def _run_session_tracker(
    spark: SparkSession,
    data_dir: str,
    sink: Sink,
    rules: SessionRules = RIDE_RULES,
    **extra_measures: SessionAggregate,
) -> SessionTracker:
    """Stream the event feed through a new tracker without flushing its remaining open sessions."""
    checkpoint = _create_checkpoint(spark)
    tracker = SessionTracker(
        checkpoint, sink, rules=rules, extra_measures=extra_measures
    )
    with _replay_events(spark, data_dir) as events:
        tracker.start(events).awaitTermination()
    return tracker


def _replay_events(
    spark: SparkSession, data_dir: str
) -> AbstractContextManager[DataFrame]:
    """Replay the event feed as a stream, dropping columns that the summaries do not use."""
    events = read_table(spark, data_dir, "ride_events")
    return replay(events.drop("point_idx", "latitude", "longitude", "meter_increment"))


def _create_checkpoint(spark: SparkSession) -> Checkpoint:
    return Checkpoint(spark, new_scratch_dir(spark, "checkpoint"))


def _create_summary_table(
    spark: SparkSession, **extra_columns: DataType
) -> DayPartitionedTable:
    schema = record(DETAILED_SUMMARY_SCHEMA, **extra_columns)
    return open_summaries(spark, new_scratch_dir(spark, "sessions"), schema)
