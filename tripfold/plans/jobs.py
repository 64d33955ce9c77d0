"""Queries that run a batch job against new scratch tables and return its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfold.jobs import backfill, upkeep
from tripfold.jobs.daily import DailySessionJob
from tripfold.jobs.ingest import load_strictly, run_batch_session_job
from tripfold.jobs.quarantine import repair_quarantine
from tripfold.operators.decoding import decode_messages, refused_messages
from tripfold.plans.sessions import SESSION_COLUMNS, load_sessions
from tripfold.schemas import DELIVERED_EVENT_SCHEMA, EVENT_SCHEMA, SUMMARY_SCHEMA
from tripfold.sources.dataset import read_table
from tripfold.sources.feeds import write_messages_jsonl
from tripfold.storage.day_table import (
    DayPartitionedTable,
    open_archive,
    open_deliveries,
    open_quarantine,
    open_summaries,
)
from tripfold.storage.scratch import new_scratch_dir, temporary_workspace


def batch_session_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end batch job on JSON Lines messages and return the summary table."""
    work_dir = new_scratch_dir(spark, "batch-job")
    with temporary_workspace(spark, "messages") as input_dir:
        write_messages_jsonl(read_table(spark, data_dir, "ride_messages"), input_dir)
        summaries = run_batch_session_job(
            spark,
            input_dir,
            f"{work_dir}/sessions",
            f"{work_dir}/archive",
            f"{work_dir}/quarantine",
        )
    return summaries.read()


def strict_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each hourly archive load; one invalid message rejects the whole hour."""
    archive = open_archive(spark, new_scratch_dir(spark, "archive"))
    return load_strictly(read_table(spark, data_dir, "ride_messages"), archive)


def incremental_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for each publish date and return the sessions with their run date."""
    work_dir = new_scratch_dir(spark, "daily-job")
    with temporary_workspace(spark, "events") as input_dir:
        events = open_deliveries(spark, input_dir, DELIVERED_EVENT_SCHEMA)
        events.append(read_table(spark, data_dir, "ride_events"))
        job = DailySessionJob(
            spark, events, f"{work_dir}/sessions", f"{work_dir}/checkpoint"
        )
        for day in events.days():
            job.run(day)
    return job.summaries.read().select(*SESSION_COLUMNS, "run_date")


def archive_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the summary table from the raw archive."""
    summaries = open_summaries(spark, new_scratch_dir(spark, "sessions"))
    backfill.backfill(read_table(spark, data_dir, "ride_archive"), summaries)
    return summaries.read()


def rebuild_session_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the archive's busiest day in a copy of the summary table and return that partition."""
    archive = read_table(spark, data_dir, "ride_archive")
    summaries = _copy_history_table(spark, data_dir)
    day = backfill.find_busiest_day(archive)
    if day is None:
        return summaries.read([])
    backfill.rebuild_day(archive, summaries, day)
    return summaries.read([day])


def upsert_rebuilt_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert archive sessions into a summary table copy, marking rows ``kept`` or ``rebuilt``."""
    summaries = _copy_history_table(spark, data_dir)
    rebuilt_df = backfill.repair_summaries(
        read_table(spark, data_dir, "ride_archive"), summaries
    )
    origins_df = rebuilt_df.select("session_id", F.lit("rebuilt").alias("origin"))
    merged_df = summaries.read()
    return merged_df.join(origins_df, "session_id", "left").select(
        *merged_df.columns, F.coalesce("origin", F.lit("kept")).alias("origin")
    )


def append_sessions_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's sessions to a copy of the history table and return daily row counts."""
    sessions = load_sessions(spark, data_dir).summaries()
    return upkeep.append_and_count(sessions, _copy_history_table(spark, data_dir))


def merge_events_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into a copy of the archive and return the inserted events."""
    archive = open_archive(spark, new_scratch_dir(spark, "archive"))
    archive.append(read_table(spark, data_dir, "ride_archive"))
    return upkeep.merge_into_archive(
        read_table(spark, data_dir, "ride_events"), archive
    )


def compact_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the archive without exact duplicates."""
    compacted = open_archive(
        spark, new_scratch_dir(spark, "archive"), upkeep.COUNTED_EVENT
    )
    upkeep.compact_archive(read_table(spark, data_dir, "ride_archive"), compacted)
    return compacted.read().select(*EVENT_SCHEMA.names, "event_date", "copies")


def dedupe_session_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the summary table without the duplicate sessions written by retries."""
    deduplicated = open_summaries(
        spark, new_scratch_dir(spark, "sessions"), upkeep.COUNTED_SUMMARY
    )
    upkeep.dedupe_summaries(
        read_table(spark, data_dir, "session_history"), deduplicated
    )
    return deduplicated.read().select(
        *SUMMARY_SCHEMA.names, "session_date", "copies", "id_count"
    )


def quarantine_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to repair each quarantined message from its time attribute and return the outcomes."""
    work_dir = new_scratch_dir(spark, "repair")
    quarantine = open_quarantine(spark, f"{work_dir}/quarantine")
    decoded_df = decode_messages(read_table(spark, data_dir, "ride_messages"))
    quarantine.append(refused_messages(decoded_df))
    return repair_quarantine(quarantine, open_archive(spark, f"{work_dir}/archive"))


def _copy_history_table(spark: SparkSession, data_dir: str) -> DayPartitionedTable:
    summaries = open_summaries(spark, new_scratch_dir(spark, "sessions"))
    summaries.append(read_table(spark, data_dir, "session_history"))
    return summaries
