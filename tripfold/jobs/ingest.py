"""Batch ingestion of stored messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfold.functions.times import HOUR, period_start
from tripfold.operators.decoding import (
    accepted_events,
    decode_messages,
    is_accepted,
    refused_messages,
    drop_valid_payloads,
)
from tripfold.operators.sessions import RIDE_RULES, SessionRules
from tripfold.operators.summaries import RideSessions
from tripfold.runtime import run_concurrently
from tripfold.schemas import ARRIVAL_ORDER
from tripfold.sources.feeds import read_messages_jsonl
from tripfold.storage.day_table import (
    DayPartitionedTable,
    open_archive,
    open_quarantine,
    open_summaries,
)
from tripfold.storage.scratch import cached, materialise


def run_batch_session_job(
    spark: SparkSession,
    input_dir: str,
    summary_table: str,
    archive_table: str,
    quarantine_table: str,
    load_id: str | None = None,
    rules: SessionRules = RIDE_RULES,
) -> DayPartitionedTable:
    """Load a directory of unordered JSONL messages into the summary, archive and quarantine tables.

    With a ``load_id``, the load is idempotent: a rerun appends only the missing data. Returns the
    summary table.
    """
    summaries = open_summaries(spark, summary_table, rules.summary_schema())
    archive = open_archive(spark, archive_table)
    quarantine = open_quarantine(spark, quarantine_table)
    messages = read_messages_jsonl(spark, input_dir)
    with cached(drop_valid_payloads(decode_messages(messages))) as decoded:
        events = accepted_events(decoded)
        # Session planning counts the events, which populates the cache for all three writes.
        sessions = RideSessions(events.withColumnsRenamed(rules.names), rules)
        run_concurrently(
            spark,
            lambda: summaries.append(sessions.summaries(), load_id),
            lambda: archive.append(events, load_id),
            lambda: quarantine.append(refused_messages(decoded), load_id),
        )
    return summaries


def load_strictly(
    messages: DataFrame, archive: DayPartitionedTable, load_id: str | None = None
) -> DataFrame:
    """Archive each publish hour atomically, failing the whole hour if any message is rejected.

    Returns one row per hour, with its first rejected message, if any, and the number of rows
    archived by this load. A rerun with the same ``load_id`` appends only the hours not yet
    archived, such as a failed hour whose input has been fixed.
    """
    change_id, archived_hours = (
        _get_load_progress(archive, load_id) if load_id else (None, {})
    )
    hour = F.unix_seconds("publish_hour")
    decoded = decode_messages(messages).drop("payload", "ts_attribute")
    with cached(
        decoded.withColumn("publish_hour", period_start("publish_time", HOUR))
    ) as hourly_messages:
        validation_results = materialise(_validate_hourly_loads(hourly_messages))
        # Safe to collect: there is only one row per hour.
        valid_hours = (
            validation_results.filter(F.col("refused") == 0)
            .select(hour, "messages")
            .collect()
        )
        if pending_hours := {
            start: row_count
            for start, row_count in valid_hours
            if start not in archived_hours
        }:
            archive.append(
                hourly_messages.filter(hour.isin(*pending_hours)),
                change_id,
                {"hours": list(pending_hours.items())},
            )
    loaded_counts = messages.sparkSession.createDataFrame(
        list((archived_hours | pending_hours).items()), "hour long, loaded_rows long"
    )
    return (
        validation_results.join(loaded_counts, hour == loaded_counts.hour, "left")
        .drop("hour")
        .fillna(0, "loaded_rows")
    )


def _get_load_progress(
    archive: DayPartitionedTable, load_id: str
) -> tuple[str, dict[int, int]]:
    """Return the load's next change id and the hourly row counts written by earlier attempts."""
    change_id, attempt, rows_by_hour = load_id, 1, {}
    while (details := archive.details_of(change_id)) is not None:
        if "hours" not in details:
            raise ValueError(f"the load {load_id!r} was made without noting its hours")
        rows_by_hour |= dict(details["hours"])
        attempt += 1
        change_id = f"{load_id}.attempt-{attempt}"
    return change_id, rows_by_hour


def _validate_hourly_loads(hourly_messages: DataFrame) -> DataFrame:
    rejection = F.when(~is_accepted(), F.struct(*ARRIVAL_ORDER, "reject_reason"))
    return hourly_messages.groupBy("publish_hour").agg(
        F.count("*").alias("messages"),
        F.count("reject_reason").alias("refused"),
        F.min(rejection)["arrival_seq"].alias("first_refused_seq"),
        F.min(rejection)["reject_reason"].alias("first_reason"),
    )
