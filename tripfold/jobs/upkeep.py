"""Deduplicate archive and summary rows repeated by retries and overlapping feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripfold.operators.duplicates import (
    EVENT_DEDUP_KEYS,
    aggregate_duplicates,
    deduplicate_by_key,
)
from tripfold.schemas import (
    ARRIVAL_ORDER,
    EVENT_SCHEMA,
    INTEGER,
    SUMMARY_SCHEMA,
    record,
)
from tripfold.storage.day_table import DayPartitionedTable

COUNTED_EVENT = record(EVENT_SCHEMA, copies=INTEGER)
COUNTED_SUMMARY = record(SUMMARY_SCHEMA, copies=INTEGER, id_count=INTEGER)


def merge_into_archive(events: DataFrame, archive: DayPartitionedTable) -> DataFrame:
    """Insert the first delivery of each event not yet archived, and return the inserted rows.

    Reads only the deduplication keys from the day partitions that ``events`` covers. Existing
    files are not modified.
    """
    existing_keys = archive.read(archive.days_of(events)).select(*EVENT_DEDUP_KEYS)
    # Archived rows have null arrival order columns, so they sort before any incoming event.
    candidates = events.unionByName(existing_keys, allowMissingColumns=True)
    deduplicated = deduplicate_by_key(candidates, EVENT_DEDUP_KEYS, ARRIVAL_ORDER)
    return archive.read_added_by(
        archive.append(deduplicated.filter(F.col("arrival_seq").isNotNull()))
    )


def compact_archive(archive: DataFrame, target: DayPartitionedTable) -> None:
    """Deduplicate and compact the archive, overwriting the matching day partitions in ``target``.

    To compact in place, pass ``archive`` as an uncached read of whole partitions of ``target``;
    rows appended after that read are preserved. A target with the ``COUNTED_EVENT`` schema also
    stores each row's occurrence count.
    """
    deduplicated = aggregate_duplicates(
        archive, EVENT_SCHEMA.names, F.count("*").alias("copies")
    )
    target.replace_days(deduplicated, read=archive)


def dedupe_summaries(history: DataFrame, target: DayPartitionedTable) -> None:
    """Deduplicate sessions, overwriting the matching day partitions in ``target``.

    Each session keeps its minimum id. Can run in place, as in :func:`compact_archive`. A target
    with the ``COUNTED_SUMMARY`` schema also stores each session's row count and distinct id count.
    """
    counts_by_id = aggregate_duplicates(
        history, SUMMARY_SCHEMA.names, F.count("*").alias("copies")
    )
    sessions = aggregate_duplicates(
        counts_by_id,
        [name for name in SUMMARY_SCHEMA.names if name != "session_id"],
        F.min("session_id").alias("session_id"),
        F.sum("copies").alias("copies"),
        F.count("*").alias("id_count"),
    )
    target.replace_days(sessions, read=history)


def append_and_count(sessions: DataFrame, summaries: DayPartitionedTable) -> DataFrame:
    """Append summaries, then read the table back to count existing and appended rows per day."""
    appended_counts = (
        summaries.read_added_by(summaries.append(sessions))
        .groupBy(summaries.day)
        .count()
    )
    daily_totals = (
        summaries.read()
        .groupBy(summaries.day)
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct("ride_id").alias("ride_count"),
            F.sum("number_of_ride_events").alias("event_count"),
        )
    )
    appended_rows = F.coalesce("count", F.lit(0))
    return daily_totals.join(appended_counts, summaries.day, "left").select(
        summaries.day,
        (F.col("rows") - appended_rows).alias("earlier_rows"),
        appended_rows.alias("appended_rows"),
        "ride_count",
        "event_count",
    )
