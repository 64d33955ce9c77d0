"""Rebuild summaries from the raw archive, which has event times but no arrival order."""

from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripfold.functions.times import (
    DAY,
    HOUR,
    day_start_seconds,
    seconds_between,
    utc_day,
)
from tripfold.operators.duplicates import aggregate_duplicates
from tripfold.operators.key_order import KeyOrder, nulls_last
from tripfold.operators.sessions import (
    RIDE_RULES,
    SessionAggregate,
    SessionRules,
    at_opening,
    closing_reason,
    aggregate_sessions,
)
from tripfold.operators.summaries import journey_aggregates
from tripfold.schemas import EVENT_SCHEMA, POINT_SCHEMA
from tripfold.storage.day_table import DayPartitionedTable
from tripfold.storage.scratch import broadcast_if_small, materialise

_INITIAL_LOOKBACK_SECONDS = 6 * HOUR


def sessionize_archive(
    archive: DataFrame, rules: SessionRules = RIDE_RULES
) -> DataFrame:
    """Sessionize archived events in event-time order and return the session summaries.

    Exact duplicates come from retried inserts and are dropped. Timestamp ties are broken by the
    other fields. Session IDs are derived from the first event, so they are deterministic regardless
    of how much of the archive is read.
    """
    rules = replace(rules, clock=rules.time, delay_seconds=0)
    tiebreakers = nulls_last(
        "point_idx", rules.status, "meter_reading", "passenger_count"
    )
    fingerprint = {
        "fingerprint": F.xxhash64(*nulls_last(*rules.schema(POINT_SCHEMA).names))
    }
    aggregates = journey_aggregates(rules) | {
        "first_event": SessionAggregate(at_opening, F.col("fingerprint")),
        "ended": SessionAggregate(F.bool_or, F.col("is_terminal")),
    }

    def summarise_sessions(df: DataFrame, order: KeyOrder) -> DataFrame:
        events = aggregate_duplicates(df, rules.schema(EVENT_SCHEMA).names).withColumns(
            fingerprint
        )
        return aggregate_sessions(events, order, rules, aggregates)

    sort_cols = [rules.time, *tiebreakers, "fingerprint"]
    start_col = "session_start_time"
    end_col = "session_end_time"
    return (
        KeyOrder.plan(archive.withColumns(fingerprint), [rules.key], sort_cols)
        .apart(archive, summarise_sessions)
        .withColumns(
            {
                "session_id": rules.session_id(F.unix_micros(start_col), "first_event"),
                "journey_length_seconds": seconds_between(start_col, end_col),
                "session_reason": closing_reason(F.col("ended")),
            }
        )
        .select(*rules.summary_schema().names)
    )


def backfill(
    archive: DataFrame, summaries: DayPartitionedTable, rules: SessionRules = RIDE_RULES
) -> None:
    """Rebuild sessions from the archive and replace the corresponding stored summaries.

    A stored session is replaced only if it ends between the first and last event of its ride's
    archived sessions for that day. This preserves history for other rides and time ranges, even
    when clock skew puts an archived event on the wrong day.
    """
    rebuilt_df = sessionize_archive(archive, rules)
    existing_df = summaries.read()
    if not existing_df.inputFiles():
        summaries.append(rebuilt_df)
        return
    rebuilt_df = materialise(rebuilt_df)
    session_days = F.sequence(
        utc_day("session_start_time"), utc_day("session_end_time")
    )
    exploded_df = rebuilt_df.withColumn(summaries.day, F.explode(session_days))
    # Materialise so that neither join side is an aggregate and Spark can split skewed partitions.
    time_ranges_df = materialise(
        _get_archived_time_range(exploded_df, rules.key, summaries.day)
    )
    joined_df = existing_df.join(time_ranges_df, [rules.key, summaries.day], "left")
    _replace_stale_summaries(summaries, existing_df, joined_df, rebuilt_df)


def rebuild_day(
    archive: DataFrame,
    summaries: DayPartitionedTable,
    day: date,
    rules: SessionRules = RIDE_RULES,
) -> None:
    """Overwrite the partition for ``day`` with the archived sessions that end on that day."""
    existing_df = summaries.read([day])
    summaries.replace(existing_df, get_sessions_ending_on(archive, day, rules))


def get_sessions_ending_on(
    archive: DataFrame, day: date, rules: SessionRules
) -> DataFrame:
    """Return the complete sessions that end on ``day``, scanning as little data as possible.

    Reading one timeout past midnight identifies sessions that continue into the next day. A session
    starting at least one timeout into the scanned range cannot have earlier events. The lookback is
    extended only for rides whose sessions may be truncated.
    """
    day_start = day_start_seconds(day)
    lookback_seconds = _INITIAL_LOOKBACK_SECONDS
    complete_dfs = []
    pending_df = archive
    while True:
        start = day_start - lookback_seconds
        end = day_start + DAY + rules.timeout_seconds
        events = _filter_time_range(pending_df, rules.time, start, end)
        day_sessions = sessionize_archive(events, rules).filter(
            utc_day("session_end_time") == day
        )
        sessions = materialise(day_sessions)
        boundary_df = sessions.filter(
            F.unix_seconds("session_start_time") < start + rules.timeout_seconds
        )
        if boundary_df.isEmpty():
            return reduce(DataFrame.unionByName, complete_dfs, sessions)
        pending_keys = broadcast_if_small(boundary_df.select(rules.key))
        complete_dfs.append(sessions.join(pending_keys, rules.key, "left_anti"))
        pending_df = archive.join(pending_keys, rules.key, "left_semi")
        lookback_seconds *= 8


def find_busiest_day(archive: DataFrame) -> date | None:
    """Return the UTC day with the most archived rows, choosing the earliest on a tie."""
    daily_counts = archive.groupBy(utc_day("event_time").alias("day")).count()
    busiest = daily_counts.orderBy(F.desc("count"), "day").first()
    return busiest.day if busiest else None


def repair_summaries(
    archive: DataFrame, summaries: DayPartitionedTable, rules: SessionRules = RIDE_RULES
) -> DataFrame:
    """Replace stored sessions that end within their ride's archived time range with rebuilt ones.

    Only partitions whose content changes are rewritten. Returns the rebuilt sessions.
    """
    existing_df = summaries.read()
    rebuilt_df = materialise(sessionize_archive(archive, rules))
    ride_order = KeyOrder.plan(existing_df, [rules.key], [])
    joined_df = ride_order.look_up(
        existing_df, _get_archived_time_range(rebuilt_df, rules.key)
    )
    _replace_stale_summaries(summaries, existing_df, joined_df, rebuilt_df)
    return rebuilt_df


def _get_archived_time_range(rebuilt_df: DataFrame, *keys: str) -> DataFrame:
    return rebuilt_df.groupBy(*keys).agg(
        F.min("session_start_time").alias("archived_from"),
        F.max("session_end_time").alias("archived_to"),
    )


def _replace_stale_summaries(
    summaries: DayPartitionedTable,
    existing_df: DataFrame,
    joined_df: DataFrame,
    rebuilt_df: DataFrame,
) -> None:
    """Overwrite changed partitions. ``joined_df`` is ``existing_df`` with archived time ranges."""
    ends_in_range = F.col("session_end_time").between(
        F.col("archived_from"), F.col("archived_to")
    )
    is_stale = F.coalesce(ends_in_range, F.lit(False))
    days = summaries.days_of(
        _symmetric_difference(joined_df.filter(is_stale), rebuilt_df)
    )
    if days:
        retained_df = joined_df.filter(
            ~is_stale & F.col(summaries.day).isin(days)
        ).select(*rebuilt_df.columns)
        inserts_df = rebuilt_df.filter(utc_day("session_end_time").isin(days))
        summaries.replace_days(
            retained_df.unionByName(inserts_df), days, read=existing_df
        )


def _filter_time_range(
    archive: DataFrame, time_col: str, start_seconds: int, end_seconds: int
) -> DataFrame:
    """Filter events to a time range with predicates that allow partition and row group pruning."""
    start, end = (
        F.timestamp_seconds(F.lit(bound)) for bound in (start_seconds, end_seconds)
    )
    if "event_date" in archive.columns:
        archive = archive.filter(
            F.col("event_date").between(utc_day(start), utc_day(end))
        )
    return archive.filter((F.col(time_col) >= start) & (F.col(time_col) < end))


def _symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows whose occurrence counts differ between the two DataFrames."""
    cols = right.columns
    signed_df = left.select(*cols, F.lit(1).alias("sign")).union(
        right.withColumn("sign", F.lit(-1))
    )
    return (
        signed_df.groupBy(*cols)
        .agg(F.sum("sign").alias("excess"))
        .filter("excess != 0")
    )
