"""Analyse how timeouts and arrival order affect sessionization, and measure session state size."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripfold.functions.times import MINUTE, period_number, utc_day
from tripfold.operators.key_order import KeyOrder
from tripfold.operators.running import (
    max_before,
    next_row,
    sum_before,
    with_running_aggregates,
)
from tripfold.operators.sessions import (
    RIDE_RULES,
    SessionAggregate,
    aggregate_sessions,
    silence,
)
from tripfold.operators.summaries import RideSessions, has_dropoff
from tripfold.schemas import DROPOFF
from tripfold.storage.scratch import materialise


def resembles_dropoff() -> Column:
    """Check whether the status is dropoff, ignoring ASCII case and surrounding spaces."""
    return F.col("ride_status").rlike(rf"(?i)\A *{DROPOFF} *\z")


def classify_timeout_causes(events: DataFrame) -> DataFrame:
    """Return each timed-out session with the most likely cause of its missing dropoff."""
    sessions = RideSessions(events)
    end_time = F.col("session_end_time")
    enriched_df = with_running_aggregates(
        sessions.summaries(misspelt=SessionAggregate(F.bool_or, resembles_dropoff())),
        sessions.opening_order,
        finished_until=max_before(F.when(has_dropoff(), end_time)),
        next=next_row("opened_at"),
    )
    cause = (
        F.when(F.col("finished_until") >= end_time, "straggler")
        .when(F.col("misspelt"), "misspelt_dropoff")
        .when(F.col("next").isNotNull(), "resumed")
        .when(
            F.col("deadline") > events.agg(F.max("publish_time")).scalar(),
            "end_of_input",
        )
        .otherwise("vanished")
    )
    return enriched_df.filter(~has_dropoff()).select(
        "first_arrival_seq",
        "ride_id",
        "number_of_ride_events",
        end_time,
        cause.alias("cause"),
    )


def sweep_settings(
    events: DataFrame,
    timeouts: Sequence[int] = (60, 300, 900, 3600),
    delays: Sequence[int] = (0, 120),
) -> DataFrame:
    """Count the sessions and split rides for each combination of timeout and delay.

    Events are sessionized once, with the smallest timeout and delay. The gap before an event is the
    same under all settings, so every other setting only merges adjacent base sessions.
    """
    rules = replace(
        RIDE_RULES, timeout_seconds=min(timeouts), delay_seconds=min(delays)
    )
    sessions = RideSessions(events, rules)
    base_df = sessions.summaries().withColumn(
        "silence", silence("previous_time", "opened_at")
    )
    end_exclusive = F.col("session") + F.col("number_of_ride_events")
    running_aggs = {"next": next_row("silence")}
    metric_structs = []
    for timeout, delay in product(timeouts, delays):
        gap_limit = timeout + delay
        prev_start_col = f"opening_{timeout}_{delay}"
        new_start = F.when(F.col("silence") < gap_limit, None).otherwise(
            F.col("session")
        )
        running_aggs[prev_start_col] = max_before(new_start)
        start = F.coalesce(new_start, prev_start_col)
        # Only the last base session of a merged session has a size: the total event count.
        size = F.when(F.col("next.silence") < gap_limit, None).otherwise(
            end_exclusive - start
        )
        metrics = F.struct(
            F.lit(timeout).alias("timeout_seconds"),
            F.lit(delay).alias("delay_seconds"),
            F.count(size).alias("sessions"),
            (F.count(size) - F.count_if(has_dropoff())).alias("timed_out"),
            F.count_if(size == 1).alias("single_event"),
            F.count_if(F.isnull("next") & (start > 1)).alias("split_rides"),
            F.coalesce(F.max(size), F.lit(0)).alias("largest_session"),
        )
        metric_structs.append(metrics)
    return (
        with_running_aggregates(base_df, sessions.opening_order, **running_aggs)
        .agg(F.array(*metric_structs).alias("outcomes"))
        .select(F.inline("outcomes"))
    )


def compare_with_replay(events: DataFrame) -> DataFrame:
    """Count each ride's live (arrival order), replay (event-time order) and shared sessions.

    A replay session is shared if all its events belong to one live session of the same size.
    """
    live = F.col("live")
    live_size = F.col("live_size")
    aggregates = {
        "size": SessionAggregate(F.sum, F.lit(1)),
        "first_live": SessionAggregate(F.min, live),
        "last_live": SessionAggregate(F.max, live),
        "live_size": SessionAggregate(F.max, live_size),
        "live_endings": SessionAggregate(F.sum, live_size.isNotNull().cast("int")),
    }
    is_shared = (F.col("first_live") == F.col("last_live")) & (
        F.col("size") == live_size
    )

    def compare_sessions(labelled_df: DataFrame, order: KeyOrder) -> DataFrame:
        live_df = _with_live_session(labelled_df, order)
        replay_order = order.regrouped(
            labelled_df, order.keys, ["event_time", "arrival_seq"]
        )
        replay_rules = replace(RIDE_RULES, clock="event_time")
        return (
            aggregate_sessions(live_df, replay_order, replay_rules, aggregates)
            .groupBy("ride_id")
            .agg(
                F.sum("size").alias("event_count"),
                F.sum("live_endings").alias("live_sessions"),
                F.count("*").alias("replay_sessions"),
                F.count_if(is_shared).alias("shared_sessions"),
            )
        )

    return RideSessions(events).per_ride(compare_sessions)


def compute_load_per_minute(events: DataFrame) -> DataFrame:
    """Count open sessions and their buffered events at the end of each minute with traffic.

    Each session and event contributes a positive delta when it enters state and a negative delta
    when it leaves, so the load is a running sum over minutes regardless of session length.
    """

    def build_delta(time_col: str, sessions: int, buffered: Column) -> Column:
        minute = period_number(time_col, MINUTE).alias("minute")
        return F.struct(
            minute,
            F.lit(sessions).alias("sessions"),
            buffered.cast("long").alias("held"),
        )

    open_delta = build_delta("opened_at", 1, F.lit(0))
    close_delta = build_delta("closed_at", -1, -F.col("number_of_ride_events"))
    arrival_delta = build_delta("publish_time", 0, F.col("ride_id").isNotNull())
    deltas_df = materialise(
        RideSessions(events)
        .summaries()
        .select(F.inline(F.array(open_delta, close_delta)))
        .unionByName(events.select(F.inline(F.array(arrival_delta))))
        .groupBy("minute")
        .agg(
            F.bool_or(F.col("sessions") == 0).alias("has_traffic"),
            F.sum("sessions").alias("sessions"),
            F.sum("held").alias("held"),
        )
        .withColumn("fleet", F.lit("all"))
    )
    sessions = F.col("sessions")
    buffered = F.col("held")
    order = KeyOrder.plan(deltas_df, ["fleet"], ["minute"])
    return (
        with_running_aggregates(
            deltas_df,
            order,
            open_before=sum_before(sessions),
            held_before=sum_before(buffered),
        )
        .filter("has_traffic")
        .select(
            F.timestamp_seconds((F.col("minute") + 1) * MINUTE).alias("minute_end"),
            (F.col("open_before") + sessions).alias("open_sessions"),
            (F.col("held_before") + buffered).alias("held_events"),
        )
    )


def compute_daily_completeness(summaries: DataFrame) -> DataFrame:
    """For each session date, count the sessions that closed ``days_late`` days after it.

    ``complete_share`` is the cumulative fraction of that date's sessions visible by then.
    """
    day = utc_day("session_end_time")
    days_late = F.greatest(F.datediff(utc_day("closed_at"), day), F.lit(0))
    window = Window.partitionBy("session_date")
    share = F.sum("sessions").over(window.orderBy("days_late")) / F.sum(
        "sessions"
    ).over(window)
    return (
        summaries.groupBy(day.alias("session_date"), days_late.alias("days_late"))
        .agg(
            F.count("*").alias("sessions"),
            F.sum("number_of_ride_events").alias("event_count"),
        )
        .withColumn("complete_share", share)
    )


def _with_live_session(labelled_df: DataFrame, order: KeyOrder) -> DataFrame:
    """Tag events with their ``live`` session, setting ``live_size`` on its last event only."""
    size = F.col("position") - F.col("session") + 1
    session_continues = F.col("next.session") == F.col("session")
    return with_running_aggregates(labelled_df, order, next=next_row("session")).select(
        "ride_id",
        "arrival_seq",
        "event_time",
        "ride_status",
        F.col("session").alias("live"),
        F.when(session_continues, None).otherwise(size).alias("live_size"),
    )
