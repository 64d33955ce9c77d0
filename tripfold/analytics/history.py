"""Reports on the session summary table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripfold.functions.numbers import finite_or_null, finite_sum, total
from tripfold.functions.times import seconds_between, utc_day
from tripfold.operators.duplicates import deduplicate_sessions
from tripfold.operators.key_order import KeyOrder
from tripfold.operators.medians import compute_median_bounds
from tripfold.operators.running import max_before, sum_before, with_running_aggregates
from tripfold.schemas import REASON_TERMINAL

_REPORT_KEYS = ["row_level", "session_date", "session_reason"]


def build_daily_report(history: DataFrame) -> DataFrame:
    """Roll up sessions, revenue and durations by day and reason, with daily and grand totals."""
    level = F.col("row_level")
    sessions = (
        deduplicate_sessions(
            history,
            "ride_id",
            "session_reason",
            "number_of_ride_events",
            "total_meter_reading",
            utc_day("session_end_time").alias("session_date"),
            finite_or_null("journey_length_seconds").alias("seconds"),
        )
        .withColumn("row_level", F.explode(F.lit(["reason", "day", "all"])))
        .withColumns(
            {
                "session_date": F.when(level != "all", F.col("session_date")),
                "session_reason": F.when(level == "reason", F.col("session_reason")),
            }
        )
    )
    # The placeholder guarantees a grand total row for empty input without affecting the aggregates.
    placeholder = history.sparkSession.range(1, numPartitions=1).select(
        F.lit("all").alias("row_level")
    )
    totals = (
        sessions.unionByName(placeholder, allowMissingColumns=True)
        .groupBy(*_REPORT_KEYS)
        .agg(
            F.count("session_id").alias("sessions"),
            F.count_distinct("ride_id").alias("ride_count"),
            total("number_of_ride_events").alias("event_count"),
            finite_sum("total_meter_reading").alias("meter_sum"),
            F.avg("seconds").alias("mean_seconds"),
        )
    )
    medians = compute_median_bounds(sessions, _REPORT_KEYS, "seconds").select(
        F.struct(*_REPORT_KEYS).alias("row"),
        (F.col("lower_middle") / 2 + F.col("upper_middle") / 2).alias("median_seconds"),
    )
    # A struct join key makes the join null-safe; daily and grand total rows have null keys.
    keyed_totals = totals.withColumn("row", F.struct(*_REPORT_KEYS))
    return keyed_totals.join(medians, "row", "left").drop("row")


def stitch_trips(history: DataFrame, max_gap_seconds: int = 1800) -> DataFrame:
    """Merge each ride's overlapping and fragmented sessions into trips.

    A session is merged into the previous trip if they overlap, or if that trip did not end with a
    dropoff and the gap between them is at most ``max_gap_seconds``.
    """
    start = F.col("session_start_time")
    end = F.col("session_end_time")
    is_dropoff = F.col("session_reason") == REASON_TERMINAL
    sessions = deduplicate_sessions(
        history.filter(F.col("ride_id").isNotNull()),
        *(
            "ride_id",
            "session_reason",
            "number_of_ride_events",
            "total_meter_reading",
            start,
            end,
        ),
    )
    order = KeyOrder.plan(history, ["ride_id"], [start, end, "session_id"])
    with_previous_end = with_running_aggregates(
        sessions,
        order,
        reached=max_before(end),
        dropped_off=max_before(F.when(is_dropoff, end)),
    )
    gap_seconds = seconds_between("reached", start)
    allowed_gap = F.when(F.col("dropped_off") == F.col("reached"), 0).otherwise(
        max_gap_seconds
    )
    new_trip_flag = F.when(gap_seconds <= allowed_gap, 0).otherwise(1)
    latest_first = F.struct(-F.unix_micros(end), start, "session_id")
    return (
        with_running_aggregates(
            with_previous_end, order, trips_before=sum_before(new_trip_flag)
        )
        .groupBy(
            "ride_id", (F.col("trips_before") + new_trip_flag).alias("trip_number")
        )
        .agg(
            F.min(start).alias("trip_start"),
            F.max(end).alias("trip_end"),
            F.count("*").alias("fragments"),
            F.sum("number_of_ride_events").alias("event_count"),
            F.min_by("total_meter_reading", latest_first).alias("total_meter_reading"),
            F.bool_or(is_dropoff).alias("completed"),
        )
    )
