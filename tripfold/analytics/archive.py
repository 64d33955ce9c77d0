"""Data quality checks on the raw archive and reconciliation against the summary table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripfold.functions.geo import has_valid_position
from tripfold.functions.numbers import finite_or_null, total
from tripfold.functions.times import utc_day
from tripfold.operators.duplicates import deduplicate_sessions
from tripfold.operators.intervals import aggregate_in_intervals
from tripfold.operators.key_order import KeyOrder
from tripfold.operators.running import previous_row, with_running_aggregates
from tripfold.schemas import DROPOFF, ENROUTE, EVENT_SCHEMA, PICKUP

# 2 ** 14 HyperLogLog registers give a standard error below 1%.
_SKETCH_PRECISION_BITS = 14
_DAYS_PER_WEEK = 7


def compute_daily_quality(archive: DataFrame) -> DataFrame:
    """Count duplicates and rows with an invalid ride ID, position, meter or status per day."""
    checks = {
        "no_ride_id": F.col("ride_id") != "",
        "bad_position": has_valid_position(),
        "bad_meter": finite_or_null("meter_reading") >= 0,
        "odd_status": F.col("ride_status").isin(PICKUP, ENROUTE, DROPOFF),
    }
    row_count = F.col("count")
    return (
        archive.groupBy(*EVENT_SCHEMA.names)
        .count()
        .groupBy(utc_day("event_time").alias("event_date"))
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(row_count - 1).alias("surplus_copies"),
            *(
                F.sum(F.when(is_valid, 0).otherwise(row_count)).alias(name)
                for name, is_valid in checks.items()
            ),
        )
    )


def missing_points(archive: DataFrame) -> DataFrame:
    """Find gaps in the ``point_idx`` sequence between consecutive archived points of each ride."""
    points = archive.select("ride_id", "point_idx").dropna()
    order = KeyOrder.plan(points, ["ride_id"], ["point_idx"])
    gap_start = F.col("before.point_idx") + 1
    gap_end = F.col("point_idx") - 1
    return (
        with_running_aggregates(
            points.distinct(), order, before=previous_row("point_idx")
        )
        .filter(gap_start < F.col("point_idx"))
        .select(
            "ride_id",
            gap_start.alias("first_missing"),
            gap_end.alias("last_missing"),
            F.try_subtract("point_idx", gap_start).alias("missing_points"),
        )
    )


def estimate_distinct_rides(archive: DataFrame) -> DataFrame:
    """Estimate distinct rides per day and per trailing week from daily HyperLogLog sketches."""
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("ride_id"), _SKETCH_PRECISION_BITS)
    is_same_day = F.col("days_later") == 0
    return (
        archive.filter(F.col("ride_id").isNotNull())
        .groupBy(utc_day("event_time").alias("day"))
        .agg(F.count("*").alias("rows"), sketch.alias("rides"))
        .withColumn("days_later", F.explode(F.lit(list(range(_DAYS_PER_WEEK)))))
        .groupBy(F.date_add("day", "days_later").alias("event_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("rows"))).alias("row_count"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("rides"))).alias(
                "rides_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("rides")).alias("rides_week"),
        )
        .filter(F.col("row_count").isNotNull())
    )


def reconcile_event_counts(history: DataFrame, archive: DataFrame) -> DataFrame:
    """Compare each ride's event count in the summaries with its distinct archived event count."""
    archived_count = F.col("archived_events")
    summarised_count = F.col("summarised_events")
    status = (
        F.when(archived_count == 0, "not_archived")
        .when(F.col("sessions") == 0, "not_summarised")
        .when(summarised_count == archived_count, "equal")
        .when(summarised_count < archived_count, "short")
        .otherwise("over")
    )
    sessions = deduplicate_sessions(history, "ride_id", "number_of_ride_events")
    return (
        sessions.unionByName(
            _deduplicate_events(archive).select("ride_id"), allowMissingColumns=True
        )
        .filter(F.col("ride_id").isNotNull())
        .groupBy("ride_id")
        .agg(
            F.count_if(F.isnull("session_id")).alias("archived_events"),
            F.count("session_id").alias("sessions"),
            total("number_of_ride_events").alias("summarised_events"),
        )
        .withColumn("verdict", status)
    )


def trace_sessions(history: DataFrame, archive: DataFrame) -> DataFrame:
    """Aggregate the distinct archived events matching each stored summary's ride and time range."""
    sessions = deduplicate_sessions(
        history,
        "ride_id",
        "number_of_ride_events",
        "session_start_time",
        "session_end_time",
    )
    matched = aggregate_in_intervals(
        sessions.drop("number_of_ride_events").toDF("id", "key", "start", "end"),
        _deduplicate_events(archive)
        .select("ride_id", "event_time", "point_idx")
        .toDF("key", "time", "value"),
    )
    return sessions.join(matched, F.col("session_id") == F.col("id"), "left").select(
        "session_id",
        "ride_id",
        "number_of_ride_events",
        F.coalesce("matches", F.lit(0)).alias("matched_events"),
        F.col("least").alias("least_point"),
        F.col("greatest").alias("greatest_point"),
    )


def _deduplicate_events(archive: DataFrame) -> DataFrame:
    return archive.select(*EVENT_SCHEMA.names).distinct()
