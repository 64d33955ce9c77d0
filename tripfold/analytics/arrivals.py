"""Event arrival metrics: lateness, out-of-order delivery and status transitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripfold.functions.times import HOUR, period_start, seconds_between, utc_day
from tripfold.operators.quantiles import approx_percentiles
from tripfold.operators.running import max_before, next_row, with_running_aggregates
from tripfold.operators.sessions import RIDE_RULES, SessionAggregate
from tripfold.operators.summaries import plan_arrival_order

LATENESS_PERCENTS = (1, 50, 90, 95, 99)


def lateness_seconds() -> Column:
    """Return seconds from event time to publish time; negative if the meter's clock is ahead."""
    return seconds_between("event_time", "publish_time")


def is_late() -> Column:
    """Return whether an event's lateness is at least the session timeout."""
    return lateness_seconds() >= RIDE_RULES.timeout_seconds


def build_lateness_measures() -> dict[str, SessionAggregate]:
    """Build session aggregates for the number of late events and their maximum lateness."""
    return {
        "late_events": SessionAggregate(F.sum, F.when(is_late(), 1).otherwise(0)),
        "max_lateness_seconds": SessionAggregate(
            F.max, F.when(is_late(), lateness_seconds())
        ),
    }


def estimate_lateness_percentiles(events: DataFrame) -> DataFrame:
    """Estimate lateness percentiles for each publish date."""
    delays = events.select(
        utc_day("publish_time").alias("publish_date"),
        lateness_seconds().alias("lateness_seconds"),
    )
    return approx_percentiles(
        delays,
        "publish_date",
        "lateness_seconds",
        LATENESS_PERCENTS,
        size="event_count",
    )


def count_hourly_arrival_anomalies(events: DataFrame) -> DataFrame:
    """Count events that arrived late, early or out of order within their ride, per publish hour."""
    order = plan_arrival_order(events)
    with_max_time = with_running_aggregates(
        _drop_null_ride_ids(events), order, newest=max_before(F.col("event_time"))
    )
    lag_seconds = F.greatest(seconds_between("event_time", "newest"), F.lit(0.0))
    return with_max_time.groupBy(
        period_start("publish_time", HOUR).alias("publish_hour")
    ).agg(
        F.count("*").alias("event_count"),
        F.count_if(lag_seconds > 0).alias("out_of_order"),
        F.max(lag_seconds).alias("max_behind_seconds"),
        F.count_if(is_late()).alias("late_events"),
        F.count_if(lateness_seconds() < 0).alias("early_events"),
    )


def count_status_transitions(events: DataFrame) -> DataFrame:
    """Count events and rides per status transition; ``is_last`` marks a ride's final event."""
    order = plan_arrival_order(events)
    transitions = with_running_aggregates(
        _drop_null_ride_ids(events), order, next=next_row("ride_status")
    )
    return transitions.groupBy(
        "ride_status",
        F.col("next.ride_status").alias("next_status"),
        F.isnull("next").alias("is_last"),
    ).agg(
        F.count("*").alias("event_count"),
        F.count_distinct("ride_id").alias("ride_count"),
    )


def _drop_null_ride_ids(events: DataFrame) -> DataFrame:
    return events.filter(F.col("ride_id").isNotNull())
