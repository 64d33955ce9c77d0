"""Detect and correct meter clock skew.

A clock that lags by the session timeout puts every event in its own session, and one that runs
ahead keeps a ride without a dropoff open. Clock skew appears as constant lateness across a ride's
events, whereas delivery delays vary from event to event.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripfold.functions.times import MICROS_PER_SECOND
from tripfold.operators.sessions import RIDE_RULES, SessionAggregate, SessionRules
from tripfold.operators.summaries import RideSessions, plan_arrival_order
from tripfold.storage.scratch import materialise


def detect_clock_skew(events: DataFrame, rules: SessionRules = RIDE_RULES) -> DataFrame:
    """Return the rides whose clock is skewed by at least the session timeout.

    ``error_micros`` is the ride's minimum lateness, positive when the clock is behind. A ride is
    reported only if its lateness varies by less than the timeout and its publish times span more
    than the timeout.
    """
    publish_micros = F.unix_micros(rules.clock)
    timeout_micros = rules.timeout_seconds * MICROS_PER_SECOND
    lateness = publish_micros - F.unix_micros(rules.time)
    has_stable_lateness = F.max(lateness) - F.min(lateness) < timeout_micros
    span_exceeds_timeout = (
        F.max(publish_micros) - F.min(publish_micros) > timeout_micros
    )
    return (
        events.filter(F.col(rules.key).isNotNull())
        .groupBy(rules.key)
        .agg(
            F.min(lateness).alias("error_micros"),
            (has_stable_lateness & span_exceeds_timeout).alias("is_clear"),
        )
        .filter(F.col("is_clear") & (F.abs("error_micros") >= timeout_micros))
        .drop("is_clear")
    )


def build_clock_corrected_summaries(
    events: DataFrame, rules: SessionRules = RIDE_RULES
) -> DataFrame:
    """Build session summaries after correcting clock skew, adding ``correction_seconds``."""
    order = plan_arrival_order(events, rules)
    correction = F.coalesce("error_micros", F.lit(0))
    corrected = order.look_up(
        events, materialise(detect_clock_skew(events, rules))
    ).withColumn(rules.time, F.timestamp_micros(F.unix_micros(rules.time) + correction))
    return RideSessions(corrected, rules, order).summaries(
        correction_seconds=SessionAggregate(F.max, correction / MICROS_PER_SECOND)
    )
