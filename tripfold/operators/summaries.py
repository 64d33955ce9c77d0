"""Aggregate ride events into one summary row per session."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripfold.functions.times import seconds_between
from tripfold.operators.duplicates import EVENT_DEDUP_KEYS, deduplicate_by_key
from tripfold.operators.key_order import KeyOrder
from tripfold.operators.running import sum_before, with_running_aggregates
from tripfold.operators.sessions import (
    RIDE_RULES,
    SessionAggregate,
    SessionRules,
    at_latest,
    at_opening,
    closing_reason,
    aggregate_sessions,
    label_sessions,
)
from tripfold.schemas import ARRIVAL_ORDER

# Columns that sort a ride's summaries by when their sessions opened.
OPENING_ORDER = ("opened_at", "first_arrival_seq")


def journey_aggregates(rules: SessionRules) -> dict[str, SessionAggregate]:
    """Return the session aggregates computed from event payload fields."""
    return {
        "session_start_time": SessionAggregate(F.min, F.col(rules.time)),
        "session_end_time": SessionAggregate(F.max, F.col(rules.time)),
        "total_meter_reading": SessionAggregate(at_latest, F.col("meter_reading")),
        "passenger_count": SessionAggregate(at_latest, F.col("passenger_count")),
        "number_of_ride_events": SessionAggregate(F.sum, F.lit(1)),
    }


def ride_aggregates(rules: SessionRules) -> dict[str, SessionAggregate]:
    """Return the journey aggregates plus those computed from delivery metadata."""
    arrival_seq = F.col("arrival_seq")
    publish_time = F.col(rules.clock)
    return journey_aggregates(rules) | {
        "first_arrival_seq": SessionAggregate(at_opening, arrival_seq),
        "least_arrival_seq": SessionAggregate(F.min, arrival_seq),
        "dropoff_seq": SessionAggregate(
            F.max, F.when(F.col("is_terminal"), arrival_seq)
        ),
        "opened_at": SessionAggregate(at_opening, publish_time),
        "last_published_at": SessionAggregate(F.max, publish_time),
    }


def earliest_first(*fields: Column | str) -> Column:
    """Wrap ``fields`` in a struct that sorts by ascending event time, then by arrival."""
    return F.struct("event_time", *ARRIVAL_ORDER, *fields)


def latest_first(*fields: Column | str) -> Column:
    """Wrap ``fields`` in a struct that sorts by descending event time, then by arrival."""
    negated_time = -F.unix_micros("event_time")
    return F.struct(negated_time.alias("age"), *ARRIVAL_ORDER, "event_time", *fields)


def has_dropoff() -> Column:
    """Return whether an aggregated session was closed by a terminal event."""
    return F.col("dropoff_seq").isNotNull()


def with_summary_columns(sessions_df: DataFrame, rules: SessionRules) -> DataFrame:
    """Add the remaining summary table columns, derived from the ride aggregates.

    ``session_id`` is a hash of the ride key and the session's first deliveries, so it is stable
    across retries and replays. ``closed_at`` is the publish time at which the summary is final.
    """
    deadline = rules.deadline("session_end_time")
    expires_at = F.timestamp_seconds(F.unix_seconds(deadline) + rules.delay_seconds)
    return sessions_df.withColumns(
        {
            "session_id": rules.session_id(
                F.unix_micros("opened_at"), "least_arrival_seq"
            ),
            "journey_length_seconds": seconds_between(
                "session_start_time", "session_end_time"
            ),
            "session_reason": closing_reason(has_dropoff()),
            "deadline": deadline,
            "closed_at": F.greatest(
                "last_published_at", F.when(~has_dropoff(), expires_at)
            ),
        }
    )


def with_session_number(summaries: DataFrame) -> DataFrame:
    """Add a 1-based ``session_number`` per ride, ordered by when each session opened."""
    order = KeyOrder.plan(summaries, ["ride_id"], OPENING_ORDER)
    numbered_df = with_running_aggregates(
        summaries, order, session_number=sum_before(F.lit(1))
    )
    return numbered_df.withColumn("session_number", F.col("session_number") + 1)


def plan_arrival_order(events: DataFrame, rules: SessionRules = RIDE_RULES) -> KeyOrder:
    """Plan a :class:`KeyOrder` that sorts each ride's events by arrival."""
    return KeyOrder.plan(events, [rules.key], rules.arrival_order)


class RideSessions:
    """Batch sessionisation of ride events in arrival order.

    Sessions still open at the end of the input are closed as timeouts. The events are counted and
    sampled before sessionisation, so materialise or cache them if they are expensive to compute.
    """

    def __init__(
        self,
        events: DataFrame,
        rules: SessionRules = RIDE_RULES,
        order: KeyOrder | None = None,
    ):
        self.rules = rules
        self.order = order or plan_arrival_order(events, rules)
        self._events = events

    @property
    def opening_order(self) -> KeyOrder:
        """The ordering of each ride's :meth:`summaries` by when their sessions opened."""
        return self.order.by(*OPENING_ORDER)

    def summaries(self, **extra_measures: SessionAggregate) -> DataFrame:
        """Return one row per session with ride aggregates, derived columns and extra measures."""
        aggregates = ride_aggregates(self.rules) | extra_measures
        sessions_df = aggregate_sessions(
            self._events, self.order, self.rules, aggregates
        )
        return with_summary_columns(sessions_df, self.rules)

    def per_ride(
        self, transform: Callable[[DataFrame, KeyOrder], DataFrame], *columns: str
    ) -> DataFrame:
        """Apply ``transform(labelled_events, order)``, which must process each ride independently.

        Its input has the columns the rules need, the :func:`label_sessions` labels and ``columns``.
        """
        rules = self.rules
        required_cols = [
            rules.key,
            rules.time,
            rules.status,
            *rules.arrival_order,
            *columns,
        ]
        return self.order.apart(
            self._events.select(*dict.fromkeys(required_cols)),
            lambda events, order: transform(
                label_sessions(events, order, rules), order
            ),
        )


def summarise_deduplicated_events(
    events: DataFrame, rules: SessionRules = RIDE_RULES
) -> DataFrame:
    """Deduplicate events, keeping the first delivery of each, and return the session summaries."""
    dedup_keys = [rules.names.get(name, name) for name in EVENT_DEDUP_KEYS]

    def summarise(deliveries: DataFrame, order: KeyOrder) -> DataFrame:
        deduplicated_df = deduplicate_by_key(
            deliveries, dedup_keys, rules.arrival_order
        )
        return RideSessions(deduplicated_df, rules, order).summaries()

    return plan_arrival_order(events, rules).apart(events, summarise)
