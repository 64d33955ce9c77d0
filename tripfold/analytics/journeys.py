"""Per-session analytics: event numbering, endpoints, tracks, distances and meter audits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripfold.functions.geo import great_circle_km, has_valid_position
from tripfold.functions.numbers import finite_or_null, finite_sum
from tripfold.functions.times import HOUR, seconds_between
from tripfold.operators.key_order import KeyOrder
from tripfold.operators.running import (
    RunningAggregate,
    max_before,
    previous_row,
    sum_before,
    with_running_aggregates,
)
from tripfold.operators.sessions import SessionAggregate, at_opening, is_session_start
from tripfold.operators.summaries import RideSessions, earliest_first, latest_first

_POSITION = ("latitude", "longitude")
_TIME_ORDER = ("event_time", "position")
_ENDPOINT_FIELDS = {
    "latitude": "latitude",
    "longitude": "longitude",
    "meter": "meter_reading",
    "status": "ride_status",
}


def number_session_events(sessions: RideSessions) -> DataFrame:
    """Return each event's session number, number within the session and resulting deadline."""
    start_event = F.when(is_session_start(), F.struct("position", "arrival_seq"))
    new_session_flag = is_session_start().cast("long")
    deadline = sessions.rules.deadline(
        F.greatest("event_time", F.when(~is_session_start(), F.col("previous_time")))
    )

    def number_events(events: DataFrame, order: KeyOrder) -> DataFrame:
        with_session_starts = with_running_aggregates(
            events,
            order,
            opened=sum_before(new_session_flag),
            opener=max_before(start_event),
        )
        return with_session_starts.select(
            "arrival_seq",
            "ride_id",
            (F.col("opened") + new_session_flag).alias("session_number"),
            (F.col("position") - F.col("session") + 1).alias("event_number"),
            F.coalesce(start_event, "opener")["arrival_seq"].alias("first_arrival_seq"),
            "is_terminal",
            F.when(~F.col("is_terminal"), deadline).alias("deadline"),
        )

    return sessions.per_ride(number_events)


def get_session_endpoints(sessions: RideSessions) -> DataFrame:
    """Return the time, position, meter and status of each session's earliest and latest event."""
    endpoints = sessions.summaries(
        start=SessionAggregate(F.min, earliest_first(*_ENDPOINT_FIELDS.values())),
        end=SessionAggregate(F.min, latest_first(*_ENDPOINT_FIELDS.values())),
    )
    columns = [
        F.col(endpoint)[field].alias(f"{endpoint}_{name}")
        for endpoint in ("start", "end")
        for name, field in {"time": "event_time", **_ENDPOINT_FIELDS}.items()
    ]
    return endpoints.select("first_arrival_seq", "ride_id", *columns)


def build_tracks(sessions: RideSessions) -> DataFrame:
    """Collect each session's valid positions into an array ordered by event time.

    The array must fit in a single row. For unbounded sessions, use :func:`build_track_segments`.
    """

    def aggregate_tracks(events: DataFrame, _: KeyOrder) -> DataFrame:
        return _aggregate_per_session(
            events, F.count("*").alias("number_of_ride_events"), _collect_track()
        )

    return sessions.per_ride(aggregate_tracks, *_POSITION)


def build_track_segments(
    sessions: RideSessions, points_per_segment: int = 100
) -> DataFrame:
    """Split tracks into numbered, size-bounded segments, omitting sessions with no valid position."""
    start_event = F.when(is_session_start(), F.struct("position", "arrival_seq"))
    first_arrival_seq = F.coalesce(start_event, "opener")["arrival_seq"].alias(
        "first_arrival_seq"
    )
    segment_number = (F.floor(F.col("rank") / points_per_segment) + 1).alias(
        "segment_number"
    )

    def split_into_segments(events: DataFrame, order: KeyOrder) -> DataFrame:
        points = with_running_aggregates(
            events, order, opener=max_before(start_event)
        ).filter(has_valid_position())
        ranked = _with_running_aggregates(
            points, order, F.lit(True), rank=sum_before(F.lit(1))
        )
        return ranked.groupBy(first_arrival_seq, "ride_id", segment_number).agg(
            _collect_track()
        )

    return sessions.per_ride(split_into_segments, *_POSITION)


def compute_path_distances(sessions: RideSessions) -> DataFrame:
    """Compute each session's distance and speed over its valid positions, including GPS jumps."""
    is_valid_point = F.col("is_chosen")
    point_time = F.when(is_valid_point, F.col("event_time"))
    distance = finite_sum(
        F.when(is_valid_point, great_circle_km(F.col("before"), F.struct(*_POSITION)))
    )
    hours = seconds_between(F.min(point_time), F.max(point_time)) / HOUR

    def aggregate_distances(events: DataFrame, order: KeyOrder) -> DataFrame:
        previous_position = previous_row(*_POSITION)
        return _aggregate_per_session(
            _with_running_aggregates(
                events, order, has_valid_position(), before=previous_position
            ),
            F.count_if(is_valid_point).alias("points"),
            distance.alias("distance_km"),
            F.try_divide(distance, hours).alias("speed_kmh"),
        )

    return sessions.per_ride(aggregate_distances, *_POSITION)


def audit_meters(sessions: RideSessions) -> DataFrame:
    """Report each session's meter decreases, net meter change and sum of reported increments."""
    reading = finite_or_null("meter_reading")
    reading_rank = F.when(F.col("is_chosen"), F.col("rank"))
    increment = F.when(reading_rank > 0, F.col("meter_increment"))

    def aggregate_readings(events: DataFrame, order: KeyOrder) -> DataFrame:
        running_aggregates = {
            "before": previous_row("meter_reading"),
            "rank": sum_before(F.lit(1)),
        }
        return _aggregate_per_session(
            _with_running_aggregates(
                events, order, reading.isNotNull(), **running_aggregates
            ),
            F.count(reading).alias("readings"),
            F.count_if(reading < F.col("before.meter_reading")).alias("falls"),
            F.max(reading).alias("peak_meter"),
            (F.max_by(reading, reading_rank) - F.min_by(reading, reading_rank)).alias(
                "meter_rise"
            ),
            finite_sum(increment).alias("increment_sum"),
        )

    return sessions.per_ride(
        aggregate_readings, "meter_reading", "meter_increment"
    ).filter("readings >= 2")


def _with_running_aggregates(
    events: DataFrame,
    order: KeyOrder,
    condition: Column,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates ordered by event time within each session.

    Events matching ``condition`` are flagged as ``is_chosen`` and aggregated separately.
    """
    flagged = events.withColumn("is_chosen", F.coalesce(condition, F.lit(False)))
    event_time_order = order.regrouped(
        flagged, [*order.keys, "session", "is_chosen"], _TIME_ORDER
    )
    return with_running_aggregates(flagged, event_time_order, **aggregates)


def _aggregate_per_session(session_events: DataFrame, *aggregates: Column) -> DataFrame:
    aggregated = session_events.groupBy("ride_id", "session").agg(
        at_opening("arrival_seq").alias("first_arrival_seq"),
        F.struct(*aggregates).alias("figures"),
    )
    return aggregated.select("first_arrival_seq", "ride_id", "figures.*")


def _collect_track() -> Column:
    """Return an aggregate expression that collects valid positions in event-time order."""
    sortable_point = F.struct(
        *_TIME_ORDER, F.struct("event_time", *_POSITION).alias("point")
    )
    points = F.collect_list(F.when(has_valid_position(), sortable_point))
    return F.sort_array(points)["point"].alias("track")
