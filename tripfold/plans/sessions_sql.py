"""DuckDB SQL for the session queries, plus fragments shared with the other SQL modules."""

EVENT_FIELDS = """ride_id, point_idx, latitude, longitude, event_time, meter_reading,
    meter_increment, ride_status, passenger_count"""
METRIC_COLUMNS = "total_meter_reading, passenger_count, journey_length_seconds, number_of_ride_events"
TIME_SPAN_COLUMNS = "session_start_time, session_end_time"
SESSION_COLUMNS = (
    f"first_arrival_seq, ride_id, {METRIC_COLUMNS}, session_reason, {TIME_SPAN_COLUMNS}"
)

IS_VALID_POSITION = """coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND NOT (latitude = 0 AND longitude = 0), false)"""
SPEED = """CASE WHEN isfinite(total_meter_reading) AND isfinite(journey_length_seconds)
    AND journey_length_seconds > 0 THEN total_meter_reading / journey_length_seconds END"""
SPEED_AGGREGATES = """count(speed) AS speed_count, sum(speed) AS speed_sum, min(speed) AS speed_min,
    max(speed) AS speed_max, avg(speed) AS speed_mean"""
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def seconds(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def utc_day(timestamp: str) -> str:
    return f"({timestamp} AT TIME ZONE 'UTC')::DATE"


def utc_date_trunc(unit: str, timestamp: str) -> str:
    return f"(date_trunc('{unit}', {timestamp} AT TIME ZONE 'UTC') AT TIME ZONE 'UTC')"


def finite_sum(column: str) -> str:
    return f"coalesce(sum({column}) FILTER (isfinite({column})), 0)"


def labelled(
    events: str = "ride_events",
    patience: int = 300,
    order: str = "publish_time, arrival_seq",
) -> str:
    """Build a subquery that adds each event's ``position`` and ``session_number`` within its ride.

    Events with a null ``ride_id`` are dropped. ``patience`` is the inactivity timeout plus any
    watermark delay, in seconds.
    """
    return f"""(
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY {order}) AS position,
            ride_status IS NOT DISTINCT FROM 'dropoff' AS is_terminal
        FROM {events} WHERE ride_id IS NOT NULL
    ), legs AS (
        SELECT *, count(CASE WHEN is_terminal THEN 1 END)
            OVER (PARTITION BY ride_id ORDER BY position {PRECEDING_FRAME}) AS leg
        FROM numbered
    ), waits AS (
        SELECT *, max(event_time)
            OVER (PARTITION BY ride_id, leg ORDER BY position {PRECEDING_FRAME}) AS newest
        FROM legs
    )
    SELECT *, count(CASE WHEN newest IS NULL
            OR publish_time >= {utc_date_trunc("second", "newest")} + to_seconds({patience}) THEN 1 END)
        OVER (PARTITION BY ride_id ORDER BY position) AS session_number
    FROM waits)"""


def sessions(events: str = labelled()) -> str:
    """Build the CTEs ``labelled`` (the given labelled events) and ``sessions`` (their summaries)."""
    return f"""
labelled AS {events}, folded AS (
    SELECT ride_id, session_number,
        first(arrival_seq ORDER BY position) AS first_arrival_seq,
        last(arrival_seq ORDER BY position) AS last_arrival_seq,
        md5(concat_ws('|', ride_id, epoch_us(min(publish_time)), min(arrival_seq))) AS session_id,
        first(meter_reading ORDER BY event_time DESC, position) AS total_meter_reading,
        first(passenger_count ORDER BY event_time DESC, position) AS passenger_count,
        {seconds("min(event_time)", "max(event_time)")} AS journey_length_seconds,
        count(*) AS number_of_ride_events, bool_or(is_terminal) AS finished,
        min(event_time) AS session_start_time, max(event_time) AS session_end_time,
        min(publish_time) AS opened_at, max(publish_time) AS last_published_at,
        {utc_date_trunc("second", "max(event_time)")} + to_seconds(300) AS deadline
    FROM labelled GROUP BY ride_id, session_number
), sessions AS (
    SELECT *, if(finished, 'DROPOFF', 'GARBAGE_COLLECTION') AS session_reason, {SPEED} AS speed,
        if(finished, last_published_at, greatest(last_published_at, deadline)) AS closed_at,
        {utc_day("session_end_time")} AS session_date
    FROM folded
)"""


RIDE_SESSIONS = f"WITH {sessions()} SELECT {SESSION_COLUMNS} FROM sessions"

RIDE_SESSIONS_DELAYED = f"""
WITH {sessions(labelled(patience=300 + 120))} SELECT {SESSION_COLUMNS} FROM sessions
"""

DEDUPLICATED_EVENTS = """(
    SELECT * FROM ride_events QUALIFY row_number() OVER (
        PARTITION BY ride_id, point_idx, event_time ORDER BY publish_time, arrival_seq) = 1)"""

RIDE_SESSIONS_DEDUPLICATED = f"""
WITH {sessions(labelled(DEDUPLICATED_EVENTS))} SELECT {SESSION_COLUMNS} FROM sessions
"""

_CLOCK_CORRECTED_EVENTS = """(
    SELECT * REPLACE (event_time + to_microseconds(coalesce(error, 0)) AS event_time)
    FROM ride_events LEFT JOIN errors USING (ride_id))"""

RIDE_SESSIONS_CLOCK_CORRECTED = f"""
WITH errors AS (
    SELECT ride_id, min(lateness) AS error
    FROM (SELECT *, epoch_us(publish_time) - epoch_us(event_time) AS lateness FROM ride_events)
    GROUP BY ride_id
    HAVING abs(error) >= 300e6 AND max(lateness) - error < 300e6
        AND {seconds("min(publish_time)", "max(publish_time)")} > 300
), {sessions(labelled(_CLOCK_CORRECTED_EVENTS))}
SELECT {SESSION_COLUMNS}, coalesce(error, 0) / 1e6 AS correction_seconds
FROM sessions LEFT JOIN errors USING (ride_id)
"""

REPLAY_SAFE_SESSION_IDS = f"""
WITH {sessions()} SELECT first_arrival_seq, ride_id, session_id, number_of_ride_events FROM sessions
"""

SESSION_SPEED = f"""
WITH {sessions()}
SELECT first_arrival_seq, ride_id, total_meter_reading, journey_length_seconds, speed FROM sessions
"""

SPEED_DISTRIBUTION = (
    f"WITH {sessions()} SELECT count(*) AS sessions, {SPEED_AGGREGATES} FROM sessions"
)

SESSION_EMIT_TIMES = f"""
WITH {sessions()}
SELECT first_arrival_seq, ride_id, session_reason,
    {utc_date_trunc("second", "session_end_time")} AS output_time, closed_at AS emit_time,
    {seconds("session_end_time", "closed_at")} AS wait_seconds
FROM sessions
"""

SESSION_ASSIGN = f"""
SELECT arrival_seq, ride_id, session_number, row_number() OVER session AS event_number,
    first_value(arrival_seq) OVER session AS first_arrival_seq, is_terminal,
    CASE WHEN NOT is_terminal
        THEN {utc_date_trunc("second", "(max(event_time) OVER session)")} + to_seconds(300) END AS deadline
FROM {labelled()}
WINDOW session AS (PARTITION BY ride_id, session_number ORDER BY position)
"""

SESSION_ENDPOINTS = f"""
WITH ends AS (
    SELECT first(arrival_seq ORDER BY position) AS first_arrival_seq, ride_id,
        first(e ORDER BY event_time, position) AS a,
        first(e ORDER BY event_time DESC, position) AS z
    FROM {labelled()} e GROUP BY ride_id, session_number
)
SELECT first_arrival_seq, ride_id,
    a.event_time AS start_time, a.latitude AS start_latitude, a.longitude AS start_longitude,
    a.meter_reading AS start_meter, a.ride_status AS start_status,
    z.event_time AS end_time, z.latitude AS end_latitude, z.longitude AS end_longitude,
    z.meter_reading AS end_meter, z.ride_status AS end_status
FROM ends
"""

_TRACK = (
    "list(struct_pack(event_time, latitude, longitude) ORDER BY event_time, position)"
)

SESSION_TRACKS = f"""
SELECT first(arrival_seq ORDER BY position) AS first_arrival_seq, ride_id,
    count(*) AS number_of_ride_events, coalesce({_TRACK} FILTER ({IS_VALID_POSITION}), []) AS track
FROM {labelled()} GROUP BY ride_id, session_number
"""

_EVENT_TIME_WINDOW = (
    "PARTITION BY ride_id, session_number ORDER BY event_time, position"
)

SESSION_TRACK_SEGMENTS = f"""
WITH {sessions()}, points AS (
    SELECT *, (row_number() OVER ({_EVENT_TIME_WINDOW}) - 1) // 100 + 1 AS segment_number
    FROM labelled WHERE {IS_VALID_POSITION}
)
SELECT first_arrival_seq, ride_id, segment_number, {_TRACK} AS track
FROM points JOIN sessions USING (ride_id, session_number) GROUP BY ALL
"""

SESSION_PATH_DISTANCE = f"""
WITH {sessions()}, steps AS (
    SELECT ride_id, session_number, event_time,
        pow(sin(radians(latitude - lag(latitude) OVER path) / 2), 2)
            + cos(radians(latitude)) * cos(radians(lag(latitude) OVER path))
            * pow(sin(radians(longitude - lag(longitude) OVER path) / 2), 2) AS haversine
    FROM labelled WHERE {IS_VALID_POSITION} WINDOW path AS ({_EVENT_TIME_WINDOW})
)
SELECT first_arrival_seq, ride_id, count(event_time) AS points,
    sum(2 * 6371 * asin(sqrt(least(coalesce(haversine, 0), 1)))) AS distance_km,
    distance_km / nullif({seconds("min(event_time)", "max(event_time)")} / 3600, 0) AS speed_kmh
FROM sessions LEFT JOIN steps USING (ride_id, session_number) GROUP BY first_arrival_seq, ride_id
"""

METER_AUDIT = f"""
WITH {sessions()}, readings AS (
    SELECT ride_id, session_number, event_time, position, meter_reading,
        lag(meter_reading) OVER ({_EVENT_TIME_WINDOW}) AS earlier,
        CASE WHEN earlier IS NOT NULL THEN meter_increment END AS rise
    FROM labelled WHERE isfinite(meter_reading)
)
SELECT first_arrival_seq, ride_id, count(*) AS readings,
    count(*) FILTER (meter_reading < earlier) AS falls, max(meter_reading) AS peak_meter,
    last(meter_reading ORDER BY event_time, position)
        - first(meter_reading ORDER BY event_time, position) AS meter_rise,
    {finite_sum("rise")} AS increment_sum
FROM sessions JOIN readings USING (ride_id, session_number)
GROUP BY first_arrival_seq, ride_id HAVING count(*) >= 2
"""

_ACTIONS_AS_EVENTS = """(
    SELECT user_id AS ride_id, event_id AS arrival_seq, ts AT TIME ZONE 'UTC' AS event_time,
        event_time AS publish_time, if(event_type = 'purchase', 'dropoff', '') AS ride_status,
        event_type, value AS meter_reading, NULL AS passenger_count
    FROM events WHERE ts IS NOT NULL)"""
_ACTION_ORDER = (
    "event_time, arrival_seq, event_type NULLS LAST, meter_reading NULLS LAST"
)

USER_SESSIONS_UNTIL_PURCHASE = f"""
WITH {sessions(labelled(_ACTIONS_AS_EVENTS, 43200, _ACTION_ORDER))}
SELECT ride_id AS user_id, session_number, {TIME_SPAN_COLUMNS}, journey_length_seconds AS length_seconds,
    number_of_ride_events AS event_count, total_meter_reading AS final_value, session_reason
FROM sessions
"""
