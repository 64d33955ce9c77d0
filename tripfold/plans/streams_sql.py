"""DuckDB SQL for the expected output of each streaming job after it has read all its input."""

from tripfold.plans.jobs_sql import BATCH_SESSION_JOB
from tripfold.plans.messages_sql import DECODED_CTES, PARSE_EVENTS
from tripfold.plans.sessions_sql import (
    EVENT_FIELDS,
    METRIC_COLUMNS,
    RIDE_SESSIONS,
    RIDE_SESSIONS_DELAYED,
    SPEED_AGGREGATES,
    TIME_SPAN_COLUMNS,
    utc_date_trunc,
    finite_sum,
    labelled,
    seconds,
    sessions,
    utc_day,
)

_MAX_PUBLISH_TIME = "(SELECT max(publish_time) FROM ride_events)"

STREAM_SESSION_JOB = BATCH_SESSION_JOB
STREAM_SESSION_JOB_RESTART = BATCH_SESSION_JOB
STREAM_BROKER_SESSION_JOB = BATCH_SESSION_JOB
STREAM_INGEST = PARSE_EVENTS
STREAM_SESSIONS = RIDE_SESSIONS
STREAM_SESSIONS_WITH_DELAY = RIDE_SESSIONS_DELAYED

STREAM_SESSION_JOB_WITH_ARCHIVE = f"""
WITH {DECODED_CTES}, {sessions(labelled("accepted"))}
SELECT 'archive' AS table_name, {utc_day("event_time")} AS partition_date, count(*) AS row_count,
    count(DISTINCT ride_id) AS ride_count, count(*) AS event_count
FROM accepted GROUP BY 2
UNION ALL
SELECT 'sessions', session_date, count(*), count(DISTINCT ride_id),
    sum(number_of_ride_events)::BIGINT
FROM sessions GROUP BY 2
"""

STREAM_ARCHIVE_JOB = f"""
WITH {DECODED_CTES} SELECT {EVENT_FIELDS}, {utc_day("event_time")} AS event_date FROM accepted
"""

STREAM_DROPOFF_CLOSE = f"""
WITH {sessions()}
SELECT last_arrival_seq AS dropoff_seq, ride_id, closed_at AS emit_time, {METRIC_COLUMNS}, {TIME_SPAN_COLUMNS}
FROM sessions WHERE finished
"""

STREAM_TIMEOUT_CLOSE = f"""
WITH {sessions()}
SELECT first_arrival_seq, ride_id, deadline, {METRIC_COLUMNS}, {TIME_SPAN_COLUMNS}
FROM sessions WHERE NOT finished AND deadline <= {_MAX_PUBLISH_TIME}
"""

STREAM_OPEN_SESSIONS = f"""
WITH {sessions()}
SELECT ride_id, deadline, {METRIC_COLUMNS}, {TIME_SPAN_COLUMNS}
FROM sessions WHERE NOT finished AND deadline > {_MAX_PUBLISH_TIME}
"""

STREAM_LATE_EVENTS = f"""
WITH {sessions()}
SELECT first_arrival_seq, ride_id, number_of_ride_events, count(*) AS late_events,
    max({seconds("event_time", "publish_time")}) AS max_lateness_seconds, session_end_time,
    session_reason
FROM sessions JOIN labelled USING (ride_id, session_number)
WHERE publish_time >= event_time + to_seconds(300) GROUP BY ALL
"""

# Saved events sort first, in array order, and never close a session or trigger a timeout.
_SAVED_AND_NEW_EVENTS = """(
    SELECT ride_id, place AS arrival_seq, NULL::TIMESTAMPTZ AS publish_time, e.event_time,
        e.meter_reading, e.passenger_count, 'saved' AS ride_status
    FROM (SELECT ride_id, unnest(saved_events) AS e, generate_subscripts(saved_events, 1) AS place
        FROM open_rides)
    WHERE e.event_time IS NOT NULL
    UNION ALL BY NAME SELECT * FROM ride_events)"""

STREAM_RESUME_SAVED_RIDES = f"""
WITH {sessions(labelled(_SAVED_AND_NEW_EVENTS, order="publish_time NULLS FIRST, arrival_seq"))}
SELECT ride_id, session_number, {METRIC_COLUMNS}, session_reason, {TIME_SPAN_COLUMNS}, saved_count
FROM sessions JOIN (
    SELECT ride_id, session_number, count(*) - count(publish_time) AS saved_count
    FROM labelled GROUP BY ALL) USING (ride_id, session_number)
"""

STREAM_JOB_METRICS = f"""
WITH {sessions()}
SELECT (SELECT count(ride_id) FROM ride_events) AS ride_events_received,
    coalesce(sum(number_of_ride_events), 0)::BIGINT AS ride_events_processed,
    count(*) AS sessions_processed, {SPEED_AGGREGATES}
FROM sessions WHERE finished OR deadline <= {_MAX_PUBLISH_TIME}
"""

STREAM_RIDE_TOTALS_UPSERT = f"""
SELECT ride_id, max(session_number) AS sessions, count(*) FILTER (is_terminal) AS dropoff_sessions,
    count(*) AS event_count,
    min(event_time) AS first_event_time, max(event_time) AS last_event_time,
    first(meter_reading ORDER BY event_time DESC, position) AS total_meter_reading
FROM {labelled()} GROUP BY ride_id
"""

STREAM_HOURLY_SESSION_TOTALS = f"""
WITH {sessions()}
SELECT {utc_date_trunc("hour", "session_end_time")} AS end_hour, session_reason, count(*) AS sessions,
    sum(number_of_ride_events)::BIGINT AS event_count,
    {finite_sum("total_meter_reading")} AS meter_sum
FROM sessions GROUP BY 1, 2
"""

STREAM_LATEST_POSITION_UPSERT = f"""
SELECT {EVENT_FIELDS}, count(*) OVER (PARTITION BY ride_id) AS events_seen
FROM ride_events WHERE ride_id IS NOT NULL
QUALIFY row_number()
    OVER (PARTITION BY ride_id ORDER BY event_time DESC, publish_time, arrival_seq) = 1
"""

STREAM_DROP_REDELIVERIES = """
SELECT * FROM ride_messages
QUALIFY row_number() OVER (PARTITION BY message_id, publish_time ORDER BY arrival_seq) = 1
"""

STREAM_INGEST_HEALTH = f"""
WITH {DECODED_CTES}, outcomes AS (
    SELECT {utc_date_trunc("hour", "publish_time")} AS publish_hour,
        coalesce(reject_reason, 'accepted') AS outcome, count(*) AS messages,
        coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
    FROM decoded GROUP BY 1, 2
)
SELECT *, messages / sum(messages) OVER (PARTITION BY publish_hour) AS share FROM outcomes
"""

STREAM_METER_RUN_RATE = f"""
SELECT to_timestamp((floor(epoch_us(event_time) / 900e6) - back) * 900) AS window_start,
    count(*) AS event_count, count(*) FILTER (ride_status = 'dropoff') AS dropoffs,
    {finite_sum("meter_increment")} AS increment_sum
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM ride_events) GROUP BY 1
"""
