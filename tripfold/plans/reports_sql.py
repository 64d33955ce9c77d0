"""DuckDB SQL for the exact (non-approximate) reports."""

from tripfold.plans.sessions_sql import (
    PRECEDING_FRAME,
    SPEED,
    IS_VALID_POSITION,
    utc_date_trunc,
    finite_sum,
    labelled,
    seconds,
    sessions,
    utc_day,
)

_ARRIVAL_WINDOW = "PARTITION BY ride_id ORDER BY publish_time, arrival_seq"
_CELL_COLUMNS = (
    "floor(latitude * 256)::INT AS cell_row, floor(longitude * 256)::INT AS cell_col"
)
_HISTORY = f"""(
    SELECT DISTINCT *, {utc_day("session_end_time")} AS session_date FROM session_history)"""

ARRIVAL_DISORDER_HOURLY = f"""
WITH compared AS (
    SELECT *, max(event_time) OVER ({_ARRIVAL_WINDOW} {PRECEDING_FRAME}) AS newest
    FROM ride_events WHERE ride_id IS NOT NULL
)
SELECT {utc_date_trunc("hour", "publish_time")} AS publish_hour, count(*) AS event_count,
    count(*) FILTER (event_time < newest) AS out_of_order,
    greatest(max({seconds("event_time", "newest")}), 0) AS max_behind_seconds,
    count(*) FILTER (publish_time >= event_time + to_seconds(300)) AS late_events,
    count(*) FILTER (publish_time < event_time) AS early_events
FROM compared GROUP BY 1
"""

PARTITION_BACKLOG = f"""
WITH matched AS (
    SELECT publish_time, partition_id, ready_time
    FROM ride_messages JOIN message_partitions USING (arrival_seq)
), minutes AS (
    SELECT DISTINCT {utc_date_trunc("minute", "publish_time")} + to_seconds(60) AS minute_end FROM matched
), waiting AS (
    SELECT minute_end, partition_id, count(*) AS waiting_messages,
        {seconds("min(publish_time)", "minute_end")} AS oldest_wait_seconds
    FROM minutes JOIN matched ON publish_time < minute_end AND ready_time >= minute_end
    GROUP BY 1, 2
)
SELECT *,
    oldest_wait_seconds = max(oldest_wait_seconds) OVER (PARTITION BY minute_end) AS is_slowest
FROM waiting
"""

STATUS_TRANSITIONS = f"""
WITH paired AS (
    SELECT ride_id, ride_status, lead(ride_status) OVER ({_ARRIVAL_WINDOW}) AS next_status,
        lead(arrival_seq) OVER ({_ARRIVAL_WINDOW}) IS NULL AS is_last
    FROM ride_events WHERE ride_id IS NOT NULL
)
SELECT ride_status, next_status, is_last, count(*) AS event_count,
    count(DISTINCT ride_id) AS ride_count
FROM paired GROUP BY ALL
"""

TIMEOUT_DELAY_SWEEP = " UNION ALL ".join(f"""
SELECT {timeout} AS timeout_seconds, {delay} AS delay_seconds, count(*) AS sessions,
    count(*) FILTER (NOT finished) AS timed_out, count(*) FILTER (size = 1) AS single_event,
    count(*) FILTER (session_number = 2) AS split_rides, coalesce(max(size), 0) AS largest_session
FROM (
    SELECT session_number, count(*) AS size, bool_or(is_terminal) AS finished
    FROM {labelled(patience=timeout + delay)} GROUP BY ride_id, session_number)
""" for timeout in (60, 300, 900, 3600) for delay in (0, 120))

TIMEOUT_CAUSES = f"""
WITH {sessions()}
SELECT first_arrival_seq, ride_id, number_of_ride_events, session_end_time, CASE
    WHEN EXISTS (FROM sessions o WHERE o.ride_id = s.ride_id AND o.finished
        AND o.session_number < s.session_number AND o.session_end_time >= s.session_end_time)
        THEN 'straggler'
    WHEN EXISTS (FROM labelled e WHERE e.ride_id = s.ride_id AND e.session_number = s.session_number
        AND translate(trim(e.ride_status, ' '), 'DROPF', 'dropf') = 'dropoff')
        THEN 'misspelt_dropoff'
    WHEN EXISTS (FROM sessions o WHERE o.ride_id = s.ride_id
        AND o.session_number > s.session_number)
        THEN 'resumed'
    WHEN deadline > (SELECT max(publish_time) FROM ride_events) THEN 'end_of_input'
    ELSE 'vanished' END AS cause
FROM sessions s WHERE NOT finished
"""

_REPLAYED_EVENTS = "(SELECT * REPLACE (event_time AS publish_time) FROM ride_events)"
_SELECT_SESSION_MEMBERS = (
    "SELECT ride_id, list(arrival_seq ORDER BY arrival_seq) AS members"
)

LIVE_VS_REPLAY_RIDES = f"""
WITH live AS ({_SELECT_SESSION_MEMBERS} FROM {labelled()} GROUP BY ride_id, session_number),
replayed AS ({_SELECT_SESSION_MEMBERS} FROM {labelled(_REPLAYED_EVENTS)} GROUP BY ride_id, session_number)
SELECT ride_id, sum(len(live.members))::BIGINT AS event_count, count(live.members) AS live_sessions,
    count(replayed.members) AS replay_sessions,
    count(*) FILTER (live.members = replayed.members) AS shared_sessions
FROM live FULL JOIN replayed USING (ride_id, members) GROUP BY ride_id
"""

OPEN_SESSIONS_PER_MINUTE = f"""
WITH {sessions()}, minutes AS (
    SELECT DISTINCT {utc_date_trunc("minute", "publish_time")} + to_seconds(60) AS minute_end FROM ride_events
), held AS (
    SELECT publish_time, closed_at, first_arrival_seq
    FROM labelled JOIN sessions USING (ride_id, session_number)
)
SELECT minute_end, count(DISTINCT first_arrival_seq) AS open_sessions,
    count(first_arrival_seq) AS held_events
FROM minutes LEFT JOIN held ON publish_time < minute_end AND closed_at >= minute_end GROUP BY 1
"""

SESSION_DAY_COMPLETENESS = f"""
WITH {sessions()}, closings AS (
    SELECT session_date, greatest({utc_day("closed_at")} - session_date, 0)::INT AS days_late,
        count(*) AS sessions, sum(number_of_ride_events)::BIGINT AS event_count
    FROM sessions GROUP BY 1, 2
)
SELECT *, sum(sessions) OVER (PARTITION BY session_date ORDER BY days_late)
    / sum(sessions) OVER (PARTITION BY session_date) AS complete_share
FROM closings
"""

_LOCATED_CTES = f"""
points AS (SELECT *, {_CELL_COLUMNS} FROM labelled WHERE {IS_VALID_POSITION}), located AS (
    SELECT ride_id, session_number, finished,
        first([cell_row, cell_col] ORDER BY event_time, position) AS origin,
        first([cell_row, cell_col] ORDER BY event_time DESC, position) AS destination,
        {seconds("min(event_time)", "max(event_time)")} AS duration
    FROM points JOIN sessions USING (ride_id, session_number)
    GROUP BY ride_id, session_number, finished HAVING count(*) >= 2
)"""

ORIGIN_DESTINATION_FLOWS = f"""
WITH {sessions()}, {_LOCATED_CTES}
SELECT origin[1] AS origin_row, origin[2] AS origin_col, destination[1] AS destination_row,
    destination[2] AS destination_col, count(*) AS sessions, avg(duration) AS mean_seconds
FROM located WHERE finished GROUP BY ALL
"""

SIGNAL_LOSS_CELLS = f"""
WITH {sessions()}, {_LOCATED_CTES}
SELECT cell_row, cell_col, count(*) AS sessions_seen,
    count(*) FILTER (NOT finished AND destination = [cell_row, cell_col]) AS sessions_lost,
    sessions_lost / sessions_seen AS loss_share
FROM (SELECT DISTINCT ride_id, session_number, cell_row, cell_col FROM points)
JOIN located USING (ride_id, session_number) GROUP BY cell_row, cell_col
"""

DROPOFF_HOTSPOTS = f"""
WITH RECURSIVE cells AS (
    SELECT {_CELL_COLUMNS}, count(*) AS dropoffs FROM ride_events
    WHERE ride_status = 'dropoff' AND {IS_VALID_POSITION} GROUP BY ALL
), busy AS (
    SELECT * FROM cells QUALIFY dropoffs * count(*) OVER () >= sum(dropoffs) OVER ()
), reached AS (
    SELECT [cell_row, cell_col] AS source, cell_row, cell_col FROM busy
    UNION
    SELECT source, b.cell_row, b.cell_col FROM reached r JOIN busy b
        ON abs(r.cell_row - b.cell_row) <= 1 AND abs(r.cell_col - b.cell_col) <= 1
), named AS (SELECT cell_row, cell_col, min(source) AS hotspot FROM reached GROUP BY ALL)
SELECT cell_row, cell_col, dropoffs, hotspot[1] AS hotspot_row, hotspot[2] AS hotspot_col,
    count(*) OVER (PARTITION BY hotspot) AS hotspot_cells,
    (sum(dropoffs) OVER (PARTITION BY hotspot))::BIGINT AS hotspot_dropoffs
FROM busy JOIN named USING (cell_row, cell_col)
"""

ARCHIVE_DAILY_QUALITY = f"""
SELECT {utc_day("event_time")} AS event_date, count(*) AS row_count,
    count(*) - count(DISTINCT a) AS surplus_copies,
    count(*) FILTER (coalesce(ride_id, '') = '') AS no_ride_id,
    count(*) FILTER (NOT {IS_VALID_POSITION}) AS bad_position,
    count(*) FILTER (meter_reading IS NULL OR meter_reading < 0 OR NOT isfinite(meter_reading))
        AS bad_meter,
    count(*) FILTER (coalesce(ride_status, '') NOT IN ('pickup', 'enroute', 'dropoff'))
        AS odd_status
FROM ride_archive a GROUP BY 1
"""

MISSING_POINT_RANGES = """
SELECT ride_id, earlier + 1 AS first_missing, point_idx - 1 AS last_missing,
    point_idx - earlier - 1 AS missing_points
FROM (
    SELECT ride_id, point_idx,
        lag(point_idx) OVER (PARTITION BY ride_id ORDER BY point_idx) AS earlier
    FROM ride_archive WHERE ride_id IS NOT NULL AND point_idx IS NOT NULL)
WHERE point_idx - earlier > 1
"""

RECONCILE_HISTORY_WITH_ARCHIVE = f"""
WITH archived AS (
    SELECT ride_id, count(*) AS held FROM (SELECT DISTINCT * FROM ride_archive)
    WHERE ride_id IS NOT NULL GROUP BY 1
), summarised AS (
    SELECT ride_id, count(*) AS pieces, sum(number_of_ride_events)::BIGINT AS counted
    FROM {_HISTORY} WHERE ride_id IS NOT NULL GROUP BY 1
)
SELECT ride_id, coalesce(held, 0) AS archived_events, coalesce(pieces, 0) AS sessions,
    coalesce(counted, 0) AS summarised_events,
    CASE WHEN held IS NULL THEN 'not_archived' WHEN pieces IS NULL THEN 'not_summarised'
        WHEN counted = held THEN 'equal' WHEN counted < held THEN 'short' ELSE 'over' END AS verdict
FROM archived FULL JOIN summarised USING (ride_id)
"""

TRACE_SESSIONS_TO_ARCHIVE = f"""
SELECT session_id, h.ride_id, number_of_ride_events, count(event_time) AS matched_events,
    min(point_idx) AS least_point, max(point_idx) AS greatest_point
FROM {_HISTORY} h LEFT JOIN (SELECT DISTINCT * FROM ride_archive) a
    ON a.ride_id = h.ride_id AND event_time BETWEEN session_start_time AND session_end_time
GROUP BY ALL
"""

DAILY_SESSION_REPORT = f"""
SELECT CASE grouping(session_date, session_reason) WHEN 0 THEN 'reason' WHEN 1 THEN 'day'
        ELSE 'all' END AS row_level,
    session_date, session_reason, count(*) AS sessions, count(DISTINCT ride_id) AS ride_count,
    coalesce(sum(number_of_ride_events), 0)::BIGINT AS event_count,
    {finite_sum("total_meter_reading")} AS meter_sum,
    avg(journey_length_seconds) FILTER (isfinite(journey_length_seconds)) AS mean_seconds,
    median(journey_length_seconds) FILTER (isfinite(journey_length_seconds)) AS median_seconds
FROM {_HISTORY} GROUP BY ROLLUP (session_date, session_reason)
"""

STITCH_SESSION_FRAGMENTS = f"""
WITH compared AS (
    SELECT *, row_number() OVER ride AS position,
        max(session_end_time) OVER (ride {PRECEDING_FRAME}) AS reached,
        max(session_end_time) FILTER (session_reason = 'DROPOFF')
            OVER (ride {PRECEDING_FRAME}) AS dropped_off
    FROM {_HISTORY} WHERE ride_id IS NOT NULL
    WINDOW ride AS (PARTITION BY ride_id ORDER BY session_start_time, session_end_time, session_id)
), numbered AS (
    SELECT *, count(CASE WHEN reached IS NULL OR session_start_time > reached + to_seconds(1800)
            OR (session_start_time > reached AND dropped_off = reached) THEN 1 END)
        OVER (PARTITION BY ride_id ORDER BY position) AS trip_number
    FROM compared
)
SELECT ride_id, trip_number, min(session_start_time) AS trip_start,
    max(session_end_time) AS trip_end, count(*) AS fragments,
    sum(number_of_ride_events)::BIGINT AS event_count,
    first(total_meter_reading ORDER BY session_end_time DESC, position) AS total_meter_reading,
    bool_or(session_reason = 'DROPOFF') AS completed
FROM numbered GROUP BY ride_id, trip_number
"""

SESSION_SPEED_OUTLIERS = f"""
WITH speeds AS (
    SELECT session_id, ride_id, session_date, {SPEED} AS speed FROM {_HISTORY}
    WHERE session_reason = 'DROPOFF' AND speed IS NOT NULL
), medians AS (
    SELECT session_date, list(speed ORDER BY speed)[(count(*) + 1) // 2] AS median_speed
    FROM speeds GROUP BY 1
)
SELECT session_id, ride_id, session_date, speed, median_speed,
    if(speed > 2 * median_speed, 'high', 'low') AS flag
FROM speeds JOIN medians USING (session_date)
WHERE speed > 2 * median_speed OR speed < median_speed / 2
"""
