"""DuckDB reference SQL for the batch job outputs."""

from tripfold.plans.messages_sql import DECODED_CTES
from tripfold.plans.sessions_sql import (
    EVENT_FIELDS,
    METRIC_COLUMNS,
    DEDUPLICATED_EVENTS,
    SESSION_COLUMNS,
    TIME_SPAN_COLUMNS,
    utc_date_trunc,
    labelled,
    sessions,
    utc_day,
)

_SUMMARY_COLUMNS = f"ride_id, session_id, {METRIC_COLUMNS}, session_reason, {TIME_SPAN_COLUMNS}, session_date"

BATCH_SESSION_JOB = f"""
WITH {DECODED_CTES}, {sessions(labelled("accepted"))} SELECT {_SUMMARY_COLUMNS} FROM sessions
"""

STRICT_INGEST_JOB = f"""
WITH {DECODED_CTES}
SELECT {utc_date_trunc("hour", "publish_time")} AS publish_hour, count(*) AS messages,
    count(reject_reason) AS refused,
    first(arrival_seq ORDER BY publish_time, arrival_seq)
        FILTER (reject_reason IS NOT NULL) AS first_refused_seq,
    first(reject_reason ORDER BY publish_time, arrival_seq)
        FILTER (reject_reason IS NOT NULL) AS first_reason,
    if(refused = 0, messages, 0) AS loaded_rows
FROM decoded GROUP BY 1
"""

INCREMENTAL_DAILY_JOB = f"""
WITH {sessions()}, runs AS (SELECT DISTINCT {utc_day("publish_time")} AS run_date FROM ride_events)
SELECT {SESSION_COLUMNS}, min(run_date) AS run_date
FROM sessions JOIN runs ON run_date >= {utc_day("closed_at")} GROUP BY ALL
"""

_ARCHIVED_EVENTS = """(
    SELECT DISTINCT *, event_time AS publish_time, NULL::BIGINT AS arrival_seq FROM ride_archive)"""
_ARCHIVE_ORDER = """event_time, point_idx NULLS LAST, ride_status NULLS LAST,
    meter_reading NULLS LAST, passenger_count NULLS LAST"""

# Rebuilt session ids are omitted because they use a hash function that DuckDB does not support.
_REBUILT_CTES = f"""{sessions(labelled(_ARCHIVED_EVENTS, order=_ARCHIVE_ORDER))}, rebuilt AS (
    SELECT ride_id, {METRIC_COLUMNS}, session_reason, {TIME_SPAN_COLUMNS}, session_date FROM sessions
)"""

ARCHIVE_BACKFILL_JOB = f"WITH {_REBUILT_CTES} SELECT * FROM rebuilt"

REBUILD_SESSION_DAY = f"""
WITH {_REBUILT_CTES}
SELECT * FROM rebuilt WHERE session_date = (
    SELECT {utc_day("event_time")} FROM ride_archive GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
"""

UPSERT_REBUILT_SESSIONS = f"""
WITH {_REBUILT_CTES}, archived AS (
    SELECT ride_id, min(event_time) AS earliest, max(event_time) AS latest
    FROM ride_archive GROUP BY 1
)
SELECT *, 'rebuilt' AS origin FROM rebuilt
UNION ALL BY NAME
SELECT * EXCLUDE (session_id), {utc_day("session_end_time")} AS session_date, 'kept' AS origin
FROM session_history h WHERE NOT EXISTS (
    FROM archived a WHERE a.ride_id = h.ride_id AND session_end_time BETWEEN earliest AND latest)
"""

APPEND_SESSIONS_TO_HISTORY = f"""
WITH {sessions()}, stored AS (
    SELECT session_date, ride_id, number_of_ride_events, true AS is_new FROM sessions
    UNION ALL
    SELECT {utc_day("session_end_time")}, ride_id, number_of_ride_events, false FROM session_history
)
SELECT session_date, count(*) FILTER (NOT is_new) AS earlier_rows,
    count(*) FILTER (is_new) AS appended_rows, count(DISTINCT ride_id) AS ride_count,
    sum(number_of_ride_events)::BIGINT AS event_count
FROM stored GROUP BY 1
"""

MERGE_EVENTS_INTO_ARCHIVE = f"""
SELECT {EVENT_FIELDS}, {utc_day("event_time")} AS event_date FROM {DEDUPLICATED_EVENTS} e
WHERE NOT EXISTS (
    FROM ride_archive a WHERE a.ride_id IS NOT DISTINCT FROM e.ride_id
        AND a.point_idx IS NOT DISTINCT FROM e.point_idx AND a.event_time = e.event_time)
"""

COMPACT_ARCHIVE = f"""
SELECT {EVENT_FIELDS}, {utc_day("event_time")} AS event_date, count(*) AS copies
FROM ride_archive GROUP BY ALL
"""

DEDUPE_SESSION_HISTORY = f"""
SELECT ride_id, min(session_id) AS session_id, {METRIC_COLUMNS}, session_reason, {TIME_SPAN_COLUMNS},
    {utc_day("session_end_time")} AS session_date, count(*) AS copies,
    count(DISTINCT session_id) AS id_count
FROM session_history GROUP BY ALL
"""

QUARANTINE_REPAIR_JOB = f"""
WITH {DECODED_CTES}
SELECT arrival_seq, reject_reason,
    reject_reason = 'bad_timestamp' AND attribute_time IS NOT NULL AND types_fit
        AND decoded.ride_id IS NOT NULL AS repaired,
    CASE WHEN repaired THEN decoded.ride_id END AS ride_id,
    CASE WHEN repaired THEN attribute_time END AS event_time
FROM decoded WHERE reject_reason IS NOT NULL
"""
