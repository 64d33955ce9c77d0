"""DuckDB reference SQL for the message queries."""

_PAYLOAD_KEYS = """['ride_id', 'point_idx', 'latitude', 'longitude', 'timestamp',
    'meter_reading', 'meter_increment', 'ride_status', 'passenger_count']"""

_TIMESTAMP_PATTERN = (
    r"^(\d{4})-(\d\d?)-(\d\d?)[Tt](\d\d?):(\d\d?):(\d\d?)(?:\.(\d{1,6}))?"
    r"(?:Z|([+-])(\d\d:\d\d|\d\d:\d\d:\d\d|\d{4}|\d{6}))$"
)


def _parse_timestamp(text: str) -> str:
    """Build a SQL expression that parses ``text`` as a timestamp; null if invalid."""
    return f"""(
    SELECT CASE WHEN y > 0 AND h < 24 AND mi < 60 AND s < 60 AND oh < 24 AND om < 60 AND os < 60
        THEN try(make_date(y, mo, d))::TIMESTAMP + to_microseconds(us)
            + to_seconds(h * 3600 + mi * 60 + s - sign * (oh * 3600 + om * 60 + os)) END
    FROM (
        SELECT try_cast(p.y AS INT) y, try_cast(p.mo AS INT) mo, try_cast(p.d AS INT) d,
            try_cast(p.h AS INT) h, try_cast(p.mi AS INT) mi, try_cast(p.s AS INT) s,
            rpad(p.f, 6, '0')::INT us, if(p.sign = '-', -1, 1) sign,
            rpad(replace(p.o, ':', ''), 6, '0') o, o[1:2]::INT oh, o[3:4]::INT om, o[5:6]::INT os
        FROM (SELECT regexp_extract({text}, '{_TIMESTAMP_PATTERN}',
            ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'sign', 'o']) AS p))
    ) AT TIME ZONE 'UTC'"""


# DuckDB accepts trailing commas, NaN and Infinity, so check for them outside JSON string literals.
_JSON_MEMBERS_CTES = r"""
objects AS MATERIALIZED (
    SELECT arrival_seq, publish_time, payload FROM ride_messages
    WHERE json_valid(payload) AND regexp_matches(payload, '^\s*\{') AND NOT regexp_matches(
        regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf')
), members AS (
    SELECT arrival_seq, publish_time, m.key, m.type, m.value ->> '$' AS text
    FROM objects, json_each(payload) m
    QUALIFY row_number() OVER (PARTITION BY arrival_seq, m.key ORDER BY m.id DESC) = 1
)"""

DECODED_CTES = f"""{_JSON_MEMBERS_CTES}, fields AS (
    SELECT arrival_seq, count(*) AS present,
        max(text) FILTER (key = 'ride_id') AS ride_id,
        try_cast(max(text) FILTER (key = 'point_idx') AS BIGINT) AS point_idx,
        try_cast(max(text) FILTER (key = 'latitude') AS DOUBLE) AS latitude,
        try_cast(max(text) FILTER (key = 'longitude') AS DOUBLE) AS longitude,
        max(text) FILTER (key = 'timestamp' AND type = 'VARCHAR') AS time_text,
        try_cast(max(text) FILTER (key = 'meter_reading') AS DOUBLE) AS meter_reading,
        try_cast(max(text) FILTER (key = 'meter_increment') AS DOUBLE) AS meter_increment,
        max(text) FILTER (key = 'ride_status') AS ride_status,
        try_cast(max(text) FILTER (key = 'passenger_count') AS BIGINT) AS passenger_count,
        bool_and(CASE
            WHEN type = 'NULL' OR key = 'timestamp' THEN true
            WHEN key IN ('ride_id', 'ride_status') THEN type = 'VARCHAR'
            WHEN key IN ('point_idx', 'passenger_count')
                THEN type IN ('BIGINT', 'UBIGINT') AND try_cast(text AS BIGINT) IS NOT NULL
            ELSE type IN ('BIGINT', 'UBIGINT', 'DOUBLE') END) AS types_fit
    FROM members WHERE key IN {_PAYLOAD_KEYS} GROUP BY arrival_seq
), timed AS (
    SELECT *, {_parse_timestamp("time_text")} AS event_time, {_parse_timestamp("ts_attribute")} AS attribute_time
    FROM ride_messages LEFT JOIN fields USING (arrival_seq)
), decoded AS (
    SELECT *, CASE
        WHEN arrival_seq NOT IN (SELECT arrival_seq FROM objects) THEN 'malformed_json'
        WHEN present IS DISTINCT FROM 9 THEN 'missing_field'
        WHEN event_time IS NULL THEN 'bad_timestamp'
        WHEN NOT types_fit THEN 'bad_type'
        WHEN ride_id IS NULL THEN 'null_key' END AS reject_reason
    FROM timed
), accepted AS (
    SELECT arrival_seq, publish_time, ride_id, point_idx, latitude, longitude, event_time,
        meter_reading, meter_increment, ride_status, passenger_count
    FROM decoded WHERE reject_reason IS NULL
)"""

PARSE_EVENTS = f"WITH {DECODED_CTES} SELECT * FROM accepted"

PARSE_TIMESTAMPS = f"""
SELECT arrival_seq, event_time IS NOT NULL AS is_valid, event_time,
    (event_time AT TIME ZONE 'UTC')::DATE AS event_date
FROM (SELECT arrival_seq, {_parse_timestamp("ts_attribute")} AS event_time FROM ride_messages)
"""

REJECT_INVALID = f"""
WITH {DECODED_CTES}
SELECT arrival_seq, publish_time, reject_reason, payload FROM decoded
WHERE reject_reason IS NOT NULL
"""

PAYLOAD_KEY_PROFILE = f"""
WITH {_JSON_MEMBERS_CTES}
SELECT key AS field_name,
    CASE WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type) END AS json_type,
    key IN {_PAYLOAD_KEYS} AS expected,
    count(*) AS messages, min(publish_time) AS first_seen, max(publish_time) AS last_seen
FROM members GROUP BY ALL
"""

TIME_ATTRIBUTE_MISMATCHES = f"""
WITH {DECODED_CTES}
SELECT arrival_seq, ride_id, event_time,
    CASE WHEN ts_attribute IS NULL THEN 'missing' WHEN attribute_time IS NULL THEN 'invalid'
        ELSE 'different' END AS problem,
    (epoch_us(attribute_time) - epoch_us(event_time)) / 1e6 AS difference_seconds
FROM decoded WHERE reject_reason IS NULL AND attribute_time IS DISTINCT FROM event_time
"""
