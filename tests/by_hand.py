"""Row-by-row reference implementations of sessionization and decoding, to verify the Spark code."""

import json
import re
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

SESSION_FIELDS = (
    "first_arrival_seq",
    "ride_id",
    "total_meter_reading",
    "passenger_count",
    "journey_length_seconds",
    "number_of_ride_events",
    "session_reason",
    "session_start_time",
    "session_end_time",
)

_STRING_FIELDS = ("ride_id", "ride_status")
_INTEGER_FIELDS = ("point_idx", "passenger_count")
_FLOAT_FIELDS = ("latitude", "longitude", "meter_reading", "meter_increment")


def sessions(events: Iterable[dict], timeout: int = 300, delay: int = 0) -> list[dict]:
    """Return one summary per session, closing any sessions still open at the end of the input."""
    open_sessions: dict[str, list[dict]] = {}
    closed_sessions = []
    for event in sorted(events, key=lambda e: (e["publish_time"], e["arrival_seq"])):
        ride_id = event["ride_id"]
        if ride_id is None:
            continue
        if ride_id in open_sessions:
            max_event_time = max(
                e["event_time"] for e in open_sessions[ride_id]
            ).replace(microsecond=0)
            if event["publish_time"] >= max_event_time + timedelta(
                seconds=timeout + delay
            ):
                closed_sessions.append(open_sessions.pop(ride_id))
        open_sessions.setdefault(ride_id, []).append(event)
        if event["ride_status"] == "dropoff":
            closed_sessions.append(open_sessions.pop(ride_id))
    return [
        _summarize_session(session)
        for session in (*closed_sessions, *open_sessions.values())
    ]


def parse_timestamp(text: object) -> datetime | None:
    if not isinstance(text, str) or not re.fullmatch(
        r"[-0-9]+[Tt][0-9:.]+(Z|[-+][0-9:]+)", text
    ):
        return None
    fmt = "%Y-%m-%dT%H:%M:%S.%f%z" if "." in text else "%Y-%m-%dT%H:%M:%S%z"
    try:
        return datetime.strptime(text, fmt).astimezone(UTC)
    except ValueError:
        return None


def decode(payload: str | None) -> dict | str:
    """Parse a JSON payload into an event, or return the rejection reason if it is invalid."""
    try:
        fields = json.loads(payload, parse_constant=_reject_json_constant)
    except (TypeError, ValueError):
        return "malformed_json"
    if not isinstance(fields, dict):
        return "malformed_json"
    if (
        not {*_STRING_FIELDS, *_INTEGER_FIELDS, *_FLOAT_FIELDS, "timestamp"}
        <= fields.keys()
    ):
        return "missing_field"
    if parse_timestamp(fields["timestamp"]) is None:
        return "bad_timestamp"
    if not all(
        _has_valid_type(name, fields[name])
        for name in (*_STRING_FIELDS, *_INTEGER_FIELDS, *_FLOAT_FIELDS)
    ):
        return "bad_type"
    if fields["ride_id"] is None:
        return "null_key"
    float_fields = {
        name: None if fields[name] is None else float(fields[name])
        for name in _FLOAT_FIELDS
    }
    other_fields = {name: fields[name] for name in (*_STRING_FIELDS, *_INTEGER_FIELDS)}
    return (
        other_fields
        | float_fields
        | {"event_time": parse_timestamp(fields["timestamp"])}
    )


def _summarize_session(events: list[dict]) -> dict:
    latest_event = max(events, key=lambda e: e["event_time"])
    start_time = min(e["event_time"] for e in events)
    values = (
        events[0]["arrival_seq"],
        latest_event["ride_id"],
        latest_event["meter_reading"],
        latest_event["passenger_count"],
        (latest_event["event_time"] - start_time).total_seconds(),
        len(events),
        "DROPOFF" if events[-1]["ride_status"] == "dropoff" else "GARBAGE_COLLECTION",
        start_time,
        latest_event["event_time"],
    )
    return dict(zip(SESSION_FIELDS, values))


def _reject_json_constant(constant: str):
    raise ValueError(f"{constant} is not standard JSON")


def _has_valid_type(name: str, value: object) -> bool:
    if value is None:
        return True
    if name in _INTEGER_FIELDS:
        return type(value) is int and -(2**63) <= value < 2**63
    return type(value) in ((str,) if name in _STRING_FIELDS else (int, float))
