"""Decode broker messages into typed ride events and assign a reject reason to invalid ones."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripfold.functions.json_text import (
    as_number,
    as_text,
    is_json_null,
    with_json_values,
)
from tripfold.functions.times import parse_instant
from tripfold.schemas import (
    DELIVERED_EVENT_SCHEMA,
    EVENT_SCHEMA,
    QUARANTINED_MESSAGE_SCHEMA,
    TEXT,
)

# Reject reasons, in order of precedence.
MALFORMED_JSON = "malformed_json"
MISSING_FIELD = "missing_field"
BAD_TIMESTAMP = "bad_timestamp"
BAD_TYPE = "bad_type"
NULL_KEY = "null_key"

# A payload has the fields of an event, with the event time as text under the key "timestamp".
PAYLOAD_KEYS = tuple(
    "timestamp" if name == "event_time" else name for name in EVENT_SCHEMA.names
)
_COPIED_FIELDS = {
    field.name: field.dataType for field in EVENT_SCHEMA if field.name in PAYLOAD_KEYS
}


def decode_messages(messages: DataFrame, time_text: Column | None = None) -> DataFrame:
    """Add the nine event fields and ``reject_reason``, which is null for a valid message.

    Works on batch and streaming DataFrames. ``time_text`` overrides the payload's timestamp.
    """
    values = {key: F.col("_values")[index] for index, key in enumerate(PAYLOAD_KEYS)}
    fields = {
        name: as_text(values[name]) if dtype == TEXT else as_number(values[name], dtype)
        for name, dtype in _COPIED_FIELDS.items()
    }
    fields["_time_text"] = (
        as_text(values["timestamp"]) if time_text is None else time_text
    )
    decoded = (
        with_json_values(messages, "_values", F.col("payload"), PAYLOAD_KEYS)
        .withColumns(fields)
        .withColumn("event_time", parse_instant(F.col("_time_text")))
        .withColumn("reject_reason", _reject_reason(F.isnull("_values"), values))
    )
    # The generator blocks predicate pushdown; each pushed-down filter would re-parse the payload.
    return decoded.select(
        *messages.columns,
        F.inline_outer(F.array(F.struct(*EVENT_SCHEMA.names, "reject_reason")))
    )


def is_accepted() -> Column:
    """Return whether a decoded message is a valid event."""
    return F.col("reject_reason").isNull()


def accepted_events(decoded: DataFrame) -> DataFrame:
    """Return the events from valid messages, with their arrival sequence numbers."""
    return decoded.filter(is_accepted()).select(*DELIVERED_EVENT_SCHEMA.names)


def refused_messages(decoded: DataFrame) -> DataFrame:
    """Return the rejected messages unchanged, each with its reject reason."""
    return decoded.filter(~is_accepted()).select(*QUARANTINED_MESSAGE_SCHEMA.names)


def drop_valid_payloads(decoded: DataFrame) -> DataFrame:
    """Null out valid payloads to reduce row size; only rejected messages still need theirs."""
    return decoded.withColumn("payload", F.when(~is_accepted(), F.col("payload")))


def get_events_or_fail(decoded: DataFrame) -> DataFrame:
    """Return the events from all messages. Evaluating the result fails on a rejected message."""
    error_message = F.format_string(
        "message %d was refused: %s", "arrival_seq", "reject_reason"
    )
    assertion = F.when(is_accepted(), True).otherwise(F.raise_error(error_message))
    return decoded.filter(assertion).select(*DELIVERED_EVENT_SCHEMA.names)


def _reject_reason(is_malformed: Column, values: Mapping[str, Column]) -> Column:
    type_mismatches = (
        F.isnull(name) & ~is_json_null(values[name]) for name in _COPIED_FIELDS
    )
    return (
        F.when(is_malformed, MALFORMED_JSON)
        .when(_any(value.isNull() for value in values.values()), MISSING_FIELD)
        .when(F.isnull("event_time"), BAD_TIMESTAMP)
        .when(_any(type_mismatches), BAD_TYPE)
        .when(F.isnull("ride_id"), NULL_KEY)
    )


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)
