"""Schemas for the input feeds and output tables, and constants for their column values."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INTEGER = LongType()
NUMBER = DoubleType()
INSTANT = TimestampType()

# Values of ride_status.
PICKUP = "pickup"
ENROUTE = "enroute"
DROPOFF = "dropoff"

# Values of session_reason: closed by the terminal event, or by an inactivity timeout.
REASON_TERMINAL = "DROPOFF"
REASON_TIMEOUT = "GARBAGE_COLLECTION"

# Sort columns that order a feed by arrival at the broker.
ARRIVAL_ORDER = ("publish_time", "arrival_seq")


def record(*schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``schemas`` followed by the nullable ``fields``."""
    inherited = [field for schema in schemas for field in schema]
    return StructType(
        inherited + [StructField(name, dtype) for name, dtype in fields.items()]
    )


# A meter reading for a single point of a ride.
POINT_SCHEMA = record(
    point_idx=INTEGER,
    latitude=NUMBER,
    longitude=NUMBER,
    event_time=INSTANT,
    meter_reading=NUMBER,
    meter_increment=NUMBER,
    ride_status=TEXT,
    passenger_count=INTEGER,
)

# A decoded event, which is also a row of the raw archive.
EVENT_SCHEMA = record(record(ride_id=TEXT), POINT_SCHEMA)

# A decoded event with its arrival order columns.
DELIVERED_EVENT_SCHEMA = record(
    record(arrival_seq=INTEGER, publish_time=INSTANT), EVENT_SCHEMA
)

# One delivery from the broker; the payload is a JSON-encoded event.
MESSAGE_SCHEMA = record(
    arrival_seq=INTEGER,
    message_id=INTEGER,
    publish_time=INSTANT,
    ts_attribute=TEXT,
    payload=TEXT,
)

QUARANTINED_MESSAGE_SCHEMA = record(MESSAGE_SCHEMA, reject_reason=TEXT)

# A delivery's broker partition and the time it became available to consumers.
MESSAGE_PARTITION_SCHEMA = record(
    arrival_seq=INTEGER, partition_id=INTEGER, ready_time=INSTANT
)

# A row of the summary table.
SUMMARY_SCHEMA = record(
    ride_id=TEXT,
    session_id=TEXT,
    total_meter_reading=NUMBER,
    passenger_count=INTEGER,
    journey_length_seconds=NUMBER,
    number_of_ride_events=INTEGER,
    session_reason=TEXT,
    session_start_time=INSTANT,
    session_end_time=INSTANT,
)

# A summary with metadata on how and when its session opened and closed.
DETAILED_SUMMARY_SCHEMA = record(
    SUMMARY_SCHEMA,
    first_arrival_seq=INTEGER,
    dropoff_seq=INTEGER,
    opened_at=INSTANT,
    deadline=INSTANT,
    closed_at=INSTANT,
)

# Open session state exported by another job: its events so far, in arrival order.
SAVED_RIDE_SCHEMA = record(ride_id=TEXT, saved_events=ArrayType(POINT_SCHEMA))

# A clickstream event from a website or app.
USER_EVENT_SCHEMA = record(
    event_id=INTEGER, ts=INSTANT, user_id=INTEGER, event_type=TEXT, value=NUMBER
)
