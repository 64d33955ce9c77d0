"""Synthetic rides, messages and tables for tests. Malformed data is intentional."""

import json
import math
import random
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripfold.schemas import EVENT_SCHEMA, POINT_SCHEMA
from tripfold.sources.dataset import TABLE_SCHEMAS

START = datetime(2024, 3, 9, tzinfo=UTC)
HOT_KEY_RIDE_ID = "never-set-up"

_EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -3.5]
_EDGE_CASE_STATUSES = [
    None,
    "",
    "DROPOFF",
    " dropoff ",
    "dropoff\t",
    "dropoff\n",
    "drоpoff",
    "pickup",
]


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def event(
    seq: int, ride_id: str | None, time: float, published: float | None = None, **fields
):
    """Build a delivered event. ``time`` and ``published`` are seconds after ``START``."""
    return {
        "arrival_seq": seq,
        "publish_time": at(time if published is None else published),
        "ride_id": ride_id,
        "point_idx": seq,
        "latitude": 37.3,
        "longitude": -66.4,
        "event_time": at(time),
        "meter_reading": 1.0,
        "meter_increment": 0.5,
        "ride_status": "enroute",
        "passenger_count": 1,
    } | fields


def build_payload(delivered: dict, **overrides) -> str:
    fields = {name: delivered[name] for name in EVENT_SCHEMA.names}
    local_time = fields.pop("event_time").astimezone(timezone(timedelta(hours=-5)))
    return json.dumps(
        fields | {"timestamp": local_time.isoformat()} | overrides, ensure_ascii=False
    )


def message(delivered: dict, **fields) -> dict:
    """Build a message with the delivered event as its JSON payload."""
    return {
        "arrival_seq": delivered["arrival_seq"],
        "message_id": delivered["arrival_seq"],
        "publish_time": delivered["publish_time"],
        "ts_attribute": delivered["event_time"].isoformat(),
        "payload": build_payload(delivered),
    } | fields


def summary(
    session_id: str, ride_id: str | None, start: float, end: float, **fields
) -> dict:
    return {
        "ride_id": ride_id,
        "session_id": session_id,
        "total_meter_reading": 5.0,
        "passenger_count": 1,
        "journey_length_seconds": float(end - start),
        "number_of_ride_events": 2,
        "session_reason": "DROPOFF",
        "session_start_time": at(start),
        "session_end_time": at(end),
    } | fields


def create_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(_table(rows, schema), schema)


def generate_feed(seed: int, count: int) -> list[dict]:
    """Generate events in arrival order with ties, near-timeout gaps, clock skew and edge cases."""
    rng = random.Random(seed)
    ride_ids = [HOT_KEY_RIDE_ID] * 5 + ["a", "A", "a ", "", "fährt-車", None]
    published, feed = 86_400 - 7_000, []
    for seq in rng.sample(range(-count, count), count):
        published += rng.choice([0, 0, 0.25, 1, 10, 10, 30, 60]) + 300 * (
            rng.random() < 0.04
        )
        published += 86_400 * (len(feed) == count * 3 // 4)
        lateness = rng.choice(
            [0] * 20 + [0.75, 10, 10, 60, 299, 300, 420, 5_000, -200, -900]
        )
        ride_id = (
            rng.choice(ride_ids) if rng.random() < 0.8 else f"ride-{len(feed) // 25}"
        )
        feed.append(
            event(
                seq, ride_id, published - lateness, published, **_generate_fields(rng)
            )
        )
    return sorted(feed, key=lambda row: (row["publish_time"], row["arrival_seq"]))


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate a small dataset with a hot key, ties, duplicates, nulls and non-finite numbers."""
    rng = random.Random(seed)
    feed = generate_feed(seed, 700)
    resent_events = [
        row | {"arrival_seq": 10_000 + i, "meter_reading": 99.0}
        for i, row in enumerate(rng.sample(feed, 30))
    ]
    archived = generate_feed(seed + 1, 500) + feed[:40]
    saved_events = [
        {name: row[name] for name in POINT_SCHEMA.names} for row in feed[:12]
    ]
    tables = {
        "ride_events": feed + resent_events,
        "ride_messages": _generate_messages(rng, generate_feed(seed + 2, 500)),
        "ride_archive": archived + rng.choices(archived, k=40) + [archived[0]] * 100,
        "session_history": _generate_history(rng, archived),
        "open_rides": [
            {"ride_id": HOT_KEY_RIDE_ID, "saved_events": saved_events},
            {
                "ride_id": "a",
                "saved_events": [saved_events[0] | {"ride_status": "dropoff"}, None],
            },
            {"ride_id": "A", "saved_events": [saved_events[0] | {"event_time": None}]},
            {"ride_id": "", "saved_events": []},
            {
                "ride_id": "gone",
                "saved_events": [
                    saved_events[0],
                    saved_events[0] | {"meter_reading": 7.0},
                ],
            },
        ],
        "events": _generate_actions(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables | {
        "message_partitions": _generate_partitions(rng, tables["ride_messages"][20:])
    }


def write_dataset(folder: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write a dataset as Parquet files. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table = _table(tables.get(name, []), schema)
        if name == "events":
            table = table.set_column(1, "ts", table["ts"].cast(pa.timestamp("us")))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def _generate_fields(rng: random.Random) -> dict:
    def sample_value(default, edge_cases: list):
        return rng.choice(edge_cases) if rng.random() < 0.08 else default

    return {
        "point_idx": sample_value(rng.randrange(400), [None, -5]),
        "latitude": sample_value(
            37.3 + rng.gauss(0, 0.01), [*_EDGE_CASE_NUMBERS, 91.0, -90.0]
        ),
        "longitude": sample_value(
            -66.4 + rng.gauss(0, 0.01), [*_EDGE_CASE_NUMBERS, 180.0, -181.0]
        ),
        "meter_reading": sample_value(rng.randrange(4_000) / 100, _EDGE_CASE_NUMBERS),
        "meter_increment": sample_value(rng.randrange(100) / 100, _EDGE_CASE_NUMBERS),
        "ride_status": sample_value(
            rng.choice(["enroute"] * 8 + ["pickup", "dropoff"]), _EDGE_CASE_STATUSES
        ),
        "passenger_count": sample_value(rng.randrange(1, 7), [None, 0]),
    }


def _generate_messages(rng: random.Random, feed: list[dict]) -> list[dict]:
    messages = []
    for i, delivered in enumerate(feed):
        payload = build_payload(delivered)
        corruptions = [
            {"payload": None},
            {"payload": payload[:-9]},
            {"payload": payload + payload},
            {"payload": payload.replace("latitude", "Latitude")},
            {"payload": build_payload(delivered, timestamp="yesterday")},
            {
                "payload": build_payload(delivered, timestamp=None),
                "ts_attribute": "noon",
            },
            {"payload": build_payload(delivered, timestamp=7, passenger_count="2")},
            {"payload": build_payload(delivered, point_idx=1.0)},
            {"payload": '{"ride_id": 5, "extra": {"k": 1, "k": 2}, ' + payload[1:]},
            {"ts_attribute": None},
            {"ts_attribute": "2024-03-09T00:00:00"},
            {"ts_attribute": "2024-03-09t00:00:00+0100"},
        ]
        if i < len(feed) // 2:
            finite_fields = {
                name: 1.0
                for name, value in delivered.items()
                if isinstance(value, float)
            }
            messages.append(
                message(
                    delivered | finite_fields | {"ride_id": delivered["ride_id"] or "b"}
                )
            )
        else:
            corruption = rng.choice(corruptions) if rng.random() < 0.3 else {}
            messages.append(message(delivered, **corruption))
    redelivered = rng.choices(messages, k=30) + [messages[100]] * 200
    return messages + [
        row | {"arrival_seq": 10_000 + n} for n, row in enumerate(redelivered)
    ]


def _generate_partitions(rng: random.Random, messages: list[dict]) -> list[dict]:
    delays = [-5, 0, 0, 0.5, 30, 60, 500, 200_000, 1_000 * 86_400]
    return [
        {
            "arrival_seq": row["arrival_seq"],
            "partition_id": rng.randrange(4),
            "ready_time": row["publish_time"] + timedelta(seconds=rng.choice(delays)),
        }
        for row in [*messages, messages[0] | {"arrival_seq": 99_999}]
    ]


def _generate_history(rng: random.Random, archived: list[dict]) -> list[dict]:
    history = []
    for i, source_event in enumerate(rng.sample(archived, 250)):
        start = (
            source_event["event_time"] - START
        ).total_seconds() - 86_400 * rng.choice([0, 0, 0, 4])
        duration = rng.choice([0, 0, 10, 30, 60, 60, 300, 2_500])
        fields = {
            "session_reason": rng.choice(
                ["DROPOFF", "DROPOFF", "GARBAGE_COLLECTION", "dropoff"]
            ),
            "total_meter_reading": source_event["meter_reading"],
            "number_of_ride_events": rng.randrange(1, 9),
            "journey_length_seconds": rng.choice(
                [float(duration)] * 20 + [math.nan, math.inf]
            ),
        }
        history.append(
            summary(
                f"id-{i}", source_event["ride_id"], start, start + duration, **fields
            )
        )
    reprocessed = [
        row | {"session_id": row["session_id"].upper()} for row in history[:15]
    ]
    return history + reprocessed + rng.choices(history, k=25)


def _generate_actions(rng: random.Random) -> list[dict]:
    def generate_timestamp() -> datetime:
        return at(rng.randrange(400) * 14_400 + rng.choice([0, 0.5]))

    actions = [
        {
            "event_id": rng.randrange(5),
            "ts": rng.choice([None] + [generate_timestamp()] * 20),
            "user_id": rng.choice([1, 1, 1, 2, 3, None]),
            "event_type": rng.choice(
                ["view", "view", "click", "purchase", "Purchase", None]
            ),
            "value": rng.choice([None, 1.0, 2.0, 3.0]),
        }
        for _ in range(400)
    ]
    return actions + rng.choices(actions, k=60)
