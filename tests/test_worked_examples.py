"""Check queries against hand-computed results on small datasets with ties, nulls and edge cases."""

import hashlib
import math
from datetime import date

import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import at, event, create_df, message, summary, write_dataset
from tripfold.analytics.journeys import build_track_segments
from tripfold.operators.summaries import RideSessions
from tripfold.plans import reports, sessions
from tripfold.schemas import DELIVERED_EVENT_SCHEMA

DAY, TIMEOUT = 86_400, "GARBAGE_COLLECTION"
MARCH_9 = date(2024, 3, 9)
MARCH_10 = date(2024, 3, 10)
KM_PER_DEGREE = 6_371 * math.pi / 180


def point(
    seq,
    ride_id,
    time,
    publish_time,
    latitude=1.0,
    meter=1.0,
    status="enroute",
    increment=0.5,
):
    fields = {
        "meter_reading": meter,
        "ride_status": status,
        "meter_increment": increment,
    }
    return event(
        seq, ride_id, time, publish_time, latitude=latitude, longitude=0.0, **fields
    )


FEED = [
    # Two events tie for the latest time, the dropoff is older than both, and a straggler follows.
    point(9, "a", 0.5, 1, status="pickup"),
    point(2, "a", 100, 100, latitude=2.0, meter=6.0, increment=5.0),
    point(3, "a", 100, 110, latitude=3.0, meter=4.0, increment=math.nan),
    point(4, "a", 50, 120, latitude=None, meter=None, status="dropoff"),
    point(5, "a", 90, 130, meter=2.0),
    # One event arrives a microsecond before the deadline, the next exactly at the deadline.
    point(10, "b", 0.75, 1),
    point(11, "b", 20, 299.999999, latitude=2.0, meter=None),
    point(12, "b", 320, 320, latitude=0.0, status=None),
    point(20, "c", 330, 321, status=" DropOff "),
    point(21, "d", 321.25, 321),
    point(30, None, 620, 620),
]
HISTORY = [
    summary("1", "r", 0, 100, session_reason=TIMEOUT),
    *[summary("2", "r", 1_900, 2_000, total_meter_reading=100.0)] * 2,
    summary("3", "r", 2_000, 2_000, total_meter_reading=None, session_reason=TIMEOUT),
    summary("4", "r", 2_001, 2_101, total_meter_reading=200.0),
    summary("5", None, 0, 100, total_meter_reading=201.0),
    summary("6", "s", 0, 100, total_meter_reading=49.0),
    summary("7", "s", 0, 200, total_meter_reading=100.0),
    summary("8", "s", DAY, DAY, total_meter_reading=math.nan),
]
# Publish time of each message, and (partition, ready time) for all but the last message.
PUBLISHED = [10, 10, 60, 250, 299, 130]
READY = [(0, 60), (1, 500), (0, 119.999), (1, 300), (0, 301)]

EXPECTED = {
    sessions.session_assign: (
        "arrival_seq session_number event_number first_arrival_seq is_terminal deadline",
        (9, 1, 1, 9, False, at(300)),
        (2, 1, 2, 9, False, at(400)),
        (3, 1, 3, 9, False, at(400)),
        (4, 1, 4, 9, True, None),
        (5, 2, 1, 5, False, at(390)),
        (10, 1, 1, 10, False, at(300)),
        (11, 1, 2, 10, False, at(320)),
        (12, 2, 1, 12, False, at(620)),
        (20, 1, 1, 20, False, at(630)),
        (21, 1, 1, 21, False, at(621)),
    ),
    sessions.session_endpoints: (
        "first_arrival_seq start_time start_status end_time end_latitude end_meter end_status",
        (9, at(0.5), "pickup", at(100), 2.0, 6.0, "enroute"),
        (5, at(90), "enroute", at(90), 1.0, 2.0, "enroute"),
        (10, at(0.75), "enroute", at(20), 2.0, None, "enroute"),
        (12, at(320), None, at(320), 0.0, 1.0, None),
        (20, at(330), " DropOff ", at(330), 1.0, 1.0, " DropOff "),
        (21, at(321.25), "enroute", at(321.25), 1.0, 1.0, "enroute"),
    ),
    sessions.session_speed: (
        "first_arrival_seq total_meter_reading journey_length_seconds speed",
        (9, 6.0, 99.5, 6 / 99.5),
        (5, 2.0, 0.0, None),
        (10, None, 19.25, None),
        *((seq, 1.0, 0.0, None) for seq in (12, 20, 21)),
    ),
    sessions.session_emit_times: (
        "first_arrival_seq session_reason output_time emit_time wait_seconds",
        (9, "DROPOFF", at(100), at(120), 20.0),
        (5, TIMEOUT, at(90), at(390), 300.0),
        (10, TIMEOUT, at(20), at(320), 300.0),
        (12, TIMEOUT, at(320), at(620), 300.0),
        (20, TIMEOUT, at(330), at(630), 300.0),
        (21, TIMEOUT, at(321), at(621), 299.75),
    ),
    sessions.replay_safe_session_ids: (
        "first_arrival_seq session_id",
        *(
            (seq, hashlib.md5(hash_input).hexdigest())
            for seq, hash_input in [
                (9, b"a|1709942401000000|2"),
                (5, b"a|1709942530000000|5"),
                (10, b"b|1709942401000000|10"),
                (12, b"b|1709942720000000|12"),
                (20, b"c|1709942721000000|20"),
                (21, b"d|1709942721000000|21"),
            ]
        ),
    ),
    sessions.session_path_distance: (
        "first_arrival_seq points distance_km speed_kmh",
        (9, 3, 2 * KM_PER_DEGREE, 2 * KM_PER_DEGREE / 99.5 * 3_600),
        (10, 2, KM_PER_DEGREE, KM_PER_DEGREE / 19.25 * 3_600),
        (12, 0, 0.0, None),
        *((seq, 1, 0.0, None) for seq in (5, 20, 21)),
    ),
    sessions.meter_audit: (
        "first_arrival_seq readings falls peak_meter meter_rise increment_sum",
        (9, 3, 1, 6.0, 3.0, 5.0),
    ),
    reports.timeout_causes: (
        "first_arrival_seq cause",
        (5, "straggler"),
        (10, "resumed"),
        (12, "vanished"),
        (20, "misspelt_dropoff"),
        (21, "end_of_input"),
    ),
    reports.timeout_delay_sweep: (
        "timeout_seconds delay_seconds sessions timed_out single_event split_rides largest_session",
        (60, 0, 8, 7, 7, 2, 3),
        (60, 120, 7, 6, 6, 2, 4),
        (300, 0, 6, 5, 4, 2, 4),
        (300, 120, 5, 4, 3, 1, 4),
        *(
            (timeout, delay, 5, 4, 3, 1, 4)
            for timeout in (900, 3_600)
            for delay in (0, 120)
        ),
    ),
    reports.open_sessions_per_minute: (
        "minute_end open_sessions held_events",
        (at(60), 2, 2),
        (at(120), 2, 4),
        (at(180), 2, 2),
        (at(300), 2, 3),
        (at(360), 4, 4),
        (at(660), 0, 0),
    ),
    reports.origin_destination_flows: (
        "origin_row origin_col destination_row destination_col sessions mean_seconds",
        (256, 0, 512, 0, 1, 99.5),
    ),
    reports.signal_loss_cells: (
        "cell_row cell_col sessions_seen sessions_lost loss_share",
        (256, 0, 2, 0, 0.0),
        (512, 0, 2, 1, 0.5),
        (768, 0, 1, 0, 0.0),
    ),
    reports.stitch_session_fragments: (
        "ride_id trip_number trip_start trip_end fragments event_count total_meter_reading",
        ("r", 1, at(0), at(2_000), 3, 6, 100.0),
        ("r", 2, at(2_001), at(2_101), 1, 2, 200.0),
        ("s", 1, at(0), at(200), 2, 4, 100.0),
        ("s", 2, at(DAY), at(DAY), 1, 2, math.nan),
    ),
    reports.daily_session_report: (
        "session_date session_reason sessions ride_count meter_sum mean_seconds median_seconds",
        (MARCH_9, "DROPOFF", 5, 2, 650.0, 120.0, 100.0),
        (MARCH_9, TIMEOUT, 2, 1, 5.0, 50.0, 50.0),
        (MARCH_9, None, 7, 2, 655.0, 100.0, 100.0),
        (MARCH_10, "DROPOFF", 1, 1, 0.0, 0.0, 0.0),
        (MARCH_10, None, 1, 1, 0.0, 0.0, 0.0),
        (None, None, 8, 2, 655.0, 87.5, 100.0),
    ),
    reports.session_speed_outliers: (
        "session_id ride_id speed median_speed flag",
        ("5", None, 2.01, 1.0, "high"),
        ("6", "s", 0.49, 1.0, "low"),
    ),
    reports.partition_backlog: (
        "minute_end partition_id waiting_messages oldest_wait_seconds is_slowest",
        (at(60), 0, 1, 50.0, True),
        (at(60), 1, 1, 50.0, True),
        (at(120), 1, 1, 110.0, True),
        (at(300), 0, 1, 1.0, False),
        (at(300), 1, 2, 290.0, True),
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    tables = {
        "ride_events": FEED[::-1],
        "session_history": HISTORY,
        "ride_messages": [
            message(event(seq, "a", time)) for seq, time in enumerate(PUBLISHED)
        ],
        "message_partitions": [
            {"arrival_seq": seq, "partition_id": partition, "ready_time": at(time)}
            for seq, (partition, time) in enumerate(READY)
        ],
    }
    return write_dataset(tmp_path_factory.mktemp("worked"), tables)


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(spark, data_dir, query):
    header, *rows = EXPECTED[query]
    expected = [dict(zip(header.split(), row, strict=True)) for row in rows]
    assert_same_rows(
        collect_rows(query(spark, data_dir).select(header.split())), expected
    )


def test_day_completeness_counts_midnight_timeout_as_one_day_late(spark, tmp_path):
    events = [
        event(1, "a", DAY - 301),
        event(2, "b", DAY - 300),
        event(3, "c", 0, 3 * DAY),
    ]
    actual = reports.session_day_completeness(
        spark, write_dataset(tmp_path, {"ride_events": events})
    )
    assert sorted(map(tuple, actual.collect())) == [
        (MARCH_9, 0, 1, 1, 1 / 3),
        (MARCH_9, 1, 1, 1, 2 / 3),
        (MARCH_9, 3, 1, 1, 1.0),
    ]


def test_track_segments_are_ordered_by_event_time_and_skip_invalid_positions(spark):
    segments = build_track_segments(
        RideSessions(create_df(spark, FEED[:8], DELIVERED_EVENT_SCHEMA)), 2
    )
    actual = segments.select(
        "first_arrival_seq", "segment_number", "track.latitude"
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (5, 1, [1]),
        (9, 1, [1, 2]),
        (9, 2, [3]),
        (10, 1, [1, 2]),
    ]
