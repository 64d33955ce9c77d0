import random
from uuid import UUID

import pytest
from pyspark.sql import functions as F

from tests import by_hand
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import START, event, create_df, generate_feed
from tripfold.analytics.clocks import build_clock_corrected_summaries
from tripfold.operators.sessions import RIDE_RULES, SessionRules
from tripfold.operators.summaries import RideSessions
from tripfold.schemas import DELIVERED_EVENT_SCHEMA
from tripfold.storage.checkpoints import Checkpoint
from tripfold.streaming.tracker import SessionTracker

# Event format: "time[@published] status meter passengers" (e = enroute, d = dropoff).
# Session format: "start end events meter passengers reason" (D = dropoff, G = timeout).
CASES = {
    "ordinary": ("0 e 1 1; 60 e 2.5 1; 120.5 d 4 2", "0 120.5 3 4 2 D"),
    "falls silent": ("0 e 1 1; 100 e 3 1", "0 100 2 3 1 G"),
    "deadline moves on": ("0 e 1 1; 250 e 2 1; 500 e 3 1; 750 d 4 1", "0 750 4 4 1 D"),
    "lone dropoff": ("0 d 5 1", "0 0 1 5 1 D"),
    "just in time": ("0 e 1 1; 299.999999 e 2 1", "0 299.999999 2 2 1 G"),
    "at the deadline": ("0 e 1 1; 300 e 2 1", "0 0 1 1 1 G; 300 300 1 2 1 G"),
    "deadline in whole seconds": (
        "0.9 e 1 1; 300.1 e 2 1",
        "0.9 0.9 1 1 1 G; 300.1 300.1 1 2 1 G",
    ),
    "id used again": (
        "0 e 1 1; 10 d 2 1; 20 e 1 3; 30 d 6 3",
        "0 10 2 2 1 D; 20 30 2 6 3 D",
    ),
    "out of order": ("50 e 2 1; 10@60 e 1 1; 70 d 3 1", "10 70 3 3 1 D"),
    "deadline never moves back": ("200 e 2 1; 0@210 e 1 1; 450 d 3 1", "0 450 3 3 1 D"),
    "dropoff is not the latest": ("100 e 9 2; 90@110 d 8 1", "90 100 2 9 2 D"),
    "straggler": ("0 e 1 1; 60 d 3 1; 30@70 e 2 1", "0 60 2 3 1 D; 30 30 1 2 1 G"),
    "very late": ("10@1000 e 1 1; 20@1001 e 2 1", "10 10 1 1 1 G; 20 20 1 2 1 G"),
    "clock ahead": ("5000@0 e 1 1; 1000 e 2 1; 2000 e 3 1", "1000 5000 3 1 1 G"),
    "first wins a tie": ("0 e 1 1; 60 e 2 1; 60@61 d 3 4", "0 60 3 2 1 D"),
    "repeats count": (
        "0 e 1 1; 0@1 e 1 1; 60 d 3 1; 60@61 d 3 1",
        "0 60 3 3 1 D; 60 60 1 3 1 D",
    ),
    "case matters": ("0 e 1 1; 60 DROPOFF 2 1", "0 60 2 2 1 G"),
    "no status": ("0 null 1 1; 60 null 2 1", "0 60 2 2 1 G"),
    "nulls are not skipped": ("0 e 1 1; 60 d null null", "0 60 2 null null D"),
    "latest meter, not largest": ("0 e 9 1; 60 d 2 1", "0 60 2 2 1 D"),
    "midnight": ("86390 e 1 1; 86410 d 2 1", "86390 86410 2 2 1 D"),
}


def number(text: str) -> float | None:
    return None if text == "null" else float(text)


def build_feed_from_cases() -> list[dict]:
    feed = []
    for case_name, (event_specs, _) in CASES.items():
        for times, status, meter, passengers in map(str.split, event_specs.split(";")):
            fields = {
                "ride_status": {"e": "enroute", "d": "dropoff", "null": None}.get(
                    status, status
                ),
                "meter_reading": number(meter),
                "passenger_count": number(passengers) and int(passengers),
            }
            feed.append(
                event(len(feed), case_name, *map(float, times.split("@")), **fields)
            )
    return sorted(feed, key=lambda row: (row["publish_time"], row["arrival_seq"]))


def assert_sessions_match_cases(summaries: list[dict]) -> None:
    actual = {case_name: [] for case_name in CASES}
    for row in sorted(summaries, key=lambda row: row["first_arrival_seq"]):
        time_range = [
            (row[f"session_{bound}_time"] - START).total_seconds()
            for bound in ("start", "end")
        ]
        metrics = [
            row["number_of_ride_events"],
            row["total_meter_reading"],
            row["passenger_count"],
        ]
        actual[row["ride_id"]].append([*time_range, *metrics, row["session_reason"][0]])
    for case_name, (_, session_specs) in CASES.items():
        expected = map(str.split, session_specs.split(";"))
        assert actual[case_name] == [
            [*map(number, fields[:-1]), fields[-1]] for fields in expected
        ], case_name


def sessionize_batch(
    spark, feed: list[dict], rules: SessionRules = RIDE_RULES
) -> list[dict]:
    events_df = create_df(
        spark, random.Random(0).sample(feed, len(feed)), DELIVERED_EVENT_SCHEMA
    )
    return collect_rows(
        RideSessions(events_df, rules).summaries().select(*by_hand.SESSION_FIELDS)
    )


def sessionize_incrementally(
    spark, folder, feed, split_indices: list[int], rules: SessionRules = RIDE_RULES
) -> list[dict]:
    summaries = []

    def collect_summaries(closed_sessions):
        summaries.extend(
            collect_rows(closed_sessions.summaries.select(*by_hand.SESSION_FIELDS))
        )

    tracker = SessionTracker(
        Checkpoint(spark, str(folder)), collect_summaries, rules=rules
    )
    for batch_id, (start, end) in enumerate(
        zip([0, *split_indices], [*split_indices, len(feed)])
    ):
        tracker.take_batch(
            create_df(spark, feed[start:end], DELIVERED_EVENT_SCHEMA), batch_id
        )
    tracker.end_input()
    return summaries


def test_batch_sessionization_matches_known_cases(spark, either_slicing):
    assert_sessions_match_cases(sessionize_batch(spark, build_feed_from_cases()))


def test_incremental_sessionization_matches_known_cases(spark, tmp_path):
    assert_sessions_match_cases(
        sessionize_incrementally(
            spark, tmp_path, build_feed_from_cases(), [10, 25, 25, 38, 44]
        )
    )


@pytest.mark.parametrize("timeout, delay", [(300, 0), (300, 120), (20, 0)])
def test_batch_sessionization_matches_reference_on_random_feeds(
    spark, either_slicing, timeout, delay
):
    feed = generate_feed(seed=timeout + delay, count=1_500)
    rules = SessionRules(timeout_seconds=timeout, delay_seconds=delay)
    assert_same_rows(
        sessionize_batch(spark, feed, rules), by_hand.sessions(feed, timeout, delay)
    )


def test_incremental_sessionization_matches_reference_on_random_feed(
    spark, either_slicing, tmp_path
):
    feed = generate_feed(seed=3, count=900)
    actual = sessionize_incrementally(
        spark, tmp_path, feed, [1, 333, 700], SessionRules(delay_seconds=120)
    )
    assert_same_rows(actual, by_hand.sessions(feed, delay=120))


def test_session_can_span_all_slices(spark, tiny_slices):
    # One far-future timestamp keeps the session open, even though every later event is very late.
    feed = [
        event(0, "flood", 10**6, 0),
        *(event(n, "flood", 0, n * 400) for n in range(1, 600)),
    ]
    (session,) = sessionize_batch(spark, feed)
    assert session["number_of_ride_events"] == 600


def test_corrects_clock_skew_without_shifting_delayed_events(spark, either_slicing):
    feed = []
    for time in range(0, 600, 60):
        times_by_ride = {
            "sound": (time, time + 1),
            "behind": (time - 3_600, time),
            "ahead": (time + 900, time),
            "held up": (time, 5_000),
        }
        feed += [
            event(len(feed) + n, ride_id, *times_by_ride[ride_id])
            for n, ride_id in enumerate(times_by_ride)
        ]
    summaries_df = build_clock_corrected_summaries(
        create_df(spark, feed, DELIVERED_EVENT_SCHEMA)
    )
    actual = summaries_df.groupBy("ride_id", "correction_seconds").count().collect()
    expected = [
        ("ahead", -900, 1),
        ("behind", 3_600, 1),
        ("held up", 0, 10),
        ("sound", 0, 1),
    ]
    assert sorted(map(tuple, actual)) == expected


def test_session_ids_are_unique_and_independent_of_other_rides(spark):
    events_df = create_df(
        spark, generate_feed(seed=5, count=600), DELIVERED_EVENT_SCHEMA
    )
    all_sessions = (
        RideSessions(events_df).summaries().select("ride_id", "session_id").collect()
    )
    ride_a_sessions = (
        RideSessions(events_df.filter(F.col("ride_id") == "a").repartition(3))
        .summaries()
        .collect()
    )
    assert len({row.session_id for row in all_sessions}) == len(all_sessions)
    assert {row.session_id for row in ride_a_sessions} == {
        r.session_id for r in all_sessions if r.ride_id == "a"
    }


def test_session_ids_are_random_when_configured(spark):
    events_df = create_df(spark, [event(1, "a", 0)], DELIVERED_EVENT_SCHEMA)
    sessions = RideSessions(events_df, SessionRules(random_ids=True))
    first_id, second_id = (
        UUID(sessions.summaries().first().session_id) for _ in range(2)
    )
    assert first_id != second_id


@pytest.mark.parametrize("setting", [{"timeout_seconds": 0}, {"delay_seconds": -1}])
def test_rejects_invalid_session_rules(setting):
    with pytest.raises(ValueError):
        SessionRules(**setting)
