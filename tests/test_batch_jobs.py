"""Tests for batch job output tables, including idempotency and recovery from interrupted runs."""

from datetime import date

import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.faults import before_next_write, get_data_file_mtimes, dying_at_move
from tests.made_up import at, event, create_df, message, build_payload, summary
from tripfold.jobs import backfill, upkeep
from tripfold.jobs.daily import DailySessionJob
from tripfold.jobs.ingest import load_strictly, run_batch_session_job
from tripfold.jobs.quarantine import repair_quarantine
from tripfold.operators.decoding import decode_messages, refused_messages
from tripfold.schemas import (
    DELIVERED_EVENT_SCHEMA,
    EVENT_SCHEMA,
    MESSAGE_SCHEMA,
    SUMMARY_SCHEMA,
)
from tripfold.sources.feeds import read_messages_jsonl, write_messages_jsonl
from tripfold.storage.day_table import (
    open_archive,
    open_deliveries,
    open_quarantine,
    open_summaries,
)

DAY = 86_400
MARCH_9, MARCH_10, MARCH_11 = (date(2024, 3, day) for day in (9, 10, 11))


def create_history_table(spark, folder, *rows: dict):
    table = open_summaries(spark, str(folder))
    table.append(create_df(spark, rows, SUMMARY_SCHEMA))
    return table


def sizes(table) -> list[tuple[str, int]]:
    return sorted(
        (row.ride_id, row.number_of_ride_events) for row in table.read().collect()
    )


def test_jsonl_round_trip_preserves_microseconds_and_edge_case_payloads(
    spark, tmp_path
):
    payloads = [None, "", 'made-up\r\n"noise" \x00🚕']
    rows = [
        message(event(n, "a", 0.000001), payload=text)
        for n, text in enumerate(payloads)
    ]
    write_messages_jsonl(create_df(spark, rows, MESSAGE_SCHEMA), f"{tmp_path}/lines")
    assert_same_rows(
        collect_rows(read_messages_jsonl(spark, f"{tmp_path}/lines")), rows
    )


def test_rerun_with_same_load_id_writes_each_message_once(spark, tmp_path):
    events = [event(1, "a", DAY - 10), event(2, "a", DAY + 10), event(3, None, 0)]
    rows = [message(event_row) for event_row in events]
    paths = [
        f"{tmp_path}/{name}" for name in ("lines", "sessions", "archive", "quarantine")
    ]
    write_messages_jsonl(create_df(spark, rows, MESSAGE_SCHEMA), paths[0])
    for _ in range(2):
        summaries = run_batch_session_job(spark, *paths, load_id="night-1")
    assert (sizes(summaries), summaries.days()) == ([("a", 2)], [MARCH_10])
    archived = open_archive(spark, paths[2]).read().collect()
    assert sorted(row.event_date for row in archived) == [MARCH_9, MARCH_10]
    rejected = collect_rows(
        open_quarantine(spark, paths[3]).read().drop("publish_date")
    )
    assert rejected == [rows[2] | {"reject_reason": "null_key"}]


def test_strict_load_writes_no_rows_for_failed_hour(spark, tmp_path):
    events = [event(1, "clean", 0), event(2, "clean", 3_599)]
    events += [event(3, "b", 3_600), event(4, None, 3_601)]
    archive = open_archive(spark, str(tmp_path))
    for _ in range(2):
        status_df = load_strictly(
            create_df(spark, map(message, events), MESSAGE_SCHEMA), archive, "night-1"
        )
    assert [row.loaded_rows for row in status_df.orderBy("publish_hour").collect()] == [
        2,
        0,
    ]
    assert [row.ride_id for row in archive.read().collect()] == ["clean", "clean"]


def test_corrected_hour_is_archived_once_with_same_load_id(spark, tmp_path):
    archive = open_archive(spark, str(tmp_path))

    def load_events(*events: dict) -> list[int]:
        status_df = load_strictly(
            create_df(spark, map(message, events), MESSAGE_SCHEMA), archive, "night-1"
        )
        loaded_counts = [
            row.loaded_rows for row in status_df.orderBy("publish_hour").collect()
        ]
        assert sum(loaded_counts) == archive.read().count()
        return loaded_counts

    valid_events = [event(1, "a", 0), event(2, "b", 3_600)]
    assert load_events(*valid_events, event(3, None, 3_601)) == [1, 0]
    for _ in range(2):
        assert load_events(*valid_events, event(3, "b", 3_601)) == [1, 2]


def test_daily_job_can_only_skip_empty_days(spark, tmp_path):
    events = open_deliveries(spark, f"{tmp_path}/events", DELIVERED_EVENT_SCHEMA)
    events.append(
        create_df(
            spark, [event(n, "a", n * DAY) for n in (0, 1, 3)], DELIVERED_EVENT_SCHEMA
        )
    )
    job = DailySessionJob(
        spark, events, f"{tmp_path}/sessions", f"{tmp_path}/checkpoint"
    )
    job.run(MARCH_9)
    with pytest.raises(ValueError, match="2024-03-10 has events"):
        job.run(date(2024, 3, 12))
    job.run(MARCH_10)
    job.run(date(2024, 3, 12))
    assert sizes(job.summaries) == [("a", 1)] * 3


def test_daily_job_carries_over_open_sessions_and_is_idempotent(spark, tmp_path):
    rows = [
        event(1, "due before midnight", DAY - 301),
        event(2, "due at midnight", DAY - 300),
        event(3, "crosses", DAY - 1),
        event(4, "crosses", DAY + 1),
        event(5, "left open", 2 * DAY - 1),
    ]
    events = open_deliveries(spark, f"{tmp_path}/events", DELIVERED_EVENT_SCHEMA)
    events.append(create_df(spark, rows, DELIVERED_EVENT_SCHEMA))

    def run(day: date) -> DailySessionJob:
        job = DailySessionJob(
            spark, events, f"{tmp_path}/sessions", f"{tmp_path}/checkpoint"
        )
        job.run(day)
        return job

    assert sizes(run(MARCH_9).summaries) == [("due before midnight", 1)]
    for file in get_data_file_mtimes(tmp_path / "events", "2024-03-09"):
        file.write_text("made-up damage: the next run must not open this file")
    snapshot = sizes(run(MARCH_10).summaries), get_data_file_mtimes(
        tmp_path / "sessions"
    )
    assert snapshot[0] == [
        ("crosses", 2),
        ("due at midnight", 1),
        ("due before midnight", 1),
    ]
    assert (
        sizes(run(MARCH_10).summaries),
        get_data_file_mtimes(tmp_path / "sessions"),
    ) == snapshot
    with pytest.raises(ValueError, match="does not come after"):
        run(MARCH_9)


def test_backfill_is_idempotent_and_preserves_older_history(spark, tmp_path):
    tied_events = [
        event(1, "a", 0, ride_status="dropoff", latitude=lat) for lat in (1.0, 2.0, 2.0)
    ]
    summaries = create_history_table(
        spark, tmp_path, summary("old", "old", -9 * DAY, -9 * DAY)
    )
    backfill.backfill(create_df(spark, tied_events, EVENT_SCHEMA), summaries)
    first_run_rows = collect_rows(summaries.read())
    backfill.backfill(create_df(spark, tied_events[::-1], EVENT_SCHEMA), summaries)
    assert_same_rows(collect_rows(summaries.read()), first_run_rows)
    assert (
        len({row["session_id"] for row in first_run_rows}) == len(first_run_rows) == 3
    )


def test_backfill_preserves_history_despite_clock_skew(spark, tmp_path):
    old_time = -9 * DAY
    summaries = create_history_table(
        spark,
        tmp_path,
        summary("other ride", "b", old_time, old_time + 50),
        summary("earlier use of the id", "a", old_time, old_time + 10),
        summary("stale piece before midnight", "a", -10, -10),
    )
    archived = [
        event(n, "a", time) for n, time in enumerate([old_time + 50, -10, 0, 9])
    ]
    backfill.backfill(create_df(spark, archived, EVENT_SCHEMA), summaries)
    assert sizes(summaries) == [("a", 1), ("a", 2), ("a", 3), ("b", 2)]


@pytest.mark.parametrize(
    "rewrite",
    [
        backfill.backfill,
        backfill.repair_summaries,
        lambda archive_df, table: backfill.rebuild_day(archive_df, table, MARCH_9),
        lambda _, table: upkeep.dedupe_summaries(table.read(), table),
    ],
)
def test_rewrite_preserves_concurrently_appended_summary(spark, tmp_path, rewrite):
    folder = tmp_path / "a földer"
    summaries = create_history_table(spark, folder, *[summary("twice", "a", 0, 5)] * 2)
    with before_next_write(
        summaries,
        lambda: create_history_table(spark, folder, summary("1", "new", 0, 1)),
    ):
        rewrite(
            create_df(spark, [event(1, "a", 0), event(2, "a", 5)], EVENT_SCHEMA),
            summaries,
        )
    assert sizes(summaries) == [("a", 2), ("new", 2)]


def test_compaction_preserves_event_appended_after_read(spark, tmp_path):
    archive = open_archive(spark, str(tmp_path))
    archive.append(create_df(spark, [event(1, "a", 0)] * 2, EVENT_SCHEMA))
    snapshot_df = archive.read()
    archive.append(create_df(spark, [event(2, "new", 1)], EVENT_SCHEMA))
    upkeep.compact_archive(snapshot_df, archive)
    assert sorted(row.ride_id for row in archive.read().collect()) == ["a", "new"]
    with pytest.raises(ValueError, match="cannot tell what to replace"):
        upkeep.compact_archive(archive.read().checkpoint(), archive)


def test_repair_preserves_concurrently_quarantined_message(spark, tmp_path):
    def quarantine_event(event_row: dict) -> None:
        # The timestamp is deliberately invalid.
        invalid_message = message(
            event_row, payload=build_payload(event_row, timestamp="noon")
        )
        rejected_df = refused_messages(
            decode_messages(create_df(spark, [invalid_message], MESSAGE_SCHEMA))
        )
        open_quarantine(spark, f"{tmp_path}/quarantine").append(rejected_df)

    quarantine_event(event(1, "a", 0))
    quarantine = open_quarantine(spark, f"{tmp_path}/quarantine")
    with before_next_write(quarantine, lambda: quarantine_event(event(2, "a", 1))):
        repair_quarantine(quarantine, open_archive(spark, f"{tmp_path}/archive"))
    assert [row.arrival_seq for row in quarantine.read().collect()] == [2]


def test_rebuild_day_looks_back_to_start_of_multi_day_session(spark, tmp_path):
    times = range(-2 * DAY, DAY + 300, 288)
    long_ride = [event(n, "three days", time) for n, time in enumerate(times)]
    cross_midnight_ride = [
        event(0, "runs on", 2 * DAY - 1),
        event(1, "runs on", 2 * DAY + 298.5),
    ]
    archive = open_archive(spark, f"{tmp_path}/archive")
    archive.append(create_df(spark, long_ride + cross_midnight_ride, EVENT_SCHEMA))
    folder = tmp_path / "sessions"
    summaries = create_history_table(
        spark, folder, summary("1", "kept", 0, 9), summary("2", "stale", 0, DAY)
    )
    other_partition_mtimes = get_data_file_mtimes(folder, "2024-03-09")
    for _ in range(2):
        backfill.rebuild_day(archive.read(), summaries, MARCH_10)
    assert sizes(summaries) == [("kept", 2), ("three days", len(long_ride))]
    assert get_data_file_mtimes(folder, "2024-03-09") == other_partition_mtimes
    full_rebuild_df = backfill.sessionize_archive(archive.read()).filter(
        "ride_id = 'three days'"
    )
    assert (
        summaries.read([MARCH_10]).first().session_id
        == full_rebuild_df.first().session_id
    )


def test_summary_repair_recovers_from_interruption_and_is_idempotent(spark, tmp_path):
    archive_df = create_df(
        spark, [event(n, "a", DAY - 100 + 100 * n) for n in range(3)], EVENT_SCHEMA
    )
    summaries = create_history_table(
        spark,
        tmp_path,
        summary("only row of its day", "a", DAY - 100, DAY - 100),
        summary("after the archived time", "a", DAY + 900, DAY + 900),
        summary("other day", "b", 2 * DAY, 2 * DAY),
    )
    other_partition_mtimes = get_data_file_mtimes(tmp_path, MARCH_11.isoformat())
    with dying_at_move("_retired", skip=1):
        backfill.repair_summaries(archive_df, summaries)
    backfill.repair_summaries(archive_df, summaries)
    assert sizes(summaries) == [("a", 2), ("a", 3), ("b", 2)]
    repaired_mtimes = get_data_file_mtimes(tmp_path)
    backfill.repair_summaries(archive_df, summaries)
    assert (
        other_partition_mtimes.items()
        < repaired_mtimes.items()
        == get_data_file_mtimes(tmp_path).items()
    )


def test_merge_into_archive_is_idempotent(spark, tmp_path):
    existing_event = event(1, None, 0, point_idx=None)
    archive = open_archive(spark, str(tmp_path))
    archive.append(create_df(spark, [existing_event, existing_event], EVENT_SCHEMA))
    original_mtimes = get_data_file_mtimes(tmp_path)
    source_df = create_df(
        spark,
        [existing_event | {"meter_reading": 9.0}, event(2, "new", DAY)],
        DELIVERED_EVENT_SCHEMA,
    )
    assert [
        row.ride_id for row in upkeep.merge_into_archive(source_df, archive).collect()
    ] == ["new"]
    assert upkeep.merge_into_archive(source_df, archive).isEmpty()
    assert (
        archive.read().count() == 3
        and get_data_file_mtimes(tmp_path, "2024-03-09") == original_mtimes
    )


def test_compaction_writes_one_file_per_partition_and_works_in_place(spark, tmp_path):
    archive = open_archive(spark, f"{tmp_path}/archive")
    for _ in range(3):
        archive.append(
            create_df(spark, [event(1, "a", 0), event(2, "a", DAY)], EVENT_SCHEMA)
        )
    archive_with_counts = open_archive(
        spark, f"{tmp_path}/counted", upkeep.COUNTED_EVENT
    )
    for target in (archive_with_counts, archive):
        upkeep.compact_archive(archive.read(), target)
    assert [row.copies for row in archive_with_counts.read().collect()] == [3, 3]
    assert (
        archive.read().count() == len(get_data_file_mtimes(tmp_path / "archive")) == 2
    )


@pytest.mark.parametrize(
    "dies_at", ["archive/_pending", "quarantine/_pending", "_retired"]
)
def test_repaired_messages_are_archived_exactly_once(spark, tmp_path, dies_at):
    # Both payloads have a deliberately invalid timestamp; only the first has a fallback attribute.
    event_row = event(1, "a", 5)
    repairable = message(event_row, payload=build_payload(event_row, timestamp="noon"))
    unrepairable = repairable | {"arrival_seq": 2, "ts_attribute": None}
    quarantine = open_quarantine(spark, f"{tmp_path}/quarantine")
    quarantine.append(
        refused_messages(
            decode_messages(
                create_df(spark, [repairable, unrepairable], MESSAGE_SCHEMA)
            )
        )
    )
    archive = open_archive(spark, f"{tmp_path}/archive")
    with dying_at_move(dies_at):
        repair_quarantine(quarantine, archive)
    for _ in range(2):
        repair_quarantine(quarantine, archive)
    assert [row["event_time"] for row in collect_rows(archive.read())] == [at(5)]
    assert collect_rows(quarantine.read().select(*MESSAGE_SCHEMA.names)) == [
        unrepairable
    ]
