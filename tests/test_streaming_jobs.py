"""Test when the streaming jobs emit output and how they recover from failures and restarts."""

import json
import logging
import os
import time
from datetime import UTC, datetime
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import by_hand
from tests.comparing import assert_same_rows, collect_rows
from tests.conftest import create_isolated_session, settings
from tests.faults import get_data_file_mtimes, dying_at_move
from tests.made_up import (
    START,
    at,
    event,
    create_df,
    message,
    build_payload,
    generate_feed,
    write_dataset,
)
from tripfold.operators.sessions import SessionRules
from tripfold.operators.summaries import RideSessions
from tripfold.plans.streams import stream_broker_session_job
from tripfold.schemas import (
    DELIVERED_EVENT_SCHEMA,
    MESSAGE_SCHEMA,
    POINT_SCHEMA,
    SAVED_RIDE_SCHEMA,
)
from tripfold.settings import MAX_BATCH_ROWS, SHUFFLE_PARTITIONS
from tripfold.sources.broker import build_kafka_options, kafka_records_to_messages
from tripfold.sources.feeds import publish, replay, stream_feed
from tripfold.storage.checkpoints import Checkpoint
from tripfold.storage.day_table import open_deliveries
from tripfold.storage.paths import HadoopPath
from tripfold.streaming.batches import start_batches
from tripfold.streaming.dashboards import aggregate_quarter_hour_revenue
from tripfold.streaming.hot_rides import HotRideMonitor
from tripfold.streaming.redeliveries import start_deduplication_stream
from tripfold.streaming.session_job import SessionJob, run_session_job
from tripfold.streaming.sinks import MetricsSink
from tripfold.streaming.tracker import SessionTracker
from tripfold.streaming.upserts import LatestPositions, RideTotals

DROPOFF = {"ride_status": "dropoff"}
KAFKA_RECORD_SCHEMA = (
    "value binary, partition int, offset long, timestamp timestamp,"
    " headers array<struct<key:string,value:binary>>"
)


@pytest.fixture
def checkpoint(spark, tmp_path) -> Checkpoint:
    return Checkpoint(spark, str(tmp_path / "checkpoint"))


class RecordingSink(list):
    """Sink that records each closed session's ride ID, event count and reason code, per batch."""

    def __call__(self, closed_sessions) -> None:
        summaries_df = closed_sessions.summaries.select(
            "ride_id", "number_of_ride_events", "session_reason"
        )
        self.append(
            sorted(
                (ride_id, event_count, reason[0])
                for ride_id, event_count, reason in summaries_df.collect()
            )
        )


def events(spark, *rows: dict):
    return create_df(spark, rows, DELIVERED_EVENT_SCHEMA)


def open_rides(tracker: SessionTracker) -> list[str]:
    return sorted(row.ride_id for row in tracker.open_sessions().collect())


def run_main_job(spark, folder, **options) -> SessionJob:
    return run_session_job(
        stream_feed(spark, f"{folder}/feed", MESSAGE_SCHEMA, files_per_batch=1),
        f"{folder}/sessions",
        quarantine_table=f"{folder}/quarantine",
        checkpoint=f"{folder}/checkpoint",
        **options,
    )


def assert_each_message_counted_once(job: SessionJob, feed: list[dict]) -> None:
    valid_events = [
        row for row in feed if isinstance(by_hand.decode(message(row)["payload"]), dict)
    ]
    columns = by_hand.SESSION_FIELDS[1:]
    expected = [
        {name: row[name] for name in columns} for row in by_hand.sessions(valid_events)
    ]
    assert_same_rows(collect_rows(job.summaries.read().select(*columns)), expected)
    assert job.summaries.read().select("session_id").distinct().count() == len(expected)
    assert job.archive.read().count() == len(valid_events)
    assert job.quarantine.read().count() == len(feed) - len(valid_events) > 0


def test_replay_preserves_arrival_order(spark, checkpoint):
    events_df = spark.range(60_000).select(
        F.xxhash64("id").alias("arrival_seq"),
        F.timestamp_seconds(F.col("id") % 2).alias("publish_time"),
    )
    sort_key = F.struct("publish_time", "arrival_seq")
    batch_stats = []

    def record_batch_stats(batch_df, _):
        batch_stats.append(
            batch_df.agg(F.min(sort_key), F.max(sort_key), F.count("*")).first()
        )

    with replay(events_df, batches=3) as stream:
        start_batches(stream, checkpoint, record_batch_stats).awaitTermination()
    assert len(batch_stats) == 3 and sum(stats[2] for stats in batch_stats) == 60_000
    assert all(
        previous[1] < current[0]
        for previous, current in zip(batch_stats, batch_stats[1:])
    )


@pytest.mark.parametrize("file_times", ["stamped", "dated by the move"])
def test_replay_splits_into_ordered_batches_by_max_batch_rows(
    spark, checkpoint, monkeypatch, file_times
):
    if file_times == "dated by the move":
        original_move_to = HadoopPath.move_to

        def simulate_object_store_move(source: HadoopPath, target: HadoopPath) -> None:
            original_move_to(source, target)
            os.utime(str(target).removeprefix("file:"), (0, int(time.time())))

        monkeypatch.setattr(HadoopPath, "set_modified", lambda *_: None)
        monkeypatch.setattr(HadoopPath, "move_to", simulate_object_store_move)
    batches = []

    def record_batch(batch_df, _):
        batches.append(sorted(row.arrival_seq for row in batch_df.collect()))

    events_df = events(spark, *(event(n, "a", n) for n in reversed(range(10))))
    with settings(spark, {MAX_BATCH_ROWS: "2"}), replay(events_df) as stream:
        start_batches(stream, checkpoint, record_batch).awaitTermination()
    assert batches == [[n, n + 1] for n in range(0, 10, 2)]


def test_publish_fails_when_files_cannot_be_ordered_by_mtime(spark, tmp_path):
    with patch.object(HadoopPath, "modified", lambda _: 1), pytest.raises(
        OSError, match="order"
    ):
        publish(
            events(spark, event(1, "a", 0), event(2, "a", 1)), str(tmp_path), batches=2
        )


def test_file_with_month_old_mtime_is_read_exactly_once(spark, tmp_path):
    def publish_message(seq: int, age_days: int) -> None:
        existing_files = set(tmp_path.glob("feed/*.parquet"))
        publish(
            create_df(spark, [message(event(seq, "a", seq))], MESSAGE_SCHEMA),
            f"{tmp_path}/feed",
            1,
        )
        for file in set(tmp_path.glob("feed/*.parquet")) - existing_files:
            os.utime(file, (0, time.time() - age_days * 86_400))

    def run_and_read_archive() -> list[int]:
        job = run_main_job(spark, tmp_path, archive_table=f"{tmp_path}/archive")
        return sorted(row.point_idx for row in job.archive.read().collect())

    publish_message(1, age_days=0)
    assert run_and_read_archive() == [1]
    publish_message(2, age_days=30)
    assert run_and_read_archive() == run_and_read_archive() == [1, 2]


def test_session_job_logs_metrics_by_default(spark, tmp_path, caplog):
    feed = [
        event(1, "a", 0),
        event(2, "a", 10, meter_reading=5.0, **DROPOFF),
        event(3, "b", 10),
    ]
    publish(
        create_df(spark, map(message, feed), MESSAGE_SCHEMA),
        f"{tmp_path}/feed",
        batches=1,
    )
    with caplog.at_level(logging.INFO, "tripfold"):
        run_main_job(spark, tmp_path)
    (metrics,) = (json.loads(line) for line in caplog.messages if "speed_mean" in line)
    metric_names = (
        "ride_events_received",
        "ride_events_processed",
        "sessions_processed",
        "speed_mean",
    )
    assert [metrics[name] for name in metric_names] == [3, 2, 1, 0.5]


def test_custom_column_names_work_in_batch_and_streaming(
    spark, checkpoint, tmp_path, either_slicing
):
    rules = SessionRules(key="cab", time="ts", clock="seen", status="state")
    feed = [event(n, "a", n * n, **(DROPOFF if n % 7 == 0 else {})) for n in range(200)]
    columns = [
        "session_id",
        "session_end_time",
        "number_of_ride_events",
        "session_reason",
    ]
    baseline_df = RideSessions(events(spark, *feed)).summaries()
    expected = collect_rows(baseline_df.select(F.col("ride_id").alias("cab"), *columns))

    renamed_df = events(spark, *feed).withColumnsRenamed(rules.names)
    publish(
        create_df(spark, map(message, feed), MESSAGE_SCHEMA),
        f"{tmp_path}/feed",
        batches=2,
    )
    job = run_main_job(spark, tmp_path, rules=rules, input_ends=True)
    for summaries_df in (
        RideSessions(renamed_df, rules).summaries(),
        job.summaries.read(),
    ):
        assert_same_rows(collect_rows(summaries_df.select("cab", *columns)), expected)
    assert job.tracker.open_sessions().isEmpty()


def test_session_job_supports_custom_key_and_time_fields(spark, tmp_path):
    feed = [
        event(1, "a", 0, 5, point_idx=7),
        event(2, "b", -900, 25, point_idx=7, **DROPOFF),
    ]
    publish(
        create_df(spark, map(message, feed), MESSAGE_SCHEMA),
        f"{tmp_path}/feed",
        batches=1,
    )
    job = run_main_job(
        spark, tmp_path, rules=SessionRules(key="point_idx", time="publish_time")
    )
    assert job.summaries.read().select(
        "point_idx", "journey_length_seconds"
    ).collect() == [(7, 20)]


def test_sessions_are_emitted_and_evicted_in_the_batch_that_closes_them(
    spark, checkpoint
):
    emitted = RecordingSink()
    tracker = SessionTracker(checkpoint, emitted)
    first_batch = [
        event(1, "done", 0),
        event(2, "quiet", 5),
        event(3, "done", 10, **DROPOFF),
    ]
    tracker.take_batch(events(spark, *first_batch), 0)
    assert open_rides(tracker) == ["quiet"]
    tracker.take_batch(events(spark, event(4, "other", 304.999)), 1)
    tracker.take_batch(events(spark, event(5, None, 305)), 2)
    assert emitted == [[("done", 2, "D")], [], [("quiet", 1, "G")]]
    assert open_rides(tracker) == ["other"]


def test_saved_rides_are_loaded_once_and_resume_or_time_out(spark, checkpoint):
    point = {name: event(0, None, 0, **DROPOFF)[name] for name in POINT_SCHEMA.names}
    saved_rides_df = create_df(
        spark,
        [{"ride_id": r, "saved_events": [point] * 2} for r in "ab"],
        SAVED_RIDE_SCHEMA,
    )
    emitted = RecordingSink()
    tracker = SessionTracker(checkpoint, emitted)
    tracker.take_over(saved_rides_df)
    tracker.take_batch(
        events(spark, event(1, "a", 299, **DROPOFF), event(2, "c", 300)), 0
    )
    tracker.take_over(saved_rides_df)
    assert emitted == [[("a", 3, "D"), ("b", 2, "G")]]
    assert open_rides(tracker) == ["c"]


def test_restart_resumes_from_checkpoint(spark, tmp_path):
    feed = generate_feed(seed=11, count=300)
    options = {"archive_table": f"{tmp_path}/archive"}
    publish(
        create_df(spark, map(message, feed[:170]), MESSAGE_SCHEMA),
        f"{tmp_path}/feed",
        batches=1,
    )
    assert open_rides(run_main_job(spark, tmp_path, **options).tracker)
    first_run_mtimes = get_data_file_mtimes(tmp_path / "sessions")

    publish(
        create_df(spark, map(message, feed[170:]), MESSAGE_SCHEMA),
        f"{tmp_path}/feed",
        batches=1,
    )
    restarted_job = run_main_job(spark, tmp_path, input_ends=True, **options)
    assert_each_message_counted_once(restarted_job, feed)
    assert (
        first_run_mtimes.items() < get_data_file_mtimes(tmp_path / "sessions").items()
    )

    paths_before = set(tmp_path.rglob("*"))
    run_main_job(spark, tmp_path, input_ends=True, **options)
    assert set(tmp_path.rglob("*")) == paths_before


@pytest.mark.parametrize(
    "target, skip",
    [
        ("state/step_1", 0),
        ("sessions/_pending", 1),
        ("sessions/_applied", 0),
        ("archive/event_date=", 1),
        ("-end", 0),
    ],
)
def test_recovers_from_crash_without_data_loss_or_duplicates(
    spark, tmp_path, target, skip
):
    feed = generate_feed(seed=12, count=300)
    options = {"archive_table": f"{tmp_path}/archive", "input_ends": True}
    publish(
        create_df(spark, map(message, feed), MESSAGE_SCHEMA),
        f"{tmp_path}/feed",
        batches=2,
    )
    with dying_at_move(target, skip):
        run_main_job(spark, tmp_path, **options)
    assert_each_message_counted_once(run_main_job(spark, tmp_path, **options), feed)


def test_archive_is_disabled_by_default_and_rejected_messages_advance_watermark(
    spark, tmp_path
):
    feed = [
        message(event(1, "a", 0)),
        message(event(2, "a", 300), payload="made-up noise"),
    ]
    publish(create_df(spark, feed, MESSAGE_SCHEMA), f"{tmp_path}/feed", batches=1)
    assert run_main_job(spark, tmp_path).summaries.read().count() == 1
    dir_names = {path.name for path in tmp_path.iterdir()}
    assert dir_names == {"feed", "sessions", "quarantine", "checkpoint"}


def test_job_without_quarantine_fails_on_malformed_message_before_writing(
    spark, tmp_path
):
    malformed_message = message(event(2, "a", 9), payload="made-up noise")
    feed = [message(event(1, "a", 0, **DROPOFF)), malformed_message]
    publish(create_df(spark, feed, MESSAGE_SCHEMA), f"{tmp_path}/feed", batches=1)
    table_paths = f"{tmp_path}/sessions", None, f"{tmp_path}/archive"
    strict_job = SessionJob(spark, f"{tmp_path}/checkpoint", *table_paths)
    with pytest.raises(
        StreamingQueryException, match="message 2 was refused: malformed_json"
    ):
        strict_job.start(
            stream_feed(spark, f"{tmp_path}/feed", MESSAGE_SCHEMA, 1)
        ).awaitTermination()
    assert strict_job.summaries.read().isEmpty() and strict_job.archive.read().isEmpty()
    permissive_job = run_main_job(spark, tmp_path)
    assert (
        permissive_job.summaries.read().count()
        == permissive_job.quarantine.read().count()
        == 1
    )


def test_live_query_terminates_when_future_timestamp_keeps_session_open(
    spark, tmp_path
):
    feed = [event(1, "due", 0), event(2, "a century ahead", 100 * 365 * 86_400, 1)]
    data_dir = write_dataset(
        tmp_path, {"ride_messages": [message(row) for row in feed]}
    )
    assert [
        row.ride_id for row in stream_broker_session_job(spark, data_dir).collect()
    ] == ["due"]


def beat(seconds: float) -> dict:
    return {"publish_time": at(seconds)}


def run_steps_with_restarts(
    spark, checkpoint, *batches: list[dict], partitioned: bool = False
) -> RecordingSink:
    """Return each batch's output, restarting the tracker before every batch (60s idle timeout)."""
    emitted = RecordingSink()
    for batch_id, rows in enumerate(batches):
        batch_df = events(spark, *rows)
        if partitioned:
            batch_df = batch_df.withColumn("partition", F.ascii("ride_id"))
        SessionTracker(checkpoint, emitted, idle_seconds=60).take_batch(
            batch_df, batch_id
        )
        emitted.extend([[]] * (batch_id + 1 - len(emitted)))
    return emitted


def test_heartbeats_advance_watermark_only_after_idle_timeout(spark, checkpoint):
    assert run_steps_with_restarts(
        spark,
        checkpoint,
        [beat(8_999)],
        [event(1, "a", 0), beat(9_000)],
        [beat(20_000)],
        [event(2, "a", 30), beat(20_001)],
        [beat(20_100)],
        [beat(20_159)],
        [beat(20_160)],
    ) == [*[[]] * 6, [("a", 2, "G")]]


def test_lagging_or_inactive_partition_holds_back_watermark_until_idle_timeout(
    spark, checkpoint
):
    assert run_steps_with_restarts(
        spark,
        checkpoint,
        [event(1, "lags", 0), event(2, "quick", 1_000), beat(9_000)],
        [event(3, "quick", 1_030), beat(9_100)],
        [event(4, "lags", 60), event(5, "quick", 1_060), beat(9_200)],
        [event(6, "quick", 1_090), beat(9_300)],
        [event(7, "quick", 1_120), beat(9_360)],
        [beat(9_400)],
        [beat(9_460)],
        partitioned=True,
    ) == [[], [], [], [], [("lags", 2, "G")], [], [("quick", 5, "G")]]


def test_out_of_order_events_are_processed_and_reported(
    spark, checkpoint, tmp_path, caplog
):
    emitted = RecordingSink()
    metrics = MetricsSink(spark, f"{tmp_path}/metrics")
    tracker = SessionTracker(checkpoint, emitted, metrics)
    tracker.take_batch(events(spark, event(3, "b", 1_000)), 0)
    tracker.take_batch(events(spark, event(1, "a", 0), event(2, "a", 9)), 1)
    assert (
        emitted == [[], [("a", 2, "G")]]
        and tracker.clock.time == at(1_000).timestamp() * 1e6
    )
    assert sorted(row.events_behind_clock for row in metrics.per_batch().collect()) == [
        0,
        2,
    ]
    assert "step 1 has 2 events that came out of arrival order" in caplog.text


def test_live_job_closes_only_expired_sessions_on_idle_feed(spark, tmp_path):
    now = (datetime.now(UTC) - START).total_seconds()
    feed = [message(event(1, "due", now - 310)), message(event(2, "running", now - 20))]
    paths = f"{tmp_path}/checkpoint", f"{tmp_path}/sessions", f"{tmp_path}/refused"
    job = SessionJob(spark, *paths, idle_seconds=2)
    with replay(create_df(spark, feed, MESSAGE_SCHEMA), batches=1) as stream:
        query = job.start_live(stream, "1 second")
        deadline = time.monotonic() + 120
        while (
            not get_data_file_mtimes(tmp_path / "sessions")
            and time.monotonic() < deadline
        ):
            query.awaitTermination(0.2)
        query.stop()
    assert [row.ride_id for row in job.summaries.read().collect()] == ["due"]
    assert open_rides(job.tracker) == ["running"]


def test_kafka_options_default_to_earliest_offsets_and_bounded_batches(spark):
    default_options = build_kafka_options(spark, "broker:9092", "rides")
    assert (
        default_options["startingOffsets"],
        default_options["maxOffsetsPerTrigger"],
    ) == ("earliest", "50000000")
    custom_options = build_kafka_options(
        spark, "broker:9092", "rides", startingoffsets="latest"
    )
    assert (
        custom_options["startingoffsets"] == "latest"
        and "startingOffsets" not in custom_options
    )


def test_converts_kafka_records_to_messages(spark):
    records_df = spark.createDataFrame(
        [
            (b"{}", 3, 7, START, [("ts", b"first"), ("other", b""), ("ts", b"last")]),
            (None, 4, 7, START, None),
            ("é".encode(), 3, 8, START, []),
        ],
        KAFKA_RECORD_SCHEMA,
    )
    messages_df = kafka_records_to_messages(records_df)
    assert messages_df.dtypes == [
        *create_df(spark, [], MESSAGE_SCHEMA).dtypes,
        ("partition", "int"),
    ]
    ordered_rows = (
        messages_df.dropDuplicates(["arrival_seq"]).orderBy("arrival_seq").collect()
    )
    actual = [(row.ts_attribute, row.payload) for row in ordered_rows]
    assert actual == [("last", "{}"), (None, None), (None, "é")]


def test_session_job_processes_kafka_records(spark, tmp_path):
    feed = [
        (0, event(0, "lags", 0)),
        (1, event(0, "a", 900)),
        (1, event(1, "a", 910, **DROPOFF)),
    ]
    records = [
        (
            build_payload(row).encode(),
            partition,
            row["arrival_seq"],
            row["publish_time"],
            None,
        )
        for partition, row in feed
    ]
    spark.createDataFrame(records, KAFKA_RECORD_SCHEMA).write.parquet(
        f"{tmp_path}/topic"
    )
    job = run_session_job(
        kafka_records_to_messages(
            spark.readStream.schema(KAFKA_RECORD_SCHEMA).parquet(f"{tmp_path}/topic")
        ),
        f"{tmp_path}/sessions",
        quarantine_table=None,
        checkpoint=f"{tmp_path}/checkpoint",
    )
    assert [row.number_of_ride_events for row in job.summaries.read().collect()] == [2]
    assert open_rides(job.tracker) == ["lags"]


def test_reprocessing_a_batch_is_idempotent(spark, checkpoint, tmp_path):
    metrics = MetricsSink(spark, f"{tmp_path}/metrics")
    totals = RideTotals(spark, f"{tmp_path}/totals")
    positions = LatestPositions(spark, f"{tmp_path}/positions")
    tracker = SessionTracker(checkpoint, metrics, totals)
    batches = [
        events(
            spark, event(1, "a", 0), event(2, "a", 10, meter_reading=5.0, **DROPOFF)
        ),
        events(
            spark, event(3, "a", 10, 1_000, meter_reading=9.0), event(4, "b", 1_000)
        ),
    ]
    for batch_id in (0, 1, 1):
        tracker.take_batch(batches[batch_id], batch_id)
        positions.upsert(batches[batch_id], checkpoint.change_id(batch_id))

    assert [row.sessions_processed for row in metrics.per_batch().collect()] == [1, 1]
    assert tuple(metrics.totals().first()) == (4, 3, 2, 1, 0.5, 0.5, 0.5, 0.5)
    (ride,) = totals.table.read().collect()
    assert (ride.sessions, ride.event_count, ride.total_meter_reading) == (2, 3, 5.0)
    latest_positions = (
        positions.table.read()
        .select("ride_id", "meter_reading", "events_seen")
        .collect()
    )
    assert sorted(map(tuple, latest_positions)) == [("a", 5.0, 3), ("b", 1.0, 1)]


def test_deduplicates_redeliveries_and_evicts_state_behind_watermark(
    spark, checkpoint, tmp_path
):
    times = [0] * 4 + [10] * 20 + [20] * 3
    feed = [
        message(event(seq, "a", t), message_id=t + seq % 2)
        for seq, t in enumerate(times)
    ]
    table = open_deliveries(spark, f"{tmp_path}/messages", MESSAGE_SCHEMA)
    with replay(create_df(spark, feed, MESSAGE_SCHEMA), batches=4) as stream:
        start_deduplication_stream(stream, checkpoint, table).awaitTermination()
    assert sorted(row.arrival_seq for row in table.read().collect()) == [
        0,
        1,
        4,
        5,
        24,
        25,
    ]
    state_rows = checkpoint.state.read(checkpoint.state.latest()).collect()
    assert sorted(row.message_id for row in state_rows) == [20, 21]


def test_late_events_update_running_totals(spark, checkpoint, tmp_path):
    with replay(
        events(spark, event(1, "a", 0), event(2, None, 5, 10**6)), batches=2
    ) as stream:
        dashboard = aggregate_quarter_hour_revenue(stream, f"{tmp_path}/takings")
        dashboard.start(checkpoint).awaitTermination()
    assert sorted(row.event_count for row in dashboard.revisions.read().collect()) == [
        1,
        2,
    ]
    assert [row.event_count for row in dashboard.current().collect()] == [2]


def test_dashboard_limits_state_partitions_without_changing_session_conf(
    spark, tmp_path
):
    session = create_isolated_session(spark, {SHUFFLE_PARTITIONS: "64"})
    observed_shuffle_partitions = []
    original_start_batches = start_batches

    def start_batches_spy(*args):
        observed_shuffle_partitions.append(session.conf.get(SHUFFLE_PARTITIONS))
        return original_start_batches(*args)

    with replay(events(session, event(1, "a", 0)), batches=1) as stream:
        dashboard = aggregate_quarter_hour_revenue(stream, f"{tmp_path}/takings")
        with patch("tripfold.streaming.dashboards.start_batches", start_batches_spy):
            dashboard.start(Checkpoint(session, f"{tmp_path}/job")).awaitTermination()
    assert (
        observed_shuffle_partitions == ["64"]
        and len(list(tmp_path.glob("job/position/state/0/[0-9]*"))) == 4
    )


def test_detects_hot_rides_with_bounded_number_of_counters(spark, checkpoint):
    id_col = F.col("id")
    ride_id_col = (
        F.when(id_col % 100 == 0, "steady 1%")
        .when(id_col % 250 == 1, "steady 0.4%")
        .when(id_col % 3 == 0, "")
        .when(id_col > 58_000, "late burst")
        .otherwise((id_col % 9_000).cast("string"))
    )
    events_df = spark.range(60_000).select(
        id_col.alias("arrival_seq"),
        F.timestamp_seconds(id_col).alias("publish_time"),
        ride_id_col.alias("ride_id"),
    )
    monitor = HotRideMonitor(checkpoint)
    with replay(events_df, batches=4) as stream:
        monitor.start(stream).awaitTermination()
    exact_counts = dict(events_df.groupBy("ride_id").count().collect())
    hot_rides = monitor.hot_rides().collect()
    assert {row.ride_id for row in hot_rides} == {"steady 1%", "", "late burst"}
    for row in hot_rides:
        assert row.total_events == 60_000
        assert 0 <= exact_counts[row.ride_id] - row.estimated_events <= 60_000 / 400
    assert len(monitor.summary().first().counters) <= 400
