import pytest

from tests.made_up import event, create_df, message, build_payload
from tripfold.cli import main
from tripfold.schemas import DELIVERED_EVENT_SCHEMA, MESSAGE_SCHEMA
from tripfold.sources.feeds import publish, write_messages_jsonl
from tripfold.storage.day_table import open_deliveries

RIDE_EVENTS = [
    event(1, "a", 0),
    event(2, "a", 100),
    event(3, "a", 4_000, ride_status="dropoff"),
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@name`` to a directory under ``tmp_path``."""
    # The last message has a deliberately invalid timestamp, repairable from its attribute.
    invalid_message = message(
        RIDE_EVENTS[2], payload=build_payload(RIDE_EVENTS[2], timestamp="noon")
    )
    messages_df = create_df(
        spark, [*map(message, RIDE_EVENTS[:2]), invalid_message], MESSAGE_SCHEMA
    )
    write_messages_jsonl(messages_df, f"{tmp_path}/lines")
    publish(messages_df, f"{tmp_path}/feed", batches=1)
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()], spark
    )


@pytest.fixture
def counts(spark, tmp_path):
    return lambda *tables: [
        spark.read.parquet(f"{tmp_path}/{name}").count() for name in tables
    ]


def test_streaming_commands(run, counts, tmp_path):
    run(
        "stream-sessions --json-feed @lines --summaries @sessions --quarantine @refused"
        " --checkpoint @first --metrics @metrics --timeout 60 --input-ends"
    )
    run(
        "stream-archive --parquet-feed @feed --archive @raw --quarantine @other --checkpoint @new"
    )
    assert counts("sessions", "refused", "raw", "other") == [2, 1, 2, 1]
    assert len(list(tmp_path.glob("metrics/*.json"))) == 2


def test_load_and_maintenance_commands(run, counts):
    load_command = "batch-sessions --messages @lines --summaries @sessions --archive @raw --quarantine @bad"
    run(load_command)
    run(load_command)
    run("repair-quarantine --quarantine @bad --archive @raw")
    assert counts("sessions", "raw") == [2, 6]
    run("compact-archive --archive @raw --days 2024-03-09")
    run("dedupe-summaries --summaries @sessions")
    assert counts("sessions", "raw") == [1, 3]
    run("repair-summaries --archive @raw --summaries @sessions --timeout 60")
    run("backfill --archive @raw --summaries @rebuilt")
    run("backfill --archive @raw --summaries @day --day 2024-03-09 --timeout 9000")
    assert counts("sessions", "rebuilt", "day") == [3, 2, 1]


def test_commands_on_decoded_events(spark, run, counts, tmp_path):
    events = open_deliveries(spark, f"{tmp_path}/events", DELIVERED_EVENT_SCHEMA)
    events.append(create_df(spark, RIDE_EVENTS, DELIVERED_EVENT_SCHEMA))
    run(
        "daily-sessions --events @events --summaries @sessions --checkpoint @kept --day 2024-03-09"
    )
    run("merge-events --events @events --archive @raw")
    assert counts("sessions", "raw") == [2, 3]


def test_strict_load_fails_after_loading_valid_hours(run, counts):
    with pytest.raises(SystemExit, match="1 of 2 hourly loads were refused"):
        run("strict-load --messages @lines --archive @raw --output @verdicts")
    assert counts("raw", "verdicts") == [2, 2]


def test_commands_accept_catalog_table_names(spark, run):
    run(
        "stream-archive --json-feed @lines --archive table:raw --quarantine @bad --checkpoint @at"
    )
    run("backfill --archive table:raw --summaries table:rebuilt --random-ids")
    (session,) = spark.table("rebuilt").collect()
    assert session.number_of_ride_events == 2 and "-" in session.session_id


def test_expired_partitions_are_listed_only_on_request(run, counts, tmp_path, capsys):
    run(
        "batch-sessions --messages @lines --summaries @sessions --archive @raw --quarantine @bad"
    )
    run("list-expired @raw --day 2024-03-16 --with-data")
    run("list-expired @raw --day 2024-03-17")
    run("list-expired @raw --day 2024-03-17 --with-data")
    assert capsys.readouterr().out == f"{tmp_path}/raw/event_date=2024-03-09\n"
    assert counts("raw") == [2]


def test_query_command(run, counts, odd_dataset):
    run(f"query speed_distribution --data {odd_dataset} --output @result")
    assert counts("result") == [1]
