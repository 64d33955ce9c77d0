"""Run the ride session jobs. A table is given as a folder, or as table:NAME in the catalog."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tripfold.jobs import backfill, upkeep
from tripfold.jobs.daily import DailySessionJob
from tripfold.jobs.ingest import load_strictly, run_batch_session_job
from tripfold.jobs.quarantine import repair_quarantine
from tripfold.operators.sessions import RIDE_RULES, SessionRules
from tripfold.plans.catalogue import discover_queries
from tripfold.runtime import start_spark
from tripfold.schemas import (
    DELIVERED_EVENT_SCHEMA,
    EVENT_SCHEMA,
    MESSAGE_SCHEMA,
    SAVED_RIDE_SCHEMA,
)
from tripfold.sources.broker import subscribe
from tripfold.sources.feeds import (
    read_messages_jsonl,
    stream_feed,
    stream_messages_jsonl,
)
from tripfold.storage.catalog import read_table_or_path
from tripfold.storage.day_table import (
    open_archive,
    open_deliveries,
    open_quarantine,
    open_summaries,
)
from tripfold.storage.retention import list_expired_partitions, list_obsolete_paths
from tripfold.streaming.clock import IDLE_SECONDS
from tripfold.streaming.session_job import IngestJob, SessionJob

logger = logging.getLogger("tripfold")

Command = Callable[[SparkSession, Namespace], None]

_PATH_OPTION_HELP = {
    "archive": "the table of raw events",
    "checkpoint": "where the job keeps its read position and open sessions",
    "data": "a dataset, with one NAME.parquet for each table",
    "events": "a Parquet table of decoded events with their arrival order",
    "messages": "messages stored as JSON lines",
    "metrics": "where each batch's counters and speed distribution are reported",
    "output": "where the result is written",
    "quarantine": "the table of refused messages; a stream without it fails at the first one",
    "saved-rides": "a Parquet table of the open sessions of a job to take over from",
    "summaries": "the table of session summaries",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "kafka_servers", None) and not args.topic:
        parser.error("--kafka-servers needs --topic")
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logger.setLevel(logging.INFO)
    args.run(spark or start_spark(f"tripfold {args.command}"), args)


def _stream_sessions(spark: SparkSession, args: Namespace) -> None:
    """Sessionize a message stream and append the session summaries."""
    job = SessionJob(
        spark,
        args.checkpoint,
        args.summaries,
        args.quarantine,
        args.archive,
        args.metrics,
        _rules(args),
        args.idle,
    )
    if args.saved_rides:
        job.tracker.take_over(
            read_table_or_path(spark, args.saved_rides, SAVED_RIDE_SCHEMA)
        )
    messages = _read_message_stream(spark, args)
    query = job.start_live(messages, args.every) if args.every else job.start(messages)
    query.awaitTermination()
    if args.input_ends:
        job.tracker.end_input()


def _stream_archive(spark: SparkSession, args: Namespace) -> None:
    """Archive a message stream as typed events."""
    job = IngestJob(spark, args.checkpoint, args.quarantine, args.archive)
    job.start(_read_message_stream(spark, args), args.every).awaitTermination()


def _batch_sessions(spark: SparkSession, args: Namespace) -> None:
    """Write summaries, archive and quarantine from stored messages."""
    tables = args.summaries, args.archive, args.quarantine
    run_batch_session_job(spark, args.messages, *tables, args.load_id, _rules(args))


def _strict_load(spark: SparkSession, args: Namespace) -> None:
    """Archive stored messages in all-or-nothing hourly loads; fail if any load is rejected."""
    messages = read_messages_jsonl(spark, args.messages)
    load_results = load_strictly(
        messages, open_archive(spark, args.archive), args.load_id
    )
    if args.output:
        load_results.write.parquet(args.output)
    failed_count = load_results.filter("refused > 0").count()
    if failed_count:
        raise SystemExit(
            f"{failed_count} of {load_results.count()} hourly loads were refused"
        )


def _daily_sessions(spark: SparkSession, args: Namespace) -> None:
    """Append the sessions that close on one day, and checkpoint open sessions for the next run."""
    events = open_deliveries(spark, args.events, DELIVERED_EVENT_SCHEMA)
    DailySessionJob(spark, events, args.summaries, args.checkpoint, _rules(args)).run(
        args.day
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the summaries from the archive: all archived days, or one --day."""
    archive = read_table_or_path(spark, args.archive, EVENT_SCHEMA)
    summaries = open_summaries(spark, args.summaries)
    if args.day:
        backfill.rebuild_day(archive, summaries, args.day, _rules(args))
    else:
        backfill.backfill(archive, summaries, _rules(args))


def _repair_summaries(spark: SparkSession, args: Namespace) -> None:
    """Replace the stale summaries of archived rides and add the missing ones."""
    summaries = open_summaries(spark, args.summaries)
    backfill.repair_summaries(
        read_table_or_path(spark, args.archive, EVENT_SCHEMA), summaries, _rules(args)
    )


def _dedupe_summaries(spark: SparkSession, args: Namespace) -> None:
    """Remove duplicate session summaries written by retries."""
    summaries = open_summaries(spark, args.summaries)
    upkeep.dedupe_summaries(summaries.read(args.days), summaries)


def _merge_events(spark: SparkSession, args: Namespace) -> None:
    """Insert the events that are not already in the archive."""
    events = read_table_or_path(spark, args.events, DELIVERED_EVENT_SCHEMA)
    upkeep.merge_into_archive(events, open_archive(spark, args.archive))


def _compact_archive(spark: SparkSession, args: Namespace) -> None:
    """Compact the archive's daily partitions and remove exact duplicates."""
    archive = open_archive(spark, args.archive)
    upkeep.compact_archive(archive.read(args.days), archive)


def _repair_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Archive the quarantined messages that can be repaired using their time attribute."""
    repair_quarantine(
        open_quarantine(spark, args.quarantine), open_archive(spark, args.archive)
    )


def _list_expired(spark: SparkSession, args: Namespace) -> None:
    """Print the table and checkpoint paths that are past their retention period, one per line."""
    cutoff = args.day - timedelta(days=args.keep_days)
    for folder in args.folders:
        partitions = (
            list_expired_partitions(spark, folder, cutoff) if args.with_data else []
        )
        for path in (*list_obsolete_paths(spark, folder, cutoff), *partitions):
            print(path)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a dataset, and write the result as Parquet or show its first rows."""
    result = discover_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _read_message_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.kafka_servers:
        return subscribe(
            spark, args.kafka_servers, args.topic, **dict(args.kafka_option)
        )
    if args.json_feed:
        return stream_messages_jsonl(spark, args.json_feed, args.files_per_batch)
    return stream_feed(spark, args.parquet_feed, MESSAGE_SCHEMA, args.files_per_batch)


def _rules(args: Namespace) -> SessionRules:
    return SessionRules(
        terminal=args.terminal,
        timeout_seconds=args.timeout,
        delay_seconds=args.delay,
        random_ids=args.random_ids,
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tripfold", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, run: Command, required: str, optional: str = ""
    ) -> ArgumentParser:
        command = subparsers.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for option in required.split():
            command.add_argument(
                f"--{option}", required=True, help=_PATH_OPTION_HELP[option]
            )
        for option in optional.split():
            command.add_argument(f"--{option}", help=_PATH_OPTION_HELP[option])
        return command

    command = add_command(
        "stream-sessions",
        _stream_sessions,
        "summaries checkpoint",
        optional="archive quarantine metrics saved-rides",
    )
    command.add_argument(
        "--input-ends", action="store_true", help="close all sessions at the end"
    )
    command.add_argument(
        "--idle",
        type=float,
        default=IDLE_SECONDS,
        help="seconds for which a silent feed or partition is waited for (default: %(default)s)",
    )
    _add_stream_options(command)
    _add_rule_options(command)

    command = add_command(
        "stream-archive", _stream_archive, "archive checkpoint", optional="quarantine"
    )
    _add_stream_options(command)

    command = add_command(
        "batch-sessions", _batch_sessions, "messages summaries archive quarantine"
    )
    _add_load_option(command)
    _add_rule_options(command)

    command = add_command(
        "daily-sessions", _daily_sessions, "events summaries checkpoint"
    )
    command.add_argument(
        "--day", type=date.fromisoformat, required=True, help="UTC, YYYY-MM-DD"
    )
    _add_rule_options(command)

    command = add_command("backfill", _backfill, "archive summaries")
    command.add_argument("--day", type=date.fromisoformat, help="UTC, YYYY-MM-DD")
    _add_rule_options(command)

    _add_rule_options(
        add_command("repair-summaries", _repair_summaries, "archive summaries")
    )
    _add_load_option(
        add_command("strict-load", _strict_load, "messages archive", optional="output")
    )
    _add_days_option(add_command("dedupe-summaries", _dedupe_summaries, "summaries"))
    add_command("merge-events", _merge_events, "events archive")
    _add_days_option(add_command("compact-archive", _compact_archive, "archive"))
    add_command("repair-quarantine", _repair_quarantine, "quarantine archive")

    command = add_command("list-expired", _list_expired, "")
    command.add_argument(
        "folders", nargs="+", metavar="FOLDER", help="a table or a checkpoint"
    )
    command.add_argument(
        "--day", type=date.fromisoformat, required=True, help="UTC, YYYY-MM-DD"
    )
    command.add_argument(
        "--keep-days", type=int, default=7, help="default: %(default)s"
    )
    command.add_argument(
        "--with-data", action="store_true", help="also list a table's old days"
    )

    command = add_command("query", _query, "data", optional="output")
    command.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="%(choices)s"
    )
    return parser


def _add_load_option(command: ArgumentParser) -> None:
    command.add_argument("--load-id", help="a name that makes the load safe to repeat")


def _add_days_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--days",
        type=date.fromisoformat,
        nargs="+",
        help="UTC, YYYY-MM-DD (default: all)",
    )


def _add_stream_options(command: ArgumentParser) -> None:
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--kafka-servers", help="HOST:PORT of the broker, comma-separated"
    )
    source.add_argument(
        "--json-feed", help="a folder that receives messages as JSON lines"
    )
    source.add_argument(
        "--parquet-feed", help="a folder that receives messages as Parquet"
    )
    command.add_argument("--topic", help="the Kafka topic")
    command.add_argument(
        "--kafka-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="an option of Spark's Kafka source, such as maxOffsetsPerTrigger",
    )
    command.add_argument(
        "--files-per-batch", type=int, default=1000, help="default: %(default)s"
    )
    command.add_argument(
        "--every", help='run without end at this interval, such as "10 seconds"'
    )


def _add_rule_options(command: ArgumentParser) -> None:
    rules = command.add_argument_group("session rules")
    rules.add_argument(
        "--terminal",
        default=RIDE_RULES.terminal,
        help="the closing status (default: %(default)s)",
    )
    rules.add_argument(
        "--timeout",
        type=int,
        default=RIDE_RULES.timeout_seconds,
        help="seconds of silence that close a session (default: %(default)s)",
    )
    rules.add_argument(
        "--delay",
        type=int,
        default=RIDE_RULES.delay_seconds,
        help="seconds by which the clock is held back for slow events (default: %(default)s)",
    )
    rules.add_argument(
        "--random-ids",
        action="store_true",
        help="give sessions UUIDs, not ids that replays repeat",
    )
