"""The main streaming job, which reads broker messages and writes session summaries."""

from functools import partial
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripfold.operators.decoding import (
    accepted_events,
    decode_messages,
    get_events_or_fail,
    is_accepted,
    refused_messages,
    drop_valid_payloads,
)
from tripfold.operators.sessions import RIDE_RULES, SessionRules
from tripfold.runtime import Action, run_concurrently
from tripfold.sources.broker import is_delivery, with_heartbeat
from tripfold.storage.checkpoints import Checkpoint
from tripfold.storage.day_table import open_archive, open_quarantine, open_summaries
from tripfold.storage.scratch import cached
from tripfold.streaming.batches import start_batches
from tripfold.streaming.clock import IDLE_SECONDS, BatchFacts
from tripfold.streaming.sinks import MetricsSink, create_append_sink, log_metrics
from tripfold.streaming.tracker import SessionTracker


class IngestJob:
    """Decodes a message stream, quarantines rejected messages and optionally archives the rest.

    Without a quarantine table, a rejected message fails the job before any of its batch is
    written. ``has_caught_up`` is set once a live job has processed a batch with no messages.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        quarantine_table: str | None,
        archive_table: str | None = None,
    ):
        self.checkpoint = Checkpoint(spark, checkpoint)
        self.quarantine = (
            open_quarantine(spark, quarantine_table) if quarantine_table else None
        )
        self.archive = open_archive(spark, archive_table) if archive_table else None
        self.has_caught_up = Event()

    def start(self, messages: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, running every ``interval`` or once over available data."""
        decoded = drop_valid_payloads(decode_messages(messages))
        # A rejected message belongs to no ride, but its publish time still advances the clock.
        decoded = decoded.withColumn("ride_id", F.when(is_accepted(), F.col("ride_id")))
        return start_batches(decoded, self.checkpoint, self._take_batch, interval)

    def _take_batch(self, decoded: DataFrame, batch_id: int) -> None:
        """Write the batch to all output tables, caching it so it is read and decoded only once."""
        with cached(decoded):
            stats = self._facts(decoded)
            if not self.quarantine:
                get_events_or_fail(decoded.filter(is_delivery())).count()
            run_concurrently(
                self.checkpoint.spark, *self._writes(decoded, batch_id, stats)
            )
        if not stats.deliveries:
            self.has_caught_up.set()

    def _facts(self, decoded: DataFrame) -> BatchFacts:
        return BatchFacts.of(decoded)

    def _writes(
        self, decoded: DataFrame, batch_id: int, stats: BatchFacts
    ) -> list[Action]:
        change_id = self.checkpoint.change_id(batch_id)
        writes = []
        if stats.deliveries > stats.events:
            rejected = refused_messages(decoded).filter(is_delivery())
            writes.append(partial(self.quarantine.append, rejected, change_id))
        if self.archive and stats.events:
            writes.append(
                partial(self.archive.append, accepted_events(decoded), change_id)
            )
        return writes


class SessionJob(IngestJob):
    """An ingest job that also sessionizes ride events and appends one summary per closed session.

    Each batch's metrics are logged, and also written to ``metrics_folder`` if it is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        summary_table: str,
        quarantine_table: str | None,
        archive_table: str | None = None,
        metrics_folder: str | None = None,
        rules: SessionRules = RIDE_RULES,
        idle_seconds: float = IDLE_SECONDS,
    ):
        super().__init__(spark, checkpoint, quarantine_table, archive_table)
        self.summaries = open_summaries(spark, summary_table, rules.summary_schema())
        self.metrics = MetricsSink(spark, metrics_folder) if metrics_folder else None
        sinks = create_append_sink(self.summaries), self.metrics or log_metrics
        self.tracker = SessionTracker(
            self.checkpoint, *sinks, rules=rules, idle_seconds=idle_seconds
        )
        self._rules = rules

    def start_live(self, messages: DataFrame, interval: str) -> StreamingQuery:
        """Run until stopped. Once the feed is considered idle, timeouts use wall-clock time."""
        return self.start(with_heartbeat(messages), interval)

    def _facts(self, decoded: DataFrame) -> BatchFacts:
        return BatchFacts.of(decoded, self.tracker.clock.time)

    def _writes(
        self, decoded: DataFrame, batch_id: int, stats: BatchFacts
    ) -> list[Action]:
        events = accepted_events(decoded).withColumnsRenamed(self._rules.names)
        update_sessions = partial(self.tracker.take_batch, events, batch_id, stats)
        return [update_sessions, *super()._writes(decoded, batch_id, stats)]


def run_session_job(
    messages: DataFrame,
    summary_table: str,
    archive_table: str | None = None,
    *,
    quarantine_table: str | None,
    checkpoint: str,
    metrics_folder: str | None = None,
    input_ends: bool = False,
    rules: SessionRules = RIDE_RULES,
) -> SessionJob:
    """Run the session job on the messages that have arrived since its last run, then stop.

    Active sessions stay open in the checkpoint for the next run, unless ``input_ends`` is true.
    """
    output_paths = summary_table, quarantine_table, archive_table, metrics_folder
    job = SessionJob(messages.sparkSession, checkpoint, *output_paths, rules)
    job.start(messages).awaitTermination()
    if input_ends:
        job.tracker.end_input()
    return job
