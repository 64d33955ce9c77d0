"""Sinks for the closed sessions emitted by a session tracker."""

import json
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfold.analytics.speed import speed_distribution
from tripfold.functions.numbers import total
from tripfold.schemas import INTEGER, NUMBER, TEXT, record
from tripfold.storage.day_table import DayPartitionedTable
from tripfold.storage.paths import HadoopPath
from tripfold.streaming.tracker import ClosedSessions, Sink

logger = logging.getLogger(__name__)

_COUNTERS = (
    "ride_events_received",
    "ride_events_processed",
    "sessions_processed",
    "speed_count",
)
_BATCH_METRICS_SCHEMA = record(
    batch=TEXT,
    events_behind_clock=INTEGER,
    **dict.fromkeys(_COUNTERS, INTEGER),
    **dict.fromkeys(("speed_sum", "speed_min", "speed_max", "speed_mean"), NUMBER),
)


def create_append_sink(table: DayPartitionedTable, only: Column | None = None) -> Sink:
    """Create a sink that appends closed sessions exactly once, optionally filtered by ``only``."""

    def append(closed: ClosedSessions) -> None:
        summaries = closed.summaries if only is None else closed.summaries.filter(only)
        # Most batches on an idle feed close no sessions, so avoid empty commits to the table.
        if closed.events_received or not summaries.isEmpty():
            table.append(summaries, closed.change_id)

    return append


def log_metrics(closed: ClosedSessions) -> str:
    """Log the batch's counters and speed distribution as one line of JSON, and return it."""
    session_metrics = speed_distribution(
        closed.summaries, total("number_of_ride_events").alias("ride_events_processed")
    ).withColumnRenamed("sessions", "sessions_processed")
    batch_metrics = {
        "batch": closed.change_id,
        "ride_events_received": closed.events_received,
        "events_behind_clock": closed.events_behind_clock,
    }
    report = json.dumps(batch_metrics | session_metrics.first().asDict())
    logger.info("%s", report)
    return report


class MetricsSink:
    """Writes each batch's counters and speed distribution to the log and to a JSON file.

    Replayed batches are skipped, so summing across the files gives exact totals.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = HadoopPath(spark, path)
        self._folder.make_folder()

    def __call__(self, closed: ClosedSessions) -> None:
        filename = f"{closed.change_id}.json"
        if not (self._folder / filename).exists():
            self._folder.put_text(filename, log_metrics(closed))

    def per_batch(self) -> DataFrame:
        """Return one row of metrics per reported batch."""
        return self._folder.spark.read.schema(_BATCH_METRICS_SCHEMA).json(
            str(self._folder)
        )

    def totals(self) -> DataFrame:
        """Aggregate the metrics of all reported batches into one row."""
        return self.per_batch().agg(
            *(total(name).alias(name) for name in _COUNTERS),
            F.sum("speed_sum").alias("speed_sum"),
            F.min("speed_min").alias("speed_min"),
            F.max("speed_max").alias("speed_max"),
            F.try_divide(F.sum("speed_sum"), F.sum("speed_count")).alias("speed_mean"),
        )
