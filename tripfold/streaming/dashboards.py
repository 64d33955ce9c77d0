"""Streaming aggregations that maintain tables of running totals per time period.

Spark partially aggregates each batch before the shuffle and keeps one state row per period, so
state size grows with the number of periods rather than with event volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripfold.functions.numbers import finite_sum, total
from tripfold.functions.times import HOUR, MINUTE, period_start
from tripfold.operators.decoding import decode_messages
from tripfold.runtime import with_isolated_session
from tripfold.schemas import DROPOFF, INTEGER, record
from tripfold.settings import SHUFFLE_PARTITIONS
from tripfold.storage.checkpoints import Checkpoint
from tripfold.storage.day_table import DayPartitionedTable
from tripfold.streaming.batches import start_batches

QUARTER_HOUR = 15 * MINUTE

# With thousands of shuffle partitions, each would commit a nearly empty state store every batch.
_STATE_PARTITIONS = 4


class StreamingAggregateTable:
    """Stores a streaming aggregation grouped by ``keys``, the first of which is a timestamp.

    Each batch appends the groups it updated, so the table also holds the history of each total.
    """

    def __init__(self, totals: DataFrame, keys: Sequence[str], path: str):
        self._totals, self._keys = totals, keys
        schema = record(totals.schema, batch=INTEGER)
        self.revisions = DayPartitionedTable(
            totals.sparkSession, path, schema, time=keys[0], day="day"
        )

    def start(
        self, checkpoint: Checkpoint, interval: str | None = None
    ) -> StreamingQuery:
        """Start the aggregation query, storing its state in the checkpoint."""

        def process_batch(updates: DataFrame, batch_id: int) -> None:
            revisions = updates.withColumn("batch", F.lit(batch_id).cast("long"))
            self.revisions.append(revisions, checkpoint.change_id(batch_id))

        totals = with_isolated_session(
            self._totals, {SHUFFLE_PARTITIONS: str(_STATE_PARTITIONS)}
        )
        return start_batches(totals, checkpoint, process_batch, interval, "update")

    def current(self) -> DataFrame:
        """Return the latest totals for each group."""
        metric_columns = [
            name for name in self._totals.columns if name not in self._keys
        ]
        latest_values = [F.max_by(name, "batch").alias(name) for name in metric_columns]
        return self.revisions.read().groupBy(*self._keys).agg(*latest_values)


def aggregate_ingest_health(messages: DataFrame, path: str) -> StreamingAggregateTable:
    """Aggregate message counts and payload bytes by publish hour and decoding outcome."""
    totals = (
        decode_messages(messages)
        .groupBy(
            period_start("publish_time", HOUR).alias("publish_hour"),
            F.coalesce("reject_reason", F.lit("accepted")).alias("outcome"),
        )
        .agg(
            F.count("*").alias("messages"),
            total(F.octet_length("payload")).alias("payload_bytes"),
        )
    )
    return StreamingAggregateTable(totals, ["publish_hour", "outcome"], path)


def with_hourly_share(ingest_health: DataFrame) -> DataFrame:
    """Add each outcome's share of the messages published in that hour."""
    hourly_total = F.sum("messages").over(Window.partitionBy("publish_hour"))
    return ingest_health.withColumn("share", F.col("messages") / hourly_total)


def aggregate_quarter_hour_revenue(
    events: DataFrame, path: str
) -> StreamingAggregateTable:
    """Aggregate events, dropoffs and meter increments by 15-minute event-time window.

    Late events are always included.
    """
    totals = events.groupBy(
        period_start("event_time", QUARTER_HOUR).alias("quarter_start")
    ).agg(
        F.count("*").alias("event_count"),
        F.count_if(F.col("ride_status") == DROPOFF).alias("dropoffs"),
        finite_sum("meter_increment").alias("increment_sum"),
    )
    return StreamingAggregateTable(totals, ["quarter_start"], path)


def aggregate_sliding_hours(totals: DataFrame) -> DataFrame:
    """Roll up 15-minute totals into one-hour windows that slide every 15 minutes.

    Windowing the pre-aggregated totals avoids expanding every streamed event into four rows.
    """
    metric_sums = [
        F.sum(name).alias(name) for name in totals.columns if name != "quarter_start"
    ]
    return (
        totals.withColumn("window", F.window("quarter_start", "1 hour", "15 minutes"))
        .groupBy(F.col("window.start").alias("window_start"))
        .agg(*metric_sums)
    )
