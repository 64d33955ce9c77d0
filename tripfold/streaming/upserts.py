"""Tables keyed by ride or hour, maintained by streaming upserts.

Each table defines a ``merge`` aggregation that reduces a key's existing and new rows to one row.
Partial aggregation runs before the shuffle, so a hot ride id shuffles only one row per task.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripfold.functions.numbers import finite_sum
from tripfold.functions.times import HOUR, period_start
from tripfold.operators.summaries import OPENING_ORDER, has_dropoff
from tripfold.schemas import (
    ARRIVAL_ORDER,
    DELIVERED_EVENT_SCHEMA,
    INSTANT,
    INTEGER,
    NUMBER,
    TEXT,
    record,
)
from tripfold.storage.checkpoints import Checkpoint
from tripfold.storage.day_table import DayPartitionedTable
from tripfold.storage.merged_table import MergeOnReadTable
from tripfold.streaming.batches import start_batches
from tripfold.streaming.tracker import ClosedSessions

LATEST_POSITION = record(DELIVERED_EVENT_SCHEMA, events_seen=INTEGER)

RIDE_TOTAL = record(
    ride_id=TEXT,
    sessions=INTEGER,
    dropoff_sessions=INTEGER,
    event_count=INTEGER,
    first_event_time=INSTANT,
    last_event_time=INSTANT,
    total_meter_reading=NUMBER,
)

HOURLY_TOTAL = record(
    end_hour=INSTANT,
    session_reason=TEXT,
    sessions=INTEGER,
    event_count=INTEGER,
    meter_sum=NUMBER,
)


class LatestPositions:
    """Stores each ride's latest event by event time. An older event never replaces a newer one."""

    def __init__(self, spark: SparkSession, path: str):
        storage = DayPartitionedTable(
            spark, path, LATEST_POSITION, time="event_time", day="event_date"
        )
        self.table = MergeOnReadTable(storage, self._merge)

    def start(
        self, events: DataFrame, checkpoint: Checkpoint, interval: str | None = None
    ) -> StreamingQuery:
        """Start upserting a stream of delivered events."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            self.upsert(batch, checkpoint.change_id(batch_id))

        return start_batches(events, checkpoint, process_batch, interval)

    def upsert(self, events: DataFrame, change_id: str) -> None:
        """Upsert the events into the table, unless ``change_id`` has already been applied."""
        updates = events.filter(F.col("ride_id").isNotNull()).withColumn(
            "events_seen", F.lit(1).cast("long")
        )
        self.table.upsert(updates, change_id)

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        event = F.struct(
            *(name for name in DELIVERED_EVENT_SCHEMA.names if name != "ride_id")
        )
        return (
            df.groupBy("ride_id")
            .agg(
                _latest_value(event, "event_time", ARRIVAL_ORDER).alias("latest"),
                F.sum("events_seen").alias("events_seen"),
            )
            .select("ride_id", "latest.*", "events_seen")
        )


class RideTotals:
    """A session tracker sink that merges each closed session into its ride's totals."""

    def __init__(self, spark: SparkSession, path: str):
        # Store the opening order of the meter reading's session as a tiebreaker for later merges.
        schema = record(RIDE_TOTAL, opened_at=INSTANT, first_arrival_seq=INTEGER)
        storage = DayPartitionedTable(
            spark, path, schema, time="last_event_time", day="last_event_date"
        )
        self.table = MergeOnReadTable(storage, self._merge)

    def __call__(self, closed: ClosedSessions) -> None:
        updates = closed.summaries.withColumns(
            {
                "sessions": F.lit(1).cast("long"),
                "dropoff_sessions": has_dropoff().cast("long"),
                "event_count": F.col("number_of_ride_events"),
                "first_event_time": F.col("session_start_time"),
                "last_event_time": F.col("session_end_time"),
            }
        )
        self.table.upsert(updates, closed.change_id)

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        session_end = F.struct("last_event_time", "total_meter_reading", *OPENING_ORDER)
        count_columns = ("sessions", "dropoff_sessions", "event_count")
        return (
            df.groupBy("ride_id")
            .agg(
                *(F.sum(name).alias(name) for name in count_columns),
                F.min("first_event_time").alias("first_event_time"),
                _latest_value(session_end, "last_event_time", OPENING_ORDER).alias(
                    "ending"
                ),
            )
            .select("ride_id", *count_columns, "first_event_time", "ending.*")
        )


class HourlyTotals:
    """A session tracker sink that totals closed sessions by end hour, with no lateness limit."""

    def __init__(self, spark: SparkSession, path: str):
        storage = DayPartitionedTable(
            spark, path, HOURLY_TOTAL, time="end_hour", day="end_date"
        )
        self.table = MergeOnReadTable(storage, self._merge)

    def __call__(self, closed: ClosedSessions) -> None:
        updates = closed.summaries.select(
            period_start("session_end_time", HOUR).alias("end_hour"),
            "session_reason",
            F.lit(1).alias("sessions"),
            F.col("number_of_ride_events").alias("event_count"),
            F.col("total_meter_reading").alias("meter_sum"),
        )
        self.table.upsert(updates, closed.change_id)

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        return df.groupBy("end_hour", "session_reason").agg(
            F.sum("sessions").alias("sessions"),
            F.sum("event_count").alias("event_count"),
            finite_sum("meter_sum").alias("meter_sum"),
        )


def _latest_value(
    value: Column, time_column: str, tiebreakers: tuple[str, ...]
) -> Column:
    """Aggregate to the latest ``value`` by ``time_column``, then by ascending ``tiebreakers``."""
    return F.min_by(value, F.struct(-F.unix_micros(time_column), *tiebreakers))
