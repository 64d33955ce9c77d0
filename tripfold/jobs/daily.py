"""Run the session job as a daily batch, checkpointing open sessions between runs."""

from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tripfold.functions.times import DAY, MICROS_PER_SECOND, day_start_seconds
from tripfold.operators.sessions import RIDE_RULES, SessionRules
from tripfold.schemas import INTEGER, SUMMARY_SCHEMA, record
from tripfold.storage.checkpoints import Checkpoint
from tripfold.storage.day_table import DayPartitionedTable, open_summaries
from tripfold.streaming.tracker import ClosedSessions, SessionTracker

DAILY_SUMMARY = record(SUMMARY_SCHEMA, first_arrival_seq=INTEGER, run_date=DateType())


class DailySessionJob:
    """Incrementally sessionize a table of delivered events partitioned by publish date."""

    def __init__(
        self,
        spark: SparkSession,
        events: DayPartitionedTable,
        summary_table: str,
        checkpoint: str,
        rules: SessionRules = RIDE_RULES,
    ):
        self.summaries = open_summaries(
            spark, summary_table, rules.summary_schema(DAILY_SUMMARY)
        )
        self._events = events
        self._checkpoint = Checkpoint(spark, checkpoint)
        self._tracker = SessionTracker(self._checkpoint, self._append, rules=rules)

    def run(self, day: date) -> None:
        """Append the sessions that close on ``day``, processing only that day's events.

        Days must be run in order. Rerunning the latest day is idempotent. Running an earlier day,
        or skipping a day that has events, raises an error.
        """
        step = day.toordinal()
        last_step = self._checkpoint.state.latest()
        self._checkpoint.state.check_order(step)
        if last_step is not None:
            skipped_days = [
                d for d in self._events.days() if last_step < d.toordinal() < step
            ]
            if pending_day := next(
                (d for d in skipped_days if self._has_events(d)), None
            ):
                raise ValueError(
                    f"{pending_day} has events and must be run before {day}"
                )
        day_end_us = (day_start_seconds(day) + DAY) * MICROS_PER_SECOND - 1
        self._tracker.take_batch(
            self._events.read([day]), step, complete_until=day_end_us
        )

    def _has_events(self, day: date) -> bool:
        return not self._events.read([day]).isEmpty()

    def _append(self, closed: ClosedSessions) -> None:
        run_date = F.lit(date.fromordinal(closed.step))
        self.summaries.append(
            closed.summaries.withColumn("run_date", run_date), closed.change_id
        )
