"""Incremental sessionization of ride events across micro-batches or daily loads.

Each open session is stored as one fixed-size state row. The next batch prepends that row to the
ride's new events and applies the same sessionization operator used for historical data. A batch
therefore runs entirely in the JVM, distributes a hot ride id across the cluster, and never drops
late events.

Spark's keyed state API could store the same row, but it passes all of a key's events in a batch to
a single Python call, so a hot ride id would bottleneck the whole stream.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripfold.operators.key_order import KeyOrder
from tripfold.operators.sessions import (
    RIDE_RULES,
    SessionAggregate,
    SessionRules,
    aggregate_sessions,
)
from tripfold.operators.summaries import (
    with_summary_columns,
    has_dropoff,
    ride_aggregates,
)
from tripfold.runtime import run_concurrently
from tripfold.schemas import DELIVERED_EVENT_SCHEMA
from tripfold.storage.checkpoints import Checkpoint
from tripfold.storage.scratch import caching
from tripfold.streaming.batches import start_batches
from tripfold.streaming.clock import IDLE_SECONDS, BatchFacts, FeedClock

logger = logging.getLogger(__name__)

_HANDOVER_STEP = -1
_END_OF_INPUT = "_END_OF_INPUT"


@dataclass(frozen=True)
class ClosedSessions:
    """The sessions closed by one batch. A restart may replay them with the same ``change_id``.

    ``events_behind_clock`` counts late events, whose publish time the clock had already passed.
    They are processed normally, but their sessions may have timed out prematurely.
    """

    summaries: DataFrame
    step: int
    change_id: str
    events_received: int = 0
    events_behind_clock: int = 0


Sink = Callable[[ClosedSessions], object]


class SessionTracker:
    """Stores open sessions in a checkpoint and emits closed sessions to ``sinks``.

    As long as batches are in arrival order, the sessions do not depend on batch boundaries.
    ``idle_seconds`` is how long an inactive feed or partition holds back the :class:`FeedClock`.
    """

    def __init__(
        self,
        checkpoint: Checkpoint,
        *sinks: Sink,
        rules: SessionRules = RIDE_RULES,
        extra_measures: Mapping[str, SessionAggregate] | None = None,
        idle_seconds: float = IDLE_SECONDS,
    ):
        self._checkpoint = checkpoint
        self._state = checkpoint.state
        self._sinks = sinks
        self._rules = rules
        self._idle_seconds = idle_seconds
        last_batch_id = self._state.latest()
        metadata = {} if last_batch_id is None else self._state.note(last_batch_id)
        self.clock = FeedClock(**metadata.get("clock", {}))
        self._events_behind = metadata.get("events_behind", 0)
        self._measures = ride_aggregates(rules) | dict(extra_measures or {})
        state = F.col("_carried")
        self._continued_measures = {
            name: SessionAggregate(
                agg_func, F.when(state.isNull(), value).otherwise(state[name])
            )
            for name, (agg_func, value) in self._measures.items()
        }
        # Whether the feed is idle and no session is left to time out.
        self._is_at_rest = False
        if self._input_has_ended():
            self.end_input()

    def take_over(self, saved_rides: DataFrame) -> None:
        """Initialize state from the open sessions saved by another job. No-op on a restart.

        Saved events never close a session, and those with a null timestamp are ignored.
        """
        if self._state.latest() is not None:
            return
        key_column = self._rules.key
        time_column = self._rules.time
        saved_events = (
            saved_rides.select(
                key_column, F.posexplode("saved_events").alias("position", "event")
            )
            .select(key_column, "position", "event.*")
            .filter(F.col(time_column).isNotNull())
            .unionByName(self._no_events(), allowMissingColumns=True)
            .withColumn("is_terminal", F.lit(False))
            .withColumn("recency", F.struct(time_column, -F.col("position")))
        )
        sessions = saved_events.groupBy(key_column).agg(
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in self._measures.items()
            )
        )
        self._state.save(_HANDOVER_STEP, sessions.withColumn("is_open", F.lit(True)))

    def start(self, events: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start sessionizing a stream of delivered events."""
        return start_batches(events, self._checkpoint, self.take_batch, interval)

    def take_batch(
        self,
        events: DataFrame,
        batch_id: int,
        stats: BatchFacts | None = None,
        complete_until: int | None = None,
    ) -> None:
        """Process a batch of events, then close the sessions whose timeout the clock has passed.

        Pass ``stats`` if already computed. ``complete_until`` advances the clock to a time, in
        epoch microseconds, up to which all events are known to have arrived.
        """
        is_replay = self._state.is_done(batch_id)
        stats = stats or BatchFacts.of(events, self.clock.time, self._rules)
        if not is_replay:
            clock = self.clock.after(stats, self._idle_seconds).at_least(complete_until)
            if not stats.deliveries and (self._is_at_rest or clock == self.clock):
                return
            self._advance(events, batch_id, stats, clock)
        if num_late := self._events_behind:
            logger.warning(
                "step %d has %d events that came out of arrival order",
                batch_id,
                num_late,
            )
        change_id = self._checkpoint.change_id(batch_id)
        self._deliver(batch_id, ~F.col("is_open"), change_id, stats.events, num_late)
        self._is_at_rest = not stats.deliveries and self.open_sessions().isEmpty()

    def end_input(self) -> None:
        """Mark the end of input and close all open sessions as timed out."""
        batch_id = self._state.latest()
        if batch_id is None:
            return
        if not self._input_has_ended():
            self._state.folder(batch_id).put_text(_END_OF_INPUT, "")
        self._deliver(
            batch_id, F.col("is_open"), self._checkpoint.change_id(f"{batch_id}-end")
        )

    def open_sessions(self) -> DataFrame:
        """Return summaries of the open sessions without modifying the checkpoint."""
        open_state = self._carried()
        if open_state is None:
            order = KeyOrder([self._rules.key], self._rules.arrival_order)
            open_state = aggregate_sessions(
                self._no_events(), order, self._rules, self._measures
            )
        return with_summary_columns(
            open_state.select(self._rules.key, *self._measures), self._rules
        )

    def _advance(
        self, events: DataFrame, batch_id: int, stats: BatchFacts, clock: FeedClock
    ) -> None:
        """Sessionize the batch and checkpoint both its closed and its still-open sessions."""
        rules, aggregates = self._rules, self._measures
        order = KeyOrder.plan(events, [rules.key], rules.arrival_order, stats.events)
        if (open_state := self._carried()) is not None:
            # State rows have a null publish time, so they sort before their ride's new events.
            state_rows = open_state.select(
                rules.key,
                F.col("session_end_time").alias(rules.time),
                F.struct(*aggregates).alias("_carried"),
            )
            events = events.unionByName(state_rows, allowMissingColumns=True)
            aggregates = self._continued_measures
        is_open = ~has_dropoff()
        if clock.time is not None:
            is_open &= rules.is_waiting(
                "session_end_time", F.timestamp_micros(F.lit(clock.time))
            )
        metadata = {"clock": asdict(clock), "events_behind": stats.events_behind}
        with caching() as cache:
            aggregated = aggregate_sessions(events, order, rules, aggregates, cache)
            sessions = aggregated.select(
                rules.key, *aggregates, is_open.alias("is_open")
            )
            self._state.save(batch_id, sessions, metadata)
        self.clock, self._events_behind = clock, stats.events_behind

    def _carried(self) -> DataFrame | None:
        batch_id = self._state.latest()
        if batch_id is None or self._input_has_ended():
            return None
        return self._state.read(batch_id).filter("is_open")

    def _no_events(self) -> DataFrame:
        schema = self._rules.schema(DELIVERED_EVENT_SCHEMA)
        return self._checkpoint.spark.createDataFrame([], schema).limit(0)

    def _input_has_ended(self) -> bool:
        batch_id = self._state.latest()
        return (
            batch_id is not None
            and (self._state.folder(batch_id) / _END_OF_INPUT).exists()
        )

    def _deliver(
        self, batch_id: int, condition: Column, change_id: str, *event_counts: int
    ) -> None:
        summaries = with_summary_columns(
            self._state.read(batch_id).filter(condition), self._rules
        )
        closed = ClosedSessions(summaries, batch_id, change_id, *event_counts)
        run_concurrently(
            self._checkpoint.spark, *(partial(sink, closed) for sink in self._sinks)
        )
