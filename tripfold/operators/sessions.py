"""Sessionise keyed events, closing each session on a terminal event or an inactivity timeout.

A key has at most one open session, and each event is added to it or starts a new one. A terminal
event is added to the session and closes it. Any other event sets the session's deadline to its
maximum event time, truncated to whole seconds, plus the timeout. Once the clock reaches the
deadline the session expires, and the next event starts a new one regardless of its event time.

The deadline appears to depend on where the session started, which would require iteration.
However, the clock is monotonic, so an expired deadline stays expired, and the maximum event time
since the key's last terminal event (its *leg*) gives the same boundaries. That maximum can be
computed with a window function.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripfold.operators.key_order import KeyOrder
from tripfold.operators.running import preceding_frame, cumulative_frame
from tripfold.schemas import (
    DELIVERED_EVENT_SCHEMA,
    DROPOFF,
    REASON_TERMINAL,
    REASON_TIMEOUT,
    SUMMARY_SCHEMA,
    record,
)
from tripfold.storage.scratch import materialise


@dataclass(frozen=True)
class SessionRules:
    """Sessionisation settings, with defaults for the ride feed.

    ``clock`` names the arrival time column. ``delay_seconds`` is subtracted from it as a grace
    period, so late events can still be added to their session. ``random_ids`` gives summaries a
    random UUID instead of a deterministic id that is stable across replays.
    """

    key: str = "ride_id"
    time: str = "event_time"
    clock: str = "publish_time"
    status: str = "ride_status"
    terminal: str = DROPOFF
    timeout_seconds: int = 300
    delay_seconds: int = 0
    random_ids: bool = False

    def __post_init__(self) -> None:
        if self.timeout_seconds <= 0 or self.delay_seconds < 0:
            raise ValueError(
                "the timeout must be positive and the delay must not be negative"
            )

    @property
    def names(self) -> dict[str, str]:
        """Mapping of default column names to configured names absent from the ride feed schema."""
        default_names = ("ride_id", "event_time", "publish_time", "ride_status")
        name_pairs = zip(default_names, (self.key, self.time, self.clock, self.status))
        return {
            old: new
            for old, new in name_pairs
            if new not in DELIVERED_EVENT_SCHEMA.names
        }

    @property
    def arrival_order(self) -> tuple[str, str]:
        """The columns that sort delivered events by arrival."""
        return self.clock, "arrival_seq"

    def schema(self, base_schema: StructType) -> StructType:
        """Return the event schema with its fields renamed according to :attr:`names`."""
        return record(
            **{
                self.names.get(field.name, field.name): field.dataType
                for field in base_schema
            }
        )

    def summary_schema(self, base_schema: StructType = SUMMARY_SCHEMA) -> StructType:
        """Return the summary schema with ``ride_id`` replaced by the configured key field."""
        key_field = self.schema(DELIVERED_EVENT_SCHEMA)[self.key]
        return StructType(
            [key_field if field.name == "ride_id" else field for field in base_schema]
        )

    def session_id(self, *id_cols: Column | str) -> Column:
        """Build a session id; ``id_cols`` must uniquely identify the session within its key."""
        return (
            F.uuid() if self.random_ids else F.md5(F.concat_ws("|", self.key, *id_cols))
        )

    def deadline(self, max_event_time: Column | str) -> Column:
        """Return the timeout timestamp of a session with the given maximum event time."""
        return F.timestamp_seconds(
            F.unix_seconds(max_event_time) + self.timeout_seconds
        )

    def is_waiting(self, max_event_time: Column | str, clock: Column | str) -> Column:
        """Return whether the session is still open at ``clock``; false if either input is null."""
        max_idle_seconds = self.timeout_seconds + self.delay_seconds
        return F.coalesce(
            silence(max_event_time, clock) < max_idle_seconds, F.lit(False)
        )


RIDE_RULES = SessionRules()


class SessionAggregate(NamedTuple):
    """A session metric: the aggregate function ``fold`` applied to a per-event ``value``.

    Re-aggregating partial results must give the same result as aggregating the underlying events.
    This allows partial aggregation, and lets an open session be stored as a single row.
    """

    fold: Callable[[Column], Column]
    value: Column


def silence(max_event_time: Column | str, clock: Column | str) -> Column:
    """Return a session's idle time in whole seconds, from ``max_event_time`` to ``clock``."""
    return F.unix_seconds(clock) - F.unix_seconds(max_event_time)


def aggregate_sessions(
    events: DataFrame,
    order: KeyOrder,
    rules: SessionRules,
    aggregates: Mapping[str, SessionAggregate],
    materialise_fn: Callable[[DataFrame], DataFrame] = materialise,
) -> DataFrame:
    """Return one row per session, with its key and aggregates.

    The clock must be non-decreasing in ``order``. ``session`` and ``previous_time`` are the values
    that :func:`label_sessions` assigns to the session's first event.

    Each event is shuffled once. For hot keys this produces partial sessions, which are then merged.
    ``materialise_fn`` persists the partial sessions because they are read twice.
    """
    return order.apart(
        events,
        lambda df, sub_order: _aggregate_slices(
            df, sub_order, rules, aggregates, materialise_fn
        ),
        shuffle=False,
    )


def label_sessions(
    events: DataFrame, order: KeyOrder, rules: SessionRules
) -> DataFrame:
    """Add session labels to events, dropping those with a null key.

    The clock must be non-decreasing in ``order``. Added columns:

    - ``position``: the event's 1-based row number within its key.
    - ``session``: the position of the first event in its session.
    - ``is_terminal``: whether the event closes its session.
    - ``previous_time``: the maximum preceding event time in its leg; null for the leg's first event.
    - ``recency``: highest for the session's latest event by event time; the first event wins ties.

    If there are hot keys, all input events are materialised. Use :meth:`KeyOrder.apart` to avoid
    that cost for the other keys.
    """
    labelled_df = _label_each_slice(events, order, rules)
    if order.has_hot_keys:
        labelled_df = materialise(labelled_df)
        carryover_df = materialise(_compute_slice_carryover(labelled_df, order, rules))
        labelled_df = _merge_sessions_across_slices(
            order.attach(labelled_df, carryover_df), rules
        )
    return labelled_df.drop("_leg", "_opened_at")


def is_session_start() -> Column:
    """Return whether a labelled event is the first in its session."""
    return F.col("position") == F.col("session")


def at_opening(value: Column | str) -> Column:
    """Aggregate to the ``value`` of the session's first event, even if null."""
    return F.min_by(value, "position")


def at_latest(value: Column | str) -> Column:
    """Aggregate to the ``value`` of the session's latest event by event time, even if null."""
    return F.max_by(value, "recency")


def closing_reason(ended_by_terminal: Column) -> Column:
    """Return a summary's ``session_reason``: terminal event or timeout."""
    return F.when(ended_by_terminal, REASON_TERMINAL).otherwise(REASON_TIMEOUT)


def _aggregate_slices(
    events: DataFrame,
    order: KeyOrder,
    rules: SessionRules,
    aggregates: Mapping[str, SessionAggregate],
    materialise_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    partial_df = (
        _label_each_slice(events, order, rules)
        .groupBy(*order.partition, "session")
        .agg(
            *(agg.fold(agg.value).alias(name) for name, agg in aggregates.items()),
            at_opening("previous_time").alias("previous_time"),
            *(_partial_session_aggregates(rules) if order.has_hot_keys else []),
        )
    )
    if not order.has_hot_keys:
        return partial_df
    partial_df = materialise_fn(partial_df)
    carryover_df = _compute_slice_carryover(partial_df, order, rules)
    return (
        _merge_sessions_across_slices(order.attach(partial_df, carryover_df), rules)
        .groupBy(rules.key, "session")
        .agg(
            *(agg.fold(F.col(name)).alias(name) for name, agg in aggregates.items()),
            at_opening("previous_time").alias("previous_time"),
        )
    )


def _label_each_slice(
    events: DataFrame, order: KeyOrder, rules: SessionRules
) -> DataFrame:
    """Label each slice independently of earlier slices. The three windows share one sort."""
    window = order.within_slice
    preceding = preceding_frame(window)
    cumulative = cumulative_frame(window)
    leg = F.col("_leg")
    starts_session = ~rules.is_waiting("previous_time", rules.clock)
    is_newer = F.col(rules.time) > F.col("previous_time")
    return (
        order.sliced(events.filter(F.col(rules.key).isNotNull()))
        .withColumn("is_terminal", F.col(rules.status).eqNullSafe(rules.terminal))
        .withColumns(
            {
                "position": F.row_number().over(window).cast("long"),
                "_leg": F.count_if("is_terminal").over(preceding),
            }
        )
        .withColumn(
            "_newest",
            F.max(F.struct(leg, F.col(rules.time).alias("time"))).over(preceding),
        )
        .withColumn(
            "previous_time", F.when(F.col("_newest._leg") == leg, F.col("_newest.time"))
        )
        .withColumns(
            {
                "session": F.max(F.when(starts_session, F.col("position"))).over(
                    cumulative
                ),
                "_opened_at": F.max(F.when(starts_session, F.col(rules.clock))).over(
                    cumulative
                ),
            }
        )
        .withColumn("recency", F.when(is_session_start() | is_newer, F.col("position")))
        .drop("_newest")
    )


def _partial_session_aggregates(rules: SessionRules) -> list[Column]:
    """Return the aggregates that let a partial session be treated as one labelled event."""
    max_cols = ("position", "recency", "is_terminal", "_leg", rules.time)
    return [
        F.min(rules.clock).alias("_opened_at"),
        *(F.max(name).alias(name) for name in max_cols),
    ]


def _merge_sessions_across_slices(
    labelled_df: DataFrame, rules: SessionRules
) -> DataFrame:
    """Adjust each slice's labels using the state carried over from the key's earlier slices.

    Earlier slices can only extend the deadline of a slice's first leg. Some of the slice's leading
    sessions may then merge into the session that was already open; the rest are unaffected.
    """
    offset = F.coalesce("_offset", F.lit(0))
    is_continuation = _continues_open_session(rules)
    previous_time = F.greatest(
        "previous_time", F.when(F.col("_leg") == 0, F.col("_open_time"))
    )
    position_if_newer = F.when(F.col(rules.time) > previous_time, F.col("position"))
    adjusted_cols = {
        "position": offset + F.col("position"),
        "session": F.when(is_continuation, F.col("_open_session")).otherwise(
            offset + F.col("session")
        ),
        "previous_time": previous_time,
        "recency": offset
        + F.when(is_continuation, position_if_newer).otherwise(F.col("recency")),
    }
    return labelled_df.withColumns(adjusted_cols).drop(
        "_offset", "_open_time", "_open_session"
    )


def _compute_slice_carryover(
    labelled_df: DataFrame, order: KeyOrder, rules: SessionRules
) -> DataFrame:
    """Compute each hot-key slice's row offset and the session left open by earlier slices."""
    time_if_open = F.when(
        ~F.col("is_terminal"), F.greatest("previous_time", rules.time)
    )
    slice_state_df = order.per_hot_slice(
        labelled_df,
        *(
            F.max(name).alias(name)
            for name in ("position", "session", "_leg", "_opened_at")
        ),
        F.count_if("is_terminal").alias("terminals"),
        F.max_by(time_if_open, "position").alias("time"),
    )
    preceding = preceding_frame(order.across_slices)
    cumulative = cumulative_frame(order.across_slices)
    new_session_position = F.when(
        ~_continues_open_session(rules), F.col("_offset") + F.col("session")
    )
    return (
        slice_state_df.withColumns(
            {
                "_offset": F.sum("position").over(cumulative) - F.col("position"),
                "legs": F.sum("terminals").over(cumulative),
            }
        )
        .withColumn(
            "_open_time", F.max(F.struct("legs", "time")).over(preceding)["time"]
        )
        .withColumn("_open_session", F.max(new_session_position).over(preceding))
        .select(*order.partition, "_offset", "_open_time", "_open_session")
    )


def _continues_open_session(rules: SessionRules) -> Column:
    """Return whether a session within a slice continues the one left open by earlier slices."""
    return (F.col("_leg") == 0) & rules.is_waiting("_open_time", "_opened_at")
