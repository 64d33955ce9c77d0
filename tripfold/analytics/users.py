"""Sessionize user activity with the same logic as rides."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripfold.functions.times import HOUR, seconds_between
from tripfold.operators.key_order import (
    ROW_ID_COLUMN,
    KeyOrder,
    nulls_last,
    with_row_id,
)
from tripfold.operators.running import sum_before, with_running_aggregates
from tripfold.operators.sessions import (
    SessionAggregate,
    SessionRules,
    at_latest,
    closing_reason,
    aggregate_sessions,
)

PURCHASE_SESSION_RULES = SessionRules(
    key="user_id",
    time="ts",
    clock="ts",
    status="event_type",
    terminal="purchase",
    timeout_seconds=12 * HOUR,
)


def build_user_sessions(
    actions: DataFrame, rules: SessionRules = PURCHASE_SESSION_RULES
) -> DataFrame:
    """Return numbered sessions per user with time range, size, final value and closing reason."""
    start_col = "session_start_time"
    end_col = "session_end_time"
    aggregates = {
        start_col: SessionAggregate(F.min, F.col(rules.time)),
        end_col: SessionAggregate(F.max, F.col(rules.time)),
        "event_count": SessionAggregate(F.sum, F.lit(1)),
        "final_value": SessionAggregate(at_latest, F.col("value")),
        "ended": SessionAggregate(F.bool_or, F.col("is_terminal")),
    }

    def summarise_sessions(df: DataFrame, order: KeyOrder) -> DataFrame:
        if order.has_hot_keys:
            # Break ties by row ID: actions have no unique ID, and a hot key may be all duplicates.
            df = with_row_id(df)
            order = order.regrouped(df, order.keys, [*order.order, ROW_ID_COLUMN])
        sessions = aggregate_sessions(df, order, rules, aggregates)
        start_order = order.regrouped(sessions, order.keys, ["session"])
        return with_running_aggregates(
            sessions, start_order, earlier=sum_before(F.lit(1))
        ).select(
            rules.key,
            (F.col("earlier") + 1).alias("session_number"),
            start_col,
            end_col,
            seconds_between(start_col, end_col).alias("length_seconds"),
            "event_count",
            "final_value",
            closing_reason(F.col("ended")).alias("session_reason"),
        )

    sort_cols = [rules.time, *nulls_last("event_id", rules.status, "value")]
    valid_df = actions.filter(F.col(rules.time).isNotNull())
    return KeyOrder.plan(valid_df, [rules.key], sort_cols).apart(
        valid_df, summarise_sessions
    )
