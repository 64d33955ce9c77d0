"""Deduplicate rows. Partial aggregation runs before the shuffle, so duplicates cause no skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The fields that uniquely identify an event, even if other fields change on redelivery.
EVENT_DEDUP_KEYS = ("ride_id", "point_idx", "event_time")


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row by ``order`` for each key, using null-safe equality on ``keys``."""
    other_columns = [name for name in df.columns if name not in (*keys, *order)]
    first_rows = df.groupBy(*keys).agg(
        F.min(F.struct(*order, *other_columns)).alias("_first")
    )
    return first_rows.select(*keys, "_first.*").select(*df.columns)


def aggregate_duplicates(
    df: DataFrame, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Group by ``columns``, preserving their values, and aggregate each set of duplicates."""
    # Grouping normalises -0.0 to 0.0, so doubles are taken from the rows and not from the key.
    double_columns = [
        name for name, dtype in df.dtypes if dtype == "double" and name in columns
    ]
    keys = [
        F.col(name).alias(f"_{name}") if name in double_columns else name
        for name in columns
    ]
    aggregated = df.groupBy(*keys).agg(
        *(F.min(name).alias(name) for name in double_columns), *aggregates
    )
    return aggregated.select(
        *columns, *aggregated.columns[len(keys) + len(double_columns) :]
    )


def deduplicate_sessions(history: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``session_id`` and ``columns`` once per session; insert retries are exact duplicates."""
    return history.select("session_id", *columns).distinct()
