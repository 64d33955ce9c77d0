"""Numeric expressions that handle null, NaN and infinite meter readings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: Column | str) -> Column:
    """Return the value if it is finite, otherwise null."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(F.abs(value) < float("inf"), value)


def finite_sum(value: Column | str) -> Column:
    """Sum the finite values in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(finite_or_null(value)), F.lit(0.0))


def total(count: Column | str) -> Column:
    """Sum the integer values in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(count), F.lit(0))


def meter_speed() -> Column:
    """Return the final meter reading per second, or null without a duration or a finite reading."""
    seconds = finite_or_null("journey_length_seconds")
    return finite_or_null("total_meter_reading") / F.when(seconds > 0, seconds)
