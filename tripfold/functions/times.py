"""UTC timestamp arithmetic and strict timestamp parsing."""

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# Accepted format: a local date and time with up to six fractional digits, then Z or an offset
# of hours, minutes and optional seconds, written either with all colons or with none.
_LOCAL_TIME = (
    r"(?!0000)\d{4}-\d\d?-\d\d?[Tt](?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d(?:\.\d{1,6})?"
)
_OFFSET = r"Z|[+-](?:[01]\d|2[0-3])(?:(?::[0-5]\d){1,2}|(?:[0-5]\d){1,2})"
_TIMESTAMP = rf"\A({_LOCAL_TIME})({_OFFSET})\z"


def day_start_seconds(day: date) -> int:
    """Return the start of a UTC day in epoch seconds."""
    return calendar.timegm(day.timetuple())


def period_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of ``seconds`` between the epoch and the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Truncate the timestamp to the start of its UTC period of length ``seconds``."""
    return F.timestamp_seconds(period_number(timestamp, seconds) * seconds)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_minute_of_hour(timestamp: Column | str) -> Column:
    """Return the timestamp's minute of the hour (0 to 59) in UTC."""
    return F.pmod(period_number(timestamp, MINUTE), F.lit(HOUR // MINUTE))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in seconds, with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def parse_instant(text: Column) -> Column:
    """Parse a timestamp such as ``2024-03-09T20:15:07.4312-05:00``, returning null if invalid.

    The regex validates the format, since a cast also accepts text without an offset. The cast
    validates the calendar date, but rejects a lowercase ``t`` and offsets beyond 18 hours. In those
    cases the local time and offset are parsed separately.
    """
    timestamp = F.coalesce(text.try_cast("timestamp"), _parse_instant_from_parts(text))
    return F.when(text.rlike(_TIMESTAMP), timestamp)


def _parse_instant_from_parts(text: Column) -> Column:
    local_time, offset = (F.regexp_extract(text, _TIMESTAMP, group) for group in (1, 2))
    local_as_utc = F.concat(F.upper(local_time), F.lit("Z")).try_cast("timestamp")
    hhmmss = F.rpad(F.translate(offset, "Z+-:", ""), len("HHMMSS"), "0")
    offset_us = F.unix_micros(
        F.try_to_timestamp(F.concat(hhmmss, F.lit("Z")), F.lit("HHmmssX"))
    )
    sign = F.when(offset.startswith("-"), -1).otherwise(1)
    return F.timestamp_micros(F.unix_micros(local_as_utc) - sign * offset_us)
