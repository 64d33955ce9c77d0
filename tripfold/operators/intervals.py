"""Aggregate the points that fall in each of many overlapping intervals, without a range join.

A range join emits one row per matching interval and point, which is quadratic for a key with many
of both. Instead, a key's interval endpoints split its timeline into numbered *spans*, and points
are aggregated per span and per aligned block of 2, 4, 8, ... spans, as in a segment tree. Any
interval needs at most two blocks of each size, so it reads a logarithmic number of aggregates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripfold.functions.numbers import total
from tripfold.operators.key_order import ROW_ID_COLUMN, KeyOrder, with_row_id
from tripfold.operators.running import sum_before, with_running_aggregates
from tripfold.storage.scratch import materialise

# Tie-break order for equal times, which makes both interval endpoints inclusive.
_START, _POINT, _END = 0, 1, 2


def aggregate_in_intervals(intervals: DataFrame, points: DataFrame) -> DataFrame:
    """Return each interval's point count (``matches``) and ``least`` and ``greatest`` point value.

    ``intervals`` has a unique ``id``, a ``key``, and an inclusive ``start`` and ``end``.
    ``points`` has a ``key``, a ``time`` and a ``value``. A null key matches nothing, and
    intervals without a match are omitted.
    """
    spans = materialise(_aggregate_per_span(intervals, points))
    blocks = (
        spans.filter(F.col("id").isNull() & (F.col("first_span") > 0))
        .withColumn("level", _explode_levels(F.col("first_span")))
        .groupBy("key", "level", _block_index(F.col("first_span")).alias("block"))
        .agg(*_merge_aggregates())
    )
    interval_blocks = (
        spans.filter(F.col("id").isNotNull())
        .withColumn("level", _explode_levels(F.col("end_span") - F.col("first_span")))
        .select("id", "key", "level", F.explode(_covering_blocks()).alias("block"))
    )
    # Many intervals may share a block. Spark splits a skewed join only if neither side aggregates.
    joined = interval_blocks.join(materialise(blocks), ["key", "level", "block"])
    return joined.groupBy("id").agg(*_merge_aggregates())


def _aggregate_per_span(intervals: DataFrame, points: DataFrame) -> DataFrame:
    """Return one row per interval with its span range, and one per span with point aggregates."""
    endpoints = F.array(
        F.struct(F.col("start").alias("time"), F.lit(_START).alias("kind")),
        F.struct(F.col("end").alias("time"), F.lit(_END).alias("kind")),
    )
    timeline = with_row_id(
        intervals.filter(F.col("start") <= F.col("end"))
        .select("key", "id", F.inline(endpoints))
        .unionByName(points.withColumn("kind", F.lit(_POINT)), allowMissingColumns=True)
        .filter(F.col("key").isNotNull())
    )
    is_endpoint = (F.col("kind") != _POINT).cast("long")
    order = KeyOrder.plan(timeline, ["key"], ["time", "kind", ROW_ID_COLUMN])
    return (
        with_running_aggregates(timeline, order, ends_before=sum_before(is_endpoint))
        .withColumn("span", F.col("ends_before") + is_endpoint)
        .groupBy(
            "key",
            "id",
            F.when(F.col("kind") == _POINT, F.col("span")).alias("point_span"),
        )
        .agg(
            F.min("span").alias("first_span"),
            F.max("span").alias("end_span"),
            F.count("*").alias("matches"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
        .drop("point_span")
    )


def _explode_levels(span_count: Column) -> Column:
    """Generate a row for each level whose block size, ``2 ** level``, is at most ``span_count``."""
    return F.explode(F.sequence(F.lit(0), F.length(F.bin(span_count)) - 1))


def _block_index(span: Column) -> Column:
    return F.call_function("shiftright", span, F.col("level"))


def _covering_blocks() -> Column:
    """Return the blocks at a level that lie within an interval while their parent does not."""
    first = _block_index(F.col("first_span") - 1) + 1
    end = _block_index(F.col("end_span"))
    return F.when(
        first < end,
        F.array_compact(
            F.array(F.when(first % 2 == 1, first), F.when(end % 2 == 1, end - 1))
        ),
    )


def _merge_aggregates() -> list[Column]:
    return [
        total("matches").alias("matches"),
        F.min("least").alias("least"),
        F.max("greatest").alias("greatest"),
    ]
