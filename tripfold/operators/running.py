"""Running aggregates and lag/lead values over a :class:`KeyOrder`.

Results match a window partitioned by key, but hot keys are processed in slices to avoid skew.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripfold.operators.key_order import KeyOrder


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """A window function that can be computed per slice and then merged.

    ``over`` applies the function over a window of rows or per-slice aggregates. ``per_slice``
    aggregates the values of a slice, given their sort key. ``combine`` merges a row's result
    within its own slice with the result from the other slices.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    per_slice: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering all preceding rows."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering all preceding rows and the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def sum_before(count: Column) -> RunningAggregate:
    """Sum ``count`` over the key's preceding rows; 0 for the first row."""
    return RunningAggregate(
        count,
        lambda values, window: F.coalesce(
            F.sum(values).over(preceding_frame(window)), F.lit(0)
        ),
        lambda values, _: F.sum(values),
        _add_nullable,
    )


def sum_after(count: Column) -> RunningAggregate:
    """Sum a non-null ``count`` over the key's following rows; 0 for the last row."""
    return RunningAggregate(
        count, _sum_following_rows, lambda values, _: F.sum(values), _add_nullable
    )


def max_before(value: Column) -> RunningAggregate:
    """Compute the maximum non-null value over the key's preceding rows."""
    return RunningAggregate(
        value,
        lambda values, window: F.max(values).over(preceding_frame(window)),
        lambda values, _: F.max(values),
        F.greatest,
    )


def previous_row(*columns: Column | str) -> RunningAggregate:
    """Get ``columns`` from the key's previous row as a struct; null only for the first row."""
    return RunningAggregate(
        F.struct(*columns),
        lambda values, window: F.lag(values).over(window),
        F.max_by,
        F.coalesce,
    )


def next_row(*columns: Column | str) -> RunningAggregate:
    """Get ``columns`` from the key's next row as a struct; null only for the last row."""
    return RunningAggregate(
        F.struct(*columns),
        lambda values, window: F.lead(values).over(window),
        F.min_by,
        F.coalesce,
    )


def with_running_aggregates(
    df: DataFrame, order: KeyOrder, **aggregates: RunningAggregate
) -> DataFrame:
    """Add one column for each running aggregate, computed over ``order``."""
    sliced_df = order.sliced(df)
    within_slice_df = sliced_df.withColumns(
        {
            name: agg.over(agg.value, order.within_slice)
            for name, agg in aggregates.items()
        }
    )
    if not order.has_hot_keys:
        return within_slice_df

    sort_key = F.struct(*order.order)
    slice_aggs = [
        agg.per_slice(agg.value, sort_key).alias(name)
        for name, agg in aggregates.items()
    ]
    cross_slice_cols = [
        agg.over(F.col(name), order.across_slices).alias(name)
        for name, agg in aggregates.items()
    ]
    cross_slice_df = order.per_hot_slice(sliced_df, *slice_aggs).select(
        *order.partition, F.struct(*cross_slice_cols).alias("_others")
    )
    merged_cols = {
        name: agg.combine(F.col(name), F.col("_others")[name])
        for name, agg in aggregates.items()
    }
    return (
        order.attach(within_slice_df, cross_slice_df)
        .withColumns(merged_cols)
        .drop("_others")
    )


def _sum_following_rows(values: Column, window: WindowSpec) -> Column:
    # Subtract the cumulative sum from the total: Spark recomputes an unbounded-following frame
    # for every row, which takes quadratic time.
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.sum(values).over(full_frame) - F.sum(values).over(cumulative_frame(window))


def _add_nullable(own: Column, others: Column) -> Column:
    return own + F.coalesce(others, F.lit(0))
