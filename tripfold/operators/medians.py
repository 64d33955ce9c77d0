"""Exact medians of groups that are too large for one task.

Spark's ``median`` collects all values of a group in one buffer. Here the distinct values are
counted first and ranked by running sums, which distributes a large group across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripfold.operators.key_order import KeyOrder
from tripfold.operators.running import sum_after, sum_before, with_running_aggregates
from tripfold.storage.scratch import materialise


def compute_median_bounds(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return the ``lower_middle`` and ``upper_middle`` of each group's non-null values.

    They are equal for an odd count. Null keys are grouped like any other key.
    """
    histogram = materialise(
        df.filter(F.col(value_column).isNotNull())
        .groupBy(*keys, value_column)
        .count()
        .select(F.struct(*keys).alias("group"), value_column, "count")
    )
    count = F.col("count")
    ranked = with_running_aggregates(
        histogram,
        KeyOrder.plan(histogram, ["group"], [value_column]),
        below=sum_before(count),
        above=sum_after(count),
    )
    return (
        ranked.filter(F.abs(F.col("below") - F.col("above")) <= count)
        .groupBy("group")
        .agg(
            F.min(value_column).alias("lower_middle"),
            F.max(value_column).alias("upper_middle"),
        )
        .select("group.*", "lower_middle", "upper_middle")
    )
