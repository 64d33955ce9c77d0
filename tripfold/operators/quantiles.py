"""Approximate percentiles from sketches that are merged across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_percentiles(
    df: DataFrame,
    key: str,
    value_column: str,
    percents: Sequence[int],
    size: str,
    accuracy: int = 10_000,
) -> DataFrame:
    """Return one row per group and ``percent``, with the group's exact value count as ``size``.

    Each estimate is a value from the group, with a relative rank error of at most ``1 / accuracy``.
    """
    estimates = F.percentile_approx(
        value_column, [percent / 100 for percent in percents], accuracy
    )
    return (
        df.filter(F.col(value_column).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias(size), estimates.alias(value_column))
        .withColumn("percent", F.lit(list(percents)))
        .select(key, size, F.inline(F.arrays_zip("percent", value_column)))
        .select(key, "percent", size, value_column)
    )
