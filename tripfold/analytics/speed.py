"""Session speed: final meter reading divided by seconds elapsed, using the meter as a distance proxy."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripfold.functions.numbers import meter_speed
from tripfold.functions.times import utc_day
from tripfold.operators.duplicates import deduplicate_sessions
from tripfold.operators.medians import compute_median_bounds
from tripfold.operators.quantiles import approx_percentiles
from tripfold.schemas import REASON_TERMINAL
from tripfold.storage.scratch import broadcast_if_small

SPEED_PERCENTS = (5, 25, 50, 75, 95, 99)


def speed_distribution(summaries: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Return one row with the session count and the count, sum, min, max and mean of speeds."""
    return summaries.withColumn("speed", meter_speed()).agg(
        F.count("*").alias("sessions"),
        F.count("speed").alias("speed_count"),
        F.sum("speed").alias("speed_sum"),
        F.min("speed").alias("speed_min"),
        F.max("speed").alias("speed_max"),
        F.avg("speed").alias("speed_mean"),
        *extra_aggregates,
    )


def estimate_speed_percentiles(history: DataFrame) -> DataFrame:
    """Estimate speed percentiles of stored sessions, grouped by close reason."""
    speeds = deduplicate_sessions(
        history, "session_reason", meter_speed().alias("speed")
    )
    return approx_percentiles(
        speeds, "session_reason", "speed", SPEED_PERCENTS, size="sessions"
    )


def find_speed_outliers(history: DataFrame, factor: float = 2.0) -> DataFrame:
    """Find completed sessions more than ``factor`` times faster or slower than the daily median."""
    speed = F.col("speed")
    median = F.col("median_speed")
    speeds = deduplicate_sessions(
        history.filter(F.col("session_reason") == REASON_TERMINAL),
        "ride_id",
        utc_day("session_end_time").alias("session_date"),
        meter_speed().alias("speed"),
    ).filter(speed.isNotNull())
    medians = compute_median_bounds(speeds, ["session_date"], "speed").select(
        "session_date", F.col("lower_middle").alias("median_speed")
    )
    flag = F.when(speed > median * factor, "high").when(speed < median / factor, "low")
    return (
        speeds.join(broadcast_if_small(medians), "session_date")
        .select(*speeds.columns, median, flag.alias("flag"))
        .filter(F.col("flag").isNotNull())
    )
