"""Grid-based spatial analytics: origin-destination flows, signal loss and dropoff hotspots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripfold.functions.geo import has_valid_position, map_cell
from tripfold.functions.times import seconds_between
from tripfold.operators.key_order import KeyOrder
from tripfold.operators.regions import label_connected_regions
from tripfold.operators.running import max_before, with_running_aggregates
from tripfold.operators.sessions import SessionAggregate
from tripfold.operators.summaries import (
    RideSessions,
    earliest_first,
    has_dropoff,
    latest_first,
)
from tripfold.schemas import DROPOFF
from tripfold.storage.scratch import broadcast_if_small, materialise

_CELL_COLUMNS = ("cell_row", "cell_col")


def compute_origin_destination_flows(sessions: RideSessions) -> DataFrame:
    """Compute the count and mean duration of completed sessions by origin and destination cell."""
    cell = map_cell().alias("cell")
    is_valid_point = has_valid_position()
    journeys = sessions.summaries(
        origin=SessionAggregate(F.min, F.when(is_valid_point, earliest_first(cell))),
        destination=SessionAggregate(F.min, F.when(is_valid_point, latest_first(cell))),
        points=SessionAggregate(F.sum, is_valid_point.cast("int")),
    )
    group_columns = [
        F.col(f"{endpoint}.cell.cell_{axis}").alias(f"{endpoint}_{axis}")
        for endpoint in ("origin", "destination")
        for axis in ("row", "col")
    ]
    duration_seconds = seconds_between("origin.event_time", "destination.event_time")
    return (
        journeys.filter(has_dropoff() & (F.col("points") >= 2))
        .groupBy(*group_columns)
        .agg(
            F.count("*").alias("sessions"),
            F.avg(duration_seconds).alias("mean_seconds"),
        )
    )


def compute_signal_loss(sessions: RideSessions) -> DataFrame:
    """Compute the fraction of sessions visiting each cell that were last seen there and timed out.

    Each visit row counts towards its cell. The session-level row records the loss and subtracts the
    visit if the session has only one position, which avoids joining visits to their sessions.
    """
    is_visit = F.col("visited").isNotNull()
    point_count = F.col("points")
    seen_count = F.count_if(is_visit) - F.count_if(~is_visit & (point_count == 1))
    lost_count = F.count_if(~is_visit & (point_count >= 2) & ~F.col("finished"))
    return (
        sessions.per_ride(_build_visit_and_session_rows, "latitude", "longitude")
        .filter(point_count > 0)
        .groupBy(*_CELL_COLUMNS)
        .agg(seen_count.alias("sessions_seen"), lost_count.alias("sessions_lost"))
        .filter(F.col("sessions_seen") > 0)
        .withColumn("loss_share", F.col("sessions_lost") / F.col("sessions_seen"))
    )


def find_dropoff_hotspots(events: DataFrame) -> DataFrame:
    """Find cells with at least the mean dropoff count and group them into connected regions."""
    dropoffs = F.col("dropoffs")
    cells = materialise(
        events.filter((F.col("ride_status") == DROPOFF) & has_valid_position())
        .select(map_cell().alias("cell"))
        .groupBy("cell.cell_row", "cell.cell_col")
        .agg(F.count("*").alias("dropoffs"))
    )
    (mean_dropoffs,) = cells.agg(F.avg(dropoffs)).first()
    hotspot_keys = ["hotspot_row", "hotspot_col"]
    hotspot_cells = label_connected_regions(
        cells.filter(dropoffs >= mean_dropoffs)
    ).toDF(*cells.columns, *hotspot_keys)
    totals = hotspot_cells.groupBy(*hotspot_keys).agg(
        F.count("*").alias("hotspot_cells"), F.sum(dropoffs).alias("hotspot_dropoffs")
    )
    return hotspot_cells.join(broadcast_if_small(totals), hotspot_keys).select(
        *hotspot_cells.columns, "hotspot_cells", "hotspot_dropoffs"
    )


def _build_visit_and_session_rows(events: DataFrame, order: KeyOrder) -> DataFrame:
    """Build one row per session and ``visited`` cell, plus a session-level row with its last cell."""
    cell = F.col("cell")
    sort_key = F.when(cell.isNotNull(), F.struct("session", "event_time"))
    recency = F.when(
        F.coalesce(sort_key > F.col("newest_fix"), cell.isNotNull()), F.col("position")
    )
    return (
        with_running_aggregates(
            events.withColumn("cell", map_cell()),
            order,
            newest_fix=max_before(sort_key),
        )
        .withColumn("recency", recency)
        .withColumn("visited", F.explode(F.array(cell, F.lit(None))))
        .groupBy("ride_id", "session", "visited")
        .agg(
            F.count(cell).alias("points"),
            F.bool_or("is_terminal").alias("finished"),
            *(F.max_by(cell[axis], "recency").alias(axis) for axis in _CELL_COLUMNS),
        )
        .withColumns(
            {axis: F.coalesce(f"visited.{axis}", axis) for axis in _CELL_COLUMNS}
        )
    )
