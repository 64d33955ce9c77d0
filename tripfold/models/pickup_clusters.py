"""Find taxi stand locations by running k-means on the pickup positions of archived rides."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripfold.functions.geo import has_valid_position
from tripfold.schemas import EVENT_SCHEMA, PICKUP
from tripfold.storage.scratch import materialise

Centre = tuple[float, float]

_POSITION_COLUMNS = ["latitude", "longitude"]
_CLUSTERS_SCHEMA = "cluster_id int, latitude double, longitude double, pickups long, squared_error double"


def cluster_pickups(
    archive: DataFrame, k: int = 12, tolerance_degrees: float = 0.0005
) -> DataFrame:
    """Return ``k`` cluster centres with their pickup counts and squared error.

    With fewer than ``k`` distinct positions, returns one centre per position.

    MLlib finds the centres, but may return too few or stop early. They are then refined until each
    has a pickup and lies within the tolerance of its cluster mean. Each iteration lowers the error.
    """
    positions = materialise(
        archive.filter((F.col("ride_status") == PICKUP) & has_valid_position())
        .select(*EVENT_SCHEMA.names)
        .distinct()
        .groupBy(*_POSITION_COLUMNS)
        .agg(F.count("*").alias("pickups"))
    )
    centres = [tuple(row) for row in positions.select(*_POSITION_COLUMNS).take(k + 1)]
    if not centres:
        return archive.sparkSession.createDataFrame([], _CLUSTERS_SCHEMA)
    target_count = min(k, len(centres))
    if len(centres) > k:
        centres = _fit_kmeans(positions, k, tolerance_degrees) if k > 1 else centres[:1]
    while True:
        clusters = _aggregate_clusters(positions, centres)
        cluster_rows = clusters.collect()
        means = list({(row.mean_latitude, row.mean_longitude) for row in cluster_rows})
        max_shift = max(
            math.dist((row.latitude, row.longitude), row[-2:]) for row in cluster_rows
        )
        if len(cluster_rows) == target_count and max_shift <= tolerance_degrees:
            return clusters.drop("mean_latitude", "mean_longitude")
        centres = means + _find_farthest_positions(
            positions, means, target_count - len(means)
        )


def _fit_kmeans(positions: DataFrame, k: int, tolerance: float) -> list[Centre]:
    features_df = VectorAssembler(
        inputCols=_POSITION_COLUMNS, outputCol="features"
    ).transform(positions)
    model = KMeans(k=k, weightCol="pickups", tol=tolerance, seed=1).fit(features_df)
    return [tuple(centre.tolist()) for centre in model.clusterCenters()]


def _nearest_centre(centres: list[Centre]) -> Column:
    """Return the nearest centre to a position. Centres are numbered by latitude, then longitude."""
    candidates = []
    for cluster_id, (latitude, longitude) in enumerate(sorted(centres), start=1):
        dlat = F.col("latitude") - latitude
        dlon = F.col("longitude") - longitude
        candidates.append(
            F.struct(
                dlat * dlat + dlon * dlon,
                F.lit(cluster_id),
                F.lit(latitude),
                F.lit(longitude),
            )
        )
    struct_type = "struct<error:double,cluster_id:int,latitude:double,longitude:double>"
    return F.array_min(F.array(*candidates)).cast(struct_type)


def _aggregate_clusters(positions: DataFrame, centres: list[Centre]) -> DataFrame:
    pickups = F.col("pickups")
    centre = _nearest_centre(centres).alias("centre")
    return (
        positions.select(F.struct(*_POSITION_COLUMNS).alias("at"), pickups, centre)
        .groupBy("centre.cluster_id", "centre.latitude", "centre.longitude")
        .agg(
            F.sum(pickups).alias("pickups"),
            F.sum(pickups * F.col("centre.error")).alias("squared_error"),
            *(
                (F.sum(pickups * F.col("at")[axis]) / F.sum(pickups)).alias(
                    f"mean_{axis}"
                )
                for axis in _POSITION_COLUMNS
            ),
        )
    )


def _find_farthest_positions(
    positions: DataFrame, centres: list[Centre], count: int
) -> list[Centre]:
    """Return the positions farthest from their nearest centre, to seed missing clusters."""
    if count == 0:
        return []
    farthest = positions.orderBy(
        _nearest_centre(centres)["error"].desc(), *_POSITION_COLUMNS
    ).select(*_POSITION_COLUMNS)
    return [tuple(row) for row in farthest.take(count)]
