"""Distributed connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripfold.storage.scratch import materialise


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to its ``component_id``, the minimum id in its connected component.

    ``pairs`` is an edge list with two id columns. A component's minimum id gets no row of its own.

    Large-star and small-star steps alternate until every component is a star rooted at its minimum
    id. The edge count never grows, and chains shrink by a constant factor per iteration. Edges of
    high-degree nodes are only aggregated or joined, so Spark can split them across tasks.
    """
    src_col, dst_col = pairs.columns
    edges = pairs.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("child"),
        F.least(src_col, dst_col).alias("parent"),
    )
    edges = materialise(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialise(_small_star(materialise(_large_star(edges))))
    return edges.select(
        F.col("child").alias("doc_id"), F.col("parent").alias("component_id")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "child")).alias("is_child", "node")
    )
    node_stats = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return node_stats.filter("is_child = 1 AND n > 1").isEmpty()


def _get_min_parents(edges: DataFrame) -> DataFrame:
    # Materialise because Spark splits a skewed join only if neither side ends in an aggregation.
    return materialise(edges.groupBy("child").agg(F.min("parent").alias("least")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each child to its parent's minimum parent, if there is one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("child", "parent")
    return edges.join(grandparents, "parent", "left").select(
        "child", F.coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each child and its other parents to its minimum parent."""
    new_child = F.when(F.col("parent") == F.col("least"), F.col("child")).otherwise(
        F.col("parent")
    )
    joined = edges.join(_get_min_parents(edges), "child")
    return joined.select(
        new_child.alias("child"), F.col("least").alias("parent")
    ).distinct()
