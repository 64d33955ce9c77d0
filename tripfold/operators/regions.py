"""Label connected components (regions) of grid cells that share a side or a corner.

The grid is partitioned into square tiles. Cells are first merged within each tile, then regions are
merged across tile boundaries inside tiles eight times as wide, until one tile covers the globe. A
task processes one tile's edges, whose count is bounded by the geometry. A region of any length
takes at most four passes, whereas label propagation would take one for each cell along it.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripfold.storage.scratch import materialise

# A cell id encodes its row and column, both offset into 0 .. 2 ** _COORDINATE_BITS.
_COORDINATE_BITS = 17
_GRID_WIDTH = 1 << _COORDINATE_BITS
_ORIGIN_OFFSET = _GRID_WIDTH // 2
_FORWARD_NEIGHBOUR_OFFSETS = [1, _GRID_WIDTH - 1, _GRID_WIDTH, _GRID_WIDTH + 1]


def label_connected_regions(
    cells: DataFrame, tile_bits: Sequence[int] = (8, 11, 14)
) -> DataFrame:
    """Add ``region_row`` and ``region_col``: the minimum cell of each distinct cell's region.

    ``cells`` is read several times. The tiles are ``2 ** bits`` cells wide, in ascending order.
    """
    cell_id = (
        (F.col("cell_row").cast("long") + _ORIGIN_OFFSET) * _GRID_WIDTH
        + F.col("cell_col")
        + _ORIGIN_OFFSET
    )
    labelled = cells.withColumns({"cell": cell_id, "region": cell_id})
    edges = materialise(_build_edges(labelled.select("cell"), tile_bits))
    for (bits,) in sorted(edges.select("bits").distinct().collect()):
        region_edges = (
            edges.where(F.col("bits") == bits)
            .join(labelled.select("cell", "region"), "cell")
            .join(
                labelled.select("cell", "region").toDF("neighbour", "other"),
                "neighbour",
            )
            .select(_tile_id(F.col("cell"), bits).alias("tile"), "region", "other")
        )
        labelled = materialise(
            labelled.join(_merge_within_tiles(region_edges), "region", "left")
            .withColumn("region", F.coalesce("merged", "region"))
            .drop("merged")
        )
    return labelled.select(
        *cells.columns,
        (F.shiftright("region", _COORDINATE_BITS) - _ORIGIN_OFFSET)
        .cast("int")
        .alias("region_row"),
        (F.col("region") % _GRID_WIDTH - _ORIGIN_OFFSET)
        .cast("int")
        .alias("region_col"),
    )


def _build_edges(cells: DataFrame, tile_bits: Sequence[int]) -> DataFrame:
    """Return each pair of adjacent cells once, with the size of the smallest tile holding both."""
    cell = F.col("cell")
    neighbour = F.col("neighbour")
    common_tile_bits = [
        F.when(_tile_id(cell, bits) == _tile_id(neighbour, bits), bits)
        for bits in tile_bits
    ]
    return (
        cells.withColumn("step", F.explode(F.lit(_FORWARD_NEIGHBOUR_OFFSETS)))
        .select(cell, (cell + F.col("step")).alias("neighbour"))
        .join(cells.toDF("neighbour"), "neighbour", "left_semi")
        .withColumn("bits", F.coalesce(*common_tile_bits, F.lit(_COORDINATE_BITS)))
    )


def _tile_id(cell: Column, bits: int) -> Column:
    return F.shiftright(cell, _COORDINATE_BITS + bits) * _GRID_WIDTH + F.shiftright(
        cell % _GRID_WIDTH, bits
    )


def _merge_within_tiles(region_edges: DataFrame) -> DataFrame:
    """Map each region in ``region_edges`` to the smallest region id reachable within its tile."""

    def union_find(edges: pd.DataFrame) -> pd.DataFrame:
        regions, endpoints = np.unique(
            edges[["region", "other"]].to_numpy(), return_inverse=True
        )
        left, right = endpoints.reshape(-1, 2).T
        root = np.arange(len(regions))
        while (root[left] != root[right]).any():
            pairs = np.sort([root[left], root[right]], axis=0)
            np.minimum.at(root, pairs[1], pairs[0])
            while (root[root] != root).any():
                root = root[root]
        return pd.DataFrame({"region": regions, "merged": regions[root]})

    return region_edges.groupBy("tile").applyInPandas(
        union_find, "region long, merged long"
    )
