"""Connected components of grid cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackflow.operators.graph import connected_components

# One of each pair of opposite neighbours; edges have no direction.
_NEIGHBOURS = [(0, 1), (1, -1), (1, 0), (1, 1)]


def connected_cells(cells: DataFrame) -> DataFrame:
    """Label each distinct (cell_lat, cell_lon) with the smallest cell of its 8-connected component.

    Returns cell_lat, cell_lon, region_lat, region_lon. The rounds grow with the
    logarithm of a region's size, also for long and winding regions.
    """
    cell = F.struct("cell_lat", "cell_lon")
    nodes = cells.select(cell.alias("node")).distinct()
    beside = F.array(
        *[
            F.struct((F.col("cell_lat") + lat).alias("cell_lat"), (F.col("cell_lon") + lon).alias("cell_lon"))
            for lat, lon in _NEIGHBOURS
        ]
    )
    touching = cells.select(cell.alias("a"), F.explode(beside).alias("b")).join(
        nodes.withColumnRenamed("node", "b"), "b", "left_semi"
    )
    region = F.coalesce("component", "node")
    return nodes.join(connected_components(touching), "node", "left").select(
        "node.*", region["cell_lat"].alias("region_lat"), region["cell_lon"].alias("region_lon")
    )
