"""Connected areas of grid cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourwise.operators.graph import connected_components

# Half of the eight directions; edges have none.
_OFFSETS = [(0, 1), (1, -1), (1, 0), (1, 1)]


def connected_cells(cells: DataFrame) -> DataFrame:
    """Components of (location_id, cell_lat, cell_lon, crimes) under 8-adjacency.

    Returns each cell with component_lat/component_lon (the component's
    smallest cell by cell_lat then cell_lon), component_cells and
    component_crimes.
    """
    base = cells.select("location_id", "cell_lat", "cell_lon", "crimes").checkpoint()
    cell = F.struct("location_id", "cell_lat", "cell_lon")
    offsets = F.array(*[F.struct(F.lit(a).alias("dlat"), F.lit(b).alias("dlon")) for a, b in _OFFSETS])
    beside = F.struct(
        "location_id", (F.col("cell_lat") + F.col("o.dlat")).alias("cell_lat"), (F.col("cell_lon") + F.col("o.dlon")).alias("cell_lon")
    )
    node = base.select(cell.alias("node"), "crimes")
    edges = base.select("*", F.explode(offsets).alias("o")).select(cell.alias("a"), beside.alias("b"))
    edges = edges.join(node.select(F.col("node").alias("b")), "b", "left_semi")
    placed = node.join(connected_components(edges, "a", "b"), "node", "left").select(
        "node", "crimes", F.coalesce("component", "node").alias("component")
    )
    sizes = placed.groupBy("component").agg(
        F.count(F.lit(1)).alias("component_cells"), F.sum("crimes").alias("component_crimes")
    )
    return placed.join(sizes, "component").select(
        "node.*", "crimes",
        F.col("component.cell_lat").alias("component_lat"), F.col("component.cell_lon").alias("component_lon"),
        "component_cells", "component_crimes",
    )
