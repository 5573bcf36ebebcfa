"""Connected components on long chains, and streams over tables stored as folders of parts."""

import os

from hourwise.operators.components import connected_cells
from hourwise.operators.graph import connected_components
from hourwise.plans.crime import crime_silver_from_tables


def test_serpentine_is_one_area(spark):
    # four long columns joined at alternating ends
    cells = [(1, y, 2 * x, 1) for x in range(4) for y in range(120)]
    cells += [(1, 119, 1, 1), (1, 0, 3, 1), (1, 119, 5, 1)]
    df = spark.createDataFrame(cells, "location_id long, cell_lat long, cell_lon long, crimes long")
    rows = connected_cells(df).select("component_lat", "component_lon", "component_cells").distinct().collect()
    assert [tuple(r) for r in rows] == [(0, 0, len(cells))]


def test_components_ignore_loops_and_nulls(spark):
    edges = spark.createDataFrame([(5, 3), (3, 5), (3, 9), (7, 7), (None, 1), (20, 21)], "a long, b long")
    got = {tuple(r) for r in connected_components(edges, "a", "b").collect()}
    assert got == {(3, 3), (5, 3), (9, 3), (20, 20), (21, 20)}
