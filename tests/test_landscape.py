"""Changes between maps, patches, clearing per area and overlaps, against per-cell and exact versions."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cobertura.operators import intervals, patches, raster, tiles
from helpers import covered_cells, runs_from_grid, wkb_multipolygon

GRID = raster.Grid(0.0, 10.0, 1.0, 1.0)
RUNS = "target string, row int, col_start int, col_end int, value short"


def _map(spark, cells, target="t"):
    return spark.createDataFrame([(target, r, a, b, v) for r, a, b, v in runs_from_grid(cells, 0, 0)], RUNS)


def _cells(rng, rows=30, columns=40):
    return np.where(rng.random((rows, columns)) < 0.7, rng.integers(0, 3, (rows, columns)), -1)


def _flood(cells):
    """First cell, size and edge sides of each patch of ones, one cell after another."""
    found, seen = set(), np.zeros(cells.shape, bool)
    for first in map(tuple, np.argwhere(cells)):
        if seen[first]:
            continue
        stack, size, edge = [first], 0, 0
        seen[first] = True
        while stack:
            r, c = stack.pop()
            size += 1
            for near in ((r - 1, c), (r + 1, c), (r, c - 1), (r, c + 1)):
                if not (0 <= near[0] < cells.shape[0] and 0 <= near[1] < cells.shape[1] and cells[near]):
                    edge += 1
                elif not seen[near]:
                    seen[near] = True
                    stack.append(near)
        found.add((int(first[0]), int(first[1]), size, edge))
    return found


def test_patches_match_flood_fill(spark):
    rng = np.random.default_rng(4)
    # A snake over all rows, so that one patch crosses every band of rows, beside random patches.
    cells = rng.random((60, 50)) < 0.55
    cells[:, 20:31] = False
    cells[::2, 21:30] = True
    cells[1::4, 29] = cells[3::4, 21] = True
    found = patches.class_patches(_map(spark, np.where(cells, 100, rng.integers(-1, 2, cells.shape))), GRID, 100).collect()
    assert {(r.row, r.col, r.cells, r.edge_sides) for r in found} == _flood(cells)
    assert patches.class_patches(_map(spark, np.full((3, 3), 7)), GRID, 100).count() == 0


def test_lowest_linked_joins_chains_in_any_order():
    order = np.random.default_rng(3).permutation(500)
    nodes, roots = patches.lowest_linked(order[:-1], order[1:])
    assert nodes.tolist() == list(range(500)) and not roots.any()


@pytest.mark.parametrize("block", [1, 7, 1024])
def test_run_intersection_doesnt_depend_on_blocks(spark, block):
    rng = np.random.default_rng(8)
    a, b = _cells(rng), _cells(rng)
    met = intervals.intersect_runs(_map(spark, a), _map(spark, b).withColumnRenamed("value", "other"), block=block)
    found = np.zeros((3, 3), int)
    for r in met.collect():
        found[r.value, r.other] += r.col_end - r.col_start
    assert found.tolist() == [[int(((a == i) & (b == j)).sum()) for j in range(3)] for i in range(3)]


@pytest.mark.parametrize("size", [3, 8, 512])
def test_values_in_areas_match_cell_by_cell_count(spark, size):
    """Painting order, an area of two rows, one without a name, and repeated rows, for any tile size."""
    rng = np.random.default_rng(11)

    def ring():
        x, y = rng.integers(0, 14, 2)
        w, h = rng.integers(2, 9, 2)
        return [(int(p), int(q)) for p, q in ((x, y), (x + w, y), (x + w, y + h), (x, y + h // 2), (x, y))]

    def covered(r):
        return covered_cells([[r]], 0, 10, 1, 1, (0, 10), (0, 16))

    shapes = [(int(rng.integers(2, 5)), uid, int(rng.choice([5, 20, 55, 91])), ring()) for uid in range(25)]
    areas = [("ti", "A", ring()), ("ti", "A", ring()), ("uc", None, ring()), ("uc", "B", [(-1, -1), (20, -1), (20, 12), (-1, 12), (-1, -1)])]
    cells = np.full((10, 16), -1)
    for _, _, value, r in sorted(shapes):
        cells[covered(r)] = value
    expected = {}
    for key in {a[:2] for a in areas}:
        inside = np.any([covered(a[2]) for a in areas if a[:2] == key], axis=0)
        for value in (5, 20, 55):
            if n := int((inside & (cells == value)).sum()):
                expected[*key, value] = n
    found = tiles.values_in_areas(
        spark.createDataFrame([("t", p, u, v, bytearray(wkb_multipolygon([[r]]))) for p, u, v, r in [*shapes, shapes[0]]],
                              "target string, priority int, uid long, value short, geom binary"),
        spark.createDataFrame([("t", k, n, bytearray(wkb_multipolygon([[r]]))) for k, n, r in [*areas, areas[0]]],
                              "target string, kind string, name string, geom binary"),
        ["kind", "name"], GRID, 16, 10, highest=90, size=size).groupBy("kind", "name", "value").agg(F.sum("cells").alias("cells")).collect()
    assert {(r.kind, r.name, r.value): r.cells for r in found} == expected


def test_shapes_travel_as_few_bytes_per_tile(spark):
    """A shape over 900 grid rows is four rows of a table and not 900, and takes less than a byte per grid row."""
    fine = raster.Grid(0.0, 10.0, 0.01, 0.01)
    shape = spark.createDataFrame([("t", bytearray(wkb_multipolygon([[[(0.5, 0.5), (9.5, 0.7), (9.3, 9.5), (0.5, 0.5)]]])))],
                                  "target string, geom binary")
    found = tiles.tile_runs(shape, fine, 1000, 1000).collect()
    assert len(found) == 4 and sum(r.n_runs for r in found) > 900 and sum(len(r.runs) for r in found) < 900


SQUARE = [(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)]
OVERLAPPING = {
    ("a", 1): [[SQUARE]], ("a", 2): [[[(2, 2), (2, 6), (6, 6), (6, 2), (2, 2)]]],  # a corner of 4
    ("a", 3): [[[(4, 0), (8, 0), (8, 4), (4, 0)]]],  # touches the first
    ("b", 1): [[[(1, 1), (3, 1), (3, 3), (1, 3), (1, 1)]]],  # inside the first
    ("b", 2): [[[(-2, -2), (10, -2), (10, 10), (-2, 10), (-2, -2)], [(-1, -1), (9, -1), (9, 9), (-1, 9), (-1, -1)]]],  # a frame
    ("b", 3): [[[(0, 0), (4, 4), (4, 0), (0, 4), (0, 0)]]],  # a bow tie
    ("c", 1): [[]], ("c", 2): [[[(20.03, 20.01), (21.37, 20.4), (20.9, 21.7), (20.03, 20.01)]]],
    ("c", 3): [[[(20.5, 20.0), (20.6, 22.0), (20.55, 22.0), (20.5, 20.0)]]],
}
