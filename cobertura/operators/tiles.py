"""Values of a very fine map inside areas of interest, painted and counted tile by tile.

A shape travels as the cells that it covers in each square tile of the grid, packed into a
few bits per grid row. The map itself is never stored: a task paints a tile, counts it
in every area that reaches it, and goes on to the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobertura.functions.cellarea import row_area_km2_py
from cobertura.functions.scanlines import burn_batches
from cobertura.operators.raster import Grid

#: Cells along each side of a tile.
TILE_CELLS = 512
#: So many tiles each way are counted by one task, because most areas reach several.
_NEIGHBOURS = 4
_ROWS_OUT = 50_000


def pack_runs(start: np.ndarray, end: np.ndarray) -> bytes:
    """Runs as bytes. They change little from one grid row to the next, so steps are kept."""
    steps = np.diff(np.stack([start, end]), prepend=0).astype("<i4")
    return pa.compress(steps.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def unpack_runs(packed: bytes, n_runs: int) -> np.ndarray:
    """The starts and ends of packed runs, as two rows."""
    steps = np.frombuffer(pa.decompress(packed, 8 * n_runs, "zstd", asbytes=True), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(steps.T).view("<i4").reshape(2, -1).cumsum(axis=1)


def _by_tile(shape: np.ndarray, row: np.ndarray, start: np.ndarray, end: np.ndarray, size: int):
    """(shape, tile row, tile column, starts, ends) of each tile that a shape reaches.

    Cells of a tile are numbered row by row, and runs that touch in that order are joined.
    """
    first = start // size
    tiles = (end - 1) // size - first + 1
    run = np.repeat(np.arange(len(row)), tiles)
    column = first[run] + np.arange(len(run)) - (np.cumsum(tiles) - tiles)[run]
    shape, row, low = shape[run], row[run], column * size
    start = row % size * size + np.maximum(start[run], low) - low
    end = row % size * size + np.minimum(end[run], low + size) - low
    order = np.lexsort((start, column, row // size, shape))
    shape, row, column, start, end = shape[order], row[order] // size, column[order], start[order], end[order]
    opens = np.append(True, (shape[1:] != shape[:-1]) | (row[1:] != row[:-1]) | (column[1:] != column[:-1]))[:len(row)]
    starts = np.flatnonzero(opens | np.append(True, start[1:] != end[:-1])[:len(row)])
    start, end = start[starts], end[np.append(starts[1:], len(row)) - 1]
    firsts = np.flatnonzero(opens[starts])
    for a, b in zip(firsts, np.append(firsts[1:], len(starts)), strict=True):
        at = starts[a]
        yield shape[at], row[at], column[at], start[a:b], end[a:b]


def tile_runs(shapes: DataFrame, grid: Grid, columns: int, rows: int, size: int = TILE_CELLS) -> DataFrame:
    """The cells that each row's ``geom`` covers, tile by tile, on the first ``columns`` and ``rows`` of a grid.

    Adds tile_row, tile_column, n_runs and runs to the other columns.
    """
    keep = [c for c in shapes.columns if c != "geom"]
    frame = {"row_min": 0, "row_max": rows, "col_min": 0, "col_max": columns}
    burn = burn_batches(grid.x0, grid.y0, grid.px, grid.py, ["shape"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbered = pa.RecordBatch.from_pydict({"geom": batch.column("geom"), "shape": pa.array(np.arange(batch.num_rows))} | {
                name: pa.array(np.full(batch.num_rows, value)) for name, value in frame.items()})
            for runs in burn(iter([numbered])):
                found = list(_by_tile(*(runs.column(c).to_numpy().astype(np.int64)
                                        for c in ("shape", "row", "col_start", "col_end")), size))
                kept = batch.select(keep).take(pa.array([f[0] for f in found], pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [*kept.columns, pa.array([f[1] for f in found], pa.int32()), pa.array([f[2] for f in found], pa.int32()),
                     pa.array([len(f[3]) for f in found], pa.int32()), pa.array([pack_runs(*f[3:]) for f in found], pa.binary())],
                    names=[*keep, "tile_row", "tile_column", "n_runs", "runs"])

    schema = shapes.select(*keep).schema
    for name, kind in (("tile_row", "integer"), ("tile_column", "integer"), ("n_runs", "integer"), ("runs", "binary")):
        schema.add(name, kind)
    return shapes.select(*keep, "geom").mapInArrow(cut, schema)


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    """Runs that cover what any of the parts covers, each cell once."""
    if len(parts) == 1:
        return parts[0]
    start, end = np.concatenate(parts, axis=1)
    order = np.argsort(start)
    start, reach = start[order], np.maximum.accumulate(end[order])
    new = np.flatnonzero(np.append(True, start[1:] > reach[:-1]))
    return np.stack([start[new], reach[np.append(new[1:], len(start)) - 1]])


def _count(runs: np.ndarray, start: np.ndarray, end: np.ndarray, value: np.ndarray, km2: np.ndarray):
    """(value, cells, km²) inside ``runs`` of a map whose runs are start, end, value and km² per cell."""
    first = np.searchsorted(end, runs[0], "right")
    met = np.searchsorted(start, runs[1], "left") - first
    area = np.repeat(np.arange(len(met)), met)
    at = first[area] + np.arange(len(area)) - (np.cumsum(met) - met)[area]
    cells = np.minimum(end[at], runs[1][area]) - np.maximum(start[at], runs[0][area])
    total = np.bincount(value[at], cells)
    found = np.flatnonzero(total)
    return found, total[found].astype(np.int64), np.bincount(value[at], cells * km2[at])[found]


def values_in_areas(shapes: DataFrame, areas: DataFrame, keys: list[str], grid: Grid, columns: int, rows: int,
                    highest: int, size: int = TILE_CELLS) -> DataFrame:
    """Cells and km² per area and value of the map that ``shapes`` paint.

    ``shapes`` has target, priority, uid, value and geom (WKB): a cell takes the value of the shape
    with the highest priority, then uid. Values from 0 to ``highest`` are counted. ``areas``
    has target, ``keys`` and geom; rows with equal target and keys (nulls are equal) are one
    area, in which a cell counts once.

    Plan: both are cut into tiles where they are read and shuffled once by tile. Shapes come
    in painting order and before the areas, so a task holds one tile and one area at a time.
    """
    painted = tile_runs(shapes.select("target", F.col("priority").cast("int"), F.col("uid").cast("long"),
                                      F.col("value").cast("short"), "geom"), grid, columns, rows, size)
    reached = tile_runs(areas.select("target", *keys, "geom"), grid, columns, rows, size)
    place, order = ["target", "tile_row", "tile_column"], ["priority", "uid", "value"]
    names = [*place, *order, *keys, "n_runs", "runs"]

    def table(out: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names=given)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in names), strict=True))
        out = []
        for (target, tile_row, _), here in groupby(tiles, lambda row: row[:3]):
            ground, value = np.full(size * size, -1, np.int16), None
            for is_shape, some in groupby(here, lambda row: row[3] is not None):
                if is_shape:
                    for row in some:
                        for start, end in unpack_runs(row[-1], row[-2]).T.tolist():
                            ground[start:end] = row[5]
                    start = np.union1d(np.flatnonzero(ground[1:] != ground[:-1]) + 1, np.arange(0, size * size, size))
                    end, value = np.append(start[1:], size * size), ground[start]
                    counted = (value >= 0) & (value <= highest)
                    start, end, value = start[counted], end[counted], value[counted]
                    km2 = row_area_km2_py(tile_row * size + start // size, grid.y0, grid.px, grid.py)
                elif value is not None and len(value):
                    for area, parts in groupby(some, lambda row: row[6:-2]):
                        runs = _joined([unpack_runs(row[-1], row[-2]) for row in parts])
                        out += [(target, *area, *found) for found in zip(
                            *(c.tolist() for c in _count(runs, start, end, value, km2)), strict=True)]
            if len(out) >= _ROWS_OUT:
                yield table(out)
                out = []
        if out:
            yield table(out)

    given = ["target", *keys, "value", "cells", "area_km2"]
    types = [*[pa.string()] * (1 + len(keys)), pa.int16(), pa.int64(), pa.float64()]
    schema = ", ".join([*(f"`{c}` string" for c in ("target", *keys)), "value short", "cells long, area_km2 double"])
    both = painted.unionByName(reached, allowMissingColumns=True).select(*names)
    near = [F.floor(F.col(c) / _NEIGHBOURS) for c in place[1:]]
    return both.repartition("target", *near).sortWithinPartitions(
        *place, *[F.col(c).asc_nulls_last() for c in order], *keys).mapInArrow(count, schema)
