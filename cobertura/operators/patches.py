"""Connected patches of a class map, found on runs of cells.

A run is a node, numbered by its first cell, and runs of neighbouring rows are linked
where they share columns. Each task first joins the links of its own band of rows; only
patches that cross from one band to another go through rounds of joins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobertura.functions.cellarea import row_area_km2
from cobertura.operators.intervals import align_runs
from cobertura.operators.raster import Grid, exact_sum
from cobertura.sources.sinks import stored

_ROW = 1 << 32


def _cell(row: Column, col: Column) -> Column:
    """One number per cell, in row and then column order."""
    return row.cast("long") * F.lit(_ROW) + col.cast("long")


def lowest_linked(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node in the links (a, b) and the smallest node that it is connected with."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while len(u):
        low, high = np.minimum(root[u], root[v]), np.maximum(root[u], root[v])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
        apart = root[u] != root[v]
        u, v = u[apart], v[apart]
    return nodes, nodes[root]


def _join_within_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    links = [(batch.column("a").to_numpy(), batch.column("b").to_numpy()) for batch in batches]
    if links:
        nodes, roots = lowest_linked(*(np.concatenate(side) for side in zip(*links, strict=True)))
        yield pa.RecordBatch.from_pydict({"node": pa.array(nodes, pa.int64()), "root": pa.array(roots, pa.int64())})


def _spread_lowest(links: DataFrame) -> DataFrame:
    """Roots (node, root) of links (node, other), until no node learns of a smaller one.

    In each round every node takes the smallest root that it or a neighbour has, and then
    the root of that root, so that distances halve.
    """
    both = stored(links.union(links.select("other", "node")).distinct(), "patch-links")
    roots = both.select("node", F.col("node").alias("root")).distinct()
    while True:
        near = both.join(roots.withColumnRenamed("node", "other"), "other").groupBy("node").agg(
            F.min("root").alias("near"))
        nearer = roots.join(near, "node").select("node", "root", F.least("root", "near").alias("near"))
        jumps = roots.select(F.col("node").alias("near"), F.col("root").alias("further"))
        nearer = stored(nearer.join(jumps, "near").select("node", "root", F.least("near", "further").alias("new")), "patch-roots")
        changed = nearer.filter("new != root").limit(1).count()
        roots = nearer.select("node", F.col("new").alias("root"))
        if not changed:
            return roots


def connected_runs(links: DataFrame) -> DataFrame:
    """The smallest connected node (root) of every node in ``links`` (row, a, b)."""
    bands = links.repartitionByRange("row").select("a", "b")
    local = stored(bands.mapInArrow(_join_within_task, "node long, root long"), "patch-bands")
    lowest = local.groupBy("node").agg(F.min("root").alias("root"))
    across = local.join(lowest.withColumnRenamed("root", "other"), "node").filter("root != other").select(
        F.col("root").alias("node"), "other")
    joined = _spread_lowest(across).select(F.col("root").alias("lowest"), F.col("node").alias("root"))
    return lowest.join(joined, "root", "left").select("node", F.coalesce("lowest", "root").alias("root"))


def class_patches(runs: DataFrame, grid: Grid, value: int) -> DataFrame:
    """Patches of cells of ``value`` that are connected through their sides.

    ``runs`` is one map in maximal runs. Returns one row per patch: row and col of its
    first cell, cells, edge_sides (cell sides that border on anything else) and area_km2.

    A run has two sides at its ends and two per cell above and below. Every column that
    it shares with a run of the next row takes one side away from both.
    """
    cells = stored(runs.filter(F.col("value") == value).select("row", "col_start", "col_end"), "patch-runs")
    upper = cells.withColumn("value", F.col("col_start"))
    lower = upper.withColumn("row", F.col("row") - 1)
    shared = align_runs(upper, lower, keys=()).filter("left_value is not null and right_value is not null")
    shared = stored(shared.select(
        "row", _cell(F.col("row"), F.col("left_value")).alias("a"), _cell(F.col("row") + 1, F.col("right_value")).alias("b"),
        (F.col("col_end") - F.col("col_start")).cast("long").alias("sides")), "patch-links")
    hidden = shared.groupBy(F.col("a").alias("node")).agg((F.sum("sides") * 2).alias("hidden"))
    n = (F.col("col_end") - F.col("col_start")).cast("long")
    measured = cells.select(
        _cell(F.col("row"), F.col("col_start")).alias("node"), n.alias("cells"), (n * 2 + 2).alias("sides"),
        (n * row_area_km2(F.col("row"), grid.y0, grid.px, grid.py)).alias("km2"))
    patches = (measured.join(connected_runs(shared.select("row", "a", "b")), "node", "left").join(hidden, "node", "left")
               .withColumn("root", F.coalesce("root", "node")).groupBy("root").agg(
                   F.sum("cells").alias("cells"), (F.sum("sides") - F.sum(F.coalesce("hidden", F.lit(0)))).alias("edge_sides"),
                   exact_sum("km2").alias("area_km2")))
    return patches.select(
        F.shiftright("root", 32).cast("int").alias("row"), F.col("root").bitwiseAND(_ROW - 1).cast("int").alias("col"),
        "cells", "edge_sides", "area_km2")
