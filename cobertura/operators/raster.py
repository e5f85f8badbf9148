"""Raster steps on a shared north-up grid, with rasters held as run tables.

A class map is never a dense array. It is a table of horizontal runs

    (target, row int, col_start int, col_end int, value short)

with ``col_end`` exclusive, nodata absent, and (in canonical form) no two
touching runs of equal value. Cell (row, col) has centre
``(x0 + (col + 0.5)·px, y0 − (row + 0.5)·py)``.

Plan shape, per step:

* rasterize -- the task that reads a polygon finds the rows that its edges cross
  and reduces the crossings of each row to run boundaries by parity.
* overlay   -- a vectorised sweep in ``mapInPandas``: each batch is painted on
  its own (map-side combine), then runs are partitioned by grid row and painted
  once more, highest rank winning per cell.
* map algebra, area reports -- projections and aggregations over runs; areas
  multiply integer cell counts per row by the row's cell area.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cobertura.functions.cellarea import row_area_km2
from cobertura.functions.geometry import bbox
from cobertura.functions.scanlines import burn_batches
from cobertura.functions.targets import target_of
from cobertura.operators.paint import group_ids, paint_frame
from cobertura.sources.wkb import decode_geometry

RUN_COLUMNS = ("target", "row", "col_start", "col_end", "value")
MAIN_NODATA = 255
FIRE_NODATA = 0
MARCO_PRIORITIES = (1, 7)


@dataclass(frozen=True)
class Grid:
    """North-up grid: origin (x0, y0) is the north-west corner, cells px by py degrees."""

    x0: float
    y0: float
    px: float
    py: float
    name: str = "grid"


def read_grid(grids: DataFrame, name: str = "medium") -> Grid:
    """Grid parameters by name (the grid table holds a handful of fixed rows)."""
    row = grids.filter(F.col("grid_name") == name).select("x0", "y0", "px", "py").first()
    if row is None:
        raise ValueError(f"grid {name!r} not found")
    return Grid(float(row["x0"]), float(row["y0"]), float(row["px"]), float(row["py"]), name)


# --------------------------------------------------------------- extents ----

def border_rows(borders: DataFrame) -> DataFrame:
    """Border rows of the painted border layers, with their target."""
    return borders.filter(
        F.col("layer").isin("biome_border", "amazon_biome_border", "brazilian_legal_amazon")
    ).withColumn("target", target_of("biome", "layer"))


def layer_extent(borders: DataFrame) -> DataFrame:
    """Bounding box of each target's border rows, over all vertices."""
    boxes = border_rows(borders).select(
        "target", bbox(decode_geometry("geom")["polys"]).alias("b")
    )
    return boxes.groupBy("target").agg(
        F.min("b.xmin").alias("xmin"),
        F.min("b.ymin").alias("ymin"),
        F.max("b.xmax").alias("xmax"),
        F.max("b.ymax").alias("ymax"),
    )


def snap_extents(extents: DataFrame, grid: Grid) -> DataFrame:
    """Snap each edge to the grid by truncation and give the raster's cell bounds.

    Columns col_min..col_max-1 and rows row_min..row_max-1 form the raster.
    """
    x0, y0, px, py = F.lit(grid.x0), F.lit(grid.y0), F.lit(grid.px), F.lit(grid.py)

    def col_of(x: Column) -> Column:
        return ((x - x0) / px).cast("long")

    def row_of(y: Column) -> Column:
        return ((y0 - y) / py).cast("long")

    return extents.select(
        "target",
        (x0 + px * col_of(F.col("xmin"))).alias("xmin"),
        (y0 - py * row_of(F.col("ymin"))).alias("ymin"),
        (x0 + px * col_of(F.col("xmax"))).alias("xmax"),
        (y0 - py * row_of(F.col("ymax"))).alias("ymax"),
        col_of(F.col("xmin")).cast("int").alias("col_min"),
        col_of(F.col("xmax")).cast("int").alias("col_max"),
        row_of(F.col("ymax")).cast("int").alias("row_min"),
        row_of(F.col("ymin")).cast("int").alias("row_max"),
    )


def target_frames(borders: DataFrame, grid: Grid) -> DataFrame:
    """Snapped cell bounds per target (one row per target: safe to broadcast)."""
    return snap_extents(layer_extent(borders), grid).select("target", "col_min", "col_max", "row_min", "row_max")


# ------------------------------------------------------------- rasterize ----

def rasterize(burn: DataFrame, frames: DataFrame, grid: Grid, keep: Iterable[str] = ()) -> DataFrame:
    """Burn each row's ``class_number`` into the cells whose centre it covers.

    Even-odd rule over all rings of a row. In pixel units ``u = (x − x0)/px`` and
    ``v = (y0 − y)/py`` an edge crosses row r when ``min(v) <= r + 0.5 < max(v)``.
    A cell centre is covered when an odd number of crossings lie left of it, so
    with ``b = floor(u + 0.5)`` per crossing, the run boundaries of a feature row
    are the ``b`` values of odd multiplicity, and consecutive boundaries pair into
    maximal runs. This is the same as pairing sorted crossings and merging
    touching runs, without building pairs.

    Runs are clipped to the row's target frame (``frames``: target, col_min,
    col_max, row_min, row_max; one row per target, so it is broadcast). Repeated
    input rows give repeated runs.

    Plan: every row is burnt by the task that reads it, many at a time, so nothing is
    shuffled and work grows with the rows that edges cross.

    ``burn`` needs target, class_number and geom (WKB); columns named in ``keep``
    are carried to the output next to row, col_start, col_end and value.
    """
    carried = ["target", *keep, "value"]
    rows = burn.join(F.broadcast(frames), "target", "inner").withColumn("value", F.col("class_number").cast("short")).select(
        *carried, "geom", "row_min", "row_max", "col_min", "col_max")
    schema = rows.select(*carried).schema
    for name in ("row", "col_start", "col_end"):
        schema.add(name, "integer")
    runs = rows.mapInArrow(burn_batches(grid.x0, grid.y0, grid.px, grid.py, carried), schema)
    return runs.select("target", *keep, "row", "col_start", "col_end", "value")


# --------------------------------------------------------------- overlay ----

def _combine_batches(keys: list[str]):
    def run(batches):
        for pdf in batches:
            if len(pdf):
                yield paint_frame(pdf, keys, keep_rank=True)
    return run


def _paint_sorted_partition(keys: list[str]):
    """Paint a partition sorted by ``keys``; a group cut by a batch edge is carried over."""
    def run(batches):
        carry = None
        for pdf in batches:
            if carry is not None and len(carry):
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if len(pdf) == 0:
                continue
            gid = group_ids(pdf[keys])
            tail = gid == gid[-1]
            carry = pdf[tail]
            head = pdf[~tail]
            if len(head):
                yield paint_frame(head, keys, keep_rank=False)
        if carry is not None and len(carry):
            yield paint_frame(carry, keys, keep_rank=False)
    return run


def overlay(runs: DataFrame, r1: Column, r2: Column, keys: Iterable[str] = ("target",)) -> DataFrame:
    """Per cell keep the value of the covering run with the highest rank (r1, then r2).

    ``r1`` (int) and ``r2`` (long) are expressions over ``runs``. Output is in
    canonical run form: maximal runs of equal value, nodata absent.

    Plan: each Arrow batch is first painted on its own (a map-side combine that
    keeps each winner's rank), then runs are hash-partitioned on (keys, row),
    sorted, and each grid row is painted once more. Per cell "highest rank wins"
    is associative, so painting painted batches gives the same map.
    """
    keys = [*list(keys), "row"]
    base = runs.select(
        *keys, "col_start", "col_end", F.col("value").cast("short").alias("value"),
        r1.cast("int").alias("r1"), r2.cast("long").alias("r2"),
    )
    ranked_schema = base.schema
    combined = base.mapInPandas(_combine_batches(keys), ranked_schema)
    out_schema = T.StructType([f for f in ranked_schema.fields if f.name not in ("r1", "r2")])
    return (
        combined.repartition(*keys)
        .sortWithinPartitions(*keys, "col_start")
        .mapInPandas(_paint_sorted_partition(keys), out_schema)
    )


def merge_runs(runs: DataFrame, keys: Iterable[str] = ("target",)) -> DataFrame:
    """Merge touching runs of equal value into maximal runs (gaps and islands).

    Input runs of one (keys, row) must not overlap.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys, "row").orderBy("col_start")
    prev_end = F.lag("col_end").over(w)
    prev_val = F.lag("value").over(w)
    starts = runs.withColumn(
        "brk",
        F.when(prev_end.isNull() | (prev_end != F.col("col_start")) | (prev_val != F.col("value")), 1).otherwise(0),
    )
    grouped = starts.withColumn("grp", F.sum("brk").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return grouped.groupBy(*keys, "row", "grp").agg(
        F.min("col_start").alias("col_start"),
        F.max("col_end").alias("col_end"),
        F.first("value").alias("value"),
    ).select(*keys, "row", "col_start", "col_end", F.col("value").cast("short").alias("value"))


def class_map(layer_runs: DataFrame, include_marco: bool = False, max_year: int | None = None) -> DataFrame:
    """A target's class map from its rasterized layers.

    Highest priority wins, then highest uid. ``include_marco`` adds the cut-off
    layers beneath the others; ``max_year`` drops later features before the
    overlay so lower layers show through.
    """
    runs = layer_runs
    if not include_marco:
        runs = runs.filter(~F.col("priority").isin(*MARCO_PRIORITIES))
    if max_year is not None:
        runs = runs.filter(F.col("year") <= F.lit(max_year))
    return overlay(runs, F.col("priority"), F.col("uid"))


def mosaic(target_maps: DataFrame, order: Iterable[str], name: str) -> DataFrame:
    """Overlay target maps in ``order``, later on top, into one map named ``name``."""
    order = list(order)
    rank = F.lit(None).cast("int")
    for i, t in enumerate(order):
        rank = F.when(F.col("target") == t, F.lit(i)).otherwise(rank)
    runs = target_maps.filter(F.col("target").isin(*order)).withColumn("rank", rank)
    runs = runs.drop("target").withColumn("target", F.lit(name))
    return overlay(runs, F.col("rank"), F.lit(0))


# ----------------------------------------------------------- map algebra ----

def map_algebra(runs: DataFrame, expr: Column, nodata: int | None = MAIN_NODATA,
                keys: Iterable[str] = ("target",)) -> DataFrame:
    """Evaluate ``expr`` (over column ``value``) on every cell; null or ``nodata`` results drop.

    Evaluated once per run, then touching runs of equal value merge.
    """
    out = runs.withColumn("value", expr.cast("short")).filter(F.col("value").isNotNull())
    if nodata is not None:
        out = out.filter(F.col("value") != F.lit(nodata))
    return merge_runs(out, keys)


def merge_native_vegetation_expr(v: Column) -> Column:
    return F.when(v == 101, F.lit(100)).otherwise(v)


def cutoff_2020_expr(v: Column) -> Column:
    """101, 21-49 and 61-90 become 100; then 0-20 and 50-60 become 200."""
    step1 = F.when((v == 101) | v.between(21, 49) | v.between(61, 90), F.lit(100)).otherwise(v)
    return F.when(step1.between(0, 20) | step1.between(50, 60), F.lit(200)).otherwise(step1)


def fire_base_expr(v: Column) -> Column:
    """101 and 91 stay; 0-90, 99 and 100 become 100; anything else is nodata."""
    return (
        F.when(v.isin(101, 91), v)
        .when(v.between(0, 90) | v.isin(99, 100), F.lit(100))
        .otherwise(F.lit(FIRE_NODATA))
    )


def fire_consolidated_expr(v: Column, year: int) -> Column:
    pv = year - 2003
    return F.when(v.between(0, pv) | v.between(50, 90), F.lit(10)).otherwise(F.lit(FIRE_NODATA))


def fire_recent_expr(v: Column, year: int) -> Column:
    pv = year - 2003
    return F.when((v > F.lit(pv)) & (v <= 49), F.lit(15)).otherwise(F.lit(FIRE_NODATA))


# ---------------------------------------------------------------- areas ----

def exact_sum(col: str) -> Column:
    """Sum of doubles through decimals: exact, so the result does not depend on
    the order in which partitions are added."""
    return F.sum(F.col(col).cast("decimal(38,18)")).cast("double")


def area_report(runs: DataFrame, grid: Grid, keys: Iterable[str] = ("target",)) -> DataFrame:
    """Cells and km² per class value; cells are summed per row before weighting."""
    keys = list(keys)
    per_row = runs.groupBy(*keys, "value", "row").agg(
        F.sum((F.col("col_end") - F.col("col_start")).cast("long")).alias("cells")
    )
    weighted = per_row.withColumn("km2", F.col("cells") * row_area_km2(F.col("row"), grid.y0, grid.px, grid.py))
    return weighted.groupBy(*keys, "value").agg(
        F.sum("cells").cast("long").alias("cells"), exact_sum("km2").alias("area_km2")
    ).select(*keys, F.col("value").cast("short").alias("value"), "cells", "area_km2")


def yearly_area(runs: DataFrame, grid: Grid) -> DataFrame:
    """Mapped clearing per target, kind and year: 0-49 yearly (2000+v), 50-90 residual (1960+v)."""
    v = F.col("value")
    tagged = runs.filter(v.between(0, 90)).withColumn(
        "kind", F.when(v <= 49, F.lit("yearly")).otherwise(F.lit("residual"))
    ).withColumn("year", F.when(v <= 49, v + 2000).otherwise(v + 1960).cast("int"))
    per_row = tagged.groupBy("target", "kind", "year", "row").agg(
        F.sum((F.col("col_end") - F.col("col_start")).cast("long")).alias("cells")
    )
    weighted = per_row.withColumn("km2", F.col("cells") * row_area_km2(F.col("row"), grid.y0, grid.px, grid.py))
    return weighted.groupBy("target", "kind", "year").agg(
        F.sum("cells").cast("long").alias("cells"), exact_sum("km2").alias("area_km2")
    )
