"""Class maps stored as Parquet run tables, with their grid, extent and nodata value.

A stored map is one dataset per product, partitioned by ``target``. Rows are
range-partitioned on (target, row) before writing, so each file holds one band
of rows (a large map is written by many tasks, never one per target) and a
reader of one band of rows prunes files and row groups by their row
statistics. Grid parameters, the snapped extent and the nodata value are
constant columns of every row: the files describe themselves and a later job
(a national mosaic, a report) needs nothing else to use them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobertura.operators.raster import Grid

STORED_COLUMNS = (
    "row", "col_start", "col_end", "value",
    "grid_x0", "grid_y0", "grid_px", "grid_py",
    "xmin", "ymin", "xmax", "ymax", "nodata", "target",
)


def store_raster(runs: DataFrame, frames: DataFrame, grid: Grid, nodata: int, path: str) -> None:
    """Write maps (target, row, col_start, col_end, value) under ``path``.

    ``frames`` gives each target's snapped extent (one row per target, broadcast).
    Targets written replace their earlier partitions only (dynamic overwrite), so
    a partial rebuild keeps the other targets' maps.
    """
    ext = frames.select(
        "target",
        (F.lit(grid.x0) + F.lit(grid.px) * F.col("col_min")).alias("xmin"),
        (F.lit(grid.y0) - F.lit(grid.py) * F.col("row_max")).alias("ymin"),
        (F.lit(grid.x0) + F.lit(grid.px) * F.col("col_max")).alias("xmax"),
        (F.lit(grid.y0) - F.lit(grid.py) * F.col("row_min")).alias("ymax"),
    )
    out = (
        runs.join(F.broadcast(ext), "target", "left")
        .select(
            "row", "col_start", "col_end", F.col("value").cast("short").alias("value"),
            F.lit(grid.x0).alias("grid_x0"), F.lit(grid.y0).alias("grid_y0"),
            F.lit(grid.px).alias("grid_px"), F.lit(grid.py).alias("grid_py"),
            "xmin", "ymin", "xmax", "ymax",
            F.lit(nodata).cast("short").alias("nodata"),
            "target",
        )
        .repartitionByRange("target", "row")
        .sortWithinPartitions("target", "row", "col_start")
    )
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("target")
        .parquet(path)
    )


def read_raster(spark: SparkSession, path: str, targets: list[str] | None = None) -> DataFrame:
    """Runs of stored maps; ``targets`` prunes partitions."""
    spark.catalog.refreshByPath(path)
    df = spark.read.parquet(path)
    if targets is not None:
        df = df.filter(F.col("target").isin(*targets))
    return df.select("target", "row", "col_start", "col_end", F.col("value").cast("short").alias("value"))


def stored_grid(spark: SparkSession, path: str) -> Grid:
    """Grid of a stored map set, read from its constant columns (one row)."""
    row = spark.read.parquet(path).select("grid_x0", "grid_y0", "grid_px", "grid_py").first()
    if row is None:
        raise ValueError(f"no stored map under {path}")
    return Grid(row["grid_x0"], row["grid_y0"], row["grid_px"], row["grid_py"])
