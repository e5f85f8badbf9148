"""Raster job queries: class codes, rasterized layers, class maps, mosaics,
reclassified products and area reports, each a function of ``(spark, root)``.

All maps share the grid named ``medium`` in the ``grids`` table. Maps that later
steps reuse (biome maps feeding the national mosaic) are written to storage and
read back, which both cuts the lineage and lets a partial rebuild start from
stored maps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobertura.functions.targets import MOSAIC_ORDER, NATIONAL_TARGET, REFERENCE_YEAR
from cobertura.operators import layers, raster
from cobertura.session import run_folder
from cobertura.sources import raster_store
from cobertura.sources.tables import Inputs

GRID_NAME = "medium"
FIRE_YEAR = 2024


class RasterContext:
    """Inputs, grid and per-target frames of one raster run."""

    def __init__(self, spark: SparkSession, root: str, grid_name: str = GRID_NAME) -> None:
        self.spark = spark
        self.inputs = Inputs(spark, root)
        self.grid = raster.read_grid(self.inputs.grids, grid_name)
        self.frames = raster.target_frames(self.inputs.borders, self.grid)
        self.stored_runs: DataFrame | None = None

    def layer_runs(self) -> DataFrame:
        """Runs of every painted feature or border row, with layer, uid, priority, year.

        Once :meth:`store_layer_runs` ran, the stored runs are used instead of
        rasterizing again.
        """
        if self.stored_runs is not None:
            return self.stored_runs
        burn = layers.burn_rows(self.inputs.features, self.inputs.borders)
        return raster.rasterize(burn, self.frames, self.grid, keep=["layer", "uid", "priority", "year"])

    def store_layer_runs(self, path: str) -> DataFrame:
        """Rasterize once, store the runs under ``path`` and use them from now on."""
        self.layer_runs().write.mode("overwrite").parquet(path)
        self.stored_runs = self.spark.read.parquet(path)
        return self.stored_runs

    def main_maps(self) -> DataFrame:
        return raster.class_map(self.layer_runs())

    def marco_maps(self, max_year: int | None = None) -> DataFrame:
        return raster.class_map(self.layer_runs(), include_marco=True, max_year=max_year)

    def reference_year_maps(self, year: int = REFERENCE_YEAR) -> DataFrame:
        return raster.class_map(self.layer_runs(), max_year=year)

    def cutoff_maps(self, max_year: int | None = None) -> DataFrame:
        return raster.map_algebra(self.marco_maps(max_year), raster.cutoff_2020_expr(F.col("value")))


# ------------------------------------------------------------ layers ----

def encode_classes(spark: SparkSession, root: str) -> DataFrame:
    """Class code, class name and year of every painted feature or border row."""
    inp = Inputs(spark, root)
    return layers.encode_classes(inp.features, inp.borders)


def assign_layer_roles(spark: SparkSession, root: str) -> DataFrame:
    """Each target's painted layers present in the data, with role and priority."""
    inp = Inputs(spark, root)
    return layers.assign_layer_roles(inp.features, inp.borders)


def missing_layers(spark: SparkSession, root: str) -> DataFrame:
    """Painted layers a target expects but has no rows for."""
    inp = Inputs(spark, root)
    return layers.missing_layers(inp.features, inp.borders)


def layer_extent(spark: SparkSession, root: str) -> DataFrame:
    """Bounding box of each target's border layer."""
    return raster.layer_extent(Inputs(spark, root).borders)


def snap_extents(spark: SparkSession, root: str) -> DataFrame:
    """Each target's extent snapped to the grid, with its cell bounds."""
    ctx = RasterContext(spark, root)
    return raster.snap_extents(raster.layer_extent(ctx.inputs.borders), ctx.grid)


# ------------------------------------------------------------- maps ----

def rasterize(spark: SparkSession, root: str) -> DataFrame:
    """Runs of cells covered by each encoded feature or border row."""
    ctx = RasterContext(spark, root)
    burn = layers.burn_rows(ctx.inputs.features, ctx.inputs.borders)
    return raster.rasterize(burn, ctx.frames, ctx.grid, keep=["layer", "uid"]).select(
        "target", "layer", "uid", "row", "col_start", "col_end", "value"
    )


def overlay_layers(spark: SparkSession, root: str) -> DataFrame:
    """Each target's main class map (no cut-off layers, no year filter)."""
    return RasterContext(spark, root).main_maps()


def marco_overlay(spark: SparkSession, root: str) -> DataFrame:
    """Each target's map with the 2020 cut-off layers beneath the others."""
    return RasterContext(spark, root).marco_maps()


def reference_year_map(spark: SparkSession, root: str, year: int = REFERENCE_YEAR) -> DataFrame:
    """Each target's main map as of ``year``: later features drop before overlay."""
    return RasterContext(spark, root).reference_year_maps(year)


def store_raster(spark: SparkSession, root: str) -> DataFrame:
    """Store every target's main map with grid, extent and nodata; return the maps read back."""
    ctx = RasterContext(spark, root)
    path = run_folder(spark, "raster") + "/biome_main"
    raster_store.store_raster(ctx.main_maps(), ctx.frames, ctx.grid, raster.MAIN_NODATA, path)
    return raster_store.read_raster(spark, path)


def biome_maps_path(folder: str, product: str = "main", year: int = REFERENCE_YEAR) -> str:
    """Where the biome maps lie from which a national map is put together."""
    return f"{folder}/biome_{product}_{year}"


def national_maps(ctx: RasterContext, product: str, folder: str, year: int = REFERENCE_YEAR) -> DataFrame:
    """National mosaic of ``product`` ('main' or 'marco') at ``year``, built from stored biome maps.

    Biome maps that aren't there yet are stored under ``folder`` first. All are read
    back and overlaid in mosaic order, and the national map is stored as well.
    """
    spark = ctx.spark
    biome_path = biome_maps_path(folder, product, year)
    national_path = f"{folder}/national_{product}_{year}"
    missing = missing_maps(spark, biome_path)
    if missing:
        if product == "main":
            maps = ctx.reference_year_maps(year)
        elif product == "marco":
            maps = ctx.cutoff_maps(max_year=year)
        else:
            raise ValueError(f"unknown product {product!r}")
        maps = maps.filter(F.col("target").isin(*missing))
        raster_store.store_raster(maps, ctx.frames, ctx.grid, raster.MAIN_NODATA, biome_path)
    stored = raster_store.read_raster(spark, biome_path, list(MOSAIC_ORDER))
    national = raster.mosaic(stored, MOSAIC_ORDER, NATIONAL_TARGET)
    raster_store.store_raster(national, national_frame(ctx), ctx.grid, raster.MAIN_NODATA, national_path)
    return raster_store.read_raster(spark, national_path)


def national_frame(ctx: RasterContext) -> DataFrame:
    """Cell bounds of the national map: the union of the mosaic targets' frames."""
    return ctx.frames.filter(F.col("target").isin(*MOSAIC_ORDER)).agg(
        F.min("col_min").alias("col_min"), F.max("col_max").alias("col_max"),
        F.min("row_min").alias("row_min"), F.max("row_max").alias("row_max"),
    ).withColumn("target", F.lit(NATIONAL_TARGET))


def missing_maps(spark: SparkSession, path: str) -> list[str]:
    """Targets of the national map without a stored map under ``path``."""
    folders = {target: spark._jvm.org.apache.hadoop.fs.Path(f"{path}/target={target}") for target in MOSAIC_ORDER}
    conf = spark._jsc.hadoopConfiguration()
    return [target for target, folder in folders.items() if not folder.getFileSystem(conf).exists(folder)]


def national_mosaic(spark: SparkSession, root: str, product: str = "main", folder: str | None = None) -> DataFrame:
    """National map: reference-year biome maps overlaid in mosaic order, last on top.

    Biome maps already stored under ``folder`` are used as they are; without a folder
    they are made anew.
    """
    ctx = RasterContext(spark, root)
    return national_maps(ctx, product, folder or run_folder(spark, "national"))


def _national_main(spark: SparkSession, root: str) -> tuple[RasterContext, DataFrame]:
    ctx = RasterContext(spark, root)
    return ctx, national_maps(ctx, "main", run_folder(spark, "national"))


def map_algebra(spark: SparkSession, root: str) -> DataFrame:
    """Cleared-area mask of each target's main map: classes 0-90 become 1, the rest nodata.

    Shows the general per-cell step: any Column over ``value`` can be evaluated
    once per run; nodata cells stay absent.
    """
    maps = RasterContext(spark, root).main_maps()
    v = F.col("value")
    return raster.map_algebra(maps, F.when(v.between(0, 90), F.lit(1)))


def merge_native_vegetation(spark: SparkSession, root: str) -> DataFrame:
    """National main map with class 101 merged into 100."""
    _, national = _national_main(spark, root)
    return raster.map_algebra(national, raster.merge_native_vegetation_expr(F.col("value")))


def cutoff_2020_map(spark: SparkSession, root: str) -> DataFrame:
    """Cut-off maps of every target plus the national cut-off mosaic ('br')."""
    ctx = RasterContext(spark, root)
    folder = run_folder(spark, "national")
    ctx.store_layer_runs(f"{folder}/layer_runs")
    per_target = ctx.cutoff_maps()
    national = national_maps(ctx, "marco", folder)
    return per_target.unionByName(national)


def fire_base_map(spark: SparkSession, root: str) -> DataFrame:
    """Fire-monitoring base map of the national main mosaic."""
    _, national = _national_main(spark, root)
    return raster.map_algebra(national, raster.fire_base_expr(F.col("value")), nodata=raster.FIRE_NODATA)


def fire_consolidated(spark: SparkSession, root: str, year: int = FIRE_YEAR) -> DataFrame:
    """Mask (10) of clearing up to ``year`` − 2003 and of residual clearing."""
    _, national = _national_main(spark, root)
    return raster.map_algebra(
        national, raster.fire_consolidated_expr(F.col("value"), year), nodata=raster.FIRE_NODATA
    )


def fire_recent(spark: SparkSession, root: str, year: int = FIRE_YEAR) -> DataFrame:
    """Mask (15) of yearly clearing after ``year`` − 2003."""
    _, national = _national_main(spark, root)
    return raster.map_algebra(national, raster.fire_recent_expr(F.col("value"), year), nodata=raster.FIRE_NODATA)


# ----------------------------------------------------------- reports ----

def biome_class_area(spark: SparkSession, root: str) -> DataFrame:
    """km² per class of each target's base-year main map."""
    ctx = RasterContext(spark, root)
    return raster.area_report(ctx.main_maps(), ctx.grid)


def reference_year_area_report(spark: SparkSession, root: str, year: int = REFERENCE_YEAR) -> DataFrame:
    """km² per class of each target's map at the reference year."""
    ctx = RasterContext(spark, root)
    return raster.area_report(ctx.reference_year_maps(year), ctx.grid)


def marco_area_report(spark: SparkSession, root: str) -> DataFrame:
    """km² per class of each target's 2020 cut-off map."""
    ctx = RasterContext(spark, root)
    return raster.area_report(ctx.cutoff_maps(), ctx.grid)


def area_report(spark: SparkSession, root: str) -> DataFrame:
    """km² per class of the national map after merging native vegetation, smallest
    cell count first (a handful of rows: one per class)."""
    ctx, national = _national_main(spark, root)
    merged = raster.map_algebra(national, raster.merge_native_vegetation_expr(F.col("value")))
    return raster.area_report(merged, ctx.grid).orderBy("cells", "value")


def national_marco_area_report(spark: SparkSession, root: str) -> DataFrame:
    """km² per class of the national 2020 cut-off mosaic."""
    ctx = RasterContext(spark, root)
    national = national_maps(ctx, "marco", run_folder(spark, "national"))
    return raster.area_report(national, ctx.grid)


def yearly_deforestation_area(spark: SparkSession, root: str) -> DataFrame:
    """Mapped clearing per target, kind and year from the base-year maps."""
    ctx = RasterContext(spark, root)
    return raster.yearly_area(ctx.main_maps(), ctx.grid)


# SQL statements of the same results over the input tables, used as an
# independent check of the DataFrame plans. The painted-layer table is written
# out as VALUES rows from the same registry the plans broadcast.
def _registry_values() -> str:
    from cobertura.functions.targets import painted_layers

    return ", ".join(f"('{t}', '{lay}', '{role}', {prio})" for t, lay, role, prio in painted_layers())


_TARGET_SQL = (
    "CASE WHEN biome = 'amazonia' AND layer = 'amazon_biome_border' THEN 'amazonia' "
    "WHEN biome = 'amazonia' AND NOT ends_with(layer, '_biome') THEN 'amazonia_legal' ELSE biome END"
)

_PRESENT_SQL = f"""
  SELECT DISTINCT {_TARGET_SQL} AS target, layer FROM features
  UNION
  SELECT DISTINCT {_TARGET_SQL} AS target, layer FROM borders
"""

ASSIGN_LAYER_ROLES_SQL = f"""
WITH registry(target, layer, role, priority) AS (VALUES {_registry_values()}),
present AS ({_PRESENT_SQL})
SELECT r.target, r.layer, r.role, r.priority FROM registry r JOIN present p USING (target, layer)
"""

MISSING_LAYERS_SQL = f"""
WITH registry(target, layer, role, priority) AS (VALUES {_registry_values()}),
present AS ({_PRESENT_SQL})
SELECT r.target, r.layer, r.role FROM registry r ANTI JOIN present p USING (target, layer)
"""

ENCODE_CLASSES_SQL = f"""
WITH registry(target, layer, role, priority) AS (VALUES {_registry_values()}),
rows AS (
  SELECT {_TARGET_SQL} AS target, layer, uid, class_name FROM features
  UNION ALL
  SELECT {_TARGET_SQL} AS target, layer, 0 AS uid, NULL AS class_name FROM borders
),
painted AS (
  SELECT r.*, split_part(r.layer, '_', 1) AS tok,
         regexp_matches(r.class_name, '[0-9]{{4}}$') AS dated_ok
  FROM rows r SEMI JOIN registry g USING (target, layer)
),
coded AS (
  SELECT target, layer, uid,
    CASE WHEN tok IN ('accumulated', 'yearly') AND dated_ok THEN CAST(right(class_name, 2) AS INTEGER)
         WHEN tok = 'residual' AND dated_ok THEN CAST(right(class_name, 2) AS INTEGER) + 40
         WHEN tok IN ('accumulated', 'yearly', 'residual') THEN NULL
         WHEN tok = 'hydrography' THEN 91 WHEN tok = 'cloud' THEN 99 WHEN tok = 'no' THEN 101
         WHEN tok = 'marco' THEN 200 WHEN tok IN ('biome', 'amazon', 'brazilian') THEN 100 ELSE 255 END
      AS class_number,
    CASE WHEN tok IN ('accumulated', 'yearly', 'residual') THEN class_name
         WHEN tok = 'hydrography' THEN 'Hidrografia' WHEN tok = 'cloud' THEN 'Nuvem'
         WHEN tok = 'no' THEN 'Vegetação nativa não florestal' WHEN tok = 'marco' THEN 'Marco EU'
         WHEN tok IN ('biome', 'amazon', 'brazilian') THEN 'Vegetação nativa' ELSE 'no data' END AS class_name,
    CASE WHEN tok IN ('accumulated', 'yearly', 'residual') AND dated_ok THEN CAST(right(class_name, 4) AS INTEGER)
         WHEN tok IN ('accumulated', 'yearly', 'residual') THEN NULL
         WHEN tok = 'marco' THEN 2020 ELSE 2000 END AS year
  FROM painted
)
SELECT target, layer, uid, CAST(class_number AS SMALLINT) AS class_number, class_name, year
FROM coded WHERE class_number IS NOT NULL
"""


# ------------------------------------------------------------ whole jobs ----

def _report(runs: DataFrame, grid: raster.Grid, product: str) -> DataFrame:
    return raster.area_report(runs, grid).select(F.lit(product).alias("product"), "*")


def national_products(ctx: RasterContext, folder: str, year: int = REFERENCE_YEAR) -> DataFrame:
    """National main and cut-off mosaics, the merged map, fire maps and their reports.

    Every map is stored under ``folder``; returns km² per class of each product.
    """
    spark = ctx.spark
    main = national_maps(ctx, "main", folder, year)
    marco = national_maps(ctx, "marco", folder, year)
    merged = raster.map_algebra(main, raster.merge_native_vegetation_expr(F.col("value")))
    v = F.col("value")
    fire = {
        "fire_base": raster.map_algebra(main, raster.fire_base_expr(v), nodata=raster.FIRE_NODATA),
        "fire_consolidated": raster.map_algebra(main, raster.fire_consolidated_expr(v, FIRE_YEAR),
                                                nodata=raster.FIRE_NODATA),
        "fire_recent": raster.map_algebra(main, raster.fire_recent_expr(v, FIRE_YEAR), nodata=raster.FIRE_NODATA),
    }
    frames = national_frame(ctx)
    raster_store.store_raster(merged, frames, ctx.grid, raster.MAIN_NODATA, f"{folder}/national_merged_{year}")
    for name, runs in fire.items():
        raster_store.store_raster(runs, frames, ctx.grid, raster.FIRE_NODATA, f"{folder}/{name}_{year}")
    reports = [
        _report(raster_store.read_raster(spark, f"{folder}/national_merged_{year}"), ctx.grid, "national"),
        _report(marco, ctx.grid, "national_marco"),
    ]
    reports += [_report(raster_store.read_raster(spark, f"{folder}/{name}_{year}"), ctx.grid, name) for name in fire]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def national_release(spark: SparkSession, root: str) -> DataFrame:
    """National products: mosaics at the reference year, merged map, cut-off mosaic,
    fire maps and national legends, all stored; returns km² per class and product."""
    from cobertura.plans.legend_queries import write_national_legends

    ctx = RasterContext(spark, root)
    folder = run_folder(spark, "national")
    ctx.store_layer_runs(f"{folder}/layer_runs")
    write_national_legends(spark, root, f"{folder}/legends")
    return national_products(ctx, folder)


def raster_release(spark: SparkSession, root: str) -> DataFrame:
    """The whole raster job: per-target main, cut-off and reference-year maps, the
    national products, legends and area reports, all stored; returns km² per class
    of every product and target."""
    from cobertura.plans.legend_queries import write_national_legends, write_target_legends

    ctx = RasterContext(spark, root)
    folder = run_folder(spark, "raster")
    runs = ctx.store_layer_runs(f"{folder}/layer_runs")
    main = raster.class_map(runs)
    cutoff = raster.map_algebra(raster.class_map(runs, include_marco=True), raster.cutoff_2020_expr(F.col("value")))
    reference = raster.class_map(runs, max_year=REFERENCE_YEAR)
    products = {"main": main, "marco": cutoff, f"main_{REFERENCE_YEAR}": reference}
    for name, maps in products.items():
        raster_store.store_raster(maps, ctx.frames, ctx.grid, raster.MAIN_NODATA, f"{folder}/biome_{name}")
    # The national mosaics start from the stored reference-year biome maps.
    ref_maps = raster_store.read_raster(spark, f"{folder}/biome_main_{REFERENCE_YEAR}", list(MOSAIC_ORDER))
    raster_store.store_raster(ref_maps, ctx.frames, ctx.grid, raster.MAIN_NODATA,
                              f"{folder}/national/biome_main_{REFERENCE_YEAR}")
    write_target_legends(spark, root, f"{folder}/legends")
    write_national_legends(spark, root, f"{folder}/legends")
    reports = [
        _report(raster_store.read_raster(spark, f"{folder}/biome_{name}"), ctx.grid, name) for name in products
    ]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out.unionByName(national_products(ctx, f"{folder}/national"))
