"""Boundary job queries: names, polygon extraction, de-duplication, municipality
models, validity, simplification, web normalization and the written outputs,
each a function of ``(spark, root)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cobertura.functions.clean_shapes import is_doubtful_geometry
from cobertura.functions.geometry import count_vertices
from cobertura.functions.simplify import simplify_polys
from cobertura.operators import boundaries as B
from cobertura.operators.layers import boundary_tables
from cobertura.operators.validity import invalid_geometries
from cobertura.session import run_folder
from cobertura.sources import sinks
from cobertura.sources.sinks import stored
from cobertura.sources.tables import Inputs
from cobertura.sources.wkb import decode_geometry, encode_multipolygon

SIMPLIFY_TOLERANCE = 0.0018
KINDS = ("municipality", "state", "ti", "uc")


def harmonize_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """Boundary rows with the common name column."""
    return B.harmonize_boundaries(Inputs(spark, root).boundaries).drop("geom")


def normalize_names(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned protected-area names."""
    return B.normalize_names(B.harmonize_boundaries(Inputs(spark, root).boundaries))


def extract_polygons(spark: SparkSession, root: str) -> DataFrame:
    """Each boundary row's polygon parts as one MultiPolygon."""
    return B.extract_polygons(Inputs(spark, root).boundaries)


def dedupe_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """Distinct state, ti and uc rows by name and polygon-only geometry."""
    return B.dedupe_boundaries(Inputs(spark, root).boundaries)


def municipality_state(spark: SparkSession, root: str) -> DataFrame:
    """Municipalities named with their state."""
    return B.municipality_state(Inputs(spark, root).boundaries)


def municipality_model(spark: SparkSession, root: str) -> DataFrame:
    """Distinct municipality rows with state-qualified names and polygon-only geometry."""
    return B.municipality_model(Inputs(spark, root).boundaries)


def normalize_for_web(spark: SparkSession, root: str) -> DataFrame:
    """Polygon-only boundary geometry rounded to 6 decimals and oriented for the web."""
    return B.normalize_for_web(Inputs(spark, root).boundaries.select("gid", "biome", "kind", "geom"))


def find_invalid_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """Boundary rows (by gid) whose polygon-only geometry is invalid, with the reason."""
    rows = stored(Inputs(spark, root).boundaries.select("gid", "biome", "kind", "geom")
                  .filter(is_doubtful_geometry(F.col("geom"))).dropDuplicates(["gid"]), "doubtful-shapes")
    bad = invalid_geometries(rows.select("gid", decode_geometry("geom")["polys"].alias("polys")), rid="gid")
    return rows.join(bad.withColumnRenamed("rid", "gid"), "gid").select("gid", "biome", "kind", "reason")


# ------------------------------------------------------- simplification ----

def simplify_rows(rows: DataFrame, tolerance: float = SIMPLIFY_TOLERANCE) -> DataFrame:
    """Simplify ``geom`` of each row alone; keep the input shape where the result is invalid.

    Adds n_vertices_in and n_vertices_out. Validity is checked for the input and
    the simplified shape with the same edge job; the input wins only where it
    was valid and the simplified shape is not.
    """
    keyed = rows.withColumn("rid", F.xxhash64(*rows.columns)).withColumn(
        "polys", decode_geometry("geom")["polys"]
    ).withColumn("simple", simplify_polys(F.col("polys"), tolerance))
    keyed = keyed.checkpoint() if _has_checkpoint_dir(rows.sparkSession) else keyed
    after = stored(invalid_geometries(keyed.select("rid", F.col("simple").alias("polys"))).select("rid"), "invalid-simplified")
    before = invalid_geometries(keyed.join(after, "rid", "left_semi").select("rid", "polys")).select("rid")
    # A stored table has a known size: if few shapes keep their input, they are broadcast.
    kept = stored(after.join(before, "rid", "left_anti").withColumn("keep_input", F.lit(True)), "unsimplified")
    flagged = keyed.join(kept, "rid", "left")
    chosen = F.when(F.col("keep_input"), F.col("polys")).otherwise(F.col("simple"))
    out_cols = [c for c in rows.columns if c != "geom"]
    return flagged.select(
        *out_cols,
        F.when(F.col("geom").isNotNull(), encode_multipolygon(chosen)).alias("geom"),
        count_vertices("polys").cast("int").alias("n_vertices_in"),
        count_vertices(chosen).cast("int").alias("n_vertices_out"),
    )


def _has_checkpoint_dir(spark: SparkSession) -> bool:
    return bool(spark.sparkContext.getCheckpointDir())


def simplify_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated boundaries simplified at 0.0018 degrees, each shape alone."""
    rows = B.dedupe_boundaries(Inputs(spark, root).boundaries)
    return simplify_rows(rows).select("biome", "kind", "name", "geom", "n_vertices_in", "n_vertices_out")


# -------------------------------------------------------------- outputs ----

def web_rows(boundaries: DataFrame, fix_names: bool = True) -> DataFrame:
    """Rows for the web files: deduplicated state/ti/uc, plain-named municipalities,
    simplified and normalized."""
    plain = B.dedupe_boundaries(boundaries, kinds=KINDS, fix_names=fix_names)
    simple = simplify_rows(plain).select("biome", "kind", "name", "geom")
    return B.normalize_for_web(simple)


def feature_json() -> Column:
    """One GeoJSON Feature per row, with the single property ``name``."""
    def ring(r: Column) -> Column:
        return F.transform(r, lambda p: F.array(p["x"], p["y"]))

    coords = F.transform(F.col("polys"), lambda poly: F.transform(poly, ring))
    geometry = F.struct(F.lit("MultiPolygon").alias("type"), coords.alias("coordinates"))
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.col("name").alias("name")).alias("properties"),
        F.when(F.col("polys").isNotNull(), geometry).alias("geometry"),
    )
    return F.to_json(feature, {"ignoreNullFields": "false"})


def write_geojson(rows: DataFrame, path: str) -> None:
    """One FeatureCollection file per (biome, kind): header, features, footer lines.

    Rows of one collection go to one task (a file is written by one writer);
    they stream through it in order and are never gathered in memory.
    """
    feats = rows.select("biome", "kind", feature_json().alias("json"),
                        F.xxhash64("name", "geom").alias("k"))
    w = F.row_number().over(Window.partitionBy("biome", "kind").orderBy("k", "json"))
    body = feats.withColumn("n", w).select(
        "biome", "kind", "n",
        F.when(F.col("n") == 1, F.col("json")).otherwise(F.concat(F.lit(","), F.col("json"))).alias("value"),
    )
    groups = rows.select("biome", "kind").distinct()
    header = groups.select("biome", "kind", F.lit(0).cast("int").alias("n"),
                           F.lit('{"type":"FeatureCollection","features":[').alias("value"))
    footer = groups.select("biome", "kind", F.lit(2**31 - 1).cast("int").alias("n"), F.lit("]}").alias("value"))
    lines = header.unionByName(body.withColumn("n", F.col("n").cast("int"))).unionByName(footer)
    (
        lines.repartition("biome", "kind")
        .sortWithinPartitions("biome", "kind", "n")
        .select("value", "biome", "kind")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("biome", "kind")
        .text(path)
    )


def export_geojson_to(boundaries: DataFrame, folder: str, fix_names: bool = True) -> DataFrame:
    """Write the web files under ``folder``; features per (biome, kind) file."""
    spark = boundaries.sparkSession
    rows = web_rows(boundaries, fix_names).withColumn("polys", decode_geometry("geom")["polys"])
    rows = rows.checkpoint() if _has_checkpoint_dir(spark) else rows
    path = f"{folder}/geojson"
    write_geojson(rows, path)
    back = spark.read.schema("value string, biome string, kind string").text(path)
    return back.filter(~F.col("value").startswith("{\"type\":\"FeatureCollection\"") & (F.col("value") != "]}")) \
        .groupBy("biome", "kind").agg(F.count(F.lit(1)).alias("features"))


def export_geojson(spark: SparkSession, root: str) -> DataFrame:
    """Write one GeoJSON FeatureCollection per biome and kind; count features per file."""
    return export_geojson_to(Inputs(spark, root).boundaries, run_folder(spark, "boundary"))


def municipality_geojson(spark: SparkSession, root: str) -> DataFrame:
    """Municipalities with state-qualified names, simplified and normalized, as web files."""
    model = B.municipality_model(Inputs(spark, root).boundaries)
    simple = simplify_rows(model.withColumn("kind", F.lit("municipality_state")))
    rows = B.normalize_for_web(simple.select("biome", "kind", "name", "geom"))
    rows = rows.withColumn("polys", decode_geometry("geom")["polys"])
    path = run_folder(spark, "boundary") + "/municipality_geojson"
    write_geojson(rows, path)
    back = spark.read.schema("value string, biome string, kind string").text(path)
    return back.filter(~F.col("value").startswith("{\"type\":\"FeatureCollection\"") & (F.col("value") != "]}")) \
        .select("biome", F.regexp_replace("value", "^,", "").alias("feature"))


def published_tables(boundaries: DataFrame, fix_names: bool = True) -> DataFrame:
    """(biome, kind, name, codibge, geom): deduplicated state/ti/uc plus the municipality model."""
    others = B.dedupe_boundaries(boundaries, fix_names=fix_names).withColumn("codibge", F.lit(None).cast("string"))
    mun = B.municipality_model(boundaries).withColumn("kind", F.lit("municipality"))
    return others.select("biome", "kind", "name", "codibge", "geom").unionByName(
        mun.select("biome", "kind", "name", "codibge", "geom")
    )


def export_boundary_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write name and geometry (and codibge for municipalities) per biome and kind; count rows."""
    return export_boundary_tables_to(Inputs(spark, root).boundaries, run_folder(spark, "boundary") + "/tables")


def export_boundary_tables_to(boundaries: DataFrame, path: str) -> DataFrame:
    """Write the tables below ``path``; only municipality tables have a ``codibge`` column."""
    spark, tables = boundaries.sparkSession, published_tables(boundaries)
    is_municipality = F.col("kind") == "municipality"
    counts = []
    for folder, rows in (("municipality", tables.filter(is_municipality)),
                         ("other", tables.filter(~is_municipality).drop("codibge"))):
        sinks.write_outputs(rows, f"{path}/{folder}", ["biome", "kind"])
        last = [rows.schema[c] for c in ("biome", "kind")]
        schema = T.StructType([f for f in rows.schema.fields if f.name not in ("biome", "kind")] + last)
        counts.append(sinks.read_outputs(spark, f"{path}/{folder}", schema).groupBy("biome", "kind").agg(F.count(F.lit(1)).alias("rows")))
    return counts[0].unionByName(counts[1])


def publish_table(spark: SparkSession, root: str) -> DataFrame:
    """Materialize cleaned tables, expose views ``<biome>_<kind>``, drop the staging copy."""
    from cobertura.sources.catalog import publish_views

    boundaries = Inputs(spark, root).boundaries
    tables = published_tables(boundaries)
    return publish_views(spark, tables, run_folder(spark, "boundary"), present=boundaries)


def boundary_release(spark: SparkSession, root: str, fix_names: bool = True, fix_geom: bool = False) -> DataFrame:
    """Whole boundary job: tables, views and web files; returns features per web file.

    ``fix_names`` cleans protected-area names (on by default); ``fix_geom``
    repairs invalid shapes first, so every later step and file sees the
    repaired geometry (off by default).
    """
    from cobertura.plans.geometry_queries import repaired_features
    from cobertura.sources.catalog import publish_views

    inp = Inputs(spark, root)
    # Only the boundary tables the catalog lists for each schema are released
    # (a short list: schemas x kinds, so it is broadcast).
    listed = boundary_tables(inp.layer_catalog)
    boundaries = inp.boundaries.join(F.broadcast(listed), ["biome", "kind"], "left_semi")
    if fix_geom:
        boundaries = repaired_features(boundaries, key=("gid",)).drop("reason_before", "reason_after")
    folder = run_folder(spark, "boundary")
    publish_views(spark, published_tables(boundaries, fix_names), folder, present=boundaries)
    return export_geojson_to(boundaries, folder, fix_names)


# SQL statements of the same results over the input tables, used as an
# independent check of the DataFrame plans.
HARMONIZE_BOUNDARIES_SQL = """
SELECT gid, biome, kind, coalesce(nome, terrai_nom, sprclasse) AS nome, geocodigo FROM boundaries
"""

MUNICIPALITY_STATE_SQL = """
WITH h AS (SELECT biome, kind, coalesce(nome, terrai_nom, sprclasse) AS nome, geocodigo FROM boundaries)
SELECT m.biome, m.nome || '_' || s.nome AS name, m.geocodigo AS cod
FROM h m JOIN h s
  ON m.biome = s.biome AND substring(m.geocodigo, 1, 2) = s.geocodigo
WHERE m.kind = 'municipality' AND s.kind = 'state'
"""
