"""Boundary-table steps: common name column, protected-area name cleaning,
polygon extraction, de-duplication, municipality/state joins and web geometry.

Boundary rows carry WKB geometry. Geometry work decodes once into nested arrays
(:mod:`cobertura.sources.wkb`) and uses built-in higher-order functions; the
result is encoded back to MultiPolygon WKB so rows stay comparable (``distinct``
on bytes) and writable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobertura.functions.geometry import orient_polys, round_polys
from cobertura.sources.wkb import decode_geometry, encode_multipolygon, polygons_only

# Literal replacements applied, in this order and case-sensitively, after title
# case: long protected-area designations become their abbreviations.
NAME_ABBREVIATIONS = (
    ("Área De Proteção Ambiental", "APA"),
    ("Rppn", "RPPN"),
    ("Reserva Particular Do Patrimônio Natural", "RPPN"),
)
# Portuguese particles written in lower case when they stand between spaces.
LOWER_PARTICLES = ("Da", "Das", "De", "Do", "Dos", "A", "As", "E", "O", "Os")

# Runs of letters-or-digits and runs of anything else (combining marks included).
_TOKEN = r"([\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+)"

KINDS_DEDUPED = ("state", "ti", "uc")


def harmonize_boundaries(boundaries: DataFrame) -> DataFrame:
    """``nome`` from the first non-null of nome, terrai_nom, sprclasse, verbatim."""
    return boundaries.select(
        "gid", "biome", "kind",
        F.coalesce("nome", "terrai_nom", "sprclasse").alias("nome"),
        "geocodigo", "geom",
    )


def title_case(col: Column) -> Column:
    """Upper-case the first character of each letter-or-digit run, lower-case the rest.

    Unlike ``initcap``, a word starts after any character that is not a letter
    or digit (``Guapi-Mirim``, ``(Rppn)``).
    """
    tokens = F.regexp_extract_all(col, F.lit(_TOKEN), 1)
    cased = F.transform(tokens, lambda t: F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30))))
    return F.when(col.isNotNull(), F.array_join(cased, ""))


def clean_uc_name(col: Column) -> Column:
    """Title case, then fixed abbreviations, then lower-case particles between spaces."""
    out = title_case(col)
    for old, new in NAME_ABBREVIATIONS:
        out = F.replace(out, F.lit(old), F.lit(new))
    for word in LOWER_PARTICLES:
        out = F.replace(out, F.lit(f" {word} "), F.lit(f" {word.lower()} "))
    return out


def normalize_names(harmonized: DataFrame) -> DataFrame:
    """Cleaned names of protected areas (kind uc)."""
    return harmonized.filter(F.col("kind") == "uc").select("gid", "biome", clean_uc_name(F.col("nome")).alias("nome"))


def polygon_parts(geom: Column) -> Column:
    """Polygon parts of a WKB geometry as nested arrays; null for null or bad bytes."""
    return decode_geometry(geom)["polys"]


def extract_polygons(boundaries: DataFrame) -> DataFrame:
    """Each row's polygon parts as one MultiPolygon (empty when none), with their count."""
    dec = boundaries.select("gid", "biome", "kind", polygon_parts(F.col("geom")).alias("polys"))
    return dec.select(
        "gid", "biome", "kind",
        encode_multipolygon(F.col("polys")).alias("geom"),
        F.size("polys").cast("int").alias("n_polygons"),
    ).withColumn("n_polygons", F.when(F.col("geom").isNotNull(), F.col("n_polygons")))


def cleaned_names(boundaries: DataFrame, fix_names: bool = True) -> DataFrame:
    """Harmonized rows with ``name``: cleaned for uc (unless ``fix_names`` is off),
    verbatim otherwise."""
    h = harmonize_boundaries(boundaries)
    if not fix_names:
        return h.withColumn("name", F.col("nome"))
    name = F.when(F.col("kind") == "uc", clean_uc_name(F.col("nome"))).otherwise(F.col("nome"))
    return h.withColumn("name", name)


def dedupe_boundaries(boundaries: DataFrame, kinds=KINDS_DEDUPED, fix_names: bool = True) -> DataFrame:
    """Distinct (biome, kind, name, polygon-only geometry); not a dissolve."""
    rows = cleaned_names(boundaries, fix_names).filter(F.col("kind").isin(*kinds))
    polys = rows.select(
        "biome", "kind", "name", polygons_only("geom").alias("geom")
    )
    return polys.distinct()


def municipality_state(boundaries: DataFrame) -> DataFrame:
    """Municipalities named ``<municipality>_<state>`` by the first two code digits.

    States are a fixed, small table (27 per schema at most), so they are
    broadcast; municipalities are never shuffled for this join.
    """
    h = harmonize_boundaries(boundaries)
    mun = h.filter(F.col("kind") == "municipality").select(
        "biome", F.col("nome").alias("mun_nome"), F.col("geocodigo").alias("cod"),
        F.substring("geocodigo", 1, 2).alias("uf"),
    )
    states = h.filter(F.col("kind") == "state").select(
        "biome", F.col("geocodigo").alias("uf"), F.col("nome").alias("state_nome")
    )
    joined = mun.join(F.broadcast(states), ["biome", "uf"], "inner")
    return joined.select("biome", F.concat("mun_nome", F.lit("_"), "state_nome").alias("name"), "cod")


def municipality_model(boundaries: DataFrame) -> DataFrame:
    """Distinct (biome, name, codibge, polygon-only geometry) of municipalities.

    Names and shapes are each made distinct per code before the join, so a
    code repeated over many rows joins once per distinct name and shape. Shapes are
    shuffled by code and never broadcast: names are few, and would bring all shapes to one task.
    """
    names = municipality_state(boundaries).distinct()
    shapes = (
        boundaries.filter(F.col("kind") == "municipality")
        .select("biome", F.col("geocodigo").alias("cod"), "geom")
        .repartition("biome", "cod")
        .distinct()
        .select("biome", "cod", polygons_only("geom").alias("geom"))
    )
    return (
        names.join(shapes.hint("merge"), ["biome", "cod"], "inner")
        .select("biome", "name", F.col("cod").alias("codibge"), "geom")
        .distinct()
    )


def normalize_for_web(rows: DataFrame, geom: str = "geom") -> DataFrame:
    """Round coordinates to 6 decimals, then orient shells CCW and holes CW."""
    polys = polygon_parts(F.col(geom))
    return rows.withColumn(geom, encode_multipolygon(orient_polys(round_polys(polys, 6))))
