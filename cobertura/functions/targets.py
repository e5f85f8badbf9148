"""Targets (release regions), their painted layers and fixed per-target settings.

A *target* is the region a product is made for. Most are a biome database; the
``amazonia`` database holds two targets: names ending ``_biome`` are the Amazon
biome, the others the legal Amazon (``amazonia_legal``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Targets of the raster products, and the biome database each one reads.
TARGETS = ("amazonia", "amazonia_legal", "caatinga", "cerrado", "mata_atlantica", "pampa", "pantanal")
AMAZON_TARGETS = ("amazonia", "amazonia_legal")
TARGET_DATABASE = {t: ("amazonia" if t in AMAZON_TARGETS else t) for t in TARGETS}

# Data year of each target's base map.
BASE_YEAR = {
    "pampa": 2024,
    "caatinga": 2024,
    "mata_atlantica": 2024,
    "pantanal": 2025,
    "cerrado": 2025,
    "amazonia": 2025,
    "amazonia_legal": 2025,
}
REFERENCE_YEAR = 2024
CUTOFF_YEAR = 2020

# National mosaic order, bottom to top; amazonia_legal never takes part.
MOSAIC_ORDER = ("pampa", "caatinga", "pantanal", "mata_atlantica", "cerrado", "amazonia")
NATIONAL_TARGET = "br"

# Targets whose native-vegetation label gains the word "florestal".
FORESTED_LABEL_TARGETS = ("pantanal", "mata_atlantica", "amazonia", "amazonia_legal")

# PostGIS bookkeeping tables listed by a catalog, never layers.
SYSTEM_TABLES = ("spatial_ref_sys", "geometry_columns", "geography_columns")

# Layer name prefixes of dated layers, whose class name ends in a year.
DATED_PREFIXES = ("accumulated", "residual", "yearly", "marco_eu_deforestation")


def target_of(biome: Column | str = "biome", layer: Column | str = "layer") -> Column:
    """Target of a feature or border row from its database and table name."""
    b = F.col(biome) if isinstance(biome, str) else biome
    lay = F.col(layer) if isinstance(layer, str) else layer
    return (
        F.when((b == "amazonia") & (lay == "amazon_biome_border"), F.lit("amazonia"))
        .when((b == "amazonia") & ~lay.endswith("_biome"), F.lit("amazonia_legal"))
        .otherwise(b)
    )


def main_bundle(target: Column | str = "target") -> Column:
    t = F.col(target) if isinstance(target, str) else target
    return F.when(t == "amazonia_legal", F.lit("amazonia_legal")).otherwise(F.concat(t, F.lit("_nb")))


def starts_with_any(col: Column, prefixes) -> Column:
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | col.startswith(p)
    return cond


def painted_layers() -> list[tuple[str, str, str, int]]:
    """(target, layer, role, priority) of every layer a target's map paints.

    Higher priority paints over lower. Cloud layers and the small-polygon
    layers are never painted.
    """
    rows: list[tuple[str, str, str, int]] = []
    for target in TARGETS:
        amazon = target in AMAZON_TARGETS
        if target == "amazonia":
            border = "amazon_biome_border"
        elif target == "amazonia_legal":
            border = "brazilian_legal_amazon"
        else:
            border = "biome_border"
        rows.append((target, border, "border", 0))
        roles = [("marco_eu_deforestation", 1)]
        if amazon:
            roles.append(("no_forest", 2))
        roles.append(("hydrography", 3))
        roles.append(("accumulated_deforestation_2007" if amazon else "accumulated_deforestation_2000", 4))
        roles += [("yearly_deforestation", 5), ("residual", 6)]
        if target == "amazonia":
            roles += [
                ("marco_eu_deforestation_nf", 7),
                ("hydrography_nf", 8),
                ("accumulated_deforestation_2000_nf", 9),
                ("yearly_deforestation_nf", 10),
                ("residual_nf", 11),
            ]
        suffix = "_biome" if target == "amazonia" else ""
        rows += [(target, role + suffix, role, prio) for role, prio in roles]
    return rows


REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("target", T.StringType(), False),
        T.StructField("layer", T.StringType(), False),
        T.StructField("role", T.StringType(), False),
        T.StructField("priority", T.IntegerType(), False),
    ]
)


def layer_registry(spark: SparkSession) -> DataFrame:
    """The painted-layer table as a DataFrame (a few dozen rows: safe to broadcast)."""
    return spark.createDataFrame(painted_layers(), REGISTRY_SCHEMA)


def base_year_col(target: Column | str = "target") -> Column:
    t = F.col(target) if isinstance(target, str) else target
    expr = None
    for name, year in BASE_YEAR.items():
        expr = F.when(t == name, F.lit(year)) if expr is None else expr.when(t == name, F.lit(year))
    return expr.otherwise(F.lit(None).cast("int"))
