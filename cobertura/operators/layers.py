"""Feature-layer steps: targets, painted-layer roles, class codes, publication columns,
year handling, release routing and id renumbering.

All functions are DataFrame -> DataFrame. Small fixed tables (the painted-layer
registry, a few dozen rows) are broadcast; feature tables are never collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cobertura.functions.numeric import code_suffix, round_to_int, year_suffix
from cobertura.functions.targets import (
    CUTOFF_YEAR,
    DATED_PREFIXES,
    SYSTEM_TABLES,
    TARGET_DATABASE,
    layer_registry,
    painted_layers,
    main_bundle,
    starts_with_any,
    target_of,
)
from cobertura.session import ensure_checkpoint_dir

SUB_CLASS_LAYERS = ("yearly_deforestation", "yearly_deforestation_biome")

PUBLICATION_COLUMNS = (
    "target", "layer", "fid", "geom", "state", "path_row", "main_class", "class_name", "sub_class",
    "def_cloud", "julian_day", "image_date", "year", "area_km", "scene_id", "source", "satellite",
    "sensor", "uuid",
)


def with_target(df: DataFrame) -> DataFrame:
    return df.withColumn("target", target_of("biome", "layer"))


def is_dated_layer(layer: Column | str = "layer", prefixes=DATED_PREFIXES) -> Column:
    """Whether a layer's name starts with one of the dated-layer prefixes."""
    col = F.col(layer) if isinstance(layer, str) else layer
    return starts_with_any(col, prefixes)


# ---------------------------------------------------------------- roles ----

def present_layers(features: DataFrame, borders: DataFrame) -> DataFrame:
    """Distinct (target, layer) having at least one feature or border row."""
    feats = features.select(target_of("biome", "layer").alias("target"), "layer")
    bords = borders.select(target_of("biome", "layer").alias("target"), "layer")
    return feats.unionByName(bords).distinct()


def assign_layer_roles(features: DataFrame, borders: DataFrame) -> DataFrame:
    """Painted layers each target has, with role and paint priority."""
    spark = features.sparkSession
    registry = layer_registry(spark)
    present = present_layers(features, borders)
    return present.join(F.broadcast(registry), ["target", "layer"], "inner").select(
        "target", "layer", "role", "priority"
    )


def missing_layers(features: DataFrame, borders: DataFrame) -> DataFrame:
    """Painted layers a target expects but has no rows for (they are skipped)."""
    registry = layer_registry(features.sparkSession)
    present = present_layers(features, borders)
    return registry.join(present, ["target", "layer"], "left_anti").select("target", "layer", "role")


# ------------------------------------------------------------- encoding ----

def _encode(df: DataFrame) -> DataFrame:
    token = F.substring_index(F.col("layer"), "_", 1)
    dated_code = code_suffix("class_name")
    dated_year = year_suffix("class_name")
    fixed = {
        "hydrography": (91, "Hidrografia", 2000),
        "cloud": (99, "Nuvem", 2000),
        "no": (101, "Vegetação nativa não florestal", 2000),
        "marco": (200, "Marco EU", 2020),
        "biome": (100, "Vegetação nativa", 2000),
        "amazon": (100, "Vegetação nativa", 2000),
        "brazilian": (100, "Vegetação nativa", 2000),
    }
    number = (
        F.when(token.isin("accumulated", "yearly"), dated_code)
        .when(token == "residual", dated_code + 40)
    )
    name = F.when(token.isin("accumulated", "yearly", "residual"), F.col("class_name"))
    year = F.when(token.isin("accumulated", "yearly", "residual"), dated_year)
    for tok, (num, label, yr) in fixed.items():
        number = number.when(token == tok, F.lit(num))
        name = name.when(token == tok, F.lit(label))
        year = year.when(token == tok, F.lit(yr))
    number = number.otherwise(F.lit(255))
    name = name.otherwise(F.lit("no data"))
    year = year.otherwise(F.lit(2000))
    return (
        df.withColumn("class_number", number.cast("short"))
        .withColumn("class_name", name)
        .withColumn("year", year.cast("int"))
        .filter(F.col("class_number").isNotNull() & F.col("year").isNotNull())
    )


def burn_rows(features: DataFrame, borders: DataFrame, roles: DataFrame | None = None,
              keep_geom: bool = True) -> DataFrame:
    """Feature and border rows of painted layers with target, priority and class code.

    Columns: target, layer, uid, priority, class_number, class_name, year[, geom].
    """
    if roles is None:
        roles = layer_registry(features.sparkSession).select("target", "layer", "priority")
    else:
        roles = roles.select("target", "layer", "priority")
    extra = ["geom"] if keep_geom else []
    # Painted layer names are a short fixed list: filtering on them lets the
    # scan skip row groups of other layers (cloud, small polygons, ...).
    painted = sorted({layer for _, layer, _, _ in painted_layers()})
    features = features.filter(F.col("layer").isin(*painted))
    feats = features.select(
        target_of("biome", "layer").alias("target"), "layer", "uid", "class_name", *extra
    )
    bords = borders.select(
        target_of("biome", "layer").alias("target"),
        "layer",
        F.lit(0).cast("long").alias("uid"),
        F.lit(None).cast("string").alias("class_name"),
        *extra,
    )
    rows = feats.unionByName(bords).join(F.broadcast(roles), ["target", "layer"], "inner")
    return _encode(rows).select(
        "target", "layer", "uid", "priority", "class_number", "class_name", "year", *extra
    )


def encode_classes(features: DataFrame, borders: DataFrame) -> DataFrame:
    """Class code, class name and year of every painted feature or border row."""
    return burn_rows(features, borders, keep_geom=False).select(
        "target", "layer", "uid", "class_number", "class_name", "year"
    )


# ---------------------------------------------------------- publication ----

def publication_schema(features: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Fixed publication columns and types; integers rounded half away from zero.

    Columns named in ``extra`` are carried in front (routing columns, say).
    """
    target = target_of("biome", "layer")
    sub_class = F.when(
        target.isin("amazonia", "amazonia_legal") & F.col("layer").isin(*SUB_CLASS_LAYERS),
        F.col("sub_class"),
    ).otherwise(F.lit(None).cast("string"))
    return features.select(
        *(extra or []),
        target.alias("target"),
        "layer",
        F.col("uid").alias("fid"),
        "geom",
        "state",
        "path_row",
        "main_class",
        "class_name",
        sub_class.alias("sub_class"),
        "def_cloud",
        round_to_int("julian_day").alias("julian_day"),
        "image_date",
        round_to_int("year").alias("year"),
        "area_km",
        round_to_int("scene_id").alias("scene_id"),
        "source",
        "satellite",
        "sensor",
        "uuid",
    )


def derive_year(features: DataFrame, prefixes=DATED_PREFIXES) -> DataFrame:
    """Year from the class-name suffix in layers starting with ``prefixes``; other
    layers keep theirs, rounded."""
    year = F.when(is_dated_layer("layer", prefixes), year_suffix(F.upper("class_name"))).otherwise(
        round_to_int("year")
    )
    return features.select("biome", "layer", "uid", "class_name", year.cast("int").alias("year"))


def with_derived_year(features: DataFrame, prefixes=DATED_PREFIXES) -> DataFrame:
    """Features with ``year`` reset from the class-name suffix in layers starting with
    ``prefixes`` (as a double, the stored type); other layers keep theirs."""
    derived = year_suffix(F.upper("class_name")).cast("double")
    return features.withColumn("year", F.when(is_dated_layer("layer", prefixes), derived).otherwise(F.col("year")))


def class_suffix_rejects(features: DataFrame) -> DataFrame:
    """Dated-layer rows whose class name has no usable year suffix, with the reason."""
    reason = F.when(F.col("class_name").isNull(), F.lit("null_class")).when(
        ~F.col("class_name").rlike("[0-9]{4}\\z"), F.lit("bad_suffix")
    )
    return (
        features.filter(is_dated_layer("layer"))
        .select("biome", "layer", "uid", "class_name", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def year_cutoff(features: DataFrame, cutoff: int = CUTOFF_YEAR) -> DataFrame:
    """Rows whose stored year, rounded, is at most ``cutoff`` (null years drop)."""
    return features.select("biome", "layer", "uid", "year").filter(round_to_int("year") <= F.lit(cutoff))


def route_release(features: DataFrame, cutoff: int = CUTOFF_YEAR) -> DataFrame:
    """Each row to its main bundle and, when eligible, the cut-off bundle.

    One scan feeds both bundles: an array of up to two routes is exploded.
    """
    df = features.withColumn("target", target_of("biome", "layer"))
    main = main_bundle("target")
    in_main = ~F.col("layer").startswith("marco_eu_deforestation")
    in_marco = (
        is_dated_layer("layer")
        & ~F.col("layer").contains("smaller_than_625ha")
        & (round_to_int("year") <= F.lit(cutoff))
    )
    marco_layer = F.when(F.col("layer").startswith("marco"), F.col("layer")).otherwise(
        F.concat(F.col("layer"), F.lit("_marco"))
    )
    routes = F.array_compact(
        F.array(
            F.when(in_main, F.struct(main.alias("bundle"), F.col("layer").alias("out_layer"))),
            F.when(
                F.coalesce(in_marco, F.lit(False)),
                F.struct(F.concat(main, F.lit("_marco")).alias("bundle"), marco_layer.alias("out_layer")),
            ),
        )
    )
    return df.withColumn("route", F.explode(routes)).select(
        "route.bundle", "route.out_layer", *[c for c in df.columns if c not in ("route",)]
    )


def routed_columns(routed: DataFrame) -> DataFrame:
    """The route of each row: bundle, out_layer, target, layer, uid."""
    return routed.select("bundle", "out_layer", "target", "layer", "uid")


# ------------------------------------------------------------ renumbering ----

def renumber_ids(features: DataFrame, keep_all: bool = False) -> DataFrame:
    """Rewrite ids as 1..N per (biome, layer), in order of uid then uuid (nulls last).

    No layer is numbered in one task. The rows are sorted globally (range
    partitioning from a sample, so a very large layer spans many balanced
    partitions); each row's position inside its sorted partition comes from
    ``monotonically_increasing_id``; a small table of row counts per
    (partition, layer) gives each partition's offset within the layer. The
    sorted rows are checkpointed so the counts and the numbering read the same
    partitions. With ``keep_all`` every input column is kept next to new_uid.
    """
    spark = features.sparkSession
    ensure_checkpoint_dir(spark)
    cols = features.columns if keep_all else ["biome", "layer", "uid", "uuid"]
    sorted_rows = (
        features.select(*cols)
        .orderBy("biome", "layer", "uid", F.col("uuid").asc_nulls_last())
        .withColumn("mid", F.monotonically_increasing_id())
        .withColumn("part", F.shiftright("mid", 33))
        .checkpoint()
    )
    firsts = sorted_rows.groupBy("part", "biome", "layer").agg(
        F.min("mid").alias("first_mid"), F.count(F.lit(1)).alias("n")
    )
    before = Window.partitionBy("biome", "layer").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = firsts.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0))).select(
        "part", "biome", "layer", "first_mid", "offset"
    )
    numbered = sorted_rows.join(F.broadcast(offsets), ["part", "biome", "layer"])
    return numbered.select(
        *cols,
        (F.col("offset") + F.col("mid") - F.col("first_mid") + 1).cast("long").alias("new_uid"),
    )


# ---------------------------------------------------------------- catalog ----

def catalog_layers(catalog: DataFrame, table_type: str = "BASE TABLE") -> DataFrame:
    """Layer tables of the feature databases with their target.

    System tables are dropped. In the ``amazonia`` database names ending
    ``_biome`` (any case) belong to target amazonia, the rest to amazonia_legal.
    """
    name = F.col("table_name")
    lname = F.lower(name)
    target = (
        F.when((F.col("table_catalog") == "amazonia") & lname.endswith("_biome"), F.lit("amazonia"))
        .when(F.col("table_catalog") == "amazonia", F.lit("amazonia_legal"))
        .otherwise(F.col("table_catalog"))
    )
    return (
        catalog.filter(
            (F.col("table_schema") == "public")
            & (F.col("table_type") == table_type)
            & F.col("table_catalog").isin(*sorted(set(TARGET_DATABASE.values())))
            & ~name.isin(*SYSTEM_TABLES)
        )
        .select(target.alias("target"), F.col("table_catalog").alias("biome"), name.alias("layer"))
        .distinct()
    )


def scan_matching_layers(catalog: DataFrame, target: str, table_type: str = "BASE TABLE",
                         prefixes=DATED_PREFIXES) -> DataFrame:
    """Layer names of one target starting with any prefix, ignoring case."""
    database = TARGET_DATABASE.get(target, target)
    name = F.col("table_name")
    cond = (
        (F.col("table_catalog") == database)
        & (F.col("table_schema") == "public")
        & (F.col("table_type") == table_type)
        & ~name.isin(*SYSTEM_TABLES)
    )
    if prefixes:
        match = F.lit(False)
        for p in prefixes:
            match = match | F.lower(name).startswith(p.lower())
        cond = cond & match
    biome_named = F.lower(name).endswith("_biome")
    cond = cond & (biome_named if target == "amazonia" else ~biome_named)
    return catalog.filter(cond).select(F.lit(target).alias("target"), name.alias("table_name")).distinct()


def boundary_tables(catalog: DataFrame, table_type: str = "BASE TABLE") -> DataFrame:
    """(biome, kind) of the boundary source tables listed in the catalog.

    Boundary tables live in the ``boundaries`` catalog, one schema per biome.
    Staging tables are left out: names matching ``%_loi%`` with ``_`` as a
    one-character wildcard, ignoring case, as the catalog query does.
    """
    name = F.col("table_name")
    return (
        catalog.filter(
            (F.col("table_catalog") == "boundaries")
            & (F.col("table_type") == table_type)
            & ~name.isin(*SYSTEM_TABLES)
            & ~F.lower(name).rlike(".loi")
        )
        .select(F.col("table_schema").alias("biome"), name.alias("kind"))
        .distinct()
    )
