"""Legends: classes present per painted layer, their colours and labels, and the
merged legends of each product.

Colours follow a class's rank within its layer (the n-th class takes the n-th
colour of the layer's palette). The two colour ramps repeat after their first
few hundred colours, so a small broadcast table holds the colour of every rank.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, cycle, islice

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cobertura.functions.targets import FORESTED_LABEL_TARGETS, MOSAIC_ORDER

# After so many colours both ramps repeat with this period.
RAMP_START = 300
RAMP_PERIOD = 30
COLOR_STEP = 15

# Palette chosen by the first of these names found inside the layer name.
PALETTE_ORDER = ("no_forest", "hydrography", "accumulated", "yearly", "residual", "cloud", "marco_eu")
# Single-colour palettes, and the colour of layers matching no palette name.
FIXED_COLORS = {
    "no_forest": "#f213f9",
    "hydrography": "#0513b1",
    "accumulated": "#ffff00",
    "cloud": "#37fef4",
    "marco_eu": "#b14e21",
}
DEFAULT_COLOR = "#308703"
NATIVE_VEGETATION_CODE = 100
BR_NATIVE_LABEL = "100 Vegetação nativa"

# Codes kept or dropped by each merged product.
MARCO_CODES = (91, 100, 200)
BIOME_DROPPED = (200,)
BR_DROPPED = (101, 200)


def _hex(r: int, g: int, b: int) -> str:
    return f"#{r:02x}{g:02x}{b:02x}"


def _climbing(top: int) -> Iterator[int]:
    """From 0 up to ``top`` in steps, over and over, each time only to 70 % of the last top."""
    while True:
        yield from range(0, top + 1, COLOR_STEP)
        top = int(top * 0.7)


def _falling(top: int, floor: int, every: int) -> Iterator[int]:
    """From ``top`` down, one step after ``every`` colours, back to a shrinking top below ``floor``."""
    value = top
    for place in count(1):
        yield value
        stepped = place % every == 0
        value -= COLOR_STEP * stepped
        value = top if value < floor else value
        if stepped and value == top:
            top = int(top * 0.7)


def yellow_ramp(n: int) -> list[str]:
    """Colours of yearly layers: blue climbs, and green rises by 5 from 195 to 240 every third colour."""
    greens = cycle([green for green in range(195, 241, 5) for _ in range(3)])
    return [_hex(255, green, blue) for green, blue in islice(zip(greens, _climbing(190), strict=False), n)]


def red_ramp(n: int) -> list[str]:
    """Colours of residual layers: red and green fall at their own pace while blue climbs."""
    channels = zip(_falling(255, 220, 3), _falling(150, 20, 2), _climbing(90), strict=False)
    return [_hex(*color) for color in islice(channels, n)]


def ramp_place(rank: F.Column) -> F.Column:
    """The place in the palette table of a rank: after ``RAMP_START`` colours the ramps repeat."""
    repeated = RAMP_START + 1 + (rank - RAMP_START - 1) % RAMP_PERIOD
    return F.when(rank <= RAMP_START, rank).otherwise(repeated).cast("int")


def palette_table(spark: SparkSession) -> DataFrame:
    """(palette, place, color) of the two ramps; a few hundred rows."""
    ramps = {"yearly": yellow_ramp, "residual": red_ramp}
    rows = [(name, i, color) for name, ramp in ramps.items()
            for i, color in enumerate(ramp(RAMP_START + RAMP_PERIOD), 1)]
    return spark.createDataFrame(rows, "palette string, place int, color string")


def palette_of(layer: F.Column) -> F.Column:
    out = F.lit("default")
    for name in reversed(PALETTE_ORDER):
        out = F.when(layer.contains(name), F.lit(name)).otherwise(out)
    return out


def distinct_classes(encoded: DataFrame, year: F.Column) -> DataFrame:
    """Distinct (target, layer, class_number, class_name) with encoded year <= ``year``, ranked."""
    kept = encoded.filter(F.col("year") <= year).select("target", "layer", "class_number", "class_name").distinct()
    w = Window.partitionBy("target", "layer").orderBy("class_number", "class_name")
    return kept.withColumn("rank", F.row_number().over(w))


def class_legend(classes: DataFrame) -> DataFrame:
    """Legend entries of ranked classes: palette colour by rank, label, alpha."""
    spark = classes.sparkSession
    fixed = F.create_map(*[F.lit(x) for pair in {**FIXED_COLORS, "default": DEFAULT_COLOR}.items() for x in pair])
    with_pal = classes.withColumn("palette", palette_of(F.col("layer"))).withColumn("place", ramp_place(F.col("rank")))
    joined = with_pal.join(F.broadcast(palette_table(spark)), ["palette", "place"], "left").withColumn(
        "color", F.coalesce("color", F.try_element_at(fixed, F.col("palette"))))
    florestal = (F.col("class_number") == NATIVE_VEGETATION_CODE) & F.col("target").isin(*FORESTED_LABEL_TARGETS)
    name = F.when(florestal, F.concat(F.col("class_name"), F.lit(" florestal"))).otherwise(F.col("class_name"))
    label = F.trim(F.concat(F.col("class_number").cast("string"), F.lit(" "), name))
    return joined.select(
        "target", "layer", F.col("class_number").cast("short").alias("value"), label.alias("label"),
        "color", F.lit(255).cast("short").alias("alpha"),
    )


def merge_legends(legend: DataFrame, roles: DataFrame) -> DataFrame:
    """Per target: 'biome' (all codes but 200) and 'marco' (91, 100, 200) legends.

    Per code the entry of the highest-priority layer wins, ties by layer name, then label.
    """
    ranked = legend.join(F.broadcast(roles.select("target", "layer", "priority")), ["target", "layer"], "inner")
    products = ranked.withColumn(
        "product",
        F.explode(F.array_compact(F.array(
            F.when(~F.col("value").isin(*BIOME_DROPPED), F.lit("biome")),
            F.when(F.col("value").isin(*MARCO_CODES), F.lit("marco")),
        ))),
    )
    w = Window.partitionBy("target", "product", "value").orderBy(F.col("priority").desc(), "layer", "label")
    return products.withColumn("n", F.row_number().over(w)).filter(F.col("n") == 1).select(
        "target", "product", "value", "label", "color", "alpha"
    )


def national_legends(legend: DataFrame, roles: DataFrame, year: int) -> DataFrame:
    """'br' and 'marco_biome' legends over every mosaic target, under two names each."""
    order = F.lit(None).cast("int")
    for i, t in enumerate(MOSAIC_ORDER):
        order = F.when(F.col("target") == t, F.lit(i)).otherwise(order)
    ranked = legend.filter(F.col("target").isin(*MOSAIC_ORDER)).join(
        F.broadcast(roles.select("target", "layer", "priority")), ["target", "layer"], "inner"
    ).withColumn("target_order", order)
    products = ranked.withColumn(
        "product",
        F.explode(F.array_compact(F.array(
            F.when(~F.col("value").isin(*BR_DROPPED), F.lit("br")),
            F.when(F.col("value").isin(*MARCO_CODES), F.lit("marco_biome")),
        ))),
    ).withColumn(
        "label",
        F.when((F.col("product") == "br") & (F.col("value") == NATIVE_VEGETATION_CODE), F.lit(BR_NATIVE_LABEL))
        .otherwise(F.col("label")),
    )
    w = Window.partitionBy("product", "value").orderBy("target_order", "priority", "layer", "label")
    first = products.withColumn("n", F.row_number().over(w)).filter(F.col("n") == 1)
    names = F.explode(F.array(F.col("product"), F.concat(F.col("product"), F.lit(f"_{year}"))))
    return first.select(names.alias("name"), "product", "value", "label", "color", "alpha")


def style_entries(legend: DataFrame) -> DataFrame:
    """Adds the QGIS palette entry and the SLD colour-map entry of each legend row."""
    qml = F.format_string(
        '<paletteEntry color="%s" label="%s" value="%d" alpha="%d"/>',
        F.col("color"), F.col("label"), F.col("value").cast("int"), F.col("alpha").cast("int"),
    )
    sld = F.format_string(
        '<sld:ColorMapEntry color="%s" label="%s" quantity="%d"/>',
        F.col("color"), F.col("label"), F.col("value").cast("int"),
    )
    return legend.withColumn("qml", qml).withColumn("sld", sld)


LEGEND_SCHEMA = T.StructType([
    T.StructField("target", T.StringType()), T.StructField("layer", T.StringType()),
    T.StructField("value", T.ShortType()), T.StructField("label", T.StringType()),
    T.StructField("color", T.StringType()), T.StructField("alpha", T.ShortType()),
])
