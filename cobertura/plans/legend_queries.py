"""Legend queries: classes per painted layer, layer legends, merged product
legends and the national legends, each a function of ``(spark, root)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobertura.functions.targets import REFERENCE_YEAR, base_year_col
from cobertura.operators import layers
from cobertura.operators import legends as L
from cobertura.session import run_folder
from cobertura.sources.tables import Inputs


def _encoded(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return layers.encode_classes(inp.features, inp.borders)


def distinct_classes(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """Classes of each painted layer up to ``year`` (default: the target's base year), ranked."""
    limit = F.lit(year) if year is not None else base_year_col("target")
    return L.distinct_classes(_encoded(spark, root), limit)


def class_legend(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """Legend entries of each painted layer."""
    return L.class_legend(distinct_classes(spark, root, year))


def merge_legends(spark: SparkSession, root: str) -> DataFrame:
    """Per target, the 'biome' and 'marco' legends merged from its layer legends."""
    inp = Inputs(spark, root)
    roles = layers.assign_layer_roles(inp.features, inp.borders)
    return L.merge_legends(class_legend(spark, root), roles)


def national_legends(spark: SparkSession, root: str, year: int = REFERENCE_YEAR) -> DataFrame:
    """National 'br' and 'marco_biome' legends, written under plain and year-suffixed names."""
    path = run_folder(spark, "legends")
    write_national_legends(spark, root, path, year)
    back = spark.read.schema(
        "product string, value short, label string, color string, alpha short, name string"
    ).parquet(f"{path}/national")
    return back.select("name", "product", "value", "label", "color", "alpha")


def write_target_legends(spark: SparkSession, root: str, path: str) -> None:
    """Layer legends and merged product legends of every target, stored under ``path``."""
    L.style_entries(class_legend(spark, root)).write.mode("overwrite").parquet(f"{path}/layers")
    L.style_entries(merge_legends(spark, root)).write.mode("overwrite") \
        .partitionBy("target", "product").parquet(f"{path}/products")


def write_national_legends(spark: SparkSession, root: str, path: str, year: int = REFERENCE_YEAR) -> None:
    """National legends under plain and year-suffixed names, stored under ``path``."""
    inp = Inputs(spark, root)
    roles = layers.assign_layer_roles(inp.features, inp.borders)
    legends = L.style_entries(L.national_legends(class_legend(spark, root, year), roles, year))
    legends.write.mode("overwrite").partitionBy("name").parquet(f"{path}/national")
