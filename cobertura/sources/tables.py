"""Readers for the input tables of a release.

Every input is one Parquet dataset under a root folder (``<root>/<name>.parquet``).
Readers only name the table; column selection happens in the operators so that
Catalyst prunes the scan to the columns each query needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEATURES = "features"
FEATURE_EDITS = "feature_edits"
BOUNDARIES = "boundaries"
BORDERS = "borders"
LAYER_CATALOG = "layer_catalog"
GRIDS = "grids"

ALL_TABLES = (FEATURES, FEATURE_EDITS, BOUNDARIES, BORDERS, LAYER_CATALOG, GRIDS)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


class Inputs:
    """Lazy handles on the input tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def features(self) -> DataFrame:
        return self.table(FEATURES)

    @property
    def feature_edits(self) -> DataFrame:
        return self.table(FEATURE_EDITS)

    @property
    def boundaries(self) -> DataFrame:
        return self.table(BOUNDARIES)

    @property
    def borders(self) -> DataFrame:
        return self.table(BORDERS)

    @property
    def layer_catalog(self) -> DataFrame:
        return self.table(LAYER_CATALOG)

    @property
    def grids(self) -> DataFrame:
        return self.table(GRIDS)
