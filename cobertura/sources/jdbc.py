"""Reading a layer table straight from a relational database, in parallel.

The source of a release is often a database table per layer. The read is split
on the numeric key (``uid``) into ``num_partitions`` ranges, each read by its
own task with its own connection; the bounds come from one small aggregate
query run by the database itself. Column selection and filters placed on the
result are pushed into the database's SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict | None = None):
    """(min, max) of ``key`` in ``table``, computed by the database (one row).

    ``key`` is quoted as a standard SQL identifier, so its case is kept.
    """
    row = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("query", f'SELECT MIN("{key}") AS lo, MAX("{key}") AS hi FROM {table}')
        .options(**(properties or {}))
        .load()
        .first()
    )
    return (row[0], row[1]) if row is not None else (None, None)


def read_layer(spark: SparkSession, url: str, table: str, key: str = "uid", num_partitions: int = 64,
               properties: dict | None = None) -> DataFrame:
    """All rows of ``table``, read in ``num_partitions`` key ranges.

    Rows with a null key, or outside the bounds seen when the read starts, are
    still read: the first and last ranges are open-ended, as Spark's partitioned
    JDBC read makes them.
    """
    lo, hi = key_bounds(spark, url, table, key, properties)
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**(properties or {}))
    if lo is None or hi is None or lo == hi:
        return reader.load()
    return (
        reader.option("partitionColumn", key)
        .option("lowerBound", str(int(lo)))
        .option("upperBound", str(int(hi) + 1))
        .option("numPartitions", str(num_partitions))
        .load()
    )


def with_layer(df: DataFrame, biome: str, layer: str) -> DataFrame:
    """Tag rows read from one database table with their database and table name."""
    return df.select(F.lit(biome).alias("biome"), F.lit(layer).alias("layer"), *df.columns)
