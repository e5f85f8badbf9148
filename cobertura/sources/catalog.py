"""Publishing boundary tables in the catalog.

All rows are one catalog table, partitioned by biome and kind, and each biome and kind
has a view of it, named ``<biome>_<kind>``. Both outlive the session wherever the catalog
does. Publishing again replaces the table; views name the table and not its files, so
they show what was published last. Rows are first written to a staging folder of the same
run, which is removed once the published copy exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PUBLISHED_TABLE = "published_boundaries"


def _delete(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def publish_views(spark: SparkSession, tables: DataFrame, folder: str, present: DataFrame | None = None,
                  table: str = PUBLISHED_TABLE) -> DataFrame:
    """Replace catalog table ``table`` by ``tables`` (with biome and kind), and create or
    replace one view per biome and kind. Returns (view_name, biome, kind, rows).

    ``present`` lists (biome, kind) pairs that get a view even when no row was
    published for them (an empty view, rows 0).

    ``folder`` must be a folder this run created (see ``run_folder``). The table's files
    lie there, and those of the table published before stay where they are for readers
    that still use them. The staging copy inside it is deleted at the end.
    """
    staging = f"{folder}/staging"
    tables.write.parquet(staging)
    staged = spark.read.schema(tables.schema).parquet(staging)
    (
        staged.hint("rebalance", "biome", "kind").sortWithinPartitions("biome", "kind")
        .write.mode("overwrite").format("parquet").option("path", f"{folder}/published")
        .partitionBy("biome", "kind").saveAsTable(table)
    )
    _delete(spark, staging)
    counts = spark.table(table).groupBy("biome", "kind").agg(F.count(F.lit(1)).alias("rows"))
    if present is not None:
        counts = present.select("biome", "kind").distinct().join(counts, ["biome", "kind"], "full_outer") \
            .select("biome", "kind", F.coalesce("rows", F.lit(0)).alias("rows"))
    counts = counts.select(
        F.concat("biome", F.lit("_"), "kind").alias("view_name"), "biome", "kind", F.col("rows").cast("long"))
    # Biomes and kinds are a small fixed set (7 x 4), one view each.
    for row in counts.collect():
        spark.sql(f"CREATE OR REPLACE VIEW {_quoted(row['view_name'])} AS SELECT * FROM {table} "
                  f"WHERE biome = {_text(row['biome'])} AND kind = {_text(row['kind'])}")
    return counts
