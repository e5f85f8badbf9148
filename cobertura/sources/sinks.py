"""Writers for published outputs: partitioned Parquet folders that replace what
they name and leave every other output alone.

Each output (a layer, a bundle, a class split) is one partition folder of
one dataset, written with dynamic partition overwrite: rewriting an output
replaces it, never appends, and outputs not in the new data stay as they were.
Read-backs pass the schema so that partition values such as ``2019`` stay text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cobertura.session import run_folder


def write_outputs(df: DataFrame, path: str, by: list[str], max_records_per_file: int | None = None,
                  parts: tuple[str, ...] = ()) -> None:
    """Write ``df`` under ``path``, one partition folder per distinct ``by`` value.

    Rows are rebalanced by output first: small outputs come to one task and one
    file, and a very large output is split over many tasks, so the number of
    files follows the data. ``max_records_per_file`` bounds the size of a file.
    Rows of one output are kept together by ``parts``, which are replaced as a whole.
    """
    writer = (
        df.hint("rebalance", *by, *parts).sortWithinPartitions(*by, *parts)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
    )
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.parquet(path)


def forget_listing(spark: SparkSession, path: str) -> None:
    """Drop cached file listings under ``path``, so a read after a rewrite sees
    the new files, not the replaced ones."""
    spark.catalog.refreshByPath(path)


def read_outputs(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read outputs back with their original schema (partition columns included)."""
    forget_listing(spark, path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_empty_output(spark: SparkSession, schema: T.StructType, path: str) -> None:
    """An output with no rows: a folder holding only the schema."""
    spark.createDataFrame([], schema).coalesce(1).write.mode("overwrite").parquet(path)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a new folder and read it back, so that later steps neither
    compute it again nor depend on the executors that did."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
