"""Intermediate tables that every executor can read again after one of them is lost."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cobertura.session import ensure_checkpoint_dir


def shared_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` in the session's shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back, cutting its lineage.

    A Parquet writer holds at least its first hundred rows in memory, and a reader thousands.
    Tables with rows of many megabytes bound that by ``rows_per_file`` (0: no bound).
    """
    path = shared_folder(df.sparkSession, job)
    df.write.option("compression", "zstd").option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
