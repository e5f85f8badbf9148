"""Session helpers: a sensible local session and the shared folders jobs write to."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

OUTPUT_CONF = "cobertura.output.dir"


def local_session(cores: int = 8, app: str = "cobertura") -> SparkSession:
    """A local session tuned for small inputs (tests, laptops).

    On a cluster, pass the session the cluster gives you instead; every job only
    needs Spark's defaults plus AQE.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, creating a private one only when none is set.

    A cluster names a shared folder in ``spark.checkpoint.dir``; that setting is
    always respected. Only a session without one (a local run) gets its own.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        conf = tempfile.mkdtemp(prefix="cobertura-ckpt-")
    spark.sparkContext.setCheckpointDir(conf)
    return spark.sparkContext.getCheckpointDir() or conf


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their products.

    The ``cobertura.output.dir`` setting when given, else a ``cobertura-output``
    folder inside the checkpoint folder (the shared folder a cluster names in
    ``spark.checkpoint.dir``; a private one only for a local session).
    """
    explicit = spark.conf.get(OUTPUT_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/") + "/cobertura-output"


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def local_dir(path: str) -> str:
    """Strip a ``file:`` scheme so Python can list a local output folder."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the output root.

    Every run writes below its own folder, so overwriting an output only ever
    replaces what the same run wrote before.
    """
    import uuid

    return output_path(spark, job, uuid.uuid4().hex)
