"""Partitioned read of a layer table through JDBC, using an embedded, file-backed
Derby database that lives only inside this test's process (no server, no port)."""

import os

from pyspark.sql import functions as F

from cobertura.sources.jdbc import read_layer


def test_partitioned_read_returns_every_row(spark, small_root, tmp_path):
    url = f"jdbc:derby:{tmp_path}/layers;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    feats = spark.read.parquet(os.path.join(small_root, "features.parquet"))
    layer = feats.filter((F.col("biome") == "cerrado") & (F.col("layer") == "yearly_deforestation")).select(
        "uid", "class_name", "area_km", "geom"
    )
    layer.write.format("jdbc").option("url", url).option("dbtable", "YEARLY").options(**props).save()
    back = read_layer(spark, url, "YEARLY", key="uid", num_partitions=4, properties=props)
    assert back.rdd.getNumPartitions() == 4
    got = sorted((r[0], r[1], r[2], bytes(r[3]) if r[3] is not None else None) for r in back.collect())
    want = sorted((r[0], r[1], r[2], bytes(r[3]) if r[3] is not None else None) for r in layer.collect())
    assert got == want and len(got) > 0
