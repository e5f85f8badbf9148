"""Published products brought up to date in part equal those made anew, and the rest stays as it was."""

import collections
import os

import pytest
from pyspark.sql import functions as F
from cobertura.plans import boundary_queries


def _rows(df):
    return collections.Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def one_edited_biome(spark, small_root, tmp_path_factory):
    """The small tables, with edits in one biome and in the legal Amazon only."""
    root = str(tmp_path_factory.mktemp("tables"))
    for name in ("features", "borders", "grids"):
        os.symlink(os.path.join(small_root, f"{name}.parquet"), f"{root}/{name}.parquet")
    log = spark.read.parquet(os.path.join(small_root, "feature_edits.parquet"))
    log.filter("biome = 'cerrado' or biome = 'amazonia' and not layer like '%_biome'").write.parquet(
        f"{root}/feature_edits.parquet")
    return root


def test_publishing_again_replaces_table_and_views(spark, small_root, tmp_path):
    first = {r.view_name: r.rows for r in boundary_queries.publish_table(spark, small_root).collect()}
    name = max(first, key=first.get)
    biome = name.rsplit("_", 1)[0]
    boundaries = spark.read.parquet(f"{small_root}/boundaries.parquet").filter(F.col("biome") == biome)
    boundaries.filter("kind != 'uc'").write.parquet(str(tmp_path / "boundaries.parquet"))
    second = {r.view_name: r.rows for r in boundary_queries.publish_table(spark, str(tmp_path)).collect()}
    assert set(second) < set(first) and f"{biome}_uc" not in second
    for view in first:
        assert spark.table(view).count() == second.get(view, 0)
    # The views belong to the catalog, not to the session.
    assert spark.newSession().table(f"{biome}_state").count() == second[f"{biome}_state"]
