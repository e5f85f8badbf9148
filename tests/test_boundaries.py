import json

import numpy as np
from pyspark.sql import functions as F

from cobertura.functions.simplify import kept_points
from cobertura.operators import boundaries as B
from cobertura.plans.boundary_queries import feature_json, simplify_rows
from cobertura.sources.wkb import decode_geometry, polygons_only
from helpers import wkb_multipolygon, wkb_polygon

SCHEMA = ("gid long, biome string, kind string, nome string, geocodigo string, terrai_nom string, "
          "sprclasse string, geom binary")


def _names(spark, names):
    rows = [(i, "b", "uc", n, None, None, None, None) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, SCHEMA)
    out = B.normalize_names(B.harmonize_boundaries(df)).orderBy("gid").collect()
    return [r["nome"] for r in out]


def test_uc_names(spark):
    # Protected-area names made up for the test, in the raw styles the tables hold.
    got = _names(spark, [
        "PARQUE DE GUAPI-MIRIM",
        "APA DO RIO",
        "ÁREA DE PROTEÇÃO AMBIENTAL DA SERRA",
        "rppn (rppn) são joão",
        "RESERVA PARTICULAR DO PATRIMÔNIO NATURAL DOS  ANJOS",
        "parque d'água e o mar",
        None,
    ])
    assert got == [
        "Parque de Guapi-Mirim",
        "Apa do Rio",
        "APA da Serra",
        "RPPN (RPPN) São João",
        "RPPN dos  Anjos",
        "Parque D'Água e o Mar",
        None,
    ]


def test_municipality_join_and_model(spark):
    sq = wkb_polygon([[(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)]])
    sq2 = wkb_polygon([[(2, 0), (3, 0), (3, 1), (2, 1), (2, 0)]])
    # Boundary rows made up for the test: codes and shapes are not real ones.
    rows = [
        (1, "b", "state", "Pará", "15", None, None, sq),
        (2, "b", "municipality", "Belém", "1501402", None, None, sq),
        (3, "b", "municipality", "Belém", "1501402", None, None, sq2),
        (4, "b", "municipality", "Belém", "1501402", None, None, sq),
        (5, "b", "municipality", "Nowhere", "9900001", None, None, sq),
        (6, "b", "municipality", None, "1500002", None, None, sq),
        (7, "c", "municipality", "Belém", "1501402", None, None, sq),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    named = sorted(tuple(r) for r in B.municipality_state(df).collect() if r["name"] is not None)
    assert named == [("b", "Belém_Pará", "1501402")] * 3
    assert B.municipality_state(df).filter(F.col("name").isNull()).count() == 1
    model = B.municipality_model(df).collect()
    assert sorted((r["name"] or "", r["codibge"]) for r in model) == [("", "1500002"), ("Belém_Pará", "1501402"),
                                                                     ("Belém_Pará", "1501402")]


def test_municipality_shapes_are_never_broadcast(spark, small_root):
    """Only states may be: shapes sent to the few names would all be worked on by one task."""
    model = B.municipality_model(spark.read.parquet(f"{small_root}/boundaries.parquet"))
    plan = model._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastExchange") == 1 and "SortMergeJoin" in plan


def test_extract_polygons_keeps_only_polygons(spark):
    import struct

    point = struct.pack("<BIdd", 1, 1, 5.0, 5.0)
    poly = wkb_polygon([[(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)]])
    line = struct.pack("<BII", 1, 2, 2) + struct.pack("<dddd", 0, 0, 1, 1)
    collection = struct.pack("<BII", 1, 7, 3) + point + poly + line
    only_line = struct.pack("<BII", 1, 7, 1) + line
    rows = [(1, "b", "uc", "x", None, None, None, collection), (2, "b", "uc", "y", None, None, None, only_line),
            (3, "b", "uc", "z", None, None, None, None)]
    out = {r["gid"]: r for r in B.extract_polygons(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert bytes(out[1]["geom"]) == wkb_multipolygon([[[(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)]]])
    assert out[1]["n_polygons"] == 1
    assert bytes(out[2]["geom"]) == wkb_multipolygon([]) and out[2]["n_polygons"] == 0
    assert out[3]["geom"] is None and out[3]["n_polygons"] is None


def test_normalize_for_web_rounds_and_orients(spark):
    cw_shell = [(0, 0), (0, 1.0000004), (1.0000005, 1), (1, 0), (0, 0)]
    ccw_hole = [(0.2, 0.2), (0.8, 0.2), (0.8, 0.8), (0.2, 0.8), (0.2, 0.2)]
    df = spark.createDataFrame([(1, bytearray(wkb_multipolygon([[cw_shell, ccw_hole]])))], "gid long, geom binary")
    out = B.normalize_for_web(df).select(decode_geometry("geom")["polys"].alias("p")).first()["p"]
    shell, hole = out[0]
    assert [(p["x"], p["y"]) for p in shell] == [(0, 0), (1, 0), (1.000001, 1), (0, 1), (0, 0)]
    assert [(p["x"], p["y"]) for p in hole] == list(reversed(ccw_hole))


def test_simplify_keeps_within_tolerance_and_validity(spark):
    import math

    circle = [(math.cos(t / 200 * 2 * math.pi), math.sin(t / 200 * 2 * math.pi)) for t in range(200)]
    circle.append(circle[0])
    tiny = [(5, 5), (5.001, 5), (5.001, 5.001), (5, 5.001), (5, 5)]
    df = spark.createDataFrame(
        [("a", bytearray(wkb_multipolygon([[circle]]))), ("b", bytearray(wkb_multipolygon([[tiny]])))],
        "name string, geom binary",
    )
    out = {r["name"]: r for r in simplify_rows(df, 0.01).collect()}
    assert out["a"]["n_vertices_out"] < out["a"]["n_vertices_in"] == 201
    assert out["b"]["n_vertices_out"] == 5
    kept = spark.createDataFrame([(out["a"]["geom"],)], "geom binary").select(
        decode_geometry("geom")["polys"].alias("p")).first()["p"][0][0]
    pts = [(p["x"], p["y"]) for p in kept]
    assert pts[0] == pts[-1] == circle[0]
    for x, y in circle:
        d = min(_seg_dist(x, y, *pts[i], *pts[i + 1]) for i in range(len(pts) - 1))
        assert d <= 0.01 + 1e-12


def _seg_dist(px, py, ax, ay, bx, by):
    dx, dy = bx - ax, by - ay
    t = max(0.0, min(1.0, ((px - ax) * dx + (py - ay) * dy) / (dx * dx + dy * dy)))
    return ((px - ax - t * dx) ** 2 + (py - ay - t * dy) ** 2) ** 0.5


def test_feature_json_is_geojson(spark):
    df = spark.createDataFrame([("N", bytearray(wkb_multipolygon([[[(0, 0), (1, 0), (1, 1), (0, 0)]]]))),
                                (None, None)], "name string, geom binary")
    rows = df.withColumn("polys", decode_geometry("geom")["polys"]).select(feature_json().alias("j")).collect()
    first, second = (json.loads(r["j"]) for r in rows)
    assert first == {"type": "Feature", "properties": {"name": "N"},
                     "geometry": {"type": "MultiPolygon", "coordinates": [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0],
                                                                             [0.0, 0.0]]]]}}
    assert second == {"type": "Feature", "properties": {"name": None}, "geometry": None}


def test_geojson_files_parse(spark, small_root):
    import glob

    from cobertura.plans.boundary_queries import export_geojson_to
    from cobertura.session import run_folder
    from cobertura.sources.tables import Inputs

    folder = run_folder(spark, "test")
    counts = {(r["biome"], r["kind"]): r["features"]
              for r in export_geojson_to(Inputs(spark, small_root).boundaries, folder).collect()}
    files = glob.glob(f"{folder}/geojson/biome=*/kind=*/*.txt")
    parsed = {}
    for f in files:
        text = open(f).read()
        if not text:
            continue
        doc = json.loads(text)
        assert doc["type"] == "FeatureCollection" and "name" not in doc
        biome = f.split("biome=")[1].split("/")[0]
        kind = f.split("kind=")[1].split("/")[0]
        parsed[(biome, kind)] = parsed.get((biome, kind), 0) + len(doc["features"])
    assert parsed == counts
    assert sum(counts.values()) > 0


def test_publish_table_creates_one_view_per_biome_and_kind(spark, small_root):
    import duckdb

    from cobertura.plans.boundary_queries import publish_table

    out = publish_table(spark, small_root).collect()
    present = duckdb.sql(f"select distinct biome, kind from '{small_root}/boundaries.parquet'").fetchall()
    assert sorted((r["biome"], r["kind"]) for r in out) == sorted(present)
    for r in out:
        assert r["view_name"] == f"{r['biome']}_{r['kind']}"
        assert spark.table(r["view_name"]).count() == r["rows"]


def test_rings_simplified_side_by_side_equal_each_alone():
    rng = np.random.default_rng(3)
    sizes = [60, 4, 7, 300, 5]
    rings = [np.cumsum(rng.normal(0, 1, (2, n)), axis=1) for n in sizes]
    for ring in rings:
        ring[:, -1] = ring[:, 0]
    ends = np.append(0, np.cumsum(sizes))
    together = kept_points(*np.concatenate(rings, axis=1), ends, 1.5)
    for ring, a, b in zip(rings, ends[:-1], ends[1:], strict=True):
        assert (kept_points(*ring, np.array([0, b - a]), 1.5) == together[a:b]).all() and together[a:b].sum() >= 4
    assert together[:60].sum() < 60


def test_polygon_parts_are_kept_in_one_pass(spark):
    square = wkb_multipolygon([[[(0, 0), (1, 0), (1, 1), (0, 0)]], [[(5, 5), (6, 5), (6, 6), (5, 5)]]])
    rows = spark.createDataFrame([(bytearray(b),) if b is not None else (None,) for b in (square, b"bad", None, wkb_multipolygon([]))], "geom binary")
    found = [r[0] for r in rows.select(polygons_only("geom")).collect()]
    assert [None if b is None else bytes(b) for b in found] == [square, None, None, wkb_multipolygon([])]
