import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cobertura.operators import raster
from cobertura.operators.paint import paint_frame
from helpers import covered_cells, runs_from_grid, wkb_multipolygon

GRID = raster.Grid(0.0, 16.0, 1.0, 1.0)
FRAME = ("t", 0, 16, 0, 16)

SQUARE_WITH_HOLE = [[[(1, 15), (5, 15), (5, 11), (1, 11), (1, 15)], [(2, 14), (2, 12), (4, 12), (4, 14), (2, 14)]]]
TRIANGLE = [[[(0.25, 0.25), (9.75, 0.5), (3.5, 9.25), (0.25, 0.25)]]]
BIG = [[[(0, 16), (16, 16), (16, 0), (0, 0), (0, 16)]]]
TWO_PARTS = [
    [[(6, 10), (10, 10), (10, 6), (6, 6), (6, 10)]],
    [[(11.5, 13.5), (14.5, 13.5), (14.5, 2.5), (11.5, 2.5), (11.5, 13.5)]],
]
BOWTIE = [[[(2, 8), (6, 4), (6, 8), (2, 4), (2, 8)]]]

# (layer, uid, priority, class_number, year, polygons)
FEATURES = [
    ("border", 0, 0, 100, 2000, BIG),
    ("hydro", 7, 3, 91, 2000, SQUARE_WITH_HOLE),
    ("yearly", 3, 5, 19, 2019, TRIANGLE),
    ("yearly", 9, 5, 21, 2021, TWO_PARTS),
    ("yearly", 9, 5, 21, 2021, TWO_PARTS),
    ("residual", 2, 6, 58, 2018, BOWTIE),
]


def _burn(spark):
    rows = [("t", lay, uid, pr, cls, yr, bytearray(wkb_multipolygon(p))) for lay, uid, pr, cls, yr, p in FEATURES]
    rows.append(("t", "empty", 11, 5, 30, 2030, None))
    schema = "target string, layer string, uid long, priority int, class_number short, year int, geom binary"
    return spark.createDataFrame(rows, schema)


def _frames(spark):
    return spark.createDataFrame([FRAME], "target string, col_min int, col_max int, row_min int, row_max int")


def _expected_feature_runs(polys, value):
    mask = covered_cells(polys, GRID.x0, GRID.y0, GRID.px, GRID.py, (0, 16), (0, 16))
    grid = np.where(mask, value, -1)
    return runs_from_grid(grid, 0, 0)


def test_square_with_hole_covers_twelve_cells(spark):
    runs = raster.rasterize(_burn(spark).filter("uid = 7"), _frames(spark), GRID)
    cells = runs.select(F.sum(F.col("col_end") - F.col("col_start"))).first()[0]
    assert cells == 12


def test_rasterize_matches_per_cell_oracle(spark):
    runs = raster.rasterize(_burn(spark), _frames(spark), GRID, keep=["layer", "uid"]).collect()
    got = {}
    for r in runs:
        got.setdefault((r["layer"], r["uid"]), []).append((r["row"], r["col_start"], r["col_end"], r["value"]))
    seen = set()
    for layer, uid, _, cls, _, polys in FEATURES:
        if (layer, uid) in seen:
            continue
        seen.add((layer, uid))
        copies = sum(1 for f in FEATURES if f[0] == layer and f[1] == uid)
        expected = sorted(_expected_feature_runs(polys, cls) * copies)
        assert sorted(got.get((layer, uid), [])) == expected, (layer, uid)
    assert ("empty", 11) not in got


def test_overlay_matches_per_cell_oracle(spark):
    runs = raster.rasterize(_burn(spark), _frames(spark), GRID, keep=["layer", "uid", "priority", "year"])
    got = sorted(
        (r["row"], r["col_start"], r["col_end"], r["value"])
        for r in raster.overlay(runs, F.col("priority"), F.col("uid")).collect()
    )
    best = np.full((16, 16, 2), -1, np.int64)
    value = np.full((16, 16), -1, np.int64)
    for _, uid, pr, cls, _, polys in FEATURES:
        mask = covered_cells(polys, GRID.x0, GRID.y0, GRID.px, GRID.py, (0, 16), (0, 16))
        better = mask & ((pr > best[:, :, 0]) | ((pr == best[:, :, 0]) & (uid >= best[:, :, 1])))
        best[better] = (pr, uid)
        value[better] = cls
    assert got == runs_from_grid(value, 0, 0)


def test_year_filter_before_overlay_shows_lower_layers(spark):
    runs = raster.rasterize(_burn(spark), _frames(spark), GRID, keep=["layer", "uid", "priority", "year"])
    early = raster.class_map(runs, max_year=2020).collect()
    assert not any(r["value"] == 21 for r in early)
    assert any(r["value"] == 100 and r["row"] == 4 and r["col_start"] <= 7 < r["col_end"] for r in early)


def test_clipping_to_frame(spark):
    frames = spark.createDataFrame([("t", 2, 6, 3, 5)], "target string, col_min int, col_max int, row_min int, row_max int")
    runs = raster.rasterize(_burn(spark).filter("uid = 0"), frames, GRID).collect()
    assert sorted((r["row"], r["col_start"], r["col_end"]) for r in runs) == [(3, 2, 6), (4, 2, 6)]


run_st = st.tuples(
    st.integers(0, 3), st.integers(0, 40), st.integers(1, 12), st.integers(0, 4), st.integers(0, 9), st.integers(1, 6)
)


@settings(max_examples=60, deadline=None)
@given(st.lists(run_st, min_size=1, max_size=40))
def test_paint_matches_cellwise_max(runs):
    import pandas as pd

    rows = [(g, s, s + w, v, r1, r2) for g, s, w, r1, r2, v in runs]
    pdf = pd.DataFrame(rows, columns=["row", "col_start", "col_end", "value", "r1", "r2"])
    out = paint_frame(pdf, ["row"], keep_rank=False)
    expected = []
    for g in sorted(set(pdf["row"])):
        sub = pdf[pdf["row"] == g]
        cells = {}
        for (s, e, v, r1, r2) in sub[["col_start", "col_end", "value", "r1", "r2"]].itertuples(index=False):
            for c in range(s, e):
                if c not in cells or (r1, r2) >= cells[c][0]:
                    cells[c] = ((r1, r2), v)
        line = np.full(60, -1)
        for c, (_, v) in cells.items():
            line[c] = v
        expected += runs_from_grid(line[None, :], g, 0)
    got = sorted(zip(out["row"], out["col_start"], out["col_end"], out["value"]))
    assert got == sorted(expected)


def test_map_algebra_merges_and_drops_nodata(spark):
    maps = spark.createDataFrame(
        [("t", 0, 0, 2, 101), ("t", 0, 2, 5, 100), ("t", 0, 5, 6, 7), ("t", 1, 0, 3, 300)],
        "target string, row int, col_start int, col_end int, value short",
    )
    merged = raster.map_algebra(maps, raster.merge_native_vegetation_expr(F.col("value")))
    got = sorted(tuple(r) for r in merged.collect())
    assert got == [("t", 0, 0, 5, 100), ("t", 0, 5, 6, 7), ("t", 1, 0, 3, 300)]


def test_reclassifications_truth_tables(spark):
    import pandas as pd

    codes = spark.createDataFrame(pd.DataFrame({"value": list(range(256))}))
    v = F.col("value")
    rows = codes.select(
        "value",
        raster.cutoff_2020_expr(v).alias("cut"),
        raster.fire_base_expr(v).alias("base"),
        raster.fire_consolidated_expr(v, 2024).alias("cons"),
        raster.fire_recent_expr(v, 2024).alias("rec"),
    ).collect()
    for r in rows:
        x = r["value"]
        step = 100 if (x == 101 or 21 <= x <= 49 or 61 <= x <= 90) else x
        assert r["cut"] == (200 if (0 <= step <= 20 or 50 <= step <= 60) else step)
        assert r["base"] == (x if x in (101, 91) else 100 if (0 <= x <= 90 or x in (99, 100)) else 0)
        assert r["cons"] == (10 if (0 <= x <= 21 or 50 <= x <= 90) else 0)
        assert r["rec"] == (15 if 21 < x <= 49 else 0)
        assert not (r["cons"] and r["rec"])
    twice = codes.select(
        raster.cutoff_2020_expr(raster.cutoff_2020_expr(v)).alias("a"), raster.cutoff_2020_expr(v).alias("b"),
        raster.merge_native_vegetation_expr(raster.merge_native_vegetation_expr(v)).alias("c"),
        raster.merge_native_vegetation_expr(v).alias("d"),
    ).collect()
    assert all(r["a"] == r["b"] and r["c"] == r["d"] for r in twice)


def test_overlay_ignores_partitioning(spark):
    runs = raster.rasterize(_burn(spark), _frames(spark), GRID, keep=["layer", "uid", "priority", "year"])
    base = sorted(tuple(r) for r in raster.overlay(runs, F.col("priority"), F.col("uid")).collect())
    for n in (1, 3, 11):
        shuffled = runs.repartition(n)
        again = sorted(tuple(r) for r in raster.overlay(shuffled, F.col("priority"), F.col("uid")).collect())
        assert again == base


def test_rasterize_ignores_ring_direction(spark):
    flipped = [
        (lay, uid, pr, cls, yr, [[list(reversed(r)) for r in poly] for poly in polys])
        for lay, uid, pr, cls, yr, polys in FEATURES
    ]
    schema = "target string, layer string, uid long, priority int, class_number short, year int, geom binary"

    def runs_of(features):
        rows = [("t", lay, uid, pr, cls, yr, bytearray(wkb_multipolygon(p))) for lay, uid, pr, cls, yr, p in features]
        burn = spark.createDataFrame(rows, schema)
        return sorted(tuple(r) for r in raster.rasterize(burn, _frames(spark), GRID, keep=["uid"]).collect())

    assert runs_of(flipped) == runs_of(FEATURES)


def test_area_report_uses_ellipsoidal_cell_areas(spark):
    from cobertura.functions.cellarea import row_area_km2_py

    grid = raster.Grid(-74.0, 5.5, 0.5, 0.5)
    maps = spark.createDataFrame(
        [("t", 0, 0, 4, 7), ("t", 1, 2, 3, 7), ("t", 1, 3, 5, 9), ("t", 20, 0, 1, 9)],
        "target string, row int, col_start int, col_end int, value short",
    )
    got = {r["value"]: (r["cells"], r["area_km2"]) for r in raster.area_report(maps, grid).collect()}
    def a(r):
        return row_area_km2_py(r, grid.y0, grid.px, grid.py)

    assert got[7][0] == 5 and abs(got[7][1] - (4 * a(0) + a(1))) < 1e-9
    assert got[9][0] == 3 and abs(got[9][1] - (2 * a(1) + a(20))) < 1e-9
    # A 1 x 1 degree cell at the equator covers about 12,309 km² on GRS 80.
    assert abs(row_area_km2_py(0, 0.5, 1.0, 1.0) - 12309.0) < 5.0


def test_paint_one_crowded_row():
    import pandas as pd

    rng = np.random.default_rng(7)
    n = 20000
    s = rng.integers(0, 5000, n)
    w = rng.integers(1, 400, n)
    pdf = pd.DataFrame({"row": 0, "col_start": s, "col_end": s + w, "value": rng.integers(0, 90, n),
                        "r1": rng.integers(0, 12, n), "r2": rng.integers(0, 10**9, n)})
    out = paint_frame(pdf, ["row"], keep_rank=False)
    order = np.lexsort((np.arange(n), pdf["r2"].to_numpy(), pdf["r1"].to_numpy()))
    line = np.full(5400, -1)
    for i in order:
        line[pdf["col_start"].iat[i]:pdf["col_end"].iat[i]] = pdf["value"].iat[i]
    assert sorted(zip(out["row"], out["col_start"], out["col_end"], out["value"])) == runs_from_grid(line[None, :], 0, 0)


def test_a_feature_is_burnt_by_the_task_that_reads_it(spark):
    burn = spark.createDataFrame([], "target string, class_number int, geom binary")
    frames = spark.createDataFrame([], "target string, col_min int, col_max int, row_min int, row_max int")
    plan = raster.rasterize(burn, frames, raster.Grid(0.0, 0.0, 1.0, 1.0))._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan and "Generate" not in plan
