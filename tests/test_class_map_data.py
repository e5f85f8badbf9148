"""Class maps of the small table set on the coarse grid against a per-cell oracle."""

import numpy as np
import pandas as pd

from cobertura.functions.targets import painted_layers
from cobertura.plans.raster_queries import RasterContext
from helpers import covered_cells, read_wkb_polygons, runs_from_grid


def _target(biome, layer):
    if biome == "amazonia" and layer == "amazon_biome_border":
        return "amazonia"
    if biome == "amazonia" and not layer.endswith("_biome"):
        return "amazonia_legal"
    return biome


def _code(layer, class_name):
    tok = layer.split("_")[0]
    fixed = {"hydrography": 91, "cloud": 99, "no": 101, "marco": 200, "biome": 100, "amazon": 100, "brazilian": 100}
    if tok in ("accumulated", "yearly", "residual"):
        if class_name is None or len(class_name) < 4 or not class_name[-4:].isascii() or not class_name[-4:].isdigit():
            return None
        return int(class_name[-2:]) + (40 if tok == "residual" else 0)
    return fixed.get(tok, 255)


def test_main_maps_match_oracle(spark, small_root):
    ctx = RasterContext(spark, small_root, "coarse")
    got = ctx.main_maps().toPandas()
    frames = {r["target"]: r for r in ctx.frames.collect()}
    g = ctx.grid
    prio = {(t, lay): p for t, lay, _, p in painted_layers()}
    feats = pd.read_parquet(f"{small_root}/features.parquet")
    bords = pd.read_parquet(f"{small_root}/borders.parquet")
    rows = [(_target(f.biome, f.layer), f.layer, f.uid, f.class_name, f.geom) for f in feats.itertuples()]
    rows += [(_target(b.biome, b.layer), b.layer, 0, None, b.geom) for b in bords.itertuples()]
    for target, fr in frames.items():
        r0, r1, c0, c1 = fr["row_min"], fr["row_max"], fr["col_min"], fr["col_max"]
        best = np.full((r1 - r0, c1 - c0, 2), -1, np.int64)
        value = np.full((r1 - r0, c1 - c0), -1, np.int64)
        for t, layer, uid, cls, geom in rows:
            p = prio.get((t, layer))
            if t != target or p is None or p in (1, 7) or geom is None:
                continue
            code = _code(layer, cls)
            polys = read_wkb_polygons(bytes(geom))
            if code is None or not polys:
                continue
            xs = [x for poly in polys for ring in poly for x, _ in ring]
            ys = [y for poly in polys for ring in poly for _, y in ring]
            if not xs:
                continue
            wr0 = max(r0, int(np.floor((g.y0 - max(ys)) / g.py)) - 1)
            wr1 = min(r1, int(np.ceil((g.y0 - min(ys)) / g.py)) + 1)
            wc0 = max(c0, int(np.floor((min(xs) - g.x0) / g.px)) - 1)
            wc1 = min(c1, int(np.ceil((max(xs) - g.x0) / g.px)) + 1)
            if wr0 >= wr1 or wc0 >= wc1:
                continue
            mask = covered_cells(polys, g.x0, g.y0, g.px, g.py, (wr0, wr1), (wc0, wc1))
            sub_best = best[wr0 - r0:wr1 - r0, wc0 - c0:wc1 - c0]
            sub_value = value[wr0 - r0:wr1 - r0, wc0 - c0:wc1 - c0]
            better = mask & ((p > sub_best[:, :, 0]) | ((p == sub_best[:, :, 0]) & (uid >= sub_best[:, :, 1])))
            sub_best[better] = (p, uid)
            sub_value[better] = code
        expected = runs_from_grid(value, r0, c0)
        mine = sorted(
            (int(r.row), int(r.col_start), int(r.col_end), int(r.value))
            for r in got[got["target"] == target].itertuples()
        )
        assert mine == expected, target
