"""Douglas–Peucker simplification of polygon rings, per Arrow batch.

Each ring is simplified alone: its first point stays, the ring stays closed,
and every dropped vertex lies within ``tolerance`` of the segment that replaced
it. A ring that would keep fewer than 4 points is left as it was, so no ring
and no feature disappears. Validity is checked afterwards by the caller.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cobertura.sources.wkb import POLYS_TYPE, slices_by_points


def kept_points(xs: np.ndarray, ys: np.ndarray, ends: np.ndarray, tolerance: float) -> np.ndarray:
    """Which points of closed rings are kept; ring i is ``ends[i]:ends[i + 1]``.

    All rings are simplified side by side: each round finds the farthest point of every
    stretch that is still open and splits those that stray too far.
    """
    keep = np.zeros(len(xs), bool)
    low, high = ends[:-1][np.diff(ends) >= 5], ends[1:][np.diff(ends) >= 5] - 1
    keep[low] = keep[high] = True
    while len(low):
        inner = high - low - 1
        low, high, inner = low[inner > 0], high[inner > 0], inner[inner > 0]
        if not len(low):
            break
        starts = np.cumsum(inner) - inner
        of = np.repeat(np.arange(len(low)), inner)
        point = np.arange(len(of)) - starts[of] + low[of] + 1
        ax, ay = xs[low], ys[low]
        dx, dy = xs[high] - ax, ys[high] - ay
        length2 = dx * dx + dy * dy
        ax, ay, dx, dy = ax[of], ay[of], dx[of], dy[of]
        along = (xs[point] - ax) * dx + (ys[point] - ay) * dy
        t = np.clip(along / np.where(length2 == 0, 1, length2)[of], 0.0, 1.0)
        away = np.hypot(xs[point] - (ax + t * dx), ys[point] - (ay + t * dy))
        most = np.maximum.reduceat(away, starts)
        farthest = np.flatnonzero(away == most[of])[::-1]
        middle = np.zeros(len(low), np.int64)
        middle[of[farthest]] = point[farthest]  # the first of equally far points is written last
        split = most > tolerance
        low, high, middle = low[split], high[split], middle[split]
        keep[middle] = True
        low, high = np.concatenate([low, middle]), np.concatenate([middle, high])
    ring = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    return keep | (np.bincount(ring[keep], minlength=len(ends) - 1) < 4)[ring]


def simplify_batch(polys: pa.Array, tolerance: float) -> pa.Array:
    if isinstance(polys, pa.ChunkedArray):
        polys = polys.combine_chunks()
    if len(polys) == 0:
        return pa.array([], type=polys.type)
    poly_off = polys.offsets.to_numpy()
    polygons = polys.values
    ring_off = polygons.offsets.to_numpy()
    rings = polygons.values
    pt_off = rings.offsets.to_numpy()
    points = rings.values
    xs = points.field("x").to_numpy(zero_copy_only=False)
    ys = points.field("y").to_numpy(zero_copy_only=False)
    first, last = pt_off[0], pt_off[-1]
    keep = np.concatenate([np.zeros(0, bool), *[
        kept_points(xs[pt_off[a]:pt_off[b]], ys[pt_off[a]:pt_off[b]], (pt_off[a:b + 1] - pt_off[a]).astype(np.int64), tolerance)
        for a, b in slices_by_points(pt_off)]])
    new_pt_off = np.append(0, np.cumsum(keep))[pt_off - first]
    pts = pa.StructArray.from_arrays([pa.array(c[first:last][keep], pa.float64()) for c in (xs, ys)], names=["x", "y"])
    new_rings = pa.ListArray.from_arrays(pa.array(new_pt_off, pa.int32()), pts)
    new_polygons = pa.ListArray.from_arrays(pa.array(ring_off, pa.int32()), new_rings)
    return pa.ListArray.from_arrays(pa.array(poly_off, pa.int32()), new_polygons, mask=polys.is_null())


def simplify_polys(polys: Column, tolerance: float) -> Column:
    """Simplified copy of a nested polygon array column."""

    @F.arrow_udf(POLYS_TYPE)
    def _simplify(values: pa.Array) -> pa.Array:
        return simplify_batch(values, tolerance)

    return _simplify(polys)
