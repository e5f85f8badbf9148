"""Test helpers: WKB builders and a per-cell raster oracle (a different algorithm
from the scanline rasterizer: every cell centre is tested against every edge)."""

from __future__ import annotations

import struct

import numpy as np


def wkb_multipolygon(polygons) -> bytes:
    """Little-endian MultiPolygon WKB from [[ring, ...], ...] with rings as [(x, y), ...]."""
    out = [struct.pack("<BII", 1, 6, len(polygons))]
    for rings in polygons:
        out.append(struct.pack("<BII", 1, 3, len(rings)))
        for ring in rings:
            out.append(struct.pack("<I", len(ring)))
            for x, y in ring:
                out.append(struct.pack("<dd", x, y))
    return b"".join(out)


def wkb_polygon(rings) -> bytes:
    out = [struct.pack("<BII", 1, 3, len(rings))]
    for ring in rings:
        out.append(struct.pack("<I", len(ring)))
        for x, y in ring:
            out.append(struct.pack("<dd", x, y))
    return b"".join(out)


def covered_cells(polys, x0, y0, px, py, rows, cols):
    """Boolean mask of cells whose centre lies inside (even-odd over all rings).

    For every cell centre, counts the ring edges crossing its grid row to the
    left of it: per row, crossings are tallied at their column and a running
    sum along the row gives each cell's count.
    """
    n_rows, n_cols = rows[1] - rows[0], cols[1] - cols[0]
    tally = np.zeros((n_rows, n_cols + 1), np.int64)
    for poly in polys:
        for ring in poly:
            pts = np.asarray(ring, float)
            if len(pts) < 2:
                continue
            u = (pts[:, 0] - x0) / px
            v = (y0 - pts[:, 1]) / py
            u1, v1, u2, v2 = u[:-1], v[:-1], u[1:], v[1:]
            lo, hi = np.minimum(v1, v2), np.maximum(v1, v2)
            r_lo = np.maximum(np.ceil(lo - 0.5), rows[0]).astype(np.int64)
            r_hi = np.minimum(np.ceil(hi - 0.5) - 1, rows[1] - 1).astype(np.int64)
            keep = (r_lo <= r_hi) & (lo < hi)
            counts = np.where(keep, r_hi - r_lo + 1, 0)
            idx = np.repeat(np.arange(len(u1)), counts)
            if len(idx) == 0:
                continue
            starts = np.repeat(r_lo, counts)
            offs = np.arange(len(idx)) - np.repeat(np.cumsum(counts) - counts, counts)
            r = starts + offs
            vc = r + 0.5
            ux = u1[idx] + (vc - v1[idx]) * (u2[idx] - u1[idx]) / (v2[idx] - v1[idx])
            col = np.clip(np.floor(ux + 0.5).astype(np.int64) - cols[0], 0, n_cols)
            np.add.at(tally, (r - rows[0], col), 1)
    return (np.cumsum(tally, axis=1)[:, :n_cols] % 2) == 1


def runs_from_grid(grid, row0, col0):
    """Maximal runs (row, col_start, col_end, value) of a 2-D array; -1 is nodata."""
    out = []
    for i, line in enumerate(grid):
        j = 0
        n = len(line)
        while j < n:
            if line[j] < 0:
                j += 1
                continue
            k = j
            while k < n and line[k] == line[j]:
                k += 1
            out.append((row0 + i, col0 + j, col0 + k, int(line[j])))
            j = k
    return sorted(out)


def read_wkb_polygons(buf):
    """Polygon parts of a WKB geometry as [[ring, ...], ...]; None for bytes that do not parse."""
    import struct as st

    out = []

    def geom(pos):
        order = buf[pos]
        fmt = "<" if order == 1 else ">"
        (code,) = st.unpack_from(fmt + "I", buf, pos + 1)
        pos += 5
        if code == 3:
            (nr,) = st.unpack_from(fmt + "I", buf, pos)
            pos += 4
            rings = []
            for _ in range(nr):
                (npt,) = st.unpack_from(fmt + "I", buf, pos)
                pos += 4
                pts = [st.unpack_from(fmt + "dd", buf, pos + 16 * k) for k in range(npt)]
                pos += 16 * npt
                rings.append(pts)
            out.append(rings)
            return pos
        if code in (6, 7):
            (n,) = st.unpack_from(fmt + "I", buf, pos)
            pos += 4
            for _ in range(n):
                pos = geom(pos)
            return pos
        if code == 1:
            return pos + 16
        if code == 2:
            (n,) = st.unpack_from(fmt + "I", buf, pos)
            return pos + 4 + 16 * n
        raise ValueError(code)

    try:
        geom(0)
    except (ValueError, IndexError, st.error):
        return None
    return out
