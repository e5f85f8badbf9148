"""Cells covered by polygons, for many shapes at a time in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from cobertura.sources.wkb import decode_batch

#: Crossings worked on at once; one shape may have more.
_CROSSINGS = 1 << 19


def _runs(shape: np.ndarray, row: np.ndarray, column: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs (shape, row, start, end) between the columns at which an odd number of crossings lie."""
    order = np.lexsort((column, row, shape))
    shape, row, column = shape[order], row[order], column[order]
    new = np.append(True, (shape[1:] != shape[:-1]) | (row[1:] != row[:-1]) | (column[1:] != column[:-1]))[:len(shape)]
    first = np.flatnonzero(new)
    odd = first[np.diff(np.append(first, len(shape))) % 2 == 1]
    shape, row, column = shape[odd], row[odd], column[odd]
    line = np.append(True, (shape[1:] != shape[:-1]) | (row[1:] != row[:-1]))[:len(shape)]
    begins = np.flatnonzero(line)
    place = np.arange(len(shape)) - begins[np.cumsum(line) - 1]
    start = np.flatnonzero((place % 2 == 0) & ~np.append(line[1:], True)[:len(shape)])
    return shape[start], row[start], column[start], column[start + 1]


def burn_batches(x0: float, y0: float, px: float, py: float, keep: list[str]):
    """A function from batches (geom, row_min, row_max, col_min, col_max, ...) to runs with the columns ``keep``."""
    def burn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            polys = decode_batch(batch.column("geom")).field("polys")
            shape_ends, ring_ends = polys.values.offsets.to_numpy()[polys.offsets.to_numpy()], polys.values.values.offsets.to_numpy()
            x, y = (c.to_numpy(zero_copy_only=False) for c in polys.values.values.values.flatten())
            u, v = (x - x0) / px, (y0 - y) / py
            inner = np.ones(max(0, len(u) - 1), bool)
            inner[ring_ends[(ring_ends > 0) & (ring_ends < len(u))] - 1] = False
            at = np.flatnonzero(inner)
            shape = np.searchsorted(ring_ends[shape_ends], at, "right") - 1
            low, high, left, right = (batch.column(c).to_numpy() for c in ("row_min", "row_max", "col_min", "col_max"))
            first = np.maximum(np.ceil(np.minimum(v[at], v[at + 1]) - 0.5), low[shape])
            last = np.minimum(np.ceil(np.maximum(v[at], v[at + 1]) - 0.5) - 1, high[shape] - 1)
            crossing = first <= last
            at, shape, first = at[crossing], shape[crossing], first[crossing].astype(np.int64)
            count = last[crossing].astype(np.int64) - first + 1
            # Cut between shapes, so that each is whole.
            before = np.append(0, np.cumsum(count))
            opens = np.flatnonzero(np.append(True, shape[1:] != shape[:-1])[:len(shape)])
            _, chosen = np.unique(before[opens] // _CROSSINGS, return_index=True)
            cuts = np.append(opens[chosen], len(shape)).tolist()
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                edge = np.repeat(np.arange(a, b), count[a:b])
                row = first[edge] + np.arange(len(edge)) - (before[edge] - before[a])
                u1, v1, u2, v2 = u[at[edge]], v[at[edge]], u[at[edge] + 1], v[at[edge] + 1]
                column = np.floor(u1 + (row + 0.5 - v1) * (u2 - u1) / (v2 - v1) + 0.5).astype(np.int64)
                owner, row, start, end = _runs(shape[edge], row, column)
                start, end = np.maximum(start, left[owner]), np.minimum(end, right[owner])
                seen = start < end
                rows = batch.select(keep).take(pa.array(owner[seen]))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, *(pa.array(c[seen].astype(np.int32)) for c in (row, start, end))],
                    names=[*keep, "row", "col_start", "col_end"])

    return burn
