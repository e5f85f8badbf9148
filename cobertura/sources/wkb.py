"""WKB geometry codec as Arrow-batched Spark functions.

Spark has no polygon type with coordinates it can compute on, so geometry enters
as WKB bytes and is decoded once into nested arrays that built-in SQL functions
(``transform``, ``aggregate``, ``explode``...) work on:

    polygons: array<array<array<struct<x: double, y: double>>>>
              polygons -> rings (shell first) -> points (closing point kept)

``decode_geometry`` returns ``struct<gtype int, polys ...>``: ``gtype`` is the WKB
geometry type (3 Polygon, 6 MultiPolygon, 7 GeometryCollection, ...), ``-1`` for
bytes that are not WKB, null for a null input. ``polys`` holds every polygon part
in order (from a collection too; points and lines are left out).

``encode_multipolygon`` turns ``polys`` back into little-endian MultiPolygon WKB.
Both run per Arrow batch; the per-row work is a header walk with
``struct.unpack_from`` and one ``numpy.frombuffer`` per ring.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINT_TYPE = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RING_TYPE = T.ArrayType(POINT_TYPE)
POLYGON_TYPE = T.ArrayType(RING_TYPE)
POLYS_TYPE = T.ArrayType(POLYGON_TYPE)
DECODED_TYPE = T.StructType([T.StructField("gtype", T.IntegerType()), T.StructField("polys", POLYS_TYPE)])

_ARROW_POINT = pa.struct([("x", pa.float64()), ("y", pa.float64())])

# WKB type codes used here.
WKB_POINT, WKB_LINE, WKB_POLYGON = 1, 2, 3
WKB_MULTIPOINT, WKB_MULTILINE, WKB_MULTIPOLYGON, WKB_COLLECTION = 4, 5, 6, 7


class _Bad(Exception):
    pass


class _Sink:
    """Collects decoded polygons of a batch as flat coordinate arrays plus offsets."""

    def __init__(self) -> None:
        self.xs: list[np.ndarray] = []
        self.ys: list[np.ndarray] = []
        self.point_offsets = [0]
        self.ring_offsets = [0]
        self.poly_offsets = [0]
        self.n_points = 0

    def mark(self) -> tuple[int, int, int]:
        return (len(self.xs), len(self.point_offsets), len(self.ring_offsets))

    def rollback(self, mark: tuple[int, int, int]) -> None:
        nx, npo, nro = mark
        del self.xs[nx:]
        del self.ys[nx:]
        del self.point_offsets[npo:]
        del self.ring_offsets[nro:]
        self.n_points = self.point_offsets[-1]


def _dims(code: int) -> tuple[int, int]:
    """Base type and coordinate count of an ISO or extended WKB type code."""
    extended_z = bool(code & 0x80000000)
    extended_m = bool(code & 0x40000000)
    base = code & 0x0FFFFFFF
    ncoord = 2
    if base >= 3000:
        ncoord, base = 4, base - 3000
    elif base >= 2000:
        ncoord, base = 3, base - 2000
    elif base >= 1000:
        ncoord, base = 3, base - 1000
    ncoord += int(extended_z) + int(extended_m)
    return base, ncoord


def _read_geometry(buf: bytes, pos: int, sink: _Sink, keep_polygons: bool) -> tuple[int, int]:
    """Parse one geometry at ``pos``; append its polygon parts to ``sink``.

    Returns (base type, next position).
    """
    if pos + 5 > len(buf):
        raise _Bad()
    order = buf[pos]
    if order not in (0, 1):
        raise _Bad()
    fmt = "<" if order == 1 else ">"
    (code,) = struct.unpack_from(fmt + "I", buf, pos + 1)
    pos += 5
    if code & 0x20000000:
        pos += 4  # SRID of extended WKB
        code &= ~0x20000000
    base, ncoord = _dims(code)
    dtype = np.dtype(fmt + "f8")
    if base == WKB_POINT:
        return base, pos + 8 * ncoord
    if base == WKB_LINE:
        (n,) = struct.unpack_from(fmt + "I", buf, pos)
        return base, pos + 4 + 8 * ncoord * n
    if base == WKB_POLYGON:
        (nrings,) = struct.unpack_from(fmt + "I", buf, pos)
        pos += 4
        for _ in range(nrings):
            (npts,) = struct.unpack_from(fmt + "I", buf, pos)
            pos += 4
            end = pos + 8 * ncoord * npts
            if end > len(buf):
                raise _Bad()
            if keep_polygons:
                coords = np.frombuffer(buf, dtype=dtype, count=ncoord * npts, offset=pos).reshape(npts, ncoord)
                sink.xs.append(coords[:, 0])
                sink.ys.append(coords[:, 1])
                sink.n_points += npts
                sink.point_offsets.append(sink.n_points)
            pos = end
        if keep_polygons:
            sink.ring_offsets.append(len(sink.point_offsets) - 1)
        return base, pos
    if base in (WKB_MULTIPOINT, WKB_MULTILINE, WKB_MULTIPOLYGON, WKB_COLLECTION):
        (n,) = struct.unpack_from(fmt + "I", buf, pos)
        pos += 4
        for _ in range(n):
            _, pos = _read_geometry(buf, pos, sink, keep_polygons)
        return base, pos
    raise _Bad()


def decode_batch(values: pa.Array) -> pa.Array:
    """Decode a binary Arrow array into the ``DECODED_TYPE`` struct array."""
    sink = _Sink()
    gtypes: list[int | None] = []
    for value in values:
        if not value.is_valid:
            gtypes.append(None)
            sink.poly_offsets.append(len(sink.ring_offsets) - 1)
            continue
        item = memoryview(value.as_buffer()).cast("B")  # coordinates are read in place
        mark = sink.mark()
        try:
            base, end = _read_geometry(item, 0, sink, True)
            if end != len(item):
                raise _Bad()
            gtypes.append(base)
        except (_Bad, struct.error, ValueError):
            sink.rollback(mark)
            gtypes.append(-1)
        sink.poly_offsets.append(len(sink.ring_offsets) - 1)
    xs = np.concatenate(sink.xs) if sink.xs else np.zeros(0)
    ys = np.concatenate(sink.ys) if sink.ys else np.zeros(0)
    points = pa.StructArray.from_arrays([pa.array(xs, pa.float64()), pa.array(ys, pa.float64())], fields=list(_ARROW_POINT))
    rings = pa.ListArray.from_arrays(pa.array(sink.point_offsets, pa.int32()), points)
    polygons = pa.ListArray.from_arrays(pa.array(sink.ring_offsets, pa.int32()), rings)
    empty = pa.array([g is None or g < 0 for g in gtypes])
    polys = pa.ListArray.from_arrays(pa.array(sink.poly_offsets, pa.int32()), polygons, mask=empty)
    gtype_arr = pa.array(gtypes, pa.int32())
    return pa.StructArray.from_arrays([gtype_arr, polys], names=["gtype", "polys"],
                                      mask=pa.array([g is None for g in gtypes]))


def slices_by_points(ends: np.ndarray, most: int = 1 << 18) -> Iterator[tuple[int, int]]:
    """Cut items with points ``ends[i]:ends[i + 1]`` into (start, end) runs of about ``most`` points."""
    cuts = np.searchsorted(ends, np.arange(ends[0], ends[-1], most))
    cuts = np.unique(np.concatenate([[0], cuts, [len(ends) - 1]])).tolist()
    return zip(cuts[:-1], cuts[1:], strict=True)


def encode_batch(polys: pa.Array) -> pa.Array:
    """Encode a ``POLYS_TYPE`` Arrow array as little-endian MultiPolygon WKB."""
    if isinstance(polys, pa.ChunkedArray):
        polys = polys.combine_chunks()
    if len(polys) == 0:
        return pa.array([], pa.binary())
    poly_off = polys.offsets.to_numpy()
    polygons = polys.values
    ring_off = polygons.offsets.to_numpy()
    rings = polygons.values
    pt_off = rings.offsets.to_numpy()
    points = rings.values
    xs = points.field("x").to_numpy(zero_copy_only=False)
    ys = points.field("y").to_numpy(zero_copy_only=False)
    valid = polys.is_valid().to_numpy(zero_copy_only=False)
    head_poly = struct.pack("<BI", 1, WKB_POLYGON)
    out, ends = bytearray(), [0]  # one buffer for the whole batch
    for i in range(len(polys)):
        if valid[i]:
            p0, p1 = poly_off[i], poly_off[i + 1]
            out += struct.pack("<BII", 1, WKB_MULTIPOLYGON, p1 - p0)
            for p in range(p0, p1):
                r0, r1 = ring_off[p], ring_off[p + 1]
                out += head_poly
                out += struct.pack("<I", r1 - r0)
                for r in range(r0, r1):
                    a, b = pt_off[r], pt_off[r + 1]
                    out += struct.pack("<I", b - a)
                    out += np.column_stack([xs[a:b], ys[a:b]]).astype("<f8", copy=False).data.cast("B") if b > a else b""
        ends.append(len(out))
    return pa.Array.from_buffers(pa.binary(), len(polys), [
        pa.array(valid).buffers()[1], pa.py_buffer(np.array(ends, np.int32)), pa.py_buffer(out)])


@F.arrow_udf(DECODED_TYPE)
def _decode_udf(values: pa.Array) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return decode_batch(values)


@F.arrow_udf(T.BinaryType())
def _encode_udf(polys: pa.Array) -> pa.Array:
    return encode_batch(polys)


@F.arrow_udf(T.BinaryType())
def _polygons_only_udf(values: pa.Array) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return encode_batch(decode_batch(values).field("polys"))


def decode_geometry(col: Column | str) -> Column:
    """WKB bytes -> ``struct<gtype, polys>`` (see module docstring)."""
    return _decode_udf(F.col(col) if isinstance(col, str) else col)


def encode_multipolygon(col: Column | str) -> Column:
    """Nested polygon arrays -> MultiPolygon WKB (null stays null)."""
    return _encode_udf(F.col(col) if isinstance(col, str) else col)


def polygons_only(col: Column | str) -> Column:
    """WKB bytes -> MultiPolygon WKB of the polygon parts, in one pass; null for null or bad bytes."""
    return _polygons_only_udf(F.col(col) if isinstance(col, str) else col)
