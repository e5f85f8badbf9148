"""Column helpers over decoded polygon arrays.

``polys`` is ``array<array<array<struct<x, y>>>>`` (polygons -> rings -> points),
as produced by :func:`cobertura.sources.wkb.decode_geometry`. Every helper here is
a built-in higher-order SQL function, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def all_points(polys: Column | str) -> Column:
    """Every vertex of every ring, flattened."""
    return F.flatten(F.flatten(_c(polys)))


def bbox(polys: Column | str) -> Column:
    """struct(xmin, ymin, xmax, ymax) over all vertices (null for no vertex)."""
    pts = all_points(polys)
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    return F.struct(
        F.array_min(xs).alias("xmin"),
        F.array_min(ys).alias("ymin"),
        F.array_max(xs).alias("xmax"),
        F.array_max(ys).alias("ymax"),
    )


def ring_edges(ring: Column) -> Column:
    """Consecutive vertex pairs of a ring as struct(x1, y1, x2, y2); none without points."""
    edges = F.greatest(F.size(ring) - 1, F.lit(0))
    return F.zip_with(
        F.slice(ring, 1, edges),
        F.slice(ring, 2, edges),
        lambda p, q: F.struct(p["x"].alias("x1"), p["y"].alias("y1"), q["x"].alias("x2"), q["y"].alias("y2")),
    )


def signed_area2(ring: Column) -> Column:
    """Twice the shoelace signed area of a ring (positive when counter-clockwise)."""
    edges = ring_edges(ring)
    return F.aggregate(
        edges,
        F.lit(0.0).cast("double"),
        lambda acc, e: acc + (e["x1"] * e["y2"] - e["x2"] * e["y1"]),
    )


def round_half_away(x: Column, digits: int) -> Column:
    return F.round(x, digits)


def round_polys(polys: Column | str, digits: int = 6) -> Column:
    """Round every coordinate half away from zero."""
    return F.transform(
        _c(polys),
        lambda poly: F.transform(
            poly,
            lambda ring: F.transform(
                ring,
                lambda p: F.struct(round_half_away(p["x"], digits).alias("x"), round_half_away(p["y"], digits).alias("y")),
            ),
        ),
    )


def orient_polys(polys: Column | str) -> Column:
    """Shells counter-clockwise, holes clockwise; zero-area rings keep their order."""
    return F.transform(
        _c(polys),
        lambda poly: F.transform(
            poly,
            lambda ring, i: F.when(
                ((i == 0) & (signed_area2(ring) < 0)) | ((i > 0) & (signed_area2(ring) > 0)),
                F.reverse(ring),
            ).otherwise(ring),
        ),
    )


def count_rings(polys: Column | str) -> Column:
    return F.aggregate(_c(polys), F.lit(0), lambda acc, poly: acc + F.size(poly))


def count_vertices(polys: Column | str) -> Column:
    return F.aggregate(
        _c(polys),
        F.lit(0),
        lambda acc, poly: acc + F.aggregate(poly, F.lit(0), lambda a2, ring: a2 + F.size(ring)),
    )
