"""Area of grid cells on the GRS 80 ellipsoid.

A cell of width ``dλ`` radians between latitudes ``φs`` and ``φn`` covers
``dλ · a²(1 − e²)/2 · (q(φn) − q(φs))`` square metres, with
``q(φ) = sin φ / (1 − e² sin² φ) + atanh(e sin φ) / e``. The area depends only on
the grid row, so reports sum integer cell counts per row before multiplying.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# GRS 80 semi-major axis (metres) and inverse flattening.
GRS80_A = 6378137.0
GRS80_INV_F = 298.257222101
GRS80_F = 1.0 / GRS80_INV_F
GRS80_E2 = GRS80_F * (2.0 - GRS80_F)
GRS80_E = math.sqrt(GRS80_E2)


def _q(phi_rad: Column) -> Column:
    s = F.sin(phi_rad)
    return s / (F.lit(1.0) - F.lit(GRS80_E2) * s * s) + F.atanh(F.lit(GRS80_E) * s) / F.lit(GRS80_E)


def row_area_km2(row: Column, y0: float, px: float, py: float) -> Column:
    """Area in km² of one cell of ``row`` for a north-up grid with origin row edge ``y0``."""
    phi_n = F.lit(y0) - row.cast("double") * F.lit(py)
    phi_s = phi_n - F.lit(py)
    d_lambda = math.radians(px)
    factor = d_lambda * GRS80_A * GRS80_A * (1.0 - GRS80_E2) / 2.0
    return F.lit(factor) * (_q(F.radians(phi_n)) - _q(F.radians(phi_s))) / F.lit(1.0e6)


def row_area_km2_py(row: np.ndarray | int, y0: float, px: float, py: float) -> np.ndarray | float:
    """NumPy twin of :func:`row_area_km2`."""
    def q(phi: np.ndarray | float) -> np.ndarray | float:
        s = np.sin(phi)
        return s / (1.0 - GRS80_E2 * s * s) + np.arctanh(GRS80_E * s) / GRS80_E

    phi_n = y0 - row * py
    phi_s = phi_n - py
    factor = math.radians(px) * GRS80_A * GRS80_A * (1.0 - GRS80_E2) / 2.0
    return factor * (q(np.radians(phi_n)) - q(np.radians(phi_s))) / 1.0e6
