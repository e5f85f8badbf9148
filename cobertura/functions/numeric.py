"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_to_int(col: Column | str) -> Column:
    """Round half away from zero, then cast to int (212.5 -> 213, -2.5 -> -3).

    A plain cast would truncate; ``round`` with scale 0 rounds half up (away from
    zero) for both decimals and doubles.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, 0).cast("int")


def year_suffix(col: Column | str) -> Column:
    """Integer of the last four characters when they are four ASCII digits, else null."""
    c = F.col(col) if isinstance(col, str) else col
    tail = F.substring(c, -4, 4)
    return F.when(c.rlike("[0-9]{4}\\z"), tail.cast("int"))


def code_suffix(col: Column | str) -> Column:
    """Integer of the last two characters of a dated class name (``d2019`` -> 19)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike("[0-9]{4}\\z"), F.substring(c, -2, 2).cast("int"))
