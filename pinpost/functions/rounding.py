"""Rounding rules of the quality reports.

Shares are rounded to 2 decimals with halves away from zero, computed from the
exact ratio of two counts; statistics of doubles are rounded to 2 decimals
with halves away from zero on their decimal value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _int_div(a: Column, b: Column) -> Column:
    """Integral division of longs, exact at any size."""
    return F.call_function("div", a, b)


def pct2(part, whole) -> Column:
    """``part * 100 / whole`` rounded to 2 decimals, halves up, using exact
    integer arithmetic: ``floor((20000 * part + whole) / (2 * whole)) / 100``.
    Null when ``whole`` is 0 or null."""
    part, whole = _col(part).cast("long"), _col(whole).cast("long")
    return F.when(whole > 0, _int_div(part * 20000 + whole, whole * 2) / 100.0)


def pct(part, whole) -> Column:
    """``part * 100 / whole`` as an unrounded double; null when ``whole`` is 0."""
    return F.try_divide(_col(part).cast("double") * 100.0, _col(whole).cast("double"))


def round2(c) -> Column:
    """Round a double to 2 decimals, halves away from zero."""
    return F.round(_col(c), 2)
