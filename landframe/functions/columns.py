"""Null-safe arithmetic and binning as built-in Spark expressions.

All helpers return ``Column`` objects, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_non_finite(c: Column | str) -> Column:
    """True for NaN, +Infinity and -Infinity; false for finite values and null."""
    c = _col(c)
    return F.isnan(c) | (c == F.lit(float("inf"))) | (c == F.lit(float("-inf")))


def finite_or_null(c: Column | str) -> Column:
    """The value if finite, else null (NaN and infinities become null)."""
    c = _col(c)
    return F.when(~is_non_finite(c), c)


def null_as(c: Column | str, value) -> Column:
    """Replace null (and, for doubles, NaN) by a constant."""
    c = _col(c)
    return F.coalesce(F.nanvl(c, F.lit(None)), F.lit(value))


def safe_div(a: Column | str, b: Column | str) -> Column:
    """a / b as a double, null when b is 0 or null (never an ANSI error)."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def floor_div(a: Column | str, b: int) -> Column:
    """Python-style floor division for integers, also for negative values."""
    return F.floor(_col(a) / F.lit(b)).cast("long")


def bin_right_closed(c: Column | str, edges: Sequence[float], labels: Sequence[int]) -> Column:
    """Label of the right-closed bin (edges[i], edges[i+1]] holding the value; null outside."""
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per bin")
    c = _col(c)
    expr = None
    for lo, hi, lab in zip(edges[:-1], edges[1:], labels):
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(lab)) if expr is None else expr.when(cond, F.lit(lab))
    return expr
