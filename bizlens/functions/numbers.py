"""Numeric expressions: safe percentages and exact money arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct(part: str | Column, whole: str | Column) -> Column:
    """``100 * part / whole`` as a double; NULL when ``whole`` is 0 or NULL."""
    return F.try_divide(_col(part).cast("double") * 100.0, _col(whole).cast("double"))


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double; NULL when ``den`` is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def money(c: str | Column, precision: int = 12, scale: int = 2) -> Column:
    """A price as an exact decimal, so sums carry no floating-point noise."""
    return _col(c).cast(f"decimal({precision},{scale})")


def round_half_up_ratio(num: str | Column, den: str | Column, places: int = 2,
                        precision: int = 12) -> Column:
    """Whole numbers ``num / den`` rounded half away from zero to ``places``, exactly.

    The result is found by whole-number division, so no rounded quotient is
    rounded again.  NULL when ``den`` is 0 or NULL.
    """
    n, d = _col(num).cast("decimal(20,0)"), _col(den).cast("decimal(20,0)")
    doubled = F.abs(n) * (2 * 10 ** places) + F.abs(d)
    halves = F.abs(d) * 2
    steps = (doubled - doubled % halves) / halves
    sign = F.when(n * d < 0, F.lit(-1)).otherwise(F.lit(1))
    return F.when(d != 0, sign * steps / 10 ** places).cast(f"decimal({precision},{places})")
