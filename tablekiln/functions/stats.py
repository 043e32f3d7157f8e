"""Numeric column expressions with no direct Spark SQL built-in."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Abramowitz and Stegun, formula 7.1.26: erf(x) = 1 - (a1 t + ... + a5 t^5) e^(-x^2)
# with t = 1 / (1 + p x), for x >= 0; absolute error below 1.5e-7.
_AS_P = 0.3275911
_AS_A = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def erfc(x: Column) -> Column:
    """Complementary error function of a non-negative argument, as a Column."""
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(_AS_P) * x)
    poly = F.lit(0.0)
    for a in reversed(_AS_A):
        poly = (poly + F.lit(a)) * t
    return poly * F.exp(-x * x)


def rint_round(x: Column, places: int = 2) -> Column:
    """Round to ``places`` decimals by scaling and rounding half to even, as
    NumPy does (``round(0.125, 2)`` gives 0.12, ``1.015`` gives 1.01)."""
    scale = float(10 ** places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)
