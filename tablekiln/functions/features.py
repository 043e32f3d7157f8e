"""Row-level derived features: flags, bands, crosses and arithmetic.

All are Column-to-Column functions, so a feature stage is one projection
that Catalyst fuses with its neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def presence_flag(c: Column) -> Column:
    """1 if a value is present, else 0."""
    return c.isNotNull().cast("int")


def membership_flag(c: Column, values) -> Column:
    """1 if the value is one of ``values``, else 0 (also when missing)."""
    return F.when(c.isin(*values), F.lit(1)).otherwise(F.lit(0))


def equals(c: Column, value) -> Column:
    """Null-safe equality: never null."""
    return c.eqNullSafe(F.lit(value))


def any_flag(tests) -> Column:
    out = F.lit(False)
    for t in tests:
        out = out | F.coalesce(t, F.lit(False))
    return out.cast("int")


def all_flag(tests) -> Column:
    out = F.lit(True)
    for t in tests:
        out = out & F.coalesce(t, F.lit(False))
    return out.cast("int")


def row_match_count(columns, value) -> Column:
    """How many of the given columns equal ``value`` in this row."""
    return sum((equals(c, value).cast("int") for c in columns), F.lit(0)).cast("int")


@dataclass(frozen=True)
class Band:
    """A labelled range; a None end is unbounded."""
    label: str
    low: float | None = None
    high: float | None = None
    low_closed: bool = True
    high_closed: bool = False

    def test(self, x: Column) -> Column:
        cond = F.lit(True)
        if self.low is not None:
            cond = cond & ((x >= F.lit(self.low)) if self.low_closed else (x > F.lit(self.low)))
        if self.high is not None:
            cond = cond & ((x <= F.lit(self.high)) if self.high_closed else (x < F.lit(self.high)))
        return cond


def range_bands(x: Column, bands) -> Column:
    """The label of the first band holding x; no band (or null) gives null."""
    out = None
    for b in bands:
        out = F.when(b.test(x), F.lit(b.label)) if out is None else out.when(b.test(x), F.lit(b.label))
    return out


def cross_category(*parts: Column) -> Column:
    """Concatenate labels; null if any part is null."""
    return F.concat(*parts)


def in_range_label(x: Column, low, high, inside: str, outside: str) -> Column:
    """``inside`` within the closed range, otherwise (missing too) ``outside``."""
    return F.when(x.between(F.lit(low), F.lit(high)), F.lit(inside)).otherwise(F.lit(outside))


def ratio(a: Column, b: Column, offset: float = 0.0) -> Column:
    """a / (b + offset); null when the denominator is 0 or a side is null."""
    den = b.cast("double") + F.lit(offset) if offset else b.cast("double")
    return F.try_divide(a.cast("double"), den)


def product(a: Column, b: Column) -> Column:
    """a * b in double, so large integers cannot overflow."""
    return a.cast("double") * b.cast("double")


def sum_feature(columns, constant: float = 0) -> Column:
    """Sum of columns plus a constant (family size is SibSp + Parch + 1);
    null when any term is null."""
    out = F.lit(constant)
    for c in columns:
        out = out + c
    return out
