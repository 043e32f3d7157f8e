"""Interquartile outlier fences and what is done with them: counting,
listing, removing and capping.

Fences are ``Q(q1) - 1.5 d`` and ``Q(q3) + 1.5 d`` with ``d = Q(q3) - Q(q1)``
and exact quantiles. Fitting is one set of aggregate passes for all columns;
applying fences is a projection or filter with the fences as literals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..core import col, nan_to_null
from .quantiles import quantile_dict


@dataclass(frozen=True)
class Fence:
    low: float | None
    up: float | None
    q_low: float | None = None
    q_up: float | None = None


def fit_fences(df: DataFrame, columns, q1: float = 0.25, q3: float = 0.75,
               factor: float = 1.5) -> dict[str, Fence]:
    """Fences of several columns, fitted on their non-null values."""
    columns = list(columns)
    q = quantile_dict(nan_to_null(df, columns), columns, [q1, q3])
    out = {}
    for c in columns:
        a, b = q[(c, float(q1))], q[(c, float(q3))]
        if a is None:
            out[c] = Fence(None, None)
        else:
            d = b - a
            out[c] = Fence(a - factor * d, b + factor * d, a, b)
    return out


def fences_frame(spark, fences: dict[str, Fence], q1: float, q3: float) -> DataFrame:
    rows = [(c, float(q1), float(q3), f.low, f.up) for c, f in fences.items()]
    return spark.createDataFrame(
        rows, "column_name string, q1 double, q3 double, low_limit double, up_limit double")


def below(c: Column, f: Fence) -> Column:
    return F.lit(False) if f.low is None else F.coalesce(c < F.lit(f.low), F.lit(False))


def above(c: Column, f: Fence) -> Column:
    return F.lit(False) if f.up is None else F.coalesce(c > F.lit(f.up), F.lit(False))


def outside(c: Column, f: Fence) -> Column:
    """True when the value lies strictly outside the fences; never null."""
    return below(c, f) | above(c, f)


def outlier_preview(df: DataFrame, column: str, fence: Fence, key: str, limit: int = 5,
                    threshold: int = 10) -> DataFrame:
    """Rows outside the fences for a quick look: the first ``limit`` by key
    when there are more than ``threshold`` of them, otherwise all."""
    rows = df.where(outside(col(column), fence))
    if rows.limit(threshold + 1).count() > threshold:
        return rows.orderBy(col(key)).limit(limit)
    return rows.orderBy(col(key))


def cap(c: Column, f: Fence) -> Column:
    """Replace values beyond a fence by the fence; null stays null."""
    c = c.cast("double")
    if f.low is None:
        return c
    return (F.when(c < F.lit(f.low), F.lit(f.low))
            .when(c > F.lit(f.up), F.lit(f.up)).otherwise(c))


def outlier_counts(df: DataFrame, fences: dict[str, Fence]) -> DataFrame:
    """(column_name, n_low, n_high) for every fenced column, in one scan."""
    clean = nan_to_null(df, list(fences))
    aggs, structs = [], []
    for i, (c, f) in enumerate(fences.items()):
        v = col(c)
        aggs += [F.count_if(below(v, f)).alias(f"_l{i}"), F.count_if(above(v, f)).alias(f"_h{i}")]
        structs.append(F.struct(F.lit(c).alias("column_name"), F.col(f"_l{i}").alias("n_low"),
                                F.col(f"_h{i}").alias("n_high")))
    return clean.agg(*aggs).select(F.inline(F.array(*structs)))


def cap_columns(df: DataFrame, fences: dict[str, Fence]) -> DataFrame:
    """The table with every fenced column capped (as double); NaN becomes null."""
    clean = nan_to_null(df, list(fences))
    return clean.withColumns({c: cap(col(c), f) for c, f in fences.items()})


def remove_outliers(df: DataFrame, fences: dict[str, Fence]) -> DataFrame:
    """Rows with no value strictly outside any fence; nulls never remove a row."""
    cond = F.lit(False)
    for c, f in fences.items():
        v = col(c)
        if df.schema[c].dataType.simpleString() in ("double", "float"):
            v = F.when(~F.isnan(v), v)
        cond = cond | outside(v, f)
    return df.where(~cond)


class OutlierCapper:
    """Estimator: fit fences on a table, then cap any table with them."""

    def __init__(self, columns, q1: float = 0.25, q3: float = 0.75):
        self.columns, self.q1, self.q3 = list(columns), q1, q3

    def fit(self, df: DataFrame) -> "OutlierCapModel":
        return OutlierCapModel(fit_fences(df, self.columns, self.q1, self.q3))


class OutlierCapModel:
    def __init__(self, fences: dict[str, Fence]):
        self.fences = fences

    def transform(self, df: DataFrame) -> DataFrame:
        return cap_columns(df, self.fences)
