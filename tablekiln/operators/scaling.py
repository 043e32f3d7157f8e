"""Scalers and binners with fit/transform.

Scalers ignore missing values when fitting, keep them when transforming,
and treat a zero spread as 1. Statistics use the population deviation and
exact quantiles, which is where the ``pyspark.ml`` scalers differ (sample
deviation, approximate quantiles, constant columns mapped to 0.5).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..core import col, nan_to_null
from .quantiles import quantile_dict


def _spread(s):
    return 1.0 if s is None or s == 0 else s


class AffineModel:
    """x -> (x - centre) / scale * span + low per column, with inverse."""

    def __init__(self, params: dict, output: dict | None = None, low: float = 0.0, span: float = 1.0):
        self.params, self.output = params, dict(output or {})
        self.low, self.span = low, span

    def expr(self, c: str) -> Column:
        centre, scale = self.params[c]
        x = col(c).cast("double")
        x = F.when(~F.isnan(x), x)
        if centre is None:
            return x
        out = (x - F.lit(centre)) / F.lit(scale)
        if self.span != 1.0 or self.low != 0.0:
            out = out * F.lit(self.span) + F.lit(self.low)
        return out

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({self.output.get(c, c): self.expr(c) for c in self.params})

    def inverse(self, df: DataFrame, names: dict | None = None) -> DataFrame:
        """Back to original units. ``names`` maps scaled column -> output column."""
        out = {}
        for c, (centre, scale) in self.params.items():
            src = self.output.get(c, c)
            x = col(src).cast("double")
            if centre is not None:
                x = (x - F.lit(self.low)) / F.lit(self.span) * F.lit(scale) + F.lit(centre)
            out[(names or {}).get(src, src)] = x
        return df.withColumns(out)


class StandardScaler:
    """(x - mean) / population deviation."""

    def __init__(self, columns, output=None):
        self.columns, self.output = list(columns), output

    def fit(self, df: DataFrame) -> AffineModel:
        clean = nan_to_null(df, self.columns)
        row = clean.agg(*[F.avg(col(c)).alias(f"m{i}") for i, c in enumerate(self.columns)],
                        *[F.stddev_pop(col(c)).alias(f"s{i}") for i, c in enumerate(self.columns)]).first()
        return AffineModel({c: (row[f"m{i}"], _spread(row[f"s{i}"]))
                            for i, c in enumerate(self.columns)}, self.output)


class RobustScaler:
    """(x - median) / (Q(0.75) - Q(0.25)) with exact quantiles."""

    def __init__(self, columns, output=None):
        self.columns, self.output = list(columns), output

    def fit(self, df: DataFrame) -> AffineModel:
        q = quantile_dict(df, self.columns, [0.25, 0.5, 0.75])
        params = {}
        for c in self.columns:
            med = q[(c, 0.5)]
            iqr = None if med is None else q[(c, 0.75)] - q[(c, 0.25)]
            params[c] = (med, _spread(iqr))
        return AffineModel(params, self.output)


class MinMaxScaler:
    """(x - min) / (max - min), mapped to ``feature_range``."""

    def __init__(self, columns, feature_range=(0.0, 1.0), output=None):
        self.columns, self.output = list(columns), output
        self.low, self.high = feature_range

    def fit(self, df: DataFrame) -> AffineModel:
        clean = nan_to_null(df, self.columns)
        row = clean.agg(*[F.min(col(c)).alias(f"a{i}") for i, c in enumerate(self.columns)],
                        *[F.max(col(c)).alias(f"b{i}") for i, c in enumerate(self.columns)]).first()
        params = {}
        for i, c in enumerate(self.columns):
            lo, hi = row[f"a{i}"], row[f"b{i}"]
            params[c] = (None, 1.0) if lo is None else (float(lo), _spread(float(hi) - float(lo)))
        return AffineModel(params, self.output, self.low, self.high - self.low)


class QuantileBinner:
    """``q`` bins at exact quantile edges, closed on the right, the first
    including the minimum. Repeated edges raise, as the bins would be
    ambiguous. Values outside the fitted range give null."""

    def __init__(self, column: str, q: int, output: str):
        self.column, self.q, self.output = column, q, output

    def fit(self, df: DataFrame) -> "EdgeBinModel":
        probs = [i / self.q for i in range(self.q + 1)]
        qd = quantile_dict(df, [self.column], probs)
        edges = [qd[(self.column, float(p))] for p in probs]
        if any(e is None for e in edges):
            raise ValueError(f"{self.column} has no values to bin")
        if len(set(edges)) != len(edges):
            raise ValueError(f"bin edges of {self.column} are not unique: {edges}")
        return EdgeBinModel(self.column, edges, list(range(self.q)), self.output, include_lowest=True)


class EdgeBinModel:
    """Bins ``(e_i, e_{i+1}]`` labelled in order; the lowest edge itself is
    included only with ``include_lowest``; out of range gives null."""

    def __init__(self, column: str, edges, labels, output: str, include_lowest: bool = False):
        self.column, self.edges, self.labels = column, list(edges), list(labels)
        self.output, self.include_lowest = output, include_lowest

    def expr(self) -> Column:
        return bin_edges(col(self.column), self.edges, self.labels, self.include_lowest)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.output, self.expr())


def bin_edges(x: Column, edges, labels, include_lowest: bool = False) -> Column:
    """Label of the right-closed bin holding x, else null."""
    x = x.cast("double")
    out = None
    for i, lab in enumerate(labels):
        a, b = float(edges[i]), float(edges[i + 1])
        cond = (x > a) & (x <= b)
        if include_lowest and i == 0:
            cond = (x >= a) & (x <= b)
        out = F.when(cond, F.lit(lab)) if out is None else out.when(cond, F.lit(lab))
    return out
