"""Missing values: reports, patterns, flags and imputers.

Imputers follow fit/transform: ``fit`` runs the aggregates on the cluster and
keeps only the small statistics; ``transform`` is a projection (or, for
per-group statistics, an equi-join with the statistics table).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..core import (broadcast_if_small, col, field_type, is_numeric, is_text,
                    materialize, melt, nan_to_null, quote, sql_text, text_columns)
from ..functions.stats import rint_round
from . import profile
from .quantiles import exact_quantiles, quantile_dict


def missing_report(df: DataFrame) -> DataFrame:
    """Columns with a missing value: count, percentage to 2 places (half to
    even) and rank (most missing first, ties in table order)."""
    columns = df.columns
    pos = {c: i for i, c in enumerate(columns)}
    nc = profile.null_counts(df).where(F.col("n_missing") > 0)
    order = df.sparkSession.createDataFrame(list(pos.items()), "column_name string, _pos int")
    w = Window.orderBy(F.desc("n_missing"), F.asc("_pos"))
    return (nc.join(order, "column_name")
            .select("column_name", "n_missing",
                    rint_round(F.col("n_missing") * 100.0 / F.col("n_rows"), 2).alias("pct_missing"),
                    F.row_number().over(w).cast("int").alias("rank")))


def missing_patterns(df: DataFrame) -> DataFrame:
    """Each combination of null columns (in table order, comma-joined) with
    its row count. Partial aggregation keeps the common patterns map-side."""
    clean = nan_to_null(df)
    names = F.array(*[F.when(col(c).isNull(), F.lit(c)) for c in df.columns])
    n_null = sum((col(c).isNull().cast("int") for c in df.columns), F.lit(0))
    return (clean.select(F.array_join(names, ",").alias("pattern"), n_null.alias("n_missing_columns"))
            .groupBy("pattern", "n_missing_columns").agg(F.count(F.lit(1)).alias("n_rows")))


def partially_missing(df: DataFrame) -> list[str]:
    """Columns with at least one null and at least one value, table order."""
    nc = {r["column_name"]: r for r in profile.null_counts(df).collect()}
    return [c for c in df.columns if 0 < nc[c]["n_missing"] < nc[c]["n_rows"]]


def missing_correlation(df: DataFrame) -> DataFrame:
    """Pearson correlation between the null indicators of the columns that
    are partly missing, one row per unordered pair (in table order).

    For 0/1 indicators Pearson's r is exactly the phi coefficient
    (n n_ab - n_a n_b) / sqrt(n_a (n - n_a) n_b (n - n_b)), so one pass of
    counts replaces the co-moment sums.
    """
    clean = nan_to_null(df)
    cols = partially_missing(clean)
    pairs = [(i, j) for i in range(len(cols)) for j in range(i + 1, len(cols))]
    if not pairs:
        return df.sparkSession.createDataFrame([], "column_a string, column_b string, corr double")
    flags = clean.select(*[F.expr(f"CAST({quote(c)} IS NULL AS INT)").alias(f"f{i}") for i, c in enumerate(cols)])
    row = flags.agg(F.count(F.lit(1)).alias("n"),
                    *[F.expr(f"CAST(sum(f{i}) AS DOUBLE)").alias(f"m{i}") for i in range(len(cols))],
                    *[F.expr(f"CAST(sum(f{i} * f{j}) AS DOUBLE)").alias(f"b{i}_{j}") for i, j in pairs])
    entries = []
    for i, j in pairs:
        den = f"sqrt(m{i} * (n - m{i}) * m{j} * (n - m{j}))"
        r = f"CASE WHEN {den} > 0 THEN least(1.0D, greatest(-1.0D, (n * b{i}_{j} - m{i} * m{j}) / {den})) END"
        entries.append(f"named_struct('column_a', {sql_text(cols[i])}, 'column_b', {sql_text(cols[j])}, "
                       f"'corr', CAST({r} AS DOUBLE))")
    return row.select(F.expr(f"inline(array({', '.join(entries)}))"))


def missing_flags(df: DataFrame, columns, suffix: str = "_NA_FLAG") -> DataFrame:
    """Adds a 0/1 ``<col><suffix>`` column per chosen column."""
    clean = nan_to_null(df, columns)
    return df.withColumns({f"{c}{suffix}": clean_null(clean, c).cast("int") for c in columns})


def clean_null(df: DataFrame, name: str) -> Column:
    dt = field_type(df, name)
    c = col(name)
    if dt.simpleString() in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_vs_target(df: DataFrame, target: Column, columns) -> DataFrame:
    """Target mean and rows where each column is missing (flag 1) and
    present (flag 0)."""
    columns = list(columns)
    flags = df.select(target.cast("double").alias("_t"), *[col(c) for c in columns])
    long = melt(flags, columns, "int", ids=["_t"], value="flag",
                expr=lambda c: clean_null(flags, c).cast("int"))
    return long.groupBy("column_name", "flag").agg(
        F.avg("_t").alias("target_mean"), F.count(F.lit(1)).alias("n"))


def zero_to_null(df: DataFrame, exclude=()) -> DataFrame:
    """In numeric columns whose minimum is 0 (other than ``exclude``), turn
    0 into null. One aggregate finds the minima."""
    cands = [f.name for f in df.schema.fields
             if is_numeric(f.dataType) and f.name not in set(exclude)]
    if not cands:
        return df
    mins = nan_to_null(df, cands).agg(*[F.min(col(c)).alias(c) for c in cands]).first()
    chosen = [c for c in cands if mins[c] is not None and mins[c] == 0]
    return df.withColumns({c: F.nullif(col(c), F.lit(0).cast(field_type(df, c))) for c in chosen})


class ConstantModel:
    """Fills nulls with fixed values per column; numbers are widened to double
    when the fill is fractional."""

    def __init__(self, fills: dict):
        self.fills = fills

    def transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for c, v in self.fills.items():
            if v is None:
                continue
            dt = field_type(df, c)
            if is_numeric(dt):
                base = F.when(~F.isnan(col(c)), col(c)) if dt.simpleString() in ("double", "float") else col(c)
                out[c] = F.coalesce(base.cast("double"), F.lit(float(v)))
            else:
                out[c] = F.coalesce(col(c), F.lit(v))
        return df.withColumns(out) if out else df


class SimpleImputer:
    """Fill nulls with each column's mean, exact median or most frequent
    value (ties to the smallest)."""

    def __init__(self, columns, strategy: str = "mean"):
        self.columns, self.strategy = list(columns), strategy

    def fit(self, df: DataFrame) -> ConstantModel:
        clean = nan_to_null(df, self.columns)
        if self.strategy == "mean":
            row = clean.agg(*[F.avg(col(c)).alias(c) for c in self.columns]).first()
            return ConstantModel({c: row[c] for c in self.columns})
        if self.strategy == "median":
            q = quantile_dict(clean, self.columns, [0.5])
            return ConstantModel({c: q[(c, 0.5)] for c in self.columns})
        if self.strategy == "mode":
            return ConstantModel(modes(clean, self.columns))
        raise ValueError(f"unknown strategy {self.strategy}")


def modes(df: DataFrame, columns) -> dict:
    """Most frequent non-null value per column, ties to the smallest."""
    fills = {}
    for kind, cols in (("text", [c for c in columns if is_text(field_type(df, c))]),
                       ("num", [c for c in columns if not is_text(field_type(df, c))])):
        if not cols:
            continue
        vt = "string" if kind == "text" else "double"
        long = melt(df, cols, vt).where(F.col("value").isNotNull())
        counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        best = counts.groupBy("column_name").agg(
            F.min_by("value", F.struct(-F.col("n"), F.col("value"))).alias("mode"))
        for r in best.collect():
            fills[r["column_name"]] = r["mode"]
    return {c: fills.get(c) for c in columns}


def low_cardinality_text(df: DataFrame, max_levels: int = 10) -> list[str]:
    """Text columns with at most ``max_levels`` values, null counted as one."""
    texts = text_columns(df)
    dc = {r["column_name"]: r["n_distinct_with_null"]
          for r in profile.distinct_counts(df, texts).collect()}
    return [c for c in texts if dc[c] <= max_levels]


class GroupImputer:
    """Fill nulls with the mean or exact median of the row's group.

    Null keys and groups without values leave the gap. The statistics table
    has one row per group and is joined back by key (broadcast only when its
    row count is proven small); the exact median never gathers a group into
    one task, so a group holding a large share of rows is safe.
    """

    def __init__(self, columns, by, strategy: str = "mean"):
        self.columns, self.by, self.strategy = list(columns), list(by), strategy

    def fit(self, df: DataFrame) -> "GroupImputeModel":
        clean = nan_to_null(df, self.columns)
        keyed = clean.where(_all_not_null(self.by))
        if self.strategy == "mean":
            stats = keyed.groupBy(*[col(k) for k in self.by]).agg(
                *[F.avg(col(c)).alias(f"_fill_{i}") for i, c in enumerate(self.columns)])
        elif self.strategy == "median":
            stats = None
            for i, c in enumerate(self.columns):
                q = exact_quantiles(keyed, c, [0.5], by=self.by).select(
                    *self.by, F.col("value").alias(f"_fill_{i}"))
                stats = q if stats is None else stats.join(q, self.by, "full")
        else:
            raise ValueError(f"unknown strategy {self.strategy}")
        return GroupImputeModel(self.columns, self.by, materialize(stats))


def _all_not_null(keys) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & col(k).isNotNull()
    return cond


class GroupImputeModel:
    def __init__(self, columns, by, stats: DataFrame):
        self.columns, self.by, self.stats = columns, by, stats

    def transform(self, df: DataFrame) -> DataFrame:
        side = broadcast_if_small(self.stats)
        joined = nan_to_null(df, self.columns).join(side, self.by, "left")
        filled = joined.withColumns({
            c: F.coalesce(col(c).cast("double"), F.col(f"_fill_{i}"))
            for i, c in enumerate(self.columns)})
        return filled.select(*[col(c) for c in df.columns])
