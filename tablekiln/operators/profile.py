"""Column profiling: null counts, distinct counts, roles, summaries,
correlations, histograms, box plots and the two-proportion z-test.

Every report is one or a few scans: statistics for all columns are computed
in one aggregate, and per-value work goes through an unpivot to a long
``(column_name, value)`` form so that one shuffle serves all columns.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..core import (col, field_type, is_numeric, is_text, melt, nan_to_null, quote,
                    sql_text, type_name)
from ..functions.stats import erfc
from .quantiles import column_quantiles, quantile_dict

CAT_TH = 10
CAR_TH = 20


def _long_form(df: DataFrame, columns, value_type: str, value_expr=None) -> DataFrame:
    """Unpivot columns of one type family into ``(column_name, value)``."""
    return melt(df, list(columns), value_type, expr=value_expr)


def _families(df: DataFrame, columns):
    """Split columns into text, integral, floating and other families."""
    fam = {"string": [], "long": [], "double": [], "other": []}
    for c in columns:
        dt = field_type(df, c)
        if is_text(dt):
            fam["string"].append(c)
        elif isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            fam["long"].append(c)
        elif is_numeric(dt):
            fam["double"].append(c)
        else:
            fam["other"].append(c)
    return fam


def level_text(df: DataFrame, name: str) -> Column:
    """A column's values as text: integers without a decimal point, doubles
    as Spark prints them ('2.0'), text unchanged."""
    return col(name).cast("string")


def null_counts(df: DataFrame, columns=None) -> DataFrame:
    """Missing and present counts per column (NaN counts as missing)."""
    columns = list(columns or df.columns)
    clean = nan_to_null(df, columns)
    agg = clean.agg(F.count(F.lit(1)).alias("_n"),
                    *[F.expr(f"count_if({quote(c)} IS NULL)").alias(f"_m{i}") for i, c in enumerate(columns)])
    rows = ", ".join(f"named_struct('column_name', {sql_text(c)}, 'n_missing', _m{i})"
                     for i, c in enumerate(columns))
    return (agg.select("_n", F.expr(f"inline(array({rows}))"))
            .select("column_name", "n_missing",
                    (F.col("_n") - F.col("n_missing")).alias("n_present"),
                    (F.col("n_missing") > 0).alias("any_missing"),
                    F.col("_n").alias("n_rows")))


def distinct_counts(df: DataFrame, columns=None) -> DataFrame:
    """Exact distinct non-null values per column, plus one if any null.

    One unpivot per type family, then a distinct on ``(column, value)``:
    low-cardinality columns collapse map-side, high-cardinality ones shuffle
    only their distinct values.
    """
    columns = list(columns or df.columns)
    clean = nan_to_null(df, columns)
    counts = _distinct_only(clean, columns)
    nulls = null_counts(clean, columns).select("column_name", "n_missing", "n_rows")
    order = df.sparkSession.createDataFrame(
        [(c, i, type_name(field_type(df, c))) for i, c in enumerate(columns)],
        "column_name string, _pos int, data_type string")
    return (order.join(nulls, "column_name").join(counts, "column_name", "left")
            .select("column_name", "_pos", "data_type", "n_rows", "n_missing",
                    F.coalesce("n_distinct", F.lit(0).cast("long")).alias("n_distinct"))
            .withColumn("n_distinct_with_null",
                        F.col("n_distinct") + (F.col("n_missing") > 0).cast("long"))
            .orderBy("_pos"))


def _distinct_only(clean: DataFrame, columns) -> DataFrame:
    """(column_name, n_distinct) for the columns that hold any value."""
    parts = []
    for kind, cols in _families(clean, columns).items():
        if not cols:
            continue
        vt = "string" if kind == "other" else kind
        long = _long_form(clean, cols, vt).where(F.col("value").isNotNull())
        parts.append(long.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct")))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    return counts


def approx_distinct_counts(df: DataFrame, columns=None, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ distinct estimates per column in one scan; exact for 0
    and for a single distinct value (checked with min = max)."""
    columns = list(columns or df.columns)
    clean = nan_to_null(df, columns)
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.approx_count_distinct(col(c), rsd).alias(f"_a{i}"),
                 F.count(col(c)).alias(f"_n{i}"),
                 (F.min(col(c)) == F.max(col(c))).alias(f"_e{i}")]
    row = clean.agg(*aggs)
    est = lambda i: (F.when(F.col(f"_n{i}") == 0, F.lit(0).cast("long"))
                     .when(F.col(f"_e{i}"), F.lit(1).cast("long"))
                     .otherwise(F.col(f"_a{i}")))
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), est(i).alias("approx_distinct"))
        for i, c in enumerate(columns)])))


def role_of(dt: T.DataType, n_distinct: int, cat_th: int = CAT_TH, car_th: int = CAR_TH):
    """(role, numeric_but_categorical) from a column's type and distinct count.

    Text is 'cardinal' above ``car_th`` levels, else 'categorical'. Numbers
    (and booleans) are 'categorical' below ``cat_th`` levels, else
    'numeric'. Dates, times and nested types get 'other'.
    """
    if is_text(dt):
        return ("cardinal" if n_distinct > car_th else "categorical"), False
    if is_numeric(dt) or isinstance(dt, T.BooleanType):
        if n_distinct < cat_th:
            return "categorical", True
        return "numeric", False
    return "other", False


def column_roles(df: DataFrame, cat_th: int = CAT_TH, car_th: int = CAR_TH) -> DataFrame:
    """Role of every column: (column_name, data_type, n_distinct, role,
    numeric_but_categorical), in table order."""
    counts = {r["column_name"]: r["n_distinct"]
              for r in _distinct_only(nan_to_null(df), df.columns).collect()}
    rows = []
    for c in df.columns:
        dt = field_type(df, c)
        n = counts.get(c, 0)
        role, nbc = role_of(dt, n, cat_th, car_th)
        rows.append((c, type_name(dt), n, role, nbc))
    return df.sparkSession.createDataFrame(
        rows, "column_name string, data_type string, n_distinct bigint, role string, "
              "numeric_but_categorical boolean")


def role_lists(df: DataFrame, cat_th: int = CAT_TH, car_th: int = CAR_TH) -> dict:
    """``{'categorical': [...], 'numeric': [...], 'cardinal': [...], 'other': [...],
    'distinct': {col: n}}`` with columns in table order and exact distinct counts."""
    out = {"categorical": [], "numeric": [], "cardinal": [], "other": [], "distinct": {}}
    for r in column_roles(df, cat_th, car_th).collect():
        out[r["role"]].append(r["column_name"])
        out["distinct"][r["column_name"]] = r["n_distinct"]
    return out


def table_overview(df: DataFrame, probs=(0.0, 0.05, 0.5, 0.95, 0.99, 1.0)) -> DataFrame:
    """Type, row and null counts and exact quantiles of every column."""
    columns = df.columns
    clean = nan_to_null(df)
    nums = [c for c in columns if is_numeric(field_type(df, c))]
    nulls = null_counts(clean)
    q = column_quantiles(clean, nums, probs)
    names = [f"q{int(round(p * 100)):02d}" for p in probs]
    wide = q.groupBy("column_name").pivot("p", [float(p) for p in probs]).agg(F.first("value"))
    wide = wide.select("column_name", *[F.col(quote(str(float(p)))).alias(n)
                                        for p, n in zip(probs, names)])
    order = df.sparkSession.createDataFrame(
        [(c, i, type_name(field_type(df, c))) for i, c in enumerate(columns)],
        "column_name string, _pos int, data_type string")
    return (order.join(nulls, "column_name").join(wide, "column_name", "left")
            .orderBy("_pos")
            .select("column_name", "data_type", "n_rows", F.col("n_missing").alias("n_null"), *names))


def numeric_summary(df: DataFrame, columns, probs) -> DataFrame:
    """Count, mean, sample deviation, min, max and exact percentiles."""
    columns = list(columns)
    clean = nan_to_null(df, columns)
    long = _long_form(clean, columns, "double").where(F.col("value").isNotNull())
    base = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    q = column_quantiles(clean, columns, probs)
    names = [f"p{int(round(p * 100)):02d}" for p in probs]
    wide = q.groupBy("column_name").pivot("p", [float(p) for p in probs]).agg(F.first("value"))
    wide = wide.select("column_name", *[F.col(quote(str(float(p)))).alias(n)
                                        for p, n in zip(probs, names)])
    order = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)],
                                            "column_name string, _pos int")
    return (order.join(base, "column_name", "left").join(wide, "column_name", "left")
            .orderBy("_pos")
            .select("column_name", F.coalesce("n", F.lit(0).cast("long")).alias("n"),
                    "mean", F.when(F.col("n") >= 2, F.col("std")).alias("std"),
                    "min", *names, "max"))


def level_counts(df: DataFrame, columns) -> DataFrame:
    """``(column_name, level, n)`` for every non-null level, levels as text."""
    columns = list(columns)
    clean = nan_to_null(df, columns)
    long = _long_form(clean, columns, "string", lambda c: level_text(clean, c))
    return (long.where(F.col("value").isNotNull())
            .groupBy("column_name", F.col("value").alias("level"))
            .agg(F.count(F.lit(1)).alias("n")))


def category_summary(df: DataFrame, columns) -> DataFrame:
    """Count and percentage (0-100, of all rows) of each level."""
    total = df.count()
    return (level_counts(df, columns)
            .withColumn("pct", F.col("n") * 100.0 / F.lit(total))
            .select("column_name", "level", "n", "pct"))


def target_level_summary(df: DataFrame, target: Column, columns) -> DataFrame:
    """Per column and level: rows, target mean, levels count and share."""
    columns = list(columns)
    clean = nan_to_null(df, columns)
    long = melt(clean.withColumn("_t", target.cast("double")), columns, "string",
                ids=["_t"], value="level", expr=lambda c: level_text(clean, c))
    return (long.where(F.col("level").isNotNull())
            .groupBy("column_name", "level")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("_t").alias("target_mean")))


def target_category_summary(df: DataFrame, target: Column, columns) -> DataFrame:
    total = df.count()
    return (target_level_summary(df, target, columns)
            .withColumn("pct", F.col("n") * 100.0 / F.lit(total))
            .select("column_name", "level", "target_mean", "n", "pct"))


def rare_level_report(df: DataFrame, target: Column, columns) -> DataFrame:
    """Levels per column with count, share of all rows and target mean."""
    total = df.count()
    s = target_level_summary(df, target, columns)
    levels = s.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_levels"))
    return (s.join(F.broadcast(levels), "column_name")
            .select("column_name", "n_levels", "level", "n",
                    (F.col("n") / F.lit(total)).alias("ratio"), "target_mean"))


def target_numeric_summary(df: DataFrame, target: str, columns) -> DataFrame:
    """Mean of each numeric column per target value, in long form."""
    columns = list(columns)
    clean = nan_to_null(df, columns)
    wide = clean.groupBy(col(target).alias(target)).agg(
        *[F.avg(col(c)).alias(c) for c in columns])
    return wide.select(col(target), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), col(c).cast("double").alias("mean"))
        for c in columns])))


def _pair_corr(a: Column, b: Column):
    sxy = F.regr_sxy(b, a)
    sxx = F.regr_sxx(b, a)
    syy = F.regr_syy(b, a)
    return sxy, sxx, syy


def correlation_matrix(df: DataFrame, columns, ordered: bool = True) -> DataFrame:
    """Pearson correlation of every pair over rows where both are present.

    Each row is spread into one (pair, x, y) entry per column pair and the
    co-moments are aggregated per pair; the aggregation is partial, so each
    task sends one small buffer per pair. A pair with zero variance gives
    null instead of raising.
    """
    columns = list(columns)
    clean = nan_to_null(df, columns)
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    entries = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"),
                                 col(columns[i]).cast("double").alias("x"),
                                 col(columns[j]).cast("double").alias("y")) for i, j in pairs])
    long = clean.select(F.inline(entries))
    mom = long.groupBy("i", "j").agg(F.regr_sxy("y", "x").alias("sxy"), F.regr_sxx("y", "x").alias("sxx"),
                                     F.regr_syy("y", "x").alias("syy"))
    den = F.sqrt(F.col("sxx") * F.col("syy"))
    r = F.when(F.col("i") == F.col("j"), F.when(den > 0, F.lit(1.0))).otherwise(
        F.when(den > 0, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("sxy") / den))))
    names = F.array(*[F.lit(c) for c in columns])
    upper = mom.select(F.element_at(names, F.col("i") + 1).alias("column_a"),
                       F.element_at(names, F.col("j") + 1).alias("column_b"), r.alias("corr"),
                       F.col("i"), F.col("j"))
    if not ordered:
        return upper.where(F.col("i") < F.col("j")).select("column_a", "column_b", "corr")
    lower = upper.where(F.col("i") < F.col("j")).select(
        F.col("column_b").alias("column_a"), F.col("column_a").alias("column_b"), "corr")
    return upper.select("column_a", "column_b", "corr").unionByName(lower)


def target_correlation(df: DataFrame, target: Column, columns) -> DataFrame:
    """Correlation of each column with the target, ranked by signed value."""
    columns = list(columns)
    clean = nan_to_null(df, columns).withColumn("_target", target.cast("double"))
    aggs = []
    for i, c in enumerate(columns):
        sxy, sxx, syy = _pair_corr(col(c).cast("double"), F.col("_target"))
        aggs += [sxy.alias(f"_xy{i}"), sxx.alias(f"_xx{i}"), syy.alias(f"_yy{i}")]
    row = clean.agg(*aggs)
    structs = []
    for i, c in enumerate(columns):
        den = F.sqrt(F.col(f"_xx{i}") * F.col(f"_yy{i}"))
        structs.append(F.struct(F.lit(c).alias("column_name"),
                                F.when(den > 0, F.col(f"_xy{i}") / den).alias("corr")))
    out = row.select(F.inline(F.array(*structs)))
    from pyspark.sql import Window
    w = Window.orderBy(F.desc_nulls_last("corr"), "column_name")
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def proportion_ztest(df: DataFrame, in_first: Column, successes: Column, names) -> DataFrame:
    """Two-sided two-proportion z-test of group 1 (``in_first``) against the
    rest. ``names`` = (n1, s1, n2, s2) output column names."""
    n1, s1, n2, s2 = names
    g = F.coalesce(in_first, F.lit(False))
    agg = df.agg(F.count_if(g).alias(n1),
                 F.coalesce(F.sum(F.when(g, successes)), F.lit(0)).cast("long").alias(s1),
                 F.count_if(~g).alias(n2),
                 F.coalesce(F.sum(F.when(~g, successes)), F.lit(0)).cast("long").alias(s2))
    a, b, c, d = (F.col(x).cast("double") for x in (n1, s1, n2, s2))
    p1, p2, pooled = b / a, d / c, (b + d) / (a + c)
    var = pooled * (1 - pooled) * (1 / a + 1 / c)
    z = F.when((a > 0) & (c > 0) & (pooled > 0) & (pooled < 1), (p1 - p2) / F.sqrt(var))
    return agg.select(n1, s1, n2, s2, z.alias("z")).withColumn(
        "p_value", erfc(F.abs(F.col("z")) / F.lit(math.sqrt(2.0))))


def histogram(df: DataFrame, columns, bins: int = 20) -> DataFrame:
    """Equal-width bin counts from min to max per column, empty bins kept.

    Bin b holds [lo + b w, lo + (b + 1) w), the last also holds the maximum;
    a constant column is widened by 0.5 each way.
    """
    columns = list(columns)
    clean = nan_to_null(df, columns)
    long = _long_form(clean, columns, "double").where(F.col("value").isNotNull())
    rng = long.groupBy("column_name").agg(F.min("value").alias("_mn"), F.max("value").alias("_mx"))
    rng = rng.select("column_name",
                     F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
                     F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"))
    rng = rng.withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    v, lo, w = F.col("value"), F.col("_lo"), F.col("_w")
    b0 = F.floor((v - lo) / w)
    b1 = (F.when(v < lo + b0 * w, b0 - 1).when(v >= lo + (b0 + 1) * w, b0 + 1).otherwise(b0))
    counts = (long.join(F.broadcast(rng), "column_name")
              .withColumn("bin", F.least(F.lit(bins - 1), F.greatest(F.lit(0), b1)).cast("int"))
              .groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("n")))
    grid = (rng.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
            .select("column_name", "bin", (lo + F.col("bin") * w).alias("lower"),
                    (lo + (F.col("bin") + 1) * w).alias("upper")))
    return (grid.join(counts, ["column_name", "bin"], "left")
            .select("column_name", "bin", "lower", "upper",
                    F.coalesce("n", F.lit(0).cast("long")).alias("n")))


def boxplot_stats(df: DataFrame, columns) -> DataFrame:
    """Quartiles, whiskers (furthest values inside the 1.5 IQR fences) and
    the number of points beyond, per column."""
    columns = list(columns)
    clean = nan_to_null(df, columns)
    q = quantile_dict(clean, columns, [0.25, 0.5, 0.75])
    structs = []
    aggs = []
    for i, c in enumerate(columns):
        q1, med, q3 = q[(c, 0.25)], q[(c, 0.5)], q[(c, 0.75)]
        v = col(c).cast("double")
        if q1 is None:
            aggs += [F.count(v).alias(f"_n{i}"), F.lit(None).cast("double").alias(f"_lw{i}"),
                     F.lit(None).cast("double").alias(f"_uw{i}"), F.lit(0).cast("long").alias(f"_b{i}")]
        else:
            iqr = q3 - q1
            low, up = q1 - 1.5 * iqr, q3 + 1.5 * iqr
            aggs += [F.count(v).alias(f"_n{i}"),
                     F.min(F.when(v >= low, v)).alias(f"_lw{i}"),
                     F.max(F.when(v <= up, v)).alias(f"_uw{i}"),
                     F.count_if((v < low) | (v > up)).alias(f"_b{i}")]
        structs.append(F.struct(
            F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("n"),
            F.lit(q1).cast("double").alias("q1"), F.lit(med).cast("double").alias("median"),
            F.lit(q3).cast("double").alias("q3"),
            F.lit(None if q1 is None else q3 - q1).cast("double").alias("iqr"),
            F.col(f"_lw{i}").alias("lower_whisker"), F.col(f"_uw{i}").alias("upper_whisker"),
            F.col(f"_b{i}").alias("n_beyond")))
    return clean.agg(*aggs).select(F.inline(F.array(*structs)))
