"""Exact, interpolated quantiles that scale past one aggregation buffer.

The probability ``p`` of ``n`` sorted values is read at position
``(n - 1) p`` and interpolated linearly between the two neighbouring order
statistics (the definition of pandas' ``quantile`` and DuckDB's
``quantile_cont``).

``F.percentile`` keeps every distinct value of a group in one buffer, so a
single huge or skewed group would have to fit in one task. Instead each
wanted order statistic is found by bracketing:

1. one aggregate per group gives ``n`` and a ``percentile_approx`` sketch at
   ``p - e``, ``p`` and ``p + e``;
2. one aggregate counts, per group, the values below and up to each sketch
   value, which pins every wanted rank either to a sketch value exactly or
   to an open interval between two of them;
3. intervals still holding more than ``limit`` values are refined by
   sketching only the rows inside them;
4. the rows inside the final small intervals are gathered, sorted and
   indexed.

When no group holds more than ``limit`` values (8 MB of doubles by default),
steps 1 to 3 are skipped and each group's values are gathered directly.

Every step is a partial (map-side) aggregation or a filter, so no step moves
more than the sketches, the counts and the final small brackets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..core import broadcast_if_small, col, materialize, melt

DEFAULT_LIMIT = 1_000_000
DEFAULT_ACCURACY = 10_000
REFINE_GRID = 64


INF = float("inf")


def _between(low: Column, high: Column, share: Column) -> Column:
    """Linear interpolation that never leaves [low, high], and is exact where both are equal."""
    return F.when(low == high, low).otherwise(F.least(high, low + (high - low) * share))


def _inside(v: Column, lo: Column, hi: Column) -> Column:
    """v lies in the open interval (lo, hi); the ends may be infinite."""
    return (v > lo) & (v < hi)


def _locate(cands: Column, lt: Column, le: Column, m: int, k: Column, n: Column):
    """From sorted candidates and their counts, place rank k.

    Returns (value, lo, base, hi, top): value when k falls on a candidate,
    otherwise the open interval (lo, hi) holding ranks base .. top-1.
    """
    z = F.transform(F.sequence(F.lit(0), F.lit(m - 1)),
                    lambda j: F.struct(F.element_at(cands, j + 1).alias("c"),
                                       F.element_at(lt, j + 1).alias("lt"),
                                       F.element_at(le, j + 1).alias("le")))
    hit = F.try_element_at(F.filter(z, lambda x: (x["lt"] <= k) & (k < x["le"])), F.lit(1))
    below = F.try_element_at(F.filter(z, lambda x: x["le"] <= k), F.lit(-1))
    above = F.try_element_at(F.filter(z, lambda x: x["lt"] > k), F.lit(1))
    return (hit["c"], below["c"], F.coalesce(below["le"], F.lit(0).cast("long")),
            above["c"], F.coalesce(above["lt"], n))


def _prepare(df: DataFrame, value: str, by):
    by = list(by)
    keys = by if by else ["_all"]
    key_cols = [col(c).alias(c) for c in by] if by else [F.lit(0).alias("_all")]
    v = col(value).cast("double")
    data = (df.select(*key_cols, v.alias("_v"))
            .where(F.col("_v").isNotNull() & ~F.isnan("_v")))
    return by, keys, data


def _solve(data: DataFrame, keys, sketch_ps, rank_fn, limit: int, accuracy: int):
    """Find the order statistics that ``rank_fn`` asks for in every group.

    ``rank_fn(counted)`` adds a ``_k`` column (0-based rank) to the per-group
    table, exploding to as many ranks as wanted. Returns ``(stats, solved)``
    with ``solved`` holding ``(keys, _k, _val)``.
    """
    sketch_ps = sorted({min(1.0, max(0.0, p)) for p in sketch_ps})
    m = len(sketch_ps)
    # Pass 1: size and sketch per group.
    stats = materialize(data.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", sketch_ps, accuracy).alias("_c")))
    side = broadcast_if_small(stats.select(*keys, "_c"))
    # Pass 2: exact counts below and up to each sketch value.
    c = F.col("_c")
    counted = (data.join(side, keys).groupBy(*keys).agg(
        F.array(*[F.count_if(F.col("_v") < c[j]) for j in range(m)]).alias("_lt"),
        F.array(*[F.count_if(F.col("_v") <= c[j]) for j in range(m)]).alias("_le"))
        .join(stats, keys))
    ranks = rank_fn(counted)
    val, lo, base, hi, top = _locate(c, F.col("_lt"), F.col("_le"), m, F.col("_k"), F.col("_n"))
    targets = materialize(ranks.select(
        *keys, "_k", val.alias("_val"),
        F.coalesce(lo, F.lit(-INF)).alias("_lo"), base.alias("_base"),
        F.coalesce(hi, F.lit(INF)).alias("_hi"), (top - base).alias("_size"))
        .dropDuplicates(keys + ["_k"]))
    targets = _refine(data, targets, keys, limit, accuracy)
    return stats, _gather(data, targets, keys)


def exact_quantiles(df: DataFrame, value: str, probs, by=(), *,
                    limit: int = DEFAULT_LIMIT,
                    accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group of ``by``.

    Nulls and NaN are ignored. Returns one row per group with at least one
    value and per probability: the ``by`` columns, ``p`` and ``value``.
    """
    by, keys, data = _prepare(df, value, by)
    probs = sorted({float(p) for p in probs})
    sizes = materialize(data.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")))
    largest = sizes.agg(F.max("_n")).first()[0]
    if largest is None:
        return df.sparkSession.createDataFrame([], data.select(*[F.col(k) for k in by]).schema
                                               .add("p", "double").add("value", "double"))
    if largest <= limit:
        return _direct(data, keys, by, probs)
    eps = 2.0 / accuracy
    sketch_ps = [p + d for p in probs for d in (-eps, 0.0, eps)]

    def rank_fn(counted):
        pos = (F.col("_n") - 1) * F.col("p")
        return (counted
                .withColumn("p", F.explode(F.array(*[F.lit(p) for p in probs])))
                .withColumn("_k", F.explode(F.array_distinct(F.array(
                    F.floor(pos).cast("long"), F.ceil(pos).cast("long"))))))

    stats, solved = _solve(data, keys, sketch_ps, rank_fn, limit, accuracy)

    # Interpolate between the floor and ceiling order statistics.
    per_p = (stats.select(*keys, "_n").withColumn("p", F.explode(F.array(*[F.lit(p) for p in probs])))
             .withColumn("_rn", (F.col("_n") - 1) * F.col("p"))
             .withColumn("_f", F.floor("_rn").cast("long"))
             .withColumn("_cl", F.ceil("_rn").cast("long")))
    fv = solved.select(*keys, F.col("_k").alias("_f"), F.col("_val").alias("_vf"))
    cv = solved.select(*keys, F.col("_k").alias("_cl"), F.col("_val").alias("_vc"))
    out = per_p.join(fv, keys + ["_f"]).join(cv, keys + ["_cl"])
    value_expr = _between(F.col("_vf"), F.col("_vc"), F.col("_rn") - F.col("_f"))
    return out.select(*[F.col(k) for k in by], "p", value_expr.alias("value"))


def _direct(data: DataFrame, keys, by, probs) -> DataFrame:
    """Quantiles from each group's sorted values, for groups of bounded size."""
    arr = data.groupBy(*keys).agg(F.array_sort(F.collect_list("_v")).alias("_s"))
    n = F.size("_s")
    rn = (n - 1) * F.col("p")
    lo, hi = F.floor(rn).cast("int"), F.ceil(rn).cast("int")
    vf, vc = F.element_at("_s", lo + 1), F.element_at("_s", hi + 1)
    value = _between(vf, vc, rn - lo)
    return (arr.withColumn("p", F.explode(F.array(*[F.lit(p) for p in probs])))
            .select(*[F.col(k) for k in by], "p", value.alias("value")))


def order_statistic(df: DataFrame, value: str, k: int, n: int, *,
                    limit: int = DEFAULT_LIMIT, accuracy: int = DEFAULT_ACCURACY):
    """The value of 0-based rank ``k`` among the ``n`` non-null values."""
    if not 0 <= k < n:
        raise ValueError(f"rank {k} outside 0..{n - 1}")
    _, keys, data = _prepare(df, value, ())
    if n <= limit:
        return data.agg(F.element_at(F.array_sort(F.collect_list("_v")), k + 1)).first()[0]
    p = k / max(n - 1, 1)
    eps = 2.0 / accuracy
    rank_fn = lambda counted: counted.withColumn("_k", F.lit(k).cast("long"))
    _, solved = _solve(data, keys, [p - eps, p, p + eps], rank_fn, limit, accuracy)
    return solved.first()["_val"]


def _refine(data: DataFrame, targets: DataFrame, keys, limit: int, accuracy: int) -> DataFrame:
    """Shrink every interval holding more than ``limit`` values."""
    grid = [i / REFINE_GRID for i in range(REFINE_GRID + 1)]
    m = len(grid)
    for _ in range(12):
        big = targets.where(F.col("_val").isNull() & (F.col("_size") > limit))
        if big.isEmpty():
            return targets
        ivs = materialize(big.select(*keys, "_lo", "_hi").dropDuplicates()
                          .withColumn("_iv", F.monotonically_increasing_id()))
        per_key = broadcast_if_small(ivs.groupBy(*keys).agg(
            F.collect_list(F.struct("_iv", "_lo", "_hi")).alias("_ivs")))
        rows = (data.join(per_key, keys)
                .select(*keys, "_v", F.explode(F.filter(
                    "_ivs", lambda iv: _inside(F.col("_v"), iv["_lo"], iv["_hi"]))).alias("iv"))
                .select(*keys, "_v", F.col("iv._iv").alias("_iv")))
        sketch = materialize(rows.groupBy("_iv").agg(
            F.percentile_approx("_v", grid, accuracy).alias("_c")))
        counts = (rows.join(broadcast_if_small(sketch), "_iv").groupBy("_iv").agg(
            F.array(*[F.count_if(F.col("_v") < F.col("_c")[j]) for j in range(m)]).alias("_lt"),
            F.array(*[F.count_if(F.col("_v") <= F.col("_c")[j]) for j in range(m)]).alias("_le"))
            .join(sketch, "_iv"))
        upd = big.join(ivs, keys + ["_lo", "_hi"]).join(counts, "_iv")
        kk = F.col("_k") - F.col("_base")
        val, lo, base, hi, top = _locate(F.col("_c"), F.col("_lt"), F.col("_le"), m, kk, F.col("_size"))
        refined = upd.select(
            *keys, "_k", val.alias("_val"),
            F.coalesce(lo, F.col("_lo")).alias("_lo"),
            (F.col("_base") + base).alias("_base"),
            F.coalesce(hi, F.col("_hi")).alias("_hi"),
            (top - base).alias("_size"))
        rest = targets.join(big.select(*keys, "_k"), keys + ["_k"], "left_anti")
        targets = materialize(rest.unionByName(refined))
    raise RuntimeError("quantile refinement did not converge")


def _gather(data: DataFrame, targets: DataFrame, keys) -> DataFrame:
    """Resolve the remaining ranks from the sorted values of their intervals."""
    open_t = targets.where(F.col("_val").isNull())
    ivs = materialize(open_t.select(*keys, "_lo", "_hi").dropDuplicates()
                      .withColumn("_iv", F.monotonically_increasing_id()))
    per_key = broadcast_if_small(ivs.groupBy(*keys).agg(
        F.collect_list(F.struct("_iv", "_lo", "_hi")).alias("_ivs")))
    sorted_vals = (data.join(per_key, keys)
                   .where(F.exists("_ivs", lambda iv: _inside(F.col("_v"), iv["_lo"], iv["_hi"])))
                   .select("_v", F.explode(F.filter(
                       "_ivs", lambda iv: _inside(F.col("_v"), iv["_lo"], iv["_hi"]))).alias("iv"))
                   .groupBy(F.col("iv._iv").alias("_iv"))
                   .agg(F.array_sort(F.collect_list("_v")).alias("_sorted")))
    found = (open_t.join(ivs, keys + ["_lo", "_hi"]).join(sorted_vals, "_iv")
             .select(*keys, "_k", F.element_at("_sorted", (F.col("_k") - F.col("_base") + 1).cast("int"))
                     .alias("_val")))
    done = targets.where(F.col("_val").isNotNull()).select(*keys, "_k", "_val")
    return done.unionByName(found)


def column_quantiles(df: DataFrame, columns, probs, **kw) -> DataFrame:
    """Exact quantiles of several numeric columns in one set of passes.

    Returns ``(column_name, p, value)``; a column without values is absent.
    """
    columns = list(columns)
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, p double, value double")
    long = melt(df, columns, "double")
    return exact_quantiles(long, "value", probs, by=["column_name"], **kw)


def quantile_dict(df: DataFrame, columns, probs, **kw) -> dict:
    """``{(column, p): value}`` for a handful of columns, for fitting models."""
    rows = column_quantiles(df, columns, probs, **kw).collect()
    out = {(c, float(p)): None for c in columns for p in probs}
    for r in rows:
        out[(r["column_name"], float(r["p"]))] = r["value"]
    return out


def approx_quantiles(df: DataFrame, columns, probs, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Quantiles from one sketch pass: each answer is a value of the column
    whose rank is within ``n / accuracy`` of the wanted one."""
    columns = list(columns)
    long = melt(df, columns, "double").where(
        F.col("value").isNotNull() & ~F.isnan("value"))
    probs = [float(p) for p in probs]
    est = long.groupBy("column_name").agg(
        F.percentile_approx("value", probs, accuracy).alias("_vals"))
    return est.select("column_name", F.explode(F.arrays_zip(
        F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("_vals").alias("value"))).alias("z")) \
        .select("column_name", F.col("z.p").alias("p"), F.col("z.value").alias("value"))
