"""Column profiles that can be kept and added to, and levels too many to list.

A profile holds one row per column: exact counts, a theta sketch of the
distinct values and a KLL sketch of the numbers. Profiles of several deliveries
merge into the profile of all their rows, so a stored table is never read again
for a new delivery. A profile has a fixed size, whatever the table's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..core import col, field_type, is_numeric, is_text, melt, sql_text, value_or_null

# A distinct count is off by 0.6% (one standard deviation), a rank by 0.4% of the rows.
THETA_LOG_SIZE = 15
KLL_SIZE = 800
TRACKED = 10_000


def column_profile(df: DataFrame) -> DataFrame:
    """``(column_name, n_rows, n_null, levels, numbers)`` from one scan; NaN counts
    as null, and text and other columns that are not numbers have no ``numbers``."""
    rows = df.select(*[value_or_null(f.name, f.dataType).alias(f"c{i}") for i, f in enumerate(df.schema.fields)])
    parts, named = [F.count(F.lit(1)).alias("n")], []
    for i, f in enumerate(df.schema.fields):
        # Adding zero makes -0.0 and 0.0 one value.
        value = f"c{i} + 0" if is_numeric(f.dataType) else f"c{i}" if is_text(f.dataType) else f"cast(c{i} as string)"
        parts += [F.count(f"c{i}").alias(f"n{i}"), F.expr(f"theta_sketch_agg({value}, {THETA_LOG_SIZE})").alias(f"t{i}")]
        if is_numeric(f.dataType):
            parts.append(F.expr(f"kll_sketch_agg_double(cast(c{i} as double), {KLL_SIZE})").alias(f"k{i}"))
        numbers = f"k{i}" if is_numeric(f.dataType) else "cast(null as binary)"
        named.append(f"named_struct('column_name', {sql_text(f.name)}, 'n_rows', n, 'n_null', n - n{i}, "
                     f"'levels', t{i}, 'numbers', {numbers})")
    return rows.agg(*parts).select(F.expr(f"inline(array({', '.join(named)}))"))


def merge_profiles(first: DataFrame, *others: DataFrame) -> DataFrame:
    """The profile of the rows of all given profiles together."""
    for other in others:
        first = first.unionByName(other)
    return first.groupBy("column_name").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_null").alias("n_null"),
        F.expr(f"theta_union_agg(levels, {THETA_LOG_SIZE})").alias("levels"),
        F.when(F.count("numbers") > 0, F.expr(f"kll_merge_agg_double(numbers, {KLL_SIZE})")).alias("numbers"))


def read_profile(profile: DataFrame, probs) -> DataFrame:
    """``(column_name, n_rows, n_null, approx_distinct, p05, ...)``: a quantile is a
    value of the column; text columns and columns without a value have none."""
    wanted = ", ".join(f"{float(p)}D" for p in probs)
    found = F.when(F.col("numbers").isNotNull() & (F.col("n_rows") > F.col("n_null")),
                   F.expr(f"kll_sketch_get_quantile_double(numbers, array({wanted}))"))
    return profile.select("column_name", "n_rows", "n_null", F.expr("theta_sketch_estimate(levels)").alias("approx_distinct"),
                          found.alias("found")) \
        .select("column_name", "n_rows", "n_null", "approx_distinct",
                *[F.col("found")[i].alias(f"p{round(p * 100):02d}") for i, p in enumerate(probs)])


def frequent_levels(df: DataFrame, columns, share: float = 0.01, mean_of: str | None = None) -> DataFrame:
    """``(column_name, level, n, ratio)``: each value of a text column that at
    least ``share`` of all rows hold, with exact counts; with ``mean_of``, also
    that column's ``mean`` over those rows.

    A summary of fixed size per task finds the candidates, by hashes of the
    values: it misses none that more than 1 in 4,000 rows hold. Only rows that
    hold a candidate are then counted, so rare levels are never shuffled.
    """
    if share < 0.001:
        raise ValueError("the summary finds levels of at least 0.1% of the rows")
    columns = list(columns)
    held = {c: F.when(col(c).isNotNull(), F.xxhash64(col(c))) for c in columns}
    most = 2 * int(1 / share) + 10
    found = df.select(*[h.alias(f"h{i}") for i, h in enumerate(held.values())]).agg(
        F.count(F.lit(1)).alias("n"), *[F.expr(f"approx_top_k(h{i}, {most}, {TRACKED})").alias(f"h{i}") for i in range(len(columns))]).first()
    likely = {c: [x["item"] for x in found[f"h{i}"] if x["item"] is not None] for i, c in enumerate(columns)}
    value = (lambda c: F.when(held[c].isin(likely[c]), col(c)) if likely[c] else F.lit(None))
    measure = value_or_null(mean_of, field_type(df, mean_of)) if mean_of else F.lit(None).cast("double")
    long = melt(df.withColumn("_measure", measure), columns, "string", ids=["_measure"], value="level", expr=value)
    out = long.where("level is not null").groupBy("column_name", "level").agg(
        F.count(F.lit(1)).alias("n"), F.avg("_measure").alias("mean"))
    ratio = F.col("n") / F.lit(found["n"])
    return out.where(ratio >= share).select("column_name", "level", "n", ratio.alias("ratio"), *(["mean"] if mean_of else []))
