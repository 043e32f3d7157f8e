"""Categorical encoding: binary-column detection, label, one-hot and rare
encoding, and near-constant column detection.

Levels are fitted by one ``(column, level)`` aggregation over an unpivot of
the chosen columns, sorted in their original type (text by code point,
numbers numerically). Only the level lists reach the driver; their size is
bounded by the caller's column choice (one-hot candidates have at most ten
levels, frequent levels at most ``1 / threshold``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..core import col, field_type, is_text, melt, nan_to_null
from . import profile

RARE = "Rare"


def fit_levels(df: DataFrame, columns, max_levels: int | None = None) -> dict[str, list]:
    """Sorted distinct non-null levels of each column, in its own type.

    One distinct-aggregation job per type family, not one per column."""
    columns = list(columns)
    clean = nan_to_null(df, columns)
    out = {c: [] for c in columns}
    texts = [c for c in columns if is_text(field_type(df, c))]
    nums = [c for c in columns if c not in texts]
    for cols, vt in ((texts, "string"), (nums, "double")):
        if not cols:
            continue
        long = melt(clean, cols, vt, value="v").where(F.col("v").isNotNull()).distinct()
        if max_levels is not None:
            counts = long.groupBy("column_name").count().where(F.col("count") > max_levels).collect()
            if counts:
                raise ValueError(f"{counts[0]['column_name']} has more than {max_levels} levels")
        for r in long.collect():
            out[r["column_name"]].append(r["v"])
    for c in nums:
        if field_type(df, c).simpleString() in ("bigint", "int", "smallint", "tinyint"):
            out[c] = [int(v) for v in out[c]]
    return {c: sorted(v) for c, v in out.items()}


def binary_columns(df: DataFrame, columns) -> DataFrame:
    """Columns with exactly two non-null levels, with the two levels sorted."""
    counts = profile.level_counts(df, columns)
    per = counts.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("_k"), F.min("level").alias("level_a"), F.max("level").alias("level_b"))
    return per.where(F.col("_k") == 2).select("column_name", "level_a", "level_b")


def near_constant_columns(df: DataFrame, columns, threshold: float = 0.01) -> DataFrame:
    """Two-level columns whose rarer level holds under ``threshold`` of all
    rows: (column_name, minority_level, minority_share)."""
    total = df.count()
    counts = profile.level_counts(df, columns)
    per = counts.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("_k"),
        F.min_by(F.struct("level", "n"), F.struct("n", "level")).alias("_min"))
    return (per.where(F.col("_k") == 2)
            .select("column_name", F.col("_min.level").alias("minority_level"),
                    (F.col("_min.n") / F.lit(total)).alias("minority_share"))
            .where(F.col("minority_share") < threshold))


class LabelEncoder:
    """Codes sorted levels 0 .. k-1 and missing as k; unseen levels give null.

    The fitted levels are literals of the model, so a column with more than
    ``max_levels`` levels is refused rather than pulled to the driver."""

    def __init__(self, columns, suffix: str = "_code", max_levels: int = 10_000):
        self.columns, self.suffix, self.max_levels = list(columns), suffix, max_levels

    def fit(self, df: DataFrame) -> "LabelModel":
        return LabelModel(fit_levels(df, self.columns, self.max_levels), self.suffix)


class LabelModel:
    def __init__(self, levels: dict[str, list], suffix: str):
        self.levels, self.suffix = levels, suffix

    def code(self, c: str) -> Column:
        lv = self.levels[c]
        if not lv:
            return F.when(col(c).isNull(), F.lit(0))
        m = F.create_map(*[x for i, v in enumerate(lv) for x in (F.lit(v), F.lit(i))])
        return F.when(col(c).isNull(), F.lit(len(lv))).otherwise(F.try_element_at(m, col(c))).cast("int")

    def decode(self, code: Column, c: str) -> Column:
        lv = self.levels[c]
        if not lv:
            return F.lit(None)
        arr = F.array(*[F.lit(v) for v in lv])
        return F.when((code >= 0) & (code < len(lv)), F.try_element_at(arr, (code + 1).cast("int")))

    def transform(self, df: DataFrame, replace: bool = False) -> DataFrame:
        names = {c: (c if replace else f"{c}{self.suffix}") for c in self.levels}
        return df.withColumns({names[c]: self.code(c) for c in self.levels})


def dummy_name(c: str, level) -> str:
    return f"{c}_{level}"


class OneHotEncoder:
    """Replaces each column by 0/1 columns ``<col>_<level>`` in sorted level
    order, appended at the end. ``drop_first`` leaves out the first level,
    ``dummy_na`` adds ``<col>_nan``. Missing gives zeros; unseen levels give
    zeros. ``levels`` may declare the levels of a column up front."""

    def __init__(self, columns, drop_first: bool = False, dummy_na: bool = False,
                 levels: dict | None = None, max_levels: int = 1000):
        self.columns, self.drop_first, self.dummy_na = list(columns), drop_first, dummy_na
        self.declared, self.max_levels = dict(levels or {}), max_levels

    def fit(self, df: DataFrame) -> "OneHotModel":
        todo = [c for c in self.columns if c not in self.declared]
        levels = dict(self.declared)
        levels.update(fit_levels(df, todo, self.max_levels))
        return OneHotModel({c: levels[c] for c in self.columns}, self.drop_first, self.dummy_na)


class OneHotModel:
    def __init__(self, levels: dict[str, list], drop_first: bool, dummy_na: bool):
        self.levels, self.drop_first, self.dummy_na = levels, drop_first, dummy_na

    def output_columns(self) -> list[str]:
        out = []
        for c, lv in self.levels.items():
            kept = lv[1:] if self.drop_first else lv
            out += [dummy_name(c, v) for v in kept]
            if self.dummy_na:
                out.append(f"{c}_nan")
        return out

    def transform(self, df: DataFrame) -> DataFrame:
        keep = [col(c) for c in df.columns if c not in self.levels]
        new = []
        for c, lv in self.levels.items():
            kept = lv[1:] if self.drop_first else lv
            for v in kept:
                new.append(F.coalesce(col(c) == F.lit(v), F.lit(False)).cast("int").alias(dummy_name(c, v)))
            if self.dummy_na:
                new.append(col(c).isNull().cast("int").alias(f"{c}_nan"))
        names = [x for x in df.columns if x not in self.levels] + self.output_columns()
        if len(set(names)) != len(names):
            raise ValueError("one-hot output names collide with existing columns")
        return df.select(*keep, *new)


class RareEncoder:
    """Renames to 'Rare' the levels whose share of all rows is strictly
    under ``threshold``; missing stays missing, unseen levels become Rare.

    Fitting keeps only the frequent levels, at most ``1 / threshold`` per
    column, so the model stays small whatever the cardinality."""

    def __init__(self, columns, threshold: float = 0.01, label: str = RARE):
        self.columns, self.threshold, self.label = list(columns), threshold, label

    def fit(self, df: DataFrame) -> "RareModel":
        total = df.count()
        counts = profile.level_counts(df, self.columns)
        frequent = counts.where(F.col("n") / F.lit(total) >= self.threshold).collect()
        keep = {c: [] for c in self.columns}
        for r in frequent:
            keep[r["column_name"]].append(r["level"])
        return RareModel(keep, self.label)


class RareModel:
    def __init__(self, frequent: dict[str, list], label: str):
        self.frequent, self.label = frequent, label

    def transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for c, keep in self.frequent.items():
            txt = col(c).cast("string")
            kept = txt.isin(*keep) if keep else F.lit(False)
            out[c] = F.when(col(c).isNull(), F.lit(None).cast("string")).when(kept, txt).otherwise(F.lit(self.label))
        return df.withColumns(out)
