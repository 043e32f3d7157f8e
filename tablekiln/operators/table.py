"""Table-level helpers: projections, selection by type or name, renaming,
two-valued filters, conditional updates, parsing, ordering and user
functions.

They are thin on purpose: each is one DataFrame call with the null and
naming rules the rest of the library relies on.
"""

from __future__ import annotations

import pickle
from typing import Callable, Protocol

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..core import col, field_type, quote

NUMBER_PATTERN = r"^\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"


def project(df: DataFrame, keep=None, drop=()) -> DataFrame:
    """Keep the named columns (in the given order) or drop some."""
    if keep is not None:
        return df.select(*[col(c) for c in keep])
    return df.drop(*[c for c in drop if c in df.columns])


def select_by_type(df: DataFrame, *types: type) -> DataFrame:
    """Columns whose Spark type is an instance of one of ``types``."""
    return df.select(*[col(f.name) for f in df.schema.fields if isinstance(f.dataType, types)])


def select_by_name(df: DataFrame, part: str, exclude: bool = False) -> DataFrame:
    """Columns whose name contains ``part`` (or, with ``exclude``, does not)."""
    return df.select(*[col(c) for c in df.columns if (part in c) != exclude])


def uppercase_columns(df: DataFrame) -> DataFrame:
    """Upper-case every column name; refuses names that would collide."""
    names = [c.upper() for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError("upper-casing the column names makes two of them equal")
    return df.toDF(*names)


def never_null(cond: Column) -> Column:
    """A two-valued test: a comparison with a missing value is false."""
    return F.coalesce(cond, F.lit(False))


def filter_rows(df: DataFrame, cond: Column) -> DataFrame:
    """Rows where ``cond`` holds; a missing comparison counts as false, so
    negating a test keeps the rows it was unknown for."""
    return df.where(never_null(cond))


def conditional_update(df: DataFrame, column: str, rules) -> DataFrame:
    """Apply ``[(condition, value), ...]`` like successive masked
    assignments: the last matching rule wins, other rows keep their value
    (or are null when the column is new)."""
    base = col(column) if column in df.columns else F.lit(None)
    out = None
    for cond, value in reversed(list(rules)):
        v = value if isinstance(value, Column) else F.lit(value)
        out = F.when(never_null(cond), v) if out is None else out.when(never_null(cond), v)
    return df.withColumn(column, base if out is None else out.otherwise(base))


def coerce_numeric(c: Column) -> Column:
    """Parse text as a number; text that is not a plain decimal number
    (including 'NaN', '1d' and blanks) becomes null."""
    return F.when(c.rlike(NUMBER_PATTERN), F.trim(c).cast("double"))


def parse_datetime(c: Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse text with a Spark datetime pattern into a zone-free timestamp;
    text that does not fit gives null."""
    return F.try_to_timestamp(c, F.lit(fmt)).cast(T.TimestampNTZType())


def sort_top_k(df: DataFrame, by: str, key: str, k: int | None = None,
               ascending: bool = False) -> DataFrame:
    """Sort by a column, missing last, ties by key; keep the first k rows
    (a top-k, not a full sort, when k is given)."""
    order = F.asc_nulls_last(quote(by)) if ascending else F.desc_nulls_last(quote(by))
    out = df.orderBy(order, col(key).asc())
    return out.limit(k) if k is not None else out


def head_tail(df: DataFrame, key: str, n: int = 5, tail: bool = False) -> DataFrame:
    """The first (or last) n rows by key."""
    return df.orderBy(col(key).desc() if tail else col(key).asc()).limit(n)


def attach_columns(df: DataFrame, other: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Put ``other``'s columns beside the rows with the same key."""
    return df.join(other, on=key, how=how)


def group_aggregate(df: DataFrame, by, columns, fns=("avg", "count")) -> DataFrame:
    """Chosen aggregates of columns per group; rows with a missing key are
    left out, as in a grouped report."""
    by = list(by)
    cond = F.lit(True)
    for k in by:
        cond = cond & col(k).isNotNull()
    aggs = [getattr(F, fn)(col(c)).alias(f"{c}_{fn}") for c in columns for fn in fns]
    return df.where(cond).groupBy(*[col(k) for k in by]).agg(*aggs)


def apply_values(df: DataFrame, column: str, fn: Callable[[Column], Column],
                 output: str | None = None) -> DataFrame:
    """Apply a Column-to-Column function to one column. For arbitrary Python
    logic pass a vectorised ``pandas_udf`` as ``fn``."""
    return df.withColumn(output or column, fn(col(column)))


def apply_rows(df: DataFrame, columns, fn: Callable[..., Column], output: str) -> DataFrame:
    """One value per row from several columns: ``fn(*columns)``."""
    return df.withColumn(output, fn(*[col(c) for c in columns]))


class ColumnStatistic(Protocol):
    """A user-defined aggregate over one column: tasks build states from batches
    of its values, states merge in any order, and the last one gives the result."""

    def add(self, values: np.ndarray) -> object: ...

    def merge(self, a, b) -> object: ...

    def finish(self, state) -> object: ...


MERGE_TASKS = 32


def column_statistics(df: DataFrame, columns, stat: ColumnStatistic) -> dict[str, object]:
    """The statistic of each column over its values that are neither null nor NaN.

    Each task merges its own batches, ``MERGE_TASKS`` tasks merge the tasks'
    states, and the driver only the few that these leave.
    """
    columns = list(columns)

    def fold(parts) -> pd.DataFrame:
        states: dict[int, object] = {}
        for i, state in parts:
            states[i] = stat.merge(states[i], state) if i in states else state
        return pd.DataFrame({"column": list(states), "state": [pickle.dumps(s) for s in states.values()]})

    def start(batches):
        yield fold((i, stat.add(batch[f"c{i}"].dropna().to_numpy(np.float64))) for batch in batches for i in range(len(columns)))

    def join(batches):
        yield fold((i, pickle.loads(s)) for batch in batches for i, s in zip(batch["column"], batch["state"]))

    schema = "column int, state binary"
    states = df.select(*[col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)]).mapInPandas(start, schema) \
        .repartition(MERGE_TASKS, F.spark_partition_id()).mapInPandas(join, schema).collect()
    last = fold((r["column"], pickle.loads(r["state"])) for r in states)
    found = {columns[i]: stat.finish(pickle.loads(s)) for i, s in zip(last["column"], last["state"])}
    return {c: found.get(c) for c in columns}


def apply_columns(df: DataFrame, test: Callable[[str, T.DataType], bool],
                  stat: Callable[[Column], Column] | ColumnStatistic | dict[str, object],
                  fn: Callable[[Column, object], Column]) -> DataFrame:
    """Rewrite every column passing ``test`` as ``fn(column, statistic)``.

    ``stat`` is an aggregate expression of a column, computed for all columns
    at once, a :class:`ColumnStatistic`, or a dict of statistics known already.
    """
    chosen = [c for c in df.columns if test(c, field_type(df, c))]
    if not chosen:
        return df
    if isinstance(stat, dict):
        found = stat
    elif callable(stat):
        row = df.agg(*[stat(col(c)).alias(f"_s{i}") for i, c in enumerate(chosen)]).first()
        found = {c: row[f"_s{i}"] for i, c in enumerate(chosen)}
    else:
        found = column_statistics(df, chosen, stat)
    return df.withColumns({c: fn(col(c), found[c]) for c in chosen})


def top_k_distinct(df: DataFrame, by: str, key: str, k: int) -> DataFrame:
    """The k distinct rows with the largest ``by`` (ties by smaller key), where
    repeated rows count once, without de-duplicating the table.

    The k-th largest distinct value of ``by`` is a bound that all of them reach,
    so only rows that reach it are compared with each other.
    """
    bound = df.select(col(by).alias("v")).where("v is not null").distinct().orderBy(F.desc("v")).limit(k).agg(
        F.min("v"), F.count("v")).first()
    rows = df.where(col(by) >= F.lit(bound[0])) if bound[1] == k else df
    return rows.distinct().orderBy(F.desc(quote(by)), col(key).asc()).limit(k)
