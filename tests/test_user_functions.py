"""User functions over values, rows and columns against native expressions and NumPy."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablekiln.core import nan_to_null
from tablekiln.operators import power, table
from tablekiln.plans import loan

from oracle import data_root


def likelihood(x: np.ndarray, k: float) -> float:
    y = (x ** k - 1) / k if k else np.log(x)
    return (k - 1) * np.log(x).sum() - len(x) / 2 * np.log(y.var())


def skewness(x: np.ndarray) -> float:
    return ((x - x.mean()) ** 3).mean() / x.std() ** 3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_powers_have_the_largest_likelihood(spark, folder, tmp_path):
    base = os.path.join(data_root(), folder)
    got = {r["column_name"]: r for r in loan.power_transform(spark, base, f"{tmp_path}/out").collect()}
    raw = pd.read_parquet(os.path.join(base, "loan_applications.parquet"))
    assert list(got) == loan.SKEWED_AMOUNTS
    for name, r in got.items():
        x = raw[name].dropna().to_numpy(float)
        x = x[x > 0]
        grid = np.concatenate([np.arange(-2, 2.01, 0.1), r["power"] + np.arange(-0.02, 0.0201, 0.001)])
        exact = np.longdouble(x / np.exp(np.log(x).mean()))
        best = grid[int(np.argmax([likelihood(exact, k) for k in grid]))]
        assert r["n"] == len(x) and abs(r["power"] - best) <= 0.001
        assert abs(r["skew_before"] - skewness(x)) < 1e-6
        assert abs(r["skew_after"] - skewness(np.log(x) if abs(best) < 1e-9 else exact ** best * np.sign(best))) < 0.02
    written = spark.read.parquet(f"{tmp_path}/out")
    assert written.count() == len(raw) and written.columns == list(raw.columns)


def test_states_merge_to_the_same_power():
    x = np.random.default_rng(1).lognormal(3, 1, 5000)
    stat = power.BestPower()
    whole = stat.finish(stat.add(x))
    parts = stat.add(x[:0])
    for part in np.array_split(x, 7):
        parts = stat.merge(parts, stat.add(part))
    assert abs(stat.finish(parts) - whole) < 1e-5 and abs(whole) < 0.1
    assert stat.finish(stat.add(np.array([5.0, 5.0, -1.0]))) is None and stat.finish(stat.add(x[:0])) is None


def test_user_functions_equal_native_expressions(spark):
    df = spark.createDataFrame([(1, "Ab", 2.0, None), (2, None, float("nan"), None), (3, "", 7.0, None)],
                               "id int, s string, `v.x` double, n double").repartition(3)
    df = nan_to_null(df)

    @F.pandas_udf("string")
    def upper(s: pd.Series) -> pd.Series:
        return s.str.upper()

    @F.pandas_udf("double")
    def total(a: pd.Series, b: pd.Series) -> pd.Series:
        return a + b

    got = table.apply_rows(table.apply_values(df, "s", upper), ["id", "v.x"], total, "t").orderBy("id").collect()
    want = df.withColumn("s", F.upper("s")).withColumn("t", F.col("id") + F.col("`v.x`")).orderBy("id").collect()
    assert str(got) == str(want)
    class Range:
        """Largest less smallest value, as a user would write it."""

        def add(self, values):
            return (values.min(initial=np.inf), values.max(initial=-np.inf))

        def merge(self, a, b):
            return min(a[0], b[0]), max(a[1], b[1])

        def finish(self, state):
            return None if state[0] > state[1] else float(state[1] - state[0])

    doubles = lambda name, dt: dt.simpleString() == "double"
    spread = table.apply_columns(df, doubles, Range(), lambda c, r: F.lit(r).cast("double")).orderBy("id").first()
    native = table.apply_columns(df, doubles, lambda c: F.max(c) - F.min(c), lambda c, r: F.lit(r).cast("double")).orderBy("id").first()
    assert spread["v.x"] == native["v.x"] == 5.0 and spread["n"] is None


def test_largest_distinct_rows_with_ties_and_repeats(spark):
    df = spark.createDataFrame([(i % 40, float(i % 7), "x") for i in range(400)], "id int, v double, t string")
    for k in (1, 3, 7, 50, 1000):
        want = sorted({tuple(r) for r in df.collect()}, key=lambda r: (-r[1], r[0]))[:k]
        assert [tuple(r) for r in table.top_k_distinct(df, "v", "id", k).collect()] == want
    assert table.top_k_distinct(df.limit(0), "v", "id", 3).count() == 0
