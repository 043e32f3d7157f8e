"""Operators on small hand-made inputs whose answers are worked out by hand
from the definitions."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablekiln.functions import dates, features as feat
from tablekiln.functions.stats import erfc, rint_round
from tablekiln.operators import (encoding, missing, outliers, profile,
                                 quantiles, scaling)


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def column(df, name, order="id"):
    return [r[name] for r in df.orderBy(order).collect()]


def test_fences_cap_and_remove(spark):
    df = frame(spark, [(1, 1.0), (2, 2.0), (3, 3.0), (4, 4.0), (5, 100.0), (6, None)], "id int, x double")
    f = outliers.fit_fences(df, ["x"])["x"]
    assert (f.low, f.up) == (-1.0, 7.0)
    assert column(outliers.cap_columns(df, {"x": f}), "x") == [1, 2, 3, 4, 7, None]
    assert column(outliers.remove_outliers(df, {"x": f}), "x") == [1, 2, 3, 4, None]


def test_nan_is_missing_for_fences(spark):
    df = frame(spark, [(1, 1.0), (2, 2.0), (3, 3.0), (4, 4.0), (5, float("nan"))], "id int, x double")
    f = outliers.fit_fences(df, ["x"])["x"]
    assert (f.q_low, f.q_up) == (1.75, 3.25)


def test_median_and_mode_fill(spark):
    ints = frame(spark, [(1, 1), (2, 2), (3, 3), (4, 4), (5, None)], "id int, x bigint")
    model = missing.SimpleImputer(["x"], "median").fit(ints)
    assert column(model.transform(ints), "x")[-1] == 2.5
    txt = frame(spark, [(1, "b"), (2, "a"), (3, "b"), (4, "a"), (5, None)], "id int, s string")
    model = missing.SimpleImputer(["s"], "mode").fit(txt)
    assert column(model.transform(txt), "s") == ["b", "a", "b", "a", "a"]


def test_group_mean_fill_leaves_null_keys(spark):
    df = frame(spark, [(1, "a", 1.0), (2, "a", None), (3, None, 5.0), (4, None, None)],
               "id int, k string, v double")
    model = missing.GroupImputer(["v"], ["k"], "mean").fit(df)
    assert column(model.transform(df), "v") == [1.0, 1.0, 5.0, None]


def test_group_median_with_one_large_group(spark):
    rng = np.random.default_rng(3)
    vals = rng.integers(0, 50, 3000).astype(float)
    keys = np.where(np.arange(3000) < 2000, "big", np.where(np.arange(3000) % 2 == 0, "x", "y"))
    rows = [(int(i), str(k), float(v) if i % 9 else None) for i, (k, v) in enumerate(zip(keys, vals))]
    df = frame(spark, rows, "id int, k string, v double")
    stats = {r["k"]: r["value"] for r in quantiles.exact_quantiles(df, "v", [0.5], by=["k"], limit=20).collect()}
    for k in ("big", "x", "y"):
        present = [r[2] for r in rows if r[1] == k and r[2] is not None]
        assert stats[k] == float(np.median(present))


def test_zero_to_null_needs_zero_minimum(spark):
    df = frame(spark, [(1, -1), (2, 0), (3, 2)], "id int, x bigint")
    assert column(missing.zero_to_null(df, exclude=["id"]), "x") == [-1, 0, 2]


def test_label_and_one_hot(spark):
    df = frame(spark, [(1, "b"), (2, "a"), (3, None)], "id int, x string")
    model = encoding.LabelEncoder(["x"]).fit(df)
    coded = model.transform(df)
    assert column(coded, "x_code") == [1, 0, 2]
    back = coded.select("id", model.decode(F.col("x_code"), "x").alias("d"))
    assert column(back, "d") == ["b", "a", None]
    oh = encoding.OneHotEncoder(["x"], drop_first=True).fit(df).transform(df)
    assert oh.columns == ["id", "x_b"]
    assert column(oh, "x_b") == [1, 0, 0]


def test_rare_encoding_threshold_is_strict(spark):
    vals = ["a"] * 6 + ["b"] * 2 + ["c"] + [None]
    df = frame(spark, list(enumerate(vals)), "id int, s string")
    out = encoding.RareEncoder(["s"], 0.2).fit(df).transform(df)
    assert column(out, "s") == ["a"] * 6 + ["b"] * 2 + ["Rare", None]


def test_scalers(spark):
    df = frame(spark, [(1, 1.0, 5.0), (2, 3.0, 5.0)], "id int, x double, c double")
    out = scaling.StandardScaler(["x", "c"]).fit(df).transform(df)
    assert column(out, "x") == [-1.0, 1.0] and column(out, "c") == [0.0, 0.0]
    df = frame(spark, [(i, float(i)) for i in (1, 2, 3, 4)], "id int, x double")
    out = scaling.RobustScaler(["x"]).fit(df).transform(df)
    assert np.allclose(column(out, "x"), [-1, -1 / 3, 1 / 3, 1])
    model = scaling.MinMaxScaler(["x"], output={"x": "s"}).fit(df)
    back = model.inverse(model.transform(df), {"s": "r"})
    assert column(back, "s") == [0.0, 1 / 3, 2 / 3, 1.0]
    assert np.allclose(column(back, "r"), [1, 2, 3, 4])


def test_bins(spark):
    df = frame(spark, [(i, v) for i, v in enumerate([0.0, 2.0, 2.1, 4.0, 5.0])], "id int, x double")
    out = df.select("id", scaling.bin_edges(F.col("x"), [0, 2, 4], ["first", "second"]).alias("b"))
    assert column(out, "b") == [None, "first", "second", "second", None]
    df = frame(spark, [(i, v) for i, v in enumerate([1.0, 2.0, 2.0, 2.0, 5.0])], "id int, x double")
    out = scaling.QuantileBinner("x", 2, "b").fit(df).transform(df)
    assert column(out, "b") == [0, 0, 0, 0, 1]
    dup = frame(spark, [(i, 1.0) for i in range(5)], "id int, x double")
    with pytest.raises(ValueError):
        scaling.QuantileBinner("x", 2, "b").fit(dup)


def test_strict_timestamps_and_elapsed(spark):
    df = frame(spark, [(1, "2023-12-31 10:00:00"), (2, "31/12/2023 10:00"), (3, "2023-12-31"),
                       (4, ""), (5, "2023-02-30 00:00:00")], "id int, s string")
    ts = df.select("id", dates.parse_timestamp(F.col("s")).alias("t"))
    assert column(ts, "t") == [dt.datetime(2023, 12, 31, 10), None, None, None, None]
    parts = ts.where("t is not null").select(
        *[c.alias(n) for n, c in dates.date_parts(F.col("t"), dt.date(2024, 1, 1)).items()]).first()
    assert (parts["year_diff"], parts["month_diff"], parts["day_name"]) == (1, 1, "Sunday")


def test_in_range_label_counts_missing_as_outside(spark):
    df = frame(spark, [(1, 16), (2, 166), (3, 167), (4, None)], "id int, x bigint")
    out = df.select("id", feat.in_range_label(F.col("x"), 16, 166, "in", "out").alias("l"))
    assert column(out, "l") == ["in", "in", "out", "out"]


def test_ztest(spark):
    rows = [(i, 1 if i < 50 else 2, int((i < 30) or (50 <= i < 70))) for i in range(100)]
    df = frame(spark, rows, "id int, g int, y int")
    r = profile.proportion_ztest(df, F.col("g") == 1, F.col("y"), ("n1", "s1", "n2", "s2")).first()
    assert (r["n1"], r["s1"], r["n2"], r["s2"]) == (50, 30, 50, 20)
    assert round(r["z"], 4) == 2.0 and round(r["p_value"], 4) == 0.0455


def test_erfc_accuracy(spark):
    xs = np.linspace(0, 6, 61)
    df = frame(spark, [(float(x),) for x in xs], "x double")
    got = [r[0] for r in df.select(erfc(F.col("x"))).collect()]
    assert max(abs(g - math.erfc(x)) for g, x in zip(got, xs)) < 2e-7


def test_half_even_rounding(spark):
    df = frame(spark, [(0.125,), (1.015,), (0.375,)], "x double")
    assert [r[0] for r in df.select(rint_round(F.col("x"), 2)).collect()] == [0.12, 1.01, 0.38]


def brute_lof(points, ids, k):
    order = np.argsort(ids)
    x, ids = points[order], ids[order]
    n = len(x)
    acc = np.zeros((n, n))
    for j in range(x.shape[1]):
        d = x[:, j][:, None] - x[:, j][None, :]
        acc += d * d
    np.fill_diagonal(acc, np.inf)
    idx = np.argsort(acc, axis=1, kind="stable")[:, :k]
    dist = np.sqrt(np.take_along_axis(acc, idx, axis=1))
    reach = np.maximum(dist[:, -1][idx], dist)
    lrd = 1 / (reach.mean(1) + 1e-10)
    return dict(zip(ids.tolist(), (-(lrd[idx].mean(1)) / lrd).tolist()))


def test_exact_quantiles_with_refinement(spark):
    rng = np.random.default_rng(1)
    vals = np.concatenate([rng.normal(size=2500), np.zeros(1500), rng.integers(0, 5, 800)])
    df = frame(spark, [(float(v),) for v in vals], "v double")
    probs = [0, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99, 1]
    for limit in (100_000, 40, 5):
        got = {r["p"]: r["value"] for r in quantiles.exact_quantiles(df, "v", probs, limit=limit).collect()}
        for p in probs:
            assert got[p] == pytest.approx(float(np.quantile(vals, p)), abs=1e-12)


def test_roles_partition_columns(spark):
    rows = [(i, i % 3, f"t{i % 25}", f"c{i % 4}", float(i) / 7) for i in range(200)]
    df = frame(spark, rows, "id bigint, small bigint, many string, few string, x double")
    roles = {r["column_name"]: r["role"] for r in profile.column_roles(df).collect()}
    assert roles == {"id": "numeric", "small": "categorical", "many": "cardinal",
                     "few": "categorical", "x": "numeric"}


def test_outlier_preview_shows_five_of_many(spark):
    rows = [(i, float(i)) for i in range(50)] + [(50 + i, 1000.0 + i) for i in range(12)]
    df = frame(spark, rows, "id int, x double")
    f = outliers.fit_fences(df, ["x"])["x"]
    assert [r["id"] for r in outliers.outlier_preview(df, "x", f, "id").collect()] == [50, 51, 52, 53, 54]
    small = df.where("id < 53")
    g = outliers.fit_fences(small, ["x"])["x"]
    assert [r["id"] for r in outliers.outlier_preview(small, "x", g, "id").collect()] == [50, 51, 52]


def test_role_lists_hold_exact_distinct_counts(spark):
    rows = [(i, i % 3, f"t{i % 25}", f"c{i % 4}", float(i) / 7, None if i % 5 else "x") for i in range(400)]
    df = frame(spark, rows, "id bigint, small bigint, many string, few string, x double, sparse string")
    assert profile.role_lists(df) == {
        "categorical": ["small", "few", "sparse"], "numeric": ["id", "x"], "cardinal": ["many"], "other": [],
        "distinct": {"id": 400, "small": 3, "many": 25, "few": 4, "x": 400, "sparse": 1}}


def test_order_statistic_on_both_paths(spark):
    rng = np.random.default_rng(9)
    vals = np.concatenate([rng.normal(size=3000), np.full(500, 0.25)])
    df = frame(spark, [(float(v),) for v in vals], "v double")
    ordered = np.sort(vals)
    for k in (0, 1, 1750, 2999, len(vals) - 1):
        for limit in (1_000_000, 16):
            assert quantiles.order_statistic(df, "v", k, len(vals), limit=limit) == ordered[k]
