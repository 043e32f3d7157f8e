"""Saved column profiles and frequent levels against exact counts."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from tablekiln.operators import sketches
from tablekiln.plans import deliveries

from oracle import data_root

PROBS = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refreshed_profile_describes_both_tables(spark, folder, tmp_path):
    base = os.path.join(data_root(), folder)
    saved = deliveries.save_profile(spark, base, f"{tmp_path}/profile")
    # The stored table is out of reach here: only the later delivery and the profile are read.
    os.symlink(os.path.join(base, "loan_applications_later.parquet"), tmp_path / "loan_applications_later.parquet")
    got = {r["column_name"]: r for r in deliveries.profile_refresh(spark, str(tmp_path), saved).collect()}
    rows = pd.concat([pd.read_parquet(os.path.join(base, f"{t}.parquet")) for t in ("loan_applications", "loan_applications_later")])
    assert set(got) == set(rows.columns)
    for name, r in got.items():
        values = rows[name].dropna()
        assert (r["n_rows"], r["n_null"]) == (len(rows), len(rows) - len(values))
        assert abs(r["approx_distinct"] - values.nunique()) <= 0.05 * values.nunique()
        found = [r[p] for p in PROBS]
        if not pd.api.types.is_numeric_dtype(values) or not len(values):
            assert found == [None] * len(PROBS)
            continue
        ordered = np.sort(values.to_numpy(float))
        assert found == sorted(found)
        for x, p in zip(found, PROBS.values()):
            first, last = np.searchsorted(ordered, x) + 1, np.searchsorted(ordered, x, side="right")
            assert first <= last and max(first - p * len(ordered), p * len(ordered) - last) <= 0.01 * len(ordered) + 1


def test_profile_of_an_empty_table(spark):
    df = spark.createDataFrame([], "`a.b` double, t string, d date")
    rows = sketches.read_profile(sketches.merge_profiles(sketches.column_profile(df), sketches.column_profile(df)), [0.5]).collect()
    assert sorted(map(tuple, rows)) == [("a.b", 0, 0, 0, None), ("d", 0, 0, 0, None), ("t", 0, 0, 0, None)]


def test_frequent_levels_among_very_many_rare_ones(spark):
    # Every other value occurs once; 'a' holds 1% and 'b' just less.
    df = spark.range(200_000).selectExpr(
        "case when id < 2000 then 'a' when id < 3999 then 'b' else concat('x', id) end as t", "cast(null as string) as u")
    assert [tuple(r) for r in sketches.frequent_levels(df, ["t", "u"]).collect()] == [("t", "a", 2000, 0.01)]
    assert sketches.frequent_levels(df.limit(0), ["t"]).count() == 0
