"""Approximate jobs against their stated error bounds, using exact answers
computed from the same table."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd

from tablekiln.plans import loan

from oracle import data_root


def _loans(folder):
    df = pd.read_parquet(os.path.join(data_root(), folder, "loan_applications.parquet"))
    for c in df.columns:
        if df[c].dtype == float:
            df.loc[np.isnan(df[c]), c] = np.nan
    return df


def test_approximate_quantiles_within_rank_error(spark):
    for folder in ("sf0.01", "odd"):
        df = _loans(folder)
        got = loan.quantile_table_approx(spark, os.path.join(data_root(), folder)).collect()
        for r in got:
            vals = np.sort(df[r["column_name"]].dropna().to_numpy(dtype=float))
            n = len(vals)
            if n == 0:
                assert r["value"] is None
                continue
            lo = np.searchsorted(vals, r["value"], side="left") + 1
            hi = np.searchsorted(vals, r["value"], side="right")
            assert lo <= hi, "value is not a value of the column"
            target = r["p"] * n
            best = min(abs(rank - target) for rank in (lo, hi, min(max(round(target), lo), hi)))
            assert best <= 0.01 * n + 1


def test_approximate_distinct_counts_within_ten_percent(spark):
    for folder in ("sf0.01", "odd"):
        df = _loans(folder)
        got = {r["column_name"]: r["approx_distinct"]
               for r in loan.distinct_counts_approx(spark, os.path.join(data_root(), folder)).collect()}
        for c in df.columns:
            exact = df[c].dropna().nunique()
            if exact <= 1:
                assert got[c] == exact
            else:
                assert abs(got[c] - exact) <= 0.1 * exact
