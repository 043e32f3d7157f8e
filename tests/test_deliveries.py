"""A prepared delivery against the same steps in pandas, and its report
against the reference SQL."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from tablekiln.plans import deliveries
from tablekiln.plans.loan import KEY, TARGET

from oracle import compare, data_root

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_check_matches_reference_sql(spark, folder):
    base = os.path.join(data_root(), folder)
    ok, message = compare(deliveries.delivery_check(spark, base), deliveries.DELIVERY_CHECK_SQL, base)
    assert ok, message


def prepare(stored: pd.DataFrame, later: pd.DataFrame) -> pd.DataFrame:
    """Each step learns from the stored table, then changes both."""
    stored, later = stored.copy(), later.copy()
    for c in stored.columns.drop([KEY, TARGET]):
        if stored[c].dtype == object or str(stored[c].dtype).startswith("str"):
            if stored[c].nunique() + stored[c].isna().any() <= 10:
                mode = min(stored[c].mode())
                stored[c], later[c] = stored[c].fillna(mode), later[c].fillna(mode)
            share = stored[c].value_counts() / len(stored)
            later[c] = later[c].where(later[c].isna() | later[c].isin(share[share >= 0.01].index), "Rare")
            continue
        measure = stored[c].nunique() >= 10
        a, b = stored[c].quantile([0.25, 0.75])
        median = None
        for table in (stored, later):
            values = table[c].astype(float)
            if measure:
                values = values.clip(a - 1.5 * (b - a), b + 1.5 * (b - a))
            median = values.median() if median is None else median
            table[c] = values.fillna(median)
        if measure:
            later[c] = (later[c] - stored[c].mean()) / (stored[c].std(ddof=0) or 1.0)
    return later


@pytest.mark.parametrize("folder", FOLDERS)
def test_prepared_delivery_matches_the_steps_in_pandas(spark, folder):
    base = os.path.join(data_root(), folder)
    got = deliveries.delivery_prepare(spark, base).toPandas()
    want = prepare(*(pd.read_parquet(os.path.join(base, f"{t}.parquet"))
                     for t in ("loan_applications", "loan_applications_later")))
    assert list(got.columns) == list(want.columns) and len(got) == len(want)
    order = [KEY, "AMT_CREDIT", "AMT_INCOME_TOTAL", "DAYS_BIRTH", "EXT_SOURCE_2", "ORGANIZATION_TYPE"]
    got, want = (t.sort_values(order).reset_index(drop=True) for t in (got, want))
    for c in want.columns:
        if pd.api.types.is_numeric_dtype(want[c]):
            assert np.allclose(got[c].astype(float), want[c].astype(float), rtol=1e-9, atol=1e-9, equal_nan=True), c
        else:
            assert got[c].fillna("-").tolist() == want[c].fillna("-").tolist(), c
