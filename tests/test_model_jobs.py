"""Default scoring, hidden-age comparison and forest tuning: laws, and the
comparison against the same fills in pandas."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablekiln.operators import scorecard
from tablekiln.plans import deliveries, passengers

from oracle import data_root

FOLDERS = ["sf0.01", "odd"]


def _read(folder, table):
    return pd.read_parquet(os.path.join(data_root(), folder, f"{table}.parquet"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_default_scores_cover_the_delivery(spark, folder, tmp_path):
    base = os.path.join(data_root(), folder)
    saved = deliveries.train_default_model(spark, base, str(tmp_path / "model"))
    got = deliveries.default_scoring(spark, base, saved).toPandas()
    later = _read(folder, "loan_applications_later")
    assert sorted(got.SK_ID_CURR) == sorted(later.SK_ID_CURR.unique())
    assert got.default_probability.between(0, 1).all()


def test_default_scores_rank_risk(spark):
    base = os.path.join(data_root(), "sf0.1")
    got = deliveries.default_scoring(spark, base).toPandas()
    share = _read("sf0.1", "loan_applications").drop_duplicates("SK_ID_CURR").TARGET.mean()
    assert abs(got.default_probability.mean() - share) < 0.02
    both = got.merge(_read("sf0.1", "loan_applications_later")[["SK_ID_CURR", "TARGET"]].drop_duplicates("SK_ID_CURR"))
    ranks, bad = both.default_probability.rank(), both.TARGET == 1
    wins = ranks[bad].sum() - bad.sum() * (bad.sum() + 1) / 2
    assert wins / (bad.sum() * (~bad).sum()) > 0.6


def test_a_score_depends_on_its_row_alone(spark):
    """Gaps, unseen levels and empty columns are scored, alone or together."""
    rows = [(i, float(i % 7), "ab"[i % 2], None, int(i % 7 > 4)) for i in range(400)]
    df = spark.createDataFrame(rows, "id int, `a.b` double, t string, empty double, y int")
    model = scorecard.fit_scorecard(df, "y", ["a.b", "t", "empty"])
    new = spark.createDataFrame([(1, 6.0, "a", None), (2, None, None, 5.0), (3, float("nan"), "new", None), (4, 1e300, "b", 1.0)],
                                "id int, `a.b` double, t string, empty double")
    together = {r["id"]: r["probability"] for r in scorecard.score(model, new).collect()}
    assert all(0 <= p <= 1 for p in together.values()) and len(together) == 4
    for i, p in together.items():
        assert scorecard.score(model, new.where(F.col("id") == i)).first()["probability"] == p
    assert together[1] > 0.5


def hidden_age_errors(table: pd.DataFrame) -> pd.DataFrame:
    """The five fills for each known age, from passengers of other digits."""
    t = table.sort_values("PassengerId").reset_index(drop=True)
    features = t[["Survived", "Pclass", "SibSp", "Parch", "Fare"]].astype(float)
    for c in ("Sex", "Embarked"):
        for level in sorted(t[c].dropna().unique())[1:]:
            features[f"{c}_{level}"] = (t[c] == level).astype(float)
    span = (features.max() - features.min()).replace(0, 1)
    x = ((features - features.min()) / span).to_numpy()
    title = t.Name.str.extract(r" ([A-Za-z]+)\.")[0]
    known = t.Age.notna()
    rows = []
    for digit, part in t[known].groupby(t.PassengerId % 10):
        donors = np.flatnonzero(known & (t.PassengerId % 10 != digit))
        ages = t.Age[donors]
        by_sex, by_title = ages.groupby(t.Sex[donors]).mean(), ages.groupby(title[donors]).median()
        for i in part.index:
            near = np.argsort(np.round(((x[donors] - x[i]) ** 2).sum(axis=1), 12), kind="stable")[:5]
            fills = [ages.mean(), ages.median(), by_sex.get(t.Sex[i]), by_title.get(title[i]), ages.iloc[near].mean()]
            rows.append([np.nan if f is None else f - t.Age[i] for f in fills])
    return pd.DataFrame(rows, columns=passengers.FILL_METHODS, dtype=float)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fill_comparison_equals_pandas(spark, folder):
    got = passengers.age_fill_comparison(spark, os.path.join(data_root(), folder)).toPandas().set_index("method")
    want = hidden_age_errors(_read(folder, "passengers"))
    assert sorted(got.index) == sorted(want.columns)
    for method, miss in want.items():
        row = got.loc[method]
        assert (row.n_test, row.n_filled) == (len(miss), miss.notna().sum()), method
        assert np.allclose([row.mae, row.rmse], [miss.abs().mean(), np.sqrt((miss ** 2).mean())], rtol=1e-6), method


@pytest.mark.parametrize("n", [0, 1, 3, 5, 7])
def test_few_hidden_ages(spark, tmp_path, n):
    """With fewer than five donors the neighbours' fill uses all of them."""
    table = _read("sf0.001", "passengers")
    table = table[table.Age.notna()].head(n)
    table.to_parquet(tmp_path / "passengers.parquet")
    got = passengers.age_fill_comparison(spark, str(tmp_path)).toPandas().set_index("method")
    want = hidden_age_errors(table) if n else pd.DataFrame(columns=passengers.FILL_METHODS)
    assert len(got) == 5 and (got.n_test == n).all()
    for method, miss in want.items():
        assert got.loc[method].n_filled == miss.notna().sum(), method
        assert np.allclose(got.loc[method].mae, miss.abs().mean(), equal_nan=True), method
