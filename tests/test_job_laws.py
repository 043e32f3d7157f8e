"""Jobs whose output is not fixed by a statement are checked by their laws:
round trips, orderings, partitions of the input and preserved rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tablekiln.plans import loan, passengers

from oracle import data_root


def base(folder="sf0.01"):
    return os.path.join(data_root(), folder)


def test_income_scaling_round_trips(spark):
    for folder in ("sf0.01", "odd"):
        rows = loan.scale_roundtrip(spark, base(folder)).collect()
        for r in rows:
            if r["AMT_INCOME_TOTAL"] is None or r["AMT_INCOME_TOTAL"] != r["AMT_INCOME_TOTAL"]:
                assert r["income_restored"] is None
            else:
                assert abs(r["income_restored"] - r["AMT_INCOME_TOTAL"]) <= 1e-6 * max(1.0, abs(r["AMT_INCOME_TOTAL"]))
                assert 0.0 <= r["income_scaled"] <= 1.0


def test_knn_fills_lie_within_present_ages(spark):
    for folder in ("sf0.01", "odd"):
        df = passengers.passengers(spark, base(folder))
        lo, hi = df.agg(F.min("Age"), F.max("Age")).first()
        fills = passengers.knn_age_fill(spark, base(folder)).collect()
        assert len(fills) == df.where("Age IS NULL").count()
        assert all(r["Age"] is None and lo <= r["age_imputed_knn"] <= hi for r in fills)


def test_encoding_prep_keeps_rows_and_encodes_text(spark):
    out = loan.encoding_prep(spark, base())
    assert out.count() == spark.read.parquet(os.path.join(base(), "loan_applications.parquet")).count()
    assert not [f.name for f in out.schema.fields if f.dataType.simpleString() == "string"]
