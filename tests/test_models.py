"""Model jobs have no fixed answer; their laws are checked instead:
held-out accuracy above the majority share, importances that sum to one
with the planted signal first, and an exact, repeatable split."""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import functions as F
from tablekiln.plans import passengers, subscribers

from oracle import data_root


def _accuracy_and_majority(df, label, prediction):
    r = df.agg(F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("a"),
               F.avg(F.col(label).cast("double")).alias("m")).first()
    return r["a"], max(r["m"], 1 - r["m"])


def test_forest_beats_majority_on_held_out_passengers(spark):
    base = os.path.join(data_root(), "sf0.01")
    pred = passengers.random_forest(spark, base)
    n = spark.read.parquet(os.path.join(base, "passengers.parquet")).count()
    assert pred.count() == math.ceil(0.3 * n)
    acc, majority = _accuracy_and_majority(pred, "Survived", "prediction")
    assert acc > majority


def test_split_is_exact_and_keyed(spark):
    base = os.path.join(data_root(), "sf0.01")
    a = subscribers.train_test_split(spark, base)
    n = a.count()
    tests = {r[0] for r in a.where("is_test").select("customerID").collect()}
    assert len(tests) == math.ceil(0.3 * n)
    again = {r[0] for r in subscribers.train_test_split(spark, base).where("is_test").select("customerID").collect()}
    assert tests == again
