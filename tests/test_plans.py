"""Physical plans of representative jobs: column pruning reaches the scan,
row-level features stay in the JVM without a shuffle, and profiling runs
without Python functions."""

from __future__ import annotations

import contextlib
import io
import os
import re

from tablekiln.plans import loan, passengers, subscribers

from oracle import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def base():
    return os.path.join(data_root(), "sf0.01")


def test_scan_reads_only_the_columns_a_report_uses(spark):
    plan = plan_of(loan.capped_income_by_sector(spark, base()))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for schema in schemas:
        names = {field.split(":")[0] for field in schema.split(",")}
        assert names <= {"AMT_INCOME_TOTAL", "ORGANIZATION_TYPE"}


def test_row_features_are_one_jvm_projection(spark):
    for job in (passengers.name_feature_table, passengers.family_feature_table,
                subscribers.service_flag_table, subscribers.charge_ratio_table):
        plan = plan_of(job(spark, base()))
        assert "Exchange" not in plan
        assert not any(node in plan for node in PYTHON_NODES)


def test_profiling_runs_without_python(spark):
    for job in (loan.outlier_check, loan.missing_patterns, loan.histogram, loan.numeric_summary):
        plan = plan_of(job(spark, base()))
        assert not any(node in plan for node in PYTHON_NODES)
