"""Capping arriving loan applications at fences fitted on the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..core import col, fresh_path, nan_to_null
from ..operators import outliers
from ..plans import loan as L
from ..sources.tables import read_stream
from . import run

CAPPED = ["AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY"]


def fitted_fences(spark: SparkSession, base_dir: str, path: str) -> dict:
    """The fences of the first run, stored beside the output; a restarted
    job reuses them instead of refitting on a table that has grown."""
    schema = "column_name string, q1 double, q3 double, low_limit double, up_limit double"
    rows = run.read_parts(spark, path, schema).collect()
    if rows:
        return {r["column_name"]: outliers.Fence(r["low_limit"], r["up_limit"]) for r in rows}
    fences = outliers.fit_fences(L.loans(spark, base_dir), CAPPED, 0.05, 0.95)
    run.write_part(outliers.fences_frame(spark, fences, 0.05, 0.95).coalesce(1), path, "fitted")
    return fences


def capping_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                   files_per_batch: int | None = None) -> DataFrame:
    """Fit 0.05/0.95 fences once on the stored applications, then stream the
    table, drop re-delivered applications (by id, kept in disk-backed state)
    and append the capped rows to ``<out>/capped``."""
    out = out_dir or fresh_path(spark, "loan_stream_capping")
    fences = fitted_fences(spark, base_dir, f"{out}/fences")
    run.use_disk_state(spark)
    feed = nan_to_null(read_stream(spark, base_dir, L.TABLE, files_per_batch))
    capped = (feed.dropDuplicates([L.KEY])
              .select(col(L.KEY), *[outliers.cap(col(c), fences[c]).alias(c) for c in CAPPED]))
    run.append_until_caught_up(capped, f"{out}/capped", f"{out}/_checkpoints/capped")
    return spark.read.schema("SK_ID_CURR bigint, AMT_INCOME_TOTAL double, AMT_CREDIT double, "
                             "AMT_ANNUITY double").parquet(f"{out}/capped")


# Reference SQL (DuckDB, tables as views under their names) for the final
# state of the capped stream: one row per application id, capped at
# 0.05 / 0.95 fences fitted on the stored table.
CAPPED_STREAM_SQL = """
WITH l AS (SELECT SK_ID_CURR,
             CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END AS inc,
             CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS cre,
             CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS ann FROM loan_applications),
q AS (SELECT quantile_cont(inc, 0.05) a1, quantile_cont(inc, 0.95) b1, quantile_cont(cre, 0.05) a2,
             quantile_cont(cre, 0.95) b2, quantile_cont(ann, 0.05) a3, quantile_cont(ann, 0.95) b3 FROM l),
f AS (SELECT a1 - 1.5 * (b1 - a1) lo1, b1 + 1.5 * (b1 - a1) up1, a2 - 1.5 * (b2 - a2) lo2,
             b2 + 1.5 * (b2 - a2) up2, a3 - 1.5 * (b3 - a3) lo3, b3 + 1.5 * (b3 - a3) up3 FROM q),
d AS (SELECT DISTINCT * FROM l)
SELECT SK_ID_CURR,
  CASE WHEN inc < lo1 THEN lo1 WHEN inc > up1 THEN up1 ELSE inc END AS AMT_INCOME_TOTAL,
  CASE WHEN cre < lo2 THEN lo2 WHEN cre > up2 THEN up2 ELSE cre END AS AMT_CREDIT,
  CASE WHEN ann < lo3 THEN lo3 WHEN ann > up3 THEN up3 ELSE ann END AS AMT_ANNUITY
FROM d, f"""
