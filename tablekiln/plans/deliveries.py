"""A later delivery of loan applications against the stored ones: what
changed between them, and how to prepare the delivery for a model that was
trained on the stored table.

Whatever is fitted comes from the stored applications alone, so a row of the
delivery is prepared the same way whichever rows arrive with it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..core import checkpoint_table, col, field_type, fresh_path, is_text, melt, nan_to_null, text_columns
from ..operators import encoding, missing, outliers, profile, scaling, scorecard, sketches
from ..sources.tables import read_table
from .loan import KEY, LATER_TABLE, LOAN_TEXT_COLUMNS, TARGET, loans, numeric_role_columns
from .pipelines import Chain, Learn, write_table


def later_loans(spark, base_dir) -> DataFrame:
    """The later delivery with NaN read as null."""
    return nan_to_null(read_table(spark, base_dir, LATER_TABLE))


def unseen_levels(stored: DataFrame, later: DataFrame, columns) -> DataFrame:
    """Per text column, the levels of ``later`` that ``stored`` lacks and the
    rows that hold them: ``(column_name, n_unseen_levels, n_unseen)``."""
    known = melt(stored, columns, "string").where("value is not null").distinct()
    levels = melt(later, columns, "string").where("value is not null") \
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return levels.join(known, ["column_name", "value"], "left_anti").groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_unseen_levels"), F.sum("n").alias("n_unseen"))


def delivery_check(spark, base_dir) -> DataFrame:
    """Each column's gaps in both tables, its unseen levels (text), and its
    values beyond the stored table's fences (measures). A figure that does not
    apply to a column is null, as are the shares of an empty table."""
    stored, later = loans(spark, base_dir), later_loans(spark, base_dir)
    columns = [c for c in stored.columns if c != KEY]
    texts = [c for c in columns if is_text(field_type(stored, c))]
    fences = outliers.fit_fences(stored, numeric_role_columns(stored))

    def gaps(df, name):
        share = F.try_divide(F.lit(100.0) * F.col("n_missing"), F.col("n_rows"))
        return profile.null_counts(df, columns).select("column_name", F.col("n_rows").alias(f"{name}_rows"),
                                                       share.alias(f"{name}_null_pct"))
    beyond = outliers.outlier_counts(later, fences).select(
        "column_name", (F.col("n_low") + F.col("n_high")).alias("n_outside"))
    unseen = F.when(F.col("column_name").isin(texts), F.coalesce("n_unseen", F.lit(0)))
    return gaps(stored, "stored").join(gaps(later, "later"), "column_name") \
        .join(unseen_levels(stored, later, texts), "column_name", "left").join(beyond, "column_name", "left") \
        .select("column_name", "stored_null_pct", "later_null_pct",
                F.when(unseen.isNotNull(), F.coalesce("n_unseen_levels", F.lit(0))).alias("n_unseen_levels"),
                F.try_divide(F.lit(100.0) * unseen, F.col("later_rows")).alias("unseen_pct"), "n_outside")


def preparation(measures, numbers, texts) -> Chain:
    """Cap the measures, fill gaps, merge rare levels and standardise the measures."""
    return Chain([
        Learn(outliers.OutlierCapper(measures).fit),
        Learn(missing.SimpleImputer(numbers, "median").fit),
        Learn(lambda d: missing.SimpleImputer(missing.low_cardinality_text(d, 10), "mode").fit(d)),
        Learn(encoding.RareEncoder(texts, 0.01).fit),
        Learn(scaling.StandardScaler(measures).fit),
    ])


def delivery_prepare(spark, base_dir, out_dir: str | None = None) -> DataFrame:
    """The later delivery, prepared by what the stored applications taught,
    written as a table. Levels that the stored table lacks become 'Rare'."""
    stored, later = loans(spark, base_dir), later_loans(spark, base_dir)
    texts = text_columns(stored)
    numbers = [c for c in stored.columns if c not in {KEY, TARGET, *texts}]
    fitted = preparation(numeric_role_columns(stored), numbers, texts).fit(stored)
    prepared = fitted.transform(later).select(
        *[col(c).cast("double").alias(c) if c in numbers else col(c) for c in stored.columns])
    return write_table(prepared, "loan_delivery", out_dir)


def train_default_model(spark, base_dir, out_dir: str | None = None) -> str:
    """Learn repayment difficulty from the stored applications, each counted
    once, and save the preparation with the model; returns its folder."""
    target = out_dir or fresh_path(spark, "default_model")
    stored = checkpoint_table(loans(spark, base_dir).dropDuplicates([KEY]))
    features = [c for c in stored.columns if c not in (KEY, TARGET)]
    scorecard.fit_scorecard(stored, TARGET, features).save(target)
    return target


def default_scoring(spark, base_dir, model_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """The probability of repayment difficulty for each application of the later
    delivery, written as a table. With the folder of a saved model, the stored
    applications are not read."""
    model = PipelineModel.load(model_dir or train_default_model(spark, base_dir))
    later = later_loans(spark, base_dir).drop(TARGET).dropDuplicates([KEY])
    scores = scorecard.score(model, later, "default_probability").select(KEY, "default_probability")
    return write_table(scores, "default_scores", out_dir)


def save_profile(spark, base_dir, out_dir: str | None = None) -> str:
    """Profile the stored applications once and write the profile; returns its folder."""
    target = out_dir or fresh_path(spark, "loan_profile")
    sketches.column_profile(loans(spark, base_dir)).coalesce(1).write.mode("errorifexists").parquet(target)
    return target


def add_to_profile(spark, profile_dir: str, delivery: DataFrame, out_dir: str | None = None) -> str:
    """Write the profile in ``profile_dir`` with a delivery's rows added; returns the new folder."""
    target = out_dir or fresh_path(spark, "loan_profile")
    merged = sketches.merge_profiles(spark.read.parquet(profile_dir), sketches.column_profile(delivery))
    merged.coalesce(1).write.mode("errorifexists").parquet(target)
    return target


def profile_refresh(spark, base_dir, profile_dir: str | None = None) -> DataFrame:
    """Row, gap and distinct counts and quantiles of every column over the stored
    applications and the later delivery together. With the folder of a saved
    profile, the stored applications are not read."""
    saved = profile_dir or save_profile(spark, base_dir)
    updated = add_to_profile(spark, saved, later_loans(spark, base_dir))
    return sketches.read_profile(spark.read.parquet(updated), [0.05, 0.25, 0.5, 0.75, 0.95])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their names) stating what the
# check returns.

def _long(table: str) -> str:
    """Present values of a table: text columns as they are, the others as numbers."""
    return f"""
  {table}_text AS (UNPIVOT (SELECT {LOAN_TEXT_COLUMNS} FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE v),
  {table}_number AS (
    SELECT * FROM (UNPIVOT (SELECT COLUMNS(* EXCLUDE ({KEY}, {LOAN_TEXT_COLUMNS}))::DOUBLE FROM {table})
                   ON COLUMNS(*) INTO NAME column_name VALUE v) WHERE NOT isnan(v)),
  {table}_present AS (
    SELECT column_name, count(*) AS n FROM (SELECT column_name FROM {table}_text
                                            UNION ALL SELECT column_name FROM {table}_number) GROUP BY ALL)"""


DELIVERY_CHECK_SQL = f"""
WITH {_long("loan_applications")}, {_long("loan_applications_later")},
  names AS (SELECT column_name FROM (DESCRIBE loan_applications) WHERE column_name <> '{KEY}'),
  fences AS (
    SELECT column_name, quantile_cont(v, 0.25) AS a, quantile_cont(v, 0.75) AS b
    FROM loan_applications_number GROUP BY column_name HAVING count(DISTINCT v) >= 10),
  beyond AS (
    SELECT column_name, count(*) FILTER (v < a - 1.5 * (b - a) OR v > b + 1.5 * (b - a)) AS n
    FROM fences LEFT JOIN loan_applications_later_number USING (column_name) GROUP BY column_name),
  unseen AS (
    SELECT column_name, count(DISTINCT v) AS levels, count(*) AS n
    FROM loan_applications_later_text ANTI JOIN loan_applications_text USING (column_name, v) GROUP BY column_name),
  sizes AS (SELECT (SELECT count(*) FROM loan_applications) AS stored,
                   (SELECT count(*) FROM loan_applications_later) AS later)
SELECT column_name, 100.0 * (stored - coalesce(s.n, 0)) / stored AS stored_null_pct,
       100.0 * (later - coalesce(l.n, 0)) / later AS later_null_pct,
       CASE WHEN is_text THEN coalesce(levels, 0) END AS n_unseen_levels,
       CASE WHEN is_text THEN 100.0 * coalesce(u.n, 0) / later END AS unseen_pct, beyond.n AS n_outside
FROM (SELECT *, contains(', {LOAN_TEXT_COLUMNS},', ' ' || column_name || ',') AS is_text FROM names) CROSS JOIN sizes
LEFT JOIN loan_applications_present s USING (column_name) LEFT JOIN loan_applications_later_present l USING (column_name)
LEFT JOIN unseen u USING (column_name) LEFT JOIN beyond USING (column_name)
"""
