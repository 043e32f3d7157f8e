"""Jobs over the loan-application table: profiling, roles, outliers,
missing-value reports, rare levels, scaling and binning.

Each job takes the folder holding the tables and returns a DataFrame. Rows
delivered twice are kept wherever a job counts rows, and NaN is read as
missing throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..core import checkpoint_table, col, fresh_path, nan_to_null, text_columns
from ..functions.stats import rint_round
from ..operators import encoding, missing, neighbours, outliers, power, profile, scaling, table
from ..operators.quantiles import approx_quantiles, column_quantiles
from ..sources.tables import read_table

TABLE = "loan_applications"
LATER_TABLE = "loan_applications_later"
KEY = "SK_ID_CURR"
TARGET = "TARGET"
SCALED = ["AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "EXT_SOURCE_2"]


def loans(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored applications with NaN read as null."""
    return nan_to_null(read_table(spark, base_dir, TABLE))


def numeric_role_columns(df: DataFrame) -> list[str]:
    """Numeric-role columns (by the 10/20 distinct-count rule) except the id."""
    return profile.role_lists(df.drop(KEY, *text_columns(df)))["numeric"]


def column_roles(spark, base_dir) -> DataFrame:
    """Role of every column (categorical, numeric, cardinal) from its type and exact distinct count."""
    return profile.column_roles(loans(spark, base_dir))


def table_overview(spark, base_dir) -> DataFrame:
    """Type, row and null counts and the 0/5/50/95/99/100% exact quantiles of every column."""
    return profile.table_overview(loans(spark, base_dir))


QUANTILE_PROBS = [0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def quantile_table(spark, base_dir) -> DataFrame:
    """Exact interpolated quantiles of every numeric column at six probabilities, long form."""
    df = loans(spark, base_dir)
    nums = [f.name for f in df.schema.fields if f.dataType.simpleString() in ("bigint", "double")]
    q = column_quantiles(df, nums, QUANTILE_PROBS)
    grid = spark.createDataFrame([(c, p) for c in nums for p in QUANTILE_PROBS],
                                 "column_name string, p double")
    return grid.join(q, ["column_name", "p"], "left").select("column_name", "p", "value")


def quantile_table_approx(spark, base_dir) -> DataFrame:
    """Quantiles from one sketch pass, each within 0.1% of rows in rank: for tables too large for exact ones."""
    df = loans(spark, base_dir)
    nums = [f.name for f in df.schema.fields if f.dataType.simpleString() in ("bigint", "double")]
    q = approx_quantiles(df, nums, QUANTILE_PROBS, accuracy=1000)
    grid = spark.createDataFrame([(c, p) for c in nums for p in QUANTILE_PROBS],
                                 "column_name string, p double")
    return grid.join(q, ["column_name", "p"], "left").select("column_name", "p", "value")


def distinct_counts_approx(spark, base_dir) -> DataFrame:
    """HyperLogLog distinct estimates of every column, to screen roles cheaply on huge tables."""
    return profile.approx_distinct_counts(loans(spark, base_dir))


SUMMARY_PROBS = [0.05, 0.10, 0.20, 0.30, 0.40, 0.50, 0.60, 0.70, 0.80, 0.90, 0.95, 0.99]


def numeric_summary(spark, base_dir) -> DataFrame:
    """Count, mean, sample deviation, extremes and fixed exact percentiles of each numeric-role column."""
    df = loans(spark, base_dir)
    return profile.numeric_summary(df, numeric_role_columns(df), SUMMARY_PROBS)


def category_summary(spark, base_dir) -> DataFrame:
    """Count and percentage of every level of each categorical-role column, as behind a count plot."""
    df = loans(spark, base_dir)
    return profile.category_summary(df, profile.role_lists(df)["categorical"])


def rare_level_report(spark, base_dir) -> DataFrame:
    """Per categorical column: levels, and each level's count, share of rows and default rate."""
    df = loans(spark, base_dir)
    cats = [c for c in profile.role_lists(df)["categorical"] if c != TARGET]
    return profile.rare_level_report(df, col(TARGET), cats)


def histogram(spark, base_dir) -> DataFrame:
    """Twenty equal-width bin counts of each numeric-role column, empty bins included."""
    df = loans(spark, base_dir)
    return profile.histogram(df, numeric_role_columns(df), 20)


def binary_columns(spark, base_dir) -> DataFrame:
    """Text columns with exactly two levels, and the two levels in order: candidates for 0/1 codes."""
    df = loans(spark, base_dir)
    return encoding.binary_columns(df, text_columns(df))


def one_hot_candidates(spark, base_dir) -> DataFrame:
    """Columns of any type with three to ten levels: candidates for one-hot encoding."""
    roles = profile.column_roles(loans(spark, base_dir))
    return (roles.where((F.col("n_distinct") > 2) & (F.col("n_distinct") <= 10))
            .select("column_name", "data_type", "n_distinct"))


def near_constant_columns(spark, base_dir) -> DataFrame:
    """Two-level categorical columns whose rarer level holds under 1% of rows."""
    df = loans(spark, base_dir)
    return encoding.near_constant_columns(df, profile.role_lists(df)["categorical"], 0.01)


def rare_encode(spark, base_dir) -> DataFrame:
    """Every text column with levels under a 1% share merged into Rare."""
    df = loans(spark, base_dir)
    texts = text_columns(df)
    model = encoding.RareEncoder(texts, 0.01).fit(df)
    return model.transform(df).select(KEY, *texts)


def rare_encode_oneway(spark, base_dir) -> DataFrame:
    """Text columns of the later delivery, where every level with under a 1%
    share of the stored applications, or unknown to them, becomes Rare."""
    df = loans(spark, base_dir)
    texts = text_columns(df)
    model = encoding.RareEncoder(texts, 0.01).fit(df)
    return model.transform(read_table(spark, base_dir, LATER_TABLE)).select(KEY, *texts)


def outlier_fences(spark, base_dir) -> DataFrame:
    """Interquartile fences of each numeric-role column for the 0.25/0.75 and 0.05/0.95 pairs."""
    df = loans(spark, base_dir)
    cols = numeric_role_columns(df)
    parts = []
    for q1, q3 in ((0.25, 0.75), (0.05, 0.95)):
        parts.append(outliers.fences_frame(spark, outliers.fit_fences(df, cols, q1, q3), q1, q3))
    return parts[0].unionByName(parts[1])


def outlier_check(spark, base_dir) -> DataFrame:
    """How many values of each numeric-role column lie below or above its interquartile fences."""
    df = loans(spark, base_dir)
    fences = outliers.fit_fences(df, numeric_role_columns(df))
    return (outliers.outlier_counts(df, fences)
            .withColumn("has_outliers", (F.col("n_low") + F.col("n_high")) > 0))


def outlier_remove(spark, base_dir) -> DataFrame:
    """The applications with no value outside any numeric-role fence; missing values never remove a row."""
    raw = read_table(spark, base_dir, TABLE)
    df = nan_to_null(raw)
    fences = outliers.fit_fences(df, numeric_role_columns(df))
    return outliers.remove_outliers(raw, fences)


def outlier_capping(spark, base_dir, out_dir: str | None = None) -> DataFrame:
    """Cap every numeric-role column at its fences, write the capped table,
    and return the per-column report."""
    df = loans(spark, base_dir)
    fences = outliers.fit_fences(df, numeric_role_columns(df))
    target = out_dir or fresh_path(spark, "loan_outlier_capping")
    outliers.cap_columns(read_table(spark, base_dir, TABLE), fences).write.mode("errorifexists").parquet(target)
    report = outliers.outlier_counts(df, fences)
    limits = spark.createDataFrame([(c, f.low, f.up) for c, f in fences.items()],
                                   "column_name string, low_limit double, up_limit double")
    return limits.join(report, "column_name").select(
        "column_name", "low_limit", "up_limit", "n_low", "n_high")


def capped_income_by_sector(spark, base_dir) -> DataFrame:
    """Per organization type: rows, income outliers and mean capped income,
    with fences fitted once on the whole table."""
    df = loans(spark, base_dir).select("ORGANIZATION_TYPE", "AMT_INCOME_TOTAL")
    fence = outliers.fit_fences(df, ["AMT_INCOME_TOTAL"])["AMT_INCOME_TOTAL"]
    v = col("AMT_INCOME_TOTAL")
    return (df.groupBy("ORGANIZATION_TYPE")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(outliers.outside(v, fence)).alias("n_outliers"),
                 F.avg(outliers.cap(v, fence)).alias("capped_mean")))


def column_health(spark, base_dir) -> DataFrame:
    """One health row per column: role, distinct and null counts, null share and outlier count."""
    df = loans(spark, base_dir)
    roles = profile.column_roles(df)
    lists = {r["column_name"]: r["role"] for r in roles.collect()}
    nums = [c for c, r in lists.items() if r == "numeric" and c != KEY]
    fences = outliers.fit_fences(df, nums)
    counts = outliers.outlier_counts(df, fences).select(
        "column_name", (F.col("n_low") + F.col("n_high")).alias("n_outliers"))
    nulls = profile.null_counts(df)
    return (roles.join(nulls, "column_name").join(counts, "column_name", "left")
            .select("column_name", "role", "n_distinct", F.col("n_missing").alias("n_null"),
                    rint_round(F.col("n_missing") * 100.0 / F.col("n_rows"), 2).alias("null_pct"),
                    "n_outliers"))


def missing_report(spark, base_dir) -> DataFrame:
    """Columns with missing values, with count and percentage, most missing first."""
    return missing.missing_report(loans(spark, base_dir))


def missing_patterns(spark, base_dir) -> DataFrame:
    """Each combination of missing columns with its row count, as behind a nullity matrix."""
    return missing.missing_patterns(loans(spark, base_dir))


def missing_correlation(spark, base_dir) -> DataFrame:
    """Correlation between the missing-value indicators of the partly missing columns."""
    return missing.missing_correlation(loans(spark, base_dir))


def scale_robust(spark, base_dir) -> DataFrame:
    """Income, credit, annuity and one score centred on the median and divided by the IQR."""
    df = loans(spark, base_dir)
    model = scaling.RobustScaler(SCALED).fit(df)
    return model.transform(df).select(KEY, *SCALED)


def scale_minmax(spark, base_dir) -> DataFrame:
    """Income, credit, annuity and one score mapped to 0..1 by their minimum and maximum."""
    df = loans(spark, base_dir)
    model = scaling.MinMaxScaler(SCALED).fit(df)
    return model.transform(df).select(KEY, *SCALED)


def scale_roundtrip(spark, base_dir) -> DataFrame:
    """Income scaled to 0..1 and restored to its units by the same fitted scaler."""
    df = loans(spark, base_dir).select(KEY, "AMT_INCOME_TOTAL")
    model = scaling.MinMaxScaler(["AMT_INCOME_TOTAL"],
                                 output={"AMT_INCOME_TOTAL": "income_scaled"}).fit(df)
    scaled = model.transform(df)
    return model.inverse(scaled, {"income_scaled": "income_restored"}).select(
        KEY, "AMT_INCOME_TOTAL", "income_scaled", "income_restored")


def quantile_bins(spark, base_dir) -> DataFrame:
    """Credit amounts cut into five bins at exact quintile edges."""
    df = loans(spark, base_dir).select(KEY, "AMT_CREDIT")
    model = scaling.QuantileBinner("AMT_CREDIT", 5, "credit_bin").fit(df)
    return model.transform(df).select(KEY, "AMT_CREDIT", "credit_bin")


def score_group_median_fill(spark, base_dir) -> DataFrame:
    """Missing external scores filled with the exact median of the applicant's organization type."""
    df = loans(spark, base_dir).select(KEY, "ORGANIZATION_TYPE", "EXT_SOURCE_3")
    model = missing.GroupImputer(["EXT_SOURCE_3"], ["ORGANIZATION_TYPE"], "median").fit(df)
    return model.transform(df).select(KEY, "ORGANIZATION_TYPE", "EXT_SOURCE_3")


def knn_score_fill(spark, base_dir) -> DataFrame:
    """Missing external scores filled from the five most similar applications,
    which may have gaps themselves. Similar are those whose scaled numbers and
    text levels differ least over the columns both have."""
    df = loans(spark, base_dir).dropDuplicates([KEY])
    texts = text_columns(df)
    levelled = profile.role_lists(df.select(*texts))["categorical"]
    numbers = [c for c in df.columns if c not in (KEY, *texts)]
    scaled = {c: f"scaled_{c}" for c in numbers}
    scores = [c for c in numbers if c.startswith("EXT_SOURCE_")]
    model = scaling.MinMaxScaler(numbers, output=scaled).fit(df)
    onehot = encoding.OneHotEncoder(levelled, drop_first=True).fit(df)
    table_ = checkpoint_table(onehot.transform(model.transform(df)).select(
        KEY, *scores, *scaled.values(), *map(col, onehot.output_columns())))
    features = {scaled[c]: c if c in scores else None for c in numbers} | dict.fromkeys(onehot.output_columns())
    return neighbours.knn_impute_gaps(table_, KEY, scores, features).select(KEY, *scores)


def top_incomes(spark, base_dir, k: int = 100) -> DataFrame:
    """The k applications with the highest income; repeated rows once."""
    df = loans(spark, base_dir).select(KEY, "AMT_INCOME_TOTAL", "ORGANIZATION_TYPE")
    top = table.top_k_distinct(df, "AMT_INCOME_TOTAL", KEY, k)
    w = Window.orderBy(F.desc("AMT_INCOME_TOTAL"), F.asc(KEY))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), KEY,
                      "AMT_INCOME_TOTAL", "ORGANIZATION_TYPE")


SKEWED_AMOUNTS = ["AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE"]


def power_transform(spark, base_dir, out_dir: str | None = None) -> DataFrame:
    """The power that makes each skewed amount most nearly normal, with the
    skewness before and after; writes the applications with the amounts transformed."""
    df = loans(spark, base_dir)
    powers = table.column_statistics(df, SKEWED_AMOUNTS, power.BestPower())
    changed = table.apply_columns(df, lambda name, _: name in SKEWED_AMOUNTS, powers, power.power_of)
    changed.write.mode("errorifexists").parquet(out_dir or fresh_path(spark, "loan_power_transform"))
    shapes = []
    for c, k in powers.items():
        x = F.when(col(c) > 0, col(c).cast("double"))
        # Skewness does not depend on shift and scale, so x**k is precise enough for any power.
        after = F.skewness(F.log(x) if k == 0 else F.exp(F.lit(k or 1.0) * F.log(x))) * (-1 if (k or 1) < 0 else 1)
        known = F.lit(k is not None)
        shapes.append(F.struct(F.lit(c).alias("column_name"), F.count(x).alias("n"), F.lit(k).cast("double").alias("power"),
                               F.when(known, F.skewness(x)).alias("skew_before"), F.when(known, after).alias("skew_after")))
    return df.agg(F.array(*shapes).alias("shapes")).select(F.inline("shapes"))


def encoding_prep(spark, base_dir, out_dir: str | None = None) -> DataFrame:
    """Rare-level analysis, rare merge at 1% and one-hot encoding of the
    text columns; writes the model-ready table and returns it."""
    df = loans(spark, base_dir)
    lists = profile.role_lists(df)
    texts = text_columns(df)
    rare = encoding.RareEncoder(texts, 0.01).fit(df)
    merged = rare.transform(df)
    cats = [c for c in texts if c in lists["categorical"] or c in lists["cardinal"]]
    onehot = encoding.OneHotEncoder(cats, drop_first=True).fit(merged)
    out = onehot.transform(merged)
    target = out_dir or fresh_path(spark, "loan_encoding_prep")
    out.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above return; the test suite compares each job with its statement.

LOAN_TEXT_COLUMNS = ("NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_INCOME_TYPE, "
                     "NAME_EDUCATION_TYPE, OCCUPATION_TYPE, WEEKDAY_APPR_PROCESS_START, ORGANIZATION_TYPE, "
                     "EMERGENCYSTATE_MODE, FLAG_PHONE_VERIFIED")

# The applications with NaN read as null, a long form of the numeric values,
# a long form of the text values, and each column's role.
LOANS_WITH_ROLES_CTE = f"""
loans AS (
  SELECT * REPLACE (
    CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END AS AMT_INCOME_TOTAL,
    CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS AMT_CREDIT,
    CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS AMT_ANNUITY,
    CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END AS AMT_GOODS_PRICE,
    CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END AS REGION_POPULATION_RELATIVE,
    CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END AS OWN_CAR_AGE,
    CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END AS EXT_SOURCE_1,
    CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END AS EXT_SOURCE_2,
    CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END AS EXT_SOURCE_3,
    CASE WHEN isnan(APARTMENTS_AVG) THEN NULL ELSE APARTMENTS_AVG END AS APARTMENTS_AVG,
    CASE WHEN isnan(OBS_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE OBS_30_CNT_SOCIAL_CIRCLE END AS OBS_30_CNT_SOCIAL_CIRCLE,
    CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END AS AMT_REQ_CREDIT_BUREAU_YEAR)
  FROM loan_applications),
num_long AS (
  UNPIVOT (SELECT CAST(COLUMNS(* EXCLUDE ({LOAN_TEXT_COLUMNS})) AS DOUBLE) FROM loans)
  ON COLUMNS(*) INTO NAME column_name VALUE value),
txt_long AS (
  UNPIVOT (SELECT {LOAN_TEXT_COLUMNS} FROM loans)
  ON COLUMNS(*) INTO NAME column_name VALUE value),
roles AS (
  SELECT column_name, CASE WHEN count(DISTINCT value) < 10 THEN 'categorical' ELSE 'numeric' END AS role,
         count(DISTINCT value) AS n_distinct
  FROM num_long GROUP BY column_name
  UNION ALL
  SELECT column_name, CASE WHEN count(DISTINCT value) > 20 THEN 'cardinal' ELSE 'categorical' END,
         count(DISTINCT value)
  FROM txt_long GROUP BY column_name),
numeric_long AS (
  SELECT n.column_name, n.value FROM num_long n JOIN roles r USING (column_name)
  WHERE r.role = 'numeric' AND n.column_name <> 'SK_ID_CURR')"""

CAPPED_INCOME_BY_SECTOR_SQL = f"""
WITH {LOANS_WITH_ROLES_CTE},
f AS (SELECT quantile_cont(AMT_INCOME_TOTAL, 0.25) AS q1, quantile_cont(AMT_INCOME_TOTAL, 0.75) AS q3 FROM loans),
lim AS (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS up FROM f)
SELECT ORGANIZATION_TYPE, count(*) AS n_rows,
       count(*) FILTER (WHERE AMT_INCOME_TOTAL < lo OR AMT_INCOME_TOTAL > up) AS n_outliers,
       avg(CASE WHEN AMT_INCOME_TOTAL < lo THEN lo WHEN AMT_INCOME_TOTAL > up THEN up
                ELSE AMT_INCOME_TOTAL END) AS capped_mean
FROM loans, lim GROUP BY ORGANIZATION_TYPE"""

COLUMN_ROLES_SQL = f"""
WITH {LOANS_WITH_ROLES_CTE}
SELECT c.column_name, CASE WHEN c.data_type = 'BIGINT' THEN 'bigint' WHEN c.data_type = 'DOUBLE' THEN 'double'
                           ELSE 'string' END AS data_type,
       r.n_distinct, r.role, (r.role = 'categorical' AND c.data_type <> 'VARCHAR') AS numeric_but_categorical
FROM duckdb_columns() c JOIN roles r USING (column_name)
WHERE c.table_name = 'loan_applications'"""

OUTLIER_FENCES_SQL = f"""
WITH {LOANS_WITH_ROLES_CTE},
q AS (SELECT column_name, 0.25 AS q1, 0.75 AS q3, quantile_cont(value, 0.25) AS a, quantile_cont(value, 0.75) AS b
      FROM numeric_long GROUP BY column_name
      UNION ALL
      SELECT column_name, 0.05, 0.95, quantile_cont(value, 0.05), quantile_cont(value, 0.95)
      FROM numeric_long GROUP BY column_name)
SELECT column_name, q1, q3, a - 1.5 * (b - a) AS low_limit, b + 1.5 * (b - a) AS up_limit FROM q"""

OUTLIER_CHECK_SQL = f"""
WITH {LOANS_WITH_ROLES_CTE},
q AS (SELECT column_name, quantile_cont(value, 0.25) AS a, quantile_cont(value, 0.75) AS b
      FROM numeric_long GROUP BY column_name),
lim AS (SELECT column_name, a - 1.5 * (b - a) AS lo, b + 1.5 * (b - a) AS up FROM q)
SELECT column_name, count(*) FILTER (WHERE value < lo) AS n_low, count(*) FILTER (WHERE value > up) AS n_high,
       count(*) FILTER (WHERE value < lo OR value > up) > 0 AS has_outliers
FROM numeric_long JOIN lim USING (column_name) GROUP BY column_name"""

OUTLIER_CAPPING_SQL = f"""
WITH {LOANS_WITH_ROLES_CTE},
q AS (SELECT column_name, quantile_cont(value, 0.25) AS a, quantile_cont(value, 0.75) AS b
      FROM numeric_long GROUP BY column_name),
lim AS (SELECT column_name, a - 1.5 * (b - a) AS lo, b + 1.5 * (b - a) AS up FROM q)
SELECT column_name, lo AS low_limit, up AS up_limit, count(*) FILTER (WHERE value < lo) AS n_low,
       count(*) FILTER (WHERE value > up) AS n_high
FROM numeric_long JOIN lim USING (column_name) GROUP BY column_name, lo, up"""

NUMERIC_SUMMARY_SQL = f"""
WITH {LOANS_WITH_ROLES_CTE}
SELECT column_name, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.05) AS p05, quantile_cont(value, 0.10) AS p10, quantile_cont(value, 0.20) AS p20,
       quantile_cont(value, 0.30) AS p30, quantile_cont(value, 0.40) AS p40, quantile_cont(value, 0.50) AS p50,
       quantile_cont(value, 0.60) AS p60, quantile_cont(value, 0.70) AS p70, quantile_cont(value, 0.80) AS p80,
       quantile_cont(value, 0.90) AS p90, quantile_cont(value, 0.95) AS p95, quantile_cont(value, 0.99) AS p99,
       max(value) AS max
FROM numeric_long GROUP BY column_name"""

QUANTILE_TABLE_SQL = f"""
WITH {LOANS_WITH_ROLES_CTE},
cols AS (SELECT column_name FROM duckdb_columns() WHERE table_name = 'loan_applications'
         AND data_type IN ('BIGINT', 'DOUBLE')),
q AS (SELECT column_name, quantile_cont(value, [0.05, 0.25, 0.5, 0.75, 0.95, 0.99]) AS qs
      FROM num_long GROUP BY column_name),
ps AS (SELECT unnest([0.05, 0.25, 0.5, 0.75, 0.95, 0.99]) AS p, unnest(range(1, 7)) AS i)
SELECT c.column_name, ps.p, q.qs[ps.i] AS value
FROM cols c CROSS JOIN ps LEFT JOIN q USING (column_name)"""

HISTOGRAM_SQL = f"""
WITH {LOANS_WITH_ROLES_CTE},
r AS (SELECT column_name, min(value) AS mn, max(value) AS mx FROM numeric_long GROUP BY column_name),
g AS (SELECT column_name, CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
             CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi FROM r),
w AS (SELECT column_name, lo, (hi - lo) / 20 AS w FROM g),
b AS (SELECT column_name, lo, w, unnest(range(20)) AS bin FROM w),
e AS (SELECT column_name, bin, lo + bin * w AS lower, lo + (bin + 1) * w AS upper FROM b)
SELECT e.column_name, CAST(e.bin AS INTEGER) AS bin, e.lower, e.upper,
       count(n.value) AS n
FROM e LEFT JOIN numeric_long n
  ON n.column_name = e.column_name AND n.value >= e.lower
 AND (n.value < e.upper OR (e.bin = 19 AND n.value <= e.upper))
GROUP BY e.column_name, e.bin, e.lower, e.upper"""

CATEGORY_SUMMARY_SQL = f"""
WITH {LOANS_WITH_ROLES_CTE},
lv AS (SELECT column_name, CAST(CASE WHEN value = floor(value) AND column_name IN (
                 SELECT column_name FROM duckdb_columns() WHERE table_name = 'loan_applications'
                 AND data_type = 'BIGINT') THEN CAST(CAST(value AS BIGINT) AS VARCHAR)
                 ELSE CAST(value AS VARCHAR) END AS VARCHAR) AS level
       FROM num_long
       UNION ALL SELECT column_name, value FROM txt_long)
SELECT column_name, level, count(*) AS n, 100.0 * count(*) / (SELECT count(*) FROM loans) AS pct
FROM lv JOIN roles USING (column_name) WHERE role = 'categorical'
GROUP BY column_name, level"""

RARE_LEVEL_REPORT_SQL = f"""
WITH {LOANS_WITH_ROLES_CTE},
rows_ AS (SELECT row_number() OVER () AS rid, * FROM loans),
lv AS (UNPIVOT (SELECT rid, TARGET, CAST(COLUMNS(* EXCLUDE (rid, TARGET)) AS VARCHAR) FROM rows_)
       ON COLUMNS(* EXCLUDE (rid, TARGET)) INTO NAME column_name VALUE level),
cat AS (SELECT column_name FROM roles WHERE role = 'categorical' AND column_name <> 'TARGET'),
s AS (SELECT column_name, level, count(*) AS n, avg(TARGET) AS target_mean
      FROM lv JOIN cat USING (column_name) GROUP BY column_name, level)
SELECT column_name, count(*) OVER (PARTITION BY column_name) AS n_levels, level, n,
       n / (SELECT count(*) FROM loans) AS ratio, target_mean
FROM s"""

MISSING_REPORT_SQL = f"""
WITH {LOANS_WITH_ROLES_CTE},
nulls AS (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM loans) ON COLUMNS(*)
          INTO NAME column_name VALUE n_missing),
pos AS (SELECT column_name, column_index FROM duckdb_columns() WHERE table_name = 'loan_applications')
SELECT column_name, n_missing,
       round_even(100.0 * n_missing / (SELECT count(*) FROM loans), 2) AS pct_missing,
       CAST(row_number() OVER (ORDER BY n_missing DESC, column_index) AS INTEGER) AS rank
FROM nulls JOIN pos USING (column_name) WHERE n_missing > 0"""

MISSING_PATTERNS_SQL = f"""
WITH {LOANS_WITH_ROLES_CTE},
rows_ AS (SELECT row_number() OVER () AS rid, * FROM loans),
flags AS (UNPIVOT (SELECT rid, CAST(COLUMNS(* EXCLUDE (rid)) IS NULL AS INTEGER) FROM rows_)
          ON COLUMNS(* EXCLUDE (rid)) INTO NAME column_name VALUE is_null),
pos AS (SELECT column_name, column_index FROM duckdb_columns() WHERE table_name = 'loan_applications'),
per_row AS (SELECT rid, coalesce(string_agg(CASE WHEN is_null = 1 THEN column_name END, ',' ORDER BY column_index), '')
                   AS pattern, CAST(sum(is_null) AS INTEGER) AS n_missing_columns
            FROM flags JOIN pos USING (column_name) GROUP BY rid)
SELECT pattern, n_missing_columns, count(*) AS n_rows FROM per_row GROUP BY pattern, n_missing_columns"""

TOP_INCOMES_SQL = """
WITH d AS (SELECT DISTINCT SK_ID_CURR, AMT_INCOME_TOTAL, ORGANIZATION_TYPE FROM loan_applications)
SELECT CAST(row_number() OVER (ORDER BY AMT_INCOME_TOTAL DESC, SK_ID_CURR) AS INTEGER) AS rank,
       SK_ID_CURR, AMT_INCOME_TOTAL, ORGANIZATION_TYPE
FROM d ORDER BY AMT_INCOME_TOTAL DESC, SK_ID_CURR LIMIT 100"""

SCALE_MINMAX_SQL = f"""
WITH {LOANS_WITH_ROLES_CTE},
s AS (SELECT min(AMT_INCOME_TOTAL) a1, max(AMT_INCOME_TOTAL) b1, min(AMT_CREDIT) a2, max(AMT_CREDIT) b2,
             min(AMT_ANNUITY) a3, max(AMT_ANNUITY) b3, min(EXT_SOURCE_2) a4, max(EXT_SOURCE_2) b4 FROM loans)
SELECT SK_ID_CURR,
  (AMT_INCOME_TOTAL - a1) / CASE WHEN b1 = a1 THEN 1 ELSE b1 - a1 END AS AMT_INCOME_TOTAL,
  (AMT_CREDIT - a2) / CASE WHEN b2 = a2 THEN 1 ELSE b2 - a2 END AS AMT_CREDIT,
  (AMT_ANNUITY - a3) / CASE WHEN b3 = a3 THEN 1 ELSE b3 - a3 END AS AMT_ANNUITY,
  (EXT_SOURCE_2 - a4) / CASE WHEN b4 = a4 THEN 1 ELSE b4 - a4 END AS EXT_SOURCE_2
FROM loans, s"""

SCALE_ROBUST_SQL = f"""
WITH {LOANS_WITH_ROLES_CTE},
s AS (SELECT
  quantile_cont(AMT_INCOME_TOTAL, 0.5) m1, quantile_cont(AMT_INCOME_TOTAL, 0.75) - quantile_cont(AMT_INCOME_TOTAL, 0.25) i1,
  quantile_cont(AMT_CREDIT, 0.5) m2, quantile_cont(AMT_CREDIT, 0.75) - quantile_cont(AMT_CREDIT, 0.25) i2,
  quantile_cont(AMT_ANNUITY, 0.5) m3, quantile_cont(AMT_ANNUITY, 0.75) - quantile_cont(AMT_ANNUITY, 0.25) i3,
  quantile_cont(EXT_SOURCE_2, 0.5) m4, quantile_cont(EXT_SOURCE_2, 0.75) - quantile_cont(EXT_SOURCE_2, 0.25) i4
  FROM loans)
SELECT SK_ID_CURR,
  (AMT_INCOME_TOTAL - m1) / CASE WHEN i1 = 0 THEN 1 ELSE i1 END AS AMT_INCOME_TOTAL,
  (AMT_CREDIT - m2) / CASE WHEN i2 = 0 THEN 1 ELSE i2 END AS AMT_CREDIT,
  (AMT_ANNUITY - m3) / CASE WHEN i3 = 0 THEN 1 ELSE i3 END AS AMT_ANNUITY,
  (EXT_SOURCE_2 - m4) / CASE WHEN i4 = 0 THEN 1 ELSE i4 END AS EXT_SOURCE_2
FROM loans, s"""

QUANTILE_BINS_SQL = f"""
WITH {LOANS_WITH_ROLES_CTE},
e AS (SELECT quantile_cont(AMT_CREDIT, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS q FROM loans)
SELECT SK_ID_CURR, AMT_CREDIT,
  CAST(CASE WHEN AMT_CREDIT >= q[1] AND AMT_CREDIT <= q[2] THEN 0 WHEN AMT_CREDIT <= q[3] THEN 1
            WHEN AMT_CREDIT <= q[4] THEN 2 WHEN AMT_CREDIT <= q[5] THEN 3
            WHEN AMT_CREDIT <= q[6] THEN 4 END AS INTEGER) AS credit_bin
FROM loans, e"""

SCORE_GROUP_MEDIAN_FILL_SQL = f"""
WITH {LOANS_WITH_ROLES_CTE},
m AS (SELECT ORGANIZATION_TYPE, median(EXT_SOURCE_3) AS med FROM loans
      WHERE ORGANIZATION_TYPE IS NOT NULL GROUP BY ORGANIZATION_TYPE)
SELECT SK_ID_CURR, ORGANIZATION_TYPE, coalesce(EXT_SOURCE_3, med) AS EXT_SOURCE_3
FROM loans LEFT JOIN m USING (ORGANIZATION_TYPE)"""

BINARY_COLUMNS_SQL = f"""
WITH {LOANS_WITH_ROLES_CTE}
SELECT column_name, min(value) AS level_a, max(value) AS level_b
FROM txt_long GROUP BY column_name HAVING count(DISTINCT value) = 2"""

ONE_HOT_CANDIDATES_SQL = f"""
WITH {LOANS_WITH_ROLES_CTE}
SELECT c.column_name, CASE WHEN c.data_type = 'BIGINT' THEN 'bigint' WHEN c.data_type = 'DOUBLE' THEN 'double'
                           ELSE 'string' END AS data_type, r.n_distinct
FROM duckdb_columns() c JOIN roles r USING (column_name)
WHERE c.table_name = 'loan_applications' AND r.n_distinct > 2 AND r.n_distinct <= 10"""

NEAR_CONSTANT_COLUMNS_SQL = f"""
WITH {LOANS_WITH_ROLES_CTE},
lv AS (SELECT column_name, CAST(CAST(value AS BIGINT) AS VARCHAR) AS level FROM num_long
       WHERE column_name IN (SELECT column_name FROM duckdb_columns()
                             WHERE table_name = 'loan_applications' AND data_type = 'BIGINT')
       UNION ALL
       SELECT column_name, CAST(value AS VARCHAR) FROM num_long
       WHERE column_name IN (SELECT column_name FROM duckdb_columns()
                             WHERE table_name = 'loan_applications' AND data_type = 'DOUBLE')
       UNION ALL SELECT column_name, value FROM txt_long),
c AS (SELECT column_name, level, count(*) AS n FROM lv JOIN roles USING (column_name)
      WHERE role = 'categorical' GROUP BY column_name, level),
two AS (SELECT column_name FROM c GROUP BY column_name HAVING count(*) = 2),
m AS (SELECT column_name, arg_min(level, (n, level)) AS minority_level, min(n) AS n
      FROM c JOIN two USING (column_name) GROUP BY column_name)
SELECT column_name, minority_level, n / (SELECT count(*) FROM loans) AS minority_share
FROM m WHERE n / (SELECT count(*) FROM loans) < 0.01"""


def target_correlation(spark, base_dir) -> DataFrame:
    """Correlation of each numeric-role column with the default flag,
    most positive first: which measurements move with repayment trouble."""
    df = loans(spark, base_dir)
    return profile.target_correlation(df, col(TARGET), numeric_role_columns(df))


def missing_vs_target(spark, base_dir) -> DataFrame:
    """Default rate and rows where each incomplete column is missing and
    where it is present: whether a gap itself carries signal."""
    df = loans(spark, base_dir)
    incomplete = [r["column_name"] for r in profile.null_counts(df).where("n_missing > 0").collect()]
    return missing.missing_vs_target(df, col(TARGET), incomplete)


TARGET_CORRELATION_SQL = f"""
WITH {LOANS_WITH_ROLES_CTE},
rows_ AS (SELECT row_number() OVER () AS rid, * FROM loans),
l AS (UNPIVOT (SELECT rid, CAST(TARGET AS DOUBLE) AS _y, CAST(COLUMNS(* EXCLUDE (rid, {LOAN_TEXT_COLUMNS})) AS DOUBLE)
               FROM rows_) ON COLUMNS(* EXCLUDE (rid, _y)) INTO NAME column_name VALUE x),
c AS (SELECT column_name, CASE WHEN var_pop(x) > 0 AND var_pop(_y) > 0 THEN corr(_y, x) END AS corr
      FROM l JOIN roles USING (column_name) WHERE role = 'numeric' AND column_name <> 'SK_ID_CURR'
      GROUP BY column_name)
SELECT column_name, corr, CAST(row_number() OVER (ORDER BY corr DESC NULLS LAST, column_name) AS INTEGER) AS rank
FROM c"""

TABLE_OVERVIEW_SQL = f"""
WITH {LOANS_WITH_ROLES_CTE},
cols AS (SELECT column_name, column_index,
                CASE WHEN data_type = 'BIGINT' THEN 'bigint' WHEN data_type = 'DOUBLE' THEN 'double'
                     ELSE 'string' END AS data_type
         FROM duckdb_columns() WHERE table_name = 'loan_applications'),
nulls AS (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM loans) ON COLUMNS(*)
          INTO NAME column_name VALUE n_null),
q AS (SELECT column_name, quantile_cont(value, [0.0, 0.05, 0.5, 0.95, 0.99, 1.0]) AS qs
      FROM num_long GROUP BY column_name)
SELECT c.column_name, c.data_type, (SELECT count(*) FROM loans) AS n_rows, n.n_null,
       q.qs[1] AS q00, q.qs[2] AS q05, q.qs[3] AS q50, q.qs[4] AS q95, q.qs[5] AS q99, q.qs[6] AS q100
FROM cols c JOIN nulls n USING (column_name) LEFT JOIN q USING (column_name)"""

COLUMN_HEALTH_SQL = f"""
WITH {LOANS_WITH_ROLES_CTE},
nulls AS (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM loans) ON COLUMNS(*)
          INTO NAME column_name VALUE n_null),
q AS (SELECT column_name, quantile_cont(value, 0.25) AS a, quantile_cont(value, 0.75) AS b
      FROM numeric_long GROUP BY column_name),
o AS (SELECT column_name, count(*) FILTER (WHERE value < a - 1.5 * (b - a) OR value > b + 1.5 * (b - a))
             AS n_outliers
      FROM numeric_long JOIN q USING (column_name) GROUP BY column_name)
SELECT r.column_name, r.role, r.n_distinct, n.n_null,
       round_even(100.0 * n.n_null / (SELECT count(*) FROM loans), 2) AS null_pct, o.n_outliers
FROM roles r JOIN nulls n USING (column_name) LEFT JOIN o USING (column_name)"""

MISSING_CORRELATION_SQL = f"""
WITH {LOANS_WITH_ROLES_CTE},
rows_ AS (SELECT row_number() OVER () AS rid, * FROM loans),
flags AS (UNPIVOT (SELECT rid, CAST(COLUMNS(* EXCLUDE (rid)) IS NULL AS DOUBLE) FROM rows_)
          ON COLUMNS(* EXCLUDE (rid)) INTO NAME column_name VALUE f),
pos AS (SELECT column_name, column_index FROM duckdb_columns() WHERE table_name = 'loan_applications'),
partly AS (SELECT column_name FROM flags GROUP BY column_name HAVING min(f) = 0 AND max(f) = 1),
fl AS (SELECT rid, column_name, column_index, f FROM flags JOIN partly USING (column_name) JOIN pos USING (column_name))
SELECT a.column_name AS column_a, b.column_name AS column_b, corr(b.f, a.f) AS corr
FROM fl a JOIN fl b ON a.rid = b.rid AND a.column_index < b.column_index
GROUP BY a.column_name, b.column_name"""

OUTLIER_REMOVE_SQL = f"""
WITH {LOANS_WITH_ROLES_CTE},
q AS (SELECT column_name, quantile_cont(value, 0.25) AS a, quantile_cont(value, 0.75) AS b
      FROM numeric_long GROUP BY column_name),
rows_ AS (SELECT row_number() OVER () AS rid, * FROM loans),
vals AS (UNPIVOT (SELECT rid, CAST(COLUMNS(* EXCLUDE (rid, {LOAN_TEXT_COLUMNS})) AS DOUBLE) FROM rows_)
         ON COLUMNS(* EXCLUDE (rid)) INTO NAME column_name VALUE v),
bad AS (SELECT DISTINCT rid FROM vals JOIN q USING (column_name)
        WHERE v < a - 1.5 * (b - a) OR v > b + 1.5 * (b - a))
SELECT * EXCLUDE (rid) FROM rows_ WHERE rid NOT IN (SELECT rid FROM bad)"""

RARE_ENCODE_SQL = f"""
WITH {LOANS_WITH_ROLES_CTE},
freq AS (SELECT column_name, value FROM txt_long GROUP BY column_name, value
         HAVING count(*) >= 0.01 * (SELECT count(*) FROM loans)),
rows_ AS (SELECT row_number() OVER () AS rid, SK_ID_CURR, {LOAN_TEXT_COLUMNS} FROM loans),
l AS (UNPIVOT rows_ ON {LOAN_TEXT_COLUMNS} INTO NAME column_name VALUE value),
m AS (SELECT rid, column_name,
             CASE WHEN value IN (SELECT f.value FROM freq f WHERE f.column_name = l.column_name)
                  THEN value ELSE 'Rare' END AS value FROM l),
w AS (PIVOT m ON column_name IN ({', '.join(repr(c.strip()) for c in LOAN_TEXT_COLUMNS.split(','))})
      USING first(value) GROUP BY rid)
SELECT r.SK_ID_CURR, {', '.join('w.' + c.strip() for c in LOAN_TEXT_COLUMNS.split(','))}
FROM rows_ r JOIN w USING (rid)"""
