"""Jobs over the telecom subscriber table: charge parsing, service flags and
ratios, target summaries, a repeatable split, boosted trees and metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..core import col, text_columns
from ..functions import features as feat
from ..operators import encoding, models, profile
from ..sources.tables import read_table

TABLE = "subscribers"
KEY = "customerID"
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
SERVICES = ["PhoneService", "InternetService", "OnlineSecurity", "OnlineBackup",
            "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies"]
# Tenure bands in months: '0-1 Year' is [0, 12], then (12, 24] ... (60, 72].
TENURE_BANDS = ([feat.Band("0-1 Year", 0, 12, True, True)]
                + [feat.Band(f"{i}-{i + 1} Year", 12 * i, 12 * (i + 1), False, True) for i in range(1, 6)])
ENGAGED_CONTRACTS = ["One year", "Two year"]
AUTO_PAYMENTS = ["Bank transfer (automatic)", "Credit card (automatic)"]
PROTECTION = ["OnlineBackup", "DeviceProtection", "TechSupport"]


def subscribers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored subscriber table."""
    return read_table(spark, base_dir, TABLE)


def parse_number(c: Column) -> Column:
    """Text that is an optional minus, digits and an optional fraction, as a
    double; anything else (blank, empty, other text) is null."""
    return F.when(c.rlike(NUMBER_PATTERN), c.cast("double"))


def churn_label(df: DataFrame | None = None) -> Column:
    """The 0/1 target: 1 where Churn is exactly Yes."""
    return feat.equals(col("Churn"), "Yes").cast("int")


def total_services() -> Column:
    """How many of the eight service columns are exactly Yes."""
    return feat.row_match_count([col(c) for c in SERVICES], "Yes")


def service_flags() -> dict:
    """Tenure band and the engagement, protection, streaming and payment flags, as expressions."""
    engaged = F.when(col("Contract").isin(*ENGAGED_CONTRACTS), F.lit(1)).otherwise(F.lit(0))
    return {
        "NEW_TENURE_YEAR": feat.range_bands(col("tenure"), TENURE_BANDS),
        "NEW_Engaged": engaged,
        "NEW_noProt": feat.any_flag([~feat.equals(col(c), "Yes") for c in PROTECTION]),
        "NEW_Young_Not_Engaged": ((engaged == 0) & feat.equals(col("SeniorCitizen"), 0)).cast("int"),
        "NEW_TotalServices": total_services(),
        "NEW_FLAG_ANY_STREAMING": feat.any_flag([feat.equals(col("StreamingTV"), "Yes"),
                                                 feat.equals(col("StreamingMovies"), "Yes")]),
        "NEW_FLAG_AutoPayment": feat.membership_flag(col("PaymentMethod"), AUTO_PAYMENTS),
    }


def charge_ratios(total: Column) -> dict:
    """Average charge per month of tenure, its ratio to the monthly charge, and fee per service."""
    avg = feat.ratio(total, col("tenure"), 1.0)
    return {"NEW_AVG_Charges": avg,
            "NEW_Increase": F.try_divide(avg, col("MonthlyCharges").cast("double")),
            "NEW_AVG_Service_Fee": feat.ratio(col("MonthlyCharges"), total_services(), 1.0)}


def filled_total() -> Column:
    """Total charges parsed to a number, unparsable text as 0."""
    return F.coalesce(parse_number(col("TotalCharges")), F.lit(0.0))


def service_flag_table(spark, base_dir) -> DataFrame:
    """Tenure band, flags and service count per subscriber."""
    df = subscribers(spark, base_dir)
    return df.select(KEY, *[c.alias(n) for n, c in service_flags().items()])


def charge_ratio_table(spark, base_dir) -> DataFrame:
    """The three charge ratios per subscriber."""
    df = subscribers(spark, base_dir)
    return df.select(KEY, *[c.alias(n) for n, c in charge_ratios(filled_total()).items()])


def total_charges_fill(spark, base_dir) -> DataFrame:
    """Total charges parsed, the unparsable ones filled with 0."""
    df = subscribers(spark, base_dir)
    return df.select(KEY, "tenure", filled_total().alias("TotalCharges"))


def train_test_split(spark, base_dir) -> DataFrame:
    """A repeatable 70/30 split by seed and customer id with exactly ceil(0.3 n) test rows."""
    df = subscribers(spark, base_dir).select(KEY)
    return models.test_flags(df, KEY, 17, 0.3).select(KEY, "is_test")


def rule_metrics(spark, base_dir) -> DataFrame:
    """Metrics of the rule "month-to-month contract predicts churn"."""
    df = subscribers(spark, base_dir)
    pred = feat.equals(col("Contract"), "Month-to-month").cast("int")
    return models.classification_metrics(df, churn_label(), pred)


def summary_columns(df: DataFrame) -> list[str]:
    """The categorical columns summarised against churn."""
    return [c for c in text_columns(df) if c not in (KEY, "TotalCharges", "Churn")] + ["SeniorCitizen"]


def target_category_summary(spark, base_dir) -> DataFrame:
    """Churn rate, count and share of rows for each level of every categorical column."""
    df = subscribers(spark, base_dir)
    return profile.target_category_summary(df, churn_label(), summary_columns(df))


def target_correlation(spark, base_dir) -> DataFrame:
    """Correlation of each numeric column with churn, most positive first."""
    df = subscribers(spark, base_dir).withColumn("TotalCharges", parse_number(col("TotalCharges")))
    return profile.target_correlation(df, churn_label(),
                                      ["SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges"])


def baseline_frame(df: DataFrame) -> DataFrame:
    """Minimal preparation: parsed charges (bad text 0) and a 0/1 label."""
    return df.withColumn("TotalCharges", filled_total()).withColumn("label", churn_label())


def baseline_features(train: DataFrame):
    """One-hot (first sorted level dropped) of every text column but the
    key and the target, fitted on the training rows."""
    texts = [c for c in text_columns(train) if c not in (KEY, "Churn")]
    enc = encoding.OneHotEncoder(texts, drop_first=True).fit(train)
    feats = ["SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges"] + enc.output_columns()
    return enc, feats


def boosted_trees(spark, base_dir) -> DataFrame:
    """Boosted trees fitted on 70% of subscribers, predicting churn for the held-out 30%."""
    df = baseline_frame(subscribers(spark, base_dir))
    flagged = models.test_flags(df, KEY, 17, 0.3)
    train, test = flagged.where(~F.col("is_test")), flagged.where(F.col("is_test"))
    enc, feats = baseline_features(train)
    _, pred = models.fit_predict(models.boosted_trees(), enc.transform(train), enc.transform(test),
                                 feats, "label")
    return pred.select(KEY, F.col("label").cast("int").alias("label"),
                       F.col("prediction").cast("int").alias("prediction"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above return; the test suite compares each job with its statement.

PARSED_TOTAL = "CASE WHEN regexp_full_match(TotalCharges, '-?[0-9]+(\\.[0-9]+)?') THEN CAST(TotalCharges AS DOUBLE) END"
SERVICE_COUNT = ("(CAST(PhoneService IS NOT DISTINCT FROM 'Yes' AS INTEGER) + "
                 "CAST(InternetService IS NOT DISTINCT FROM 'Yes' AS INTEGER) + "
                 "CAST(OnlineSecurity IS NOT DISTINCT FROM 'Yes' AS INTEGER) + "
                 "CAST(OnlineBackup IS NOT DISTINCT FROM 'Yes' AS INTEGER) + "
                 "CAST(DeviceProtection IS NOT DISTINCT FROM 'Yes' AS INTEGER) + "
                 "CAST(TechSupport IS NOT DISTINCT FROM 'Yes' AS INTEGER) + "
                 "CAST(StreamingTV IS NOT DISTINCT FROM 'Yes' AS INTEGER) + "
                 "CAST(StreamingMovies IS NOT DISTINCT FROM 'Yes' AS INTEGER))")

SERVICE_FLAGS_SQL = f"""
SELECT customerID,
  CASE WHEN tenure >= 0 AND tenure <= 12 THEN '0-1 Year' WHEN tenure > 12 AND tenure <= 24 THEN '1-2 Year'
       WHEN tenure > 24 AND tenure <= 36 THEN '2-3 Year' WHEN tenure > 36 AND tenure <= 48 THEN '3-4 Year'
       WHEN tenure > 48 AND tenure <= 60 THEN '4-5 Year' WHEN tenure > 60 AND tenure <= 72 THEN '5-6 Year' END
    AS NEW_TENURE_YEAR,
  CAST(coalesce(Contract IN ('One year', 'Two year'), false) AS INTEGER) AS NEW_Engaged,
  CAST(OnlineBackup IS DISTINCT FROM 'Yes' OR DeviceProtection IS DISTINCT FROM 'Yes'
       OR TechSupport IS DISTINCT FROM 'Yes' AS INTEGER) AS NEW_noProt,
  CAST(NOT coalesce(Contract IN ('One year', 'Two year'), false) AND SeniorCitizen IS NOT DISTINCT FROM 0
       AS INTEGER) AS NEW_Young_Not_Engaged,
  CAST({SERVICE_COUNT} AS INTEGER) AS NEW_TotalServices,
  CAST(StreamingTV IS NOT DISTINCT FROM 'Yes' OR StreamingMovies IS NOT DISTINCT FROM 'Yes' AS INTEGER)
    AS NEW_FLAG_ANY_STREAMING,
  CAST(coalesce(PaymentMethod IN ('Bank transfer (automatic)', 'Credit card (automatic)'), false) AS INTEGER)
    AS NEW_FLAG_AutoPayment
FROM subscribers"""

CHARGE_RATIOS_SQL = f"""
WITH t AS (SELECT *, coalesce({PARSED_TOTAL}, 0.0) AS tc, {SERVICE_COUNT} AS ns FROM subscribers)
SELECT customerID,
  CASE WHEN tenure + 1 <> 0 THEN tc / (tenure + 1) END AS NEW_AVG_Charges,
  CASE WHEN MonthlyCharges <> 0 AND tenure + 1 <> 0 THEN tc / (tenure + 1) / MonthlyCharges END AS NEW_Increase,
  CASE WHEN ns + 1 <> 0 THEN MonthlyCharges / (ns + 1) END AS NEW_AVG_Service_Fee
FROM t"""

TOTAL_CHARGES_FILL_SQL = f"""
SELECT customerID, tenure, coalesce({PARSED_TOTAL}, 0.0) AS TotalCharges FROM subscribers"""

RULE_METRICS_SQL = """
WITH c AS (SELECT
  count(*) FILTER (WHERE Churn IS NOT DISTINCT FROM 'Yes' AND Contract IS NOT DISTINCT FROM 'Month-to-month') AS tp,
  count(*) FILTER (WHERE Churn IS DISTINCT FROM 'Yes' AND Contract IS NOT DISTINCT FROM 'Month-to-month') AS fp,
  count(*) FILTER (WHERE Churn IS NOT DISTINCT FROM 'Yes' AND Contract IS DISTINCT FROM 'Month-to-month') AS fn,
  count(*) FILTER (WHERE Churn IS DISTINCT FROM 'Yes' AND Contract IS DISTINCT FROM 'Month-to-month') AS tn
  FROM subscribers),
m AS (SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
             CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS spec FROM c)
SELECT tp, fp, fn, tn, accuracy, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1,
       (recall + spec) / 2 AS auc
FROM m"""

TARGET_CATEGORY_SUMMARY_SQL = """
WITH l AS (UNPIVOT (SELECT CAST(Churn IS NOT DISTINCT FROM 'Yes' AS INTEGER) AS _t,
                           CAST(COLUMNS(* EXCLUDE (customerID, TotalCharges, Churn, tenure, MonthlyCharges))
                                AS VARCHAR) FROM subscribers)
           ON COLUMNS(* EXCLUDE (_t)) INTO NAME column_name VALUE level)
SELECT column_name, level, avg(_t) AS target_mean, count(*) AS n,
       100.0 * count(*) / (SELECT count(*) FROM subscribers) AS pct
FROM l GROUP BY column_name, level"""

TARGET_CORRELATION_SQL = f"""
WITH t AS (SELECT CAST(Churn IS NOT DISTINCT FROM 'Yes' AS DOUBLE) AS y, CAST(SeniorCitizen AS DOUBLE) AS SeniorCitizen,
                  CAST(tenure AS DOUBLE) AS tenure, MonthlyCharges, {PARSED_TOTAL} AS TotalCharges FROM subscribers),
l AS (UNPIVOT t ON SeniorCitizen, tenure, MonthlyCharges, TotalCharges INTO NAME column_name VALUE x),
c AS (SELECT column_name, CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(y, x) END AS corr
      FROM l GROUP BY column_name)
SELECT column_name, corr, CAST(row_number() OVER (ORDER BY corr DESC NULLS LAST, column_name) AS INTEGER) AS rank
FROM c"""
