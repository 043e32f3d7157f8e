"""Reading raw CSV deliveries into typed tables.

Files are read with a declared schema (no inference pass over the data),
a header line, comma separators and RFC 4180 double-quote quoting, so
fields may hold commas, quotes and line breaks. An empty unquoted field is
missing; a quoted empty field (``""``) is the empty string, which is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..core import col, fresh_path

# Placeholder for a quoted empty field while reading; no real text holds it.
EMPTY_MARK = "\u0000empty\u0000"

PASSENGERS_SCHEMA = ("PassengerId bigint, Survived bigint, Pclass bigint, Name string, Sex string, "
                     "Age double, SibSp bigint, Parch bigint, Ticket string, Fare double, "
                     "Cabin string, Embarked string")
PATIENTS_SCHEMA = ("patient_id bigint, Pregnancies bigint, Glucose bigint, BloodPressure bigint, "
                   "SkinThickness bigint, Insulin bigint, BMI double, DiabetesPedigreeFunction double, "
                   "Age bigint, Outcome bigint")
SUBSCRIBERS_SCHEMA = ("customerID string, gender string, SeniorCitizen bigint, Partner string, "
                      "Dependents string, tenure bigint, PhoneService string, MultipleLines string, "
                      "InternetService string, OnlineSecurity string, OnlineBackup string, "
                      "DeviceProtection string, TechSupport string, StreamingTV string, "
                      "StreamingMovies string, Contract string, PaperlessBilling string, "
                      "PaymentMethod string, MonthlyCharges double, TotalCharges string, Churn string")
LOANS_SCHEMA = ("SK_ID_CURR bigint, TARGET bigint, NAME_CONTRACT_TYPE string, CODE_GENDER string, "
                "FLAG_OWN_CAR string, FLAG_OWN_REALTY string, CNT_CHILDREN bigint, "
                "AMT_INCOME_TOTAL double, AMT_CREDIT double, AMT_ANNUITY double, AMT_GOODS_PRICE double, "
                "NAME_INCOME_TYPE string, NAME_EDUCATION_TYPE string, REGION_POPULATION_RELATIVE double, "
                "DAYS_BIRTH bigint, DAYS_EMPLOYED bigint, OWN_CAR_AGE double, OCCUPATION_TYPE string, "
                "REGION_RATING_CLIENT bigint, WEEKDAY_APPR_PROCESS_START string, "
                "HOUR_APPR_PROCESS_START bigint, ORGANIZATION_TYPE string, EXT_SOURCE_1 double, "
                "EXT_SOURCE_2 double, EXT_SOURCE_3 double, APARTMENTS_AVG double, "
                "EMERGENCYSTATE_MODE string, OBS_30_CNT_SOCIAL_CIRCLE double, FLAG_PHONE_VERIFIED string, "
                "FLAG_DOCUMENT_3 bigint, FLAG_DOCUMENT_12 bigint, AMT_REQ_CREDIT_BUREAU_YEAR double")


def has_fields_over_lines(spark: SparkSession, path: str) -> bool:
    """Whether some quoted field goes on in the next line: only then does a line
    hold an odd number of quotes. The files are scanned in parallel."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_csv(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """CSV files under ``path`` as typed rows; empty fields are null and
    quoted empty fields are empty strings. Floating ``NaN`` text reads as
    NaN (see :func:`tablekiln.core.nan_to_null`).

    A large file is read by several tasks, unless a field holds a line break;
    then its records can only be told apart from the start."""
    df = (spark.read.schema(schema)
          .option("header", True).option("sep", ",")
          .option("quote", '"').option("escape", '"')
          .option("multiLine", has_fields_over_lines(spark, path)).option("mode", "FAILFAST")
          .option("nullValue", "").option("emptyValue", EMPTY_MARK)
          .option("nanValue", "NaN")
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .csv(path))
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(col(c) == F.lit(EMPTY_MARK), F.lit("")).otherwise(col(c))
                           for c in texts}) if texts else df


def write_table(df: DataFrame, out_dir: str | None, label: str) -> DataFrame:
    """Write a typed table as Parquet and return it as read back."""
    spark = df.sparkSession
    target = out_dir or fresh_path(spark, label)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def load_typed(spark: SparkSession, csv_dir: str, schema: str, label: str,
               out_dir: str | None = None, transform=None) -> DataFrame:
    """Read a CSV delivery with its declared schema, optionally reshape it,
    and write the typed table."""
    df = read_csv(spark, csv_dir, schema)
    if transform is not None:
        df = transform(df)
    return write_table(df, out_dir, label)


def load_passengers(spark, csv_dir, out_dir=None) -> DataFrame:
    return load_typed(spark, csv_dir, PASSENGERS_SCHEMA, "passengers", out_dir)


def load_patients(spark, csv_dir, out_dir=None) -> DataFrame:
    return load_typed(spark, csv_dir, PATIENTS_SCHEMA, "patients", out_dir)


def load_loans(spark, csv_dir, out_dir=None) -> DataFrame:
    """Loan applications; NaN text becomes null like an empty field."""
    from ..core import nan_to_null
    return load_typed(spark, csv_dir, LOANS_SCHEMA, "loan_applications", out_dir, nan_to_null)


def load_subscribers(spark, csv_dir, out_dir=None) -> DataFrame:
    """Subscribers with total charges parsed to numbers (anything but an
    optional minus, digits and an optional fraction becomes null) and the
    churn answer as 1 for exactly 'Yes', else 0."""
    from ..plans.subscribers import parse_number

    def shape(df):
        return df.withColumns({
            "TotalCharges": parse_number(col("TotalCharges")),
            "Churn": F.when(col("Churn") == "Yes", F.lit(1)).otherwise(F.lit(0)).cast("int")})
    return load_typed(spark, csv_dir, SUBSCRIBERS_SCHEMA, "subscribers", out_dir, shape)
