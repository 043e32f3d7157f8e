"""Jobs over the course-review feed: date features with quarantine of
unparsable timestamps, and per-course rating summaries.

The feed re-delivers about one review in a hundred; a review is identified
by ``review_id`` and counted once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..core import col, fresh_path
from ..functions import dates
from ..operators import sketches
from ..sources.tables import read_table

TABLE = "course_reviews"
KEY = "review_id"
AS_OF = dt.date(2025, 1, 1)
FEATURE_COLUMNS = ["review_id", "course_name", "review_time", "year", "month", "day_name",
                   "year_diff", "month_diff"]


def reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored review feed."""
    return read_table(spark, base_dir, TABLE)


def first_delivery(df: DataFrame) -> DataFrame:
    """One row per review id: the earliest delivered copy, ties to the smallest
    Timestamp, course and rating. A struct minimum aggregates map-side, so a
    review delivered many times never gathers its copies in one task; select
    the needed columns first, as all of them are shuffled."""
    order = ["ingested_at", *[c for c in ("Timestamp", "course_name", "Rating") if c in df.columns]]
    rest = [c for c in df.columns if c not in (KEY, *order)]
    fields = []
    for c in order:
        if c == "Rating":
            fields.append(F.col(c).isNull().alias("_unrated"))
        fields.append(F.col(c))
    first = F.min(F.struct(*fields, *rest)).alias("_first")
    return df.groupBy(KEY).agg(first).select(*[KEY if c == KEY else F.col(f"_first.{c}").alias(c) for c in df.columns])


def with_review_time(df: DataFrame) -> DataFrame:
    """The feed with its Timestamp parsed strictly (null when it does not parse)."""
    return df.withColumn("review_time", dates.parse_timestamp(col("Timestamp")))


def date_features(df: DataFrame, as_of: dt.date = AS_OF, keep=()) -> DataFrame:
    """Feature rows for reviews whose Timestamp parses (others are dropped
    here; see :func:`split_valid`), with the columns ``keep`` beside them."""
    parts = dates.date_parts(F.col("review_time"), as_of)
    return (df.where(F.col("review_time").isNotNull())
            .select(KEY, "course_name", "review_time", *[c.alias(n) for n, c in parts.items()], *keep))


def split_valid(df: DataFrame):
    """(rows with a parsable Timestamp, raw rows without one)."""
    parsed = with_review_time(df)
    bad = parsed.where(F.col("review_time").isNull()).drop("review_time")
    return parsed.where(F.col("review_time").isNotNull()), bad


def review_date_features(spark, base_dir, out_dir: str | None = None,
                         as_of: dt.date = AS_OF) -> DataFrame:
    """Deduplicate by review id, quarantine unparsable rows (raw, as
    delivered) and write the feature table; returns the written features."""
    target = out_dir or fresh_path(spark, "review_date_features")
    feed = reviews(spark, base_dir)
    good, bad = split_valid(feed)
    bad.write.mode("errorifexists").parquet(f"{target}/quarantine")
    feats = date_features(
        first_delivery(good.select(KEY, "course_name", "Timestamp", "ingested_at")).transform(with_review_time), as_of)
    feats.write.mode("errorifexists").parquet(f"{target}/features")
    return spark.read.parquet(f"{target}/features")


def course_rating_summary(spark, base_dir) -> DataFrame:
    """Per course: reviews, rated reviews, mean rating, mean progress and comment share."""
    df = first_delivery(reviews(spark, base_dir).select(
        KEY, "course_name", "Timestamp", "Rating", "Progress", "ingested_at",
        F.when(F.col("comment").isNotNull(), True).alias("comment")))
    return df.groupBy("course_name").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count("Rating").alias("n_rated"),
        F.avg("Rating").alias("mean_rating"),
        F.avg("Progress").alias("mean_progress"),
        (F.count("comment") / F.count(F.lit(1))).alias("comment_share"))


def frequent_levels(spark, base_dir) -> DataFrame:
    """Values that at least 1% of the reviews hold, with their share and mean
    rating: those worth keeping as categories of text columns with very many levels."""
    df = reviews(spark, base_dir).select("course_name", "Timestamp", "comment", "Rating")
    return sketches.frequent_levels(df, ["course_name", "Timestamp", "comment"], 0.01, "Rating") \
        .withColumnRenamed("mean", "rating_mean")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above return; the test suite compares each job with its statement.

COURSE_RATING_SUMMARY_SQL = """
WITH d AS (SELECT * FROM course_reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at) = 1)
SELECT course_name, count(*) AS n_reviews, count(Rating) AS n_rated, avg(Rating) AS mean_rating,
       avg(Progress) AS mean_progress, count(comment) / count(*) AS comment_share
FROM d GROUP BY course_name"""

FREQUENT_LEVELS_SQL = """
WITH l AS (UNPIVOT (SELECT course_name, Timestamp, comment, CASE WHEN NOT isnan(Rating) THEN Rating END AS r FROM course_reviews)
           ON course_name, Timestamp, comment INTO NAME column_name VALUE level)
SELECT column_name, level, count(*) AS n, count(*) / (SELECT count(*) FROM course_reviews) AS ratio, avg(r) AS rating_mean
FROM l GROUP BY ALL HAVING count(*) >= 0.01 * (SELECT count(*) FROM course_reviews)"""

REVIEW_DATE_FEATURES_SQL = """
WITH v AS (SELECT review_id, course_name, ingested_at,
                  CASE WHEN regexp_full_match(Timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                       THEN try_strptime(Timestamp, '%Y-%m-%d %H:%M:%S') END AS review_time
           FROM course_reviews),
d AS (SELECT * FROM v WHERE review_time IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at, course_name, review_time) = 1)
SELECT review_id, course_name, review_time, CAST(year(review_time) AS INTEGER) AS year,
       CAST(month(review_time) AS INTEGER) AS month, dayname(review_time) AS day_name,
       CAST(2025 - year(review_time) AS INTEGER) AS year_diff,
       CAST(12 * (2025 - year(review_time)) + 1 - month(review_time) AS INTEGER) AS month_diff
FROM d"""

MONTHLY_REVIEWS_SQL = """
WITH v AS (SELECT review_id, course_name, Rating, ingested_at,
                  CASE WHEN regexp_full_match(Timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                       THEN try_strptime(Timestamp, '%Y-%m-%d %H:%M:%S') END AS review_time
           FROM course_reviews),
d AS (SELECT * FROM v WHERE review_time IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at) = 1)
SELECT course_name, CAST(year(review_time) AS INTEGER) AS year, CAST(month(review_time) AS INTEGER) AS month,
       count(*) AS n_reviews, count(Rating) AS n_rated, avg(Rating) AS mean_rating
FROM d GROUP BY ALL"""
