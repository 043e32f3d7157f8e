"""Incremental jobs over the review feed.

Both jobs read the feed as a file stream and keep their progress in a
checkpoint folder, so stopping and restarting (or re-running with the same
folders) continues where the last committed batch ended.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..core import fresh_path
from ..plans import reviews as R
from ..sources.tables import read_stream
from . import run

COPY = [R.KEY, "course_name", "Timestamp", "Rating", "ingested_at"]
MONTHLY = "course_name string, year int, month int, n_reviews bigint, n_rated bigint, mean_rating double"


def _earliest_copies(batch: DataFrame) -> DataFrame:
    """The earliest valid copy of each review of an increment, with its parsed time."""
    valid = R.with_review_time(batch).where(F.col("review_time").isNotNull()).drop("review_time")
    return R.with_review_time(R.first_delivery(valid))


def date_features_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         as_of: dt.date = R.AS_OF, files_per_batch: int | None = None) -> DataFrame:
    """Append date features of each review to ``<out>/features`` and its raw row
    to ``<out>/quarantine`` when the Timestamp does not parse.

    Each increment is written as it comes, so its cost does not depend on what
    came before. Copies of a review in several increments are told apart when
    the table is read: the values that decide which is earliest are kept.
    """
    out = out_dir or fresh_path(spark, "review_date_features_stream")
    feed = read_stream(spark, base_dir, R.TABLE, files_per_batch)
    deciding = ["Timestamp", "ingested_at"]

    def features(batch: DataFrame) -> DataFrame:
        copies = _earliest_copies(batch.select(R.KEY, "course_name", *deciding))
        return R.date_features(copies, as_of, deciding)

    run.batches_until_caught_up(feed, lambda batch, name: run.write_part(features(batch), f"{out}/features", name),
                                f"{out}/_checkpoints/features")
    bad = R.with_review_time(feed).where(F.col("review_time").isNull()).drop("review_time")
    run.append_until_caught_up(bad, f"{out}/quarantine", f"{out}/_checkpoints/quarantine")
    schema = features(R.reviews(spark, base_dir)).schema
    return R.first_delivery(run.read_parts(spark, f"{out}/features", schema)).select(*R.FEATURE_COLUMNS)


def monthly_reviews_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Per course and calendar month of the review time: reviews, rated
    reviews and mean rating, written to ``<out>/monthly`` after each run.

    Increments add their reviews to ``<out>/reviews``. A review counts once,
    with its earliest copy in any increment, and a late one in its own month.
    """
    out = out_dir or fresh_path(spark, "course_monthly_reviews_stream")
    feed = read_stream(spark, base_dir, R.TABLE, files_per_batch)

    def write(batch: DataFrame, name: str) -> None:
        run.write_part(_earliest_copies(batch.select(*COPY)).select(*COPY), f"{out}/reviews", name)

    run.batches_until_caught_up(feed, write, f"{out}/_checkpoints/monthly")
    copies = run.read_parts(spark, f"{out}/reviews", R.reviews(spark, base_dir).select(*COPY).schema)
    counts = _earliest_copies(copies).groupBy("course_name", F.year("review_time").alias("year"), F.month("review_time").alias("month")) \
        .agg(F.count(F.lit(1)).alias("n_reviews"), F.count("Rating").alias("n_rated"), F.avg("Rating").alias("mean_rating"))
    # The table is named after the last increment in it, so a run without news writes nothing.
    last = max(run.finished_parts(spark, f"{out}/reviews"), default=None)
    if last is None:
        return spark.createDataFrame([], MONTHLY)
    run.write_part(counts, f"{out}/monthly", last)
    return spark.read.schema(MONTHLY).parquet(run.finished_parts(spark, f"{out}/monthly")[last])
