"""CSV reading, table helpers and the incremental jobs, including restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tablekiln.operators import table
from tablekiln.plans import reviews as R
from tablekiln.sources import csv
from tablekiln.streaming import loans as loan_stream
from tablekiln.streaming import reviews as review_stream


def test_csv_keeps_text_and_nulls_apart(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    # Made-up rows for the test: quoted commas, doubled quotes, a line break,
    # an empty text value, a missing value and NaN.
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write('id,name,score\n1,"Doe, Jane",1.5\n2,"say ""hi""",NaN\n3,"two\nlines",\n4,"",2\n5,,3\n')
    df = csv.read_csv(spark, folder, "id bigint, name string, score double")
    rows = {r["id"]: (r["name"], r["score"]) for r in df.collect()}
    assert rows[1] == ("Doe, Jane", 1.5)
    assert rows[2][0] == 'say "hi"' and rows[2][1] != rows[2][1]
    assert rows[3] == ("two\nlines", None)
    assert rows[4] == ("", 2.0)
    assert rows[5] == (None, 3.0)


def test_large_csv_is_read_by_several_tasks(spark, tmp_path):
    spark.range(20_000).selectExpr("id", "concat('a \"b\", ', id) as t").coalesce(1).write.option("header", True) \
        .option("escape", '"').csv(f"{tmp_path}/plain")
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "65536")
    try:
        df = csv.read_csv(spark, f"{tmp_path}/plain", "id bigint, t string")
        assert df.rdd.getNumPartitions() > 2
        assert df.where("t = concat('a \"b\", ', id)").count() == df.select("id").distinct().count() == 20_000
    finally:
        spark.conf.set(name, before)


def test_table_helpers(spark):
    df = spark.createDataFrame([(1, "x", None), (2, "y", 3.0), (3, None, 5.0)], "id int, s string, v double")
    assert table.filter_rows(df, F.col("s") != "x").count() == 1
    upd = table.conditional_update(df, "v", [(F.col("id") >= 2, 10.0), (F.col("id") == 3, 20.0)])
    assert [r["v"] for r in upd.orderBy("id").collect()] == [None, 10.0, 20.0]
    assert table.uppercase_columns(df).columns == ["ID", "S", "V"]
    nums = spark.createDataFrame([("12.5",), ("1d",), ("NaN",), (" 7 ",), ("",)], "t string")
    assert [r[0] for r in nums.select(table.coerce_numeric(F.col("t"))).collect()] == [12.5, None, None, 7.0, None]
    top = table.sort_top_k(df, "v", "id", k=2)
    assert [r["id"] for r in top.collect()] == [3, 2]


def _write_feed(spark, folder, rows, part):
    schema = ("review_id bigint, course_name string, Rating double, Timestamp string, Enrolled bigint, "
              "Progress double, Questions_Asked double, Questions_Answered double, comment string, "
              "ingested_at timestamp_ntz")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(
        os.path.join(folder, "course_reviews.parquet"))


def _review(i, course, ts, arrived, rating=4.0):
    return (i, course, rating, ts, 10, 50.0, 1.0, 0.0, None, arrived)


def test_review_streams_survive_restart(spark):
    feed = tempfile.mkdtemp(prefix="feed-")
    t0 = dt.datetime(2024, 3, 1, 12, 0, 0)
    # Made-up feed: a copy in a later increment, a malformed timestamp and a
    # review arriving 60 days late.
    first = [_review(1, "A", "2024-03-01 10:00:00", t0), _review(2, "A", "2024-03-01 11:00:00", t0),
             _review(3, "B", "01/03/2024 11:00", t0)]
    second = [_review(2, "A", "2024-03-01 11:00:00", t0 + dt.timedelta(hours=1)),
              _review(4, "B", "2024-04-15 09:00:00", dt.datetime(2024, 4, 15, 9, 5))]
    third = [_review(5, "A", "2024-02-20 08:00:00", dt.datetime(2024, 4, 20), rating=None)]
    out = tempfile.mkdtemp(prefix="stream-out-")
    _write_feed(spark, feed, first, 0)
    review_stream.date_features_stream(spark, feed, os.path.join(out, "f"))
    review_stream.monthly_reviews_stream(spark, feed, os.path.join(out, "m"))
    _write_feed(spark, feed, second, 1)
    _write_feed(spark, feed, third, 2)
    feats = review_stream.date_features_stream(spark, feed, os.path.join(out, "f"))
    monthly = review_stream.monthly_reviews_stream(spark, feed, os.path.join(out, "m"))

    assert sorted(r["review_id"] for r in feats.collect()) == [1, 2, 4, 5]
    batch = R.review_date_features(spark, feed, os.path.join(out, "batch"))
    assert sorted(feats.collect()) == sorted(batch.collect())
    quarantined = spark.read.parquet(os.path.join(out, "f", "quarantine"))
    assert [r["review_id"] for r in quarantined.collect()] == [3]
    got = {(r["course_name"], r["year"], r["month"]): (r["n_reviews"], r["n_rated"]) for r in monthly.collect()}
    assert got == {("A", 2024, 3): (2, 2), ("B", 2024, 4): (1, 1), ("A", 2024, 2): (1, 0)}


def test_earliest_copy_wins_across_increments(spark, tmp_path):
    """Made-up copies that arrived at the same time, in different increments."""
    t0 = dt.datetime(2024, 3, 5, 12)
    feed, out = f"{tmp_path}/feed", f"{tmp_path}/out"
    for part, (course, stamp) in enumerate([("B", "2024-03-01 10:00:00"), ("A", "2024-02-01 10:00:00"), ("C", "2024-02-01 10:00:00")]):
        _write_feed(spark, feed, [_review(1, course, stamp, t0)], part)
        feats = review_stream.date_features_stream(spark, feed, f"{out}/f").collect()
        monthly = review_stream.monthly_reviews_stream(spark, feed, f"{out}/m").collect()
        assert feats == R.review_date_features(spark, feed, f"{out}/batch{part}").collect()
        assert [(r["course_name"], r["month"], r["n_reviews"]) for r in monthly] == [("A", 2, 1) if part else ("B", 3, 1)]


def test_loan_capping_stream_dedupes_across_runs(spark):
    base = tempfile.mkdtemp(prefix="loans-")
    schema = "SK_ID_CURR bigint, AMT_INCOME_TOTAL double, AMT_CREDIT double, AMT_ANNUITY double"
    path = os.path.join(base, "loan_applications.parquet")
    rows = [(i, float(100 + i), float(1000 + 10 * i), float(10 + i)) for i in range(40)] + [(99, 1e9, 5.0, None)]
    spark.createDataFrame(rows[:30], schema).coalesce(1).write.parquet(path)
    out = os.path.join(tempfile.mkdtemp(prefix="cap-"), "run")
    loan_stream.capping_stream(spark, base, out)
    spark.createDataFrame(rows[25:] + rows[:3], schema).coalesce(1).write.mode("append").parquet(path)
    capped = loan_stream.capping_stream(spark, base, out)
    ids = [r["SK_ID_CURR"] for r in capped.collect()]
    assert sorted(ids) == sorted({r[0] for r in rows})
    big = capped.where("SK_ID_CURR = 99").first()
    assert big["AMT_INCOME_TOTAL"] < 1e9 and big["AMT_ANNUITY"] is None
