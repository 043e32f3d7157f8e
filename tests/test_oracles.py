"""Each job against its reference SQL, run by DuckDB over the same tables,
on the sf0.01 tables and on the small tables with nulls and repeats."""

from __future__ import annotations

import os

import pytest

from tablekiln.plans import passengers, reviews
from tablekiln.streaming import loans as loan_stream
from tablekiln.streaming import reviews as review_stream

from oracle import data_root
from oracle import compare


# Streams read the stored table as one increment here.
STREAM_CASES = [
    (review_stream.monthly_reviews_stream, reviews.MONTHLY_REVIEWS_SQL),
    (review_stream.date_features_stream, reviews.REVIEW_DATE_FEATURES_SQL),
    (loan_stream.capping_stream, loan_stream.CAPPED_STREAM_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", STREAM_CASES, ids=[j.__name__ for j, _ in STREAM_CASES])
def test_stream_final_state_matches_reference_sql(spark, folder, job, sql):
    base = os.path.join(data_root(), folder)
    ok, msg = compare(job(spark, base), sql, base)
    assert ok, msg
