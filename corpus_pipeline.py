"""The corpus pipeline: from raw documents to packed training sequences.

Each stage works on what the one before it kept. Stages are written as Parquet
to the session's shared folder and read again, so a lost executor costs at most
one stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablekiln.core import fresh_path
from tablekiln.llm import jobs
from tablekiln.sources.tables import read_table

STAGES = [
    ("language", jobs.keep_known_languages),
    ("quality", jobs.keep_good_texts),
    ("near_duplicates", jobs.keep_one_of_each_group),
    ("packing", jobs.pack_documents),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply every stage to the ``documents`` table and return the packed sequences."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus-{name}")
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
