"""Running streaming queries to the end of the available input.

``trigger(availableNow=True)`` processes everything present at start in
bounded batches and stops; with the same checkpoint folder a later run picks
up only what arrived since.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (spills to local disk, checkpointed)
    unless the session already chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, STATE_PROVIDER)


def append_until_caught_up(df: DataFrame, path: str, checkpoint: str) -> None:
    """Append new rows to a Parquet table through the exactly-once file sink."""
    q = (df.writeStream.format("parquet").outputMode("append")
         .option("path", path).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def finished_parts(spark: SparkSession, path: str) -> dict[str, str]:
    """The completely written parts under ``path``: name to folder.

    A part may have been tried more than once; any finished try will do, as
    all hold the same rows. Unfinished ones are ignored.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return {}
    tries = sorted((st.getPath() for st in fs.listStatus(folder) if st.isDirectory()), key=str)
    done = [t for t in tries if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(t, "_SUCCESS"))]
    return {t.getName().split("-")[0]: t.toString() for t in reversed(done)}


def write_part(df: DataFrame, path: str, name: str) -> None:
    """Write one part, unless a finished try of it is there already."""
    if name not in finished_parts(df.sparkSession, path):
        df.write.parquet(f"{path}/{name}-{uuid.uuid4().hex}")


def read_parts(spark: SparkSession, path: str, schema: str, before: str | None = None) -> DataFrame:
    """All finished parts as one table, or those named before ``before``."""
    found = [p for n, p in sorted(finished_parts(spark, path).items()) if before is None or n < before]
    return spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)


def batches_until_caught_up(df: DataFrame, write, checkpoint: str) -> None:
    """Call ``write(batch, name)`` for each increment; a repeated increment has the same name."""
    q = (df.writeStream.foreachBatch(lambda batch, number: write(batch, f"{number:012d}"))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
