"""Reading the stored tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A stored Parquet table ``<base_dir>/<name>.parquet``.

    Parquet keeps filters and column selections pushed into the scan, so
    callers select only what they use.
    """
    return spark.read.parquet(table_path(base_dir, name))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the path's own file system."""
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    fs = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hp) and fs.getFileStatus(hp).isDirectory()


def stream_path(spark: SparkSession, base_dir: str, name: str) -> str:
    """A path for reading a stored table as a file stream.

    A folder is used as is. A single file becomes a pattern that matches
    only that file, since the file stream source lists folders.
    """
    p = table_path(base_dir, name)
    if is_directory(spark, p):
        return p
    return p[:-1] + "[" + p[-1] + "]"


def read_stream(spark: SparkSession, base_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """The stored table as a stream of its files, in file order."""
    schema = read_table(spark, base_dir, name).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(spark, base_dir, name))
