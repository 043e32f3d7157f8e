"""Shared helpers: safe column references, NaN handling, type families and
working folders.

Column names in prepared tables may hold spaces, brackets or ``*`` (one-hot
output does), so every reference goes through :func:`col`, which quotes the
name instead of letting Spark parse it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                 T.FloatType, T.DoubleType, T.DecimalType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)


def quote(name: str) -> str:
    """Backtick-quote a column name so dots, spaces and brackets are literal."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """A column reference that never interprets the name."""
    return F.col(quote(name))


def is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, NUMERIC_TYPES)


def is_text(dt: T.DataType) -> bool:
    return isinstance(dt, T.StringType)


def type_name(dt: T.DataType) -> str:
    """Spark's short type name, e.g. 'bigint', 'double', 'string'."""
    return dt.simpleString()


def text_columns(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields
            if is_text(f.dataType) and f.name not in set(exclude)]


def field_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def sql_text(value: str) -> str:
    """A Spark SQL string literal holding ``value`` exactly."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def value_or_null(name: str, dt: T.DataType) -> Column:
    """The column with floating NaN turned into null (NaN means missing here).

    Wide expressions are written as SQL text: one call builds the whole
    expression instead of one call per node."""
    q = quote(name)
    if isinstance(dt, FLOAT_TYPES):
        return F.expr(f"CASE WHEN isnan({q}) THEN NULL ELSE {q} END")
    return col(name)


def nan_to_null(df: DataFrame, cols=None) -> DataFrame:
    """Replace NaN by null in the floating columns (all of them by default).

    Spark treats NaN as a value larger than every number and lets it poison
    averages; the tables treat it as missing, so operators call this on entry.
    """
    wanted = set(cols) if cols is not None else None
    changes = {f.name: value_or_null(f.name, f.dataType) for f in df.schema.fields
               if isinstance(f.dataType, FLOAT_TYPES)
               and (wanted is None or f.name in wanted)}
    return df.withColumns(changes) if changes else df


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    This is ``spark.checkpoint.dir``. A session that names none gets a folder
    in its warehouse, which all its executors can reach as well.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None) \
        or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused location under the working folder for one job's output."""
    return f"{work_dir(spark)}/{label}/{uuid.uuid4().hex}"


BROADCAST_ROW_LIMIT = 200_000


def materialize(df: DataFrame, local_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Compute a small intermediate result once and cut its lineage.

    Results of at most ``local_limit`` rows (per-column or per-group
    statistics) come back as a local relation: no lineage, no recompute,
    and Spark broadcasts them in joins. Larger results are written as a
    reliable checkpoint in the shared working folder, so a lost executor
    never forces the statistics job to rerun.
    """
    rows = df.limit(local_limit + 1).collect()
    if len(rows) <= local_limit:
        out = df.sparkSession.createDataFrame(rows, df.schema)
        out._known_rows = len(rows)
        return out
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Write an intermediate table that grows with the data as a reliable
    checkpoint in the shared working folder, cutting its lineage."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast a (materialized) side only when its row count is proven small."""
    n = getattr(df, "_known_rows", None)
    if n is None:
        n = df.count()
    return F.broadcast(df) if n <= limit else df


def unique_name(df: DataFrame, base: str) -> str:
    name, i = base, 0
    existing = set(df.columns)
    while name in existing:
        i += 1
        name = f"{base}_{i}"
    return name


def melt(df: DataFrame, columns, value_type: str, ids=(), name: str = "column_name",
         value: str = "value", expr=None) -> DataFrame:
    """Unpivot ``columns`` into ``(ids..., name, value)`` rows, one per
    column and input row, with the value cast to ``value_type``.

    Column names are carried as literals, so names with dots, spaces or
    brackets are safe. ``expr(name)`` may supply the value expression.
    """
    if expr is None:
        entries = ", ".join(f"named_struct({sql_text(name)}, {sql_text(c)}, {sql_text(value)}, "
                            f"CAST({quote(c)} AS {value_type}))" for c in columns)
        return df.select(*[col(i) for i in ids], F.expr(f"inline(array({entries}))"))
    pairs = F.array(*[F.struct(F.lit(c).alias(name), expr(c).cast(value_type).alias(value))
                      for c in columns])
    return df.select(*[col(i) for i in ids], F.inline(pairs))
