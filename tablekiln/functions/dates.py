"""Date features as Column expressions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text pattern of 'yyyy-MM-dd HH:mm:ss' timestamps.
TIMESTAMP_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"


def parse_timestamp(c: Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' text that matches as a whole into a
    time-zone-free timestamp; anything else (other layouts, impossible
    dates, trailing text) gives null."""
    part = lambda i: F.regexp_extract(c, TIMESTAMP_PATTERN, i).cast("int")
    ts = F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6))
    return F.when(c.rlike(TIMESTAMP_PATTERN), ts)


def day_name(ts: Column) -> Column:
    """Full English weekday name, e.g. 'Monday'."""
    return F.date_format(ts, "EEEE")


def elapsed_years(ts: Column, as_of: _dt.date) -> Column:
    """Calendar years from ``ts`` to ``as_of``; days and months are ignored."""
    return (F.lit(as_of.year) - F.year(ts)).cast("int")


def elapsed_months(ts: Column, as_of: _dt.date) -> Column:
    """12 times the year gap plus the month gap; days are ignored."""
    return (F.lit(12) * (F.lit(as_of.year) - F.year(ts)) + F.lit(as_of.month) - F.month(ts)).cast("int")


def date_parts(ts: Column, as_of: _dt.date) -> dict[str, Column]:
    return {"year": F.year(ts).cast("int"), "month": F.month(ts).cast("int"),
            "day_name": day_name(ts), "year_diff": elapsed_years(ts, as_of),
            "month_diff": elapsed_months(ts, as_of)}
