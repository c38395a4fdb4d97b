"""Date text to epoch seconds, as column expressions.

Report parameters are dates written day/month/year.  Each stands for 00:00:00
UTC of that day.  Parsing goes through a calendar date, so the result does not
depend on the session or machine time zone, and impossible dates such as
31/02/2016 give null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = "d/M/yyyy"


def _as_col(value: Column | str) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def parse_day(text: Column | str) -> Column:
    """d/m/yyyy text (one-digit day or month allowed) -> DATE, null when invalid."""
    return F.try_to_date(_as_col(text), DATE_PATTERN)


def date_to_epoch(text: Column | str) -> Column:
    """d/m/yyyy text -> epoch seconds of midnight UTC (bigint), null when invalid."""
    return F.unix_date(parse_day(text)).cast("bigint") * F.lit(86400)


def date_to_timestamp(text: Column | str) -> Column:
    """d/m/yyyy text -> TIMESTAMP of midnight UTC, null when invalid."""
    return F.timestamp_seconds(date_to_epoch(text))


def day_text(day: Column) -> Column:
    """DATE -> d/m/yyyy text without leading zeros."""
    return F.date_format(day, DATE_PATTERN)


def utc_day(ts: Column | str) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
