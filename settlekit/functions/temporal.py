"""Time arithmetic on TIMESTAMP_NTZ values; no session time zone applies."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, functions as F

MICROS_PER_HOUR = 3_600_000_000


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def ntz(value: str | _dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal (a Python datetime literal would carry a zone)."""
    text = value.isoformat(sep=" ") if isinstance(value, _dt.datetime) else value
    return F.to_timestamp_ntz(F.lit(text))


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed whole days from ``start`` to ``end``, truncated toward zero.

    71 hours is 2 and -30 hours is -1; NULL when either side is NULL.
    """
    return F.timestamp_diff("DAY", _c(start), _c(end))


def whole_hours_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed whole hours, truncated toward zero."""
    return F.timestamp_diff("HOUR", _c(start), _c(end))


def exact_hours_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed hours as a double, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)) / F.lit(float(MICROS_PER_HOUR))


def calendar_date(ts: str | Column) -> Column:
    """Date part of a timestamp without time zone."""
    return F.to_date(_c(ts))


def run_label(table: str, at: _dt.datetime) -> str:
    """``<table>_<yyyyMMddHHmmss>``, the name of one landing run's folder."""
    return f"{table}_{at.strftime('%Y%m%d%H%M%S')}"


def with_processing_time(df: DataFrame, at: _dt.datetime | None = None,
                         column: str = "processed_timestamp") -> DataFrame:
    """Stamps rows with the processing time, or a fixed instant for repeatable runs."""
    value = F.localtimestamp() if at is None else ntz(at)
    return df.withColumn(column, value)
