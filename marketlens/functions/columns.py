"""Column expressions shared by the jobs. All are built-in Spark expressions, so
they stay inside whole-stage code generation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_ticker(c: str | Column) -> Column:
    """Vendor and master tickers are matched trimmed and upper-cased."""
    return F.upper(F.trim(col(c)))


def nan_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(~F.isnan(c), c)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / _MICROS_PER_DAY).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def utc_micros(value: dt.date | dt.datetime) -> int:
    """Microseconds since the epoch of a UTC midnight or UTC date-time."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def utc_instant(value: dt.date | dt.datetime) -> Column:
    """Timestamp literal for a UTC midnight or UTC date-time. A plain
    comparison of the column with it can be pushed into the Parquet scan."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value)


def ts_on_or_after(ts: str | Column, value: dt.date | dt.datetime) -> Column:
    return col(ts) >= utc_instant(value)


def ts_before(ts: str | Column, value: dt.date | dt.datetime) -> Column:
    return col(ts) < utc_instant(value)


def log1p_defined(x: str | Column) -> Column:
    """ln(1 + x), null when 1 + x is not positive."""
    x = col(x)
    return F.when(x > -1, F.log1p(x))


def safe_div(a: str | Column, b: str | Column) -> Column:
    """a / b, null when b is zero or null (no ANSI error)."""
    return F.try_divide(col(a), col(b))


def date_lit(value: str | dt.date) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)
