"""Date handling: report days, inclusive ranges and ISO text."""

from __future__ import annotations

import datetime as dt
import os
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The sites run their reports on Bangkok time.
SITE_TIME_ZONE = "Asia/Bangkok"

DateLike = str | dt.date | dt.datetime


def to_pydate(value: DateLike | None, time_zone: str = SITE_TIME_ZONE) -> dt.date:
    """A Python date from text, a date or a datetime; ``None`` means the report day.

    That is the day in the environment variable ``WARDLINE_REPORT_DAY``, or else today at the site.
    """
    if value is None and os.environ.get("WARDLINE_REPORT_DAY"):
        return dt.date.fromisoformat(os.environ["WARDLINE_REPORT_DAY"])
    if value is None:
        return dt.datetime.now(ZoneInfo(time_zone)).date()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def morning_run(as_of: DateLike | None) -> str:
    """When the first of a report day's two scheduled runs starts, which later rows missed."""
    return f"{to_pydate(as_of)} 07:30:00"


def time_lit(value: str | dt.datetime) -> Column:
    """A wall-clock time, from ISO text or a datetime, as a literal without a zone."""
    return F.lit(str(value)).cast("timestamp_ntz")


def in_session_zone(df: DataFrame) -> DataFrame:
    """``df`` with its wall-clock times as timestamps that read the same in the session's zone."""
    return df.withColumns({c: F.col(c).cast("timestamp") for c, kind in df.dtypes if kind == "timestamp_ntz"})


def date_lit(value: DateLike) -> Column:
    """A date literal column."""
    return F.lit(to_pydate(value))


def day_of(col: str | Column) -> Column:
    """Calendar day of a date or timestamp column (no time-zone shift for dates)."""
    return F.to_date(F.col(col) if isinstance(col, str) else col)


def iso_text(col: str | Column) -> Column:
    """A date as ``yyyy-MM-dd`` text."""
    return F.date_format(F.col(col) if isinstance(col, str) else col, "yyyy-MM-dd")


def between_dates(col: str | Column, start: DateLike, end: DateLike) -> Column:
    """True when the day of ``col`` lies from ``start`` to ``end``, both included.

    NULL days give NULL, so a filter drops them.
    """
    return day_of(col).between(to_pydate(start), to_pydate(end))


def trailing_days(col: str | Column, as_of: DateLike, days: int) -> Column:
    """True for the ``days`` days that end on ``as_of`` (today included)."""
    end = to_pydate(as_of)
    return day_of(col).between(end - dt.timedelta(days=days - 1), end)


def shift(value: DateLike, days: int) -> dt.date:
    """``value`` moved by a whole number of days."""
    return to_pydate(value) + dt.timedelta(days=days)
