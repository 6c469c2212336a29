"""ISO calendar helpers shared by plans, reports and reconciliations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def as_timestamp(value) -> dt.datetime:
    """A UTC timestamp for a parameter given as a date or an ISO text."""
    if isinstance(value, dt.datetime):
        ts = value
    elif isinstance(value, dt.date):
        ts = dt.datetime(value.year, value.month, value.day)
    else:
        ts = dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return ts


def iso_week_key(c) -> Column:
    """ISO year x 100 + ISO week number of a date column."""
    date = F.col(c) if isinstance(c, str) else c
    thursday = F.date_add(date, F.lit(3) - F.weekday(date))
    return (F.year(thursday) * 100 + F.weekofyear(date)).cast("int")


def iso_weekday(c) -> Column:
    """Monday 1 .. Sunday 7."""
    date = F.col(c) if isinstance(c, str) else c
    return (F.weekday(date) + 1).cast("int")


def iso_week_bounds(year: int, week: int) -> tuple[dt.date, dt.date]:
    monday = dt.date.fromisocalendar(year, week, 1)
    return monday, monday + dt.timedelta(days=6)


def date_window(c, as_of, days: int) -> Column:
    """as_of - days <= date < as_of: the N whole days before as_of."""
    end = as_date(as_of)
    start = end - dt.timedelta(days=days)
    date = F.col(c) if isinstance(c, str) else c
    return (date >= F.lit(start)) & (date < F.lit(end))


def utc_day(c) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    ts = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
