"""Date ranges on timestamp columns, written so the filter reaches the scan.

``to_date(ts) = d`` hides the column inside a function and prunes nothing;
the equivalent half-open range ``d <= ts < d + 1`` is handed to the scan. Spark
prunes partitions by it; Parquet row groups are not skipped for times without
a zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def ntz(value: dt.datetime | str) -> Column:
    """A timestamp-without-zone literal."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def day_start(day: str | dt.date) -> dt.datetime:
    d = as_date(day)
    return dt.datetime(d.year, d.month, d.day)


def month_bounds(month: str) -> tuple[dt.datetime, dt.datetime]:
    """'YYYY-MM' to the first instant of that month and of the next."""
    year, mon = (int(p) for p in str(month).split("-")[:2])
    start = dt.datetime(year, mon, 1)
    end = dt.datetime(year + (mon == 12), 1 if mon == 12 else mon + 1, 1)
    return start, end


def on_day(ts: Column | str, day: str | dt.date) -> Column:
    """``ts`` falls on calendar date ``day``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    start = day_start(day)
    return (c >= ntz(start)) & (c < ntz(start + dt.timedelta(days=1)))


def in_dates(ts: Column | str, first: str | dt.date, last: str | dt.date) -> Column:
    """``ts`` falls on a date in the inclusive range [first, last]."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (c >= ntz(day_start(first))) & (c < ntz(day_start(last) + dt.timedelta(days=1)))


def in_month(ts: Column | str, month: str) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    start, end = month_bounds(month)
    return (c >= ntz(start)) & (c < ntz(end))


def in_year(ts: Column | str, year: int) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return (c >= ntz(dt.datetime(year, 1, 1))) & (c < ntz(dt.datetime(year + 1, 1, 1)))


def month_start(ts: Column | str) -> Column:
    """First day of the timestamp's month, as a date."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(c), "month")


def hour_start(ts: Column | str) -> Column:
    """First instant of the timestamp's clock hour, without zone as the timestamp itself."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.day(c), F.hour(c), F.lit(0), F.lit(0))
