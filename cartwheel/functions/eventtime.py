"""Event time: the wire ``timestamp`` text read as an ISO-8601 instant, in UTC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 instant: date, 'T', time with optional fraction, then 'Z' or a
# +hh:mm / -hh:mm offset. Anything else (no offset, a space separator, junk)
# is not an event time.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"

PART_COLUMNS = ("event_ts", "year", "month", "day", "hour", "date")


def event_time(text: Column) -> Column:
    """Instant of ``text`` or NULL; impossible dates give NULL, never an error."""
    return F.when(text.rlike(ISO_INSTANT), F.try_to_timestamp(text))


def time_parts(ts: Column) -> list[Column]:
    """event_ts, year, month, day, hour, date of an instant (session time zone is UTC)."""
    return [ts.alias("event_ts"), F.year(ts).alias("year"), F.month(ts).alias("month"),
            F.dayofmonth(ts).alias("day"), F.hour(ts).alias("hour"), F.to_date(ts).alias("date")]


def date_key(date: Column) -> Column:
    """yyyymmdd integer of a date, NULL with it."""
    return (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast("int")


def since(date_col: str, as_of, days: int) -> Column:
    """``date >= as_of - days`` (no upper bound), as the reports define their windows."""
    return F.col(date_col) >= F.date_sub(F.lit(as_of).cast("date"), days)


def in_month_of(date_col: str, as_of, months_back: int = 0) -> Column:
    """Rows whose date lies in the calendar month of ``as_of`` (or ``months_back`` earlier)."""
    anchor = F.add_months(F.trunc(F.lit(as_of).cast("date"), "month"), -months_back)
    return F.trunc(F.col(date_col), "month") == anchor


def text_between(as_of, days: int | None = None) -> Column:
    """A bound on the wire text of event times that ``since(as_of, days)`` allows, or ``in_month_of(as_of)`` without days.

    It is a day wider, since the text has the local date of its offset. Unlike a bound on the parsed
    time, it lets Parquet skip row groups.
    """
    day, text = dt.date.fromisoformat(str(as_of)), F.col("timestamp")
    if days is not None:
        return text >= str(day - dt.timedelta(days=days + 1))
    first = day.replace(day=1)
    after = (first + dt.timedelta(days=32)).replace(day=2)
    return (text >= str(first - dt.timedelta(days=1))) & (text < str(after))
