"""Date helpers: the ``as_of`` clock, yyyymmdd keys and month arithmetic.

Results never depend on the machine clock or time zone: every question that
speaks of "now" takes an ``as_of`` instant (default: the current time), and all
calendar logic runs in UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc


def as_of_instant(as_of: dt.datetime | str | None = None) -> dt.datetime:
    """Normalise ``as_of`` to an aware UTC datetime (default: now)."""
    if as_of is None:
        return dt.datetime.now(tz=UTC)
    if isinstance(as_of, str):
        text = as_of.strip().replace("Z", "+00:00")
        parsed = dt.datetime.fromisoformat(text)
    elif isinstance(as_of, dt.datetime):
        parsed = as_of
    elif isinstance(as_of, dt.date):
        parsed = dt.datetime(as_of.year, as_of.month, as_of.day)
    else:
        raise TypeError(f"as_of must be a datetime or ISO string, not {type(as_of).__name__}")
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=UTC)
    return parsed.astimezone(UTC)


def timestamp_literal(instant: dt.datetime) -> Column:
    """A TIMESTAMP literal for an aware instant, independent of the session zone."""
    text = instant.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return F.lit(text).cast("timestamp")


def add_months(instant: dt.datetime, months: int) -> dt.datetime:
    """Calendar month arithmetic keeping the time of day; the day is clamped to the month end."""
    total = instant.year * 12 + (instant.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    next_first = dt.date(year + (month // 12), month % 12 + 1, 1)
    last_day = (next_first - dt.timedelta(days=1)).day
    return instant.replace(year=year, month=month, day=min(instant.day, last_day))


def month_key(instant: dt.datetime) -> int:
    """yyyymm of an instant."""
    return instant.year * 100 + instant.month


def month_start_date_id(yyyymm: int) -> int:
    """yyyymm01 date key of a month."""
    return yyyymm * 100 + 1


def previous_month(yyyymm: int) -> int:
    """The calendar month before (December before January)."""
    year, month = divmod(yyyymm, 100)
    return (year - 1) * 100 + 12 if month == 1 else yyyymm - 1


def previous_month_col(yyyymm: Column) -> Column:
    """Column form of :func:`previous_month`."""
    return F.when(yyyymm % 100 == 1, yyyymm - 89).otherwise(yyyymm - 1)


def date_key(ts: Column) -> Column:
    """yyyymmdd integer key of a timestamp, in UTC."""
    d = F.to_date(F.from_utc_timestamp(ts, "UTC"))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
