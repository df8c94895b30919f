"""Time buckets and elapsed-time expressions on wall-clock timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekly periods are counted from this date, a Friday, in steps of seven days.
WEEK_ANCHOR = dt.date(2021, 1, 1)
WEEK_DAYS = 7


def period_start(day: Column, anchor: dt.date = WEEK_ANCHOR, days: int = WEEK_DAYS) -> Column:
    """First day of the ``days``-long period holding ``day``, periods anchored at ``anchor``.

    Dates before the anchor fall into earlier periods: the offset is floored,
    not truncated toward zero.
    """
    start = F.lit(anchor)
    offset = F.datediff(day, start)
    return F.date_add(start, (F.floor(offset / F.lit(days)) * days).cast("int"))


def _elapsed(start: Column, end: Column, unit: str) -> Column:
    """One field of the interval between two wall-clock times, whatever the session's time zone."""
    return F.extract(F.lit(unit), end.cast("timestamp_ntz") - start.cast("timestamp_ntz")).cast("bigint")


def whole_minutes(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero."""
    return (_elapsed(start, end, "DAY") * 24 + _elapsed(start, end, "HOUR")) * 60 + _elapsed(start, end, "MINUTE")


def whole_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    return whole_minutes(start, end) * 60 + _elapsed(start, end, "SECOND")


def weekday(ts: Column) -> Column:
    """Day of the week, Monday 0 through Sunday 6."""
    return F.weekday(ts)


def hour_label(ts: Column) -> Column:
    """Hour of the day as two-digit text, '00' to '23'.

    Built from ``hour`` rather than ``date_format``: formatting converts a
    wall-clock timestamp through the session time zone, which moves times
    that fall in a daylight-saving gap.
    """
    return F.lpad(F.hour(ts).cast("string"), 2, "0")
