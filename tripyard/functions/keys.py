"""Date and minute keys and trip durations, free of any time zone.

Timestamps are ``timestamp_ntz``: keys are built from the written wall-clock
fields, and durations from the plain interval between them, so a daylight
saving change in the session zone moves nothing.  Each key is written once,
as SQL text, so DataFrame code and published SQL views share one definition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_id_sql(ts: str) -> str:
    """yyyymmdd as an integer."""
    return f"CAST(year({ts}) * 10000 + month({ts}) * 100 + day({ts}) AS INT)"


def time_id_sql(ts: str) -> str:
    """Minute of the day, 0-1439; seconds are dropped."""
    return f"CAST(hour({ts}) * 60 + minute({ts}) AS INT)"


def elapsed_seconds_sql(start: str, end: str) -> str:
    """Signed seconds from start to end, exact to the microsecond."""
    return f"CAST(CAST(({end}) - ({start}) AS INTERVAL SECOND) AS DECIMAL(20,6))"


def duration_minutes_sql(start: str, end: str) -> str:
    """Signed minutes, rounded half away from zero to 10 places."""
    return f"CAST(round({elapsed_seconds_sql(start, end)} / CAST(60 AS DECIMAL(10,0)), 10) AS DECIMAL(20,10))"


def date_id(ts: str) -> Column:
    return F.expr(date_id_sql(ts))


def time_id(ts: str) -> Column:
    return F.expr(time_id_sql(ts))


def duration_minutes(start: str, end: str) -> Column:
    return F.expr(duration_minutes_sql(start, end))


def date_from_id(key: Column) -> Column:
    """The calendar date named by a yyyymmdd key; NULL when it names no date."""
    return F.try_to_date(F.lpad(key.cast("string"), 8, "0"), "yyyyMMdd")


def on_days(ts: str, first: int | None = None, last: int | None = None) -> Column:
    """Whether a timestamp's date key lies between two keys, both included.

    Plain timestamp bounds stand beside the keys where these name dates, so the
    condition reaches the Parquet scan and row groups of other days are skipped.
    """
    cond = F.lit(True)
    if first is not None:
        cond = cond & (date_id(ts) >= first)
        start = _midnight(first) or _midnight(first - 1, days=1)  # the key after a month's last day names no date
        if start:
            cond = cond & (F.col(ts) >= F.lit(start).cast("timestamp_ntz"))
    if last is not None:
        cond = cond & (date_id(ts) <= last)
        end = _midnight(last, days=1)
        if end:
            cond = cond & (F.col(ts) < F.lit(end).cast("timestamp_ntz"))
    return cond


def _midnight(key: int, days: int = 0) -> dt.datetime | None:
    """The start of the day that lies ``days`` after the one a key names; None when it names none."""
    try:
        return dt.datetime(key // 10000, key // 100 % 100, key % 100) + dt.timedelta(days=days)
    except (ValueError, OverflowError):
        return None


def clustered(bits: dict[str, int]) -> Column:
    """A sort key that keeps rows close which are close in several columns at once.

    ``bits`` tells how many bits the values of each column need.  The bits are
    interleaved, the highest first, so that a stretch of sorted rows has a narrow
    range of every column.  Larger values count as the largest, null as 0.
    """
    width = max(bits.values())
    key, used = F.lit(0).cast("long"), 0
    for level in range(width):  # from the lowest bit up; columns with fewer bits take part in the highest levels
        for name, count in reversed(bits.items()):
            bit = level - (width - count)
            if bit >= 0:
                value = F.greatest(F.lit(0), F.least(F.coalesce(name, F.lit(0)), F.lit((1 << count) - 1)))
                key = key + F.shiftleft(F.shiftright(value, bit).bitwiseAND(1).cast("long"), used)
                used += 1
    return key
