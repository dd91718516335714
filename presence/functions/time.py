"""Time arithmetic on zoneless timestamps (timestamp_ntz) and dates.

Durations are carried as whole microseconds (longs) and turned into hours by
one division at the end, so sums do not depend on how rows are partitioned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
EPOCH_DAY = dt.date(1970, 1, 1)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Signed whole microseconds from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def micros_to_hours(micros: str | Column) -> Column:
    return _col(micros) / F.lit(float(MICROS_PER_HOUR))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Signed fractional hours from ``start`` to ``end``."""
    return micros_to_hours(micros_between(start, end))


def day_start(day: str | Column) -> Column:
    """Midnight at the start of a date, as timestamp_ntz."""
    return _col(day).cast("timestamp_ntz")


def next_midnight(ts: str | Column) -> Column:
    """Midnight that ends the day of ``ts``."""
    return F.date_add(F.to_date(_col(ts)), 1).cast("timestamp_ntz")


def day_of_week(day: str | Column) -> Column:
    """Weekday counted from Sunday = 0 to Saturday = 6."""
    return (F.dayofweek(_col(day)) - 1).cast("int")


def is_weekend(day: str | Column) -> Column:
    return day_of_week(day).isin(0, 6)


def date_key(day: str | Column) -> Column:
    """yyyymmdd integer key of a date."""
    d = _col(day)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_name(day: str | Column) -> Column:
    """Full English weekday name, e.g. 'Thursday'."""
    return F.date_format(_col(day), "EEEE")


def month_label(year: str | Column, month: str | Column) -> Column:
    """'2024-9': year, dash, month without zero padding."""
    return F.concat_ws("-", _col(year).cast("string"), _col(month).cast("string"))


def round_hours_half_up(micros: str | Column) -> Column:
    """Hours of a non-negative microsecond total, rounded to 2 places, halves up.

    Whole-number division keeps it exact: 1.005 hours gives 1.01, a microsecond
    less gives 1.00.
    """
    exact = _col(micros).cast("decimal(38,0)")
    raised = exact + F.lit(MICROS_PER_HOUR // 200)
    step = F.lit(MICROS_PER_HOUR // 100)
    hundredths = (raised - raised % step) / step
    return hundredths.cast("double") / F.lit(100.0)


def hour_bucket(ts: str | Column) -> Column:
    """Hours since 1970-01-01 00:00 of the clock hour holding ``ts``.

    Used to split one badge's history into many independent window
    partitions, so a badge with a huge share of all swipes is spread over
    many tasks.
    """
    t = _col(ts)
    days = F.datediff(F.to_date(t), F.lit(EPOCH_DAY)).cast("long")
    return days * F.lit(24) + F.hour(t).cast("long")


def minute_bucket(ts: str | Column, minutes: int) -> Column:
    """Index of the ``minutes``-wide time slice holding ``ts``, counted from
    1970-01-01 00:00 (slices align to midnight when ``minutes`` divides a day)."""
    t = _col(ts)
    days = F.datediff(F.to_date(t), F.lit(EPOCH_DAY)).cast("long")
    minute_of_day = (F.hour(t) * 60 + F.minute(t)).cast("long")
    return F.floor((days * F.lit(1440) + minute_of_day) / F.lit(minutes)).cast("long")
