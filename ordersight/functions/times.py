"""Time text parsing and elapsed-time arithmetic on zone-less timestamps.

The exports write times as ``yyyy-MM-dd HH:mm:ss``. Only that exact shape naming a real
calendar time is valid; anything else (empty text, other formats, 2022-02-30) becomes NULL and
the row stays. Durations are computed between the zone-less values themselves, so the session
time zone and daylight-saving gaps never change a result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted time text shape.
TIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c) -> Column:
    """Text to ``timestamp_ntz``; NULL unless the text is a valid ``yyyy-MM-dd HH:mm:ss``."""
    c = _col(c)
    return F.when(c.rlike(TIME_TEXT_PATTERN), c.try_cast("timestamp_ntz"))


def is_unparsable_time(c) -> Column:
    """True for a non-NULL text that :func:`parse_time` turns into NULL."""
    c = _col(c)
    return c.isNotNull() & parse_time(c).isNull()


def elapsed_seconds(start, end) -> Column:
    """Exact seconds from ``start`` to ``end`` as ``decimal(24,6)``; negative when earlier."""
    return (_col(end) - _col(start)).cast("decimal(24,6)")


def whole_units(start, end, unit_seconds: int) -> Column:
    """Whole ``unit_seconds`` from ``start`` to ``end``, rounded down (minus 6 hours is -1 day)."""
    return F.floor(elapsed_seconds(start, end) / F.lit(unit_seconds)).cast("long")


def whole_days(start, end) -> Column:
    return whole_units(start, end, SECONDS_PER_DAY)


def whole_hours(start, end) -> Column:
    return whole_units(start, end, SECONDS_PER_HOUR)


def month_start(ts) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def weekday_monday_first(ts) -> Column:
    """1 = Monday .. 7 = Sunday, from the zone-less wall clock."""
    return (F.weekday(F.to_date(_col(ts))) + F.lit(1)).cast("int")


def utc_wall_clock(ts) -> Column:
    """A zoned timestamp as the zone-less UTC wall-clock time, whatever the session zone."""
    micros = F.unix_micros(_col(ts))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    secs = (micros.cast("decimal(24,6)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs)


def utc_date(ts) -> Column:
    """The UTC calendar day of a zoned timestamp, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))
