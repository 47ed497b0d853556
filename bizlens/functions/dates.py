"""Calendar fields.

Clickstream timestamps are instants. Their calendar fields are reported in
UTC whatever the session time zone, so they are derived from epoch
microseconds rather than from session-zone wall clocks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """The instant truncated to the UTC hour."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(MICROS_PER_HOUR)))


def month_name(d: Column | str) -> Column:
    """Full English month name, unpadded ('January')."""
    return F.date_format(_col(d), "MMMM")


def weekday_name(d: Column | str) -> Column:
    """Full English weekday name, unpadded ('Monday')."""
    return F.date_format(_col(d), "EEEE")


def weekday_short(d: Column | str) -> Column:
    """Three-letter English weekday name ('Mon')."""
    return F.date_format(_col(d), "E")


def parse_day_month_year(c: Column | str) -> Column:
    """Parse 'd/M/yy' text (padding optional); two-digit years fall in 2000-2099.

    Malformed text gives NULL instead of failing the job.
    """
    return F.try_to_date(_col(c), "d/M/yy")


def ntz_from_text(c: Column | str) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' into TIMESTAMP_NTZ; anything else is NULL."""
    c = _col(c)
    shape = c.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")

    def part(pos: int, length: int) -> Column:
        return F.substring(c, pos, length).cast("int")

    return F.when(
        shape,
        F.try_make_timestamp_ntz(
            part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)
        ),
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (TIMESTAMP_NTZ)."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def minute_field(seconds: Column | str) -> Column:
    """The minute field (0-59, signed like the interval) of an elapsed time."""
    s = _col(seconds)
    m = F.pmod(F.floor(F.abs(s) / 60), F.lit(60))
    return F.when(s < 0, -m).otherwise(m)
