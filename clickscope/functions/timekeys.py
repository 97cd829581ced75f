"""Local calendar keys of event instants, independent of the session time zone.

The site keeps its local time at a fixed offset from UTC. Every rule here works
on epoch microseconds with integer arithmetic, then reads calendar fields from
a ``DATE``, whose fields do not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickscope.config import LOCAL_OFFSET_HOURS

_US_PER_SECOND = 1_000_000
_US_PER_HOUR = 3600 * _US_PER_SECOND
_US_PER_DAY = 24 * _US_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _local_micros(at: Column | str, offset_hours: int) -> Column:
    return F.unix_micros(_col(at)) + F.lit(offset_hours * _US_PER_HOUR)


def _floor_div(x: Column, d: int) -> Column:
    """Exact floor division of a bigint column by a positive constant."""
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("bigint")


def local_date(at: Column | str, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Calendar date of an instant at the site's fixed UTC offset."""
    days = _floor_div(_local_micros(at, offset_hours), _US_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def date_key(d: Column) -> Column:
    """``yyyyMMdd`` integer of a DATE column, whatever the session time zone (the date is read once)."""
    return F.replace(d.cast("string"), F.lit("-"), F.lit("")).cast("int")


def local_day_key(at: Column | str, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """``yyyyMMdd`` of the local calendar day of an instant; null stays null."""
    return date_key(local_date(at, offset_hours))


def local_hour(at: Column | str, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Hour of day (0-23) of an instant in local time."""
    us_of_day = F.pmod(_local_micros(at, offset_hours), F.lit(_US_PER_DAY))
    return _floor_div(us_of_day, _US_PER_HOUR).cast("int")


def offset_suffix(offset_hours: int = LOCAL_OFFSET_HOURS) -> str:
    """The offset written as ``+HHMM``, e.g. ``+0700``."""
    sign = "+" if offset_hours >= 0 else "-"
    return f"{sign}{abs(offset_hours):02d}00"


def local_time_label(at: Column | str, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Unpadded local time text such as ``2015-3-1 0:0:0+0700``; milliseconds dropped."""
    local_us = _local_micros(at, offset_hours)
    d = local_date(at, offset_hours)
    second_of_day = _floor_div(F.pmod(local_us, F.lit(_US_PER_DAY)), _US_PER_SECOND)
    label = F.format_string(
        "%d-%d-%d %d:%d:%d" + offset_suffix(offset_hours),
        F.year(d),
        F.month(d),
        F.dayofmonth(d),
        _floor_div(second_of_day, 3600),
        F.pmod(_floor_div(second_of_day, 60), F.lit(60)),
        F.pmod(second_of_day, F.lit(60)),
    )
    return F.when(_col(at).isNotNull(), label)


def day_key_to_date(key: Column | str) -> Column:
    """DATE of a ``yyyyMMdd`` key, or null when the key is not a real date (``202506``, ``20250631``)."""
    k = _col(key)
    return F.when(
        (k >= 10000101) & (k <= 99991231), F.try_to_date(k.cast("string"), "yyyyMMdd")
    )


def is_valid_day_key(key: Column | str) -> Column:
    """True when an integer is a real ``yyyyMMdd`` date; false otherwise, also for null."""
    return F.coalesce(day_key_to_date(key).isNotNull(), F.lit(False))


def local_wall_clock_instant(
    d: Column, hour: int, offset_hours: int = LOCAL_OFFSET_HOURS
) -> Column:
    """The instant at which local wall-clock time reads ``hour:00`` on date ``d``."""
    micros = (
        F.unix_date(d).cast("bigint") * F.lit(_US_PER_DAY)
        + F.lit(hour * _US_PER_HOUR - offset_hours * _US_PER_HOUR)
    )
    return F.timestamp_micros(micros)


def local_day_bounds_key(instant: _dt.datetime, offset_hours: int = LOCAL_OFFSET_HOURS) -> int:
    """``yyyyMMdd`` of a Python datetime parameter at the site's offset."""
    if instant.tzinfo is None:
        raise ValueError("time bounds must carry a UTC offset")
    local = instant.astimezone(_dt.timezone(_dt.timedelta(hours=offset_hours)))
    return local.year * 10000 + local.month * 100 + local.day
