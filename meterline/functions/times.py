"""Wall-clock times that don't depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clock_slot(time: str | Column, minutes: int) -> Column:
    """The start of the slot of so many ``minutes``, counted from the full hour, that holds a ``timestamp_ntz``."""
    time = _col(time)
    return time - F.make_dt_interval(mins=F.minute(time) % minutes, secs=F.extract(F.lit("SECOND"), time))


def clock_hour(time: str | Column) -> Column:
    """The start of a ``timestamp_ntz``'s hour as the clock showed it."""
    return clock_slot(time, 60)


def calendar_month(time: str | Column) -> Column:
    """The first day of the month that holds a ``timestamp_ntz``."""
    return F.trunc(F.to_date(_col(time)), "MM")


def next_full_minute(time: str | Column) -> Column:
    """The first full minute at or after a ``timestamp_ntz``."""
    minute = clock_slot(time, 1)
    return F.when(minute == _col(time), minute).otherwise(minute + F.expr("INTERVAL 1 MINUTE"))
