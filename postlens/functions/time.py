"""Times held as UTC wall time without a zone, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def hour_of(wall_time: Column | str) -> Column:
    """A zone-less timestamp truncated to the hour.

    ``date_trunc`` would pass through the session zone, which lacks an hour where clocks
    go forward.
    """
    c = _column(wall_time)
    return c - F.make_dt_interval(mins=F.minute(c), secs=F.extract(F.lit("SECOND"), c))


def utc_instant(wall_time: Column | str) -> Column:
    """The instant of a zone-less timestamp."""
    return F.concat(_column(wall_time).cast("string"), F.lit("Z")).cast("timestamp")


def utc_wall_time(instant: Column | str) -> Column:
    """The zone-less timestamp of an instant."""
    seconds = (F.unix_micros(_column(instant)).cast("decimal(18,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
