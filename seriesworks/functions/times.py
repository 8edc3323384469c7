"""Time helpers that do not depend on the session time zone.

All timestamps here are wall-clock ``timestamp_ntz`` values; a fixed offset
such as UTC+09:00 is a plain shift, not a region with daylight rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_MICROS = 1_000_000


def shift_hours(ts: Column, hours: int) -> Column:
    """A wall-clock time moved by a fixed offset, for example UTC to UTC+09:00."""
    return ts + F.expr(f"INTERVAL {int(hours)} HOURS")


def epoch_seconds(ts_utc_wall: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00 UTC of a UTC wall-clock time, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), ts_utc_wall)
    whole = micros - F.pmod(micros, F.lit(_MICROS))
    return (whole / F.lit(_MICROS)).cast("bigint")


def from_epoch_seconds(seconds: Column) -> Column:
    """UTC wall-clock time of a count of epoch seconds; NULL beyond twelve digits, as for milliseconds."""
    return F.expr(_EPOCH) + F.make_dt_interval(secs=seconds.try_cast("decimal(18,6)"))


def parse_day(text: Column) -> Column:
    """A ``%Y-%m-%d`` date."""
    return F.to_date(text, "yyyy-MM-dd")


def convert_offset(ts: Column, from_hours: int, to_hours: int) -> Column:
    """The same instant as wall-clock time at another fixed offset (UTC is 0, +09:00 is 9)."""
    return shift_hours(ts, to_hours - from_hours)


def relabel(ts: Column) -> Column:
    """Keep the wall-clock time as it is and read it at another offset (no shift)."""
    return ts
