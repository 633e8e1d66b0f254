"""Time helpers that give the same answer whatever the session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def _utc_wall_clock(ts: Column) -> Column:
    """The instant as a TIMESTAMP_NTZ holding its UTC wall-clock time."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch)


def utc_iso_millis(ts: Column) -> Column:
    """ISO-8601 text in UTC with three fraction digits and Z, e.g. 2024-01-01T00:00:12.000Z."""
    return F.date_format(_utc_wall_clock(ts), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def window_bounds(ts: Column, size: str, slide: str | None = None) -> Column:
    """Epoch-aligned time window struct (start, end); sliding when ``slide`` is given."""
    if slide is None:
        return F.window(ts, size)
    return F.window(ts, size, slide)
