"""Time conversions.  The session time zone is expected to be UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z: the range
# a timestamp can hold.  Values outside it become null instead of failing.
_MIN_EPOCH = -62135596800
_MAX_EPOCH = 253402300799


def epoch_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds to a timestamp, exact in every zone (no local-time hop)."""
    return F.when(seconds.between(_MIN_EPOCH, _MAX_EPOCH),
                  F.timestamp_seconds(seconds))


def utc_hour_start(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def date_parts(ts: Column) -> dict[str, Column]:
    """``year``, ``month`` and ``day`` of a timestamp; null with it."""
    return {"year": F.year(ts), "month": F.month(ts), "day": F.dayofmonth(ts)}


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in seconds, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
