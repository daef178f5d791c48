"""Time helpers: epoch seconds to timestamps and epoch-aligned window bounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds_to_timestamp(c: Column | str) -> Column:
    """Event time as a UTC timestamp from epoch seconds."""
    return F.timestamp_seconds(_col(c))


def window_start_seconds(c: Column | str, size: int) -> Column:
    """Start of the epoch-aligned tumbling window ``[s, s + size)`` holding ``c``."""
    t = _col(c)
    return t - F.pmod(t, F.lit(size))


def window_end_seconds(c: Column | str, size: int) -> Column:
    """Exclusive end of the epoch-aligned tumbling window holding ``c``."""
    return window_start_seconds(c, size) + F.lit(size)


def timestamp_micros(c: Column | str) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(_col(c))
