"""Time expressions computed on epoch microseconds, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_time(ts, seconds: int) -> Column:
    """Start of the fixed ``seconds``-long window holding ``ts`` (epoch aligned)."""
    step = seconds * 1_000_000
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def ceil_epoch(ts, minutes: int = 15) -> Column:
    """``ts`` rounded up to the next multiple of ``minutes`` since the epoch, in
    epoch seconds; a time exactly on a boundary stays put."""
    step = minutes * 60 * 1_000_000
    micros = F.unix_micros(_col(ts))
    up = (micros + F.lit(step - 1) - F.pmod(micros + F.lit(step - 1), F.lit(step)))
    return (up / F.lit(1_000_000)).cast("bigint")


def epoch_seconds(ts) -> Column:
    return F.unix_seconds(_col(ts))


def is_weekend(ts, tz: str = "America/New_York") -> Column:
    """1 when ``ts`` falls on a Saturday or Sunday as local time in ``tz``."""
    local = F.from_utc_timestamp(_col(ts), tz)
    return F.when(F.dayofweek(local).isin(1, 7), F.lit(1)).otherwise(F.lit(0))


def month_key(ts) -> Column:
    """Calendar month of ``ts`` as ``yyyy-MM`` (session zone, UTC in jobs)."""
    return F.date_format(_col(ts), "yyyy-MM")


def month_id(d) -> Column:
    """``year * 100 + month`` as an int, e.g. 202512."""
    c = _col(d)
    return (F.year(c) * 100 + F.month(c)).cast("int")
