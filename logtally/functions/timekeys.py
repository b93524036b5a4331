"""Time keys computed from epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


def epoch_minute(ts: Column) -> Column:
    """Whole minutes since 1970-01-01 00:00 UTC, truncated toward zero."""
    us = F.unix_micros(ts)
    # us % m has the sign of us, so us - us % m is the multiple of m toward zero and the
    # division below is exact.
    return ((us - us % F.lit(MICROS_PER_MINUTE)) / F.lit(MICROS_PER_MINUTE)).cast("bigint")


def batch_end(ts: Column, seconds: int) -> Column:
    """End of the fixed batch holding ``ts``: the first multiple of ``seconds`` since the
    epoch strictly after it."""
    step = seconds * MICROS_PER_SECOND
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)) + F.lit(step))
