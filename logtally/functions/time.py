"""Epoch-millisecond time buckets and the run clock."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000
HOUR_MS = 3_600_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_bucket(ms: Column | str, width_ms: int) -> Column:
    """Start of the ``width_ms`` bucket holding ``ms``: ms minus its non-negative remainder.

    Times before 1970 fall into earlier buckets, as a floor would put them.
    """
    ms = _col(ms)
    return ms - F.pmod(ms, F.lit(width_ms).cast("long"))


def day_bucket(created: Column | str = "created") -> Column:
    """UTC day start of an epoch-millisecond time, in epoch milliseconds."""
    return time_bucket(created, DAY_MS)


def hour_bucket(created: Column | str = "created") -> Column:
    """UTC hour start of an epoch-millisecond time, in epoch milliseconds."""
    return time_bucket(created, HOUR_MS)


def epoch_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp, rounded down from microseconds."""
    return F.unix_millis(_col(ts))


def run_time_ms() -> Column:
    """Wall-clock time of the query in epoch milliseconds; one value per query."""
    return F.unix_millis(F.current_timestamp())
