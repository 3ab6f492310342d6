"""Grouped aggregates of the report: counts, least, exact mean and greatest.

The mean of epoch-millisecond times must be exact and truncated toward zero.
A double average drifts and a plain long sum overflows, so each time is split
into a high part (``t >> 20``) and a low part (``t & 0xFFFFF``) that are summed
as longs. Both sums stay far from overflow (over 10^12 rows per group), the
aggregation buffer stays fixed-width so hash aggregation with map-side partial
aggregation applies, and the parts recombine exactly in a decimal at the end.
The parts are also mergeable, so reports computed separately can be combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SHIFT = 20
_LOW_MASK = (1 << _SHIFT) - 1

# Names of the mergeable mean parts carried by partial reports.
MEAN_PARTS = ["sum_hi", "sum_lo", "n_created"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mean_parts(value: Column | str = "created") -> list[Column]:
    """Aggregate columns whose values determine the exact mean of ``value``."""
    v = _col(value)
    return [
        F.sum(F.shiftright(v, _SHIFT)).alias("sum_hi"),
        F.sum(v.bitwiseAND(F.lit(_LOW_MASK).cast("long"))).alias("sum_lo"),
        F.count(v).alias("n_created"),
    ]


def merge_mean_parts() -> list[Column]:
    """Aggregates that add up mean parts of several partial results."""
    return [F.sum(c).alias(c) for c in MEAN_PARTS]


def _total_sql(sum_hi: str, sum_lo: str) -> str:
    return (
        f"(cast(`{sum_hi}` as decimal(38,0)) * {1 << _SHIFT} + cast(`{sum_lo}` as decimal(38,0)))"
    )


def exact_mean(sum_hi: str = "sum_hi", sum_lo: str = "sum_lo", n: str = "n_created") -> Column:
    """Mean truncated toward zero as bigint; null when no value was counted.

    Integral division (``div``) of the exact decimal total truncates toward zero
    without the rounding a decimal quotient would apply first.
    """
    return F.expr(f"{_total_sql(sum_hi, sum_lo)} div nullif(`{n}`, 0)")


def group_count(df: DataFrame, keys: list[str], out: str = "count") -> DataFrame:
    """Rows per key (nulls form their own groups)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def group_min(df: DataFrame, keys: list[str], field: str) -> DataFrame:
    """Least ``field`` per key, keeping the field's name."""
    return df.groupBy(*keys).agg(F.min(field).alias(field))


def group_max(df: DataFrame, keys: list[str], field: str) -> DataFrame:
    """Greatest ``field`` per key, keeping the field's name."""
    return df.groupBy(*keys).agg(F.max(field).alias(field))


def group_mean(df: DataFrame, keys: list[str], field: str) -> DataFrame:
    """Exact mean of a bigint ``field`` per key, truncated toward zero, keeping its name."""
    parts = df.groupBy(*keys).agg(*mean_parts(field))
    return parts.select(*keys, exact_mean().alias(field))


def time_measures(value: Column | str = "created") -> list[Column]:
    """Count of rows, least and greatest value, and the mean parts, for one ``agg``."""
    v = _col(value)
    return [
        F.count(F.lit(1)).alias("count"),
        F.min(v).alias("start_date"),
        F.max(v).alias("end_date"),
        *mean_parts(v),
    ]


def merge_time_measures() -> list[Column]:
    """Re-aggregate partial results of ``time_measures`` (for roll-ups and merges)."""
    return [
        F.sum("count").alias("count"),
        F.min("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
        *merge_mean_parts(),
    ]


def finish_time_measures() -> list[Column]:
    """Final report measures from partial ones, in report order."""
    return [
        F.col("count").cast("bigint").alias("count"),
        F.col("start_date"),
        exact_mean().alias("median_date"),
        F.col("end_date"),
    ]
