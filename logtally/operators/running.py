"""Running sums and preceding rows over a whole table, without a task that sees every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.operators.joins import stored_side


def running_sums(rows: DataFrame, order: list[Column], **values: Column) -> DataFrame:
    """``rows`` with, for each name in ``values``, the sum of that value over all rows up to and including this one.

    ``order`` must tell all rows apart. The rows are dealt out by ranges of it and summed within each range; what a
    range starts with comes from the totals of the ranges before it, one row each.
    """
    ranges = stored_side(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    totals = ranges.groupBy("_range").agg(*[F.sum(value).alias(f"_{name}") for name, value in values.items()])
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_range", *[F.coalesce(F.sum(f"_{name}").over(before), F.lit(0)).alias(f"_{name}") for name in values])
    so_far = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = [(F.sum(value).over(so_far) + F.col(f"_{name}")).alias(name) for name, value in values.items()]
    return ranges.join(starts, "_range").select(*rows.columns, *sums)


def previous_row(rows: DataFrame, order: list[Column], value: Column, name: str) -> DataFrame:
    """``rows`` with ``name``: ``value`` of the row before in the ascending ``order``, null for the first.

    ``order`` must tell all rows apart, and ``value`` must not be null. Ranges of the order are worked on by
    themselves, so a key with very many rows is spread over tasks.
    """
    ranges = stored_side(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    lasts = ranges.groupBy("_range").agg(F.max_by(value, F.struct(*order)).alias("_last"))
    starts = lasts.select("_range", F.lag("_last").over(Window.orderBy("_range")).alias("_last"))
    before = F.lag(value).over(Window.partitionBy("_range").orderBy(*order))
    return ranges.join(starts, "_range").select(*rows.columns, F.coalesce(before, F.col("_last")).alias(name))
