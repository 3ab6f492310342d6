"""What happened before each row: running values per key over time.

Each key's time line is cut into spans that are worked on by themselves. What a span
needs from earlier ones enters it as a few extra rows, so a key that holds a large share
of the log is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.time import time_bucket

#: Pieces of a time line for each longest span counted: more of them spread a busy key further, but repeat its counted rows more often.
PIECES_PER_SPAN = 4


def recent_changes(rows: DataFrame, key: str, at: str, counted: Column, spans: dict[str, int]) -> DataFrame:
    """``rows`` for ``count_recent``, with ``asked`` true, plus the times at which the counts in ``spans`` change.

    A row with ``counted`` true counts from just after its time until it leaves, so it adds one at its time and takes
    one away then. Each key's time line is cut into pieces, and each later piece that the row reaches begins by adding it.
    Only counted rows have such changes, so all else is one row as before.
    """
    longest = max(spans.values())
    length = max(1, longest // PIECES_PER_SPAN)
    time, known = F.col(at), F.col(key).isNotNull() & F.col(at).isNotNull()

    def change(piece: Column, time: Column, asked: bool, by: dict[str, Column]) -> Column:
        amounts = [by.get(out, F.lit(0)).cast("long").alias(out) for out in spans]
        return F.struct(piece.alias("piece"), time.alias(at), F.lit(asked).alias("asked"), *amounts)

    # Rows without a key need no piece together, so they are spread by time.
    piece = F.when(F.col(key).isNull(), time).otherwise(time_bucket(time, length))
    itself = F.array(change(piece, time, True, dict.fromkeys(spans, F.when(counted, 1).otherwise(0))))
    later = F.sequence(piece + length, time_bucket(time + longest, length), F.lit(length).cast("long"))
    # The row's own time lies before all times of a later piece, and tells rows apart that are equal in all else.
    reached = F.transform(
        later, lambda start: change(start, time, False, {out: (time + ms >= start).cast("long") for out, ms in spans.items()})
    )
    left = F.array(*[change(time_bucket(time + ms, length), time + ms, False, {out: F.lit(-1)}) for out, ms in spans.items()])
    changes = F.when(counted & known, F.concat(itself, reached, left)).otherwise(itself)
    return rows.select(*[name for name in rows.columns if name != at], F.inline(changes))


def count_recent(changes: DataFrame, key: str, at: str, spans: dict[str, int]) -> DataFrame:
    """The rows given to ``recent_changes`` with, for each column and number of milliseconds in ``spans``: the
    counted rows of the same key with a time in ``[at - milliseconds, at)``. Null without a key or time."""
    before = Window.partitionBy(key, "piece").orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    known = F.col(key).isNotNull() & F.col(at).isNotNull()
    counts = [F.when(known, F.coalesce(F.sum(out).over(before), F.lit(0))).alias(out) for out in spans]
    return changes.select(*[name for name in changes.columns if name not in spans], *counts).where("asked").drop("asked", "piece")


def latest_so_far(times: DataFrame, keys: list[str], at: str, value: str, span_ms: int = 86_400_000) -> DataFrame:
    """``times`` with ``value`` replaced by the greatest ``value`` of the same keys up to ``at``.

    ``times`` holds one row per keys and ``at``. Each span starts with the greatest value of all
    spans before it.
    """
    spanned = times.withColumn("_span", time_bucket(at, span_ms))
    earlier = Window.partitionBy(*keys).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        spanned.groupBy(*keys, "_span").agg(F.max(value).alias("_greatest"))
        .select(*keys, "_span", F.col("_span").alias(at), F.max("_greatest").over(earlier).alias(value))
        .withColumn("_carried", F.lit(True))
    )
    so_far = Window.partitionBy(*keys, "_span").orderBy(at).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        spanned.withColumn("_carried", F.lit(False))
        .unionByName(carried, allowMissingColumns=True)
        .withColumn(value, F.max(value).over(so_far))
        .where(~F.col("_carried"))
        .select(*times.columns)
    )
