"""Joins: null-safe joins of report parts, and join inputs kept eligible for skew
splitting.

``join_small`` forces no broadcast: with adaptive execution on, Spark measures
both sides after their shuffle and switches to a broadcast hash join only when
the measured side is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``;
beyond it the join stays a sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.session import scratch_path


def join_small(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` where a null key equals a null key; keys are kept once."""
    l, r = left.alias("l"), right.alias("r")
    cond = None
    for k in keys:
        c = F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}"))
        cond = c if cond is None else cond & c
    right_values = [c for c in right.columns if c not in keys]
    return l.join(r, cond, "inner").select("l.*", *[F.col(f"r.{c}") for c in right_values])


def stored_side(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the session's checkpoint folder and read back.

    Adaptive execution splits a skewed join partition only when both join
    inputs are plain shuffle outputs. An aggregated side is already partitioned
    by its grouping key, so Spark joins it without a shuffle of its own (and
    drops an explicit ``repartition`` as redundant); the hot key of the other
    side then stays in one task. Read back from storage, the side has no known
    partitioning, both inputs are shuffled on the join key, and the skew rule
    can split the hot partition. It also computes the side once and cuts its
    lineage.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
