"""Idempotent micro-batch sinks and readers for keyed, updated results.

A keyed result table is a log of per-batch updates (``<root>/log/batch=N``)
plus periodic snapshots (``<root>/snapshot/upto=N``) holding the latest value
of every key as of batch N. Readers take the newest snapshot and only the log
batches after it, so reading stays proportional to the table, not to the
number of micro-batches. Every write replaces its own folder, so a micro-batch
replayed after a failure rewrites the same data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id:012d}"


def write_batch(df: DataFrame, root: str, batch_id: int, split_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").partitionBy(*(split_by or [])).parquet(batch_folder(root, batch_id))


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def _latest(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    values = [c for c in rows.columns if c not in keys and c != order]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), F.col(order)).alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def latest_by_key(spark: SparkSession, root: str, keys: list[str], upto: int | None = None) -> DataFrame:
    """Current value of every key: its row from the latest batch that updated it.

    ``max_by`` over the batch number is an ordinary aggregate, reduced map-side.
    With ``upto``, only batches up to that number count.
    """
    root = root.rstrip("/")
    snaps = _read_or_none(spark, f"{root}/snapshot")
    start = -1
    parts = []
    if snaps is not None:
        newest = snaps.select("upto")
        if upto is not None:
            newest = newest.where(F.col("upto") <= upto)
        start = newest.agg(F.max("upto")).first()[0]
        if start is None:
            start = -1
        else:
            parts.append(snaps.where(F.col("upto") == start).drop("upto").withColumn("batch", F.lit(start).cast("long")))
    log = _read_or_none(spark, f"{root}/log")
    if log is not None:
        recent = log.where(F.col("batch") > start)
        if upto is not None:
            recent = recent.where(F.col("batch") <= upto)
        parts.append(recent.withColumn("batch", F.col("batch").cast("long")))
    if not parts:
        raise ValueError(f"no results under {root}")
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return _latest(rows, keys, "batch")


def keyed_update_sink(root: str, keys: list[str], compact_every: int = 20) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function storing each micro-batch's updated rows by key,
    with a snapshot of all keys every ``compact_every`` batches."""
    root = root.rstrip("/")

    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(df, f"{root}/log", batch_id)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            spark = df.sparkSession
            snapshot = latest_by_key(spark, root, keys, upto=batch_id)
            snapshot.write.mode("overwrite").parquet(f"{root}/snapshot/upto={batch_id:012d}")

    return sink
