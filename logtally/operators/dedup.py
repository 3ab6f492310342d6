"""Repeated rows and repeated event ids in the mail log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct full row (null equals null), values unchanged."""
    return df.distinct()


def first_loaded(
    events: DataFrame, key: str = "id", order: str = "loaded_at", columns: list[str] | None = None
) -> DataFrame:
    """One row per ``key``: the row with the least ``order`` (all columns, or ``columns``).

    ``min_by`` is an ordinary aggregate, so an id with millions of copies is
    reduced map-side before the shuffle instead of being sorted in one task.
    Naming only the needed ``columns`` keeps the carried record small.
    """
    cols = list(columns) if columns is not None else list(events.columns)
    picked = events.groupBy(key).agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("_row")
    )
    return picked.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def duplicate_ids(events: DataFrame, key: str = "id", loaded: str = "loaded_at") -> DataFrame:
    """Ids on two or more rows, with row count, distinct load times, first and last load."""
    return (
        events.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(loaded).alias("loads"),
            F.min(loaded).alias("first_loaded_at"),
            F.max(loaded).alias("last_loaded_at"),
        )
        .where(F.col("rows") >= 2)
    )
