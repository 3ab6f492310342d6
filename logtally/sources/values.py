"""Tables made from values given in the program."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_values(spark: SparkSession, values: Iterable, column: str, type_ddl: str) -> DataFrame:
    """A one-column table holding ``values`` in order (a small, driver-side list)."""
    return spark.createDataFrame([(v,) for v in values], f"`{column}` {type_ddl}")


def scan_repeated(spark: SparkSession, record: Mapping, n: int, column: str = "input") -> DataFrame:
    """``n`` copies of one record in a struct column, generated on the executors."""
    fields = [F.lit(v).alias(k) for k, v in record.items()]
    return spark.range(n).select(F.struct(*fields).alias(column))
