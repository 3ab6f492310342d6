"""Parquet tables kept one per file or folder under a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (``<tables_dir>/<name>.parquet``).

    Parquet carries its schema, so nothing is inferred from data; Catalyst prunes
    unused columns and pushes filters into the scan.
    """
    return spark.read.parquet(table_path(tables_dir, name))
