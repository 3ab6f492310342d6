"""Record operations: filter, derive, rename and drop fields, pack, unpack and reshape records.

Spark resolves column names case-insensitively and silently ignores unknown
names in ``drop`` and ``withColumnRenamed``; these operators check names
exactly while the plan is built, so a typo fails before any data is read.
"""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fields(df: DataFrame, column: str | None = None) -> list[str]:
    if column is None:
        return df.columns
    dtype = df.schema[column].dataType
    if not isinstance(dtype, T.StructType):
        raise TypeError(f"column {column!r} is not a record")
    return dtype.fieldNames()


def require_fields(df: DataFrame, names, column: str | None = None) -> None:
    """Raise ``ValueError`` if any name is not exactly a field of ``df`` (or of record ``column``)."""
    if column is not None and column not in df.columns:
        raise ValueError(f"unknown column {column!r}; have {df.columns}")
    have = _fields(df, column)
    missing = [n for n in names if n not in have]
    if missing:
        raise ValueError(f"unknown field(s) {missing}; have {have}")


def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which ``predicate`` is true."""
    return df.where(predicate)


def filter_since(df: DataFrame, since: int | None, column: str = "created") -> DataFrame:
    """Rows with ``column >= since`` (inclusive); no bound keeps every row, 0 is a real bound.

    The comparison is a plain column predicate, so it reaches Parquet and Avro
    scans as a pushed filter. Rows with a null ``column`` are dropped by a bound.
    """
    if since is None:
        return df
    return df.where(F.col(column) >= F.lit(int(since)).cast("long"))


_DATE_RE = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def parse_date_bound(date: str) -> int:
    """Epoch milliseconds of a ``yyyy-MM-dd`` date at UTC midnight; any other form raises."""
    if not isinstance(date, str) or not _DATE_RE.match(date):
        raise ValueError(f"starting date must be yyyy-MM-dd, got {date!r}")
    d = _dt.date.fromisoformat(date)
    return (d - _dt.date(1970, 1, 1)).days * 86_400_000


def filter_since_date(df: DataFrame, date: str | None, column: str = "created") -> DataFrame:
    """``filter_since`` with the bound given as a ``yyyy-MM-dd`` date (UTC midnight)."""
    return filter_since(df, None if date is None else parse_date_bound(date), column)


def derive_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Append (or replace) a computed column, keeping the inputs."""
    return df.withColumn(name, expr)


def pack_record(df: DataFrame, fields: list[str], to: str) -> DataFrame:
    """Replace each row by one record column built from ``fields`` in the given order."""
    require_fields(df, fields)
    return df.select(F.struct(*[F.col(f) for f in fields]).alias(to))


def cast_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's fields in order, cast to the declared types."""
    require_fields(df, schema.fieldNames())
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename a field; an unknown name raises."""
    require_fields(df, [old])
    return df.withColumnRenamed(old, new)


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Remove fields by name; an unknown name raises."""
    require_fields(df, names)
    return df.drop(*names)


def flat_map(df: DataFrame, array_expr: Column, to: str, keep: list[str] | None = None) -> DataFrame:
    """Zero or more rows per input row: one per element of ``array_expr``."""
    return df.select(*(keep or []), F.explode(array_expr).alias(to))


def build_record(df: DataFrame, **exprs: Column) -> DataFrame:
    """Map each row to a new row of named expressions (constants included)."""
    return df.select(*[e.alias(n) for n, e in exprs.items()])


def unpack_record(df: DataFrame, column: str) -> DataFrame:
    """Expand a record column into its fields, in order."""
    _fields(df, column)
    return df.select(f"{column}.*")


def put_field(df: DataFrame, column: str, name: str, value: Column) -> DataFrame:
    """Append field ``name`` to record ``column``; an existing field of that name is replaced in place."""
    _fields(df, column)
    return df.withColumn(column, F.col(column).withField(name, value))


def pop_field(
    df: DataFrame, column: str, name: str, value_as: str = "value", rest_as: str = "rest"
) -> DataFrame:
    """Split record ``column`` into the value of ``name`` and the record without it.

    If ``name`` was the only field, the rest is an empty record.
    """
    require_fields(df, [name], column)
    fields = _fields(df, column)
    if len(fields) == 1:
        rest = F.struct()
    else:
        rest = F.col(column).dropFields(name)
    return df.select(F.col(column).getField(name).alias(value_as), rest.alias(rest_as))


def replace_field(df: DataFrame, src: str, dst: str, expr: Column) -> DataFrame:
    """Compute ``dst`` from the row, add it (replacing a field of that name) and remove ``src``."""
    require_fields(df, [src])
    out = df.withColumn(dst, expr)
    if src.lower() != dst.lower():  # Spark matches names without case
        out = out.drop(src)
    return out


def select_field(df: DataFrame, field: str, to: str) -> DataFrame:
    """Project one field under a new name."""
    require_fields(df, [field])
    return df.select(F.col(field).alias(to))


def drop_leading(df: DataFrame, column: str, n: int = 1) -> DataFrame:
    """Record ``column`` without its first ``n`` fields, whatever their names.

    A record with fewer fields raises while the plan is built; one with exactly ``n`` becomes an
    empty record, and a null record stays null.
    """
    fields = _fields(df, column)
    if not 0 <= n <= len(fields):
        raise ValueError(f"record {column} has {len(fields)} fields, cannot remove the first {n}")
    rest = F.struct(*[F.col(column).getField(name).alias(name) for name in fields[n:]])
    return df.withColumn(column, F.when(F.col(column).isNotNull(), rest))


def key_by(df: DataFrame, key: Column) -> DataFrame:
    """Key each row by an expression; the value is the whole row as a record."""
    return df.select(key.alias("key"), F.struct(*[F.col(c) for c in df.columns]).alias("value"))


def map_values(df: DataFrame, fn: Callable[[Column], Column]) -> DataFrame:
    """Transform the value of keyed rows, keeping the key."""
    return df.select("key", fn(F.col("value")).alias("value"))


def sum_by_field(records: DataFrame, by: str, total: str) -> DataFrame:
    """Records grouped by the value of one field, with the sum of another, under their own names.

    An unknown field raises while the plan is built. Other fields are not read.
    """
    require_fields(records, [by, total])
    keyed = map_values(key_by(records, F.col(by)), lambda record: record.getField(total))
    return keyed.groupBy(F.col("key").alias(by)).agg(F.sum("value").alias(total))


def set_fields(df: DataFrame, where: Column, values: dict[str, Column]) -> DataFrame:
    """Copy of ``df`` with the named fields set to new values on rows matching ``where``.

    A null value clears the field. Values are cast to the field's type, so the
    schema does not change.
    """
    require_fields(df, list(values))
    changes = {
        name: F.when(where, value.cast(df.schema[name].dataType)).otherwise(F.col(name))
        for name, value in values.items()
    }
    return df.withColumns(changes)


def clear_fields(df: DataFrame, where: Column, *names: str) -> DataFrame:
    """Copy of ``df`` with the named fields set to null on rows matching ``where``."""
    return set_fields(df, where, {n: F.lit(None) for n in names})


def sort_output(df: DataFrame, key: str, num_partitions: int | None = None) -> DataFrame:
    """Hash-partition by ``key`` (unless ``df`` already is, as after a grouping on it)
    and sort each partition by ``key``, so every written part file is key-ordered.

    The sort is within partitions only: no global ordering stage and no single
    task sees all rows.
    """
    parts = df if num_partitions is None else df.repartition(num_partitions, key)
    return parts.sortWithinPartitions(key)
