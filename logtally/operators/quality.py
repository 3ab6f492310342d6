"""Required-field checks and field corrections for mail events.

Validation lists, per row, the required fields that are null, so one pass
splits a log into accepted and rejected rows instead of stopping at the first
bad row. Corrections (patches) name an event id, a field and a new value as
text; the winning patch per (id, field) is chosen by an ordinary aggregate and
applied with one join on the event id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.operators.joins import stored_side
from logtally.schemas import MAIL_FIELDS, MAIL_RECORD_SCHEMA


def missing_fields(fields: list[str] = MAIL_FIELDS) -> Column:
    """Array of the names of ``fields`` that are null in the row, in field order."""
    return F.array_compact(F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in fields]))


def validate_records(df: DataFrame, fields: list[str] = MAIL_FIELDS) -> DataFrame:
    """All rows, unchanged, plus ``missing``: the required fields that are null."""
    return df.withColumn("missing", missing_fields(fields))


def is_complete(fields: list[str] = MAIL_FIELDS) -> Column:
    """True when none of ``fields`` is null."""
    cond = F.lit(True)
    for f in fields:
        cond = cond & F.col(f).isNotNull()
    return cond


_INT_TEXT = r"^[+-]?[0-9]+\z"


def parsed_value(field: str, value: Column) -> Column:
    """``value`` (text) converted to the type of mail field ``field``; null if it does not parse."""
    dtype = MAIL_RECORD_SCHEMA[field].dataType
    if isinstance(dtype, T.StringType):
        return value
    if isinstance(dtype, T.BooleanType):
        return F.when(value == "true", F.lit(True)).when(value == "false", F.lit(False))
    return F.when(value.rlike(_INT_TEXT), value.try_cast(dtype))


def value_parses(field: Column, value: Column) -> Column:
    """True when ``value`` is null or parses for the mail field named by ``field``."""
    checks = F.lit(False)
    for name in MAIL_FIELDS:
        checks = F.when(field == name, parsed_value(name, value).isNotNull()).otherwise(checks)
    return value.isNull() | checks


def usable_patches(patches: DataFrame) -> DataFrame:
    """Patches whose field is exactly a mail field name and whose value is null or parses."""
    return patches.where(F.col("field").isin(MAIL_FIELDS) & value_parses(F.col("field"), F.col("value")))


def winning_patches(patches: DataFrame) -> DataFrame:
    """The winning usable patch per (id, field): latest ``patched_at``, then the greatest
    value in code-point order, a null value losing. Columns: id, field, patched_at, value."""
    rank = F.struct(
        F.col("patched_at").alias("patched_at"),
        F.col("value").isNotNull().alias("has_value"),
        F.col("value").alias("value"),
    )
    won = usable_patches(patches).groupBy("id", "field").agg(F.max(rank).alias("w"))
    return won.select("id", "field", F.col("w.patched_at").alias("patched_at"), F.col("w.value").alias("value"))


def patch_records(events: DataFrame, patches: DataFrame) -> DataFrame:
    """Every event row with each winning patch applied (a null value clears the field).

    Winners are pivoted to one row per patched id (bounded by the number of
    patched ids, not by the log) and left-joined on ``id``; adaptive execution
    splits a hot id's partition, so a repeated id does not make one huge task.
    """
    wins = winning_patches(patches)
    per_id = wins.groupBy(F.col("id").alias("_id")).pivot("field", MAIL_FIELDS).agg(
        F.first(F.struct(F.lit(True).alias("set"), F.col("value").alias("value"))
    ))
    per_id = per_id.select("_id", *[F.col(f"`{f}`").alias(f"_p_{f}") for f in MAIL_FIELDS])
    joined = events.join(stored_side(per_id, "patches-by-id"), F.col("id") == F.col("_id"), "left")
    out = []
    for c in events.columns:
        if c in MAIL_FIELDS:
            p = F.col(f"_p_{c}")
            new = parsed_value(c, p.getField("value")).cast(events.schema[c].dataType)
            out.append(F.when(p.isNotNull(), new).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def patch_outcomes(events: DataFrame, patches: DataFrame) -> DataFrame:
    """For every patch row: ``unknown_field``, ``bad_value``, ``no_event``, ``applied`` or
    ``superseded``, checked in that order."""
    known = F.col("field").isin(MAIL_FIELDS)
    parses = value_parses(F.col("field"), F.col("value"))
    # The log's ids are de-duplicated first: map-side partial aggregation
    # collapses an id repeated on a third of all rows before any shuffle, and
    # the semi-join then meets aggregated, co-partitioned inputs.
    named = patches.select("id").distinct()
    ids = (
        events.select("id").distinct().join(named, "id", "left_semi")
        .select("id", F.lit(True).alias("_has_event"))
    )
    wins = winning_patches(patches).select(
        "id", "field", F.col("patched_at").alias("_w_at"), F.col("value").alias("_w_value")
    )
    rows = patches.join(ids, on="id", how="left").join(wins, on=["id", "field"], how="left")
    is_winner = (F.col("patched_at") == F.col("_w_at")) & F.col("value").eqNullSafe(F.col("_w_value"))
    outcome = (
        F.when(~known, "unknown_field")
        .when(~parses, "bad_value")
        .when(F.col("_has_event").isNull(), "no_event")
        .when(is_winner, "applied")
        .otherwise("superseded")
    )
    return rows.select("id", "field", "patched_at", outcome.alias("outcome"))
