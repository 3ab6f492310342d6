"""Continuous, validated ingest of landing mail-log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators.quality import validate_records
from logtally.plans.logs import read_validated
from logtally.schemas import MAIL_LOG_COLUMNS, MAIL_LOG_SCHEMA
from logtally.streaming.reports import read_mail_stream
from logtally.streaming.sinks import write_batch


def run_ingest(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    files_per_trigger: int = 1000,
) -> None:
    """Ingest every mail-log file now in ``landing``, then stop.

    Each micro-batch of at most ``files_per_trigger`` files is read once and written once to
    ``table``, split by outcome: rows with all twelve mail fields are accepted, the rest are
    quarantined with the names of their missing fields. Progress is in ``checkpoint``; a
    micro-batch writes to a folder named by its batch id and replaces it on replay, so every
    input row lands exactly once.
    """

    def ingest(batch: DataFrame, batch_id: int) -> None:
        checked = validate_records(batch).withColumn("accepted", F.size("missing") == 0)
        write_batch(checked, table, batch_id, split_by=["accepted"])

    query = (
        read_mail_stream(spark, landing, files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(ingest)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """All accepted rows ingested so far, with the log's columns."""
    return read_validated(spark, table, True, MAIL_LOG_SCHEMA).select(*MAIL_LOG_COLUMNS)


def read_quarantined(spark: SparkSession, table: str) -> DataFrame:
    """All rejected rows so far, with the log's columns and ``missing``."""
    return read_validated(spark, table, False, MAIL_LOG_SCHEMA).select(*MAIL_LOG_COLUMNS, "missing")
