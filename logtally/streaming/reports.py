"""Streaming daily campaign reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators.aggregates import MEAN_PARTS, time_measures
from logtally.plans.reports import finish_report, partial_report
from logtally.schemas import MAIL_LOG_SCHEMA, REPORT_COLUMNS, REPORT_KEYS
from logtally.streaming.sinks import keyed_update_sink, latest_by_key


def read_mail_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Mail-log Parquet files arriving under ``landing``, oldest first, with the log schema.

    ``files_per_trigger`` bounds the files per micro-batch; by default each
    micro-batch takes every file that has arrived.
    """
    reader = spark.readStream.schema(MAIL_LOG_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def run_report_stream(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    compact_every: int = 20,
) -> None:
    """Process every file now in ``landing`` into the running report, then stop.

    The aggregation state (count, least and greatest time, exact-mean parts per
    key) is kept in ``checkpoint``; each micro-batch's updated keys are written
    to ``table``, compacted into a snapshot every ``compact_every`` batches.
    Running again later picks up only the new files.
    """
    events = read_mail_stream(spark, landing, files_per_trigger)
    state = partial_report(events)
    query = (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(keyed_update_sink(table, REPORT_KEYS, compact_every))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_report_stream_table(spark: SparkSession, table: str) -> DataFrame:
    """The current report from a table written by ``run_report_stream``."""
    latest = latest_by_key(spark, table, REPORT_KEYS)
    return finish_report(latest.select(*REPORT_KEYS, "count", "start_date", "end_date", *MEAN_PARTS)).select(
        *REPORT_COLUMNS
    )


def run_watermarked_report(
    spark: SparkSession,
    landing: str,
    out: str,
    quarantine: str,
    checkpoint: str,
    lateness: str = "2 days",
    files_per_trigger: int | None = None,
    max_clock_skew_ms: int = 86_400_000,
) -> None:
    """Daily report over event-time day windows, each day emitted once when closed.

    The watermark trails the latest event time by ``lateness``; a day is final
    and written once the watermark passes its end, and rows older than the
    watermark are dropped. Append mode keeps state only for open days, so the
    state does not grow with history, and the file sink is exactly-once.

    An event stamped later than its own arrival in the log (plus
    ``max_clock_skew_ms``) has a broken clock; one such row would push the
    watermark into the future and make every honest row "too late". These rows, and
    those without a time, go to ``quarantine`` instead of the windows, each exactly once.
    """
    events = read_mail_stream(spark, landing, files_per_trigger)
    plausible = F.coalesce(F.col("created") <= F.unix_millis("loaded_at") + F.lit(max_clock_skew_ms), F.lit(False))
    set_aside = (
        events.where(~plausible)
        .writeStream.format("parquet")
        .option("path", quarantine)
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    timed = events.where(plausible).withColumn("event_time", F.timestamp_millis("created")).withWatermark(
        "event_time", lateness
    )
    windows = timed.groupBy(
        F.window("event_time", "1 day").alias("w"), "campaign", "status", "monthly"
    ).agg(*time_measures("created"))
    rows = windows.select(
        (F.unix_millis(F.col("w.start"))).alias("day"), "campaign", "status", "monthly",
        "count", "start_date", "end_date", *MEAN_PARTS,
    )
    query = (
        rows.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", f"{checkpoint}/windows")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    set_aside.awaitTermination()


def read_watermarked_report(spark: SparkSession, out: str) -> DataFrame:
    """Closed days written by ``run_watermarked_report``, as report rows."""
    return finish_report(spark.read.parquet(out)).select(*REPORT_COLUMNS)

