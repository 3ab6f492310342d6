"""Jobs that read or maintain files: Avro mail logs and reports, and report tables
kept current by partition overwrite or by key merge."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from logtally.operators.aggregates import MEAN_PARTS, merge_time_measures
from logtally.operators.dedup import first_loaded
from logtally.operators.joins import stored_side
from logtally.operators.quality import is_complete, patch_records, validate_records
from logtally.operators.records import filter_since, parse_date_bound
from logtally.plans.logs import PATCH_MAIL_EVENTS_SQL, read_validated, write_validated
from logtally.plans.reports import CAMPAIGN_REPORT_SQL, campaign_report, finish_report, partial_report
from logtally.schemas import (
    MAIL_AVRO_SCHEMA,
    MAIL_FIELDS,
    MAIL_LOG_SCHEMA,
    REPORT_AVRO_SCHEMA,
    REPORT_COLUMNS,
    REPORT_KEYS,
    REPORT_RECORD_FIELDS,
    REPORT_SCHEMA,
)
from logtally.session import job_session, scratch_path
from logtally.sources.avro import read_avro, write_avro
from logtally.sources.tables import read_table

# Complete mail rows with the twelve record fields.
EXPORT_MAIL_LOG_AVRO_SQL = """
SELECT status, email, reason, memberId, campaign, created, id, lang, premium, visits, adId, monthly
FROM mail_events
WHERE status IS NOT NULL AND email IS NOT NULL AND reason IS NOT NULL AND memberId IS NOT NULL
  AND campaign IS NOT NULL AND created IS NOT NULL AND id IS NOT NULL AND lang IS NOT NULL
  AND premium IS NOT NULL AND visits IS NOT NULL AND adId IS NOT NULL AND monthly IS NOT NULL
"""

# Report over complete events, after repeats are removed and corrections applied.
NIGHTLY_CAMPAIGN_REPORT_SQL = CAMPAIGN_REPORT_SQL.replace(
    "FROM mail_events",
    "FROM (" + EXPORT_MAIL_LOG_AVRO_SQL.replace(
        "FROM mail_events",
        "FROM (" + PATCH_MAIL_EVENTS_SQL.replace(
            "FROM mail_events e",
            "FROM (SELECT * FROM mail_events QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at) = 1) e",
        ) + ")",
    ) + ")",
)


# Avro mail logs.


def export_mail_log_avro(
    events: DataFrame, out: str, reject_out: str, mode: str = "errorifexists"
) -> None:
    """Write complete rows as Avro mail records (twelve required fields, record order) to
    ``out`` and incomplete rows, with the names of their missing fields, to ``reject_out``.

    Fails if an output exists unless ``mode`` allows it.
    """
    write_avro(events.where(is_complete()).select(*MAIL_FIELDS), out, MAIL_AVRO_SCHEMA, mode)
    rejected = validate_records(events.where(~is_complete()))
    rejected.write.mode(mode).parquet(reject_out)


def read_mail_log_avro(spark: SparkSession, path: str) -> DataFrame:
    """Mail records from Avro files, read with the twelve-field schema (extra fields skipped)."""
    return read_avro(spark, path, MAIL_AVRO_SCHEMA)


def export_mail_log_avro_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert the mail log to Avro; returns the Avro files read back."""
    out_dir = out_dir or scratch_path(spark, "export_mail_log_avro")
    export_mail_log_avro(
        read_table(spark, tables_dir, "mail_events"), f"{out_dir}/avro", f"{out_dir}/rejected"
    )
    return read_mail_log_avro(spark, f"{out_dir}/avro")


def campaign_report_files(
    spark: SparkSession,
    logs: str,
    output_bi: str,
    starting_date: str | None = None,
    mode: str = "errorifexists",
) -> DataFrame:
    """Report job: Avro mail logs in, Avro report records out.

    ``starting_date`` (``yyyy-MM-dd``, UTC midnight) is validated before any
    file is read. Logs are read with the twelve-field mail schema, so extra
    fields such as a template id are dropped at the scan, and the date bound
    is pushed into it. Report records are written with every field required,
    in the order day, status, count, campaign, start_date, median_date,
    end_date, monthly. Returns the written records read back.
    """
    since = None if starting_date is None else parse_date_bound(starting_date)
    events = read_mail_log_avro(spark, logs)
    write_report_avro(campaign_report(filter_since(events, since)), output_bi, mode)
    return read_avro(spark, output_bi, REPORT_AVRO_SCHEMA)


def write_report_avro(report: DataFrame, out: str, mode: str = "errorifexists") -> None:
    """Write report rows as Avro report records: fields in record order, all required."""
    write_avro(report.select(*REPORT_RECORD_FIELDS), out, REPORT_AVRO_SCHEMA, mode)


def main(argv: list[str] | None = None) -> None:
    """Command line: ``python -m logtally.plans.files --logs P --output-bi P [--starting-date D]``."""
    parser = argparse.ArgumentParser(description="Daily campaign report from Avro mail logs.")
    parser.add_argument("--logs", required=True)
    parser.add_argument("--output-bi", required=True)
    parser.add_argument("--starting-date")
    parser.add_argument("--overwrite", action="store_true")
    args = parser.parse_args(argv)
    if args.starting_date is not None:
        parse_date_bound(args.starting_date)
    spark = job_session("campaign_report_files")
    campaign_report_files(
        spark, args.logs, args.output_bi, args.starting_date,
        "overwrite" if args.overwrite else "errorifexists",
    )


# Day-partitioned report tables.


def write_report_by_day(report: DataFrame, table: str, mode: str = "errorifexists") -> None:
    """Write report rows as a table partitioned by ``day``, each day in few files."""
    by_day = report.select(*REPORT_COLUMNS).hint("rebalance", "day")
    by_day.write.mode(mode).partitionBy("day").parquet(table)


def read_report_table(spark: SparkSession, table: str) -> DataFrame:
    """A day-partitioned report table, with the report schema (no type inference).

    The row of count 0 that marks an emptied day is left out.
    """
    return spark.read.schema(REPORT_SCHEMA).parquet(table).select(*REPORT_COLUMNS).where("count > 0")


def backfill_report(events: DataFrame, table: str, since: int) -> None:
    """Recompute the report from ``since`` on and replace every day partition at or after it.

    Dynamic partition overwrite replaces exactly the partitions present in the
    new rows; earlier days, and the null-day partition, are not touched. A later day that
    no longer has events is replaced by one row of count 0, which ``read_report_table`` skips.
    """
    report = campaign_report(events, since=since)
    later = read_report_table(events.sparkSession, table).where(F.col("day") >= since).select("day").distinct()
    emptied = later.join(report.select("day").distinct(), "day", "left_anti")
    # Stored first: the table is overwritten while these days are read.
    emptied = stored_side(emptied, "emptied-days").withColumn("count", F.lit(0).cast("long"))
    (
        report.unionByName(emptied, allowMissingColumns=True)
        .select(*REPORT_COLUMNS)
        .hint("rebalance", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(table)
    )


# The nightly run.


def nightly_campaign_report(events: DataFrame, patches: DataFrame, out: str) -> DataFrame:
    """From the raw mail log to a published daily report, all under ``out``.

    Keeps the first-loaded copy of each event id, applies the field corrections and splits the
    events by whether a required field is still missing: ``events/accepted=true`` and, with the
    names of the missing fields, ``events/accepted=false``. ``report`` holds the daily report over
    the accepted ones and is returned read back. Fails if an output exists.
    """
    spark = events.sparkSession
    write_validated(patch_records(first_loaded(events), patches), f"{out}/events")
    accepted = read_validated(spark, f"{out}/events", True, events.schema)
    campaign_report(accepted).write.parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def nightly_campaign_report_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily report over the log with repeats removed, corrections applied and incomplete events set aside."""
    return nightly_campaign_report(
        read_table(spark, tables_dir, "mail_events"),
        read_table(spark, tables_dir, "mail_patches"),
        out_dir or scratch_path(spark, "nightly_campaign_report"),
    )


# Report tables merged by key.


def _merge_state(events: DataFrame) -> DataFrame:
    return partial_report(events).select(
        *REPORT_KEYS, "count", "start_date", "end_date", *MEAN_PARTS
    )


_APPLIED = "version long, batch string, day long, touched boolean"


def _applied(spark: SparkSession, table: str) -> DataFrame | None:
    """``version`` and ``batch`` of every finished merge, with a ``touched`` row for each day in it; None before the first."""
    try:
        return spark.read.schema(_APPLIED).parquet(f"{table}/applied")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return None


def current_merge_state(spark: SparkSession, table: str) -> DataFrame:
    """The rows of a merged report table: each day as the last merge that touched it left it."""
    days = _applied(spark, table).where("touched").groupBy(F.col("day").alias("of_day")).agg(F.max("version").alias("newest"))
    # By path, so that no file of an outdated or unfinished version is listed.
    versions = [f"{table}/state/version={row['newest']}" for row in days.select("newest").distinct().collect()]
    fields = [f"{name} {kind}" for name, kind in _merge_state(spark.createDataFrame([], MAIL_LOG_SCHEMA)).dtypes]
    if not versions:
        return spark.createDataFrame([], ", ".join(fields))
    state = spark.read.schema(", ".join([*fields, "version long"])).option("basePath", f"{table}/state").parquet(*versions)
    newest = (F.col("version") == F.col("newest")) & F.col("day").eqNullSafe(F.col("of_day"))
    return state.join(days, newest, "left_semi").drop("version")


def merge_report_batch(spark: SparkSession, table: str, events: DataFrame, batch: str) -> bool:
    """Merge one loaded batch of events into a report table kept by key.

    The table keeps, per key, the count, least and greatest time and the exact
    mean parts, so merged means stay exact. A merge reads and writes only the days that the batch
    touches, as a new version under ``state``; all other days keep their files. It then
    lists its version, batch id and days in one file under ``applied``, and only what is listed
    counts. A batch whose id is listed is skipped, so re-applying it changes nothing, and a merge that
    died before that is done again. One merge may run at a time. Returns whether the batch was applied.
    """
    applied = _applied(spark, table)
    version = 1
    if applied is not None:
        if not applied.where(F.col("batch") == str(batch)).isEmpty():
            return False
        version += applied.agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]
    merged = stored_side(_merge_state(events), "merged-batch")
    days = stored_side(merged.select("day").distinct(), "merged-days")
    if version > 1:
        touched = days.withColumnRenamed("day", "of_day")
        before = current_merge_state(spark, table).join(touched, F.col("day").eqNullSafe(F.col("of_day")), "left_semi")
        merged = before.unionByName(merged).groupBy(*REPORT_KEYS).agg(*merge_time_measures())
    merged.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(f"{table}/state/version={version}")
    listed = days.withColumn("touched", F.lit(True)).unionByName(spark.createDataFrame([(None, False)], "day long, touched boolean"))
    listed.select(F.lit(version).cast("long").alias("version"), F.lit(str(batch)).alias("batch"), "day", "touched").coalesce(1).write.mode(
        "append"
    ).parquet(f"{table}/applied")
    return True


def read_merged_report(spark: SparkSession, table: str) -> DataFrame:
    """The current report (table columns) of a merged table."""
    return finish_report(current_merge_state(spark, table)).select(*REPORT_COLUMNS)


if __name__ == "__main__":
    main()
