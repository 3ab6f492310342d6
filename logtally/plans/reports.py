"""Daily campaign reports over the mail-event log.

The report groups events by UTC day of ``created``, campaign, status and
monthly flag, and gives per group the event count and the earliest, mean and
latest event time. Key values are compared exactly (case and white space
matter) and nulls form their own groups. All measures come from one
``groupBy().agg()``: one scan, one shuffle, with map-side partial aggregation,
so hot campaigns or days are reduced before they reach the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.time import day_bucket, epoch_ms, hour_bucket, run_time_ms
from logtally.operators.aggregates import (
    finish_time_measures,
    merge_time_measures,
    time_measures,
)
from logtally.operators.dedup import first_loaded
from logtally.operators.joins import join_small
from logtally.operators.records import (
    cast_columns,
    filter_since,
    pack_record,
    replace_field,
    select_field,
    unpack_record,
)
from logtally.schemas import REPORT_COLUMNS, REPORT_KEYS, REPORT_RECORD_FIELDS, REPORT_SCHEMA
from logtally.sources.tables import read_table

# Daily report over the whole log (DuckDB dialect, tables as views by name).
CAMPAIGN_REPORT_SQL = """
SELECT created - ((created % 86400000) + 86400000) % 86400000 AS day,
       campaign, status, count(*) AS count, min(created) AS start_date,
       CAST(sum(created::HUGEINT) // count(created) AS BIGINT) AS median_date,
       max(created) AS end_date, monthly
FROM mail_events
GROUP BY 1, campaign, status, monthly
"""

# Daily report over events at or after 2026-03-11 00:00 UTC.
CAMPAIGN_REPORT_SINCE_SQL = """
SELECT created - ((created % 86400000) + 86400000) % 86400000 AS day,
       campaign, status, count(*) AS count, min(created) AS start_date,
       CAST(sum(created::HUGEINT) // count(created) AS BIGINT) AS median_date,
       max(created) AS end_date, monthly
FROM mail_events
WHERE created >= 1773187200000
GROUP BY 1, campaign, status, monthly
"""

# All-time report per campaign, status and monthly flag.
CAMPAIGN_TOTALS_SQL = """
SELECT campaign, status, monthly, count(*) AS count, min(created) AS start_date,
       CAST(sum(created::HUGEINT) // nullif(count(created), 0) AS BIGINT) AS median_date,
       max(created) AS end_date
FROM mail_events
GROUP BY campaign, status, monthly
"""

# Events per UTC day and status.
DAILY_STATUS_COUNTS_SQL = """
SELECT created - ((created % 86400000) + 86400000) % 86400000 AS day, status, count(*) AS count
FROM mail_events GROUP BY 1, status
"""

# Events per UTC hour and status, rows with a time only.
HOURLY_SEND_VOLUME_SQL = """
SELECT created - ((created % 3600000) + 3600000) % 3600000 AS hour, status, count(*) AS count
FROM mail_events WHERE created IS NOT NULL GROUP BY 1, status
"""

# Share of each status within (day, campaign, monthly).
CAMPAIGN_STATUS_SHARES_SQL = """
WITH g AS (
  SELECT created - ((created % 86400000) + 86400000) % 86400000 AS day,
         campaign, monthly, status, count(*) AS count
  FROM mail_events GROUP BY 1, campaign, monthly, status)
SELECT day, campaign, monthly, status, count,
       sum(count) OVER (PARTITION BY day, campaign, monthly)::BIGINT AS total,
       count / sum(count) OVER (PARTITION BY day, campaign, monthly) AS share
FROM g
"""

# Per event day: rows, rows loaded over a day late, and the worst delay.
LATE_EVENT_COUNTS_SQL = """
SELECT created - ((created % 86400000) + 86400000) % 86400000 AS day,
       count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(loaded_at) // 1000 - created > 86400000) AS late_rows,
       max(epoch_us(loaded_at) // 1000 - created) AS max_delay_ms
FROM mail_events WHERE created IS NOT NULL GROUP BY 1
"""

# Report over the first-loaded copy of each event id.
CAMPAIGN_REPORT_DEDUP_SQL = """
WITH firsts AS (
  SELECT * FROM mail_events
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at) = 1)
SELECT created - ((created % 86400000) + 86400000) % 86400000 AS day,
       campaign, status, count(*) AS count, min(created) AS start_date,
       CAST(sum(created::HUGEINT) // count(created) AS BIGINT) AS median_date,
       max(created) AS end_date, monthly
FROM firsts
GROUP BY 1, campaign, status, monthly
"""

# Report with subtotals per (day, campaign) and per day.
CAMPAIGN_REPORT_ROLLUP_SQL = """
WITH e AS (SELECT created - ((created % 86400000) + 86400000) % 86400000 AS day, *
           FROM mail_events)
SELECT 'detail' AS level, day, campaign, status, count(*) AS count, min(created) AS start_date,
       CAST(sum(created::HUGEINT) // count(created) AS BIGINT) AS median_date,
       max(created) AS end_date, monthly
FROM e GROUP BY day, campaign, status, monthly
UNION ALL
SELECT 'campaign', day, campaign, NULL, count(*), min(created),
       CAST(sum(created::HUGEINT) // count(created) AS BIGINT), max(created), NULL
FROM e GROUP BY day, campaign
UNION ALL
SELECT 'day', day, NULL, NULL, count(*), min(created),
       CAST(sum(created::HUGEINT) // count(created) AS BIGINT), max(created), NULL
FROM e GROUP BY day
"""

# Daily report, each row packed into one record.
CAMPAIGN_REPORT_RECORDS_SQL = (
    "SELECT {'day': day, 'status': status, 'count': count, 'campaign': campaign, 'start_date': start_date, "
    "'median_date': median_date, 'end_date': end_date, 'monthly': monthly} AS bi_report FROM ("
    + CAMPAIGN_REPORT_SQL + ")"
)

# Typed input records counted per key.
INPUT_REPORT_SQL = """
SELECT input.day AS day, input.campaign AS campaign, input.status AS status,
       input.monthly AS monthly, count(*) AS count
FROM mail_inputs GROUP BY 1, 2, 3, 4
"""

# Status of every typed input record with day at or after 2026-03-11.
STATUS_EXTRACT_SQL = """
SELECT input.status AS input FROM mail_inputs WHERE input.day >= 1773187200000
"""


def with_day(df: DataFrame) -> DataFrame:
    """Add ``day``: the UTC day start of ``created`` in epoch ms (null when created is null)."""
    return df.withColumn("day", day_bucket("created"))


def partial_report(events: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Mergeable report rows: keys, count, least and greatest time, and exact-mean parts."""
    keys = keys or REPORT_KEYS
    return with_day(events).groupBy(*keys).agg(*time_measures("created"))


def finish_report(partial: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Report columns in table order from mergeable rows."""
    keys = keys or REPORT_KEYS
    out = partial.select(*keys, *finish_time_measures())
    order = [c for c in REPORT_COLUMNS if c in out.columns]
    return out.select(*order, *[c for c in out.columns if c not in order])


def campaign_report(events: DataFrame, since: int | None = None) -> DataFrame:
    """Daily campaign report, optionally over events with ``created >= since`` only."""
    return finish_report(partial_report(filter_since(events, since)))


def campaign_totals(events: DataFrame) -> DataFrame:
    """All-time report per campaign, status and monthly flag."""
    keys = ["campaign", "status", "monthly"]
    part = events.groupBy(*keys).agg(*time_measures("created"))
    out = part.select(*keys, *finish_time_measures())
    return out.select("campaign", "status", "monthly", "count", "start_date", "median_date", "end_date")


def daily_status_counts(events: DataFrame) -> DataFrame:
    """Events per UTC day and status across campaigns."""
    return with_day(events).groupBy("day", "status").agg(F.count(F.lit(1)).alias("count"))


def hourly_send_volume(events: DataFrame) -> DataFrame:
    """Events per UTC hour start and status, for rows with an event time."""
    return (
        events.where(F.col("created").isNotNull())
        .groupBy(hour_bucket("created").alias("hour"), "status")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def campaign_status_shares(events: DataFrame) -> DataFrame:
    """Share of each status among the events of a (day, campaign, monthly).

    The group totals come from re-aggregating the small per-status result and
    are joined back on the null-safe key, instead of a window over detail rows.
    """
    keys = ["day", "campaign", "monthly"]
    per_status = with_day(events).groupBy(*keys, "status").agg(F.count(F.lit(1)).alias("count"))
    totals = per_status.groupBy(*keys).agg(F.sum("count").alias("total"))
    joined = join_small(per_status, totals, keys)
    return joined.select(
        *keys, "status", "count", F.col("total").cast("bigint").alias("total"),
        (F.col("count") / F.col("total")).cast("double").alias("share"),
    )


def late_event_counts(events: DataFrame, late_after_ms: int = 86_400_000) -> DataFrame:
    """Per event day: rows, rows loaded more than ``late_after_ms`` after the event, worst delay."""
    delay = epoch_ms("loaded_at") - F.col("created")
    return (
        with_day(events.where(F.col("created").isNotNull()))
        .withColumn("delay", delay)
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("delay") > late_after_ms, True)).alias("late_rows"),
            F.max("delay").alias("max_delay_ms"),
        )
    )


def campaign_report_dedup(events: DataFrame) -> DataFrame:
    """Daily report counting each event id once, from its first-loaded copy."""
    return campaign_report(first_loaded(events, columns=["created", "campaign", "status", "monthly"]))


def campaign_report_rollup(events: DataFrame) -> DataFrame:
    """Daily report plus subtotals per (day, campaign) and per day, told apart by ``level``.

    The detail level is aggregated from the log once; the subtotals re-aggregate
    its mergeable rows, which are few, instead of expanding the log three times.
    """
    detail = partial_report(events)
    campaign = detail.groupBy("day", "campaign").agg(*merge_time_measures())
    day = detail.groupBy("day").agg(*merge_time_measures())
    null_str, null_bool = F.lit(None).cast("string"), F.lit(None).cast("boolean")
    levels = [
        finish_report(detail).withColumn("level", F.lit("detail")),
        finish_report(
            campaign.withColumn("status", null_str).withColumn("monthly", null_bool)
        ).withColumn("level", F.lit("campaign")),
        finish_report(
            day.withColumn("campaign", null_str)
            .withColumn("status", null_str)
            .withColumn("monthly", null_bool)
        ).withColumn("level", F.lit("day")),
    ]
    cols = ["level", *REPORT_COLUMNS]
    out = levels[0].select(*cols)
    for lvl in levels[1:]:
        out = out.unionByName(lvl.select(*cols))
    return out


def join_report_parts(
    counts: DataFrame, starts: DataFrame, means: DataFrame, ends: DataFrame
) -> DataFrame:
    """One report from per-key count, least, mean and greatest tables, matching null keys.

    Inputs: ``counts(keys.., count)``, ``starts(keys.., created)``,
    ``means(keys.., created)``, ``ends(keys.., created)``.
    """
    keys = REPORT_KEYS
    joined = join_small(counts, starts.withColumnRenamed("created", "start_date"), keys)
    joined = join_small(joined, means.withColumnRenamed("created", "median_date"), keys)
    joined = join_small(joined, ends.withColumnRenamed("created", "end_date"), keys)
    return joined.select(*REPORT_COLUMNS)


def campaign_report_records(events: DataFrame) -> DataFrame:
    """Daily report with each row packed into one typed record, ``bi_report``, for a record sink."""
    return pack_record(cast_columns(campaign_report(events), REPORT_SCHEMA), REPORT_RECORD_FIELDS, "bi_report")


def input_report(inputs: DataFrame) -> DataFrame:
    """Typed input records counted per (day, campaign, status, monthly)."""
    return inputs.groupBy(
        F.col("input.day").alias("day"),
        F.col("input.campaign").alias("campaign"),
        F.col("input.status").alias("status"),
        F.col("input.monthly").alias("monthly"),
    ).agg(F.count(F.lit(1)).alias("count"))


def status_extract(inputs: DataFrame, since: int | None = None) -> DataFrame:
    """Status of every typed input record with ``day >= since``, duplicates kept.

    The record is unpacked, bounded on ``day``, ``day`` is replaced by the
    derived ``created`` (the run time) and only ``status`` is projected; Catalyst
    removes the unused derivation.
    """
    rows = filter_since(unpack_record(inputs, "input"), since, column="day")
    rows = replace_field(rows, "day", "created", run_time_ms())
    return select_field(rows, "status", "input")


# Jobs over a tables folder.


def campaign_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily campaign report over the whole mail log."""
    return campaign_report(read_table(spark, tables_dir, "mail_events"))


def campaign_report_since_job(
    spark: SparkSession, tables_dir: str, since: int | None = None
) -> DataFrame:
    """Daily campaign report over events at or after ``since`` (epoch ms, inclusive)."""
    return campaign_report(read_table(spark, tables_dir, "mail_events"), since=since)


def campaign_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time report per campaign, status and monthly flag."""
    return campaign_totals(read_table(spark, tables_dir, "mail_events"))


def daily_status_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per UTC day and status across campaigns."""
    return daily_status_counts(read_table(spark, tables_dir, "mail_events"))


def hourly_send_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per UTC hour start and status, for rows with an event time."""
    return hourly_send_volume(read_table(spark, tables_dir, "mail_events"))


def campaign_status_shares_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each status among the events of a (day, campaign, monthly)."""
    return campaign_status_shares(read_table(spark, tables_dir, "mail_events"))


def late_event_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day: rows, rows loaded more than ``late_after_ms`` after the event, worst delay."""
    return late_event_counts(read_table(spark, tables_dir, "mail_events"))


def campaign_report_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily report counting each event id once, from its first-loaded copy."""
    return campaign_report_dedup(read_table(spark, tables_dir, "mail_events"))


def campaign_report_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily report plus subtotals per (day, campaign) and per day, told apart by ``level``."""
    return campaign_report_rollup(read_table(spark, tables_dir, "mail_events"))


def campaign_report_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily campaign report as one typed record per row."""
    return campaign_report_records(read_table(spark, tables_dir, "mail_events"))


def input_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed input records counted per (day, campaign, status, monthly)."""
    return input_report(read_table(spark, tables_dir, "mail_inputs"))


def status_extract_job(spark: SparkSession, tables_dir: str, since: int | None = None) -> DataFrame:
    """Status of every typed input record with ``day >= since``, duplicates kept."""
    return status_extract(read_table(spark, tables_dir, "mail_inputs"), since=since)
