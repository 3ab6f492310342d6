"""Row-level jobs over the mail log: filters, samples, de-duplication, validation,
corrections, run stamps, and reshaping of typed input records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from logtally.functions.time import run_time_ms
from logtally.operators.dedup import distinct_rows, duplicate_ids
from logtally.operators.quality import patch_outcomes, patch_records, validate_records
from logtally.operators.records import drop_leading, pop_field, put_field
from logtally.schemas import MAIL_LOG_COLUMNS
from logtally.session import scratch_path
from logtally.sources.tables import read_table

# Events with status exactly 'bounced'.
FILTER_STATUS_SQL = "SELECT * FROM mail_events WHERE status = 'bounced'"

# Distinct full rows.
DISTINCT_MAIL_EVENTS_SQL = "SELECT DISTINCT * FROM mail_events"

# Ids on two or more rows.
DUPLICATE_EVENT_IDS_SQL = """
SELECT id, count(*) AS rows, count(DISTINCT loaded_at) AS loads,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM mail_events GROUP BY id HAVING count(*) >= 2
"""

# Every row with the names of its null required fields.
VALIDATE_MAIL_EVENTS_SQL = """
SELECT *, list_filter([
    CASE WHEN status IS NULL THEN 'status' END, CASE WHEN email IS NULL THEN 'email' END,
    CASE WHEN reason IS NULL THEN 'reason' END, CASE WHEN memberId IS NULL THEN 'memberId' END,
    CASE WHEN campaign IS NULL THEN 'campaign' END, CASE WHEN created IS NULL THEN 'created' END,
    CASE WHEN id IS NULL THEN 'id' END, CASE WHEN lang IS NULL THEN 'lang' END,
    CASE WHEN premium IS NULL THEN 'premium' END, CASE WHEN visits IS NULL THEN 'visits' END,
    CASE WHEN adId IS NULL THEN 'adId' END, CASE WHEN monthly IS NULL THEN 'monthly' END],
  lambda x: x IS NOT NULL) AS missing
FROM mail_events
"""

# Typed input records with the constant field tal = 'cual' appended.
PUT_FIELD_SQL = """
SELECT struct_pack(day := input.day, status := input.status, campaign := input.campaign,
                   monthly := input.monthly, tal := 'cual') AS input
FROM mail_inputs
"""

# Typed input records split into day and the rest.
POP_FIELD_SQL = """
SELECT input.day AS value,
       struct_pack(status := input.status, campaign := input.campaign, monthly := input.monthly) AS rest
FROM mail_inputs
"""

# Typed input records without their first field.
DROP_LEADING_SQL = """
SELECT struct_pack(status := input.status, campaign := input.campaign, monthly := input.monthly) AS input FROM mail_inputs
"""


def filter_status(events: DataFrame, status: str = "bounced") -> DataFrame:
    """Events whose status equals ``status`` exactly (case and spaces matter)."""
    return events.where(F.col("status") == F.lit(status))


def stamp_run_time(events: DataFrame) -> DataFrame:
    """Every event plus ``run_at``: the query's wall-clock time in epoch ms, one value per run."""
    return events.withColumn("run_at", run_time_ms())


def sample_mail_events(events: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each row of a table read from files, kept independently with probability ``fraction``.

    A hash of the row's place in its file and the seed decides, so the same seed and files give
    the same sample, however the scan is split into tasks.
    """
    lot = F.xxhash64("_metadata.file_name", "_metadata.row_index", F.lit(seed))
    return events.where(F.pmod(lot, F.lit(1 << 40)) < F.lit(int(fraction * (1 << 40))))


def write_validated(events: DataFrame, out: str, mode: str = "errorifexists") -> None:
    """Validate the log in one pass and write it split by outcome.

    ``<out>/accepted=true`` holds the complete rows and ``<out>/accepted=false``
    the quarantined ones, each with its ``missing`` list; both come from a
    single write partitioned by the outcome, so the log is read once.
    """
    checked = validate_records(events).withColumn("accepted", F.size("missing") == 0)
    checked.write.mode(mode).partitionBy("accepted").parquet(out)


def read_validated(spark: SparkSession, out: str, accepted: bool, columns: StructType | None = None) -> DataFrame:
    """The accepted (or quarantined) table written by ``write_validated``.

    ``columns`` is the schema of the log. With it, an outcome that no row had, or an empty log,
    reads as an empty table.
    """
    reader = spark.read
    if columns is not None:
        listed = StructType([*columns, StructField("missing", ArrayType(StringType())), StructField("accepted", BooleanType())])
        reader = reader.schema(listed)
    return reader.parquet(out).where(F.col("accepted") == accepted).drop("accepted")


# Jobs over a tables folder.


def filter_status_job(spark: SparkSession, tables_dir: str, status: str = "bounced") -> DataFrame:
    """Events whose status equals ``status`` exactly (case and spaces matter)."""
    return filter_status(read_table(spark, tables_dir, "mail_events"), status)


def stamp_run_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event plus ``run_at``: the query's wall-clock time in epoch ms, one value per run."""
    return stamp_run_time(read_table(spark, tables_dir, "mail_events"))


def sample_mail_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row kept independently with a chance of one in a hundred."""
    return sample_mail_events(read_table(spark, tables_dir, "mail_events"))


def distinct_mail_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct full row of the mail log; repeated rows removed."""
    return distinct_rows(read_table(spark, tables_dir, "mail_events"))


def duplicate_event_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids on two or more rows, with row count, distinct load times and first and last load."""
    return duplicate_ids(read_table(spark, tables_dir, "mail_events"))


def validate_mail_events_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the log, write accepted and quarantined rows, and return both read back."""
    out_dir = out_dir or scratch_path(spark, "validate_mail_events")
    events = read_table(spark, tables_dir, "mail_events")
    write_validated(events, out_dir)
    cols = [*MAIL_LOG_COLUMNS, "missing"]
    accepted = read_validated(spark, out_dir, True, events.schema).select(*cols)
    rejected = read_validated(spark, out_dir, False, events.schema).select(*cols)
    return accepted.unionByName(rejected)


def patch_mail_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every mail event with the winning field corrections applied."""
    return patch_records(
        read_table(spark, tables_dir, "mail_events"), read_table(spark, tables_dir, "mail_patches")
    )


def patch_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every correction with its outcome: applied, superseded, no event, bad value or unknown field."""
    return patch_outcomes(
        read_table(spark, tables_dir, "mail_events"), read_table(spark, tables_dir, "mail_patches")
    )


def put_field_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed input records with the constant field ``tal = 'cual'`` appended."""
    return put_field(read_table(spark, tables_dir, "mail_inputs"), "input", "tal", F.lit("cual"))


def pop_field_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed input records split into the value of ``day`` and the record without it."""
    return pop_field(read_table(spark, tables_dir, "mail_inputs"), "input", "day")


def drop_leading_job(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    """Typed input records without their first ``n`` fields."""
    return drop_leading(read_table(spark, tables_dir, "mail_inputs"), "input", n)


# Usable corrections: a known field and a null or parsable value (DuckDB dialect).
_USABLE_PATCH_SQL = """
  field IN ('status', 'email', 'reason', 'memberId', 'campaign', 'created', 'id', 'lang',
            'premium', 'visits', 'adId', 'monthly')
  AND (value IS NULL OR CASE field
        WHEN 'created' THEN regexp_matches(value, '^[+-]?[0-9]+$') AND TRY_CAST(value AS BIGINT) IS NOT NULL
        WHEN 'visits' THEN regexp_matches(value, '^[+-]?[0-9]+$') AND TRY_CAST(value AS INTEGER) IS NOT NULL
        WHEN 'adId' THEN regexp_matches(value, '^[+-]?[0-9]+$') AND TRY_CAST(value AS INTEGER) IS NOT NULL
        WHEN 'premium' THEN value IN ('true', 'false')
        WHEN 'monthly' THEN value IN ('true', 'false')
        ELSE true END)
"""

_WINNING_PATCHES_SQL = f"""
  SELECT id, field, patched_at, value FROM mail_patches WHERE {_USABLE_PATCH_SQL}
  QUALIFY row_number() OVER (PARTITION BY id, field ORDER BY patched_at DESC, value DESC NULLS LAST) = 1
"""

# Events with the winning correction of each (id, field) applied.
PATCH_MAIL_EVENTS_SQL = f"""
WITH w AS ({_WINNING_PATCHES_SQL}),
p AS (SELECT id,
        max(CASE WHEN field = 'status' THEN 1 END) AS has_status, max(CASE WHEN field = 'status' THEN value END) AS v_status,
        max(CASE WHEN field = 'email' THEN 1 END) AS has_email, max(CASE WHEN field = 'email' THEN value END) AS v_email,
        max(CASE WHEN field = 'reason' THEN 1 END) AS has_reason, max(CASE WHEN field = 'reason' THEN value END) AS v_reason,
        max(CASE WHEN field = 'memberId' THEN 1 END) AS has_memberId, max(CASE WHEN field = 'memberId' THEN value END) AS v_memberId,
        max(CASE WHEN field = 'campaign' THEN 1 END) AS has_campaign, max(CASE WHEN field = 'campaign' THEN value END) AS v_campaign,
        max(CASE WHEN field = 'created' THEN 1 END) AS has_created, max(CASE WHEN field = 'created' THEN value END) AS v_created,
        max(CASE WHEN field = 'id' THEN 1 END) AS has_id, max(CASE WHEN field = 'id' THEN value END) AS v_id,
        max(CASE WHEN field = 'lang' THEN 1 END) AS has_lang, max(CASE WHEN field = 'lang' THEN value END) AS v_lang,
        max(CASE WHEN field = 'premium' THEN 1 END) AS has_premium, max(CASE WHEN field = 'premium' THEN value END) AS v_premium,
        max(CASE WHEN field = 'visits' THEN 1 END) AS has_visits, max(CASE WHEN field = 'visits' THEN value END) AS v_visits,
        max(CASE WHEN field = 'adId' THEN 1 END) AS has_adId, max(CASE WHEN field = 'adId' THEN value END) AS v_adId,
        max(CASE WHEN field = 'monthly' THEN 1 END) AS has_monthly, max(CASE WHEN field = 'monthly' THEN value END) AS v_monthly
      FROM w GROUP BY id)
SELECT
  CASE WHEN has_status = 1 THEN v_status ELSE e.status END AS status,
  CASE WHEN has_email = 1 THEN v_email ELSE e.email END AS email,
  CASE WHEN has_reason = 1 THEN v_reason ELSE e.reason END AS reason,
  CASE WHEN has_memberId = 1 THEN v_memberId ELSE e.memberId END AS memberId,
  CASE WHEN has_campaign = 1 THEN v_campaign ELSE e.campaign END AS campaign,
  CASE WHEN has_created = 1 THEN CAST(v_created AS BIGINT) ELSE e.created END AS created,
  CASE WHEN has_id = 1 THEN v_id ELSE e.id END AS id,
  CASE WHEN has_lang = 1 THEN v_lang ELSE e.lang END AS lang,
  CASE WHEN has_premium = 1 THEN CAST(v_premium AS BOOLEAN) ELSE e.premium END AS premium,
  CASE WHEN has_visits = 1 THEN CAST(v_visits AS INTEGER) ELSE e.visits END AS visits,
  CASE WHEN has_adId = 1 THEN CAST(v_adId AS INTEGER) ELSE e.adId END AS adId,
  CASE WHEN has_monthly = 1 THEN CAST(v_monthly AS BOOLEAN) ELSE e.monthly END AS monthly,
  e.templateId, e.loaded_at
FROM mail_events e LEFT JOIN p ON e.id = p.id
"""

# Outcome of every correction row.
PATCH_AUDIT_SQL = f"""
WITH w AS ({_WINNING_PATCHES_SQL})
SELECT p.id, p.field, p.patched_at,
  CASE WHEN p.field NOT IN ('status', 'email', 'reason', 'memberId', 'campaign', 'created', 'id',
                            'lang', 'premium', 'visits', 'adId', 'monthly') THEN 'unknown_field'
       WHEN NOT (p.field IS NOT NULL AND {_USABLE_PATCH_SQL.replace('field', 'p.field').replace('value', 'p.value')}) THEN 'bad_value'
       WHEN NOT EXISTS (SELECT 1 FROM mail_events e WHERE e.id = p.id) THEN 'no_event'
       WHEN w.patched_at = p.patched_at AND w.value IS NOT DISTINCT FROM p.value THEN 'applied'
       ELSE 'superseded' END AS outcome
FROM mail_patches p LEFT JOIN w ON p.id = w.id AND p.field = w.field
"""
