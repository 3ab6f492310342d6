"""The history of each member's address, language and premium flag, kept current as the mail log is loaded."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from logtally.operators.joins import stored_side
from logtally.operators.running import previous_row

PROFILE = ["email", "lang", "premium"]
_SEEN = "memberId string, created long, row struct<id: string, loaded_at: timestamp, email: string, lang: string, premium: boolean>"
_HISTORY = "memberId string, email string, lang string, premium boolean, valid_from long, valid_to long"

# Versions of each member's profile, from the whole log at once.
MEMBER_HISTORY_SQL = """
WITH k AS (SELECT *, {'e': email, 'l': lang, 'p': premium} AS profile FROM mail_events
           WHERE memberId IS NOT NULL AND created IS NOT NULL AND email IS NOT NULL AND lang IS NOT NULL AND premium IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY memberId, created ORDER BY id, loaded_at) = 1),
p AS (SELECT *, lag(profile) OVER (PARTITION BY memberId ORDER BY created) AS before FROM k)
SELECT memberId, email, lang, premium, created AS valid_from,
       lead(created) OVER (PARTITION BY memberId ORDER BY created) AS valid_to
FROM p WHERE before IS NULL OR before <> profile
"""


def profile_versions(seen: DataFrame) -> DataFrame:
    """Versions of each member's profile from ``seen(memberId, created, row)``, one row per member and time.

    A version starts at a member's first row and wherever a value differs from the row before; it ends where the next starts.
    """
    rows = seen.select("memberId", "created", *[F.col(f"row.{c}").alias(c) for c in PROFILE])
    same = F.struct("memberId", *PROFILE)
    changed = previous_row(rows, [F.col("memberId"), F.col("created")], same, "before").where(
        F.col("before").isNull() | (F.col("before") != same)
    )
    # In the opposite order of time, the row before is the next version.
    back = [F.col("memberId"), F.bitwise_not(F.col("created"))]
    followed = previous_row(changed.drop("before"), back, F.struct("memberId", "created"), "next")
    ends = F.when(F.col("next.memberId") == F.col("memberId"), F.col("next.created"))
    return followed.select("memberId", *PROFILE, F.col("created").alias("valid_from"), ends.alias("valid_to"))


def _applied(spark: SparkSession, table: str) -> list:
    """``version``, ``batch`` and ``folder`` of every finished merge."""
    try:
        return spark.read.schema("version long, batch string, folder string").parquet(f"{table}/applied").collect()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return []


def merge_member_history(spark: SparkSession, table: str, events: DataFrame, batch: str) -> bool:
    """Merge one loaded batch of mail events into the history under ``table``; returns whether it was applied.

    Of a member's rows with the same time, the one with the least id, then the earliest load, counts. Rows without a member,
    time, address, language or flag are left out. An event that comes late can split a version, so the table also keeps
    what was seen at each time. A merge writes what the batch saw and the new history of the members in it, to a folder of
    its own; nothing is rewritten. It then lists the folder under ``applied``, and only listed folders count: a merge that
    died before is done again, and a batch whose id is listed is skipped. One merge may run at a time.
    """
    applied = _applied(spark, table)
    if any(merge.batch == batch for merge in applied):
        return False
    version, name = len(applied) + 1, uuid.uuid4().hex
    folder = f"{table}/merges/{name}"
    row = F.min(F.struct("id", "loaded_at", *PROFILE)).alias("row")
    events.dropna(subset=["memberId", "created", *PROFILE]).groupBy("memberId", "created").agg(row).write.parquet(f"{folder}/seen")
    seen = spark.read.schema(_SEEN).parquet(f"{folder}/seen")
    if applied:
        members = stored_side(seen.select("memberId").distinct(), "merged-members")
        before = spark.read.schema(_SEEN).parquet(*[f"{table}/merges/{merge.folder}/seen" for merge in applied])
        seen = before.join(members, "memberId", "left_semi").unionByName(seen).groupBy("memberId", "created").agg(F.min("row").alias("row"))
    profile_versions(seen).withColumn("version", F.lit(version).cast("long")).write.parquet(f"{folder}/history")
    listed = spark.createDataFrame([(version, batch, name)], "version long, batch string, folder string")
    listed.coalesce(1).write.mode("append").parquet(f"{table}/applied")
    return True


def read_member_history(spark: SparkSession, table: str) -> DataFrame:
    """The current history: each member's versions as the last merge that saw the member left them."""
    folders = [f"{table}/merges/{merge.folder}/history" for merge in _applied(spark, table)]
    if not folders:
        return spark.createDataFrame([], _HISTORY)
    history = spark.read.schema(f"{_HISTORY}, version long").parquet(*folders)
    newest = history.groupBy("memberId").agg(F.max("version").alias("version"))
    return history.join(newest, ["memberId", "version"], "left_semi").drop("version")
