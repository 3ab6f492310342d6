"""What members do after a mail: how long it stays unopened, and how long they stay with their mail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.functions.time import DAY_MS, HOUR_MS, day_bucket
from logtally.operators.dedup import first_loaded
from logtally.operators.history import latest_so_far
from logtally.operators.joins import stored_side
from logtally.sources.tables import read_table

#: A member who does nothing for so long has ended the session.
QUIET_MS = 30 * 60_000
#: Share of journeys that a path must have to be listed.
MIN_PATH_SHARE = 0.002

# Share of sends still unopened after each hour; sends without an open are followed up to the end of the log.
OPEN_TIME_CURVE_SQL = """
WITH l AS (SELECT epoch_us(max(loaded_at)) // 1000 AS ends FROM mail_events),
k AS (SELECT DISTINCT memberId, campaign, status, created, ends FROM mail_events, l
      WHERE memberId IS NOT NULL AND campaign IS NOT NULL AND created <= ends),
o AS (SELECT *, min(created) FILTER (WHERE status = 'opened') OVER (
               PARTITION BY memberId, campaign ORDER BY created
               RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS opened_at FROM k),
h AS (SELECT (coalesce(opened_at, ends) - created) // 3600000 AS hour, count(*) AS n, count(opened_at) AS opened
      FROM o WHERE status = 'sent' GROUP BY ALL),
r AS (SELECT hour, CAST(sum(n) OVER (ORDER BY hour DESC) AS BIGINT) AS at_risk, opened FROM h)
SELECT hour, at_risk, opened, product(1 - opened / at_risk) OVER (ORDER BY hour) AS unopened FROM r WHERE opened > 0
"""

# A member's opens and clicks, in sessions that 30 quiet minutes separate.
MEMBER_SESSIONS_SQL = """
WITH e AS (SELECT memberId, campaign, status, created FROM mail_events
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at) = 1),
k AS (SELECT memberId, campaign, created,
             created - lag(created) OVER (PARTITION BY memberId ORDER BY created) AS quiet FROM e
      WHERE status IN ('opened', 'clicked') AND memberId IS NOT NULL AND created IS NOT NULL),
s AS (SELECT *, count(*) FILTER (WHERE quiet IS NULL OR quiet >= 1800000) OVER (
               PARTITION BY memberId ORDER BY created) AS session FROM k)
SELECT memberId, min(created) AS started_at, max(created) AS ended_at, count(*) AS events,
       count(DISTINCT campaign) AS campaigns
FROM s GROUP BY memberId, session
"""


def open_time_curve(events: DataFrame) -> DataFrame:
    """Share of sends still unopened after each hour in which one was opened (Kaplan-Meier estimate).

    A send is opened by the first open of the same member and campaign at or after it. One without an
    open is followed until the log ends, which is the latest load time, and then leaves the sends ``at_risk``:
    mail sent just before the end is unfinished, not unopened. Rows without a member, a campaign or a time, or
    with a time after the end, are left out. A log without sends that were opened gives no rows.
    """
    ends = events.agg(F.unix_millis(F.max("loaded_at"))).first()[0]
    keys = ["memberId", "campaign"]
    # Backwards in time, the next open is the latest one so far.
    back = -F.col("created")
    times = (
        events.where(F.col("status").isin("sent", "opened") & (F.col("created") <= F.lit(ends)))
        .dropna(subset=keys)
        .groupBy(*keys, back.alias("back"))
        .agg(F.bool_or(F.col("status") == "sent").alias("sent"), F.max(F.when(F.col("status") == "opened", back)).alias("opened"))
    )
    followed = latest_so_far(times, keys, "back", "opened").where("sent")
    wait = F.coalesce(-F.col("opened"), F.lit(ends)) + F.col("back")
    hours = (
        followed.groupBy(((wait - F.pmod(wait, F.lit(HOUR_MS))) / HOUR_MS).cast("long").alias("hour"))
        .agg(F.count("*").alias("n"), F.count("opened").alias("opened"))
    )
    # One row per hour of the log is left, however many sends it has.
    at_risk = hours.select("hour", F.sum("n").over(Window.orderBy(F.desc("hour"))).alias("at_risk"), "opened")
    left = F.product(1 - F.col("opened") / F.col("at_risk")).over(Window.orderBy("hour"))
    return at_risk.where("opened > 0").withColumn("unopened", left)


def member_sessions(events: DataFrame, quiet_ms: int = QUIET_MS) -> DataFrame:
    """Sessions of opens and clicks of each member: first and last time, events and distinct campaigns.

    A session ends before the first event that comes ``quiet_ms`` or more after the one before, and may be of any length.
    Each event id counts once, by its first-loaded copy. A member's time line is worked on in days, so one very
    busy member is spread over many tasks.
    """
    fields = ["memberId", "campaign", "created"]
    counts = F.col("status").isin("opened", "clicked") & F.col("memberId").isNotNull() & F.col("created").isNotNull()
    # Any row can be the first copy of its id, but only opens and clicks need to carry their fields to it.
    copies = events.select("id", "loaded_at", *[F.when(counts, F.col(name)).alias(name) for name in fields])
    rows = first_loaded(copies, columns=fields).dropna(subset=["memberId", "created"])

    # Each day also sees the events shortly before it, as its first ones may go on with their session.
    created, day = F.col("created"), F.col("day")
    days = F.sequence(day_bucket(created), day_bucket(created + quiet_ms), F.lit(DAY_MS).cast("long"))
    of_day = Window.partitionBy("memberId", "day")
    # The campaign settles the order of equal times. As all steps below then need it, they share one shuffle by day.
    so_far = of_day.orderBy("created", "campaign")
    quiet = F.col("before").isNull() | (created - F.col("before") >= quiet_ms)
    parts = (
        rows.select(*fields, F.explode(days).alias("day"))
        .withColumn("before", F.lag("created").over(so_far))
        .withColumn("start", F.when(quiet & (created >= day), created))
        .select(*fields, "day", F.max("start").over(so_far).alias("started_at"), F.max("created").over(of_day).alias("last"))
        .where(created >= day)
    )
    # Most days begin and end quietly. Only the others need to know which session was under way before them.
    crossing = F.col("started_at").isNull() | (day + DAY_MS - F.col("last") < quiet_ms)
    within, across = (parts.where(found).select(*fields, "started_at") for found in (~crossing, crossing))
    return (
        within.unionByName(latest_so_far(across, ["memberId"], "created", "started_at")).groupBy("memberId", "started_at")
        .agg(F.max("created").alias("ended_at"), F.count("*").alias("events"), F.count_distinct("campaign").alias("campaigns"))
    )


def status_paths(events: DataFrame, min_share: float = MIN_PATH_SHARE) -> DataFrame:
    """Orders of statuses that at least ``min_share`` of all journeys follow, with the journeys that do.

    A journey is what happens between a member and a campaign. It follows a path if it has the path's statuses at
    increasing times, whatever lies between them. Rows without a member, campaign, status or time are left out.

    Paths grow by one status at a time, and only from paths that are frequent themselves. Of each
    journey and path, the earliest time at which the path is complete is kept: whatever can follow
    it must come later. So no journey is ever collected, and a very long one is joined in parts.
    """
    journey = ["memberId", "campaign"]
    rows = stored_side(events.select(*journey, "status", "created").dropna().distinct(), "journeys")
    journeys = rows.select(*journey).distinct().count()
    found = events.sparkSession.createDataFrame([], "path array<string>, journeys long, share double")
    ends = rows.groupBy(*journey, F.array("status").alias("path")).agg(F.min("created").alias("end"))
    while True:
        ends = stored_side(ends, "path-ends")
        counts = ends.groupBy("path").agg(F.count("*").alias("journeys")).withColumn("share", F.col("journeys") / journeys)
        frequent = stored_side(counts.where(F.col("share") >= min_share), "frequent-paths")
        if frequent.isEmpty():
            return found
        found = found.unionByName(frequent)
        ends = (
            ends.join(frequent, "path", "left_semi").join(rows, journey).where(F.col("created") > F.col("end"))
            .groupBy(*journey, F.array_append("path", F.col("status")).alias("path")).agg(F.min("created").alias("end"))
        )


# Jobs over a tables folder.


def open_time_curve_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of mails still unopened after each hour."""
    return open_time_curve(read_table(spark, tables_dir, "mail_events"))


def member_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opens and clicks of each member, in sessions that 30 quiet minutes separate."""
    return member_sessions(read_table(spark, tables_dir, "mail_events"))


def status_paths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders of statuses that members frequently go through within one campaign."""
    return status_paths(read_table(spark, tables_dir, "mail_events"))
