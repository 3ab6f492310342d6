"""How campaign audiences behave over time: open delays, weekly retention and shared members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.functions.time import DAY_MS, time_bucket
from logtally.operators.dedup import first_loaded
from logtally.operators.history import latest_so_far
from logtally.sources.tables import read_table

WEEK_MS = 7 * DAY_MS
#: 1970-01-01 was a Thursday, three days after a Monday.
MONDAY_OFFSET_MS = 3 * DAY_MS

# Opens, opens with a send before them, and the mean delay between the two, per campaign.
CAMPAIGN_OPEN_DELAYS_SQL = """
WITH e AS (SELECT memberId, campaign, status, created FROM mail_events
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at) = 1),
k AS (SELECT * FROM e WHERE memberId IS NOT NULL AND campaign IS NOT NULL AND created IS NOT NULL),
d AS (SELECT campaign, status, created - max(created) FILTER (WHERE status = 'sent') OVER (
               PARTITION BY memberId, campaign ORDER BY created
               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS delay FROM k)
SELECT campaign, count(*) AS opens, count(delay) AS credited,
       CAST(sum(delay::HUGEINT) // nullif(count(delay), 0) AS BIGINT) AS mean_delay_ms
FROM d WHERE status = 'opened' GROUP BY campaign
"""

# Members active again in each week after the week of their first open or click.
MEMBER_RETENTION_COHORTS_SQL = """
WITH w AS (SELECT DISTINCT memberId,
             created - (((created + 259200000) % 604800000) + 604800000) % 604800000 AS week
           FROM mail_events
           WHERE status IN ('opened', 'clicked') AND memberId IS NOT NULL AND created IS NOT NULL),
c AS (SELECT memberId, week, min(week) OVER (PARTITION BY memberId) AS cohort_week FROM w),
n AS (SELECT cohort_week, (week - cohort_week) // 604800000 AS weeks_later, count(*) AS members
      FROM c GROUP BY ALL)
SELECT cohort_week, weeks_later, members,
       members / max(members) FILTER (WHERE weeks_later = 0) OVER (PARTITION BY cohort_week) AS share
FROM n
"""

# Members that two campaigns share, and their part of both audiences.
CAMPAIGN_AUDIENCE_OVERLAP_SQL = """
WITH m AS (SELECT DISTINCT campaign, memberId FROM mail_events
           WHERE campaign IS NOT NULL AND memberId IS NOT NULL),
s AS (SELECT campaign, count(*) AS size FROM m GROUP BY campaign),
p AS (SELECT a.campaign AS campaign_a, b.campaign AS campaign_b, count(*) AS shared
      FROM m a JOIN m b ON a.memberId = b.memberId AND a.campaign < b.campaign GROUP BY ALL)
SELECT campaign_a, campaign_b, shared, shared / (sa.size + sb.size - shared) AS overlap
FROM p JOIN s sa ON sa.campaign = campaign_a JOIN s sb ON sb.campaign = campaign_b
"""


def campaign_open_delays(events: DataFrame) -> DataFrame:
    """Per campaign with opens: opens, those credited to an earlier send, and the mean delay.

    An open is credited to the latest send to the same member in the same campaign at or before
    it; several opens may share a send. Each event id counts once, by its first-loaded copy. The
    mean is exact, cut to whole milliseconds, and null when no open is credited.
    """
    keys = ["memberId", "campaign"]
    once = first_loaded(events, columns=[*keys, "status", "created"])
    times = (
        once.where(F.col("status").isin("sent", "opened"))
        .dropna(subset=[*keys, "created"])
        .groupBy(*keys, "created")
        .agg(
            F.count_if(F.col("status") == "opened").alias("opens"),
            F.max(F.when(F.col("status") == "sent", F.col("created"))).alias("sent_at"),
        )
    )
    opened = latest_so_far(times, keys, "created", "sent_at").where(F.col("opens") > 0)
    delay = (F.col("created") - F.col("sent_at")).cast("decimal(19,0)") * F.col("opens")
    totals = opened.groupBy("campaign").agg(
        F.sum("opens").alias("opens"),
        F.coalesce(F.sum(F.when(F.col("sent_at").isNotNull(), F.col("opens"))), F.lit(0)).alias("credited"),
        F.sum(delay).alias("delays"),
    )
    return totals.select("campaign", "opens", "credited", F.expr("delays div nullif(credited, 0)").alias("mean_delay_ms"))


def member_retention_cohorts(events: DataFrame) -> DataFrame:
    """Per week of a member's first open or click and weeks after it: members active, and their share.

    Weeks start on Monday, 00:00 UTC. Events become one row per member and week before anything
    is compared, so a member's rows are bounded by the weeks of the log.
    """
    active = events.where(F.col("status").isin("opened", "clicked")).dropna(subset=["memberId", "created"])
    week = time_bucket(F.col("created") + MONDAY_OFFSET_MS, WEEK_MS) - MONDAY_OFFSET_MS
    weeks = active.select("memberId", week.alias("week")).distinct()
    first = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("memberId")))
    later = F.expr(f"(week - cohort_week) div {WEEK_MS}")
    counts = first.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("members"))
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("members"))).over(Window.partitionBy("cohort_week"))
    return counts.select("cohort_week", "weeks_later", "members", (F.col("members") / size).alias("share"))


def campaign_audience_overlap(events: DataFrame) -> DataFrame:
    """For every two campaigns with a common member: members shared, and their part of both audiences.

    Members of exactly the same campaigns are counted together first, so pairs are formed once
    per set of campaigns, not once per member. A set is at most as long as the list of campaigns.
    """
    sets = (
        events.dropna(subset=["campaign", "memberId"])
        .groupBy("memberId")
        .agg(F.array_sort(F.collect_set("campaign")).alias("campaigns"))
        .groupBy("campaigns")
        .agg(F.count(F.lit(1)).alias("members"))
    )
    firsts = sets.select("members", "campaigns", F.posexplode("campaigns").alias("pos", "campaign_a"))
    partners = F.slice("campaigns", F.col("pos") + 1, F.size("campaigns"))
    pairs = (
        firsts.select("members", "campaign_a", F.explode(partners).alias("campaign_b"))
        .groupBy("campaign_a", "campaign_b")
        .agg(F.sum("members").alias("shared"))
    )
    # A campaign paired with itself gives the size of its audience.
    sizes = pairs.where(F.col("campaign_a") == F.col("campaign_b"))
    size_a = sizes.select("campaign_a", F.col("shared").alias("size_a"))
    size_b = sizes.select("campaign_b", F.col("shared").alias("size_b"))
    either = F.col("size_a") + F.col("size_b") - F.col("shared")
    return (
        pairs.where(F.col("campaign_a") != F.col("campaign_b"))
        .join(size_a, "campaign_a")
        .join(size_b, "campaign_b")
        .select("campaign_a", "campaign_b", "shared", (F.col("shared") / either).alias("overlap"))
    )


# Jobs over a tables folder.


def campaign_open_delays_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaign: opens, opens credited to an earlier send, and the mean delay."""
    return campaign_open_delays(read_table(spark, tables_dir, "mail_events"))


def member_retention_cohorts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members by the week of their first open or click, and how many return in later weeks."""
    return member_retention_cohorts(read_table(spark, tables_dir, "mail_events"))


def campaign_audience_overlap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every two campaigns, the members they share."""
    return campaign_audience_overlap(read_table(spark, tables_dir, "mail_events"))
