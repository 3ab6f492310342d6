"""Bounces of sent mail: each member's recent history, and the chance that a mail bounces.

The model is a logistic regression on hashed fields (``FeatureHasher``), so campaigns and mail
domains of any number need no dictionary. Sends with equal inputs are counted into one weighted
row before the fit, which then grows with the number of different inputs, not of mails.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.functions.mail import email_domain, strip_space
from logtally.functions.time import DAY_MS
from logtally.operators.history import count_recent, recent_changes
from logtally.session import scratch_path
from logtally.sources.tables import read_table

# Bounced mails to the same member in the 30 days before each send.
MEMBER_BOUNCE_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT sendId, memberId, created, status FROM mail_sends)
SELECT sendId, memberId, created,
       CASE WHEN memberId IS NOT NULL AND created IS NOT NULL THEN
         count(*) FILTER (WHERE status = 'bounced') OVER (
           PARTITION BY memberId ORDER BY created RANGE BETWEEN 2592000000 PRECEDING AND 1 PRECEDING)
       END AS bounces
FROM s
"""

FIELD_INPUTS = ["f_campaign", "f_domain", "f_lang", "f_premium"]
HISTORY_INPUTS = ["f_bounces", "f_recent"]


def each_send_once(changes: DataFrame) -> DataFrame:
    """``changes`` without those of repeated rows, dealt out and sorted as their bounces are counted.

    Repeated rows are neighbours in that order, so they need no shuffle or sort of their own.
    """
    order = ["memberId", "piece", "created"]
    same = Window.partitionBy(*order, *[name for name in changes.columns if name not in order]).orderBy("created")
    dealt = changes.repartition("memberId", "piece")
    return dealt.withColumn("copy", F.row_number().over(same)).where("copy = 1").drop("copy")


def with_bounces(sends: DataFrame, days: dict[str, int]) -> DataFrame:
    """The different rows of ``sends`` plus, for each column and number in ``days``, the bounced mails to the same
    member in so many days before each send.

    Mails at the same time or later never count. Null without a member or send time.
    """
    spans = {out: count * DAY_MS for out, count in days.items()}
    changes = recent_changes(sends, "memberId", "created", F.col("status") == "bounced", spans)
    return count_recent(each_send_once(changes), "memberId", "created", spans).select(*sends.columns, *days)


def member_bounce_history(sends: DataFrame, days: int = 30) -> DataFrame:
    """Per send: member, time and the bounces of that member in the ``days`` before it.

    Repeated rows of a send count once.
    """
    return with_bounces(sends.select("sendId", "memberId", "created", "status"), {"bounces": days}).drop("status")


def bounce_inputs(sends: DataFrame) -> DataFrame:
    """Per send: ``sendId``, ``created``, the model's inputs and ``label`` (null: no outcome yet)."""
    fields = sends.select("sendId", "memberId", "email", "campaign", "created", "lang", "premium", "status")
    known = with_bounces(fields, {"month": 30, "recent": 5})
    unknown = F.lit("?")
    return known.select(
        "sendId",
        "created",
        F.coalesce(strip_space("campaign"), unknown).alias("f_campaign"),
        F.coalesce(email_domain("email"), unknown).alias("f_domain"),
        F.coalesce(F.lower(strip_space("lang")), unknown).alias("f_lang"),
        F.coalesce(F.col("premium").cast("string"), unknown).alias("f_premium"),
        F.log1p(F.coalesce("month", F.lit(0)).cast("double")).alias("f_bounces"),
        F.log1p(F.coalesce("recent", F.lit(0)).cast("double")).alias("f_recent"),
        (F.col("status") == "bounced").cast("double").alias("label"),
    )


def train_bounce_model(inputs: DataFrame, regularization: float = 0.05, max_iter: int = 50) -> PipelineModel:
    """Fit on the rows of ``bounce_inputs`` whose outcome is known; at least one is needed."""
    columns = [*FIELD_INPUTS, *HISTORY_INPUTS]
    rows = inputs.where(F.col("label").isNotNull()).groupBy(*columns, "label").agg(
        F.count(F.lit(1)).cast("double").alias("weight")
    )
    hasher = FeatureHasher(inputCols=columns, outputCol="features", numFeatures=1 << 18)
    fit = LogisticRegression(labelCol="label", weightCol="weight", regParam=regularization, maxIter=max_iter)
    return Pipeline(stages=[hasher, fit]).fit(rows)


def score_bounce_risk(model: PipelineModel, inputs: DataFrame) -> DataFrame:
    """Per send: ``sendId`` and ``score``, the chance that the mail bounces."""
    return model.transform(inputs).select("sendId", vector_to_array("probability")[1].alias("score"))


def bounce_risk_model(sends: DataFrame, learn_before: int | None = None) -> DataFrame:
    """Learn from sends before ``learn_before`` (epoch ms; all by default) and score every send.

    The inputs are stored, as both steps read them.
    """
    spark = sends.sparkSession
    stored = scratch_path(spark, "bounce_inputs")
    bounce_inputs(sends).write.parquet(stored)
    inputs = spark.read.parquet(stored)
    learning = inputs if learn_before is None else inputs.where(F.col("created") < learn_before)
    return score_bounce_risk(train_bounce_model(learning), inputs)


# Jobs over a tables folder.


def member_bounce_history_job(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """For each mail sent, the bounces of the same member in the 30 days before it."""
    return member_bounce_history(read_table(spark, tables_dir, "mail_sends"), days)


def bounce_risk_model_job(spark: SparkSession, tables_dir: str, learn_before: int | None = None) -> DataFrame:
    """The chance that each mail sent bounces, learned from earlier outcomes."""
    return bounce_risk_model(read_table(spark, tables_dir, "mail_sends"), learn_before)
