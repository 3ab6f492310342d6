from collections import Counter

import pytest
from pyspark.sql import functions as F

from logtally.plans import model
from tests.helpers import assert_same_bag, duck_bag, spark_bag

#: 2026-04-01 UTC.
LEARN_BEFORE = 1_775_001_600_000
SENDS = "sendId long, memberId string, email string, campaign string, created long, lang string, premium boolean, status string"


def ranked_right(rows, column):
    """Share of (bounced, not bounced) pairs that ``column`` ranks rightly, ties counting half."""
    rows = sorted((r[column], r.label) for r in rows)
    bounced = sum(label for _, label in rows)
    right = below = start = 0
    while start < len(rows):
        end = start
        while end < len(rows) and rows[end][0] == rows[start][0]:
            end += 1
        hits = sum(label for _, label in rows[start:end])
        misses = end - start - hits
        right += hits * (below + misses / 2)
        below += misses
        start = end
    return right / (bounced * (len(rows) - bounced))


def test_bounce_history_matches_sql(spark, tables):
    assert_same_bag(spark_bag(model.member_bounce_history_job(spark, tables)), duck_bag(model.MEMBER_BOUNCE_HISTORY_SQL, tables))


def test_bounce_history_counts_the_days_before_only(spark):
    day = model.DAY_MS
    # Sends made up for the test: number, time and outcome of mails to one member.
    sends = [(1, 0, "bounced"), (1, 0, "bounced"), (2, 0, "delivered"), (3, 1, "bounced"), (4, 30 * day, "bounced"),
             (5, 30 * day + 1, None), (6, 30 * day + 2, None), (7, -5, "bounced"), (8, None, "bounced")]
    df = spark.createDataFrame([(n, "m", None, None, at, None, None, s) for n, at, s in sends], SENDS)
    got = {r.sendId: r.bounces for r in model.member_bounce_history(df).collect()}
    assert got == {1: 1, 2: 1, 3: 2, 4: 2, 5: 2, 6: 1, 7: 0, 8: None}


def test_bounces_of_two_spans_are_counted_in_few_shuffles(spark, data_root):
    sends = spark.read.parquet(f"{data_root}/sf0.001/mail_sends.parquet").select("sendId", "memberId", "created", "status").distinct()
    both = model.with_bounces(sends, {"month": 30, "recent": 5})
    month, recent = (model.with_bounces(sends, {"bounces": days}) for days in (30, 5))
    assert spark_bag(both.drop("recent")) == spark_bag(month.withColumnRenamed("bounces", "month"))
    assert spark_bag(both.drop("month")) == spark_bag(recent.withColumnRenamed("bounces", "recent"))

    full = spark.read.parquet(f"{data_root}/sf0.001/mail_sends.parquet")
    plan = model.bounce_inputs(full)._jdf.queryExecution().executedPlan().toString()
    # Both spans share their shuffles.
    assert plan.count("Exchange hashpartitioning") <= 3


def test_bounce_history_reads_and_shuffles_the_sends_once(spark, tables):
    plan = model.member_bounce_history_job(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == plan.count("Exchange hashpartitioning") == 1
    # Repeats are found in the order in which bounces are counted.
    assert plan.count("Sort [") == 1


def test_bounce_history_of_odd_rows(spark):
    day = model.DAY_MS
    # Sends made up for the test: without member, time or outcome, repeated, and with one number for different mails.
    sends = [(1, "m", 0, "bounced"), (1, "m", 0, "bounced"), (1, "m", 0, None), (1, "m", 9 * day, "bounced"), (2, None, 0, "bounced"),
             (3, None, day, "sent"), (4, "m", None, "bounced"), (5, None, None, "bounced"), (6, "M", day, "sent"), (None, "m", 10 * day, "sent"),
             (7, "m", day, "bounced "), (8, "m", 2 * day, "bounced"), (9, "m", 2 * day, "bounced"), (9, "m", 39 * day, None),
             (10, "r", 0, "bounced"), (10, "r", day, "bounced"), (11, "r", 20 * day, None), (11, "r", 30 * day + 1, None)]
    df = spark.createDataFrame([(n, m, None, None, at, None, None, s) for n, m, at, s in sends], SENDS)

    def bounces(member, at):
        if member is not None and at is not None:
            return sum(m == member and s == "bounced" and t is not None and at - 30 * day <= t < at for _, m, t, s in set(sends))

    expected = Counter((n, m, at, bounces(m, at)) for n, m, at, _ in set(sends))
    assert Counter(tuple(r) for r in model.member_bounce_history(df).collect()) == expected
    assert model.member_bounce_history(df.where("false")).count() == 0


def test_bounces_of_two_spans_match_a_plain_count(spark):
    day = model.DAY_MS
    # Sends made up for the test, on both sides of the ends of both spans.
    times = [0, 1, 5 * day - 1, 5 * day, 5 * day + 1, 29 * day, 30 * day - 1, 30 * day, 30 * day + 1, 34 * day, 61 * day, -3, -30 * day]
    sends = [(n, at, "bounced" if n % 3 else "delivered") for n, at in enumerate(times + times[::2])]
    df = spark.createDataFrame([(n, "m", None, None, at, None, None, s) for n, at, s in sends], SENDS)

    def plain(at, days):
        return sum(s == "bounced" and at - days * day <= t < at for _, t, s in sends)

    got = {r.sendId: (r.month, r.recent) for r in model.with_bounces(df, {"month": 30, "recent": 5}).collect()}
    assert got == {n: (plain(at, 30), plain(at, 5)) for n, at, _ in sends}


def test_model_is_calibrated_and_ranks_later_sends(spark, data_root):
    sends = spark.read.parquet(f"{data_root}/sf0.01/mail_sends.parquet")
    scores = model.bounce_risk_model(sends, LEARN_BEFORE)
    once = sends.select("sendId", "created", "status").distinct()
    assert scores.count() == once.count()
    assert scores.where(F.col("score").between(0, 1)).count() == once.count()
    known = (
        once.where(F.col("status").isNotNull() & F.col("created").isNotNull())
        .join(scores, "sendId")
        .join(model.member_bounce_history(sends).select("sendId", F.coalesce("bounces", F.lit(0)).alias("bounces")), "sendId")
        .select("created", "score", "bounces", (F.col("status") == "bounced").cast("int").alias("label"))
        .collect()
    )
    learned = [r for r in known if r.created < LEARN_BEFORE]
    later = [r for r in known if r.created >= LEARN_BEFORE]
    assert sum(r.score - r.label for r in learned) / len(learned) == pytest.approx(0, abs=0.01)
    assert ranked_right(later, "score") >= ranked_right(later, "bounces") - 0.01


def test_a_score_does_not_depend_on_the_outcome_of_its_own_send(spark, data_root):
    sends = spark.read.parquet(f"{data_root}/sf0.001/mail_sends.parquet")
    fitted = model.train_bounce_model(model.bounce_inputs(sends))
    last = sends.agg(F.max("created")).first()[0]
    changed = sends.withColumn("status", F.when(F.col("created") == last, "bounced").otherwise(F.col("status")))
    before, after = (spark_bag(model.score_bounce_risk(fitted, model.bounce_inputs(s))) for s in (sends, changed))
    assert before == after
