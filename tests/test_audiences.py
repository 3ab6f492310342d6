import datetime as dt

import pytest

from logtally.plans import audiences
from tests.helpers import assert_same_bag, duck_bag, spark_bag

EVENTS = "id string, memberId string, campaign string, status string, created long, loaded_at timestamp"


@pytest.mark.parametrize("job, sql", [
    (audiences.campaign_open_delays_job, audiences.CAMPAIGN_OPEN_DELAYS_SQL),
    (audiences.member_retention_cohorts_job, audiences.MEMBER_RETENTION_COHORTS_SQL),
    (audiences.campaign_audience_overlap_job, audiences.CAMPAIGN_AUDIENCE_OVERLAP_SQL),
])
def test_matches_sql(spark, tables, job, sql):
    assert_same_bag(spark_bag(job(spark, tables)), duck_bag(sql, tables))


def events(spark, rows):
    """Mail events made up for the test, from (member, campaign, status, time)."""
    return spark.createDataFrame([(str(i), *row, dt.datetime(2026, 1, 5)) for i, row in enumerate(rows)], EVENTS)


def test_opens_are_credited_across_days(spark):
    day = audiences.DAY_MS
    rows = [
        ("m", "c", "opened", 5), ("m", "c", "sent", 10), ("m", "c", "opened", 10), ("m", "c", "opened", 9 * day),
        ("m", "c", "sent", 9 * day + 1), ("m", "other", "opened", 20), ("n", "c", "opened", 20), (None, "c", "opened", 20),
    ]
    got = {r.campaign: tuple(r)[1:] for r in audiences.campaign_open_delays(events(spark, rows)).collect()}
    assert got == {"c": (4, 2, (9 * day - 10) // 2), "other": (1, 0, None)}


def test_weeks_start_on_monday_also_before_1970(spark):
    monday = -audiences.MONDAY_OFFSET_MS
    rows = [("m", "c", "opened", monday - 1), ("m", "c", "clicked", monday), ("n", "c", "opened", monday - 2), ("n", "c", "sent", monday)]
    got = spark_bag(audiences.member_retention_cohorts(events(spark, rows)))
    assert set(got) == {(monday - audiences.WEEK_MS, 0, 2, 1.0), (monday - audiences.WEEK_MS, 1, 1, 0.5)}


def test_overlap_of_audiences(spark):
    rows = [("m", "a", "sent", 1), ("m", "b", "sent", 1), ("m", "b", "sent", 2), ("n", "a", "sent", 1), ("o", "b", None, None), ("p", "c", "sent", 1)]
    assert set(spark_bag(audiences.campaign_audience_overlap(events(spark, rows)))) == {("a", "b", 1, round(1 / 3, 9))}
