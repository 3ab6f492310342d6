"""Open times, sessions and status paths of members."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from logtally.plans import journeys
from logtally.schemas import MAIL_LOG_SCHEMA
from tests.helpers import assert_same_bag, duck_bag, spark_bag


@pytest.mark.parametrize("job, sql", [
    (journeys.open_time_curve_job, journeys.OPEN_TIME_CURVE_SQL),
    (journeys.member_sessions_job, journeys.MEMBER_SESSIONS_SQL),
])
def test_jobs_equal_sql(spark, tables, job, sql):
    assert_same_bag(spark_bag(job(spark, tables)), duck_bag(sql, tables))


def events(spark, rows):
    """``(id, member, campaign, status, created, loaded)``, times in minutes, as mail events."""
    given = spark.createDataFrame(rows, "id string, memberId string, campaign string, status string, created long, loaded long")
    minutes = given.withColumn("created", F.col("created") * 60_000).withColumn("loaded_at", F.timestamp_seconds(F.col("loaded") * 60))
    return minutes.select(*[F.col(f.name) if f.name in minutes.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in MAIL_LOG_SCHEMA])


def test_unfinished_sends_are_not_unopened(spark):
    rows = [("1", "a", "x", "sent", 0, 0), ("2", "a", "x", "opened", 90, 90), ("3", "b", "x", "sent", 0, 0), ("4", "c", "x", "sent", 570, 600)]
    # The send half an hour before the end is no longer followed when the first one is opened.
    assert [tuple(r) for r in journeys.open_time_curve(events(spark, rows)).collect()] == [(1, 2, 1, 0.5)]
    assert journeys.open_time_curve(events(spark, rows).where("false")).count() == 0


def test_sessions_end_after_quiet_time_and_may_cross_midnight(spark):
    at = [0, 29, 59, 1425, 1445, 1474]
    rows = [(str(t), "a", "x" if t % 2 else "y", "opened", t, t) for t in at] + [("0", "a", "z", "clicked", 500, 900)]
    got = sorted(tuple(r) for r in journeys.member_sessions(events(spark, rows)).collect())
    minute = 60_000
    assert got == [("a", 0, 29 * minute, 2, 2), ("a", 59 * minute, 59 * minute, 1, 1), ("a", 1425 * minute, 1474 * minute, 3, 2)]


def plain_sessions(rows, quiet):
    """Sessions of ``(id, member, campaign, status, created, loaded)`` by going through each member's time line."""
    first = {}
    for row in sorted(rows, key=lambda r: r[5]):
        first.setdefault(row[0], row)
    lines = {}
    for _, member, campaign, status, created, _ in first.values():
        if member is not None and created is not None and status in ("opened", "clicked"):
            lines.setdefault(member, []).append((created, campaign))
    found = []
    for member, line in lines.items():
        line.sort(key=lambda e: e[0])
        starts = [i for i, (at, _) in enumerate(line) if i == 0 or at - line[i - 1][0] >= quiet]
        for start, end in zip(starts, [*starts[1:], len(line)], strict=True):
            part = line[start:end]
            found.append((member, part[0][0] * 60_000, part[-1][0] * 60_000, len(part), len({c for _, c in part} - {None})))
    return sorted(found)


@pytest.mark.parametrize("quiet", [30, 2000])
def test_sessions_equal_a_walk_along_each_time_line(spark, quiet):
    rng = random.Random(3)
    day = 1440
    # Made up for the test: members who are active now and then, around midnight, or without a pause for days.
    times = [("a", rng.randrange(-3 * day, 9 * day)) for _ in range(300)]
    times += [("b", rng.randrange(5) * day + rng.randrange(-45, 45)) for _ in range(60)]
    times += [("c", t) for t in range(-day, 4 * day, 29)] + [("c", t) for t in (5 * day - 30, 5 * day, 6 * day - 29, 6 * day)]
    rows = [(str(i), m, rng.choice(["x", "y", "z", None]), rng.choice(["opened", "clicked"]), t, i) for i, (m, t) in enumerate(times)]
    # Later copies never count, whether they or the first ones are opens; nor do rows without a member or a time.
    rows += [(i, "a", "w", "opened", 1, 9000) for i in ("0", "1")] + [("s", "a", "x", "sent", 7, 1), ("s", "a", "x", "opened", 7, 2)]
    rows += [("n", None, "x", "opened", 7, 1), ("n", "a", "x", "opened", 7, 2), ("t", "a", "x", "clicked", None, 1), ("u", "a", "x", None, 7, 1)]
    rows += rows[::7]
    got = journeys.member_sessions(events(spark, rows), quiet * 60_000).collect()
    assert sorted(tuple(r) for r in got) == plain_sessions(rows, quiet)


def test_sessions_of_no_events(spark):
    assert journeys.member_sessions(events(spark, [("1", "a", "x", "sent", 0, 0)])).count() == 0


def test_sessions_shuffle_the_log_once_by_id_and_once_by_day(spark, tables):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = journeys.member_sessions_job(spark, tables)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "ReusedExchange" not in line]
    assert sum("hashpartitioning(id#" in line for line in shuffles) == 1
    # By day, three for the few days that go on with an earlier session, and two to count events and campaigns.
    assert len(shuffles) <= 7


def test_status_paths_equal_plain_counting(spark):
    rng = random.Random(5)
    rows = [(str(i), rng.choice("abcdef"), rng.choice("xy"), rng.choice(["sent", "opened", "clicked"]), rng.randrange(8), 1) for i in range(50)]
    rows += [*rows[:9], ("n", None, "x", "sent", 1, 1), ("n", "a", "x", None, 1, 1)]
    times = {}
    for _, member, campaign, status, created, _ in rows:
        if member and status:
            times.setdefault((member, campaign), set()).add((created, status))
    follows = Counter()
    for journey in times.values():
        chosen = (c for n in range(1, len(journey) + 1) for c in combinations(sorted(journey), n))
        follows.update({tuple(s for _, s in c) for c in chosen if all(a[0] < b[0] for a, b in zip(c, c[1:], strict=False))})
    want = {path: (n, n / len(times)) for path, n in follows.items() if n / len(times) >= 0.25}
    got = journeys.status_paths(events(spark, rows), 0.25).collect()
    assert len(got) == len(want) and {tuple(r.path): (r.journeys, r.share) for r in got} == want
    assert journeys.status_paths(events(spark, rows).where("false")).count() == 0
