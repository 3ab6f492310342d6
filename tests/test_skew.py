"""Hot keys: one id, member or campaign holding a third of all rows."""

import contextlib
import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logtally.operators.dedup import duplicate_ids, first_loaded
from logtally.operators.quality import patch_records
from logtally.plans import reports
from logtally.schemas import MAIL_LOG_SCHEMA

T0 = dt.datetime(2026, 1, 5)


@pytest.fixture(scope="module")
def hot_rows():
    """Mail events made up for the test: a third belong to one id, member and campaign."""
    rnd = random.Random(9)
    rows = []
    for i in range(9000):
        hot = i % 3 == 0
        rows.append((
            rnd.choice(["sent", "opened", "bounced", None]),
            f"u{i % 50}@x.org",
            "none",
            "m-hot" if hot else f"m{i % 700}",
            "weekly_digest" if hot else f"c{i % 40}",
            1767571200000 + rnd.randrange(-5, 5) * 86_400_000 + rnd.randrange(86_400_000),
            "id-hot" if hot else f"id{i}",
            "en", False, 1, None, False, 1,
            T0 + dt.timedelta(seconds=rnd.randrange(100000)),
        ))
    return rows


@pytest.fixture(scope="module")
def hot_events(spark, hot_rows):
    return spark.createDataFrame(hot_rows, MAIL_LOG_SCHEMA).repartition(8)


def test_first_copy_of_hot_id(hot_events, hot_rows):
    got = {r.id: r.loaded_at for r in first_loaded(hot_events).collect()}
    expected = {}
    for r in hot_rows:
        if r[6] not in expected or r[13] < expected[r[6]]:
            expected[r[6]] = r[13]
    assert got == expected
    dup = {r.id: r.rows for r in duplicate_ids(hot_events).collect()}
    assert dup == {"id-hot": 3000}


def test_report_counts_with_hot_campaign(hot_events, hot_rows):
    out = reports.campaign_report(hot_events)
    assert out.agg(F.sum("count")).first()[0] == len(hot_rows)
    per_campaign = Counter(r[4] for r in hot_rows)
    got = Counter()
    for r in out.collect():
        got[r.campaign] += r["count"]
    assert got == per_campaign


def test_patch_join_with_hot_id(spark, hot_events, hot_rows):
    patches = spark.createDataFrame(
        [("id-hot", "status", "clicked", T0), ("id7", "visits", "5", T0)],
        "id string, field string, value string, patched_at timestamp",
    )
    out = patch_records(hot_events, patches)
    assert out.count() == len(hot_rows)
    statuses = Counter(r.status for r in out.where(F.col("id") == "id-hot").collect())
    assert statuses == {"clicked": 3000}
    assert out.where(F.col("id") == "id7").first().visits == 5


SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.shuffle.partitions": "16",
}


@contextlib.contextmanager
def settings_for_split(spark):
    """Sort-merge joins only, and small sizes, so a hot partition counts as skewed."""
    before = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    for k, v in SKEW_SETTINGS.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out


def test_hot_id_partition_is_split_in_patch_join(spark, capsys):
    # A third of the rows share one id; rows made up for the test.
    rows = [
        ("sent", "a@x.org", "none" * 20, "m", "c", 1, "id-hot" if i % 3 == 0 else f"id{i}", "en", False, 1, None, False, 1, T0)
        for i in range(60000)
    ]
    events = spark.createDataFrame(rows, MAIL_LOG_SCHEMA)
    patches = spark.createDataFrame(
        [("id-hot", "status", "clicked", T0)] + [(f"id{i}", "visits", "5", T0) for i in range(1, 60000, 7)],
        "id string, field string, value string, patched_at timestamp",
    )
    with settings_for_split(spark):
        out = patch_records(events, patches)
        plan = final_plan(out, capsys)
        assert out.where(F.col("status") == "clicked").count() == 20000
    assert "SortMergeJoin(skew=true)" in plan


def test_hub_partitions_are_split_in_component_rounds(spark):
    from logtally.operators.graph import connected_components

    edges = spark.range(60000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hub"))
        .otherwise(F.concat(F.lit("p"), (F.col("id") / 2).cast("long").cast("string")))
        .alias("src"),
        F.concat(F.lit("n"), F.col("id").cast("string")).alias("dst"),
    )
    with settings_for_split(spark):
        comp = connected_components(edges)
        sizes = Counter(r.component for r in comp.collect())
    hub_nodes = 1 + 20000
    assert sizes.most_common(1)[0][1] == hub_nodes
