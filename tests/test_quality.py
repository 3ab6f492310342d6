import datetime as dt
import re

import pytest
from pyspark.sql import functions as F
from hypothesis import given, settings
from hypothesis import strategies as st

from logtally.operators.quality import patch_outcomes, patch_records, validate_records
from logtally.plans import logs
from logtally.schemas import MAIL_FIELDS, MAIL_LOG_SCHEMA
from tests.helpers import assert_same_bag, duck_bag, spark_bag

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)
T1 = dt.datetime(2026, 3, 2, 12, 0, 0)


def event(id_, **kw):
    """A mail event made up for the test."""
    base = dict(status="sent", email="a@x.org", reason="none", memberId="1", campaign="c", created=10,
                id=id_, lang="en", premium=False, visits=1, adId=None, monthly=False, templateId=3, loaded_at=T0)
    base.update(kw)
    return tuple(base[f.name] for f in MAIL_LOG_SCHEMA.fields)


@pytest.fixture
def events(spark):
    rows = [event("e1"), event("e1"), event("e2", adId=4), event("e3", status=None, email=None)]
    return spark.createDataFrame(rows, MAIL_LOG_SCHEMA)


# Corrections made up for the test: ties, null values, bad values and unknown fields.
PATCHES = [
    ("e1", "status", "opened", T0),
    ("e1", "status", "clicked", T1),
    ("e1", "status", None, T1),
    ("e1", "status", "clicked", T1),
    ("e1", "visits", "n/a", T1),
    ("e1", "Status", "bounced", T1),
    ("e2", "adId", None, T0),
    ("e2", "premium", "yes", T0),
    ("e2", "premium", "true", T0),
    ("e2", "created", "+77", T0),
    ("e2", "visits", "99999999999", T0),
    ("zz", "status", "sent", T0),
]


@pytest.fixture
def patches(spark):
    return spark.createDataFrame(PATCHES, "id string, field string, value string, patched_at timestamp")


def test_missing_fields_in_order(events):
    got = sorted((r.id, tuple(r.missing)) for r in validate_records(events).collect())
    assert got == [("e1", ("adId",)), ("e1", ("adId",)), ("e2", ()), ("e3", ("status", "email", "adId"))]


def test_patches_latest_wins_null_loses_and_clears(events, patches):
    out = {(r.id, i): r for i, r in enumerate(patch_records(events, patches).collect())}
    e1 = [r for (k, _), r in out.items() if k == "e1"]
    assert len(e1) == 2 and all(r.status == "clicked" and r.visits == 1 for r in e1)
    e2 = [r for (k, _), r in out.items() if k == "e2"][0]
    assert e2.adId is None and e2.premium is True and e2.created == 77 and e2.visits == 1
    assert len(out) == 4


def test_patch_outcomes(events, patches):
    got = sorted((r.id, r.field, r.patched_at, r.outcome) for r in patch_outcomes(events, patches).collect())
    expected = sorted([
        ("e1", "status", T0, "superseded"),
        ("e1", "status", T1, "applied"),
        ("e1", "status", T1, "superseded"),
        ("e1", "status", T1, "applied"),
        ("e1", "visits", T1, "bad_value"),
        ("e1", "Status", T1, "unknown_field"),
        ("e2", "adId", T0, "applied"),
        ("e2", "premium", T0, "bad_value"),
        ("e2", "premium", T0, "applied"),
        ("e2", "created", T0, "applied"),
        ("e2", "visits", T0, "bad_value"),
        ("zz", "status", T0, "no_event"),
    ])
    assert got == expected


@pytest.mark.parametrize(
    "job, sql",
    [
        (logs.patch_mail_events_job, logs.PATCH_MAIL_EVENTS_SQL),
        (logs.patch_audit_job, logs.PATCH_AUDIT_SQL),
        (logs.filter_status_job, logs.FILTER_STATUS_SQL),
        (logs.distinct_mail_events_job, logs.DISTINCT_MAIL_EVENTS_SQL),
        (logs.duplicate_event_ids_job, logs.DUPLICATE_EVENT_IDS_SQL),
        (logs.validate_mail_events_job, logs.VALIDATE_MAIL_EVENTS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_log_jobs_match_reference_sql(spark, tables, job, sql):
    assert_same_bag(spark_bag(job(spark, tables)), duck_bag(sql, tables))


def test_validated_tables_split(spark, events, scratch):
    out = f"{scratch}/validated"
    logs.write_validated(events, out)
    assert logs.read_validated(spark, out, True).count() == 1
    rejected = logs.read_validated(spark, out, False)
    assert rejected.count() == 3 and "missing" in rejected.columns


@pytest.mark.parametrize("condition", ["status is not null", "status is null", "false"])
def test_validated_log_with_one_outcome_or_none(spark, data_root, scratch, condition):
    complete = spark.read.parquet(f"{data_root}/sf0.001/mail_events.parquet").dropna()
    rows = complete.limit(5)
    if condition == "status is null":
        rows = rows.withColumn("status", F.lit(None).cast("string"))
    elif condition == "false":
        rows = rows.where("false")
    rows.write.parquet(f"{scratch}/tables/mail_events.parquet")
    got = logs.validate_mail_events_job(spark, f"{scratch}/tables").collect()
    assert len(got) == (0 if condition == "false" else 5)
    assert all((r.missing == ["status"]) == (condition == "status is null") for r in got)


def test_sample_does_not_depend_on_the_split_of_the_scan(spark, data_root):
    key, found = "spark.sql.files.maxPartitionBytes", []
    before = spark.conf.get(key)
    for size in ("128m", "100k"):
        spark.conf.set(key, size)
        events = spark.read.parquet(f"{data_root}/sf0.01/mail_events.parquet")
        found.append(sorted(map(str, logs.sample_mail_events(events, 0.05).collect())))
    spark.conf.set(key, before)
    assert found[0] == found[1] and found[0]


def test_numbers_end_where_the_text_ends(spark):
    from logtally.operators.quality import parsed_value

    rows = spark.createDataFrame([("12",), ("12\n",)], "v string").select(parsed_value("visits", F.col("v")).alias("n"))
    assert [r.n for r in rows.collect()] == [12, None]


def test_sample_is_seeded_and_within_bounds(spark, data_root):
    events = spark.read.parquet(f"{data_root}/sf0.01/mail_events.parquet")
    n = events.count()
    a = logs.sample_mail_events(events, 0.01, seed=3)
    b = logs.sample_mail_events(events, 0.01, seed=3)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    k = a.count()
    assert abs(k - 0.01 * n) <= 4 * (0.01 * 0.99 * n) ** 0.5
    assert a.subtract(events).count() == 0


FIELDS = ["status", "visits", "premium", "created", "Status", "colour"]
VALUES = [None, "x", "y", "7", "+3", "n/a", "true", "false", "yes", "99999999999"]
TIMES = [T0, T1]


def parses(field, value):
    if value is None or field == "status":
        return True
    if field in ("premium",):
        return value in ("true", "false")
    if not re.fullmatch(r"[+-]?[0-9]+", value):
        return False
    limit = 2**63 if field == "created" else 2**31
    return -limit <= int(value) < limit


def brute_force_patch(events, patches):
    usable = [p for p in patches if p[1] in MAIL_FIELDS and parses(p[1], p[2])]
    best = {}
    for pid, field, value, at in usable:
        rank = (at, value is not None, value or "")
        if (pid, field) not in best or rank > best[(pid, field)][0]:
            best[(pid, field)] = (rank, value)
    names = [f.name for f in MAIL_LOG_SCHEMA.fields]
    out = []
    for row in events:
        r = dict(zip(names, row))
        for (pid, field), (_, value) in best.items():
            if pid == r["id"]:
                if value is None:
                    r[field] = None
                elif field == "premium":
                    r[field] = value == "true"
                elif field in ("visits", "created"):
                    r[field] = int(value)
                else:
                    r[field] = value
        out.append(tuple(r[n] for n in names))
    return out


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.sampled_from(["e1", "e2", "e3"]), min_size=1, max_size=6),
    st.lists(
        st.tuples(st.sampled_from(["e1", "e2", "zz"]), st.sampled_from(FIELDS), st.sampled_from(VALUES), st.sampled_from(TIMES)),
        max_size=12,
    ),
)
def test_patches_match_brute_force(spark, ids, patches):
    events = [event(i) for i in ids]
    ev = spark.createDataFrame(events, MAIL_LOG_SCHEMA)
    pa = spark.createDataFrame(patches, "id string, field string, value string, patched_at timestamp")
    got = sorted(map(repr, map(tuple, patch_records(ev, pa).collect())))
    assert got == sorted(map(repr, brute_force_patch(events, patches)))
