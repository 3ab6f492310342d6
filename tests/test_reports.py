import os

from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logtally.__main__ import available_jobs, main
from logtally.operators.aggregates import group_count, group_max, group_mean, group_min
from logtally.plans import reports
from tests.helpers import assert_same_bag, duck_bag, spark_bag

EDGE_ROWS = [
    ("sent", "a", False, 0),
    ("sent", "a", False, 1),
    ("sent", "a", False, 10),
    ("sent", "a", True, 86399999),
    ("sent", "a", False, 86400000),
    ("bounced", "a", False, 5),
    ("sent", "b", False, -1),
]
EDGE_EXPECTED = [
    (-86400000, "b", "sent", 1, -1, -1, -1, False),
    (0, "a", "bounced", 1, 5, 5, 5, False),
    (0, "a", "sent", 3, 0, 3, 10, False),
    (0, "a", "sent", 1, 86399999, 86399999, 86399999, True),
    (86400000, "a", "sent", 1, 86400000, 86400000, 86400000, False),
]
SCHEMA = "status string, campaign string, monthly boolean, created bigint"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, v if v is not None else 0) for v in t))


def test_report_edges_truncated_mean(spark):
    df = spark.createDataFrame(EDGE_ROWS, SCHEMA)
    out = reports.campaign_report(df)
    assert out.columns == ["day", "campaign", "status", "count", "start_date", "median_date", "end_date", "monthly"]
    assert rows(out) == sorted(EDGE_EXPECTED)


def test_report_since_bounds(spark):
    df = spark.createDataFrame(EDGE_ROWS, SCHEMA)
    since0 = rows(reports.campaign_report(df, since=0))
    assert since0 == sorted(EDGE_EXPECTED[1:])
    since10 = rows(reports.campaign_report(df, since=10))
    assert len(since10) == 3 and all(r[3] == 1 for r in since10)


def test_null_keys_and_null_times_form_groups(spark):
    data = EDGE_ROWS + [("sent", None, False, 3), ("sent", None, None, None), ("sent", None, None, None)]
    out = {(r.day, r.campaign, r.status, r.monthly): r for r in reports.campaign_report(spark.createDataFrame(data, SCHEMA)).collect()}
    assert out[(0, None, "sent", False)]["count"] == 1
    nulls = out[(None, None, "sent", None)]
    assert (nulls["count"], nulls.start_date, nulls.median_date, nulls.end_date) == (2, None, None, None)


def test_mean_exact_where_double_average_drifts(spark):
    value = 1704067200001
    df = spark.range(3_000_000).select(
        F.lit("sent").alias("status"), F.lit("c").alias("campaign"), F.lit(False).alias("monthly"),
        F.lit(value).cast("long").alias("created"),
    )
    row = reports.campaign_report(df).first()
    assert row.median_date == value and row["count"] == 3_000_000


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-(2**62), max_value=2**62), min_size=1, max_size=40))
def test_mean_matches_integer_arithmetic(spark, values):
    df = spark.createDataFrame([("s", "c", True, v) for v in values], SCHEMA)
    row = reports.campaign_totals(df).first()
    total = sum(values)
    q = abs(total) // len(values)
    assert row.median_date == (q if total >= 0 else -q)
    assert row.start_date == min(values) and row.end_date == max(values)


def test_parts_joined_equal_fused_report_with_null_keys(spark):
    data = EDGE_ROWS + [("sent", None, None, 7), (None, "a", None, 8), ("sent", None, None, None)]
    df = reports.with_day(spark.createDataFrame(data, SCHEMA))
    keys = ["day", "campaign", "status", "monthly"]
    joined = reports.join_report_parts(
        group_count(df, keys), group_min(df, keys, "created"), group_mean(df, keys, "created"), group_max(df, keys, "created")
    )
    assert rows(joined) == rows(reports.campaign_report(spark.createDataFrame(data, SCHEMA)))


def test_rollup_levels_add_up(spark):
    out = reports.campaign_report_rollup(spark.createDataFrame(EDGE_ROWS, SCHEMA)).collect()
    detail = [r for r in out if r.level == "detail"]
    camp = {(r.day, r.campaign): r["count"] for r in out if r.level == "campaign"}
    day = {r.day: r["count"] for r in out if r.level == "day"}
    for (d, c), n in camp.items():
        assert n == sum(r["count"] for r in detail if r.day == d and r.campaign == c)
    for d, n in day.items():
        assert n == sum(v for (dd, _), v in camp.items() if dd == d)


@pytest.mark.parametrize(
    "job, sql",
    [
        (reports.campaign_report_job, reports.CAMPAIGN_REPORT_SQL),
        (partial(reports.campaign_report_since_job, since=1773187200000), reports.CAMPAIGN_REPORT_SINCE_SQL),
        (reports.campaign_totals_job, reports.CAMPAIGN_TOTALS_SQL),
        (reports.daily_status_counts_job, reports.DAILY_STATUS_COUNTS_SQL),
        (reports.hourly_send_volume_job, reports.HOURLY_SEND_VOLUME_SQL),
        (reports.campaign_status_shares_job, reports.CAMPAIGN_STATUS_SHARES_SQL),
        (reports.late_event_counts_job, reports.LATE_EVENT_COUNTS_SQL),
        (reports.campaign_report_dedup_job, reports.CAMPAIGN_REPORT_DEDUP_SQL),
        (reports.campaign_report_rollup_job, reports.CAMPAIGN_REPORT_ROLLUP_SQL),
        (reports.input_report_job, reports.INPUT_REPORT_SQL),
        (partial(reports.status_extract_job, since=1773187200000), reports.STATUS_EXTRACT_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_report_jobs_match_reference_sql(spark, tables, job, sql):
    assert_same_bag(spark_bag(job(spark, tables)), duck_bag(sql, tables))


def test_report_laws(spark, tables):
    events = spark.read.parquet(f"{tables}/mail_events.parquet")
    out = reports.campaign_report(events)
    assert out.agg(F.sum("count")).first()[0] == events.count()
    bad = out.where(~((F.col("start_date") <= F.col("median_date")) & (F.col("median_date") <= F.col("end_date"))))
    assert bad.count() == 0
    again = reports.campaign_report(events.repartition(3, "id"))
    assert_same_bag(spark_bag(again), spark_bag(out))


def test_command_line_runs_a_job(data_root, scratch):
    assert "campaign_report" in available_jobs()
    assert main(["campaign_report", "--tables", f"{data_root}/sf0.001", "--output", f"{scratch}/out"]) == 0
    assert os.path.exists(f"{scratch}/out/_SUCCESS")
    args = ["filter_status", "--param", "status=sent", "--tables", f"{data_root}/sf0.001", "--output", f"{scratch}/sent"]
    assert main(args) == 0
    assert os.path.exists(f"{scratch}/sent/_SUCCESS")


ROW = st.tuples(
    st.sampled_from(["sent", "Sent", " sent", "bounced", None]),
    st.sampled_from(["a", "a ", "", None]),
    st.sampled_from([True, False, None]),
    st.one_of(st.none(), st.integers(min_value=-3 * 86_400_000, max_value=3 * 86_400_000),
              st.sampled_from([0, -1, 86_399_999, 86_400_000, 2**40])),
)


def brute_force_report(data):
    groups = {}
    for status, campaign, monthly, created in data:
        day = None if created is None else created - created % 86_400_000
        groups.setdefault((day, campaign, status, monthly), []).append(created)
    out = []
    for (day, campaign, status, monthly), times in groups.items():
        vals = [t for t in times if t is not None]
        if vals:
            total = sum(vals)
            mean = abs(total) // len(vals) * (1 if total >= 0 else -1)
            out.append((day, campaign, status, len(times), min(vals), mean, max(vals), monthly))
        else:
            out.append((day, campaign, status, len(times), None, None, None, monthly))
    return out


@settings(max_examples=20, deadline=None)
@given(st.lists(ROW, min_size=0, max_size=60))
def test_report_matches_brute_force(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    assert rows(reports.campaign_report(df)) == rows_of(brute_force_report(data))


def rows_of(tuples):
    return sorted(tuples, key=lambda t: tuple((v is None, v if v is not None else 0) for v in t))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["i1", "i2", "i3"]), st.integers(0, 3), ROW), max_size=30))
def test_dedup_report_matches_brute_force(spark, data):
    import datetime as dt

    from logtally.operators.dedup import first_loaded

    # Rows equal in id and load time are copies: the first such row defines them.
    canonical = {}
    for id_, load, row in data:
        canonical.setdefault((id_, load), row)
    events = [(id_, dt.datetime(2026, 1, 5, 0, 0, load), *canonical[(id_, load)]) for id_, load, _ in data]
    df = spark.createDataFrame(
        events, "id string, loaded_at timestamp, status string, campaign string, monthly boolean, created bigint"
    )
    firsts = {}
    for id_, loaded, *row in events:
        if id_ not in firsts or loaded < firsts[id_][0]:
            firsts[id_] = (loaded, tuple(row))
    got = sorted(
        (r.id, r.loaded_at, r.status, r.campaign, r.monthly, r.created) for r in first_loaded(df).collect()
    )
    assert [g[0] for g in got] == sorted(firsts)
    assert {g[0]: (g[1], g[2:]) for g in got} == firsts
    expected = rows_of(brute_force_report([v[1] for v in firsts.values()]))
    assert rows(reports.campaign_report_dedup(df)) == expected


def test_totals_equal_daily_report_merged_over_days(spark, tables):
    events = spark.read.parquet(f"{tables}/mail_events.parquet")
    keys = ["campaign", "status", "monthly"]
    merged = reports.campaign_report(events).groupBy(*keys).agg(
        F.sum("count").cast("bigint").alias("count"), F.min("start_date"), F.max("end_date")
    )
    totals = reports.campaign_totals(events).select(*keys, "count", "start_date", "end_date")
    assert spark_bag(merged) == spark_bag(totals)


def test_report_records_unpack_to_the_report(spark, tables):
    packed = reports.campaign_report_records_job(spark, tables)
    assert packed.schema["bi_report"].dataType.fieldNames() == reports.REPORT_RECORD_FIELDS
    unpacked = packed.select("bi_report.*").select(*reports.REPORT_COLUMNS)
    assert_same_bag(spark_bag(unpacked), duck_bag(reports.CAMPAIGN_REPORT_SQL, tables))
