import glob
import os

import pytest
from pyspark.sql import functions as F

from logtally.plans import files, reports
from logtally.plans.reports import campaign_report
from logtally.schemas import MAIL_FIELDS, REPORT_RECORD_FIELDS
from logtally.sources.avro import AVRO_FORMAT
from tests.helpers import assert_same_bag, duck_bag, spark_bag


def test_export_round_trip_and_rejects(spark, tables, scratch):
    events = spark.read.parquet(f"{tables}/mail_events.parquet")
    files.export_mail_log_avro(events, f"{scratch}/avro", f"{scratch}/rej")
    back = files.read_mail_log_avro(spark, f"{scratch}/avro")
    assert back.columns == MAIL_FIELDS
    assert_same_bag(spark_bag(back), duck_bag(files.EXPORT_MAIL_LOG_AVRO_SQL, tables))
    rejected = spark.read.parquet(f"{scratch}/rej")
    assert back.count() + rejected.count() == events.count()
    assert rejected.where(F.size("missing") == 0).count() == 0
    with pytest.raises(Exception):
        files.export_mail_log_avro(events, f"{scratch}/avro", f"{scratch}/rej2")


def test_avro_sink_refuses_null_required_field(spark, scratch):
    from logtally.schemas import MAIL_AVRO_SCHEMA
    from logtally.sources.avro import write_avro

    events = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/odd/mail_events.parquet").select(*MAIL_FIELDS)
    with pytest.raises(Exception):
        write_avro(events, f"{scratch}/bad", MAIL_AVRO_SCHEMA)


def test_report_files_job(spark, data_root, scratch):
    events = spark.read.parquet(f"{data_root}/sf0.001/mail_events.parquet")
    from logtally.operators.quality import is_complete

    events.where(is_complete()).write.format(AVRO_FORMAT).save(f"{scratch}/logs")
    with pytest.raises(ValueError):
        files.campaign_report_files(spark, f"{scratch}/missing-folder", f"{scratch}/bi0", "11/03/2026")
    out = files.campaign_report_files(spark, f"{scratch}/logs", f"{scratch}/bi", "2026-03-11")
    assert out.columns == REPORT_RECORD_FIELDS
    expected = reports.campaign_report(events.where(is_complete()), since=1773187200000)
    assert_same_bag(spark_bag(out.select(*expected.columns)), spark_bag(expected))
    assert glob.glob(f"{scratch}/bi/*.avro")
    with pytest.raises(Exception):
        files.campaign_report_files(spark, f"{scratch}/logs", f"{scratch}/bi", "2026-03-11")
    files.campaign_report_files(spark, f"{scratch}/logs", f"{scratch}/bi", None, mode="overwrite")


def test_backfill_rewrites_only_later_days(spark, data_root, scratch):
    events = spark.read.parquet(f"{data_root}/sf0.001/mail_events.parquet")
    since = 1773187200000
    first = events.where(F.col("loaded_at") < F.timestamp_millis(F.lit(1773187200000)))
    table = f"{scratch}/report"
    files.write_report_by_day(reports.campaign_report(first), table)
    before = {p for p in os.listdir(table) if p.startswith("day=")}
    early = [p for p in before if p != "day=__HIVE_DEFAULT_PARTITION__" and int(p[4:]) < since]
    stamps = {p: os.path.getmtime(glob.glob(f"{table}/{p}/*.parquet")[0]) for p in early}
    files.backfill_report(events, table, since)
    result = files.read_report_table(spark, table)
    old = reports.campaign_report(first).where(F.col("day").isNull() | (F.col("day") < since))
    new = reports.campaign_report(events, since=since)
    assert_same_bag(spark_bag(result), spark_bag(old.unionByName(new)))
    for p, t in stamps.items():
        assert os.path.getmtime(glob.glob(f"{table}/{p}/*.parquet")[0]) == t


def test_backfill_empties_later_days_without_events(spark, data_root, scratch):
    events = spark.read.parquet(f"{data_root}/sf0.001/mail_events.parquet")
    since, gone = 1773187200000, 1773187200000 + 3 * 86_400_000
    table = f"{scratch}/report"
    files.write_report_by_day(reports.campaign_report(events), table)
    left = events.where(~F.col("created").between(gone, gone + 86_400_000 - 1) | F.col("created").isNull())
    assert left.count() < events.count()
    for _ in range(2):
        files.backfill_report(left, table, since)
        assert_same_bag(spark_bag(files.read_report_table(spark, table)), spark_bag(reports.campaign_report(left)))
    assert max(len(glob.glob(f"{day}/*.parquet")) for day in glob.glob(f"{table}/day=*")) == 1


def test_nightly_report_and_quarantine(spark, tables, scratch):
    events, patches = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("mail_events", "mail_patches"))
    report = files.nightly_campaign_report(events, patches, scratch)
    assert_same_bag(spark_bag(report), duck_bag(files.NIGHTLY_CAMPAIGN_REPORT_SQL, tables))
    rejected = spark.read.parquet(f"{scratch}/events").where("not accepted")
    assert rejected.where(F.size("missing") == 0).isEmpty()
    assert report.agg(F.sum("count")).first()[0] + rejected.count() == events.select("id").distinct().count()


def test_merge_is_exact_and_idempotent(spark, data_root, scratch):
    events = spark.read.parquet(f"{data_root}/sf0.001/mail_events.parquet")
    early = F.col("loaded_at") < F.timestamp_millis(F.lit(1773187200000))
    table = f"{scratch}/merged"
    assert files.merge_report_batch(spark, table, events.where(early), "b1")
    assert files.merge_report_batch(spark, table, events.where(~early), "b2")
    once = spark_bag(files.read_merged_report(spark, table))
    assert not files.merge_report_batch(spark, table, events.where(~early), "b2")
    assert spark_bag(files.read_merged_report(spark, table)) == once
    assert once == spark_bag(reports.campaign_report(events))


def test_merge_leaves_the_files_of_other_days_alone(spark, data_root, scratch):
    events = spark.read.parquet(f"{data_root}/sf0.001/mail_events.parquet")
    events = events.unionByName(events.limit(3).withColumn("created", F.lit(None).cast("long")))
    days = [r.day for r in campaign_report(events).select("day").distinct().orderBy("day").collect()]
    assert days[0] is None
    table = f"{scratch}/merged"
    files.merge_report_batch(spark, table, events, "all")
    more = events.where(F.col("created").isNull() | F.col("created").between(days[-5], days[-5] + 86_399_999))
    assert files.merge_report_batch(spark, table, more, "more")
    assert len(os.listdir(f"{table}/state/version=1")) >= len(days)
    assert sorted(x for x in os.listdir(f"{table}/state/version=2") if x.startswith("day=")) == sorted(
        [f"day={days[-5]}", "day=__HIVE_DEFAULT_PARTITION__"]
    )
    assert not files.merge_report_batch(spark, table, more, "more")
    assert files.merge_report_batch(spark, table, events.where("false"), "nothing")
    assert_same_bag(spark_bag(files.read_merged_report(spark, table)), spark_bag(campaign_report(events.unionByName(more))))


def test_merge_tells_batch_ids_apart_as_text(spark, data_root, scratch):
    events = spark.read.parquet(f"{data_root}/sf0.001/mail_events.parquet").limit(50)
    table = f"{scratch}/merged"
    for batch in ("007", "1.10", "2026-03-11", "7", "1.1"):
        assert files.merge_report_batch(spark, table, events, batch)
    once = spark_bag(files.read_merged_report(spark, table))
    for batch in ("007", "1.10", "2026-03-11"):
        assert not files.merge_report_batch(spark, table, events, batch)
    assert spark_bag(files.read_merged_report(spark, table)) == once


def test_merge_ignores_a_snapshot_that_was_not_finished(spark, data_root, scratch):
    events = spark.read.parquet(f"{data_root}/sf0.001/mail_events.parquet")
    table = f"{scratch}/merged"
    files.merge_report_batch(spark, table, events.limit(20), "a")
    spark.read.parquet(f"{table}/state/version=1").limit(1).write.parquet(f"{table}/state/version=2")
    assert files.merge_report_batch(spark, table, events, "b")
    total = files.read_merged_report(spark, table).agg(F.sum("count")).first()[0]
    assert total == 20 + events.count()


def test_report_files_command_rejects_bad_date_first(scratch):
    with pytest.raises(ValueError):
        files.main(["--logs", f"{scratch}/none", "--output-bi", f"{scratch}/bi", "--starting-date", "2026-3-11"])
    assert not os.path.exists(f"{scratch}/bi")
