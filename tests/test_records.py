import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.operators import records as R
from logtally.plans import logs, reports
from logtally.sources.values import scan_repeated, scan_values
from tests.helpers import assert_same_bag, duck_bag, spark_bag

INPUT = {"day": 0, "status": "sent", "campaign": "mycampaign", "monthly": False}


@pytest.fixture
def typed(spark):
    return scan_repeated(spark, INPUT, 15)


def test_repeated_records_give_status_rows(spark, typed):
    assert [r.input for r in reports.status_extract(typed).collect()] == ["sent"] * 15
    assert reports.status_extract(typed, since=0).count() == 15
    assert reports.status_extract(typed, since=1).count() == 0


def test_values_table_lacks_report_columns(spark):
    foo = scan_values(spark, [4, 5, 6, 7], "foo", "int")
    assert [r.foo for r in foo.collect()] == [4, 5, 6, 7]
    with pytest.raises(Exception):
        reports.campaign_report(foo).collect()


def test_replace_field_cases(spark, typed):
    flat = R.unpack_record(typed, "input")
    out = R.replace_field(flat, "day", "created", F.lit(1))
    assert out.columns == ["status", "campaign", "monthly", "created"]
    out = R.replace_field(flat, "day", "status", F.lit("new"))
    assert out.columns == ["status", "campaign", "monthly"] and out.first().status == "new"
    out = R.replace_field(flat, "day", "day", F.lit(9))
    assert out.columns == ["day", "status", "campaign", "monthly"] and out.first().day == 9


def test_unknown_names_raise_before_running(spark, typed):
    flat = R.unpack_record(typed, "input")
    for call in (
        lambda: R.rename_column(flat, "Day", "x"),
        lambda: R.drop_columns(flat, "nope"),
        lambda: R.pop_field(typed, "input", "colour"),
        lambda: R.replace_field(flat, "created", "x", F.lit(1)),
        lambda: R.select_field(flat, "STATUS", "x"),
    ):
        with pytest.raises(ValueError):
            call()


def test_pop_field_of_one_field_record(spark):
    df = spark.createDataFrame([((5,),)], "r struct<only:int>")
    row = R.pop_field(df, "r", "only").first()
    assert row.value == 5 and len(row.rest) == 0


def test_put_field_appends_and_replaces_in_place(spark, typed):
    out = R.put_field(typed, "input", "tal", F.lit("cual"))
    assert out.schema["input"].dataType.fieldNames() == ["day", "status", "campaign", "monthly", "tal"]
    again = R.put_field(out, "input", "status", F.lit("x"))
    assert again.schema["input"].dataType.fieldNames() == ["day", "status", "campaign", "monthly", "tal"]
    assert again.first().input.status == "x"


def test_pack_cast_keyby_mapvalues(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "word string, count int")
    packed = R.pack_record(df, ["count", "word"], "rec")
    assert packed.schema["rec"].dataType.fieldNames() == ["count", "word"]
    cast = R.cast_columns(df, T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())]))
    assert cast.schema["count"].dataType == T.LongType()
    keyed = R.map_values(R.key_by(df, F.col("word")), lambda v: v.getField("count"))
    assert sorted(map(tuple, keyed.collect())) == [("a", 1), ("b", 2)]


def test_drop_leading_goes_by_position(spark):
    df = spark.sql("SELECT named_struct('a', 1, 'b', CAST(NULL AS STRING), 'c', true) AS r, 9 AS other")
    assert R.drop_leading(df, "r", 0).collect() == df.collect()
    assert [tuple(row.r) for row in R.drop_leading(df, "r").collect()] == [(None, True)]
    assert R.drop_leading(R.drop_leading(df, "r"), "r").dtypes == R.drop_leading(df, "r", 2).dtypes
    assert R.drop_leading(df, "r", 3).schema["r"].dataType.fieldNames() == []
    for n in (-1, 4):
        with pytest.raises(ValueError):
            R.drop_leading(df, "r", n)


def test_date_bound_parsing():
    assert R.parse_date_bound("2024-01-10") == 1704844800000
    for bad in ("2024", "2024-1-10", "10/01/2024", "2024-01-10T00:00", "2024-13-01"):
        with pytest.raises(ValueError):
            R.parse_date_bound(bad)


def test_date_bound_ignores_session_zone(spark):
    df = spark.createDataFrame([(1704844800000,), (1704844799999,)], "created bigint")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert R.filter_since_date(df, "2024-01-10").count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_since_filter_is_pushed_to_the_scan(spark, data_root, capsys):
    events = spark.read.parquet(f"{data_root}/sf0.001/mail_events.parquet")
    reports.campaign_report(events, since=5).explain()
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(created,5)" in plan.split("PushedFilters:")[1].split("]")[0]


@pytest.mark.parametrize(
    "job, sql",
    [(logs.put_field_job, logs.PUT_FIELD_SQL), (logs.pop_field_job, logs.POP_FIELD_SQL)],
    ids=["put_field", "pop_field"],
)
def test_record_jobs_match_reference_sql(spark, tables, job, sql):
    assert_same_bag(spark_bag(job(spark, tables)), duck_bag(sql, tables))


def test_set_and_clear_fields_keep_schema(spark):
    df = spark.createDataFrame([("a", 1, True), ("b", 2, False)], "id string, visits int, premium boolean")
    out = R.set_fields(df, F.col("id") == "a", {"visits": F.lit("7"), "premium": F.lit(None)})
    assert out.schema == df.schema
    assert sorted(map(tuple, out.collect())) == [("a", 7, None), ("b", 2, False)]
    cleared = R.clear_fields(df, F.col("visits") > 1, "visits")
    assert sorted(map(tuple, cleared.collect())) == [("a", 1, True), ("b", None, False)]
    with pytest.raises(ValueError):
        R.set_fields(df, F.lit(True), {"Visits": F.lit(1)})


def test_sort_output_orders_each_partition(spark):
    df = spark.createDataFrame([(w,) for w in ["d", "a", "c", "b", "e", "a"]], "word string")
    parts = R.sort_output(df, "word", 3).rdd.glom().collect()
    assert sum(len(p) for p in parts) == 6
    for p in parts:
        keys = [r.word for r in p]
        assert keys == sorted(keys)


def test_flat_map_build_derive_filter(spark):
    from logtally.functions import tokenize

    lines = spark.createDataFrame([("a b",), ("",), ("c",)], "line string")
    words = R.flat_map(lines, tokenize("line"), "word")
    assert sorted(r.word for r in words.collect()) == ["a", "b", "c"]
    built = R.build_record(words, word=F.col("word"), count=F.lit(1).cast("long"))
    assert built.columns == ["word", "count"] and built.schema["count"].dataType == T.LongType()
    derived = R.derive_column(built, "upper", F.upper("word"))
    assert derived.columns == ["word", "count", "upper"]
    assert [r.word for r in R.filter_rows(derived, F.col("upper") == "B").collect()] == ["b"]


def test_scan_text_lines_and_paths(spark, scratch):
    import os

    from logtally.sources.text import scan_text

    os.makedirs(f"{scratch}/in/sub")
    with open(f"{scratch}/in/a.txt", "wb") as f:
        f.write(b"one two\r\n\r\nthree\n")
    with open(f"{scratch}/in/sub/b.txt", "wb") as f:
        f.write("Ünïcode line".encode())
    rows = sorted((os.path.basename(r.path), r.line) for r in scan_text(spark, f"{scratch}/in").collect())
    assert rows == [("a.txt", ""), ("a.txt", "one two"), ("a.txt", "three"), ("b.txt", "Ünïcode line")]


def test_replace_field_keeps_a_name_that_differs_in_case_only(spark):
    df = spark.createDataFrame([(1, 2)], "day int, n int")
    assert [c.lower() for c in R.replace_field(df, "day", "Day", F.col("day") + 1).columns] == ["day", "n"]


def test_sum_by_field_reads_the_named_fields_only(spark):
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), (None, 5, "x")], "word string, count long, other string")
    assert set(map(tuple, R.sum_by_field(rows, "word", "count").collect())) == {("a", 3), (None, 5)}
    with pytest.raises(ValueError):
        R.sum_by_field(rows, "Word", "count")
