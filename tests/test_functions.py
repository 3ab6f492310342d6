import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logtally.functions import (
    TOKEN_PATTERN,
    day_bucket,
    email_domain,
    fold_case,
    hour_bucket,
    normalize_email,
    tokenize,
    tokenize_kept,
)

TOKEN_CASES = [
    ("", [], [""]),
    (" ", [], []),
    ("  a b", ["a", "b"], ["", "a", "b"]),
    ("a b  ", ["a", "b"], ["a", "b"]),
    ("a\tb", ["a", "b"], ["a", "b"]),
    ("Hi, hi", ["Hi,", "hi"], ["Hi,", "hi"]),
    ("a\x0bb", ["a", "b"], ["a", "b"]),
    ("a b", ["a b"], ["a b"]),
    ("\fx\r\ny", ["x", "y"], ["", "x", "y"]),
    ("　日本 語", ["　日本", "語"], ["　日本", "語"]),
]


def test_tokenize_forms(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(TOKEN_CASES)], "i int, line string")
    got = {r.i: (r.t, r.k) for r in df.select("i", tokenize("line").alias("t"), tokenize_kept("line").alias("k")).collect()}
    for i, (_, plain, kept) in enumerate(TOKEN_CASES):
        assert got[i] == (plain, kept), TOKEN_CASES[i]


def test_tokenize_null_line(spark):
    df = spark.createDataFrame([(None,)], "line string")
    assert df.select(tokenize("line").alias("t")).first().t is None


def test_fold_case_full_unicode(spark):
    df = spark.createDataFrame([("ΟΔΟΣ İstanbul",)], "line string")
    assert df.select(fold_case("line").alias("x")).first().x == "ΟΔΟΣ İstanbul".lower()


@pytest.mark.parametrize(
    "created, day, hour",
    [
        (0, 0, 0),
        (86_399_999, 0, 82_800_000),
        (86_400_000, 86_400_000, 86_400_000),
        (-1, -86_400_000, -3_600_000),
        (-86_400_000, -86_400_000, -86_400_000),
        (None, None, None),
    ],
)
def test_time_buckets(spark, created, day, hour):
    df = spark.createDataFrame([(created,)], "created bigint")
    row = df.select(day_bucket("created").alias("d"), hour_bucket("created").alias("h")).first()
    assert (row.d, row.h) == (day, hour)


# Addresses made up for the test.
@pytest.mark.parametrize(
    "email, domain, normal",
    [
        ("A.B@Example.COM", "example.com", "a.b@example.com"),
        ("  x@y.org \t", "y.org", "x@y.org"),
        ("no-at-sign", None, "no-at-sign"),
        ("trailing@", None, "trailing@"),
        ("a@b@c.net", "c.net", "a@b@c.net"),
        (None, None, None),
    ],
)
def test_email_parts(spark, email, domain, normal):
    df = spark.createDataFrame([(email,)], "email string")
    row = df.select(email_domain("email").alias("d"), normalize_email("email").alias("n")).first()
    assert (row.d, row.n) == (domain, normal)


def test_run_time_is_one_value(spark):
    from logtally.plans.logs import stamp_run_time

    df = spark.range(1000).withColumnRenamed("id", "x").repartition(8)
    out = stamp_run_time(df)
    assert out.select(F.countDistinct("run_at")).first()[0] == 1


ALPHABET = st.sampled_from(list(" \t\n\x0b\f\r 　abcXYZ,.;'\"-éΣİ日"))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=20))
def test_tokenize_matches_regex_on_random_text(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, line string")
    got = {r.i: (r.t, r.k) for r in df.select("i", tokenize("line").alias("t"), tokenize_kept("line").alias("k")).collect()}
    for i, text in enumerate(texts):
        plain = re.findall(r"[^ \t\n\x0b\f\r]+", text)
        # The same pattern string splits text inside Python tasks.
        assert re.findall(TOKEN_PATTERN, text) == plain
        if text == "":
            kept = [""]
        elif not plain:
            kept = []
        elif text[0] in " \t\n\x0b\f\r":
            kept = [""] + plain
        else:
            kept = plain
        assert got[i] == (plain, kept)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(min_value=-(2**60), max_value=2**60), min_size=1, max_size=20))
def test_buckets_match_floor_division(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "created bigint")
    rows = df.select("created", day_bucket("created").alias("d"), hour_bucket("created").alias("h")).collect()
    for r in rows:
        assert r.d == (r.created // 86_400_000) * 86_400_000
        assert r.h == (r.created // 3_600_000) * 3_600_000
