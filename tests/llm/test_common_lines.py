"""Common lines against plain counting."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logtally.llm.common_lines import LineRuns, drop_common_lines
from logtally.session import scratch_path


def key(line):
    return line.strip(" \t\n\x0b\x0c\r").translate({c: c + 32 for c in range(65, 91)})


@pytest.fixture
def docs(spark):
    """Lines made up for the test; some occur in many documents, in other case or with other blanks."""
    rng = random.Random(4)
    shared = ["Home | About", "home | about ", "\tHOME | ABOUT\r", "É", "é", "", "  ", "x", "Subscribe now", "All rights reserved"]
    texts = ["\n".join(rng.choices([*shared, *[f"own {i} {k}" for k in range(9)]], k=rng.randint(1, 12))) for i in range(60)]
    texts += [None, "", "\n", "x\n" * 20_000, "word " * 50_000, texts[0], texts[0]]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    return spark.createDataFrame(rows, "doc_id long, text string").select("*", F.lit("clash").alias("line"), F.lit(1).alias("at"))


@pytest.mark.parametrize("min_documents, min_characters, batches", [(10, 1, 4), (3, 2, 1), (1, 12, 5)])
def test_common_lines_equal_plain_counting(docs, min_documents, min_characters, batches):
    rows = docs.select("doc_id", "text").collect()
    times = Counter(k for r in rows for k in {key(line) for line in (r.text or "").split("\n")})
    common = {k for k, n in times.items() if n >= min_documents and len(k) >= min_characters}
    want = Counter()
    for row in rows:
        lines = (row.text or "").split("\n")
        left = [line for line in lines if key(line) not in common]
        want[row.doc_id, len(lines), len(lines) - len(left), "\n".join(left)] += 1
    got = drop_common_lines(docs, min_documents, min_characters, batches)
    assert Counter(map(tuple, got.collect())) == want


def test_no_documents(docs, spark):
    assert drop_common_lines(docs.where("false")).count() == 0
    assert not [table for table in spark.catalog.listTables() if table.name.startswith("line_run_")]


def test_runs_are_few_and_leave_out_lines_known_to_be_common(spark):
    runs = LineRuns(spark, scratch_path(spark, "test-runs"), min_documents=3)
    batch = spark.createDataFrame([(b"often",), (b"often",), (b"often",), (b"once",)], "line binary")
    for _ in range(7):
        runs.add(batch)
    assert sorted(runs.levels) == [0, 1, 2]
    counted = {(level, bytes(r.line)): r.documents for level, name in runs.levels.items() for r in spark.table(name).collect()}
    # The second line is common after four batches; later runs have neither.
    assert counted == {(2, b"often"): 3, (2, b"once"): 4}
    plan = spark.table(runs.levels[2]).hint("merge").join(spark.table(runs.levels[1]), "line", "full")
    assert "Exchange" not in plan._jdf.queryExecution().executedPlan().toString()
    assert {bytes(r.line) for r in runs.close().collect()} == {b"often", b"once"}
