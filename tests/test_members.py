import math
import random

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logtally.operators.graph import connected_components


def union_find_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in list(parent):
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_of_long_chain_and_stars(spark):
    rnd = random.Random(2)
    chain = [(f"n{i:04d}", f"n{i + 1:04d}") for i in range(300)]
    rnd.shuffle(chain)
    star = [("hub", f"s{i:03d}") for i in range(200)]
    pairs = [(f"p{i}", f"q{i}") for i in range(50)] + [("x", "x")]
    edges = chain + star + pairs
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert got == union_find_components(edges)


LAST_ROW = st.tuples(
    st.sampled_from(["m1", "m2", None]),
    st.sampled_from(["c1", "c2", None]),
    st.sampled_from([1, 2, None]),
    st.sampled_from([10, 20]),
    st.sampled_from(["sent", "opened", "Opened", None]),
)


def test_input_report_counts_add_up(spark, tables):
    from logtally.plans import reports

    inputs = spark.read.parquet(f"{tables}/mail_inputs.parquet")
    assert reports.input_report(inputs).agg(F.sum("count")).first()[0] == inputs.count()
