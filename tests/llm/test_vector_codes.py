"""Vector codes against plain nearest-entry search."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from logtally.llm.vector_codes import encode_vectors, nearest_entries

VECTORS = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize("scale, width", [(100, 16), (2, 3), (1, 1), (1 << 26, 8)])
def test_nearest_entries_with_ties_and_large_numbers(scale, width):
    rng = np.random.default_rng(2)
    parts, entries = rng.integers(-scale, scale + 1, (3000, width)), rng.integers(-scale, scale + 1, (90, width))
    entries[40] = entries[7]
    found, distance = nearest_entries(parts, entries)
    plain = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    assert (distance == plain.min(axis=1)).all() and (found == plain.argmin(axis=1)).all()


def plain_codes(rows, entries, parts=4, rounds=4):
    rows = sorted((r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    whole = np.array([[math.floor(1024 * np.float32(x)) for x in r[1]] for r in rows]).reshape(len(rows), parts, -1)
    books = whole[:entries].transpose(1, 0, 2).copy()

    def assign():
        distances = [((whole[:, p, None] - books[p][None]) ** 2).sum(axis=2) for p in range(parts)]
        return [d.argmin(axis=1) for d in distances], sum(d.min(axis=1) for d in distances)

    for _ in range(rounds):
        for p, code in enumerate(assign()[0]):
            for e in set(code.tolist()):
                books[p, e] = whole[code == e, p].sum(axis=0) // (code == e).sum()
    codes, errors = assign()
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return {
        r[0]: (bytes(int(code[i]) for code in codes).hex(), int(errors[i]), sum(int(e) for e, o in zip(errors, rows, strict=True) if o[2] == r[2]), digest)
        for i, r in enumerate(rows)
    }


def test_codes_equal_plain_search(spark):
    rng = random.Random(1)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(8)], rng.choice([1, 2, None])) for i in rng.sample(range(10_000), 300)]
    rows += [(10_001, rows[0][1], 1), (10_002, None, 1), (10_003, [None] * 8, 1), (10_004, [math.nan] * 8, 1), (10_005, [math.inf] * 8, 1), (10_006, [], 9)]
    vectors = spark.createDataFrame(rows, VECTORS).withColumn("code", F.lit("clash")).repartition(7)
    got = {r.vec_id: tuple(r)[1:] for r in encode_vectors(vectors, entries=20).collect()}
    assert got == plain_codes(rows, 20)


def test_odd_vectors(spark):
    rows = [(None, [1.0, 2.0, 3.0], None), (1, [1e30, -1e30, 0.5], 1), (1, [2.0, 3.0, 4.0], 1), (6, [1.0] * 4, 2), (7, [3.0] * 3, None)]
    vectors = spark.createDataFrame(rows, VECTORS)
    got = encode_vectors(vectors).collect()
    assert sorted(str(r.vec_id) for r in got) == ["1", "1", "7", "None"]
    assert all(r.error is not None and len(r.code) == 8 for r in got)
    assert [tuple(r)[:4] for r in encode_vectors(vectors.where("vec_id is null")).collect()] == [(None, None, None, None)]
    assert encode_vectors(vectors.where("false")).count() == 0
    with pytest.raises(ValueError):
        encode_vectors(vectors, entries=300)
