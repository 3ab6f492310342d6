"""Running sums over a whole table."""

import random

from pyspark.sql import functions as F

from logtally.operators.running import running_sums


def test_running_sums_equal_plain_sums(spark):
    numbers = [None, *range(-400, 400)]
    random.Random(2).shuffle(numbers)
    rows = spark.createDataFrame([(n, n and n % 7) for n in numbers], "n long, v long").repartition(5)
    order = [F.col("n").asc_nulls_last()]
    got = {r.n: (r.place, r.total) for r in running_sums(rows, order, place=F.lit(1), total=F.coalesce("v", F.lit(0))).collect()}
    total, want = 0, {}
    for place, n in enumerate([*range(-400, 400), None], 1):
        total += n % 7 if n else 0
        want[n] = (place, total)
    assert got == want
    assert running_sums(rows.where("false"), order, place=F.lit(1)).count() == 0
