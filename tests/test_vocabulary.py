"""Likely misspellings and collocations."""

import random
from collections import Counter

import pytest

from logtally.plans import vocabulary
from tests.helpers import assert_same_bag, duck_bag, spark_bag


def test_collocations_equal_sql(spark, tables):
    assert_same_bag(spark_bag(vocabulary.word_collocations_job(spark, tables)), duck_bag(vocabulary.WORD_COLLOCATIONS_SQL, tables))


def one_edit(a, b):
    """Whether one insertion, removal, replacement or swap of neighbours turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    if len(a) < len(b):
        return a[at:] == b[at + 1 :]
    return a != b and (a[at + 1 :] == b[at + 1 :] or a[at : at + 2] == b[at : at + 2][::-1] and a[at + 2 :] == b[at + 2 :])


@pytest.mark.parametrize("ratio, letters", [(50, 5), (2, 1)])
def test_typos_equal_brute_force(spark, ratio, letters):
    """Words made up for the test, with random misspellings."""
    rng = random.Random(3)
    words = ["letter", "better", "mail", "straße", "ñandú", "aa", "\U00010400\U00010401bcd"]
    text = [word for word in words for _ in range(rng.choice([60, 120]))]
    for word in words * 6:
        i, c = rng.randrange(len(word)), rng.choice("abetßú")
        text.append(rng.choice([word[:i] + word[i + 1 :], word[:i] + c + word[i:], word[:i] + c + word[i + 1 :], word[:i] + word[i : i + 2][::-1] + word[i + 2 :]]))
    rng.shuffle(text)
    lines = [" ".join(text[i : i + 9]) for i in range(0, len(text), 9)] + ["LETTER, 12 Mail!", "", "etl_x"]
    times = Counter(text + ["letter", "mail", "etl", "x"])
    times.pop("", None)
    want = Counter()
    for word, n in times.items():
        meant = [(-m, other) for other, m in times.items() if m >= ratio * n and one_edit(word, other)]
        if len(word) >= letters and meant:
            want[word, n, min(meant)[1], -min(meant)[0]] += 1
    rows = spark.createDataFrame([(line,) for line in lines], "line string")
    assert_same_bag(spark_bag(vocabulary.word_typos(rows, ratio, letters)), want)
    assert vocabulary.word_typos(rows.where("false")).count() == vocabulary.word_collocations(rows.where("false")).count() == 0
