"""What a corpus reveals about its words: likely misspellings, and words that belong together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.text import tokenize
from logtally.operators.joins import stored_side
from logtally.sources.tables import read_table

#: A misspelling is so many times rarer than the word that was meant.
TYPO_RATIO = 50
#: Shorter words are too often one edit away from another word.
TYPO_LETTERS = 5
#: Chance alone gives a higher score to one in a thousand pairs.
MIN_SCORE = 10.83

# Adjacent tokens that occur together more often than chance allows, by the log-likelihood ratio.
WORD_COLLOCATIONS_SQL = r"""
WITH w AS (SELECT regexp_extract_all(line, '[^ \t\n\x0B\f\r]+') AS t FROM text_lines),
p AS (SELECT unnest(t[1:len(t) - 1]) AS a, unnest(t[2:len(t)]) AS b FROM w WHERE len(t) > 1),
c AS (SELECT a, b, count(*)::DOUBLE AS o FROM p GROUP BY ALL),
m AS (SELECT a, b, o, sum(o) OVER (PARTITION BY a) AS r, sum(o) OVER (PARTITION BY b) AS s, sum(o) OVER () AS n FROM c),
x AS (SELECT *, unnest([o, r - o, s - o, n - r - s + o]) AS seen,
             unnest([r * s / n, r * (n - s) / n, (n - r) * s / n, (n - r) * (n - s) / n]) AS expected FROM m),
g AS (SELECT a, b, o, r * s / n AS e, round(2 * sum(CASE WHEN seen > 0 THEN seen * ln(seen / expected) ELSE 0 END), 6) AS score
      FROM x GROUP BY a, b, o, e)
SELECT a AS first_word, b AS second_word, CAST(o AS BIGINT) AS occurrences, score
FROM g WHERE o >= 2 AND o > e AND score >= 10.83
"""


def _one_edit_apart(a: Column, b: Column) -> Column:
    """Whether inserting, deleting or replacing a character, or swapping two neighbours, turns ``a`` into ``b``."""
    size = F.length(a)

    def swapped(i: Column) -> Column:
        return F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, size))

    edits = F.levenshtein(a, b)
    return (edits == 1) | ((edits == 2) & (size == F.length(b)) & F.exists(F.sequence(F.lit(1), size - 1), lambda i: swapped(i) == b))


def word_typos(lines: DataFrame, ratio: int = TYPO_RATIO, min_letters: int = TYPO_LETTERS) -> DataFrame:
    """Rare words one edit away from a word that occurs at least ``ratio`` times as often, with the most frequent such word.

    Words are runs of letters, without the case of A to Z. Two words one edit apart become equal
    when each loses one letter at most. So every word is joined by itself and by what is left
    without each of its letters, which finds all pairs without comparing all words.
    """
    lowered = F.translate("line", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = lines.select(F.explode(F.regexp_extract_all(lowered, F.lit(r"\p{L}+"), 0)).alias("word"))
    counts = stored_side(words.groupBy("word").agg(F.count("*").alias("n")), "letter-words")
    most = counts.agg(F.max("n")).first()[0] or 0

    def keyed(chosen: DataFrame, prefix: str) -> DataFrame:
        size = F.length("word")
        shorter = F.transform(
            F.sequence(F.lit(1), size),
            lambda i: F.xxhash64(F.concat(F.substring("word", F.lit(1), i - 1), F.substring("word", i + 1, size))),
        )
        keys = F.array_distinct(F.array_append(shorter, F.xxhash64("word")))
        return chosen.select(F.explode(keys).alias("key"), F.col("word").alias(f"{prefix}word"), F.col("n").alias(f"{prefix}n"))

    rare = keyed(counts.where((F.length("word") >= min_letters) & (F.col("n") * ratio <= most)), "")
    meant = keyed(counts.where((F.length("word") >= min_letters - 1) & (F.col("n") >= ratio)), "meant_")
    near = rare.join(meant, "key").where((F.col("meant_n") >= F.col("n") * ratio) & _one_edit_apart(F.col("word"), F.col("meant_word")))
    best = near.groupBy("word", "n").agg(F.min(F.struct((-F.col("meant_n")).alias("n"), "meant_word")).alias("best"))
    return best.select(
        "word", F.col("n").alias("occurrences"), F.col("best.meant_word").alias("correction"), (-F.col("best.n")).alias("correction_occurrences")
    )


def word_collocations(lines: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Pairs of adjacent tokens that occur twice or more, and together more often than chance allows.

    ``score`` is the log-likelihood ratio of the pair's two-by-two table: both words in place, only the first,
    only the second, or neither. Pairs are counted first; what the tokens occur in is added up
    from these counts, which are stored so that joins can split the pairs of a very frequent token.
    """
    tokens = tokenize("line")
    adjacent = F.arrays_zip(F.slice(tokens, 1, F.size(tokens) - 1).alias("a"), F.slice(tokens, 2, F.size(tokens) - 1).alias("b"))
    pairs = lines.where(F.size(tokens) > 1).select(F.explode(adjacent).alias("pair"))
    counts = stored_side(pairs.groupBy("pair.a", "pair.b").agg(F.count("*").alias("n")), "word-pairs")
    total = float(counts.agg(F.sum("n")).first()[0] or 0)
    first = stored_side(counts.groupBy("a").agg(F.sum("n").cast("double").alias("row")), "first-words")
    second = stored_side(counts.groupBy("b").agg(F.sum("n").cast("double").alias("column")), "second-words")
    both, row, column, n = F.col("n").cast("double"), F.col("row"), F.col("column"), F.lit(total)
    cells = [
        (both, row * column / n), (row - both, row * (n - column) / n),
        (column - both, (n - row) * column / n), (n - row - column + both, (n - row) * (n - column) / n),
    ]
    parts = [F.when(seen > 0, seen * F.ln(seen / expected)).otherwise(0.0) for seen, expected in cells]
    score = F.round(2 * (parts[0] + parts[1] + parts[2] + parts[3]), 6)
    return (
        counts.where("n >= 2").join(first, "a").join(second, "b").where(both > cells[0][1])
        .select(F.col("a").alias("first_word"), F.col("b").alias("second_word"), F.col("n").alias("occurrences"), score.alias("score"))
        .where(F.col("score") >= min_score)
    )


# Jobs over a tables folder.


def word_typos_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likely misspellings, with the frequent word that was meant."""
    return word_typos(read_table(spark, tables_dir, "text_lines"))


def word_collocations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacent words that occur together more often than chance allows."""
    return word_collocations(read_table(spark, tables_dir, "text_lines"))
