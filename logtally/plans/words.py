"""Word counts and text statistics over lines of text files.

Lines are tokenized by JVM regular expressions and exploded into one row per
token; the counts use ordinary aggregations, whose map-side partial
aggregation absorbs frequent words before the shuffle. A file that holds a
large share of all lines is spread over many tasks because grouping keys
include the token, or because its per-file measures are partial aggregates.
"""

from __future__ import annotations

import argparse
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.functions.text import fold_case, tokenize, tokenize_kept
from logtally.operators.joins import stored_side
from logtally.operators.records import sort_output
from logtally.session import job_session
from logtally.sources.tables import read_table
from logtally.sources.text import read_tsv_pairs, scan_text, write_tsv

# Token counts over all lines (DuckDB dialect; the character class lists the six separators).
WORD_COUNT_SQL = r"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\x0B\f\r]+')) AS word FROM text_lines)
GROUP BY word
"""

# Token counts per file.
WORD_COUNT_BY_FILE_SQL = r"""
SELECT path, word, count(*) AS count
FROM (SELECT path, unnest(regexp_extract_all(line, '[^ \t\n\x0B\f\r]+')) AS word FROM text_lines)
GROUP BY path, word
"""

# Files containing each token and its total count.
WORD_DOCUMENT_FREQUENCY_SQL = r"""
SELECT word, count(DISTINCT path) AS files, count(*) AS count
FROM (SELECT path, unnest(regexp_extract_all(line, '[^ \t\n\x0B\f\r]+')) AS word FROM text_lines)
GROUP BY word
"""

# The 100 most frequent tokens, ties by token.
TOP_WORDS_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM (SELECT word, count(*) AS count
      FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\x0B\f\r]+')) AS word FROM text_lines)
      GROUP BY word)
QUALIFY rank <= 100
"""

# Per-file line, blank-line, token, distinct-token and byte counts.
FILE_TEXT_STATS_SQL = r"""
WITH l AS (SELECT path, line, regexp_extract_all(line, '[^ \t\n\x0B\f\r]+') AS toks FROM text_lines),
s AS (SELECT path, count(*) AS lines,
             count(*) FILTER (WHERE len(toks) = 0) AS blank_lines,
             sum(len(toks))::BIGINT AS tokens,
             sum(octet_length(encode(line)) + 1)::BIGINT AS bytes
      FROM l GROUP BY path),
d AS (SELECT path, count(DISTINCT w) AS distinct_tokens
      FROM (SELECT path, unnest(toks) AS w FROM l) GROUP BY path)
SELECT s.path, lines, blank_lines, tokens, coalesce(distinct_tokens, 0) AS distinct_tokens, bytes
FROM s LEFT JOIN d ON s.path = d.path
"""

# Both token forms per line.
TOKENIZE_LINES_SQL = r"""
SELECT path, "offset",
       regexp_extract_all(line, '[^ \t\n\x0B\f\r]+') AS tokens,
       CASE WHEN line = '' THEN ['']
            WHEN len(regexp_extract_all(line, '[^ \t\n\x0B\f\r]+')) = 0 THEN []::VARCHAR[]
            WHEN regexp_matches(line, '^[ \t\n\x0B\f\r]')
              THEN list_concat([''], regexp_extract_all(line, '[^ \t\n\x0B\f\r]+'))
            ELSE regexp_extract_all(line, '[^ \t\n\x0B\f\r]+') END AS tokens_kept
FROM text_lines
"""

# The ten words of each file with the highest frequency times inverse file frequency.
FILE_KEYWORDS_SQL = r"""
WITH t AS (SELECT path, unnest(regexp_extract_all(line, '[^ \t\n\x0B\f\r]+')) AS word FROM text_lines),
c AS (SELECT path, word, count(*) AS occurrences FROM t GROUP BY ALL),
s AS (SELECT path, word, occurrences,
        round(occurrences * ln((SELECT count(DISTINCT path) FROM text_lines) / count(*) OVER (PARTITION BY word)), 6) AS score
      FROM c)
SELECT path, row_number() OVER (PARTITION BY path ORDER BY score DESC, word) AS rank, word, occurrences, score
FROM s QUALIFY rank <= 10
"""

# Token counts in the reason text of bounced events; events = rows holding the token.
BOUNCE_REASON_WORDS_SQL = r"""
WITH r AS (SELECT row_number() OVER () AS rid, reason FROM mail_events
           WHERE status = 'bounced' AND reason IS NOT NULL),
t AS (SELECT rid, unnest(regexp_extract_all(reason, '[^ \t\n\x0B\f\r]+')) AS word FROM r)
SELECT word, count(*) AS count, count(DISTINCT rid) AS events FROM t GROUP BY word
"""


def words_of(lines: DataFrame, column: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per token occurrence: ``keep`` columns and ``word``."""
    return lines.select(*(keep or []), F.explode(tokenize(column)).alias("word"))


def word_count(lines: DataFrame, column: str = "line") -> DataFrame:
    """Case-sensitive token counts ``(word, count)``."""
    return words_of(lines, column).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_by_file(lines: DataFrame) -> DataFrame:
    """Token counts per ``(path, word)``."""
    return (
        words_of(lines, keep=["path"])
        .groupBy("path", "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def word_document_frequency(lines: DataFrame) -> DataFrame:
    """Per token: number of files containing it and total occurrences.

    Counted per (word, path) first, then per word, so the distinct count needs
    no second pass over the tokens.
    """
    per_file = words_of(lines, keep=["path"]).groupBy("word", "path").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("files"), F.sum("n").cast("bigint").alias("count")
    )


def top_words(lines: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent tokens with rank, ties broken by token (code-point order).

    ``orderBy().limit()`` runs as a per-task top-n followed by a merge of those
    small lists, so no task sorts the whole vocabulary.
    """
    top = word_count(lines).orderBy(F.col("count").desc(), F.col("word").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "count")


def file_text_stats(lines: DataFrame) -> DataFrame:
    """Per file: lines, blank lines, tokens, distinct tokens and UTF-8 bytes (line breaks included).

    One row per token (and one per blank line) feeds a single aggregation; the
    line-level measures are taken from the first row of each line.
    """
    exploded = lines.select(
        "path", "line", F.posexplode_outer(tokenize("line")).alias("pos", "word")
    )
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    return exploded.groupBy("path").agg(
        F.count(F.when(first, True)).alias("lines"),
        F.count(F.when(F.col("pos").isNull(), True)).alias("blank_lines"),
        F.count("word").alias("tokens"),
        F.count_distinct("word").alias("distinct_tokens"),
        F.sum(F.when(first, F.octet_length("line") + 1)).cast("bigint").alias("bytes"),
    )


def approx_distinct_words(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per file: exact line count and a HyperLogLog++ estimate of distinct tokens.

    The sketch is a fixed-size partial aggregate, so a file with a tenth of all
    lines is merged from many small sketches instead of a large distinct set.
    """
    exploded = lines.select("path", F.posexplode_outer(tokenize("line")).alias("pos", "word"))
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    return exploded.groupBy("path").agg(
        F.count(F.when(first, True)).alias("lines"),
        F.approx_count_distinct("word", rsd).cast("bigint").alias("est_distinct"),
    )


def approx_top_words(lines: DataFrame, support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Tokens that make up ``support`` or more of all tokens, with estimated counts.

    One aggregate with a bounded summary (Spark's ``approx_top_k``). With ten counters per
    ``1 / error``, an estimate is within ``error / 2`` of all tokens of the true count, so the
    cut lets in no token below ``support - error``.
    """
    most, counters = math.ceil(2 / support), math.ceil(10 / error)
    words = lines.select(F.explode(tokenize("line")).alias("word"))
    found = words.agg(F.count("word").alias("total"), F.expr(f"approx_top_k(word, {most}, {counters})").alias("top"))
    return (
        found.select("total", F.explode("top").alias("t"))
        .where(F.col("t.count") >= (support - error / 2) * F.col("total"))
        .select(F.col("t.item").alias("word"), F.col("t.count").alias("est_count"))
    )


def file_keywords(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` words that set each file apart: frequent in it, rare in the other files.

    A word scores its occurrences in the file times the logarithm of all files over those that
    hold it, rounded to six decimals; equal scores follow the word's code points. The counts are
    stored, as both the file frequencies and the scores need them, and so are the frequencies, so
    that the join can split a word found in very many files. Each task cuts a file's words to ``n``
    before the shuffle.
    """
    counts = stored_side(word_count_by_file(lines), "words-by-file")
    holding = stored_side(counts.groupBy("word").agg(F.count(F.lit(1)).alias("holding")), "files-by-word")
    files = lines.agg(F.count_distinct("path")).scalar()
    score = F.round(F.col("count") * F.ln(files / F.col("holding")), 6)
    best = Window.partitionBy("path").orderBy(F.col("score").desc(), "word")
    return (
        counts.join(holding, "word")
        .select("path", "word", F.col("count").alias("occurrences"), score.alias("score"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= n)
        .select("path", "rank", "word", "occurrences", "score")
    )


def tokenize_lines(lines: DataFrame) -> DataFrame:
    """Each line's tokens, plain and in the legacy form with a leading empty token."""
    return lines.select(
        "path", "offset", tokenize("line").alias("tokens"), tokenize_kept("line").alias("tokens_kept")
    )


def bounce_reason_words(events: DataFrame) -> DataFrame:
    """Token counts in bounce diagnostics, and the number of bounced events holding each token.

    A row's tokens are sorted, and the first of each run of equal ones marks the row once,
    so one pass gives both the occurrences and the events.
    """
    rows = events.where((F.col("status") == "bounced") & F.col("reason").isNotNull()).select(
        F.array_sort(tokenize("reason")).alias("toks")
    )
    exploded = rows.select("toks", F.posexplode("toks").alias("pos", "word"))
    first_in_row = ~F.col("word").eqNullSafe(F.get("toks", F.col("pos") - 1))
    return exploded.groupBy("word").agg(
        F.count(F.lit(1)).alias("count"), F.count(F.when(first_in_row, True)).alias("events")
    )


def lower_word_count(lines: DataFrame, column: str = "line") -> DataFrame:
    """Token counts after full Unicode lower-casing of each line."""
    return word_count(lines.select(fold_case(column).alias(column)), column)


def word_count_files(
    spark: SparkSession, input_dir: str, output_dir: str, mode: str = "errorifexists"
) -> DataFrame:
    """Text files in, lower-cased ``word<TAB>count`` part files out, each sorted by word.

    Reads every text file under ``input_dir``, counts lower-cased tokens and
    writes headerless tab-separated part files plus a ``_SUCCESS`` marker to
    ``output_dir``. Each part file is sorted by word (code-point order) within
    the hash partitioning the count already produced, so the sort adds no
    shuffle. Fails if ``output_dir`` exists unless ``mode`` says otherwise.
    Returns the written files read back.
    """
    counts = lower_word_count(scan_text(spark, input_dir))
    write_tsv(sort_output(counts, "word"), output_dir, mode=mode)
    return read_tsv_pairs(spark, output_dir)


def main(argv: list[str] | None = None) -> None:
    """Command line: ``python -m logtally.plans.words --input DIR --output DIR [--overwrite]``."""
    parser = argparse.ArgumentParser(description="Lower-cased word count of text files to TSV.")
    parser.add_argument("--input", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--overwrite", action="store_true")
    args = parser.parse_args(argv)
    spark = job_session("word_count_files")
    word_count_files(spark, args.input, args.output, "overwrite" if args.overwrite else "errorifexists")


# Jobs over a tables folder.


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-sensitive token counts ``(word, count)``."""
    return word_count(read_table(spark, tables_dir, "text_lines"))


def word_count_by_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts per ``(path, word)``."""
    return word_count_by_file(read_table(spark, tables_dir, "text_lines"))


def word_document_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per token: number of files containing it and total occurrences."""
    return word_document_frequency(read_table(spark, tables_dir, "text_lines"))


def top_words_job(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most frequent tokens with rank, ties broken by token (code-point order)."""
    return top_words(read_table(spark, tables_dir, "text_lines"), n)


def file_text_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines, blank lines, tokens, distinct tokens and UTF-8 bytes (line breaks included)."""
    return file_text_stats(read_table(spark, tables_dir, "text_lines"))


def approx_distinct_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: exact line count and a HyperLogLog++ estimate of distinct tokens."""
    return approx_distinct_words(read_table(spark, tables_dir, "text_lines"))


def approx_top_words_job(
    spark: SparkSession, tables_dir: str, support: float = 0.001, error: float = 0.0005
) -> DataFrame:
    """Heavy-hitter tokens (count >= ``support`` of all tokens) from bounded-memory summaries."""
    return approx_top_words(read_table(spark, tables_dir, "text_lines"), support, error)


def file_keywords_job(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ten words that best characterize each file."""
    return file_keywords(read_table(spark, tables_dir, "text_lines"), n)


def tokenize_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's tokens, plain and in the legacy form with a leading empty token."""
    return tokenize_lines(read_table(spark, tables_dir, "text_lines"))


def bounce_reason_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts in bounce diagnostics, and the number of bounced events holding each token."""
    return bounce_reason_words(read_table(spark, tables_dir, "mail_events"))


if __name__ == "__main__":
    main()
