"""Quality rules for web documents: counts, and likeness to trusted text.

The likeness is the log-likelihood ratio of a document's hashed byte n-grams between two
multinomials, one counted over trusted documents and one over all documents,
divided by the number of n-grams. Text of the trusted kind scores near zero whatever its
length; symbols, capitals and layout that trusted text lacks pull the score down.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.texts import map_texts, utf8_texts
from logtally.sources.tables import read_table

BITS = 16
#: Lowest score per n-gram of a document that is kept.
MIN_SCORE = -0.3
#: Labelled documents that the trusted multinomial is counted on, at most.
MAX_TRUSTED = 20_000
#: Share of the trusted multinomial that follows the corpus, so that no ratio is infinite.
SMOOTHING = 0.01

_SYMBOLS = b"#*$%&|<>"
_BLANKS = b" \t\n\r\x0b\x0c"


def ngram_buckets(data: bytes) -> np.ndarray:
    """The hash bucket of every four bytes in a row."""
    if len(data) < 4:
        return np.empty(0, np.int64)
    grams = np.ndarray((len(data) - 3,), dtype="<u4", buffer=data, strides=(1,))
    return ((grams * np.uint32(2654435761)) >> np.uint32(32 - BITS)).astype(np.int64)


def ngram_log_ratios(
    docs: DataFrame,
    trusted: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_trusted: int = MAX_TRUSTED,
) -> np.ndarray:
    """Log ratio of the trusted to the corpus probability of each of the 65,536 buckets.

    All documents are counted; ``trusted`` holds the ids of trusted ones, at most
    ``max_trusted`` of which are used, chosen by a hash of the id. Each task adds its
    documents up before the shuffle. Without trusted text all ratios are zero.
    """
    chosen = (
        trusted.select(F.col(id_column).alias("_id")).where("_id is not null").distinct()
        .orderBy(F.xxhash64("_id"), "_id").limit(max_trusted)
    )
    marked = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text")).join(
        F.broadcast(chosen.withColumn("_trusted", F.lit(True))), "_id", "left"
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 << BITS), np.int64)
        for batch in batches:
            for text, is_trusted in zip(utf8_texts(batch.column(0)), batch.column(1).to_pylist(), strict=True):
                grams = np.bincount(ngram_buckets(text), minlength=1 << BITS)
                totals[0] += grams
                if is_trusted:
                    totals[1] += grams
        used = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(totals[0][used]), pa.array(totals[1][used])], names=["bucket", "n", "n_trusted"]
        )

    counted = marked.select("_text", "_trusted").mapInArrow(count, "bucket long, n long, n_trusted long")
    rows = counted.groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("n_trusted").alias("n_trusted")).toPandas()
    totals = np.zeros((2, 1 << BITS))
    totals[:, rows["bucket"].to_numpy(np.int64)] = rows[["n", "n_trusted"]].to_numpy(np.float64).T
    ratios = np.zeros(1 << BITS)
    if totals[1].any():
        # Every document is counted, so a bucket without a count is never asked for.
        seen = totals[0] > 0
        corpus, target = (n[seen] / n.sum() for n in totals)
        ratios[seen] = np.log((target / corpus + SMOOTHING) / (1 + SMOOTHING))
    return ratios


def repeated_words(words: list[bytes]) -> int:
    """Words within three-word windows that occur twice or more."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    again = times[window] > 1
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k : k + len(again)] |= again
    return int(covered.sum())


def rule_counts(data: bytes) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines and repeated words of a text."""
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    blanks = len(data) - len(data.translate(None, _BLANKS))
    return (
        len(words),
        len(data.decode()) - blanks,
        len(data) - len(data.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def judge(data: bytes, ratios: np.ndarray, min_score: float) -> tuple:
    """Rule counts, whether the base rules fail, whether the text is kept, and its score."""
    counts = rule_counts(data)
    n_words, repeats = counts[0], counts[-1]
    grams = ngram_buckets(data)
    score = float(ratios[grams].mean(dtype=np.float64)) if len(grams) else 0.0
    failed = n_words < 50 or 100 * repeats > 50 * n_words
    return *counts, failed, not failed and score >= min_score, score


def quality_rules(
    docs: DataFrame,
    trusted: DataFrame,
    min_score: float = MIN_SCORE,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_trusted: int = MAX_TRUSTED,
) -> DataFrame:
    """Rule counts, score and verdict of every document.

    A document fails the base rules with fewer than 50 words or with more than half of
    its words in repeated three-word windows. It is kept if it passes them and its
    ``score`` (the log-likelihood ratio per n-gram) is at least ``min_score``; no
    verdict is drawn by lot. ``trusted`` is a table of the ids of trusted
    documents, of which at most ``max_trusted`` are learned from. A null or empty text has no words and fails. Repeated rows are judged each;
    an empty table gives an empty result.
    """
    ratios = ngram_log_ratios(docs, trusted, id_column, text_column, max_trusted).astype(np.float32)

    outputs = dict.fromkeys(("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"), "long")
    outputs |= {"base_failed": "boolean", "kept": "boolean", "score": "double"}
    return map_texts(docs, outputs, lambda: partial(judge, ratios=ratios, min_score=min_score), id_column, text_column)


def keep_good_documents(
    docs: DataFrame,
    trusted: DataFrame,
    min_score: float = MIN_SCORE,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_trusted: int = MAX_TRUSTED,
) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``quality_rules`` keeps."""
    ratios = ngram_log_ratios(docs, trusted, id_column, text_column, max_trusted).astype(np.float32)
    place = docs.columns.index(text_column)

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [judge(text, ratios, min_score)[6] for text in utf8_texts(batch.column(place))]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(good, docs.schema)


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Ids of the documents that a reader labelled as good."""
    return labels.where(F.col("quality") == 1).select("doc_id")


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdict on every document, with the documents labelled good as trusted text."""
    docs = read_table(spark, tables_dir, "documents")
    return quality_rules(docs, trusted_ids(read_table(spark, tables_dir, "labels")))
