"""Language identification with a character language model per language.

Each language has an interpolated Kneser-Ney model over the characters of its words.
The models share sorted arrays of packed n-grams, with a column of log
probabilities per language, so one binary search answers for all of them. A text gets
the language with the lowest cross-entropy per character. It is rejected if that
is higher than nearly all labelled text of the language shows.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.texts import map_texts
from logtally.session import scratch_path
from logtally.sources.tables import read_table

ORDER = 4
#: Different n-grams times languages that the models hold, at most: 4 bytes each, in the driver and in every task.
MAX_ENTRIES = 1 << 25
#: Labelled documents on which the rejection limits are set, at most.
MAX_CALIBRATION = 20_000
#: Share of a language's labelled documents that its limit accepts.
ACCEPTED_SHARE = 0.999
UNDETERMINED = "und"

#: Log probability of a character that no labelled text has.
UNSEEN = np.float32(np.log(1e-6))
#: Words are runs of letters; digits, fractions and superscripts are none.
LETTER = r"\p{L}"
_WORDS = regex.compile(f"{LETTER}+")


def word_grams(words: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """For each character of each word, and the blank after it, the n-grams that end there.

    Returns one array per order (1 to ``ORDER``) of n-grams as packed UTF-16 characters (rare scripts take two
    for a letter), and the number of the word of each position. Words begin after a blank; where an
    n-gram would reach further back, it stops at the blank.
    """
    joined = "".join([f" {w} " for w in words])
    chars = np.frombuffer(joined.encode("utf-16-le"), "<u2").astype(np.uint64)
    blanks = np.flatnonzero(chars == ord(" "))
    starts = blanks[::2]
    word = np.repeat(np.arange(len(words)), blanks[1::2] - starts + 1)
    place = np.arange(len(chars)) - starts[word]
    grams, packed = [chars], chars
    for n in range(1, ORDER):
        earlier = np.zeros_like(chars)
        earlier[n:] = chars[:-n] if n < len(chars) else 0
        packed = np.where(place >= n, packed | earlier << np.uint64(16 * n), packed)
        grams.append(packed)
    inner = place > 0
    return [g[inner] for g in grams], word[inner]


@dataclass
class LanguageModels:
    """Arrays per order with a column per language: ``keys[n]`` (sorted), the packed n-grams with
    ``log_p[n]``, and ``contexts[n]`` (sorted) with the log weight ``log_back[n]`` of the next lower order."""

    languages: list[str]
    keys: list[np.ndarray]
    log_p: list[np.ndarray]
    contexts: list[np.ndarray]
    log_back: list[np.ndarray]

    @staticmethod
    def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
        return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)

    def log_probabilities(self, grams: list[np.ndarray]) -> np.ndarray:
        """Log probability of the last character of each n-gram after the others, per language."""
        out = np.zeros((len(grams[0]), len(self.languages)), np.float32)
        rest = np.arange(len(grams[0]))
        for n in range(ORDER, 0, -1):
            if n > 1:  # where the n-gram stops at a word's start, a lower order has it
                shorter = grams[n - 1][rest] == grams[n - 2][rest]
                later, rest = rest[shorter], rest[~shorter]
            else:
                later = rest[:0]
            gram = grams[n - 1][rest]
            at, found = self._find(self.keys[n - 1], gram)
            out[rest[found]] += self.log_p[n - 1][at[found]]
            rest, gram = rest[~found], gram[~found]
            if n == 1:
                out[rest] += UNSEEN
            else:
                at, found = self._find(self.contexts[n - 1], gram >> np.uint64(16))
                out[rest[found]] += self.log_back[n - 1][at[found]]
            rest = np.concatenate([rest, later])
        return out

    def cross_entropies(self, texts: Iterator[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character of each text in each language, and the characters counted."""
        numbers: dict[str, int] = {}
        found = [
            np.array([numbers.setdefault(w, len(numbers)) for w in _WORDS.findall(text.decode().lower())], np.int64)
            for text in texts
        ]
        words = list(numbers)
        totals, lengths = np.zeros((len(words), len(self.languages))), np.zeros(len(words), np.int64)
        for start in range(0, len(words), 50_000):
            part = words[start : start + 50_000]
            grams, word = word_grams(part)
            first = np.flatnonzero(np.diff(word, prepend=-1))
            totals[start : start + len(part)] = np.add.reduceat(self.log_probabilities(grams), first, axis=0)
            lengths[start : start + len(part)] = np.diff(first, append=len(word))
        size = np.array([lengths[w].sum() for w in found], np.int64)
        sums = np.array([totals[w].sum(axis=0) for w in found]).reshape(len(found), len(self.languages))
        return -sums / np.maximum(size, 1)[:, None], size


def gram_counts(words: DataFrame) -> DataFrame:
    """How often every n-gram (packed) occurs in each language of ``words(lang, word, n)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            grams, word = word_grams(batch.column(1).to_pylist())
            coded = batch.column(0).dictionary_encode()
            lang = coded.indices.to_numpy()[word]
            times = batch.column(2).to_numpy()[word]
            # Where an n-gram stops at a word's start, several orders hold the same one.
            new = [np.ones(len(word), bool), *[a != b for a, b in zip(grams[1:], grams, strict=False)]]
            counted = pa.table({
                "lang": np.concatenate([lang[k] for k in new]),
                "gram": np.concatenate([g[k] for g, k in zip(grams, new, strict=True)]).view(np.int64),
                "n": np.concatenate([times[k] for k in new]),
            }).group_by(["lang", "gram"]).aggregate([("n", "sum")]).combine_chunks()
            names = coded.dictionary.take(counted["lang"].combine_chunks())
            for part in pa.table({"lang": names, "gram": counted["gram"], "n": counted["n_sum"]}).to_batches():
                yield part

    counts = words.select("lang", "word", "n").mapInArrow(count, "lang string, gram long, n long")
    return counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def kneser_ney_counts(counts: DataFrame) -> DataFrame:
    """The counts that Kneser-Ney smoothing uses, by language, order and packed n-gram.

    The highest order, and n-grams at a word's start, count occurrences; the others count the
    different characters before them.
    """
    first = [F.shiftrightunsigned("gram", 16 * n) for n in range(ORDER)]
    size = F.lit(1)
    for n in range(1, ORDER):
        size = F.when(first[n] != 0, n + 1).otherwise(size)
    sized = counts.withColumn("size", size)
    at_start = F.lit(False)
    for n in range(1, ORDER - 1):
        at_start = at_start | ((F.col("size") == n + 1) & (first[n] == ord(" ")))
    mask = F.element_at(F.array(*[F.lit((1 << 16 * n) - 1) for n in range(ORDER)]), F.col("size"))
    own = sized.where((F.col("size") == ORDER) | at_start).select("lang", "size", "gram", "n")
    before = (
        sized.where("size > 1").withColumn("gram", F.col("gram").bitwiseAND(mask)).withColumn("size", F.col("size") - 1)
        .groupBy("lang", "size", "gram").agg(F.count("*").alias("n"))
    )

    return own.unionByName(before).groupBy("lang", "size", "gram").agg(F.sum("n").alias("n"))


def build_models(counts: pa.Table) -> LanguageModels:
    """Interpolated Kneser-Ney models from the rows of ``kneser_ney_counts``."""
    coded = counts["lang"].combine_chunks().dictionary_encode()
    names = coded.dictionary.to_pylist()
    languages = sorted(names)
    lang = np.array([languages.index(x) for x in names], np.int64)[coded.indices.to_numpy()]
    sizes, grams, times = (counts[c].to_numpy() for c in ("size", "gram", "n"))
    grams = grams.view(np.uint64)
    models = LanguageModels(languages, [], [], [], [])
    for size in range(1, ORDER + 1):
        rows = np.flatnonzero(sizes == size)
        keys = np.unique(grams[rows])
        contexts, context = np.unique(keys >> np.uint64(16), return_inverse=True)
        # The log probabilities of the n-grams without their first character.
        below = np.full((len(keys), len(languages)), UNSEEN)
        if size > 1:
            at, found = models._find(models.keys[-1], keys & np.uint64((1 << 16 * (size - 1)) - 1))
            below[found] = models.log_p[-1][at[found]]
        log_p = np.empty_like(below)
        log_back = np.zeros((len(contexts), len(languages)), np.float32)
        for number in range(len(languages)):
            own = rows[lang[rows] == number]
            key, n = np.searchsorted(keys, grams[own]), times[own].astype(np.float64)
            before = context[key]
            once, twice = (n == 1).sum(), (n == 2).sum()
            discount = min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.5
            total = np.bincount(before, n, len(contexts))
            back = discount * np.bincount(before, minlength=len(contexts)) / np.maximum(total, 1)
            seen = total > 0
            log_back[seen, number] = np.log(back[seen])
            # What this language lacks but another has falls back to the next lower order.
            log_p[:, number] = log_back[context, number] + below[:, number]
            log_p[key, number] = np.log(
                (n - discount) / total[before] + back[before] * np.exp(below[key, number].astype(np.float64))
            )
        models.keys.append(keys)
        models.log_p.append(log_p)
        models.contexts.append(contexts)
        models.log_back.append(log_back)
    return models


def fit_languages(
    labelled: DataFrame, text_column: str = "text", lang_column: str = "lang", max_entries: int | None = MAX_ENTRIES
) -> LanguageModels:
    """Fit a model per language on all rows with a non-null language.

    The models tell all n-grams apart. If there are more than ``max_entries`` (n-grams times languages), the
    languages with the most learn from a sample of their texts, a quarter each time, until
    the models fit. With ``None``, all rows count, whatever memory that takes.
    """
    spark = labelled.sparkSession
    base = scratch_path(spark, "languages")
    lang, text = F.col(lang_column).cast("string"), F.col(text_column)
    shares: dict[str, float] = {}
    for attempt in itertools.count():
        rows = labelled.where(lang.isNotNull())
        if shares:
            share = F.element_at(F.create_map(*[F.lit(x) for pair in shares.items() for x in pair]), lang)
            rows = rows.where(F.pmod(F.xxhash64(text), F.lit(1 << 30)) < share * (1 << 30))
        words = (
            rows.select(lang.alias("lang"), F.explode(F.split(F.lower(text), f"[^{LETTER}]+")).alias("word"))
            .where("word != ''").groupBy("lang", "word").agg(F.count("*").alias("n"))
        )
        gram_counts(words).write.parquet(f"{base}/{attempt}")
        counts = spark.read.parquet(f"{base}/{attempt}")
        sizes = {row["lang"]: row["count"] for row in counts.groupBy("lang").count().collect()}
        if max_entries is None or counts.select("gram").distinct().count() * len(sizes) <= max_entries:
            return build_models(kneser_ney_counts(counts).toArrow())
        mean = sum(sizes.values()) / len(sizes)
        shares = {x: shares.get(x, 1.0) / (4 if n >= mean else 1) for x, n in sizes.items()}


def identify_languages(
    docs: DataFrame,
    labelled: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
    max_calibration: int = MAX_CALIBRATION,
) -> DataFrame:
    """The language of every whole text, learned from the rows where ``labelled`` holds.

    Returns ``lang_pred``, ``score`` (0 to 1: the language's share of the likelihood, over 100
    characters at most), ``cross_entropy`` (nats per character) and ``accepted``: the text is as likely
    as nearly all labelled texts of that language, judged by ``max_calibration`` of them. A null text, or one without a letter, is
    ``und`` with score 0; so is every text when no row has a language. Repeated rows get the
    same answer; an empty table gives an empty result.
    """
    known = docs.where(labelled & F.col(lang_column).isNotNull())
    models = fit_languages(known, text_column, lang_column)

    def answers(limits: dict[str, float]):
        def of_batch(texts: Iterator[bytes]) -> list[tuple]:
            entropies, sizes = models.cross_entropies(texts)
            rows = []
            for entropy, size in zip(entropies, sizes.tolist(), strict=True):
                if not size or not len(entropy):
                    rows.append((UNDETERMINED, 0.0, None, False))
                    continue
                best = int(entropy.argmin())
                share = 1 / np.exp((entropy[best] - entropy) * min(size, 100)).sum()
                language, least = models.languages[best], float(entropy[best])
                rows.append((language, float(share), least, least <= limits.get(language, np.inf)))
            return rows

        return of_batch

    outputs = {"lang_pred": "string", "score": "double", "cross_entropy": "double", "accepted": "boolean"}
    lot = known.select(F.col(id_column).alias("_id")).orderBy(F.xxhash64("_id")).limit(max_calibration).distinct()
    sample = known.join(F.broadcast(lot), known[id_column] == lot["_id"], "left_semi")
    seen = map_texts(sample, outputs, lambda: answers({}), id_column, text_column, by_batch=True)
    limits = {
        row["lang_pred"]: row["most"]
        for row in seen.where("cross_entropy is not null").groupBy("lang_pred")
        .agg(F.percentile_approx("cross_entropy", ACCEPTED_SHARE, 10_000).alias("most")).collect()
    }
    return map_texts(docs, outputs, lambda: answers(limits), id_column, text_column, by_batch=True)


def held_out(id_column: str = "doc_id") -> Column:
    """A third of the documents, by a checksum of the id, on which nothing is learned."""
    return F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(3)) == 1


def identify_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all documents, learned from two thirds of them."""
    docs = read_table(spark, tables_dir, "documents")
    found = identify_languages(docs, ~held_out())
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "cross_entropy", "accepted")
