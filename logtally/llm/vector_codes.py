"""Compress vectors to short codes with a codebook for each part of the vector.

A vector is cut into equal parts, and each part is stored as the number of the nearest entry of its
codebook. Components are whole numbers, so results do not depend on how rows are spread over tasks.

The nearest entry is found by equal-average search. Entries lie in the order of the sum of their
components. By the Cauchy-Schwarz inequality, the squared gap between two sums, divided by the number
of components, is at most the squared distance. The search starts at the part's own sum, goes
outwards on both sides, and ends where this bound exceeds the best distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.session import scratch_path
from logtally.sources.tables import read_table

#: Components are multiplied by this and rounded down.
SCALE = 1024
#: Parts that are searched together, and entries that the search goes outwards at a time.
_TOGETHER, _STEP = 1024, 16


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts`` the nearest row of ``entries``, of equally near ones the first, and the
    squared distance. Both hold whole numbers whose squared distances fit in 64 bits."""
    width = parts.shape[1]
    largest = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0))
    # Products of doubles are faster, and exact up to 2**53.
    kind = np.float64 if 4 * width * int(largest) ** 2 < 1 << 53 else np.int64
    order = np.argsort(entries.sum(axis=1), kind="stable")
    table = entries[order].astype(kind)
    entry_sums, entry_squares = table.sum(axis=1), (table * table).sum(axis=1)
    found = np.full(len(parts), len(entries))
    best = np.full(len(parts), np.iinfo(np.int64).max)
    by_sum = np.argsort(parts.sum(axis=1), kind="stable")

    for start in range(0, len(parts), _TOGETHER):
        rows = by_sum[start : start + _TOGETHER]
        own = parts[rows].astype(kind)
        sums, squares = own.sum(axis=1), (own * own).sum(axis=1)
        near, index = best[rows], found[rows]

        def look(chosen: np.ndarray, a: int, b: int) -> None:
            distance = squares[chosen, None] + entry_squares[a:b] - 2 * (own[chosen] @ table[a:b].T)
            least = distance.min(axis=1)
            first = np.where(distance == least[:, None], order[a:b], len(entries)).min(axis=1)
            least = least.astype(np.int64)
            better = (least < near[chosen]) | ((least == near[chosen]) & (first < index[chosen]))
            near[chosen[better]], index[chosen[better]] = least[better], first[better]

        def open_at(entry: int) -> np.ndarray:
            gap = (sums - entry_sums[entry]).astype(np.float64)
            # Rounding may only prolong the search.
            return np.flatnonzero(gap * gap / width * (1 - 1e-9) <= near)

        low = max(0, np.searchsorted(entry_sums, sums[0]) - _STEP // 2)
        high = min(len(entries), np.searchsorted(entry_sums, sums[-1], "right") + _STEP // 2)
        look(np.arange(len(rows)), low, high)
        while low > 0 or high < len(entries):
            below = open_at(low - 1) if low > 0 else ()
            if len(below):
                look(below, max(0, low - _STEP), low)
            low = max(0, low - _STEP) if len(below) else 0
            above = open_at(high) if high < len(entries) else ()
            if len(above):
                look(above, high, min(len(entries), high + _STEP))
            high = min(len(entries), high + _STEP) if len(above) else len(entries)
        best[rows], found[rows] = near, index
    return found, best


def _whole_parts(vectors: pa.Array, parts: int, size: int) -> np.ndarray:
    """The vectors as whole numbers, by row, part and component; zeros fill up the last part."""
    width = -(-size // parts)
    most = isqrt((1 << 62) // (width * parts)) // 2
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    with np.errstate(over="ignore"):
        whole = np.clip(np.floor(values * SCALE), -most, most).astype(np.int64)
    return np.pad(whole, ((0, 0), (0, width * parts - size))).reshape(-1, parts, width)


def _first_vectors(kept: DataFrame, count: int) -> pa.Table:
    """The vectors of the ``count`` least ids, one for each."""
    ids, vectors = [], []
    rest = kept.where("id is not null")
    while len(ids) < count:
        rows = rest.orderBy("id", "vector").limit(count - len(ids)).collect()
        for row in rows:
            if not ids or row["id"] != ids[-1]:
                ids.append(row["id"])
                vectors.append(row["vector"])
        if not rows:
            break
        rest = kept.where(F.col("id") > F.lit(ids[-1]))
    return pa.table({"vector": pa.array(vectors, pa.list_(pa.float64()))})


def learn_codebooks(kept: DataFrame, size: int, parts: int, entries: int, rounds: int) -> np.ndarray:
    """The codebooks (part, entry, component) after ``rounds`` of assigning all parts of ``kept(id, vector)``
    and moving every entry to the mean of its parts, rounded down.

    They start as the vectors of the least ids. The driver sees one row of sums for each entry.
    """
    first = _first_vectors(kept, entries)["vector"].combine_chunks()
    books = _whole_parts(first, parts, size).transpose(1, 0, 2)
    width = books.shape[2]

    def sums_with(books: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
            for batch in batches:
                vectors = _whole_parts(batch.column(0), parts, size)
                for part in range(parts):
                    code, _ = nearest_entries(vectors[:, part], books[part])
                    np.add.at(sums[part], code, vectors[:, part])
                    counts[part] += np.bincount(code, minlength=len(counts[part]))
            part, entry = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
                names=["part", "entry", "n", "sums"],
            )

        return run

    for _ in range(rounds if books.shape[1] else 0):
        totals = [F.sum(F.get("sums", F.lit(k)).cast("decimal(28,0)")) for k in range(width)]
        moved = (
            kept.select("vector").mapInArrow(sums_with(books), "part long, entry long, n long, sums array<long>")
            .groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*totals).alias("sums")).collect()
        )
        books = books.copy()
        for row in moved:
            books[row["part"], row["entry"]] = [int(total) // row["n"] for total in row["sums"]]
    return books


def encode_vectors(
    vectors: DataFrame,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """The code of every vector, and what it loses.

    Returns the id, ``code`` (two hexadecimal digits for each part), ``error`` (the squared distance
    between the vector and what its code stands for, in units of ``1 / SCALE``), ``label_error`` (the errors
    of all vectors with the same label) and ``codebooks_sha256`` (of all components of the
    codebooks, as decimal numbers with commas between).

    Left out are vectors that are null or empty, hold a null, infinite or undefined component, or differ in length
    from the vector with the least id. Components too large for the error to fit in 64 bits count as the largest that
    fit. If the length is no multiple of ``parts``, zeros are added. Null labels are one label. Rows that repeat
    an id are coded each; one of them, the least, may start a codebook. Rows with a null id
    are coded, too, but start none; where all ids are null, codes and errors are null. An empty
    table gives an empty result.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has two digits for each part: entries must be 1 to 256")
    spark = vectors.sparkSession
    base = scratch_path(spark, "vector-codes")
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = vectors.select(
        F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), F.col(label_column).alias("label")
    ).where((F.size("vector") > 0) & finite)
    least = usable.orderBy(F.col("id").asc_nulls_last(), "vector").select(F.size("vector").alias("size")).first()
    size = least["size"] if least else parts
    kept = usable.where(F.size("vector") == size)
    books = learn_codebooks(kept, size, parts, entries, rounds)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, error = [None] * batch.num_rows, [None] * batch.num_rows
            if books.shape[1] and batch.num_rows:
                vectors = _whole_parts(batch.column(2), parts, size)
                found = [nearest_entries(vectors[:, part], books[part]) for part in range(parts)]
                codes = [bytes(row).hex() for row in np.stack([code for code, _ in found], axis=1).astype(np.uint8)]
                error = sum(distance for _, distance in found)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(codes, pa.string()), pa.array(error, pa.int64())],
                names=["id", "label", "code", "error"],
            )

    schema = T.StructType([kept.schema["id"], kept.schema["label"]]).add("code", "string").add("error", "long")
    kept.select("id", "label", "vector").mapInArrow(run, schema).write.parquet(f"{base}/codes")
    coded = spark.read.parquet(f"{base}/codes")
    # Stored, so that a join too large to broadcast shuffles both sides and can split a frequent label.
    coded.groupBy("label").agg(F.try_sum("error").alias("label_error")).write.parquet(f"{base}/labels")
    labels = spark.read.parquet(f"{base}/labels").withColumnRenamed("label", "same")
    return coded.join(labels, F.col("label").eqNullSafe(F.col("same"))).select(
        F.col("id").alias(id_column), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def encode_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings."""
    return encode_vectors(read_table(spark, tables_dir, "embeddings"))
