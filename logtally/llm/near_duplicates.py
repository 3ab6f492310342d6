"""Group documents that are nearly the same, by weighted minwise hashing with darts.

A document is the set of its five-word shingles, each weighted by how often it occurs. Hashing throws darts at the plane of
every shingle's weight and time, in fixed cells, so the same darts fall for the same
shingle in every document. A dart below the shingle's weight belongs to the document and hits
one coordinate of its signature; the earliest per coordinate stays. Two signatures
agree in a coordinate with a chance equal to the documents' (weighted) Jaccard similarity, and
only about k log k darts are thrown for k coordinates, however long a document is.

Documents that agree in all coordinates of a band are candidates; their weighted sets are then
compared exactly.
"""

from __future__ import annotations

import math

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.exact_duplicates import with_place
from logtally.llm.texts import map_texts
from logtally.operators.graph import connected_components
from logtally.session import scratch_path
from logtally.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: A pair with similarity 0.8 shares no band with a chance of 0.672**28, about 1 in 70,000.
BANDS, ROWS = 28, 5

#: Time is cut at 1/64, 1/32 ... 1 and then at every whole number.
_FIRST_CUTS = 7


def _mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _share(x: np.ndarray) -> np.ndarray:
    """Hashes as numbers from 0 to below 1."""
    return (x >> np.uint64(11)) * 2.0**-53


def _spans(first: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Begin and length of the time spans ``first`` to ``end - 1``."""
    cuts = [0.0 if i == 0 else 2.0 ** (i - _FIRST_CUTS) if i < _FIRST_CUTS else i - _FIRST_CUTS + 1.0 for i in range(first, end + 1)]
    return np.array(cuts[:-1]), np.diff(cuts)


def dart_signature(elements: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """``size`` coordinates of a weighted set of 64-bit ``elements`` with positive ``weights``."""
    # One cell per element and unit of its weight.
    units = np.ceil(weights).astype(np.int64)
    element = np.repeat(np.arange(len(elements)), units)
    unit = np.arange(len(element)) - np.repeat(np.cumsum(units) - units, units)
    cells = _mix(elements[element] + unit.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    inside = weights[element] - unit

    signature, filled = np.zeros(size, np.uint64), np.zeros(size, bool)
    enough = size * (math.log(size) + 2) / weights.sum()
    first, end = 0, max(1, _FIRST_CUTS - 1 + math.ceil(enough if enough > 1 else math.log2(enough) + 1))
    while True:
        begin, length = _spans(first, end)
        seeds = _mix(cells[:, None] ^ _mix(np.arange(first + 1, end + 1, dtype=np.uint64)))
        # The darts of a cell in a span: a Poisson draw with the span's length as mean.
        draw, chance = _share(seeds), np.exp(-length)
        below, found = chance, []
        cell, span = np.nonzero(draw >= below)
        while len(cell):
            found.append((cell, span))
            chance = chance * length / len(found)
            below = below + chance
            more = draw[cell, span] >= below[span]
            cell, span = cell[more], span[more]
        if found:
            number = np.repeat(np.arange(1, len(found) + 1, dtype=np.uint64), [len(c) for c, _ in found])
            cell, span = (np.concatenate(x) for x in zip(*found, strict=True))
            dart = _mix(seeds[cell, span] + number * np.uint64(0xD1B54A32D192ED03))
            coordinate = (dart % np.uint64(size)).astype(np.int64)
            use = (_share(_mix(dart ^ np.uint64(1))) < inside[cell]) & ~filled[coordinate]
            time = begin[span] + _share(_mix(dart ^ np.uint64(2))) * length[span]
            # Latest first, so that the earliest dart of a coordinate is written last and stays.
            order = np.flatnonzero(use)[np.argsort(-time[use], kind="stable")]
            signature[coordinate[order]] = dart[order]
            filled[coordinate[order]] = True
        if filled.all():
            return signature
        first, end = end, end + 1 + (end - first) // 4


def shingles(data: bytes, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of every ``words`` words in a row; of all words if there are fewer."""
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in data.split()], np.uint64)
    count = max(min(len(hashes), 1), len(hashes) - words + 1)
    total = np.zeros(count, np.uint64)
    for k in range(min(words, len(hashes))):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + count]
    return _mix(total)


def weighted_shingles(data: bytes) -> tuple[np.ndarray, np.ndarray, str]:
    """The different shingles of a text, how often each occurs, and a digest of both; empty without words."""
    elements, times = np.unique(shingles(data), return_counts=True)
    return elements, times, xxhash.xxh3_128_hexdigest(elements.tobytes() + times.tobytes()) if len(elements) else ""


def sketch_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``digest`` of each document's shingles, their number (``size``, repeats counted) and a hash per band of its signature."""

    def prepare():
        def of_text(data: bytes) -> tuple:
            elements, times, digest = weighted_shingles(data)
            if not digest:
                return "", 0, []
            signature = dart_signature(elements, times.astype(np.float64), BANDS * ROWS).reshape(BANDS, ROWS)
            bands = [xxhash.xxh3_64_intdigest(band.tobytes(), seed=k) for k, band in enumerate(signature)]
            return digest, int(times.sum()), np.array(bands, np.uint64).view(np.int64)

        return of_text

    return map_texts(docs, {"digest": "string", "size": "long", "bands": "longs"}, prepare, id_column, text_column)


def _shingle_sets(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``digest`` and 32-bit hashes of the shingles of each document.

    The first, second and further places of a shingle have hashes of their own, so what two documents
    have in common is the sum of the lesser weights.
    """

    def prepare():
        def of_text(data: bytes) -> tuple:
            elements, times, digest = weighted_shingles(data)
            place = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            placed = _mix(np.repeat(elements, times) + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            return digest, np.unique(placed.astype(np.uint32)).view(np.int32)

        return of_text

    return map_texts(docs, {"digest": "string", "shingles": "ints"}, prepare, id_column, text_column)


def near_duplicates(
    docs: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The group of near-duplicates of every document.

    Two documents are linked if the Jaccard similarity of their weighted shingle sets is ``min_similarity``
    or more; groups are the connected components of the links. Returns the id, ``class_id`` (the
    least id of the group) and ``class_size`` (its rows).

    Documents with the same shingles are one node of the graph, so copies cost one row each. In
    a first step each is compared with the most central document that it shares a band with, which
    joins most groups; only documents that share a band and are then still in different
    groups are compared with each other. No bucket is skipped or cut.

    Fewer than five words are one shingle. Texts without words, and null ones, are copies of
    each other. Rows that repeat are copies too; a null id is never a ``class_id`` unless
    the whole group has none. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    base = scratch_path(spark, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    sketches = stored(sketch_documents(docs, id_column, text_column).withColumnRenamed(id_column, "id"), "sketches")
    nodes = stored(
        sketches.groupBy("digest").agg(
            F.min("id").alias("id"), F.count("*").alias("n"), F.first("size").alias("size"), F.first("bands").alias("bands")
        ).withColumn("node", F.monotonically_increasing_id()),
        "nodes",
    )
    bands = nodes.select("node", F.explode("bands").alias("band"))
    shared = stored(bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "shared")
    members = stored(bands.join(shared, "band"), "members")
    # The most central document: the one that shares its bands with most others.
    central = stored(members.groupBy("node").agg(F.sum("n").alias("met")), "central")
    ranked = members.select("band", "node").join(central, "node").withColumn("rank", F.struct("met", "node"))
    leaders = stored(ranked.groupBy("band").agg(F.max("rank").alias("leader")), "leaders")

    # The shingles of all candidates. A repeated id may bring other texts, which the digest tells apart.
    wanted = members.select("node").distinct().join(nodes.select("node", "id", "digest"), "node").select(
        "node", F.col("id").alias("_id"), F.col("digest").alias("_digest")
    )
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    candidates = texts.join(wanted.select("_id"), texts["id"].eqNullSafe(F.col("_id")), "left_semi")
    sets = stored(
        _shingle_sets(candidates, "id", "text").join(wanted, F.col("digest") == F.col("_digest"))
        .where(F.col("id").eqNullSafe(F.col("_id"))).select("node", "shingles"),
        "shingles",
    )

    def compared(pairs: DataFrame) -> DataFrame:
        """``pairs(src, dst)`` with the ``similarity`` of their shingle sets."""
        one = sets.select(F.col("node").alias("src"), F.col("shingles").alias("a"))
        other = sets.select(F.col("node").alias("dst"), F.col("shingles").alias("b"))
        both = F.size(F.array_intersect("a", "b"))
        return pairs.join(one, "src").join(other, "dst").select(
            "src", "dst", (both / (F.size("a") + F.size("b") - both)).alias("similarity")
        )

    first = stored(
        members.select("band", "node").join(leaders, "band").groupBy(F.col("node").alias("dst"))
        .agg(F.max("leader").alias("leader")).select(F.col("leader.node").alias("src"), "dst"),
        "first",
    )
    to_leader = stored(compared(first), "to-leader")
    links = to_leader.where(F.col("similarity") >= min_similarity).select("src", "dst")
    joined = connected_components(links)
    labelled = stored(
        members.select("band", "node").join(joined, "node", "left")
        .select("band", "node", F.coalesce("component", "node").alias("label")),
        "labelled",
    )
    mixed = labelled.groupBy("band").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least < most")
    details = (
        to_leader.select(F.col("dst").alias("node"), F.col("src").alias("leader"), "similarity")
        .join(nodes.select("node", "bands"), "node").join(sets, "node")
    )
    rest = labelled.join(mixed.select("band"), "band").join(details, "node")
    a, b = (rest.select("band", *[F.col(c).alias(f"{c}_{k}") for c in rest.columns if c != "band"]) for k in "ab")
    # The join compares the sets itself, so it yields links and not candidates. Cheap
    # conditions come first: one minus the similarity is a metric, so documents whose
    # distances to the same leader differ too much have no link; and a pair is
    # compared in the first band that it shares only.
    size_a, size_b = F.size("shingles_a"), F.size("shingles_b")
    earlier = [F.slice(f"bands_{k}", 1, F.array_position("bands_a", F.col("band")).cast("int") - 1) for k in "ab"]
    linked = (
        (F.col("label_a") < F.col("label_b"))
        & ((F.col("leader_a") != F.col("leader_b"))
           | (F.abs(F.col("similarity_a") - F.col("similarity_b")) <= 1 - min_similarity + 1e-6))
        & (F.least(size_a, size_b) >= F.lit(min_similarity) * F.greatest(size_a, size_b))
        & ~F.arrays_overlap(*earlier)
        & (F.size(F.array_intersect("shingles_a", "shingles_b")) * (1 + min_similarity) >= min_similarity * (size_a + size_b) - 1e-6)
    )
    rest_links = a.join(b, "band").where(linked).select(F.col("node_a").alias("src"), F.col("node_b").alias("dst"))
    links = links.unionByName(stored(rest_links, "links"))

    groups = connected_components(links)
    classes = nodes.join(groups, "node", "left").select(
        "digest", "id", "n", F.coalesce("component", "node").alias("component")
    )
    named = stored(classes.groupBy("component").agg(F.min("id").alias("class_id"), F.sum("n").alias("class_size")), "classes")
    of_digest = stored(classes.select("digest", "component").join(named, "component").drop("component"), "by-digest")
    return sketches.join(of_digest, "digest").select(F.col("id").alias(id_column), "class_id", "class_size")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of each group of near-duplicates: the one with the least id, and the first of
    its rows in the table's files if that id repeats."""
    placed = with_place(docs)
    groups = near_duplicates(placed, MIN_SIMILARITY, "_at", text_column)
    more = placed.select("_at", F.col(id_column).alias("_id")).join(groups.where("class_size > 1"), "_at")
    kept = more.groupBy("class_id").agg(F.min(F.struct(F.col("_id").isNull(), "_id", "_at")).alias("kept")).select("kept._at")
    dropped = more.select("_at").join(kept, "_at", "left_anti")
    return placed.join(dropped, "_at", "left_anti").select(*docs.columns)


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicates among all documents."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
