"""Remove long passages that occur more than once in a corpus.

Every byte that a string of ``LENGTH`` bytes covers goes if the string also starts anywhere else.

No task can sort the suffixes of a whole corpus, so the strings are dealt out first. Each
string is assigned to its anchor, the 32 bytes within it with the least hash. Equal strings have
equal anchors, so all places of a string come together under the anchor's hash, and neighbouring
strings mostly share one and travel as one segment. Segments whose anchor occurs nowhere else
hold no repeat; the others are sorted, shard by shard, by ``suffixes``. An anchor in a passage that very
many texts share has too many segments for one task: their strings are dealt out once more, each by
its own hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.llm.exact_duplicates import with_place
from logtally.llm.suffixes import SEPARATOR, repeated_starts
from logtally.llm.texts import utf8_texts
from logtally.session import scratch_path
from logtally.sources.tables import read_table

LENGTH = 400
ANCHOR = 32
#: Bytes that are sorted together, about. The strings of an anchor with more are compared by their hashes.
SHARD_BYTES = 6 << 20


def _least(x: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    blocks = np.full(-(-len(x) // width) * width, np.iinfo(x.dtype).max, x.dtype)
    blocks[: len(x)] = x
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(x) - width + 1
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def segments(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with the same anchor: first start, number of starts, and anchor hash."""
    n = len(data) - length + 1
    if n < 1:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    count = len(data) - ANCHOR + 1
    value = words[:count] * np.uint64(0x9E3779B97F4A7C15)
    for k, factor in ((8, 0xC2B2AE3D27D4EB4F), (16, 0x165667B19E3779F9), (24, 0xD6E8FEB86659FD93)):
        value = (value ^ (value >> np.uint64(32))) + words[k : k + count] * np.uint64(factor)
    value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    # Half of the hash and the place behind it: the least number tells the anchor's place,
    # the first one where hashes are equal.
    low = np.uint64(0xFFFFFFFF)
    anchor = _least(value & ~low | np.arange(count, dtype=np.uint64), length - ANCHOR + 1) & low
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    return first, np.diff(first, append=n), value[anchor[first].astype(np.int64)].view(np.int64)


def _list_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, starts, counts, anchors, digests = [], [], [], [], []
        for row, text in enumerate(utf8_texts(batch.column(1))):
            first, count, anchor = segments(text)
            rows.append(np.full(len(first), row))
            starts.append(first)
            counts.append(count)
            anchors.append(anchor)
            digests += [xxhash.xxh3_64_intdigest(text[a : a + c + LENGTH - 1]) for a, c in zip(first.tolist(), count.tolist(), strict=True)]
        if digests:
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(np.concatenate(rows))),
                    *[pa.array(np.concatenate(x)) for x in (starts, counts, anchors)],
                    pa.array(np.array(digests, np.uint64).view(np.int64)),
                ],
                names=["row", "start", "starts", "anchor", "digest"],
            )


def _cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted segments of each text."""
    for batch in batches:
        for text, wanted in zip(utf8_texts(batch.column(0)), batch.column(1).to_pylist(), strict=True):
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([w["anchor"] for w in wanted], pa.int64()),
                    pa.array([w["digest"] for w in wanted], pa.int64()),
                    pa.array([w["n"] for w in wanted], pa.int64()),
                    pa.array([text[w["start"] : w["start"] + w["starts"] + LENGTH - 1] for w in wanted], pa.binary()),
                ],
                names=["anchor", "digest", "n", "content"],
            )


def _sort_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of starts, within each segment, of strings that occur elsewhere too.

    Segments come ordered by anchor; a shard holds all segments of its anchors.
    """
    shard: list[tuple[int, int, int, bytes]] = []
    size = 0

    def sort() -> pa.RecordBatch:
        text = np.frombuffer(b"".join([part for *_, content in shard for part in (content, bytes([SEPARATOR]))]), np.uint8)
        repeated = repeated_starts(text, LENGTH)
        at, anchors, digests, begins, ends = 0, [], [], [], []
        for anchor, digest, n, content in shard:
            starts = len(content) - LENGTH + 1
            flags = repeated[at : at + starts] | (n > 1)
            edges = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0)).tolist()
            at += len(content) + 1
            anchors += [anchor] * (len(edges) // 2)
            digests += [digest] * (len(edges) // 2)
            begins += edges[::2]
            ends += edges[1::2]
        columns = [pa.array(x, pa.int64()) for x in (anchors, digests, begins, ends)]
        return pa.RecordBatch.from_arrays(columns, names=["anchor", "digest", "begin", "end"])

    for batch in batches:
        for row in zip(*[batch.column(k).to_pylist() for k in range(4)], strict=True):
            if size >= SHARD_BYTES and row[0] != shard[-1][0]:
                yield sort()
                shard, size = [], 0
            shard.append(row)
            size += len(row[3])
    if shard:
        yield sort()


def _hash_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The 128-bit hash of every string of each segment."""
    for batch in batches:
        for k in range(0, batch.num_rows, 100):  # a segment has hundreds of strings
            part = batch.slice(k, 100)
            contents = part.column(3).to_pylist()
            counts = [len(content) - LENGTH + 1 for content in contents]
            hashes = [
                xxhash.xxh3_128_digest(content[a : a + LENGTH])
                for content, count in zip(contents, counts, strict=True) for a in range(count)
            ]
            segment = pa.array(np.repeat(np.arange(len(counts)), counts))
            starts = pa.array(np.concatenate([np.arange(count, dtype=np.int32) for count in counts]))
            yield pa.RecordBatch.from_arrays(
                [*[part.column(c).take(segment) for c in range(3)], starts, pa.array(hashes, pa.binary())],
                names=["anchor", "digest", "n", "at", "string"],
            )


def _join_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of neighbouring starts in each segment's list."""
    for batch in batches:
        rows = []
        for anchor, digest, starts in zip(*[batch.column(k).to_pylist() for k in range(3)], strict=True):
            at = np.sort(np.array(starts, np.int64))
            first = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            last = np.append(first[1:], len(at)) - 1
            rows += [(anchor, digest, a, b + 1) for a, b in zip(at[first].tolist(), at[last].tolist(), strict=True)]
        columns = list(zip(*rows, strict=True)) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["anchor", "digest", "begin", "end"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text without the strings at the runs of starts."""
    for batch in batches:
        rows = []
        for text, runs in zip(utf8_texts(batch.column(1)), batch.column(2).to_pylist(), strict=True):
            spans: list[list[int]] = []
            for begin, end in sorted((r["begin"], r["end"] + LENGTH - 1) for r in runs or []):
                if spans and begin <= spans[-1][1]:
                    spans[-1][1] = max(end, spans[-1][1])
                else:
                    spans.append([begin, end])
            cuts = [0, *[x for span in spans for x in span], len(text)]
            left = b"".join([text[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True)])
            readable = left.decode(errors="ignore")
            rows.append((len(text), len(text) - len(left), len(spans), hashlib.sha256(left).hexdigest(), readable, spans))
        columns = list(zip(*rows, strict=True)) if rows else [[]] * 6
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.list_(pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *[pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]],
            names=[batch.schema.names[0], "n_bytes", "n_removed", "n_spans", "kept_sha256", "text", "removed"],
        )


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """What is left of every text without repeated strings of ``LENGTH`` bytes.

    Texts are UTF-8 bytes, and strings lie within one text. A string that occurs twice goes at
    all its places, also in the same text and where the places overlap; repeats are judged on the
    texts as they come. Returns the id, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes),
    ``kept_sha256`` (of the bytes left), ``text`` (the text left, without characters that lost a part of
    their bytes) and ``removed`` (begin and end of each run).

    A null text is empty. Rows that repeat are different texts with the same content, so long
    ones lose everything. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    base = scratch_path(spark, "repeats")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    texts = with_place(docs).select(
        F.col(id_column).alias("id"), F.xxhash64("_at", id_column).alias("row"), F.col(text_column).alias("text")
    )
    listed = stored(
        texts.select("row", "text").mapInArrow(
            _list_segments, "row long, start long, starts long, anchor long, digest long"
        ),
        "segments",
    )
    # Equal segments are sorted once; they know that there are several.
    contents = listed.groupBy("anchor", "digest").agg(
        F.count("*").alias("n"), F.min(F.struct("row", "start", "starts")).alias("at")
    )
    contents = stored(contents, "contents")
    shared = stored(
        contents.groupBy("anchor")
        .agg(F.sum("n").alias("total"), F.sum(F.col("at.starts") + LENGTH - 1).alias("size")).where("total > 1"),
        "shared",
    )
    crowded = F.col("size") > SHARD_BYTES

    def cut(anchors: DataFrame) -> DataFrame:
        wanted = (
            contents.join(anchors.select("anchor"), "anchor").groupBy("at.row")
            .agg(F.collect_list(F.struct("anchor", "digest", "n", "at.start", "at.starts")).alias("wanted"))
        )
        return texts.select("row", "text").join(wanted, "row").select("text", "wanted").mapInArrow(
            _cut_segments, "anchor long, digest long, n long, content binary"
        )

    run = "anchor long, digest long, begin long, end long"
    runs = stored(
        cut(shared.where(~crowded)).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_sort_shards, run), "runs"
    )
    if not shared.where(crowded).isEmpty():
        strings = stored(
            cut(shared.where(crowded)).mapInArrow(_hash_strings, "anchor long, digest long, n long, at int, string binary"),
            "strings",
        )
        repeated = stored(strings.groupBy("string").agg(F.sum("n").alias("n")).where("n > 1").select("string"), "repeated")
        starts = strings.join(repeated, "string").groupBy("anchor", "digest").agg(F.collect_list("at").alias("starts"))
        runs = runs.unionByName(stored(starts.mapInArrow(_join_starts, run), "crowded_runs"))
    removed = listed.join(runs, ["anchor", "digest"]).groupBy("row").agg(
        F.collect_list(F.struct((F.col("start") + F.col("begin")).alias("begin"), (F.col("start") + F.col("end")).alias("end")))
        .alias("runs")
    )
    schema = T.StructType([docs.schema[id_column]])
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema.add(name, T.LongType())
    schema.add("kept_sha256", T.StringType()).add("text", T.StringType()).add("removed", T.ArrayType(T.ArrayType(T.LongType())))
    return (
        texts.join(removed, "row", "left").select(F.col("id").alias(id_column), "text", "runs")
        .mapInArrow(_remove, schema)
    )


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages of 400 bytes or more that occur again."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))
