"""Drop lines that many documents share, such as menus, notices and licence headers.

Documents come in batches. What is known of their lines lies in sorted runs of line hashes, each with
the number of documents that have the line. A new batch is merged against the runs: lines that are known
to be common need no more counting, and the others become a run of their own. Two runs of the same
level are merged into one of the next level, so there are few runs, and each hash is
rewritten seldom. The runs have a fixed number of buckets by hash, so merging them moves no data.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.llm.texts import utf8_texts, with_row_place
from logtally.session import scratch_path
from logtally.sources.tables import read_table

#: A line in at least so many documents is common.
MIN_DOCUMENTS = 10
#: Shorter lines are never common.
MIN_CHARACTERS = 1
#: Parts in which a whole table is added to the runs.
BATCHES = 4
_BLANK = b" \t\n\x0b\x0c\r"


def line_hashes(text: bytes, min_characters: int = MIN_CHARACTERS) -> list[bytes | None]:
    """A 128-bit hash of each line without surrounding ASCII white space and the case of A to Z; None if too short."""
    keys = [line.strip(_BLANK) for line in text.lower().split(b"\n")]
    return [
        xxhash.xxh3_128_digest(key) if len(key) >= min_characters and len(key.decode()) >= min_characters else None
        for key in keys
    ]


class LineRuns:
    """Sorted runs of ``(line, documents)``, at most one of each level, under a folder."""

    def __init__(self, spark: SparkSession, folder: str, min_documents: int = MIN_DOCUMENTS):
        self.spark, self.folder, self.min_documents = spark, folder, min_documents
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: dict[int, str] = {}

    def _write(self, run: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        writer = run.write.format("parquet").option("path", f"{self.folder}/{name}")
        writer.bucketBy(self.buckets, "line").sortBy("line").saveAsTable(name)
        return name

    def _drop(self, *names: str) -> None:
        for name in names:  # the table's entry in the session's catalog; its files stay
            self.spark.sql(f"DROP TABLE {name}")

    def add(self, lines: DataFrame) -> None:
        """Count ``lines``, one row for each document and ``line`` in it, as a new run."""
        new = lines.groupBy("line").agg(F.count("*").alias("documents"))
        for name in self.levels.values():
            common = self.spark.table(name).where(F.col("documents") >= self.min_documents)
            new = new.join(common.hint("merge"), "line", "left_anti")
        run, level = self._write(new), 0
        while level in self.levels:
            older = self.levels.pop(level)
            both = self.spark.table(older).join(
                self.spark.table(run).withColumnRenamed("documents", "more").hint("merge"), "line", "full"
            )
            total = F.coalesce("documents", F.lit(0)) + F.coalesce("more", F.lit(0))
            merged = self._write(both.select("line", total.alias("documents")))
            self._drop(older, run)
            run, level = merged, level + 1
        self.levels[level] = run

    def close(self) -> DataFrame:
        """The common lines of all batches; no more can be added."""
        path = f"{self.folder}/common"
        runs = [self.spark.table(name) for name in self.levels.values()]
        total = runs[0]
        for run in runs[1:]:
            total = total.unionByName(run)
        total = total.groupBy("line").agg(F.sum("documents").alias("documents"))
        total.where(F.col("documents") >= self.min_documents).select("line").write.parquet(path)
        self._drop(*self.levels.values())
        self.levels.clear()
        return self.spark.read.parquet(path)


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    min_characters: int = MIN_CHARACTERS,
    batches: int = BATCHES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Every text without the lines that at least ``min_documents`` documents have.

    Returns the id, ``n_lines`` (before), ``n_dropped`` and ``text``, the other lines joined by line breaks.
    Lines are compared without ASCII white space at their ends and without the case of A to Z;
    with fewer than ``min_characters`` characters then, they always stay. A document counts once for a
    line, however often it has it. ``batches`` changes nothing in the result.

    A null or empty text is one empty line. Rows that repeat are documents of their own. An
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    base = scratch_path(spark, "common-lines")

    def list_lines(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [list(set(line_hashes(text, min_characters)) - {None}) for text in utf8_texts(batch.column(1))]
            place = pa.array([i for i, lines in enumerate(found) for _ in lines], pa.int64())
            lines = pa.array([line for lines in found for line in lines], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(place), lines], names=["at", "line"])

    def drop_lines(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            counts, dropped, left = [], [], []
            for text, common in zip(utf8_texts(batch.column(1)), batch.column(2).to_pylist(), strict=True):
                lines = text.split(b"\n")
                counts.append(len(lines))
                if common:
                    common = set(common)
                    hashes = line_hashes(text, min_characters)
                    lines = [line for line, key in zip(lines, hashes, strict=True) if key not in common]
                dropped.append(counts[-1] - len(lines))
                left.append(b"\n".join(lines).decode())
            columns = [pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()), pa.array(left, pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=[id_column, "n_lines", "n_dropped", "text"])

    texts = with_row_place(docs, id=F.col(id_column), text=F.col(text_column))
    at = T.StructType([texts.schema["at"]])
    part = F.pmod(F.xxhash64("at"), F.lit(batches)).alias("part")
    (
        texts.select("at", "text").mapInArrow(list_lines, T.StructType([*at]).add("line", "binary"))
        .select("*", part).write.partitionBy("part").parquet(f"{base}/lines")
    )
    lines = spark.read.schema(T.StructType([*at]).add("line", "binary").add("part", "long")).parquet(f"{base}/lines")
    runs = LineRuns(spark, base, min_documents)
    for number in range(batches):
        runs.add(lines.where(F.col("part") == number))
    common = lines.join(runs.close(), "line", "left_semi").groupBy("at").agg(F.collect_list("line").alias("common"))
    schema = T.StructType([docs.schema[id_column]]).add("n_lines", "long").add("n_dropped", "long").add("text", "string")
    return texts.join(common, "at", "left").select("id", "text", "common").mapInArrow(drop_lines, schema)


def common_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of all documents without the lines that ten of them share."""
    found = drop_common_lines(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
