"""Remove documents whose whole text occurs elsewhere, keeping state between runs.

Documents arrive as a stream. Keyed state holds, for every digest seen so far, the
identifier of the document that stays, the place of its content, and the number of
copies. The state has no expiry and lives on disk (RocksDB), so a copy is found
however long after the first it arrives. A digest that occurs again is only a hint:
the bytes of the texts are compared before they count as copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.session import scratch_path
from logtally.sources.tables import read_table
from logtally.streaming.sinks import keyed_update_sink, latest_by_key

_STATE = "spark.sql.streaming.stateStore"
#: State on disk; each commit writes what changed, and no space is reserved ahead, as
#: a large job has very many small stores. All stores of an executor share one bounded
#: cache, which would otherwise grow with their number.
_ON_DISK = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE}.rocksdb.allowFAllocate": "false",
    f"{_STATE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE}.rocksdb.maxMemoryUsageMB": "256",
}


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    before = {key: spark.conf.get(key, None) for key in _ON_DISK}
    for key, value in _ON_DISK.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def update_digests(arrivals: DataFrame, table: str, checkpoint: str) -> None:
    """Fold the waiting rows of the stream ``arrivals(digest, id, at)`` into the digest state, then stop.

    ``table`` receives every digest whose entry changed, with ``keep`` (the largest id and its
    place) and ``group_size``; ``latest_by_key`` reads it. After a stop or a failure the next
    call goes on from ``checkpoint`` and counts no row twice.
    """
    state = arrivals.groupBy("digest").agg(F.max(F.struct("id", "at")).alias("keep"), F.count("*").alias("group_size"))
    with _state_on_disk(arrivals.sparkSession):
        query = (
            state.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(keyed_update_sink(table, ["digest"]))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores in front where ``docs`` has a column of that name."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_place(docs: DataFrame, name: str = "_at") -> DataFrame:
    """``docs`` with the file and row number of every row; a table that isn't read
    from files is written to the checkpoint folder first."""
    place = F.concat_ws("#", "_metadata.file_path", "_metadata.row_index")
    try:
        return docs.withColumn(name, place)
    except AnalysisException:
        path = scratch_path(docs.sparkSession, "documents")
        docs.write.parquet(path)
        return docs.sparkSession.read.parquet(path).withColumn(name, place)


def exact_duplicates(
    docs: DataFrame,
    digest: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    place_column: str | None = None,
) -> DataFrame:
    """For every document the one that stays of its group of equal texts.

    Returns the id, ``keep_id`` (the largest id of the group), ``group_size``, ``kept``,
    ``text_sha256`` and ``at``, the place of the row: what ``place_column`` holds, or else its file and
    number (``with_place``). Texts are equal when all their bytes are; ``digest``, by
    default the SHA-256 of the text, only finds the candidates. A null text is empty
    and equal to other empty texts. Exactly one row of each group is kept, also where rows
    repeat; a null id stays only in a group without another. An empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    base = scratch_path(spark, "exact-duplicates")
    if place_column is None:
        place_column = free_name(docs, "at")
        docs = with_place(docs, place_column)
    place = F.col(place_column).alias("at")
    text = F.coalesce(F.col(text_column), F.lit(""))
    sha = F.sha2(text.cast("binary"), 256)
    hint = sha if digest is None else digest.cast("string")

    docs.select(
        F.col(id_column).alias("id"), place, hint.alias("digest"), sha.alias("text_sha256")
    ).write.parquet(f"{base}/arrivals")
    rows = spark.read.parquet(f"{base}/arrivals")
    arrivals = spark.readStream.schema(rows.schema).parquet(f"{base}/arrivals")
    update_digests(arrivals, f"{base}/updates", f"{base}/state")
    # Stored, so that the join below shuffles both sides and can split a digest with very many copies.
    latest_by_key(spark, f"{base}/updates", ["digest"]).write.parquet(f"{base}/groups")
    groups = spark.read.parquet(f"{base}/groups")

    # The bytes of all texts with the same digest are the same if the least text is the greatest.
    # Copies are compared before the shuffle, so a text that very many documents share moves once per task.
    texts = docs.select(hint.alias("digest"), text.alias("text"), F.col(id_column).alias("id"), place)
    different = (
        texts.groupBy("digest").agg(F.min("text").alias("least"), F.max("text").alias("most"))
        .where("least != most").select("digest")
    )
    different.write.parquet(f"{base}/different")
    different = spark.read.parquet(f"{base}/different")

    result = rows.join(groups, "digest")
    if not different.isEmpty():
        by_text = texts.join(different, "digest", "left_semi").withColumn("text_sha256", F.sha2(F.col("text").cast("binary"), 256))
        own = by_text.groupBy("text").agg(F.max(F.struct("id", "at")).alias("keep"), F.count("*").alias("group_size"))
        result = result.join(different, "digest", "left_anti").unionByName(
            by_text.join(own, "text").select(*result.columns)
        )
    return result.select(
        F.col("id").alias(id_column),
        F.col("keep.id").alias("keep_id"),
        "group_size",
        (F.col("at") == F.col("keep.at")).alias("kept"),
        "text_sha256",
        "at",
    )


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` without those that ``exact_duplicates`` doesn't keep."""
    place = free_name(docs, "at")
    placed = with_place(docs, place)
    dropped = exact_duplicates(placed, None, id_column, text_column, place).where("not kept").select(F.col("at").alias(place))
    return placed.join(dropped, place, "left_anti").select(*docs.columns)


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal texts, of which the largest id stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
