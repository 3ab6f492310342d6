"""Streaming word counts over arriving text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from logtally.plans.words import word_count
from logtally.streaming.sinks import keyed_update_sink, latest_by_key

TEXT_LINES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("offset", T.LongType()),
    T.StructField("line", T.StringType()),
])


def run_word_count_stream(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    compact_every: int = 20,
) -> None:
    """Fold every text-line file now in ``landing`` into running word counts, then stop.

    Counts per word live in the checkpoint's state store; updated words are
    written to ``table`` each micro-batch and compacted every ``compact_every``.
    """
    reader = spark.readStream.schema(TEXT_LINES_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    lines = reader.parquet(landing)
    query = (
        word_count(lines).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(keyed_update_sink(table, ["word"], compact_every))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_word_count_table(spark: SparkSession, table: str) -> DataFrame:
    """Current ``(word, count)`` from a table written by ``run_word_count_stream``."""
    return latest_by_key(spark, table, ["word"]).select("word", "count")
