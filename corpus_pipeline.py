"""Prepare a training corpus: filter, deduplicate, mix and encode ``documents``.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is written as
Parquet and read again as the next stage's ``docs``. All but the last return the columns
of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from logtally.llm.byte_bpe import byte_bpe_round_trip
from logtally.llm.exact_duplicates import drop_exact_duplicates
from logtally.llm.mixing import cycled_weights, mix_sources, repeat_documents
from logtally.llm.near_duplicates import drop_near_duplicates
from logtally.llm.quality import keep_good_documents, trusted_ids
from logtally.session import scratch_path
from logtally.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or read unlike those labelled good."""
    return keep_good_documents(docs, trusted_ids(read_table(spark, tables_dir, "labels")))


def remove_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin out documents until their sources have the wanted shares."""
    return repeat_documents(docs, mix_sources(docs, cycled_weights(docs), total_share=1.5))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token counts and digests of the encoded and decoded texts."""
    return byte_bpe_round_trip(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality rules", filter_quality),
    ("exact deduplication", remove_copies),
    ("near deduplication", remove_near_copies),
    ("source mix", mix),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the last one's result."""
    base = scratch_path(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{base}/{number}")
        docs = spark.read.parquet(f"{base}/{number}")
    return docs
