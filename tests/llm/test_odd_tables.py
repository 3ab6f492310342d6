"""Every corpus operator and stage on tables with nulls, repeats, odd texts and clashing columns."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logtally.llm.byte_bpe import byte_bpe_round_trip
from logtally.llm.exact_duplicates import exact_duplicates
from logtally.llm.languages import held_out, identify_languages
from logtally.llm.mixing import cycled_weights, mix_sources
from logtally.llm.near_duplicates import near_duplicates
from logtally.llm.quality import quality_rules
from logtally.llm.repeats import repeated_passages
from logtally.llm.secrets import find_secrets
from logtally.llm.threads import rebuild_threads
from logtally.llm.token_counts import token_counts

FOLDER = os.environ.get("TOKENIZER_DIR", "")
CLASHING = ["id", "at", "digest", "keep", "n", "size", "target", "copies", "class_id", "node", "kept", "score", "text_sha256"]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents made up for the test, with columns named like those the operators use."""
    rng = random.Random(8)
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(60)]
    prose = [" ".join(rng.choices(words, k=80)) for _ in range(12)]
    near = [text + " changed" for text in prose[:3]]
    texts = [*prose, *near, *prose[:4], None, None, "", " \n\t", "x" * 200_000, "é " * 50_000, "\x00 ￾ \U0001f600"]
    rows = [(i, text, rng.choice(["en", None]), rng.choice(["web", "", None])) for i, text in enumerate(texts)]
    rows += [rows[0], rows[0], (None, prose[5], None, None), (None, None, None, None)]
    plain = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return plain.select("*", F.length("text").cast("long").alias("n_chars"), *[F.lit("clash").alias(c) for c in CLASHING])


OPERATORS = {
    "quality": lambda d: quality_rules(d, d.select("doc_id").where("doc_id < 5")),
    "near duplicates": near_duplicates,
    "repeated passages": repeated_passages,
    "token counts": lambda d: token_counts(d, os.path.join(FOLDER, "byte_bpe_50k.json")),
    "languages": lambda d: identify_languages(d, ~held_out()),
    "secrets": find_secrets,
    "threads": lambda d: rebuild_threads(d, "doc_id", "n_chars"),
    "exact duplicates": exact_duplicates,
    "encoding": lambda d: byte_bpe_round_trip(d, os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_has_a_result(docs, name):
    ids = sorted(str(r.doc_id) for r in docs.select("doc_id").collect())
    assert sorted(str(r.doc_id) for r in OPERATORS[name](docs).collect()) == ids
    assert OPERATORS[name](docs.where("false")).count() == 0


def test_mix_has_one_row_per_document_and_source(docs):
    mix = mix_sources(docs, cycled_weights(docs), 1.5)
    assert mix.count() == docs.select("doc_id", "source").distinct().count()
    assert mix_sources(docs.where("false"), cycled_weights(docs), 1.5).count() == 0


@pytest.fixture
def tables(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = docs.select("doc_id", F.lit(1).alias("quality"), F.lit(None).cast("int").alias("toxic"))
    labels.write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_stages_keep_the_columns_and_do_not_lose_clean_documents(spark, docs, tables):
    stored = spark.read.parquet(f"{tables}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, stored, tables)
        assert result.columns == docs.columns
        left[name] = [r.text for r in result.select("text").collect()]
        assert stage(spark, stored.where("false"), tables).count() == 0
    clean = {r.text for r in docs.where("doc_id < 12").select("text").collect()}
    assert clean <= set(left["quality rules"])
    assert clean <= set(left["exact deduplication"])
    assert len(left["exact deduplication"]) == len({text or "" for text in left["exact deduplication"]})
    # Three of the twelve texts have a near copy, which may stay in their place.
    assert len([t for t in left["near deduplication"] if t and len(t.split()) in (80, 81)]) == 12


def test_whole_pipeline_on_odd_and_on_empty_tables(spark, tables, scratch):
    result = corpus_pipeline.run(spark, tables)
    assert result.count() > 0 and result.where("not lossless").count() == 0
    for name in ("documents", "labels"):
        spark.read.parquet(f"{tables}/{name}.parquet").where("false").write.parquet(f"{scratch}/empty/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/empty").count() == 0
