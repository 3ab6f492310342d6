"""Mix sources to target weights, repeating none more often than allowed."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.operators.running import running_sums
from logtally.session import scratch_path
from logtally.sources.tables import read_table

#: Documents that are drawn together in one group, about.
GROUP_ROWS = 2_000
_KEPT = ["_id", "_source", "size", "source_size", "target"]


def word_count(text: Column) -> Column:
    """Number of words, which ASCII white space separates; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_targets(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Share ``total`` among ``sources(_source, source_size, weight)`` by weight, at most ``max_epochs``
    times a source's size each.

    Sources above their cap are held there and their excess goes to the others by weight, until none
    is above. As the level rises, sources reach their caps in the order of cap by weight, so running sums in that order tell
    what the mix holds when each is full. The sources that are full within ``total`` are held, and
    the others share the rest: the number of jobs is the same for any number of sources. A null or
    negative weight counts as 0. If the caps allow less than ``total``, all sources with a weight stop at their cap.
    """
    shared = sources.withColumn("_weight", F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))).withColumn(
        "_cap", F.col("source_size") * F.lit(float(max_epochs))
    )
    weighted = shared.where("_weight > 0").select("_source", "_cap", "_weight", (F.col("_cap") / F.col("_weight")).alias("_full"))
    all_weights = weighted.agg(F.sum("_weight")).first()[0] or 0.0
    order = [F.col("_full"), F.col("_source").asc_nulls_last()]
    filled = running_sums(weighted, order, held=F.col("_cap"), closed=F.col("_weight"))
    mixed = F.col("held") + F.col("_full") * (F.lit(all_weights) - F.col("closed"))
    full = filled.where(mixed <= F.lit(float(total))).agg(F.max("held").alias("held"), F.max("closed").alias("closed")).first()
    open_weights = all_weights - (full["closed"] or 0.0)
    level = (total - (full["held"] or 0.0)) / open_weights if open_weights > 0 else float("inf")
    target = F.when(F.col("_weight") > 0, F.least(F.col("_weight") * F.lit(level), F.col("_cap"))).otherwise(F.lit(0.0))
    return shared.withColumn("target", target).drop("_weight", "_cap")


def _draw(group: pa.Table) -> pa.Table:
    """Decide how often each document of one group is taken.

    Every document gets the whole part of the rate. For the fractional part, the words
    owed so far are carried from one document to the next, large documents first, and a
    document is taken once more when they reach a seeded share of its size. A document's chance
    thus follows the rate, and what is owed at the end is less than a small document.
    """
    group = group.sort_by([("octave", "descending"), ("lot", "ascending")])
    rate = group["rate"][0].as_py()
    whole = int(rate + 1e-9)
    part = max(0.0, rate - whole)
    owed, copies = 0.0, []
    for size, share in zip(group["size"].to_pylist(), group["share"].to_pylist(), strict=True):
        owed += part * size
        extra = part > share if size == 0 else part > 1e-9 and owed > share * size
        owed -= size * extra
        copies.append(whole + extra)
    return group.select(_KEPT).append_column("copies", pa.array(copies, pa.int64()))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float,
    max_epochs: float = 2.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """How often each document goes into a mix whose sources follow ``weights(source, weight)``.

    The mix has ``total_share`` times the words of ``docs``, shared by weight and at most ``max_epochs``
    times a source's words. Returns per document: its id and source, ``size``
    (words), ``source_size``, ``target`` (words wanted of its source), ``copies`` and ``taken`` (words
    taken, copies counted). The same seed and documents give the same mix, however
    they are partitioned.

    A source without a weight is left out of the mix (``copies`` 0); null is a source of
    its own. A null or empty text has size 0. Rows that repeat an id within a source are one
    document whose sizes add up. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    base = scratch_path(spark, "mixing")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    sizes = stored(
        docs.select(
            F.col(id_column).alias("_id"), F.col(source_column).alias("_source"), word_count(F.col(text_column)).alias("size")
        ).groupBy("_id", "_source").agg(F.sum("size").alias("size")),
        "sizes",
    )
    by_source = sizes.groupBy("_source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    given = weights.select(F.col("source").alias("_given"), "weight")
    sources = stored(
        by_source.join(given, F.col("_source").eqNullSafe(F.col("_given")), "left").drop("_given"), "sources"
    )
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    targets = stored(capped_targets(sources, total_share * words, max_epochs), "targets").select(
        F.col("_source").alias("_of"), "source_size", "n", "target"
    )
    hashed = F.xxhash64("_id", F.lit(seed))
    drawn = (
        sizes.join(targets, F.col("_source").eqNullSafe(F.col("_of")))
        .select(
            "_id", "_source", "size", "source_size", "target",
            (F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))).alias("rate"),
            F.floor(F.log2(F.col("size") + 1)).alias("octave"),
            hashed.alias("lot"),
            (F.pmod(F.xxhash64(hashed), F.lit(1 << 30)) / F.lit(float(1 << 30))).alias("share"),
            F.pmod(F.xxhash64(F.lit("group"), hashed), F.ceil(F.col("n") / GROUP_ROWS)).alias("part"),
        )
    )
    schema = T.StructType([*[drawn.schema[c] for c in _KEPT], T.StructField("copies", T.LongType())])
    return drawn.groupBy("_source", "part").applyInArrow(_draw, schema).select(
        F.col("_id").alias(id_column),
        F.col("_source").alias(source_column),
        "size",
        "source_size",
        "target",
        "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
    )


def repeat_documents(docs: DataFrame, mix: DataFrame, id_column: str = "doc_id", source_column: str = "source") -> DataFrame:
    """The rows of ``docs``, each as often as ``mix`` (from ``mix_sources``) takes its document."""
    copies = mix.where("copies > 0").select(
        F.col(id_column).alias("_mix_id"), F.col(source_column).alias("_mix_source"), F.col("copies").alias("_mix_copies")
    )
    same = docs[id_column].eqNullSafe(F.col("_mix_id")) & docs[source_column].eqNullSafe(F.col("_mix_source"))
    taken = docs.join(copies, same).withColumn(
        "_mix_copy", F.explode(F.array_repeat(F.lit(0), F.col("_mix_copies").cast("int")))
    )
    return taken.select(*docs.columns)


def cycled_weights(docs: DataFrame, cycle: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """Weights for the sources in code-point order, null last, taken from ``cycle`` over and over."""
    placed = running_sums(docs.select("source").distinct(), [F.col("source").asc_nulls_last()], place=F.lit(1))
    values = F.array(*[F.lit(float(w)) for w in cycle])
    return placed.select("source", F.get(values, F.pmod(F.col("place") - 1, F.lit(len(cycle))).cast("int")).alias("weight"))


def mix_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents to one and a half times their words, no source more than twice."""
    docs = read_table(spark, tables_dir, "documents")
    return mix_sources(docs, cycled_weights(docs), total_share=1.5)
