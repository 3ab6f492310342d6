"""A signed-for list of a corpus: hash trees that prove which documents belong to it.

The documents of a language, in the order of their ids, are the leaves of a hash tree; the roots of
these trees are the leaves of one more, whose root stands for the whole corpus. Whoever
holds that root can check any document with a few sibling digests.

Trees are built in blocks of neighbouring nodes. A block keeps each of its levels as one string of
digests in hexadecimal. Substrings of fixed width are hashed to get the next level, and those that flank
a node are its siblings. The tops of the blocks are the nodes of the next round, until one is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.session import scratch_path

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Neighbouring nodes that are hashed together.
FANOUT = 2
#: Levels in a block, which thus holds 1,024 nodes and 64 KB of digests at most.
HEIGHT = 10
BLOCK = FANOUT**HEIGHT
#: Characters of a digest.
_WIDE = 64


def leaf_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """The SHA-256 of a row: of each field its length in bytes, a colon and the value, or ``-`` for null."""

    def value(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[value(name) for name in fields]).cast("binary"), 256)


def fold(digest: Column, siblings: Column) -> Column:
    """The root that follows from a leaf and its siblings (``left`` and ``right`` of the node, level by level)."""
    return F.aggregate(siblings, digest, lambda node, x: F.sha2(F.concat(x.left, node, x.right).cast("binary"), 256))


class _Tables:
    """Tables of one run, stored so that nothing is computed twice or kept in a long plan."""

    def __init__(self, spark: SparkSession):
        self.spark, self.base, self.count = spark, scratch_path(spark, "manifest"), 0

    def store(self, df: DataFrame) -> DataFrame:
        self.count += 1
        df.write.parquet(f"{self.base}/{self.count}")
        return self.spark.read.parquet(f"{self.base}/{self.count}")


def _placed(tables: _Tables, nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their ``place`` in their tree, from 0, and the ``total`` of the tree.

    A tree may hold most rows, so it is sorted in ranges: a place is the row's number
    in its range plus the rows of the tree in earlier ranges.
    """
    sorted_rows = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = tables.store(sorted_rows.withColumn("at", F.monotonically_increasing_id()))
    share = F.shiftright("at", 33).alias("range")
    ranges = rows.groupBy("tree", share).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    ranges = ranges.select(
        "tree", "range", (F.sum("n").over(whole.orderBy("range")) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(whole).alias("total"),
    )
    return rows.select("*", share).join(ranges, ["tree", "range"]).select(
        *nodes.columns, (F.col("at") + F.col("shift")).alias("place"), "total"
    )


def _levels_to_climb() -> Column:
    """The number of leaves below a node of each level of the block that has siblings or parents in it."""
    return F.filter(F.array(*[F.lit(FANOUT**k) for k in range(HEIGHT)]), lambda below: below < F.col("total"))


def _next_level(level: Column) -> Column:
    width = _WIDE * FANOUT
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / width).cast("int"))
    digests = F.transform(runs, lambda k: F.sha2(F.substring(level, k * width + 1, F.lit(width)), 256))
    return F.array_join(digests, "").cast("binary")


def _climb(tables: _Tables, nodes: DataFrame) -> list[DataFrame]:
    """The blocks over ``nodes(tree, place, total, digest, data)``, those over their tops, and so on up to the roots."""
    rounds = []
    while True:
        grouped = nodes.groupBy("tree", "total", F.floor(F.col("place") / BLOCK).alias("block")).agg(
            F.array_sort(F.collect_list(F.struct("place", "digest", "data"))).alias("nodes")
        )
        leaves = F.array_join(F.transform("nodes", lambda x: x.digest), "").cast("binary")
        levels = F.aggregate(
            _levels_to_climb(), F.array(leaves), lambda done, _: F.concat(done, F.array(_next_level(F.element_at(done, -1))))
        )
        blocks = tables.store(grouped.withColumn("levels", levels))
        rounds.append(blocks)
        if (blocks.agg(F.max("total")).first()[0] or 0) <= BLOCK:
            return rounds
        nodes = blocks.select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("total") / BLOCK).alias("total"),
            _top().alias("digest"), F.lit(None).cast("string").alias("data"),
        )


def _top() -> Column:
    return F.element_at("levels", -1).cast("string")


def _descend(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """``(tree, place, digest, data, subroot, siblings)`` of all leaves; ``above(tree, block, subroot, siblings)`` leads
    from the roots of the trees on."""

    def flanks(levels: Column, place: Column) -> Column:
        def of_level(below: Column, number: Column) -> Column:
            node = F.floor(F.pmod(place, F.lit(BLOCK)) / below).cast("int")
            before = F.pmod(node, F.lit(FANOUT))
            level = F.get(levels, number)
            left = F.substring(level, (node - before) * _WIDE + 1, before * _WIDE)
            right = F.substring(level, (node + 1) * _WIDE + 1, (FANOUT - 1 - before) * _WIDE)
            return F.struct(left.cast("string").alias("left"), right.cast("string").alias("right"))

        return F.transform(_levels_to_climb(), of_level)

    def with_siblings(levels: Column) -> Column:
        return F.transform("nodes", lambda x: x.withField("siblings", flanks(levels, x.place)))

    for blocks in reversed(rounds):
        # Each look at a stored array copies the element, so the levels are taken out of it once.
        found = F.get(F.transform(F.array(F.transform("levels", lambda x: x)), with_siblings), 0)
        leaves = blocks.join(above, ["tree", "block"]).select(
            "tree", "subroot", F.col("siblings").alias("further"), F.explode(found).alias("node")
        ).select("tree", "subroot", "node.place", "node.digest", "node.data", F.concat("node.siblings", "further").alias("siblings"))
        above = leaves.select("tree", F.col("place").alias("block"), "subroot", "siblings")
    return leaves


def dataset_manifest(
    docs: DataFrame,
    received: DataFrame | None = None,
    fields: tuple[str, ...] = FIELDS,
    id_column: str = "doc_id",
    group_column: str = "lang",
) -> DataFrame:
    """The proof that each document belongs to ``docs``, and whether it still holds for ``received``.

    Returns the id, ``leaf`` (``leaf_digest`` of ``fields``), ``subroot`` (of the documents with the same
    ``group_column``), ``root`` (of all documents), ``proof_sha256`` (the digest of all siblings in a row), ``folded_root``,
    ``verified`` and ``siblings``. ``folded_root`` is the root that follows from the document in ``received``, a later
    copy of the table with the same columns, and ``verified`` tells whether it is the true one.
    Without ``received``, the document itself is used.

    Trees are ordered by the group's value, null first, and their leaves by id, null first, then digest.
    Any field may be null. Rows that repeat are leaves of their own. A document that ``received``
    lacks has no ``folded_root`` and is not verified; of several with its id, an unchanged one counts, else
    the one with the least digest. An empty table gives an empty result.
    """
    tables = _Tables(docs.sparkSession)
    # A null group sorts first and stays apart from an empty one.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit(""))
    leaves = docs.select(F.col(id_column).alias("id"), tree.alias("tree"), leaf_digest(fields).alias("digest"))
    if received is None:
        leaves = leaves.withColumn("claimed", F.col("digest"))
    else:
        seen = tables.store(received.select(F.col(id_column).alias("seen_id"), leaf_digest(fields).alias("claimed")).distinct())
        least = seen.groupBy("seen_id").agg(F.min("claimed").alias("least"))
        same = F.col("id").eqNullSafe(F.col("seen_id"))
        leaves = leaves.join(seen, same & (F.col("digest") == F.col("claimed")), "left").drop("seen_id").join(least, same, "left")
        leaves = leaves.select("id", "tree", "digest", F.coalesce("claimed", "least").alias("claimed"))
    nodes = _placed(tables, tables.store(leaves), ["id", "digest"])
    trees = _climb(tables, nodes.select("tree", "place", "total", "digest", F.struct("id", "claimed").alias("data")))
    subroots = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("data"), _top().alias("digest"))
    forest = _climb(tables, _placed(tables, subroots, ["data"]))
    root = forest[-1].select(_top().alias("root")).first()
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    above = forest[-1].select("tree", "block", _top().alias("subroot"), nothing.alias("siblings"))
    above = _descend(forest, above).select(
        F.col("data").alias("tree"), F.lit(0).cast("long").alias("block"), F.col("digest").alias("subroot"), "siblings"
    )
    siblings = F.array_join(F.transform("siblings", lambda x: F.concat(x.left, x.right)), "")
    return (
        _descend(trees, tables.store(above))
        .select(
            F.col("data.id").alias(id_column),
            F.col("digest").alias("leaf"),
            "subroot",
            F.lit(root["root"] if root else None).cast("string").alias("root"),
            F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"),
            fold(F.col("data.claimed"), F.col("siblings")).alias("folded_root"),
            "siblings",
        )
        .select(
            id_column, "leaf", "subroot", "root", "proof_sha256", "folded_root",
            F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"), "siblings",
        )
    )
