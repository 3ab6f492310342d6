"""Connected components of an undirected graph held as an edge table.

Each round points every node to its least neighbour (or itself), follows the pointers
to their ends, and replaces the nodes of each edge by those ends. Every node with a
link has then merged with another, so at least half of the nodes are gone after each
round and the edges shrink with them: long chains take a number of rounds that grows
with the logarithm of their length, and later rounds cost little.

All steps are joins and grouped minima; hubs are reduced before the shuffle. Every
step reads and writes Parquet tables under the session's checkpoint folder (shared
storage on a cluster). That cuts the lineage, so a lost executor costs at most the
current step, and makes both inputs of every join shuffles, so that adaptive execution can
split the partition of a hub or of a giant component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.session import scratch_path


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(src, dst)``; ``component`` is the
    least node of the node's component. A self-edge adds a node without links."""
    spark = edges.sparkSession
    base = scratch_path(spark, "components")
    steps = 0

    def stored(df: DataFrame) -> DataFrame:
        nonlocal steps
        path = f"{base}/{steps:04d}"
        steps += 1
        df.write.parquet(path)
        return spark.read.parquet(path)

    def both_ways(links: DataFrame) -> DataFrame:
        ends = F.array(F.struct(F.col("src").alias("node"), F.col("dst").alias("other")),
                       F.struct(F.col("dst").alias("node"), F.col("src").alias("other")))
        return links.select(F.explode(ends).alias("e")).select("e.*")

    def moved(rows: DataFrame, column: str, pointers: DataFrame) -> DataFrame:
        """``rows`` with each node in ``column`` replaced by the one it points to."""
        to = pointers.select(F.col("node").alias("_from"), F.col("parent").alias("_to"))
        return rows.join(to, rows[column] == to["_from"]).withColumn(column, F.col("_to")).drop("_from", "_to")

    links = stored(edges.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct())
    levels = []
    while True:
        least = both_ways(links).groupBy("node").agg(F.min(F.least("node", "other")).alias("parent"))
        pointers = stored(least.withColumn("open", F.col("node") != F.col("parent")))
        while not pointers.where("open").isEmpty():
            # Each step doubles the distance; a pointer that stays where it is has reached the end.
            further = moved(pointers.where("open").withColumn("before", F.col("parent")), "parent", pointers)
            pointers = stored(
                pointers.where("not open").unionByName(
                    further.select("node", "parent", (F.col("parent") != F.col("before")).alias("open"))
                )
            )
        levels.append(pointers.select("node", "parent"))
        links = stored(
            moved(moved(links, "src", pointers), "dst", pointers).where("src != dst")
            .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()
        )
        if links.isEmpty():
            break
    # From the last round back: the end of a node's pointer may have moved on in later rounds.
    found = levels.pop()
    while levels:
        later = found.select(F.col("node").alias("_from"), F.col("parent").alias("_to"))
        nodes = levels.pop()
        found = stored(
            nodes.join(later, nodes["parent"] == later["_from"], "left")
            .select("node", F.coalesce("_to", "parent").alias("parent"))
        )
    return found.select("node", F.col("parent").alias("component"))
