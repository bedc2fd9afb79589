"""Connected components of a graph given as links, by contracting it."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from skyops.llm.blocks import computed


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); nodes have the same root if links connect them.

    In each round every node moves to the neighbour, or itself, that a hash of the round puts first, and
    links between nodes that have met disappear. The order is as good as random, so a fixed share of the
    nodes goes in each round even in long chains.
    """
    links = links.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b")).where("a != b")
    links = computed(links.distinct())
    roots, turn = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node")), 0
    while not links.isEmpty():
        turn += 1
        both = links.union(links.select("b", "a"))
        first = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(turn)).alias("h"), F.col(c).alias("to"))
        moves = computed(both.groupBy(F.col("a").alias("from")).agg(
            F.least(F.min(first("b")), F.min(first("a")))["to"].alias("to")))
        roots = computed(roots.join(moves, F.col("root") == F.col("from"), "left").select(
            "node", F.coalesce("to", "root").alias("root")))
        links = computed(links.join(moves.toDF("a", "x"), "a").join(moves.toDF("b", "y"), "b").select(
            F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).where("a != b").distinct())
    return roots
