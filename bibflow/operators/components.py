"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibflow.workspace import new_run_folder, write_step


def connected_components(edges: DataFrame) -> DataFrame:
    """Give each node of the edges (a, b) that isn't its component's smallest its `component`, that smallest node.

    Nodes repeatedly move their neighbours to the smallest node they know (large-star and small-star steps), which ends
    after a logarithmic number of rounds with one edge per node. Each round is written and read again. A node
    with many neighbours only takes part in minimums and inner joins, which Spark aggregates early and splits.
    """
    folder = new_run_folder(edges.sparkSession, "components")
    edges = write_step(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), folder)
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        edges = write_step(_small_star(_large_star(edges)), folder)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node among the node and its neighbours."""
    both = edges.union(edges.select(F.col("b"), F.col("a")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of these."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).distinct()


def strong_components(links: DataFrame) -> DataFrame:
    """The nodes of a directed graph that lie on a cycle: node, and `component`, the least node of all that it reaches and that reach it.

    `links` has distinct rows (a, b), each a link from a to b. Every round finds the least node that reaches each node, and
    within each such class the least one that it reaches. Where both are the same, the node is in that one's
    component; links between different classes can't lie on a cycle and go. What is left starts the next round.
    """
    folder = new_run_folder(links.sparkSession, "components")
    left, found = write_step(links.where("a != b"), folder), None
    while left.take(1):
        inside = left
        for side in ("reached_from", "reaches"):
            ends = ("a", "b") if side == "reached_from" else ("b", "a")
            least = _least_reaching(inside.select(*[F.col(c).alias(name) for c, name in zip(ends, "ab")]), folder)
            for end in ("a", "b"):
                inside = inside.join(least.select(F.col("node").alias(end), F.col("least").alias(f"_{end}")), end)
            inside = inside.where("_a = _b").withColumnRenamed("_a", side).drop("_b")
        inside = write_step(inside, folder)
        done = inside.where("reached_from = reaches").select(F.explode(F.array("a", "b")).alias("node"), F.col("reaches").alias("component")).distinct()
        found = done if found is None else found.union(done)
        left = inside.where("reached_from != reaches").select("a", "b")
    return found if found is not None else left.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _least_reaching(links: DataFrame, folder: str) -> DataFrame:
    """The least node from which each node can be reached, itself included.

    What is known of a node's predecessors passes on to it, and what is known of the least node known so far as well, so
    that long chains take few rounds.
    """
    least = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("least", F.col("node"))
    least = write_step(least, folder)
    changed = 1
    while changed:
        passed = links.join(least.withColumnRenamed("node", "a"), "a").select(F.col("b").alias("node"), "least")
        jumped = least.join(least.select(F.col("node").alias("least"), F.col("least").alias("_next")), "least").select("node", F.col("_next").alias("least"))
        better = passed.union(jumped).groupBy("node").agg(F.min("least").alias("_better"))
        least = least.join(better, "node").select("node", F.least("least", "_better").alias("least"), (F.col("_better") < F.col("least")).alias("_moved"))
        least = write_step(least, folder)
        changed = least.where("_moved").count()
        least = least.drop("_moved")
    return least
