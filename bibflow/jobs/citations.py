"""Jobs over the citation graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibflow.jobs.works import citation_edges
from bibflow.operators.components import strong_components
from bibflow.operators.coupling import coupled_nodes
from bibflow.workspace import shared_root

DAMPING = 0.85
ROUNDS_PER_CHECKPOINT = 5
SETTLED = 1e-13


def rank_nodes(links: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Rank the nodes of a graph by who links to them: `node`, `rank` (adding up to 1) and `n_links`, the links to it.

    `links` has distinct rows (a, b), each a link from a to b. A node shares out `damping` of its rank over its links; what
    is left, and the rank of nodes without links, goes to all nodes alike. As that part is the same for every node, it
    is set to 1 here and the scores are scaled to a sum of 1 at the end. Scores only grow from round to round, so they have
    settled once their sum has.
    """
    links = links.join(links.groupBy("a").agg((damping / F.count("*")).alias("share")), "a").checkpoint()
    scores, total, before = links.groupBy("b").agg((1 + F.sum("share")).alias("score")), 0.0, None
    while before is None or total > before * (1 + SETTLED):
        for _ in range(ROUNDS_PER_CHECKPOINT):
            # A node that nothing links to keeps a score of 1.
            passed = links.join(scores.withColumnRenamed("b", "a"), "a", "left").withColumn("passed", F.col("share") * F.coalesce("score", F.lit(1.0)))
            scores = passed.groupBy("b").agg((1 + F.sum("passed")).alias("score"))
        scores = scores.checkpoint()
        before, total = total, scores.agg(F.sum("score")).first()[0] or 0.0
    nodes = links.select(F.col("a").alias("node"), F.lit(0).alias("linked")).union(links.select("b", F.lit(1)))
    found = nodes.groupBy("node").agg(F.sum("linked").alias("n_links")).join(scores.withColumnRenamed("b", "node"), "node", "left")
    total += nodes.groupBy("node").agg(F.sum("linked").alias("n")).where("n = 0").count()
    return found.select("node", (F.coalesce("score", F.lit(1.0)) / F.lit(total)).alias("rank"), "n_links")


def distinct_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The citation graph as distinct rows (a, b), a citing b, over all records of a work and without its citations of itself."""
    return citation_edges(spark, tables_dir).select(F.col("citing_id").alias("a"), F.col("cited_id").alias("b")).where("a != b").distinct()


def rank_cited_works(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank works by their standing in the citation graph, where a citation from a highly ranked work counts for more.

    Repeated citations count once and a work's citation of itself not at all; cited works needn't be in the catalogue.
    """
    shared_root(spark)
    return rank_nodes(distinct_links(spark, tables_dir)).select(F.col("node").alias("work_id"), "rank", F.col("n_links").alias("n_citing"))


def couple_works(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Find, for each work, the `k` works that cite most of the same literature, as related reading that no link records."""
    shared_root(spark)
    coupled = coupled_nodes(distinct_links(spark, tables_dir).checkpoint(), k)
    return coupled.select(F.col("a").alias("work_id"), "position", F.col("b").alias("coupled_id"), "n_shared")


def find_citation_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find groups of works that cite each other in a circle, which points to wrong links or to versions of one work."""
    shared_root(spark)
    grouped = strong_components(distinct_links(spark, tables_dir))
    sizes = grouped.groupBy("component").agg(F.count("*").alias("n_works"))
    return grouped.join(sizes, "component").select(F.col("node").alias("work_id"), F.col("component").alias("group_id"), "n_works")
