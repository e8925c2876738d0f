"""Following cursor chains of landed pages by pointer doubling.

Each page points at most at one next page (the page of its slice whose
cursor equals its next_cursor). Walking a chain page by page would need one
Spark job per page; doubling the jump length each round reaches every page of
every chain in O(log L) rounds of joins over the page-key table (one small
row per page, no bodies). Each round is checkpointed into the shared
checkpoint folder so that the plan stays small and a lost executor does not
recompute earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE = ["request_id", "slice_date"]


def chain_positions(nodes: DataFrame) -> DataFrame:
    """Positions of the pages reached from each slice's first page.

    `nodes` has SLICE + [page_no, cursor, next_cursor, follows] where
    `follows` says whether the page can lead on (its body is JSON). Returns
    SLICE + [page_no, pos] with pos from 0, each reached page once.
    """
    nodes = nodes.select(*SLICE, "page_no", "cursor", "next_cursor", "follows")
    link_from = nodes.filter(F.col("follows") & F.col("next_cursor").isNotNull()).select(
        *SLICE, F.col("page_no").alias("x"), F.col("next_cursor").alias("_want"))
    link_to = nodes.select(*SLICE, F.col("page_no").alias("_to"), F.col("cursor").alias("_want"))
    # When two pages carry the wanted cursor, the lower page number is taken.
    jump = (link_from.join(link_to, SLICE + ["_want"])
            .groupBy(*SLICE, "x").agg(F.min("_to").alias("y"))).checkpoint()
    starts = (nodes.filter(F.col("cursor") == "*").groupBy(*SLICE)
              .agg(F.min("page_no").alias("x")).withColumn("pos", F.lit(0).cast("long")))
    reached = starts.checkpoint()
    step = 1
    while True:
        moved = (reached.join(jump, SLICE + ["x"])
                 .select(*SLICE, F.col("y").alias("x"), (F.col("pos") + F.lit(step)).alias("pos")))
        new_nodes = moved.join(reached.select(*SLICE, "x"), SLICE + ["x"], "left_anti")
        if new_nodes.isEmpty():
            break
        reached = reached.unionByName(moved).checkpoint()
        jump = (jump.alias("a").join(jump.alias("b"), [F.col("a.request_id") == F.col("b.request_id"),
                                                       F.col("a.slice_date") == F.col("b.slice_date"),
                                                       F.col("a.y") == F.col("b.x")])
                .select(F.col("a.request_id").alias("request_id"), F.col("a.slice_date").alias("slice_date"),
                        F.col("a.x").alias("x"), F.col("b.y").alias("y"))).checkpoint()
        step *= 2
    return reached.groupBy(*SLICE, F.col("x").alias("page_no")).agg(F.min("pos").alias("pos"))
