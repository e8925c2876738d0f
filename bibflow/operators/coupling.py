"""Bibliographic coupling: for each node of a graph, the nodes that link to most of the same others."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Nodes with this many links to them are hubs, at most MOST_HUBS of them, so that there are at most a million sets of hubs.
HUB_LINKS = 1_000
MOST_HUBS = 20
#: How many links of one shared node a task pairs with the others.
BLOCK_LINKS = 1_000


def best_by_hubs(hubs: np.ndarray, n_hubs: int, k: int) -> np.ndarray:
    """For every set of hubs, the `k` rows that share most hubs with it, earlier rows first among equals.

    `hubs` holds the set of each row, as bits. Returns, per set, row + (n_hubs - shared) * len(hubs), ascending; entries from
    (n_hubs + 1) * len(hubs) on stand for no row.

    Hub by hub, the best rows with and without it are merged for sets with and without it, which takes n_hubs steps over
    all sets instead of comparing every set with every other.
    """
    size = max(1, len(hubs))
    order = np.argsort(hubs, kind="stable")
    place = np.arange(len(hubs)) - np.searchsorted(hubs[order], hubs[order])
    best = np.full((1 << n_hubs, k), 1 << 60, np.int64)
    first = place < k
    best[hubs[order][first], place[first]] = order[first] + n_hubs * size
    for hub in range(n_hubs):
        pairs = best.reshape(-1, 2, 1 << hub, k)
        without, holding = pairs[:, 0], pairs[:, 1]
        merge = lambda gain: np.sort(np.concatenate([without, holding - gain], axis=-1), axis=-1)[..., :k]
        best = np.stack([merge(0), merge(size)], axis=1)
    return best.reshape(-1, k)


def _hub_partners(nodes: DataFrame, n_hubs: int, k: int) -> DataFrame:
    """For each set of hubs that occurs, its `k` best partners: hubs, b, shared, b_links.

    Only the first `k` nodes of a set can be among anybody's best, so one task gets a bounded number of rows.
    """
    in_set = Window.partitionBy("hubs").orderBy("links", "node")
    first = nodes.where("hubs > 0").withColumn("place", F.row_number().over(in_set)).where(F.col("place") <= k).select("hubs", "links", "node")

    def pick(batches):
        batches = list(batches)
        if not sum(b.num_rows for b in batches):
            return
        table = pa.Table.from_batches(batches).sort_by([("links", "ascending"), ("node", "ascending")])
        hubs = np.asarray(table["hubs"])
        best = best_by_hubs(hubs, n_hubs, k)
        for asked in np.array_split(np.unique(hubs), max(1, len(hubs) // 4096)):
            found = best[asked]
            shared, row = n_hubs - found // len(hubs), found % len(hubs)
            at, column = np.nonzero(shared > 0)
            partner = table.take(pa.array(row[at, column]))
            columns = [pa.array(asked[at]), partner["node"].combine_chunks(), pa.array(shared[at, column]), partner["links"].combine_chunks()]
            yield pa.RecordBatch.from_arrays(columns, names=["hubs", "b", "shared", "b_links"])

    node = nodes.schema["node"].dataType.simpleString()
    return first.repartition(1).mapInArrow(pick, f"hubs bigint, b {node}, shared bigint, b_links bigint")


def coupled_nodes(links: DataFrame, k: int = 10, hub_links: int = HUB_LINKS) -> DataFrame:
    """The `k` nodes that share most links with each node: a, position (from 1), b and n_shared.

    `links` has distinct rows (a, b), each a link from a to b. Equal numbers of shared links put the node with fewer links first, then the
    lesser one. Nodes that share none have no row.

    Pairs are counted through every node that both link to. One that a large part of the graph links to would give most of all
    pairs, and nearly always for nothing. So the most linked nodes, the hubs, are kept apart as a set of bits beside each node: pairs found
    elsewhere add the hubs they share, and partners that share hubs alone come from `best_by_hubs`. Links of other much-linked nodes are
    paired in blocks.
    """
    sizes = links.groupBy("b").agg(F.count("*").alias("n"))
    hubs = [r["b"] for r in sizes.where(F.col("n") >= hub_links).orderBy(F.desc("n"), "b").limit(MOST_HUBS).collect()]
    bit = F.lit(0).cast("bigint")
    for i, hub in enumerate(hubs):
        bit = F.when(F.col("b") == hub, F.lit(1 << i)).otherwise(bit)
    nodes = links.groupBy(F.col("a").alias("node")).agg(F.count("*").alias("links"), F.bit_or(bit).alias("hubs")).checkpoint()

    rare = links.join(nodes.withColumnRenamed("node", "a"), "a").where(bit == 0)
    rare = rare.join(sizes.where("n > 1").select("b", F.ceil(F.col("n") / BLOCK_LINKS).cast("int").alias("blocks")), "b")
    one = rare.select("b", F.struct("a", "links", "hubs").alias("x"), F.pmod(F.xxhash64("a"), F.col("blocks")).cast("int").alias("block"))
    other = rare.select("b", F.struct("a", "links", "hubs").alias("y"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    pairs = one.join(other, ["b", "block"]).where("x.a < y.a").groupBy("x", "y").agg(F.count("*").alias("n"))
    pairs = pairs.withColumn("n", F.col("n") + F.bit_count(F.col("x.hubs").bitwiseAND(F.col("y.hubs"))))
    sides = F.explode(F.array(F.struct("x", "y"), F.struct(F.col("y").alias("x"), F.col("x").alias("y")))).alias("s")
    found = pairs.select("n", sides).select(F.col("s.x.a").alias("a"), F.col("s.y.a").alias("b"), "n", F.col("s.y.links").alias("b_links"))
    best = [F.desc("n"), "b_links", "b"]
    top = lambda rows, most: rows.withColumn("position", F.row_number().over(Window.partitionBy("a").orderBy(*best))).where(F.col("position") <= most)
    if hubs:
        # A node is among its own set's partners, hence one more; pairs that share other links too occur twice, hence twice as many.
        alone = nodes.join(_hub_partners(nodes, len(hubs), k + 1), "hubs").where("node != b")
        alone = alone.select(F.col("node").alias("a"), "b", F.col("shared").alias("n"), "b_links")
        found = top(found, k).drop("position").union(alone).groupBy("a", "b", "b_links").agg(F.max("n").alias("n"))
    return top(found, k).select("a", "position", "b", F.col("n").alias("n_shared"))
