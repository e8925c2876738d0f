"""Exact top-k search by inner product: a Voronoi join that compares a query only with cells that can still matter."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bibflow.workspace import shared_root

PIVOTS = 64
SUMMARY_PARTS = 64
BLOCK_ROWS = 16_384
QUERIES_AT_ONCE = 256
SCORES = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products as whole numbers; floating point serves where it is exact."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, a.shape[1])
    return np.rint(a.astype(float) @ b.T.astype(float)).astype(np.int64) if largest < 2.0**53 else a @ b.T


def _best(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pa.Table:
    """Each query's k best rows, ties to the smaller id, never the query itself."""
    order = np.argsort(ids, kind="stable")
    ids, vectors, found = ids[order], vectors[order], []
    lowest = np.iinfo(np.int64).min
    for at in range(0, len(queries), QUERIES_AT_ONCE):
        own = query_ids[at : at + QUERIES_AT_ONCE]
        score = _products(queries[at : at + QUERIES_AT_ONCE], vectors)
        score[own[:, None] == ids] = lowest
        least = np.partition(score, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(own), lowest)
        query, row = np.nonzero((score >= least[:, None]) & (score > lowest))
        sort = np.lexsort((row, -score[query, row], query))
        query, row = query[sort], row[sort]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        query, row = query[rank < k], row[rank < k]
        found.append(np.stack([own[query], ids[row], score[query, row]]))
    return pa.table(list(np.concatenate(found, axis=1)) if found else [[], [], []], SCORES)


def _search(queries: pa.Table, data: pa.Table, k: int) -> pa.Table:
    if not queries.num_rows or not data.num_rows:
        return SCORES.empty_table()
    return _best(np.asarray(data["id"]), _matrix(data["vector"]), np.asarray(queries["id"]), _matrix(queries["vector"]), k)


def nearest_rows(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256, pivots: int = PIVOTS) -> DataFrame:
    """For every row that `is_query` marks, the `k` other rows of highest inner product: query_id, rank, vec_id, score.

    Components x count as floor(scale * x), so scores are whole numbers (they must fit 64 bits) and ties, which go to
    the smaller id, are exact. Vectors that are null or hold null or non-finite components take no part; vectors of another
    length than the pivots', those of the most common length, are left out too. Fewer candidates give fewer rows.

    Each row belongs to the cell of its nearest pivot. A cell's summary has its radius and up to k + 1 rows near the
    pivot. The summaries' rows give each query a score that k candidates reach, and pivot and radius bound what a cell can
    offer, so a query is sent only to the cells that may hold a better row. Cells and their queries are dealt out in blocks.
    """
    shared_root(vectors.sparkSession)
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    sound = F.col(vector_col).isNotNull() & ~F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(sound).select(F.col(id_col).cast("bigint").alias("id"), is_query.alias("asks"), whole.alias("vector"))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None or length["n"] == 0:
        return rows.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias("vec_id"), F.col("id").alias("score")).limit(0)
    rows = rows.where(F.size("vector") == length["n"])
    pivot = np.array([r[0] for r in rows.select("vector").orderBy(F.xxhash64("id"), "id").limit(pivots).collect()], float)

    def assign(batches):
        for batch in batches:
            x = _matrix(batch["vector"]).astype(float)
            square = (x * x).sum(1)[:, None] - 2 * x @ pivot.T + (pivot * pivot).sum(1)
            cell = square.argmin(1)
            distance = np.sqrt(((x - pivot[cell]) ** 2).sum(1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32)), pa.array(distance)], names=[*batch.schema.names, "cell", "distance"])

    assigned = rows.mapInArrow(assign, "id bigint, asks boolean, vector array<bigint>, cell int, distance double").checkpoint()
    near = F.struct("distance", "id", "vector")
    parts = assigned.groupBy("cell", F.pmod(F.xxhash64("id"), F.lit(SUMMARY_PARTS)).alias("part"))
    parts = parts.agg(F.max("distance").alias("radius"), F.count("*").alias("rows"), F.min(near).alias("near"))
    summary = parts.groupBy("cell").agg(F.max("radius").alias("radius"), F.sum("rows").alias("rows"), F.sort_array(F.collect_list("near")).alias("near"))
    cells = {r["cell"]: r for r in summary.withColumn("near", F.slice("near", 1, k + 1)).collect()}
    names = np.array(sorted(cells))
    radius, centre = np.array([cells[c]["radius"] for c in names]), pivot[names]
    known_id = np.array([n["id"] for c in names for n in cells[c]["near"]])
    known = np.array([n["vector"] for c in names for n in cells[c]["near"]], np.int64)

    def choose(batches):
        for batch in batches:
            x, ids = _matrix(batch["vector"]), np.asarray(batch["id"])
            reached = _products(x, known).astype(float)
            reached[ids[:, None] == known_id] = -np.inf
            floor = np.partition(reached, -k, axis=1)[:, -k] if len(known) > k else np.full(len(x), -np.inf)
            most = x @ centre.T + np.sqrt((x.astype(float) ** 2).sum(1))[:, None] * radius
            row, cell = np.nonzero(most * (1 + 1e-9 * np.sign(most)) + 1 >= floor[:, None])
            yield pa.RecordBatch.from_arrays([pa.array(ids[row]), batch["vector"].take(pa.array(row)), pa.array(names[cell].astype(np.int32))], names=["id", "vector", "cell"])

    asked = assigned.where("asks").select("id", "vector").mapInArrow(choose, "id bigint, vector array<bigint>, cell int")
    sizes = asked.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("query_blocks"))
    blocks = vectors.sparkSession.createDataFrame([(int(c), -(-cells[c]["rows"] // BLOCK_ROWS)) for c in names], "cell int, data_blocks int").join(sizes, "cell")
    blocks = F.broadcast(blocks)
    deal = lambda rows, own, other, n, m: rows.join(blocks, "cell").select("id", "vector", "cell", F.pmod(F.xxhash64("id"), F.col(n)).alias(own), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(m).cast("bigint") - 1)).alias(other))
    key = ["cell", "query_block", "data_block"]
    left = deal(asked, "query_block", "data_block", "query_blocks", "data_blocks").groupBy(*key)
    right = deal(assigned, "data_block", "query_block", "data_blocks", "query_blocks").groupBy(*key)
    found = left.cogroup(right).applyInArrow(lambda queries, data: _search(queries, data, k), "query_id bigint, vec_id bigint, score bigint")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
