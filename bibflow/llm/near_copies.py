"""Near-duplicate documents: min-max hashing finds candidate families, full shingle sets confirm the links."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibflow.operators.components import connected_components
from bibflow.llm.grams import SPACED, draws, mix, ngrams, text_bytes, words
from bibflow.llm.texts import add_columns
from bibflow.workspace import shared_root

SHINGLE_WORDS = 5
PERMUTATIONS = 96
BAND_VALUES = 6
BLOCK_ROWS = 512
BLOCK_SHINGLES = 1 << 20


def shingle_sets(column: pa.Array, n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word n-grams of each text as sorted hashes end to end, and where each text's begin (one more at the end).

    A text of fewer words has its whole word sequence as its one shingle; one without words has none.
    """
    found = words(*text_bytes(column), SPACED)
    count = np.diff(found.first)
    grams = {k: ngrams(found.value, k) for k in range(1, n + 1) if k == n or (count == k).any()}
    sets = []
    for at, k in zip(found.first, count):
        if k >= n:
            hashes = grams[n][at : at + k - n + 1].copy()
            hashes.sort()
            sets.append(hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])])
        else:
            sets.append(grams[k][at : at + 1] if k else np.zeros(0, np.uint64))
    return np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def band_hashes(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The bands of each non-empty set: the least and the greatest value under every permutation, hashed six at a time.

    Both ends of one permutation serve as values of their own, in different bands, so that 96 permutations give 32 bands.
    Two sets of similarity 0.8 share no band in 6 of 100,000 cases, of 0.85 in fewer than 1 of a million; of 0.3, which boilerplate may
    give, they share one in 2 of 100.
    """
    least, greatest = [], []
    for flip, factor in zip(draws(PERMUTATIONS, 101), draws(PERMUTATIONS, 202)):
        value = (shingles ^ flip) * factor
        least.append(np.minimum.reduceat(value, first[:-1]))
        greatest.append(np.maximum.reduceat(value, first[:-1]))
    values = np.stack(least + greatest).reshape(-1, BAND_VALUES, len(first) - 1)
    return mix((mix(values) * draws(BAND_VALUES, 303)[:, None]).sum(1, dtype=np.uint64)).T


def sign_documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Each document's `n_shingles`, a 128-bit key of its shingle set, and its bands (null without shingles)."""

    def sign(piece: pa.RecordBatch) -> list[pa.Array]:
        shingles, first = shingle_sets(piece[text_col])
        count = np.diff(first)
        some = count > 0
        keys, bands = np.zeros((2, len(count)), np.int64), [None] * len(count)
        if some.any():
            starts = np.append(first[:-1][some], first[-1])
            for key, seed in zip(keys, draws(2, 404)):
                key[some] = np.add.reduceat(mix(shingles ^ seed), starts[:-1]).view(np.int64)
            for i, band in zip(np.flatnonzero(some), band_hashes(shingles, starts).view(np.int64)):
                bands[i] = band
        return [pa.array(count), pa.array(keys[0]), pa.array(keys[1]), pa.array(bands, pa.list_(pa.int64()))]

    return add_columns(docs, sign, "n_shingles bigint, key_a bigint, key_b bigint, bands array<bigint>", [id_col], text_col)


def link_block(table: pa.Table, percent: int) -> pa.Table:
    """Compare every set of one block with every set of another (or the same), and link each to the smallest it reaches.

    The intersections of all pairs are one matrix product over the shingles that several sets hold.
    """
    table = table.combine_chunks()
    node, side = np.asarray(table["node"]), np.asarray(table["side"])
    sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
    size = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), size)
    shingle, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)[1:]
    shared = count[shingle] > 1
    row, shingle = row[shared], (np.cumsum(count > 1) - 1)[shingle[shared]]
    left, right = np.flatnonzero(side == side.min()), np.flatnonzero(side == side.max())
    order = np.argsort(shingle, kind="stable")
    row, shingle = row[order], shingle[order]
    common = np.zeros((len(left), len(right)))
    held = int(shingle[-1]) + 1 if len(shingle) else 0
    step = max(1, (1 << 22) // len(sets))
    for lo in range(0, held, step):
        a, z = np.searchsorted(shingle, [lo, lo + step])
        holds = np.zeros((len(sets), min(step, held - lo)), np.float32)
        holds[row[a:z], shingle[a:z] - lo] = 1
        common += holds[left] @ holds[right].T
    linked = 100 * common >= percent * (size[left][:, None] + size[right] - common)
    least = node.copy()
    while True:
        before = least.copy()
        none = np.iinfo(np.int64).max
        least[left] = np.minimum(least[left], np.where(linked, least[right], none).min(1))
        least[right] = np.minimum(least[right], np.where(linked, least[left][:, None], none).min(0))
        if (least == before).all():
            moved = least != node
            return pa.table({"a": node[moved], "b": least[moved]})


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """Group documents whose word shingle sets have a similarity of `percent` or more, directly or through others.

    Returns per document its id (a whole number), `n_shingles`, `component_id` (the smallest id of its group) and `kept`
    (whether it is that one). A null, empty or blank text has no shingles and stays alone; repeated texts are one group.

    Documents with equal sets count once from the start. Sets that share a band, directly or through others, form a
    family, and within a family all sets are compared in full, so no link between members is missed. A large family is
    dealt out in blocks, and each task compares two blocks: nothing lists all pairs, and no task holds a whole family.
    """
    shared_root(docs.sparkSession)
    signed = sign_documents(docs, id_col, text_col).withColumnRenamed(id_col, "id").checkpoint()
    key = ["key_a", "key_b"]
    distinct = signed.where("n_shingles > 0").groupBy(*key).agg(F.min("id").alias("node"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"))
    distinct = distinct.checkpoint()
    bands = distinct.select("node", F.posexplode("bands").alias("band", "value"))
    leaders = bands.groupBy("band", "value").agg(F.min("node").alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n")
    families = connected_components(bands.join(leaders, ["band", "value"]).select(F.col("node").alias("a"), F.col("leader").alias("b")))
    members = families.union(families.select("component", "component").distinct()).join(distinct.select("node", "size"), "node")
    blocks = members.groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    members = members.join(blocks, "component").select(F.col("node").alias(id_col), "component", "blocks")

    def gather(piece: pa.RecordBatch) -> list[pa.Array]:
        shingles, first = shingle_sets(piece[text_col])
        return [pa.array([s.tobytes() for s in np.split(shingles, first[1:-1])], pa.binary())]

    texts = docs.select(id_col, text_col).join(members, id_col)
    sets = add_columns(texts, gather, "shingles binary", [id_col, "component", "blocks"], text_col)
    own, other = F.pmod(F.xxhash64(id_col), F.col("blocks")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = sets.select(F.col(id_col).cast("bigint").alias("node"), "component", "shingles", own.alias("side"), other.alias("other"))
    dealt = dealt.select("node", "component", "shingles", "side", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))
    links = dealt.groupBy("component", "low", "high").applyInArrow(lambda table: link_block(table, percent), "a bigint, b bigint")
    groups = connected_components(links)
    named = distinct.select(*key, "node").join(groups, "node", "left").select(*key, F.coalesce("component", "node").alias("component_id"))
    result = signed.select("id", "n_shingles", *key).join(named, key, "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return result.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept"))
