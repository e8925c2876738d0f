"""Benchmark decontamination: winnowed fingerprints find passages of a benchmark in documents, window hashes confirm them."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibflow.llm.grams import ALPHANUMERIC, ngrams, owners, text_bytes, words
from bibflow.llm.texts import add_columns

WINDOW_WORDS = 10
BLOCK_WORDS = 1 << 20
FILTER = 1 << 20
FIELDS = "n_words bigint, hits array<struct<first:int,last:int>>, items array<string>"


class Passages(NamedTuple):
    """The windows of one length: a filter and the sorted list of their fingerprints, sorted window hashes, and their items."""

    length: int
    filter: np.ndarray
    fingerprints: np.ndarray
    windows: np.ndarray
    items: list[list[str]]


def fingerprints(value: np.ndarray, length: int) -> np.ndarray:
    """The fingerprint of each window of `length` words: the least hash among its k-grams, k being half the length.

    Neighbouring windows mostly share theirs, and equal windows always do, so a shared span of `length` words is never missed.
    """
    k = (length + 1) // 2
    least = gram = ngrams(value, k)
    for j in range(1, length - k + 1):
        least = np.minimum(least[:-1], gram[j:])
    return least


def index_passages(words_of: list[tuple[str | None, np.ndarray]]) -> list[Passages]:
    """Index items, given as id and word hashes, by window length. Items shorter than a window are one window of their own."""
    found: dict[int, dict[int, set[str]]] = {}
    prints: dict[int, list[np.ndarray]] = {}
    for item, value in words_of:
        if length := min(len(value), WINDOW_WORDS):
            prints.setdefault(length, []).append(fingerprints(value, length))
            for window in ngrams(value, length).tolist():
                found.setdefault(length, {}).setdefault(window, set()).update([] if item is None else [item])
    index = []
    for length, windows in sorted(found.items()):
        marks, some = np.unique(np.concatenate(prints[length])), np.zeros(FILTER, bool)
        some[(marks % np.uint64(FILTER)).astype(np.int64)] = True
        hashes = np.array(sorted(windows), np.uint64)
        index.append(Passages(length, some, marks, hashes, [sorted(windows[h]) for h in hashes.tolist()]))
    return index


def _among(value: np.ndarray, known: np.ndarray) -> np.ndarray:
    at = np.searchsorted(known, value)
    return (at < len(known)) & (known[np.minimum(at, len(known) - 1)] == value)


def find_passages(column: pa.Array, index: list[Passages]) -> list[pa.Array]:
    """Per text: the number of words, the runs of words that lie in an indexed window, and the ids of the items hit."""
    found = words(*text_bytes(column), ALPHANUMERIC)
    hit = np.zeros(len(found.value) + 1, np.int64)
    items: dict[int, set[str]] = {}
    for passages in index:
        n = passages.length
        prints = fingerprints(found.value, n)
        at = np.flatnonzero(passages.filter[(prints % np.uint64(FILTER)).astype(np.int64)])
        at = at[_among(prints[at], passages.fingerprints)]
        row = np.searchsorted(found.first, at, "right") - 1
        whole = at + n <= found.first[row + 1]
        at, row = at[whole], row[whole]
        window = ngrams(found.value[at[:, None] + np.arange(n)].ravel(), n)[::n] if len(at) else np.zeros(0, np.uint64)
        sure = _among(window, passages.windows)
        np.add.at(hit, at[sure], 1)
        np.add.at(hit, at[sure] + n, -1)
        known = np.searchsorted(passages.windows, window[sure])
        for pair in np.unique(np.stack([row[sure], known]), axis=1).T.tolist():
            items.setdefault(pair[0], set()).update(passages.items[pair[1]])
    inside = np.flatnonzero(np.cumsum(hit[:-1]) > 0)
    row = owners(found.first)[inside]
    new = np.ones(len(inside), bool)
    new[1:] = (np.diff(inside) > 1) | (np.diff(row) > 0)
    runs: list[list[dict[str, int]]] = [[] for _ in range(len(column))]
    starts = np.flatnonzero(new)
    for r, a, z in zip(row[starts], inside[starts], inside[np.append(starts[1:], len(inside)) - 1] if len(starts) else []):
        runs[r].append({"first": int(a - found.first[r]), "last": int(z - found.first[r])})
    return [
        pa.array(np.diff(found.first)),
        pa.array(runs, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
        pa.array([sorted(items.get(i, ())) for i in range(len(column))], pa.list_(pa.string())),
    ]


def mark_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, keep: list[str], text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
    id_col: str = "doc_id", block_words: int = BLOCK_WORDS, least_words: int = 1,
) -> DataFrame:
    """Find in each whole text the words inside any 10 consecutive words of a benchmark item (a shorter item as a whole).

    Adds `n_words`, `hits` (runs of hit words, first and last word from 0) and `items` (their ids as text, sorted).
    Null and empty texts have no words; an item without words is never hit; one without an id hits but isn't listed.
    Items of fewer than `least_words` words are left out.

    The benchmark is indexed in blocks of about `block_words` words, so that each broadcast index stays within tens of
    megabytes whatever the benchmark's size; texts are read once for each block. The hits are joined by
    id and text, as they depend on the text alone: null ids and ids of several texts do no harm.
    """
    def hash_words(piece: pa.RecordBatch) -> list[pa.Array]:
        found = words(*text_bytes(piece["text"]), ALPHANUMERIC)
        return [pa.array([v.tobytes() for v in np.split(found.value, found.first[1:-1])], pa.binary()), pa.array(np.diff(found.first))]

    source = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).where("text is not null").distinct()
    hashed = add_columns(source, hash_words, "value binary, size bigint", ["item"]).where(F.col("size") >= least_words)
    blocks = max(1, -(-(hashed.agg(F.sum("size")).first()[0] or 0) // block_words))
    if blocks > 1:
        # The hash comes first, as it always has the same length; the id spreads copies of a text over the join's tasks.
        key = F.concat(F.sha2(F.coalesce(text_col, F.lit("")), 256), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
        docs, keep = docs.withColumn("_key", key), [*keep, "_key"]
    found = []
    for block in range(blocks):
        part = hashed.where(F.pmod(F.xxhash64("value"), F.lit(blocks)) == block)
        index = index_passages([(item, np.frombuffer(value, np.uint64)) for item, value in part.select("item", "value").collect()])
        shared = docs.sparkSession.sparkContext.broadcast(index)
        find = lambda piece, shared=shared: find_passages(piece[text_col], shared.value)
        found.append(add_columns(docs, find, FIELDS, keep if not block else ["_key"], text_col))
    if blocks == 1:
        return found[0]
    more = found[1]
    for part in found[2:]:
        more = more.union(part)
    # Repeated rows have the same hits, so that a set holds at most one entry for each block.
    more = more.where("size(hits) > 0").groupBy("_key").agg(F.collect_set(F.struct("hits", "items")).alias("_more"))
    more = more.select("_key", F.flatten("_more.hits").alias("_hits"), F.flatten("_more.items").alias("_items"))
    merged = F.expr(
        """aggregate(array_sort(concat(hits, coalesce(_hits, array()))), cast(array() as array<struct<first:int,last:int>>),
        (runs, run) -> case when size(runs) > 0 and run.first <= runs[size(runs) - 1].last + 1
          then concat(slice(runs, 1, size(runs) - 1), array(named_struct('first', runs[size(runs) - 1].first, 'last', greatest(runs[size(runs) - 1].last, run.last))))
          else concat(runs, array(run)) end)"""
    )
    items = F.array_sort(F.array_distinct(F.concat("items", F.coalesce("_items", F.array().cast("array<string>")))))
    return found[0].join(more, "_key", "left").withColumns({"hits": merged, "items": items}).drop("_key", "_hits", "_items")
