"""Importance resampling: draw the documents whose n-grams are most like those of a target set."""

from __future__ import annotations

import math
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibflow.llm.texts import add_columns
from bibflow.operators.ordinals import number_rows
from bibflow.workspace import shared_root

#: A to Z become a to z, and all ASCII characters other than letters and digits blanks.
_PLAIN = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
_BLANKS = regex.compile(rb"\x20{2,}")


@cache
def _runs(n: int) -> regex.Pattern:
    """A run of n words; searched with overlaps, it matches from the start of every word that n - 1 words follow."""
    return regex.compile(rb"(?<![^\x20])[^\x20]++(?:\x20[^\x20]++){%d}" % (n - 1))


def gram_slots(text: str | None, longest: int, slots: int) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the slot of every run of 1 to `longest` words, repeats included."""
    spaced = _BLANKS.sub(b" ", (text or "").encode().translate(_PLAIN))
    kind = np.min_scalar_type(slots - 1)
    found = [np.fromiter((crc32(m[0]) % slots for m in _runs(n).finditer(spaced, overlapped=True)), kind) for n in range(1, longest + 1)]
    return len(found[0]), np.concatenate(found)


def _slot_rows(texts: DataFrame, keep: list[str], text_col: str, longest: int, slots: int) -> DataFrame:
    """The kept columns with `n_words`, `n_features`, and `slots`, the slot numbers end to end."""

    def scan(piece: pa.RecordBatch) -> list[pa.Array]:
        found = [gram_slots(text, longest, slots) for text in piece[text_col].to_pylist()]
        return [
            pa.array([n for n, _ in found], pa.int64()),
            pa.array([len(s) for _, s in found], pa.int64()),
            pa.array([s.tobytes() for _, s in found], pa.binary()),
        ]

    return add_columns(texts, scan, "n_words bigint, n_features bigint, slots binary", keep, text_col)


def count_slots(rows: DataFrame, slots: int) -> np.ndarray:
    """How many features of all rows fall into each slot. Every task adds up its rows first."""

    def count(batches):
        total = np.zeros(slots, np.int64)
        for batch in batches:
            for held in batch["slots"]:
                total += np.bincount(np.frombuffer(held.as_buffer(), np.min_scalar_type(slots - 1)), minlength=slots)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["slot", "n"])

    counted = rows.select("slots").mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(slots, np.int64)
    total[np.asarray(counted["slot"])] = np.asarray(counted["n"])
    return total


def slot_gains(held: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """How much likelier each slot is in the target than in the documents, as a logarithm in thousandths, rounded down."""
    slots, all_held, all_wanted = len(held), int(held.sum()), int(wanted.sum())
    gain = (math.log((t + 1) * (all_held + slots) / ((s + 1) * (all_wanted + slots))) for s, t in zip(held.tolist(), wanted.tolist()))
    return np.array([math.floor(1000 * g) for g in gain], np.int64)


def resample_like(
    docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 2, slots: int = 10_000, least_words: int = 20, seed: int = 2024,
    id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text",
) -> DataFrame:
    """Draw `percent` of the documents, without replacement and in proportion to how much their n-grams are like the target's.

    Features are all runs of 1 to `longest` words, hashed into `slots`. A document's `weight` is the mean gain of its
    features, its `score` adds a draw that depends on seed and id alone (Gumbel noise, so that the highest scores are a
    weighted sample). Returns every document's id, `n_features`, `weight`, `score` and `rank`, its place among the drawn,
    which is null for the others. Documents of fewer than `least_words` words are never drawn.

    Null and empty texts have no features and weight 0; a null id draws like an empty one. Repeated rows each take part,
    with equal scores; among those that only differ elsewhere the order is arbitrary.

    Texts are scanned once: their slot numbers are kept in the shared checkpoint folder, at two bytes a feature.
    """
    shared_root(docs.sparkSession)
    rows = _slot_rows(docs, [id_col], text_col, longest, slots).checkpoint()
    wanted = _slot_rows(target.select(F.col(target_text_col).alias("text")), [], "text", longest, slots)
    gains = docs.sparkSession.sparkContext.broadcast(slot_gains(count_slots(rows, slots), count_slots(wanted, slots)))

    def weigh(batches):
        for batch in batches:
            held = [np.frombuffer(s.as_buffer(), np.min_scalar_type(slots - 1)) for s in batch["slots"]]
            weight = [int(gains.value[s].sum()) // max(1, len(s)) for s in held]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(weight, pa.int64())], names=[*batch.schema.names[:3], "weight"])

    id_type = docs.schema[id_col].dataType.simpleString()
    weighed = rows.mapInArrow(weigh, f"`{id_col}` {id_type}, n_words bigint, n_features bigint, weight bigint")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    even = (F.conv(F.substring(draw, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(even)))).checkpoint()

    able = F.col("n_words") >= least_words
    drawn = scored.where(able).count() * percent // 100
    ranked = number_rows(scored.where(able).withColumn("order", -F.col("score")), ["order", id_col], "rank").drop("order")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    others = scored.where(~able).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.unionByName(others).select(id_col, "n_features", "weight", "score", "rank")
