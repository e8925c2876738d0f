"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibflow.llm.grams import BASE, mix, pieces, text_bytes
from bibflow.llm.texts import add_columns, sample_per_class

SLOTS = 1 << 15
GRAM_BYTES = 1 << 20
UNDETERMINED = "und"
FIT_TASKS = 8


class LanguageModel(NamedTuple):
    """Languages in name order, and the log-probability of each n-gram slot in each of them."""

    languages: list[str]
    log_probability: np.ndarray


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def character_grams(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The slot of every run of 2 and of 3 characters of lower-cased texts, and the row of each; other than letters count as a blank.

    Runs without a letter at their start are left out. The runs that start in the same megabyte or so come together, so that a text of any
    length takes little memory beside its own.
    """
    data, rows = text_bytes(pc.utf8_lower(column))

    def border(at: int) -> int:
        """The start of the character that holds this byte."""
        while 0 < at < len(data) and data[at] & 0xC0 == 0x80:
            at -= 1
        return min(at, len(data))

    for lo in range(0, len(data), GRAM_BYTES):
        first, last = border(lo), border(lo + GRAM_BYTES)
        # Two more characters take 8 bytes at most.
        block = data[first : border(last + 8)]
        points = np.frombuffer(block.tobytes().decode().encode("utf-32-le"), np.uint32)
        at = np.flatnonzero((block & 0xC0) != 0x80) + first
        point = np.where(_letters()[points], points, np.uint32(32)).astype(np.uint64)
        row = np.repeat(np.arange(len(rows) - 1), np.diff(np.searchsorted(at, rows)))
        starts = int(np.searchsorted(at, last))
        slots, owners = [], []
        for n in (2, 3):
            size = max(0, min(starts, len(point) - n + 1))
            gram = np.full(size, n, np.uint64)
            for j in range(n):
                gram = gram * np.uint64(BASE) + point[j : j + size]
            whole = (point[:size] != 32) & (row[:size] == row[n - 1 : n - 1 + size])
            slots.append((mix(gram[whole]) % np.uint64(SLOTS)).astype(np.int64))
            owners.append(row[:size][whole])
        yield np.concatenate(slots), np.concatenate(owners)


def fit_language_model(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", rows_per_language: int = 8_000
) -> LanguageModel:
    """Count the n-grams of about `rows_per_language` whole texts of each language (all, where it has fewer).

    Rows without a language or text teach nothing. Spark adds up the counts, so
    that the driver gets one number per language and n-gram slot.
    """
    labelled = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang")).where(F.col("lang").isNotNull())
    picked = sample_per_class(labelled, "lang", "id", rows_per_language)
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(picked), "id")

    def count(batches):
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for piece in pieces(batch):
                langs = np.array(piece["lang"].to_pylist(), object)
                for slot, row in character_grams(piece["text"]):
                    for lang in set(langs):
                        n = np.bincount(slot[(langs == lang)[row]], minlength=SLOTS)
                        counts[lang] = counts.get(lang, 0) + n
        for lang, n in counts.items():
            slot = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(slot), pa.string()), pa.array(slot), pa.array(n[slot])], names=["lang", "slot", "n"])

    counted = sample.repartition(FIT_TASKS, "id").mapInArrow(count, "lang string, slot bigint, n bigint")
    total = counted.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    names = np.array(total["lang"].to_pylist(), object)
    languages = sorted(set(names))
    table = np.full((len(languages), SLOTS), 0.5)
    for lang, row in zip(languages, table):
        row[np.asarray(total["slot"])[names == lang]] += np.asarray(total["n"])[names == lang]
    return LanguageModel(languages, np.log(table / table.sum(1, keepdims=True)))


def identify_language(docs: DataFrame, model: LanguageModel, keep: list[str], text_col: str = "text") -> DataFrame:
    """Predict each whole text's language: `lang_pred`, and its posterior probability `score` under equal priors.

    A null text, one without letters, or a model without languages gives `und` with score 0. Ties go to the first name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(piece: pa.RecordBatch) -> list[pa.Array]:
        languages, log_probability = shared.value
        rows = piece.num_rows
        lettered = pc.fill_null(pc.match_substring_regex(piece[text_col], r"\p{L}"), False).to_numpy(zero_copy_only=False)
        if not languages:
            return [pa.array([UNDETERMINED] * rows), pa.array(np.zeros(rows))]
        total, seen = np.zeros((len(languages), rows)), np.zeros(rows, bool)
        for slot, row in character_grams(piece[text_col]):
            seen[row] = True
            total += np.stack([np.bincount(row, p[slot], minlength=rows) for p in log_probability])
        best = total.argmax(0)
        score = 1 / np.exp(total - total.max(0)).sum(0)
        names = np.array(languages, object)[best]
        names[~lettered] = UNDETERMINED
        return [pa.array(names, pa.string()), pa.array(np.where(lettered, np.where(seen, score, 1 / len(languages)), 0.0))]

    return add_columns(docs, predict, "lang_pred string, score double", keep, text_col)
