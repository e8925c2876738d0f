"""Text quality classifier: a linear hinge-loss model over n-gram indicators scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibflow.llm.grams import SPACED, draws, mix, ngrams, owners, text_bytes, words
from bibflow.llm.texts import add_columns, sample_per_class

SLOTS = 1 << 16
ROWS_AT_ONCE = 256
SHAPE_BYTES = 1 << 20
FOLDS = 5


class QualityModel(NamedTuple):
    """A weight per indicator slot, and the slope and offset that turn a margin into a probability."""

    weight: np.ndarray
    slope: float
    offset: float


def _shapes() -> np.ndarray:
    """Bytes by kind: upper case, lower case (and beyond ASCII), digits; others stand for themselves."""
    kind = np.arange(256, dtype=np.uint8)
    kind[65:91], kind[97:123], kind[128:], kind[48:58] = 65, 97, 97, 48
    return kind


SHAPES = _shapes()


def indicators(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram slots of each text, and the row of each.

    The n-grams are single words, word pairs, runs of four character kinds, and for runs of four words which of them
    repeat the word before, so that spam of any wording shows.
    """
    data, rows = text_bytes(column)
    found = words(data, rows, SPACED)
    word_row = owners(found.first)
    repeats = np.zeros(len(found.value), np.uint64)
    repeats[1:] = found.value[1:] == found.value[:-1]
    seen = np.zeros((len(column), SLOTS), bool)

    def mark(value: np.ndarray, row: np.ndarray, n: int, seed: int) -> None:
        gram = mix(ngrams(value, n) + draws(1, seed))
        whole = row[: len(gram)] == row[n - 1 :]
        seen[row[: len(gram)][whole], (gram[whole] % np.uint64(SLOTS)).astype(np.int64)] = True

    for value, n, seed in ((found.value, 1, 1), (found.value, 2, 2), (repeats, 4, 4)):
        mark(value, word_row, n, seed)
    # Runs of characters are as many as bytes, so they are taken in blocks that share their last three bytes with the next.
    for lo in range(0, len(data), SHAPE_BYTES):
        kind = SHAPES[data[lo : lo + SHAPE_BYTES + 3]].astype(np.uint64)
        mark(kind, np.repeat(np.arange(len(rows) - 1), np.diff(np.clip(rows - lo, 0, len(kind)))), 4, 3)
    row, slot = np.nonzero(seen)
    return slot, row


def _few_rows(piece: pa.RecordBatch):
    return (piece.slice(i, ROWS_AT_ONCE) for i in range(0, piece.num_rows, ROWS_AT_ONCE))


def log_count_ratios(slot: np.ndarray, good: np.ndarray) -> np.ndarray:
    """How much likelier each indicator is in good texts than in bad ones, as a log-ratio."""
    p = np.bincount(slot[good], minlength=SLOTS) + 1.0
    q = np.bincount(slot[~good], minlength=SLOTS) + 1.0
    return np.log((p / p.sum()) / (q / q.sum()))


def dual_coordinate_descent(
    slot: np.ndarray, first: np.ndarray, y: np.ndarray, ratio: np.ndarray, cost: float = 1.0, epochs: int = 12
) -> np.ndarray:
    """Fit a linear model with hinge loss: each step solves one row's dual variable exactly, within 0 and `cost`.

    Row i has the value ratio[s] at each slot s of slot[first[i]:first[i + 1]]; y is 1 or -1.
    """
    weight, alpha = np.zeros(SLOTS), np.zeros(len(y))
    order = np.random.default_rng(7)
    for _ in range(epochs):
        moved = 0.0
        for i in order.permutation(len(y)):
            at = slot[first[i] : first[i + 1]]
            x = ratio[at]
            norm = x @ x
            if norm == 0:
                continue
            new = min(max(alpha[i] - (y[i] * (weight[at] @ x) - 1) / norm, 0.0), cost)
            if new != alpha[i]:
                weight[at] += (new - alpha[i]) * y[i] * x
                moved = max(moved, abs(new - alpha[i]) * norm)
                alpha[i] = new
        if moved < 1e-2:
            break
    return weight * ratio


def fit_probability(margin: np.ndarray, good: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """The logistic curve through held-back margins, by Newton steps; the targets stop short of 0 and 1."""
    target = np.where(good, 1 - 1 / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x = np.stack([margin, np.ones(len(margin))])
    theta = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(theta @ x, -30, 30)))
        curve = (x * (weight * p * (1 - p))) @ x.T + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, x @ (weight * (target - p)) - 1e-3 * theta)
        theta = theta + np.clip(step, -1, 1)
    return max(float(theta[0]), 1e-3), float(theta[1])


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", rows_per_class: int = 6_000
) -> QualityModel:
    """Learn from about `rows_per_class` whole texts of each label, 1 (good) and 0, in one task.

    Rows without label or text teach nothing; the probability curve comes from margins of rows that a model of the other
    folds gives, weighted by how often each label occurs in all of `labels`. Without both labels, or
    labelled texts, every text scores the share of good labels.
    """
    labelled = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("good")).where("good in (0, 1)").dropDuplicates(["id"])
    counts = dict(labelled.groupBy("good").count().collect())
    good, bad = counts.get(1, 0), counts.get(0, 0)
    share = (good + 0.5) / (good + bad + 1)
    untaught = QualityModel(np.zeros(SLOTS, np.float32), 1.0, float(np.log(share / (1 - share))))
    if not good or not bad:
        return untaught
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(sample_per_class(labelled, "good", "id", rows_per_class)), "id"
    )

    def indicate(piece: pa.RecordBatch) -> list[pa.Array]:
        slots = []
        for part in _few_rows(piece):
            slot, row = indicators(part["text"])
            slots += np.split(slot.astype(np.int32), np.searchsorted(row, np.arange(1, part.num_rows)))
        return [pa.array(slots, pa.list_(pa.int32()))]

    def fit(batches):
        if not (batches := [b for b in batches if b.num_rows]):
            return
        table = pa.Table.from_batches(batches).sort_by("id")
        lists = table["slots"].combine_chunks()
        first, slot = np.asarray(lists.offsets), np.asarray(lists.values)
        y = np.asarray(table["good"]) * 2 - 1
        row, fold = np.repeat(np.arange(len(y)), np.diff(first)), np.arange(len(y)) % FOLDS

        def learn(taught: np.ndarray) -> np.ndarray:
            at = taught[row]
            ratio = log_count_ratios(slot[at], (y == 1)[row[at]])
            return dual_coordinate_descent(slot[at], np.concatenate([[0], np.cumsum(np.diff(first)[taught])]), y[taught], ratio)

        margin = np.zeros(len(y))
        for k in range(FOLDS):
            margin += np.where(fold == k, np.bincount(row, learn(fold != k)[slot], minlength=len(y)), 0)
        weight, positive = learn(fold >= 0), y == 1
        share = np.where(positive, good / max(1, positive.sum()), bad / max(1, (~positive).sum())) / (good + bad) * len(y)
        slope, offset = fit_probability(margin, positive, share)
        yield pa.RecordBatch.from_pylist([{"weight": weight.astype(np.float32).tobytes(), "slope": slope, "offset": offset}])

    slots = add_columns(sample, indicate, "slots array<int>", ["id", "good"])
    fitted = slots.repartition(1).mapInArrow(fit, "weight binary, slope double, offset double").first()
    return QualityModel(np.frombuffer(fitted["weight"], np.float32), fitted["slope"], fitted["offset"]) if fitted else untaught


def score_quality(docs: DataFrame, model: QualityModel, keep: list[str], text_col: str = "text") -> DataFrame:
    """The probability `score` that each whole text is good; a null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(piece: pa.RecordBatch) -> list[pa.Array]:
        model, margins = shared.value, []
        for part in _few_rows(piece):
            slot, row = indicators(part[text_col])
            margins.append(np.bincount(row, model.weight[slot], minlength=part.num_rows))
        z = np.clip(model.slope * np.concatenate(margins) + model.offset, -30, 30)
        return [pa.array(1 / (1 + np.exp(-z)))]

    return add_columns(docs, score, "score double", keep, text_col)
