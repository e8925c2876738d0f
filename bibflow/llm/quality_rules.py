"""Quality rules: count what marks bad texts, and find documents whose counts set them apart from the others."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibflow.llm.grams import WHITE_SPACE, draws, mix, ngrams, owners, text_bytes, words
from bibflow.llm.texts import add_columns, sample_per_class, unit_hash
from bibflow.workspace import shared_root

SYMBOLS = b"#*$%&|<>"
TREES = 128
ROWS_PER_TREE = 256
#: How finely anomaly scores, which lie between 0 and 1, are told apart when the threshold is set.
STEPS = 2_000
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_letters", "n_marks")


def _kinds(members: bytes) -> np.ndarray:
    found = np.zeros(256, bool)
    found[np.frombuffer(members, np.uint8)] = True
    return found


def _separated(separators: bytes) -> np.ndarray:
    """A value for each byte, upper and lower case apart; 0 for separators."""
    value = draws(256, 29)
    value[np.frombuffer(separators, np.uint8)] = 0
    return value


_WORDS, _LINES, _BLANK = _separated(WHITE_SPACE), _separated(b"\n"), _kinds(WHITE_SPACE)
_ASCII = [chr(b) for b in range(128)]
_SYMBOL, _UPPER = _kinds(SYMBOLS), _kinds("".join(filter(str.isupper, _ASCII)).encode())
_MARK = _kinds("".join(c for c in _ASCII if c.isprintable() and not c.isalnum() and c != " ").encode())
_LETTER = _kinds("".join(filter(str.isalpha, _ASCII)).encode() + bytes(range(0xC0, 0x100)))


def _repeated(value: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur twice or more in their row, and which of them are not the first."""
    key = mix(value ^ mix(row.astype(np.uint64)))
    first, at, count = np.unique(key, return_index=True, return_inverse=True, return_counts=True)[1:]
    later = np.ones(len(key), bool)
    later[first] = False
    return count[at] > 1, later


def rule_counts(column: pa.Array) -> np.ndarray:
    """The numbers named in COUNTS for each text, a row for each of them.

    Words are runs of anything but white space; `word_chars` counts their characters, `n_symbols` the characters #*$%&|<>,
    `n_dup_lines` the lines with a word that equal an earlier one, and `n_repeat_words` the words inside any run of three
    words that occurs twice or more in the text.
    """
    data, rows = text_bytes(column)

    def per_row(marks: np.ndarray) -> np.ndarray:
        total = np.zeros(len(marks) + 1, np.int64)
        np.cumsum(marks, out=total[1:])
        return total[rows[1:]] - total[rows[:-1]]

    found, lines = words(data, rows, _WORDS), words(data, rows, _LINES)
    solid = ~_BLANK[data]
    filled = np.logical_or.reduceat(solid, lines.start) if len(lines.start) else np.zeros(0, bool)
    line_row, word_row = owners(lines.first)[filled], owners(found.first)
    later = _repeated(lines.value[filled], line_row)[1]
    gram = ngrams(found.value, 3)
    whole = np.flatnonzero(word_row[: len(gram)] == word_row[2:])
    twice = whole[_repeated(gram[whole], word_row[whole])[0]]
    inside = np.zeros(len(word_row) + 1, np.int64)
    np.add.at(inside, twice, 1)
    np.add.at(inside, twice + 3, -1)
    count = lambda row: np.bincount(row, minlength=len(column))
    return np.stack([
        np.diff(found.first), per_row(solid & ((data & 0xC0) != 0x80)), per_row(_SYMBOL[data]), count(line_row[later]),
        count(word_row[np.cumsum(inside[:-1]) > 0]), per_row(_UPPER[data]), per_row(_LETTER[data]), per_row(_MARK[data]),
    ])


def count_rules(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """The kept columns and the numbers of `rule_counts` for every whole text; null counts as empty."""
    return add_columns(docs, lambda piece: [pa.array(n, pa.int64()) for n in rule_counts(piece[text_col])], ", ".join(f"{c} bigint" for c in COUNTS), keep, text_col)


def rule_statistics() -> Column:
    """What the forest looks at, whatever a text's length: characters a word, and the shares of symbols, capitals and punctuation.

    Repeats aren't among them: most texts have none, so that a single repeated line would count as an anomaly.
    """
    share = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    return F.array(share("word_chars", "n_words"), share("n_symbols", "word_chars"), share("n_upper", "n_letters"), share("n_marks", "word_chars"))


class Forest(NamedTuple):
    """Trees of random splits, node by node: feature (-1 in a leaf), bound, the lesser side's node (the other follows), path length."""

    feature: np.ndarray
    bound: np.ndarray
    below: np.ndarray
    length: np.ndarray
    rows: int


def usual_path(rows: int) -> float:
    """The mean path length of an unsuccessful search in a binary tree of so many rows."""
    return 2 * (np.log(rows - 1) + np.euler_gamma) - 2 * (rows - 1) / rows if rows > 2 else float(rows == 2)


def grow_tree(x: np.ndarray, random: np.random.Generator) -> list[tuple[int, float, int, float]]:
    """Split rows at random values of random features until each is alone or as deep as a balanced tree would be."""
    deepest, nodes, waiting = int(np.ceil(np.log2(max(2, len(x))))), [None], [(0, x, 0)]
    while waiting:
        at, held, depth = waiting.pop()
        low, high = held.min(0), held.max(0)
        able = np.flatnonzero(high > low)
        if depth == deepest or not len(able):
            nodes[at] = (-1, 0.0, at, depth + usual_path(len(held)))
            continue
        feature = int(random.choice(able))
        # Between the least and the greatest value, so that neither side is empty.
        bound = high[feature] - random.random() * (high[feature] - low[feature])
        side = held[:, feature] < bound
        nodes[at] = (feature, bound, len(nodes), 0.0)
        waiting += [(len(nodes), held[side], depth + 1), (len(nodes) + 1, held[~side], depth + 1)]
        nodes += [None, None]
    return nodes


def anomaly(x: np.ndarray, forest: Forest) -> np.ndarray:
    """How few random splits set each row apart: near 1 for anomalies, 0.5 or less for usual rows."""
    total = np.zeros(len(x))
    for feature, bound, below, length in zip(*forest[:4]):
        at = np.zeros(len(x), np.int64)
        while (inner := feature[at] >= 0).any():
            at = np.where(inner, below[at] + (x[np.arange(len(x)), feature[at]] >= bound[at]), at)
        total += length[at]
    return 2.0 ** (-total / max(1, len(forest.feature)) / max(1.0, usual_path(forest.rows)))


def fit_forest(statistics: DataFrame, trees: int = TREES, rows_per_tree: int = ROWS_PER_TREE) -> Forest | None:
    """Grow a forest over a bounded sample of `statistics` (id, x): about `rows_per_tree` rows for each tree, drawn apart.

    Without rows there is no forest.
    """
    sample = sample_per_class(statistics.withColumn("all", F.lit(0)), "all", "id", trees * rows_per_tree)
    share = rows_per_tree / max(1, sample.count())
    dealt = sample.select("id", "x", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree")).where(unit_hash(F.struct("id", "tree")) < share)

    def grow(key: tuple, table: pa.Table) -> pa.Table:
        tree, table = key[0].as_py(), table.sort_by("id")
        x = np.asarray(table["x"].combine_chunks().flatten()).reshape(table.num_rows, -1)
        feature, bound, below, length = zip(*grow_tree(x, np.random.default_rng(tree)))
        return pa.table({"tree": pa.array([tree], pa.int32()), "rows": [len(x)], "feature": [feature], "bound": [bound], "below": [below], "length": [length]})

    schema = "tree int, rows bigint, feature array<bigint>, bound array<double>, below array<bigint>, length array<double>"
    grown = sorted(dealt.groupBy("tree").applyInArrow(grow, schema).collect())
    if not grown:
        return None
    part = lambda name: [np.array(t[name]) for t in grown]
    return Forest(part("feature"), part("bound"), part("below"), part("length"), round(np.mean([t["rows"] for t in grown])))


def rate_anomalies(statistics: DataFrame, forest: Forest) -> DataFrame:
    """Add each row's `anomaly` to (id, x, ...), in whole steps of 1 / STEPS."""
    shared = statistics.sparkSession.sparkContext.broadcast(forest)

    def rate(batches):
        for batch in batches:
            x = np.asarray(batch["x"].flatten()).reshape(batch.num_rows, -1)
            steps = np.floor(anomaly(x, shared.value) * STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(steps)], names=[*batch.schema.names, "anomaly"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in statistics.schema)
    return statistics.mapInArrow(rate, f"{schema}, anomaly bigint")


def set_threshold(rated: DataFrame) -> int:
    """The greatest `anomaly` to keep: where the shares of good rows kept and of bad rows dropped add up to most.

    `rated` holds anomaly and good (0 or 1) of all labelled rows; Spark counts them by step. Of equal thresholds the most
    lenient counts. Without labels of both kinds everything is kept.
    """
    counts = np.zeros((2, STEPS + 1))
    for good, step, n in rated.groupBy("good", "anomaly").count().collect():
        counts[good, step] += n
    if not counts.sum(1).all():
        return STEPS
    bad, good = np.cumsum(counts, axis=1) / counts.sum(1, keepdims=True)
    return STEPS - int(np.argmax((good - bad)[::-1].round(9)))


def judge_documents(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", least_words: int = 50, most_repeats: int = 50
) -> DataFrame:
    """Judge every document by fixed rules, and by how far its rule statistics set it apart from other documents.

    Returns the id, the numbers of `rule_counts`, `anomaly` (0 to 1), `base_failed` (fewer than `least_words` words, or more
    than `most_repeats` percent of them repeated) and `kept`: not failed, and no more anomalous than a threshold allows.

    The forest grows on a bounded sample of the labelled documents that pass the fixed rules (`TREES` times `ROWS_PER_TREE`
    rows); the threshold comes from all of them. Without labels of both kinds every document that passes is kept. Null and empty texts have no words and fail. Repeated rows are judged alike; a null id has no label.
    """
    shared_root(docs.sparkSession)
    counted = count_rules(docs, [id_col], text_col).withColumnRenamed(id_col, "id").withColumn("x", rule_statistics())
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeats * F.col("n_words"))
    counted = counted.withColumn("base_failed", failed).checkpoint()
    labelled = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("good")).where("good in (0, 1)").dropDuplicates(["id"])
    taught = counted.where("not base_failed").select("id", "x").join(labelled, "id")
    forest = fit_forest(taught.select("id", "x"))
    if forest is None:
        rated, threshold = counted.withColumn("anomaly", F.lit(0).cast("bigint")), STEPS
    else:
        rated, threshold = rate_anomalies(counted, forest), set_threshold(rate_anomalies(taught, forest))
    kept = ~F.col("base_failed") & (F.col("anomaly") <= threshold)
    return rated.select(F.col("id").alias(id_col), *COUNTS, (F.col("anomaly") / STEPS).alias("anomaly"), "base_failed", kept.alias("kept"))
