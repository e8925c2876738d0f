"""Phrase collocation mining: words that stand together far more often than apart, counted exactly in weighted automata."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bibflow.llm.grams import BASE, byte_values, mix, owners, pieces, text_bytes, words
from bibflow.workspace import shared_root

BREAKS = b".,;:!?\n\x0b\x0c\r"
NO_LANGUAGE = "und"
#: How much text a task counts at a time, and how much the phrases of one prefix range come from.
SHARD_BYTES, RANGE_BYTES = 1 << 23, 1 << 22
SHARD_WORDS = 1 << 20
TOP_PARTS = 64

_WORDS = byte_values(b" \t" + BREAKS)
_BREAK = np.isin(np.arange(256), np.frombuffer(BREAKS, np.uint8))
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
AUTOMATON = "prefix_range int, lang string, words binary, word_counts binary, spelled binary, first binary, layers array<struct<fanout:binary,symbols:binary,counts:binary>>"
COUNTS = "lang string, phrase array<bigint>, word string, n bigint"


def _key(columns: list[np.ndarray]) -> np.ndarray:
    """A 64-bit key for each phrase, given its words column by column."""
    total = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        total = total * np.uint64(BASE) + column
    return mix(total)


def _ranges(sorted_keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of the equal ranges of all keys begins among the sorted ones (and where the last ends)."""
    bounds = np.array([(r << 64) // ranges for r in range(1, ranges)], np.uint64)
    return np.concatenate([[0], np.searchsorted(sorted_keys, bounds), [len(sorted_keys)]])


def _spell(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lower-cased words at these places, each followed by a blank, and where each begins (one more at the end)."""
    at = np.concatenate([[0], np.cumsum(end - start + 1)])
    source = np.arange(at[-1]) + np.repeat(start - at[:-1], np.diff(at))
    spelled = _LOWER[data[np.minimum(source, len(data) - 1)]] if len(data) else np.zeros(0, np.uint8)
    spelled[at[1:] - 1] = 32
    return spelled, at


def count_shard(column: pa.Array, lang: str, longest: int, ranges: int) -> Iterator[dict]:
    """Count all phrases of 1 to `longest` words in texts of one language, as one automaton for each prefix range.

    Phrases are sorted and shared by prefix: a phrase's state is the place of its prefix in the layer before and its last
    word, with its count as weight. Phrases of two words and more lie in the range of their first two words, single words
    in the range of their own. No phrase crosses a text or a punctuation mark.
    """
    data, rows = text_bytes(column)
    found = words(data, rows, _WORDS)
    piece = owners(found.first) + np.searchsorted(np.flatnonzero(_BREAK[data]), found.start)
    language = np.frombuffer(blake2b(lang.encode(), digest_size=8).digest(), np.uint64)
    for lo in range(0, len(piece), SHARD_WORDS):
        hi = min(len(piece), lo + SHARD_WORDS + longest - 1)
        size = min(SHARD_WORDS, hi - lo)
        word, at, number = np.unique(mix(found.value[lo:hi] ^ language), return_index=True, return_inverse=True)
        count = np.bincount(number[:size], minlength=len(word)).astype(np.uint32)
        spelled, letters = _spell(data, found.start[lo:hi][at], found.end[lo:hi][at])
        place = np.flatnonzero(piece[lo : hi - 1] == piece[lo + 1 : hi])
        place = place[place < size]
        pair, where, state, weight = np.unique(_key([word[number[place]], word[number[place + 1]]]), return_index=True, return_inverse=True, return_counts=True)
        first, second = word[number[place[where]]], word[number[place[where] + 1]]
        layers = [(np.arange(len(pair) + 1), second, weight)]
        for n in range(3, longest + 1):
            longer = place + n - 1 < hi - lo
            longer[longer] = piece[lo + place[longer]] == piece[lo + place[longer] + n - 1]
            place, state = place[longer], state[longer]
            arc, state, weight = np.unique((state.astype(np.uint64) << np.uint64(32)) | number[place + n - 1].astype(np.uint64), return_inverse=True, return_counts=True)
            fan = np.searchsorted(arc >> np.uint64(32), np.arange(len(layers[-1][1]) + 1, dtype=np.uint64))
            layers.append((fan, word[(arc & np.uint64(0xFFFFFFFF)).astype(np.int64)], weight))
        of_word, of_pair = _ranges(word, ranges), _ranges(pair, ranges)
        for r in range(ranges):
            (a, z), (p, q) = of_word[r : r + 2], of_pair[r : r + 2]
            if a == z and p == q:
                continue
            row = {"prefix_range": r, "lang": lang, "words": word[a:z].tobytes(), "word_counts": count[a:z].tobytes()}
            row |= {"spelled": spelled[letters[a] : letters[z]].tobytes(), "first": first[p:q].tobytes(), "layers": []}
            for fan, symbol, weight in layers:
                row["layers"].append({"fanout": np.diff(fan[p : q + 1]).astype(np.uint32).tobytes(), "symbols": symbol[fan[p] : fan[q]].tobytes(), "counts": weight[fan[p] : fan[q]].astype(np.uint32).tobytes()})
                p, q = fan[p], fan[q]
            yield row


def _add_up(key: np.ndarray, counts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each key that counts `least` or more in all stands first, its count, and which entries have such a key."""
    at, where = np.unique(key, return_index=True, return_inverse=True)[1:]
    total = np.zeros(len(at), np.int64)
    np.add.at(total, where, counts)
    frequent = total >= least
    return at[frequent], total[frequent], frequent[where]


def unite_range(automata: pa.Table, least: int) -> pa.Table:
    """Unite the automata of one prefix range and add up their weights, a layer at a time.

    Returns the phrases that occur `least` times or more, and for each language how many words it has (the empty phrase).
    A phrase is no more frequent than its prefix, so that the phrases of rare prefixes aren't even sorted.
    """
    numbers = lambda cells, kind: np.concatenate([np.zeros(0, kind), *[np.frombuffer(c.as_buffer(), kind) for c in cells]])
    names, code = np.unique(np.array(automata["lang"].to_pylist(), object), return_inverse=True)
    out = {"lang": [], "phrase": [], "word": [], "n": []}

    def put(lang: np.ndarray, phrase: list, word: list, n: np.ndarray) -> None:
        for column, values in zip(out.values(), (names[lang].tolist(), phrase, word, n.tolist())):
            column += values

    word, count, spelled = numbers(automata["words"], np.uint64), numbers(automata["word_counts"], np.uint32), numbers(automata["spelled"], np.uint8)
    lang = np.repeat(code, [len(w.as_buffer()) // 8 for w in automata["words"]])
    ends = np.flatnonzero(spelled == 32)
    at, total, _ = _add_up(word, count, least)
    starts = np.concatenate([[0], ends + 1])[at]
    put(lang[at], word[at].view(np.int64)[:, None].tolist(), [spelled[s:e].tobytes().decode() for s, e in zip(starts, ends[at])], total)
    put(np.arange(len(names)), [[]] * len(names), [None] * len(names), np.bincount(lang, count, len(names)).astype(np.int64))

    columns, lang = [numbers(automata["first"], np.uint64)], np.repeat(code, [len(f.as_buffer()) // 8 for f in automata["first"]])
    frequent, layers = np.ones(len(lang), bool), automata["layers"].to_pylist()
    for depth in range(len(layers[0])):
        part = lambda name, kind: np.concatenate([np.frombuffer(layer[depth][name], kind) for layer in layers])
        prefix = np.repeat(np.arange(len(lang)), part("fanout", np.uint32))
        columns, lang = [c[prefix] for c in columns] + [part("symbols", np.uint64)], lang[prefix]
        alive = np.flatnonzero(frequent[prefix])
        at, total, kept = _add_up(_key([c[alive] for c in columns]), part("counts", np.uint32)[alive], least)
        at, frequent = alive[at], np.zeros(len(lang), bool)
        frequent[alive[kept]] = True
        put(lang[at], np.stack([c[at] for c in columns], 1).view(np.int64).tolist(), [None] * len(at), total)
    return pa.table(out, pa.schema([("lang", pa.string()), ("phrase", pa.list_(pa.int64())), ("word", pa.string()), ("n", pa.int64())]))


def count_phrases(docs: DataFrame, longest: int, least: int, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """How often each phrase of 1 to `longest` words occurs in each language, where it does `least` times or more.

    Columns: lang; phrase, the words' keys; word, its spelling, for single words; n. The empty phrase counts all words.
    """
    source = docs.select(F.col(text_col).alias("text"), F.coalesce(lang_col, F.lit(NO_LANGUAGE)).alias("lang")).where("text is not null")
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(1, -(-size // RANGE_BYTES))

    def count(batches):
        for batch in batches:
            for piece in pieces(batch, "text", SHARD_BYTES):
                held = piece["lang"]
                for lang in held.unique():
                    yield pa.RecordBatch.from_pylist(list(count_shard(piece["text"].filter(pc.equal(held, lang)), lang.as_py(), longest, ranges)), schema)

    schema = pa.schema([
        ("prefix_range", pa.int32()), ("lang", pa.string()), *[(c, pa.binary()) for c in ("words", "word_counts", "spelled", "first")],
        ("layers", pa.list_(pa.struct([(c, pa.binary()) for c in ("fanout", "symbols", "counts")]))),
    ])
    return source.mapInArrow(count, AUTOMATON).groupBy("prefix_range").applyInArrow(lambda table: unite_range(table, least), COUNTS)


def _first_rows(rows: DataFrame, order: list, most: int) -> DataFrame:
    """The first rows of every language, with ties at the end: first those of many parts of a language, then those of all."""
    for part in (F.pmod(F.xxhash64("phrase"), F.lit(TOP_PARTS)), F.lit(0)):
        rows = rows.withColumn("_place", F.rank().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("_place") <= most)
    return rows.drop("_place")


def collocations(
    docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, most: int = 2_000, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """The `most` phrases of each language that hold together best: lang, rank, phrase, a, l, r, n and score.

    Texts are split at punctuation and line ends into pieces, those at blanks and tabs into words; A to Z count as a to z.
    Candidates are phrases of 2 to `longest` words that occur `least` times or more (`a`). Cut after any of its words, a
    phrase scores 1,000,000 a a / (l r), rounded down, for the counts l and r of its parts; the weakest cut counts, and of
    equal ones the first. Phrases inside a longer candidate that is at least `covered` percent as frequent are left out.
    `n` is the number of words of the language. Null texts are left out, a null language is `und`, repeated rows count each.

    Every task counts its texts in automata shared by prefix, which are united by prefix range; the counts of a phrase's parts
    are then looked up by joining the phrases with the united counts. All numbers are exact (up to 38 digits).
    """
    shared_root(docs.sparkSession)
    counts = count_phrases(docs, longest, least, text_col, lang_col).checkpoint()
    longer = counts.where("size(phrase) > 2")
    # A phrase two words longer is no more frequent than the one between them, so one word more is enough to look at.
    inside = [F.slice("phrase", 1, F.size("phrase") - 1), F.slice("phrase", 2, F.size("phrase") - 1)]
    cover = longer.select(F.explode(F.array(*inside)).alias("phrase"), "n").groupBy("phrase").agg(F.max("n").alias("cover"))
    phrases = counts.where("size(phrase) > 1").select("lang", "phrase", F.col("n").alias("a")).join(cover, "phrase", "left")
    phrases = phrases.where(f"cover is null or 100 * cover < {covered} * a").drop("cover")

    cut = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k"))
    cut = cut.withColumns({"left": F.slice("phrase", F.lit(1), F.col("k")), "right": F.slice("phrase", F.col("k") + 1, F.size("phrase") - F.col("k"))})
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(counts.select(F.col("phrase").alias(side), F.col("n").alias(name)), side)
    score = F.expr("cast(1000000 * cast(a as decimal(16,0)) * a as decimal(38,0)) div cast(cast(l as decimal(19,0)) * cast(r as decimal(19,0)) as decimal(38,0))")
    scored = cut.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    first = _first_rows(scored, [F.desc("score"), F.desc("a")], most)
    spelled = counts.where("size(phrase) = 1").select(F.col("phrase")[0].alias("key"), "word")
    words_of = first.select("phrase", F.posexplode("phrase").alias("at", "key")).join(spelled, "key")
    text = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ")
    named = first.join(words_of.groupBy("phrase").agg(text.alias("text")), "phrase")
    # Strings compare by their bytes.
    order = [F.desc("score"), F.desc("a"), "text"]
    named = _first_rows(named, order, most).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint"))
    total = counts.where("size(phrase) = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    return named.join(total, "lang").select("lang", "rank", F.col("text").alias("phrase"), "a", "l", "r", "n", "score")
