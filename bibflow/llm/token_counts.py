"""Token counts of whole texts, with huge texts encoded in overlapping chunks that resynchronise."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from bibflow.llm.texts import add_columns

CHUNK = 1 << 17
OVERLAP = 1 << 10
KNOWN_WORDS = 1_000_000
#: Where a byte-level tokenizer splits a text before it merges bytes.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)


class TokenCounter(dict):
    """Counts tokens; maps each word it has seen to its number of tokens, as the tokenizers library encodes it."""

    def __init__(self, tokenizer: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        """Read a byte-level tokenizer file's JSON text. Texts longer than `chunk` characters are encoded in chunks."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self.library = Tokenizer.from_str(tokenizer)
        special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) if special else r"(?!)")
        self.margin = max(map(len, special), default=0) + 1
        self.chunk, self.overlap = chunk, max(overlap, 2 * self.margin)

    def learn(self, words: set[str]) -> None:
        """Encode the words that are new."""
        if len(self) > KNOWN_WORDS:
            self.clear()
        new = [w for w in words if w not in self]
        self.update(zip(new, map(len, self.library.encode_batch_fast(new, add_special_tokens=False))))

    def words(self, text: str, low: int, high: int) -> tuple[list[int], list[str]]:
        """Where each word of text[low:high] begins, and the words; a special token's string is a word by itself."""
        starts, words, at = [], [], low
        for special in [*self.special.finditer(text, low, high), None]:
            for match in SPLIT.finditer(text, at, special.start() if special else high):
                starts.append(match.start())
                words.append(match[0])
            if special:
                starts.append(special.start())
                words.append(special[0])
                at = special.end()
        return starts, words

    def count(self, text: str) -> int:
        """The tokens of a whole text.

        What follows the start of a word is split the same way whatever stood before it, and a word stands once the text
        goes on for longer than a special token. So where two overlapping chunks both begin a word, ahead of that margin,
        the first chunk's words up to there and the second's from there on are those of the whole text. Without such a
        place, as in one endless word, the first chunk is widened and tried again.
        """
        total, low, size, skip = 0, 0, self.chunk, 0
        while True:
            high = min(len(text), low + size)
            starts, words = self.words(text, low, high)
            first = int(np.searchsorted(starts, skip)) if skip else 0
            if high == len(text):
                return total + self.sum(words[first:])
            after = high - min(size // 2, self.overlap * (size // self.chunk))
            common = set(self.words(text, after, high)[0][1:]).intersection(starts)
            common = {p for p in common if max(after, skip) < p <= high - self.margin}
            if common:
                splice = max(common)
                total += self.sum(words[first : int(np.searchsorted(starts, splice))])
                low, skip, size = after, splice, self.chunk
            else:
                size *= 2

    def sum(self, words: list[str]) -> int:
        self.learn(set(words))
        return sum(map(self.__getitem__, words))


@lru_cache(1)
def counter_of(tokenizer: str) -> TokenCounter:
    """This process's counter for a tokenizer file's JSON text."""
    return TokenCounter(tokenizer)


def count_tokens(docs: DataFrame, tokenizer_file: str, keep: list[str], text_col: str = "text") -> DataFrame:
    """Count each whole text's UTF-8 bytes, `n_bytes`, and tokens, `n_tokens`; a null text is empty and has neither.

    Special tokens' strings inside a text count as these tokens, the library's default. The tokenizer file is read here
    and shared with the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(piece: pa.RecordBatch) -> list[pa.Array]:
        counter = counter_of(shared.value)
        texts = [text or "" for text in piece[text_col].to_pylist()]
        short = [t if len(t) <= counter.chunk else "" for t in texts]
        split = [counter.words(t, 0, len(t))[1] for t in short]
        counter.learn(set().union(*split))
        tokens = [sum(map(counter.__getitem__, w)) if s or not t else counter.count(t) for t, s, w in zip(texts, short, split)]
        return [pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(tokens, pa.int64())]

    return add_columns(docs, count, "n_bytes bigint, n_tokens bigint", keep, text_col)
