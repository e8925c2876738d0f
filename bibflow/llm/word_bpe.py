"""Byte-pair encoding with word ends: exact merges by backtracking over longest token matches, decoding by an offset table."""

from __future__ import annotations

import json
import math
import struct
import unicodedata
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from bibflow.llm.texts import add_columns

WORD_END = "</w>"
END = "\0"
KNOWN_WORDS = 500_000
#: What counts as one word: contractions, runs of letters, single digits, runs of other characters.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


def byte_characters() -> list[str]:
    """The character that stands for each byte in the vocabulary: printable Latin-1 for itself, the rest from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordEncoder(dict):
    """Maps words to their token ids as little-endian 32-bit integers, and remembers them."""

    def __init__(self, tokenizer: str):
        """Read a tokenizer file's JSON text, whose tokens are numbered in the order of their merges."""
        super().__init__()
        content = json.loads(tokenizer)
        ids = content["model"]["vocab"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in content["model"]["merges"]]
        self.joined = {(ids[a], ids[b]): ids[a + b] for a, b in pairs}
        self.parts = {joined: pair for pair, joined in self.joined.items()}
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.matches = ahocorasick.Automaton()
        for token, i in ids.items():
            if token not in self.special:
                text = token.removesuffix(WORD_END) + END if token.endswith(WORD_END) else token
                self.matches.add_word(text, (i, len(text)))
        self.matches.make_automaton()
        self.characters = byte_characters()
        self.compatible: dict[tuple[int, int], bool] = {}
        texts = {i: t for t, i in (ids | self.special).items()}
        spelled = [(texts.get(i, "") + " ").encode() for i in range(max(texts) + 1)]
        self.spelling = np.frombuffer(b"".join(spelled), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(s) for s in spelled])])

    def fits(self, left: int, right: int) -> bool:
        """Whether merging never joins anything across the border of two neighbouring tokens.

        Undo the merges on both sides of the border, the latest first. A pair that touches the border would have merged
        if its own merge comes before the one that took away its left or right part; equal merges run from the left.
        """
        left_gone = right_gone = math.inf
        while True:
            joined = self.joined.get((left, right), math.inf)
            if joined < left_gone and joined <= right_gone:
                return False
            if left > right and left in self.parts:
                left_gone, left = left, self.parts[left][1]
            elif right in self.parts:
                right_gone, right = right, self.parts[right][0]
            else:
                return True

    def tokens(self, word: str) -> list[int]:
        """The exact merges of a word: take the longest match that fits the token before it, and step back where none does.

        Every prefix has one encoding at most, so a position that has failed stays closed.
        """
        text = "".join([self.characters[b] for b in word.encode()]) + END
        options: list[list[tuple[int, int]]] = [[] for _ in text]
        for last, (token, size) in self.matches.iter(text):
            options[last + 1 - size].append((last + 1, token))
        found: list[int] = []
        places: list[int] = []
        closed, at, compatible = set(), 0, self.compatible
        while at < len(text):
            while options[at]:
                end, token = options[at].pop()
                if end in closed:
                    continue
                if not found:
                    break
                pair = found[-1], token
                if pair not in compatible:
                    compatible[pair] = self.fits(*pair)
                if compatible[pair]:
                    break
            else:
                closed.add(at)
                at = places.pop()
                found.pop()
                continue
            found.append(token)
            places.append(at)
            at = end
        return found

    def __missing__(self, word: str) -> bytes:
        tokens = self.tokens(word)
        packed = self[word] = struct.pack(f"<{len(tokens)}I", *tokens)
        return packed

    def encode(self, text: str) -> bytes:
        """The ids of a whole text; special tokens' strings are these tokens. Case is dropped, and characters are composed first."""
        packed = []
        for part in self.special_pattern.split(text) if self.special_pattern else [text]:
            if part in self.special:
                packed.append(struct.pack("<I", self.special[part]))
            else:
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                packed += map(self.__getitem__, WORD.findall(plain))
        if len(self) > KNOWN_WORDS:
            self.clear()
        if len(self.compatible) > KNOWN_WORDS:
            self.compatible.clear()
        return b"".join(packed)

    def decode(self, packed: bytes) -> bytes:
        """The tokens as the vocabulary spells them, with a blank between, in UTF-8: one gather over the offset table."""
        ids = np.frombuffer(packed, "<u4")
        size = self.offsets[ids + 1] - self.offsets[ids]
        end = np.cumsum(size)
        at = np.arange(end[-1] if len(end) else 0) + np.repeat(self.offsets[ids] - end + size, size)
        return self.spelling[at].tobytes()[:-1]


@lru_cache(1)
def encoder_of(tokenizer: str) -> WordEncoder:
    """This process's encoder for a tokenizer file's JSON text."""
    return WordEncoder(tokenizer)


def encode_texts(docs: DataFrame, tokenizer_file: str, keep: list[str], text_col: str = "text", decode: bool = False) -> DataFrame:
    """Encode each whole text: `n_tokens` and `ids`, little-endian 32-bit integers; with `decode`, also `decoded`, the ids' spelling.

    A null or empty text has no tokens. The tokenizer file is read here and shared with the tasks, which keep the ids of
    words they have seen, a bounded number of them.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(piece: pa.RecordBatch) -> list[pa.Array]:
        encoder = encoder_of(shared.value)
        ids = [encoder.encode(text or "") for text in piece[text_col].to_pylist()]
        columns = [pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())]
        return columns + ([pa.array(map(encoder.decode, ids), pa.binary()).cast(pa.string())] if decode else [])

    return add_columns(docs, encode, "n_tokens bigint, ids binary" + ", decoded string" * decode, keep, text_col)
