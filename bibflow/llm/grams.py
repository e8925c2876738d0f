"""Words and word n-grams of a whole text column as 64-bit hashes, computed in numpy over its UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
PIECE_BYTES = 1 << 21
BASE = 0x9E3779B97F4A7C15
WHITE_SPACE = b" \t\n\x0b\x0c\r"


class Words(NamedTuple):
    """The words of some rows: byte ranges, hashes, and for each row the index of its first word (one more at the end)."""

    start: np.ndarray
    end: np.ndarray
    value: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def draws(n: int, seed: int) -> np.ndarray:
    """n odd 64-bit values, the same in every process."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(BASE) + np.uint64(seed)) | np.uint64(1)


def byte_values(separators: bytes) -> np.ndarray:
    """A value for each byte of a word, A to Z as a to z; 0 for separators."""
    value = draws(256, 17)
    value[65:91] = value[97:123]
    value[np.frombuffer(separators, np.uint8)] = 0
    return value


#: Words are runs of anything but white space.
SPACED = byte_values(WHITE_SPACE)
#: Words are runs of digits, letters and characters beyond ASCII.
ALPHANUMERIC = byte_values(bytes(b for b in range(128) if not chr(b).isalnum()))


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, BASE, np.uint64), np.full(n, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows end to end, and where each row starts (one more at the end); null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    at = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[at[0] : at[-1]]
    return data, at - at[0]


def pieces(batch: pa.RecordBatch, text: str = "text", most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch holding about `most` bytes of text, one row at least."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False))
    lo = 0
    while lo < batch.num_rows:
        hi = max(lo + 1, int(np.searchsorted(size, (size[lo - 1] if lo else 0) + most, "right")))
        yield batch.slice(lo, hi - lo)
        lo = hi


def words(data: np.ndarray, rows: np.ndarray, values: np.ndarray) -> Words:
    """Find and hash every word; a word never crosses the border of two rows.

    The bytes are taken in blocks of a fixed size. A word's hash is the difference of two running totals, so that it may
    stretch over any number of blocks.
    """
    up, down = _powers(BLOCK_BYTES)
    starts, ends, at_start, at_end = [], [], [], []
    total, scale, unscale = np.zeros(1, np.uint64), np.ones(1, np.uint64), np.ones(1, np.uint64)
    before, size = False, len(data)
    for lo in range(0, size, BLOCK_BYTES):
        value = values[data[lo : lo + BLOCK_BYTES + 1]]
        inside = np.concatenate([[before], value != 0, [False]])[: min(BLOCK_BYTES, size - lo) + 2]
        value = value[:BLOCK_BYTES]
        # Place i stands between the bytes i - 1 and i of the block.
        border = np.zeros(len(value) + 1, bool)
        border[rows[np.searchsorted(rows, lo) : np.searchsorted(rows, lo + len(value), "right")] - lo] = True
        s = np.flatnonzero((inside[1:] & (border | ~inside[:-1]))[:-1])
        e = np.flatnonzero((inside[:-1] & (border | ~inside[1:]))[1:]) + 1
        running = np.concatenate([total, total + scale * np.cumsum(value * up[: len(value)], dtype=np.uint64)])
        starts.append(s + lo)
        ends.append(e + lo)
        at_start.append(np.stack([running[s], down[s] * unscale]))
        at_end.append(running[e])
        total, before = running[-1:], bool(value[-1])
        scale, unscale = scale * up[-1:] * up[1], unscale * down[-1:] * down[1]
    if not starts:
        return Words(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(len(rows), np.int64))
    start, (first, factor) = np.concatenate(starts), np.concatenate(at_start, axis=1)
    return Words(start, np.concatenate(ends), mix((np.concatenate(at_end) - first) * factor), np.searchsorted(start, rows))


def ngrams(value: np.ndarray, n: int) -> np.ndarray:
    """The hash of the n words from each word on, as far as n words follow."""
    size = max(0, len(value) - n + 1)
    gram = np.zeros(size, np.uint64)
    for j in range(n):
        gram = gram * np.uint64(BASE) + value[j : j + size]
    return mix(gram)


def owners(first: np.ndarray) -> np.ndarray:
    """The row of each word."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))
