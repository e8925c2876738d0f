"""Features of long texts, taken block by block, are those of the whole text."""

import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from bibflow.llm import language, quality

TEXTS = pa.array(["Ünï cödé 𝒳𝒴 text", None, "", "ab", "a", "日本語のテキスト and more", "x1y2 zz\n" * 9, "é"])


def grams_by_row():
    return Counter((int(r), int(s)) for slot, row in language.character_grams(TEXTS) for s, r in zip(slot, row))


@pytest.mark.parametrize("size", [1, 2, 3, 7, 16])
def test_blocks_give_the_features_of_whole_texts(monkeypatch, size):
    whole, marks = grams_by_row(), [part.tolist() for part in quality.indicators(TEXTS)]
    monkeypatch.setattr(language, "GRAM_BYTES", size)
    monkeypatch.setattr(quality, "SHAPE_BYTES", size)
    assert grams_by_row() == whole
    assert [part.tolist() for part in quality.indicators(TEXTS)] == marks


def test_every_run_that_starts_with_a_letter_counts():
    runs = lambda text: sum(len(text) - n + 1 - len(re.findall(r"[\W\d](?=.{%d})" % (n - 1), text, re.S)) for n in (2, 3) if len(text) >= n)
    found = Counter(row for row, _ in grams_by_row().elements())
    assert dict(found) == {i: n for i, text in enumerate(TEXTS.to_pylist()) if text and (n := runs(text))}


def test_a_long_text_takes_little_memory():
    text = pa.array(["Some words of a very long text, 12 times. " * 400_000])
    for features in (lambda: [None for _ in language.character_grams(text)], lambda: quality.indicators(text)):
        tracemalloc.start()
        features()
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 25 * text.nbytes
