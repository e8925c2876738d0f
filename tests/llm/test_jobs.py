"""The corpus jobs, digests included, against plain Python versions over a folder of small made-up tables."""

import math
import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations
from zlib import crc32

import pytest
from tokenizers import Tokenizer

from bibflow.llm import jobs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def digest(text):
    return sha256(text.encode()).hexdigest()


def made_up_texts():
    """Prose of invented words with copies, near copies, repeats, symbols and odd characters; all of it is made up for the tests."""
    draw = random.Random(11)
    vocabulary = ["".join(draw.choice(["ka", "lo", "mi", "né", "Tu", "ra"]) for _ in range(draw.randrange(1, 4))) for _ in range(60)]
    prose = lambda n: " ".join(draw.choice(vocabulary) + draw.choice(["", "", "", ",", ".", "!\n", "\t"]) for _ in range(n))
    texts = [prose(draw.randrange(1, 160)) for _ in range(60)]
    passage = prose(14)
    texts += [texts[0], texts[1] + " end", texts[2].upper(), passage + " " + texts[3], texts[4] + "\n" + passage, "a b c " * 40, prose(90) + "\n\nsame line\nsame line\n"]
    texts += [" ".join(w + "&&&" for w in prose(70).split()), prose(60).upper(), None, "", " \n ", "...", "one", "x" * 5000, "   \x1f", "ß 汉字 \U0001f600 é"]
    # These credentials are made up for the tests.
    texts += ["password = abc", 'Api_Key: "q8Zr/x0+Lw2v" AKIA' + "B2" * 9, "f00d" * 7 + " token=deadbeef" * 3, "AKIAX " + "AB" + "0a" * 12]
    return texts, [passage, texts[5], "one", None, "", passage.upper()]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder, (texts, items) = tmp_path_factory.mktemp("tables"), made_up_texts()
    docs = [(i * 7 % 1000, text, ["en", "fr", None][i % 3], float(i), i) for i, text in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string, score double, n_words bigint").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(f"i{n}", text) for n, text in enumerate(items)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, int("&&&" not in (text or "") and i % 5 > 0)) for i, text, *_ in docs]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")
    return str(folder), docs, items


@pytest.fixture(scope="module")
def empty(spark, tables, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name, rows in (("documents", 0), ("benchmark", 0), ("labels", 100)):
        spark.read.parquet(f"{tables[0]}/{name}.parquet").limit(rows).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_jobs_on_empty_tables(spark, empty, tables):
    for job in (
        jobs.score_documents, jobs.identify_languages, jobs.shard_documents, jobs.scan_secrets, jobs.encode_documents, jobs.find_contamination,
        jobs.group_near_copies, jobs.count_document_tokens, jobs.draw_like_benchmark, jobs.mine_phrases, jobs.apply_quality_rules,
    ):
        assert job(spark, empty).count() == 0, job.__name__


def test_secrets(spark, tables):
    patterns = [
        ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)),
        ("access", re.compile(r"AKIA[A-Z0-9]+")), ("hex", re.compile("[0-9a-f]+")),
    ]
    for row in jobs.scan_secrets(spark, tables[0]).collect():
        text = next(t for i, t, *_ in tables[1] if i == row.doc_id) or ""
        found = []
        for order, ((kind, pattern), least) in enumerate(zip(patterns, (6, 20, 24))):
            found += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in pattern.finditer(text) if len(m[2] if kind == "assign" else m[0]) >= least]
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(f[1] == k for f in found) for k in range(3)]
        assert row.base_sha256 == digest(",".join(f[2] for f in sorted(found)))
        assert {f[2] for f in found} <= set(row.spans.split(","))


def test_tokens(spark, tables):
    folder = os.environ["TOKENIZER_DIR"]
    coder, counter = (Tokenizer.from_file(f"{folder}/{name}.json") for name in ("word_bpe_49k", "byte_bpe_50k"))
    texts = {i: t or "" for i, t, *_ in tables[1]}
    for row in jobs.encode_documents(spark, tables[0]).collect():
        ids = coder.encode(texts[row.doc_id], add_special_tokens=False).ids
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        assert tuple(row)[1:] == (len(ids), sha256(packed).hexdigest(), digest(coder.decode(ids, skip_special_tokens=False)))
    for row in jobs.count_document_tokens(spark, tables[0]).collect():
        n = len(counter.encode(texts[row.doc_id], add_special_tokens=False).ids)
        assert tuple(row)[1:] == (len(texts[row.doc_id].encode()), n, n > 512)


def test_contamination(spark, tables):
    windows = defaultdict(set)
    for n, item in enumerate(tables[2]):
        words = WORD.findall(lower(item))
        size = min(10, len(words))
        for at in range(len(words) - size + 1) if size else ():
            windows[tuple(words[at : at + size])].add(f"i{n}")
    got = {r.doc_id: tuple(r)[1:] for r in jobs.find_contamination(spark, tables[0]).collect()}
    for i, text, *_ in tables[1]:
        words, hit, items = WORD.findall(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if found := windows.get(tuple(words[at : at + size])):
                    hit.update(range(at, at + size))
                    items |= found
        assert got[i] == (len(words), len(hit), len(items), digest(",".join(sorted(items))), bool(hit))


def test_near_copies(spark, tables):
    sets = {}
    for i, text, *_ in tables[1]:
        words = SPACED.findall(lower(text))
        sets[i] = {tuple(words[at : at + 5]) for at in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = {tuple(r) for r in jobs.group_near_copies(spark, tables[0]).collect()}
    assert got == {(i, len(sets[i]), g, i == g) for i, g in group.items()}


def test_resampling(spark, tables):
    slots = lambda text: [crc32(w.encode()) % 10_000 for w in WORD.findall(lower(text))]
    found = {i: slots(text) for i, text, *_ in tables[1]}
    held, wanted = Counter(s for row in found.values() for s in row), Counter(s for item in tables[2] for s in slots(item))
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (held.total() + 10_000) / ((held[b] + 1) * (wanted.total() + 10_000))))
    rows = []
    for i, row in found.items():
        weight = sum(map(gain, row)) // len(row) if row else 0
        even = (int(digest(f"2024:{i}")[:8], 16) + 0.5) / 2**32
        rows.append((i, len(row), weight, weight + math.floor(-1000 * math.log(-math.log(even)))))
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: n for n, r in enumerate(able[: 10 * len(able) // 100], 1)}
    assert {tuple(r) for r in jobs.draw_like_benchmark(spark, tables[0]).collect()} == {(*r, rank.get(r[0])) for r in rows} and rank


def plain_collocations(docs, least, most):
    counts = defaultdict(Counter)
    for _, text, lang, *_ in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(zip(*[words[at:] for at in range(size)]))
            counts[lang or "und"][()] += len(words)
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q for p, a in candidates.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * f[q]}
        rows = []
        for p, a in candidates.items():
            if p not in inside:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for n, (score, a, phrase, l, r) in enumerate(sorted(rows)[:most], 1):
            yield lang, n, phrase.decode(), -a, l, r, f[()], -score


def test_phrases(spark, tables):
    docs = spark.read.parquet(f"{tables[0]}/documents.parquet")
    assert {tuple(r) for r in jobs.mine_phrases(spark, tables[0]).collect()} == set(plain_collocations(tables[1], 10, 2_000))
    few = jobs.collocations(docs, least=3, most=5).collect()
    assert {tuple(r) for r in few} == set(plain_collocations(tables[1], 3, 5)) and len(few) == 15


def test_quality_rules(spark, tables):
    got = {r.doc_id: r for r in jobs.apply_quality_rules(spark, tables[0]).collect()}
    for i, text, *_ in tables[1]:
        words, seen, repeated, inside = SPACED.findall(text or ""), set(), 0, set()
        for line in (text or "").split("\n"):
            if SPACED.search(line):
                repeated += line in seen
                seen.add(line)
        count = Counter(zip(words, words[1:], words[2:]))
        for at in range(len(words) - 2):
            if count[tuple(words[at : at + 3])] > 1:
                inside |= {at, at + 1, at + 2}
        failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        assert tuple(got[i])[1:7] == (len(words), sum(map(len, words)), symbols, repeated, len(inside), failed)
        assert not (failed and got[i].kept)
        if "&&&" in (text or ""):
            assert not got[i].kept


def test_quality_rules_on_held_out_labels(spark, sf001):
    """A threshold from some labelled documents keeps the good ones among the others and drops the bad ones."""
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    judged = jobs.judge_documents(docs, labels.where("doc_id % 2 = 0")).where("doc_id % 2 = 1 and not base_failed").join(labels, "doc_id")
    share = {r.quality: r.share for r in judged.selectExpr("quality", "int(kept) as kept").groupBy("quality").avg("kept").toDF("quality", "share").collect()}
    assert share[1] > 0.95 and share[0] < 0.1
