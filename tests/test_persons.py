"""Authors grouped into persons, against a comparison of all pairs of mentions."""

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest

from bibflow.jobs.authors import match_authors
from bibflow.operators import persons
from tests.tables import work, write_tables


def words_of(name):
    return re.findall(r"\w+", name.lower())


def agree(a, b):
    (x, *_, p), (y, *_, q) = (w if len(w) > 1 else w * 2 for w in (a, b))
    initial = lambda s, t: len(s) == 1 and s.isalpha() and t.startswith(s)
    return p == q and (x == y or initial(x, y) or initial(y, x))


def compare_all(works):
    """Persons by the definition: {(seq, ordinal): (least mention, orcid)}."""
    mentions = {(seq, n): (words_of(name), orcid) for seq, authors in works.items() for n, (name, orcid) in enumerate(authors, 1)}
    mentions = {m: v for m, v in mentions.items() if v[0]}
    further = lambda m: {tuple(w) for other, (w, _) in mentions.items() if other[0] == m[0] and other != m}
    peers = {m: further(m) for m in mentions}
    match = [(a, b) for a, b in combinations(mentions, 2) if a[0] != b[0] and agree(mentions[a][0], mentions[b][0]) and peers[a] & peers[b]]
    person = {m: m for m, (_, orcid) in mentions.items() if not orcid}
    for _ in person:
        for a, b in match:
            if a in person and b in person:
                person[a] = person[b] = min(person[a], person[b])
    orcids = {}
    for a, b in [*match, *[(b, a) for a, b in match]]:
        if a in person and b not in person:
            orcids.setdefault(person[a], set()).add(mentions[b][1])
    only = lambda found: next(iter(found)) if len(found) == 1 else None
    return {(*m, *p, only(orcids.get(p, ()))) for m, p in person.items()}


def tables_of(spark, works):
    author = lambda name, orcid: {"author_position": "middle", "author": {"display_name": name, "orcid": orcid}}
    return write_tables(spark, works=[work(seq, authorships=[author(*a) for a in authors]) for seq, authors in works.items()])


@pytest.mark.parametrize("seed", [1, 3])
def test_persons_match_a_comparison_of_all_pairs(spark, seed):
    # Names and ORCIDs are made up for the test.
    draw = random.Random(seed)
    firsts, lasts = ["Ana", "A.", "Al", "B", "Bo", "1", "1x", "", "É", "Éva"], ["Roe", "ROE", "Li", "O-Li", "Poe"]
    name = lambda: f"{draw.choice(firsts)} {draw.choice(lasts)}"
    orcid = lambda: draw.choice([None, None, None, "", "o1", "o2", "o3"])
    works = {seq: [(name(), orcid()) for _ in range(draw.choice([1, 2, 2, 3, 4]))] for seq in range(24 * seed)}
    works[900] = [("...", None), ("Ana Roe", None)]
    assert {tuple(r) for r in match_authors(spark, tables_of(spark, works)).collect()} == compare_all(works)


def test_initial_joins_longer_names_only_across_works(spark):
    works = {
        0: [("J. Roe", None), ("Kim Fox", None)], 1: [("Jane Roe", None), ("kim fox", None)], 2: [("ROE, Jo", None), ("Kim Fox", None)],
        3: [("Jo Roe", None), ("Kim-Fox", None)], 4: [("J Poe", None), ("Jane Poe", None), ("Max Low", None)], 5: [("Jane Roe", None)]}
    got = {(r.seq, r.ordinal): (r.person_seq, r.person_ordinal) for r in match_authors(spark, tables_of(spark, works)).collect()}
    assert got[0, 1] == got[1, 1] == got[3, 1] == (0, 1)
    assert got[2, 1] == (2, 1) and got[5, 1] == (5, 1)
    assert got[4, 1] == (4, 1) and got[4, 2] == (4, 2)
    assert match_authors(spark, write_tables(spark)).count() == 0


def test_persons_match_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(persons, "BLOCK_MENTIONS", 20)
    # Names and ORCIDs are made up for the test.
    draw = random.Random(5)
    name = lambda: f"{draw.choice(['Ana', 'A', 'Al', 'Bo', 'B'])} {draw.choice(['Roe', 'Li', 'Poe', 'Fox', 'Low', 'Kay'])}"
    works = {seq: [(name(), draw.choice([None, None, "o1", "o2"])) for _ in range(draw.choice([1, 2, 3, 9]))] for seq in range(40)}
    assert {tuple(r) for r in match_authors(spark, tables_of(spark, works)).collect()} == compare_all(works)


def test_pairs_of_large_works_give_a_row_for_each_mention(monkeypatch):
    monkeypatch.setattr(persons, "PAIRS_AT_ONCE", 100)
    # Names are made up for the test.
    mentions = [{"seq": seq, "ordinal": n, "orcid": None, "name": f"ana n{n}", "last": f"n{n}", "first": "ana", "initial": "a", "bare": False}
                for seq in (4, 7, 9) for n in range(1, 61)]
    schema = pa.schema([("seq", pa.int64()), ("ordinal", pa.int32()), ("orcid", pa.string()), *[(c, pa.string()) for c in ("name", "last", "first", "initial")], ("bare", pa.bool_())])
    peers = pa.Table.from_pylist([{"seq": m["seq"], "peer": m["name"], "n": 1} for m in mentions])
    found = persons._match_block(peers, pa.Table.from_pylist(mentions, schema)).to_pylist()
    assert sorted(tuple(r.values()) for r in found) == [(seq, n, 4, n, None, None) for seq in (7, 9) for n in range(1, 61)]
