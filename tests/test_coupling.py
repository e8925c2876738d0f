"""Works that cite the same literature, against a comparison of all pairs."""

import random
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest

from bibflow.jobs.citations import couple_works
from bibflow.operators.coupling import best_by_hubs, coupled_nodes
from tests.tables import work, write_tables


def all_pairs(links, k):
    cites = defaultdict(set)
    for a, b in links:
        cites[a].add(b)
    best = defaultdict(list)
    for a, b in permutations(cites, 2):
        if shared := len(cites[a] & cites[b]):
            best[a].append((-shared, len(cites[b]), b))
    return {(a, n, b, -shared) for a, rows in best.items() for n, (shared, _, b) in enumerate(sorted(rows)[:k], 1)}


@pytest.mark.parametrize("hub_links", [1_000, 40, 8])
def test_partners_match_a_comparison_of_all_pairs(spark, hub_links):
    draw = random.Random(hub_links)
    links = {(f"W{draw.randrange(150)}", f"W{int(draw.paretovariate(0.4)) % 400}") for _ in range(1_500)}
    links = {(a, b) for a, b in links if a != b} | {("W900", "W1"), ("W901", "X")}
    frame = spark.createDataFrame(sorted(links), "a string, b string")
    assert {tuple(r) for r in coupled_nodes(frame, 4, hub_links).collect()} == all_pairs(links, 4)


def test_best_rows_for_every_set_of_hubs():
    draw = np.random.default_rng(3)
    hubs = draw.integers(0, 32, 70)
    for asked, found in enumerate(best_by_hubs(hubs, 5, 3)):
        shared = [-int(h & asked).bit_count() for h in hubs]
        assert (found % 70).tolist() == sorted(range(70), key=lambda row: (shared[row], row))[:3]
        assert (5 - found // 70).tolist() == [-s for s in sorted(shared)[:3]]


def test_repeated_and_own_citations_do_not_couple(spark):
    cite = lambda seq, own, *others: work(seq, ids={"catalog": own}, referenced_works=list(others))
    tables = write_tables(spark, works=[cite(0, "W1", "W9", "W9", "W2"), cite(1, "W1", "W9"), cite(2, "W2", "W9", "W2"), cite(3, "W3", "W8"), cite(4, None, "W9")])
    assert sorted(map(tuple, couple_works(spark, tables).collect())) == [("W1", 1, "W2", 1), ("W2", 1, "W1", 1)]
    assert couple_works(spark, write_tables(spark)).count() == 0
