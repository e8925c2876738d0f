"""Versions of works over time, and ranks in the citation graph."""

import datetime as dt
import json

import numpy as np
import pytest

from bibflow.jobs.citations import rank_cited_works, rank_nodes
from bibflow.jobs.history import build_work_history
from tests.tables import page_body, work, write_tables


def test_versions_of_works(spark, scratch_dir):
    place = lambda **members: {"source": json.dumps(members)}
    snapshot = [
        work(0, ids={"catalog": "W1"}, updated_date="2024-03-01", title="Old", primary_location=place(a=1, b=2), abstract_inverted_index={"x": [0], "y": [1]}),
        work(1, ids={"catalog": "W1"}, updated_date="2024-03-05T10:00:00", title="New", primary_location=place(b=2, a=1), abstract_inverted_index={"y": [1], "x": [0]}),
        work(2, ids={"catalog": "W1"}, updated_date="2024-03-05T10:00:00", title="Newer", primary_location=place(a=1, b=2), abstract_inverted_index={"x": [0], "y": [1]}),
        work(3, ids={"catalog": "W1"}, updated_date="2024-03-07", title="Newer", primary_location=None, abstract_inverted_index={"x": [0], "y": [2]}),
        work(4, ids={"catalog": "W2"}, updated_date="some day"),
        work(5, ids={"catalog": "other"}, updated_date="2024-03-01"),
        work(6, ids={"catalog": "W3"}, updated_date="2024-03-02"),
        work(7, ids={"catalog": "W3"}, updated_date="2024-03-03"),
    ]
    result = {"id": "W3", "ids": {"catalog": "W3"}, "updated_date": "2024-03-03T00:00:00Z", "title": "Title 6"}
    landed = [{"request_id": 1, "date_basis": "updated", "slice_date": dt.date(2024, 3, 4), "page_no": 1, "cursor": "*",
               "fetched_at": dt.datetime(2024, 3, 4), "body": page_body([result])}]
    folder = scratch_dir + "/history"
    got = build_work_history(spark, write_tables(spark, works=snapshot, work_pages=landed), folder).orderBy("work_id", "valid_from").collect()
    at = lambda day, hour=0: dt.datetime(2024, 3, day, hour)
    assert [tuple(r)[:4] for r in got] == [
        ("W1", at(1), at(5, 10), "snapshot"), ("W1", at(5, 10), at(7), "snapshot"), ("W1", at(7), None, "snapshot"),
        ("W3", at(2), at(3), "snapshot"), ("W3", at(3), None, "page")]
    assert [r.changed for r in got[:4]] == [None, ["title"], ["abstract_inverted_index", "primary_location"], None]
    assert "title" not in got[4].changed and "publication_year" in got[4].changed
    assert spark.read.parquet(f"{folder}/undated").count() == 2
    assert sorted(r.title for r in spark.read.parquet(f"{folder}/history").where("work_id = 'W1'").collect()) == ["Newer", "Newer", "Old"]


def test_ranks_solve_their_equation(spark):
    draw = np.random.default_rng(4)
    links = sorted({(int(a), int(b)) for a, b in draw.integers(0, 40, (120, 2)) if a != b and a > 5} | {(50, 51), (51, 50)})
    nodes = sorted({n for link in links for n in link})
    n, place = len(nodes), {v: i for i, v in enumerate(nodes)}
    passes = np.zeros((n, n))
    for a, b in links:
        passes[place[b], place[a]] = 1
    out = passes.sum(0)
    passes = np.where(out > 0, passes / np.maximum(out, 1), 1 / n)
    expected = np.linalg.solve(np.eye(n) - 0.85 * passes, np.full(n, 0.15 / n))
    got = {r.node: r for r in rank_nodes(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert sorted(got) == nodes
    assert [got[v]["rank"] for v in nodes] == pytest.approx(expected, rel=1e-9)
    assert [got[v].n_links for v in nodes] == [sum(b == v for _, b in links) for v in nodes]


def test_repeated_citations_count_once(spark):
    cite = lambda seq, own, *others: work(seq, ids={"catalog": own}, referenced_works=list(others))
    once = write_tables(spark, works=[cite(0, "W1", "W2"), cite(1, "W2", "W3")])
    often = write_tables(spark, works=[cite(0, "W1", "W2", "W2", "W1"), cite(1, "W2", "W3"), cite(2, "W1", "W2")])
    found = [rank_cited_works(spark, d).orderBy("work_id").collect() for d in (once, often)]
    assert [(r.work_id, r.n_citing) for r in found[0]] == [(r.work_id, r.n_citing) for r in found[1]] == [("W1", 0), ("W2", 1), ("W3", 1)]
    ranks = [[r["rank"] for r in rows] for rows in found]
    assert ranks[0] == pytest.approx(ranks[1]) and sum(ranks[0]) == pytest.approx(1)
    assert rank_cited_works(spark, write_tables(spark)).count() == 0
