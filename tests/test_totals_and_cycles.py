"""Cycles of citations, catalogue totals, distinct works of windows, and versions at import time."""

import datetime as dt
import json
import random
from collections import Counter, defaultdict
from itertools import product

from bibflow.jobs.citations import find_citation_cycles
from bibflow.jobs.history import works_at_import
from bibflow.jobs.totals import catalogue_totals, daily_summaries, distinct_between, distinct_works_between
from bibflow.operators.components import strong_components
from bibflow.workspace import new_run_folder
from tests.tables import work, write_tables


def plain_components(links):
    nodes, reach = {n for link in links for n in link}, defaultdict(set)
    for a, b in links:
        reach[a].add(b)
    for middle, a in product(sorted(nodes), sorted(nodes)):
        if middle in reach[a]:
            reach[a] |= reach[middle]
    return {(a, min(b for b in nodes if b in reach[a] and a in reach[b])) for a in nodes if a in reach[a]}


def test_cycles_match_reachability(spark):
    draw = random.Random(9)
    for n_nodes, n_links in ((60, 80), (30, 200)):
        links = {(draw.randrange(n_nodes), draw.randrange(n_nodes)) for _ in range(n_links)}
        # A long chain, one end of which closes a circle with its start.
        links |= {(n, n + 1) for n in range(100, 120)} | {(110, 101)}
        links = {(a, b) for a, b in links if a != b}
        assert {tuple(r) for r in strong_components(spark.createDataFrame(sorted(links), "a bigint, b bigint")).collect()} == plain_components(links)


def test_works_in_a_circle(spark):
    cite = lambda seq, own, *others: work(seq, ids={"catalog": own}, referenced_works=list(others))
    tables = write_tables(spark, works=[cite(0, "W1", "W10", "W1"), cite(1, "W10", "W9"), cite(2, "W9", "W1", "W8"), cite(3, "W7", "W1"), cite(4, "W6", "W6")])
    assert sorted(map(tuple, find_citation_cycles(spark, tables).collect())) == [("W1", "W1", 3), ("W10", "W1", 3), ("W9", "W1", 3)]
    assert find_citation_cycles(spark, write_tables(spark)).count() == 0


def test_totals_add_up(spark):
    venue = lambda kind: {"source": json.dumps({"type": kind})}
    works = [
        work(0, publication_year=2020, primary_location=venue("journal"), cited_by_count=3), work(1, publication_year=None, primary_location=None, cited_by_count=None),
        work(2, publication_year=2020, primary_location=venue("conference"), cited_by_count=2**62), work(3, publication_year=2021, ids=None, cited_by_count=2**62),
        work(4, ids={"catalog": "W1000"}, updated_date="2020-01-01", cited_by_count=50),
    ]
    got = catalogue_totals(spark, write_tables(spark, works=works)).collect()
    assert len(got) == len({tuple(r)[:6] for r in got})
    rows = {0: (2020, "journal", "ok", 3), 1: (None, "other", "ok", 0), 2: (2020, "conference", "ok", 2**62), 3: (2021, "other", "fatal", 2**62)}
    expected = Counter()
    for *values, cited in rows.values():
        for used in product((True, False), repeat=3):
            key = (*used, *[v if u else None for v, u in zip(values, used)])
            expected[key] += cited + (1 << 80)
    assert {tuple(r)[:6]: int(r.n_citations) + (r.n_works << 80) for r in got} == dict(expected)
    assert catalogue_totals(spark, write_tables(spark)).count() == 0


def test_windows_are_counted_from_daily_summaries(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    rows = [(f"W{n % 7000}", day(n % 50)) for n in range(20_000)] + [("W1", day(3)), ("other", day(3)), (None, day(3)), ("W2", None)]
    works = spark.createDataFrame([({"catalog": i}, d and d.isoformat(), None) for i, d in rows], "ids struct<catalog:string>, created_date string, updated_date string")
    windows = [(n, "created", day(a), day(z)) for n, (a, z) in enumerate([(0, 0), (0, 9), (5, 80), (-400, 400), (60, 70), (9, 3)])] + [(9, "updated", day(0), day(9))]
    daily_summaries(works).write.parquet(folder := new_run_folder(spark, "test"))
    got = distinct_between(spark.read.parquet(folder), spark.createDataFrame(windows, "request_id bigint, date_basis string, start date, stop date"))
    for r in got.collect():
        exact = len({i for i, d in rows if d and i and i[0] == "W" and r.start <= d <= r.stop}) if r.date_basis == "created" else 0
        assert abs(r.n_works - exact) <= max(1, 0.05 * exact)


def test_windows_of_requests(spark, sf001):
    assert distinct_works_between(spark, sf001).where("n_works > 0").count() > 0
    assert distinct_works_between(spark, write_tables(spark)).count() == 0


def test_versions_at_import_time(spark):
    at = lambda day, hour=0: dt.datetime(2024, 3, day, hour)
    works = [
        work(0, ids={"catalog": "W1"}, created_date="2024-03-01", updated_date="2024-03-02"), work(1, ids={"catalog": "W1"}, created_date="2024-03-01", updated_date="2024-03-08"),
        work(2, ids={"catalog": "W2"}, created_date="2024-03-03", updated_date="2024-03-05"), work(3, ids={"catalog": "W3"}, created_date="2024-03-01", updated_date="2024-03-09"),
    ]
    name = "exports/{}/a_refresh_from_date_{}_to_{}_refreshed_on_2024-03-05_part_001.jsonl"
    created, updated = name.format("created", "2024-03-01", "2024-03-02"), name.format("updated", "2024-03-01", "2024-03-31")
    batches = [("b1", "i1", created, at(5, 6)), ("b2", "i1", created, at(5)), ("b3", "i2", updated, at(8)), ("b4", "i3", created, at(5)), ("b5", "i3", updated, at(5)),
               ("b6", "i4", name.format("created", "2024-02-30", "2024-03-31"), at(9)), ("b7", "i5", "exports/else", at(9)), ("b8", "i6", updated, at(1))]
    rows = [{"batch_id": b, "import_id": i, "container": "c", "path": p, "source_name": "s", "registered_at": t} for b, i, p, t in batches]
    got = works_at_import(spark, write_tables(spark, works=works, import_batches=rows)).collect()
    assert sorted(map(tuple, got), key=str) == [
        ("i1", "W1", at(5), at(2), at(8), True), ("i2", "W1", at(8), at(8), None, False), ("i2", "W2", at(8), at(5), None, False)]
