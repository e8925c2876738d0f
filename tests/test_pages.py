"""Landed pages: quarantine, unpacking, audits, limits, typed works and cursor chains."""

import datetime as dt
import json

import pytest

from bibflow.jobs import pages as jobs
from tests.tables import page_body, write_tables

D1 = dt.date(2024, 3, 15)
D2 = dt.date(2024, 3, 16)
FETCHED = dt.datetime(2024, 3, 30, 8, 0)


def w(n, **extra):
    rec = {"id": f"https://catalog.example.org/W{n}", "created_date": "2024-03-15",
           "ids": {"catalog": f"https://catalog.example.org/W{n}"}}
    rec.update(extra)
    return rec


def page(req, day, no, body, cursor="*"):
    return {"request_id": req, "date_basis": "created", "slice_date": day, "page_no": no, "cursor": cursor,
            "fetched_at": FETCHED, "body": body}


@pytest.fixture(scope="module")
def tables(spark):
    p1 = page(1, D1, 1, page_body([w(1), w(2)], count=5, next_cursor="c2"))
    p2 = page(1, D1, 2, page_body([w(3), w(4, title=7, publication_year="2020", created_date="2024-03-10")],
                                  count=5, next_cursor=None), cursor="c2")
    p3 = page(1, D2, 1, page_body([w(5)], count=1, next_cursor="zz"))
    # Made-up broken bodies: truncated JSON and an envelope without meta.
    bad1 = page(2, D1, 1, '{"meta":{"count":3},"results":[{"id":')
    bad2 = page(2, D1, 2, json.dumps({"results": [w(6)]}), cursor="c9")
    requests = [
        {"request_id": 1, "requested_at": FETCHED, "source": "catalog", "date_basis": "created",
         "start_date": D1, "stop_date": D2, "work_limit": None, "today": dt.date(2024, 3, 30)},
        {"request_id": 2, "requested_at": FETCHED, "source": None, "date_basis": None, "start_date": None,
         "stop_date": None, "work_limit": 3, "today": dt.date(2024, 3, 30)},
    ]
    return write_tables(spark, work_pages=[p1, p1, p2, p3, bad1, bad2], refresh_requests=requests)


def collect(df, *order):
    return [r.asDict(recursive=True) for r in df.orderBy(*order).collect()]


def test_quarantine(spark, tables):
    got = [(r["request_id"], r["page_no"], r["reason"]) for r in
           collect(jobs.quarantine_bad_pages(spark, tables), "request_id", "page_no")]
    assert got == [(2, 1, "unparsable"), (2, 2, "bad_envelope")]


def test_unpack_counts_repeated_pages_once(spark, tables):
    got = collect(jobs.unpack_pages(spark, tables), "request_id", "slice_date", "page_no", "position")
    assert [(r["request_id"], r["page_no"], r["position"], r["work_id"], r["expected"]) for r in got] == [
        (1, 1, 0, "https://catalog.example.org/W1", 5), (1, 1, 1, "https://catalog.example.org/W2", 5),
        (1, 2, 0, "https://catalog.example.org/W3", 5), (1, 2, 1, "https://catalog.example.org/W4", 5),
        (1, 1, 0, "https://catalog.example.org/W5", 1), (2, 2, 0, "https://catalog.example.org/W6", None)]
    assert json.loads(got[0]["work"])["id"] == "https://catalog.example.org/W1"


def test_audits(spark, tables):
    slices = {(r["request_id"], r["slice_date"]): r for r in collect(jobs.audit_slices(spark, tables), "request_id")}
    s = slices[(1, D1)]
    assert (s["pages"], s["bad_pages"], s["retrieved"], s["expected"], s["shortfall"]) == (2, 0, 4, 5, 1)
    assert slices[(2, D1)]["bad_pages"] == 2
    verdicts = {r["request_id"]: r for r in collect(jobs.audit_completeness(spark, tables), "request_id")}
    assert (verdicts[1]["expected"], verdicts[1]["retrieved"], verdicts[1]["allowed"], verdicts[1]["verdict"]) == \
        (6, 5, 0, "fail")
    assert jobs.audit_completeness(spark, tables, pct=20.0).orderBy("request_id").first()["verdict"] == "pass"


def test_track_progress(spark, tables):
    got = [(r["page_no"], r["retrieved"], r["total"], r["fraction"]) for r in
           collect(jobs.track_progress(spark, tables), "request_id", "slice_date", "page_no")][:2]
    assert got == [(1, 2, 5, 0.4), (2, 4, 5, 0.8)]


def test_limit_works(spark, tables):
    got = [(r["request_id"], r["arrival_no"]) for r in collect(jobs.limit_works(spark, tables), "request_id", "arrival_no")]
    assert got == [(1, 1), (1, 2), (1, 3), (1, 4), (1, 5), (2, 1)]
    two = collect(jobs.limit_works(spark, tables, request_id=1, limit=2), "arrival_no")
    assert [(r["page_no"], r["position"]) for r in two] == [(1, 0), (1, 1)]
    assert jobs.limit_works(spark, tables, request_id=1, limit=0).count() == 0
    with pytest.raises(ValueError):
        jobs.limit_works(spark, tables, request_id=1, limit=-1)


def test_parse_page_works_types(spark, tables):
    got = {(r["page_no"], r["position"]): r for r in collect(jobs.parse_page_works(spark, tables), "seq")
           if r["request_id"] == 1 and r["slice_date"] == D1}
    r = got[(2, 1)]
    assert r["title"] is None and r["publication_year"] is None and r["ids"]["catalog"].endswith("W4")
    seqs = [x["seq"] for x in collect(jobs.parse_page_works(spark, tables), "request_id", "slice_date", "page_no", "position")]
    assert seqs == sorted(seqs) and len(set(seqs)) == len(seqs)


def test_validate_works(spark, tables):
    got = {(r["page_no"], r["position"], r["field"]): r["problem"] for r in collect(jobs.validate_works(spark, tables), "page_no")
           if r["request_id"] == 1}
    assert got == {(2, 1, "title"): "wrong_type"}


def test_late_arrivals(spark, tables):
    got = collect(jobs.late_arrivals(spark, tables), "page_no")
    assert [(r["slice_date"], r["page_no"], r["position"], r["days_late"]) for r in got] == [(D2, 1, 0, 1), (D1, 2, 1, 5)]


def test_scan_chains(spark, tables):
    got = [(r["request_id"], r["slice_date"], r["page_no"], r["chain_no"], r["complete"]) for r in
           collect(jobs.scan_work_pages(spark, tables), "request_id", "slice_date", "chain_no")]
    assert got == [(1, D1, 1, 1, True), (1, D1, 2, 2, True), (1, D2, 1, 1, False), (2, D1, 1, 1, False)]


def test_long_chain_and_cycle(spark):
    day = D1
    pages = []
    # A made-up 11-page chain, landed out of order, and a slice whose cursors loop.
    for i in range(1, 12):
        nxt = f"k{i + 1}" if i < 11 else None
        pages.append(page(5, day, 20 - i, page_body([w(i)], next_cursor=nxt), cursor="*" if i == 1 else f"k{i}"))
    pages.append(page(6, day, 1, page_body([w(1)], next_cursor="a"), cursor="*"))
    pages.append(page(6, day, 2, page_body([w(2)], next_cursor="b"), cursor="a"))
    pages.append(page(6, day, 3, page_body([w(3)], next_cursor="a"), cursor="b"))
    d = write_tables(spark, work_pages=pages)
    got = collect(jobs.scan_work_pages(spark, d), "request_id", "chain_no")
    five = [(r["page_no"], r["chain_no"], r["complete"]) for r in got if r["request_id"] == 5]
    assert five == [(20 - i, i, True) for i in range(1, 12)]
    six = [(r["page_no"], r["chain_no"], r["complete"]) for r in got if r["request_id"] == 6]
    assert six == [(1, 1, False), (2, 2, False), (3, 3, False)]
