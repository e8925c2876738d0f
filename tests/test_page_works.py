"""Landed works keep their order and their types on large and on odd pages."""

import datetime as dt
import json

from bibflow.jobs.pages import parse_page_works
from tests.tables import write_tables


def _page(request, number, works):
    body = {"meta": {"count": len(works), "next_cursor": None}, "results": works}
    return {"request_id": request, "date_basis": "created", "slice_date": dt.date(2025, 1, 1), "page_no": number, "cursor": "*" if number == 1 else f"c{number}",
            "fetched_at": dt.datetime(2025, 1, 2), "body": json.dumps(body)}


def test_seq_is_unique_on_pages_of_any_size(spark):
    tables = write_tables(spark, work_pages=[_page(r, n, [{"id": f"W{i}"} for i in range(300)]) for r in (7, 200_000) for n in (1, 2)])
    rows = parse_page_works(spark, tables).orderBy("request_id", "page_no", "position").select("seq").collect()
    assert [r.seq for r in rows] == list(range(1, 1201))


def test_members_of_another_type_read_as_null(spark):
    work = {"id": "W1", "biblio": {"volume": 12, "issue": "3"}, "referenced_works": 5, "related_works": ["W2", 7, None]}
    [row] = parse_page_works(spark, write_tables(spark, work_pages=[_page(1, 1, [work])])).collect()
    assert (row.biblio.volume, row.biblio.issue, row.referenced_works, row.related_works) == (None, "3", None, ["W2", None, None])


def test_author_members_are_never_coerced(spark):
    authors = [{"author_position": 1, "author": {"display_name": 7, "orcid": False}}, {"author_position": "first", "author": {"display_name": "A", "orcid": None}}, {"author": "B"}, 5]
    works = [{"id": "W1", "authorships": authors}, {"id": "W2", "authorships": "none"}, {"id": "W3"}]
    found = [r.authorships for r in parse_page_works(spark, write_tables(spark, work_pages=[_page(1, 1, works)])).orderBy("seq").collect()]
    assert [a and (a.author_position, a.author and tuple(a.author)) for a in found[0]] == [(None, (None, None)), ("first", ("A", None)), (None, None), None]
    assert found[1:] == [None, None]
