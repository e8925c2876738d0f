"""Small hand-made tables with odd rows, shared by the SQL comparison tests.

All values are made up for the tests.
"""

import datetime as dt
import json

from tests.tables import page_body, work

AT = dt.datetime(2024, 3, 30, 8, 0)


def sample_works():
    venue = json.dumps({"display_name": " Journal ", "type": "book series", "issn": ["1"], "issn_l": "null",
                        "host_organization_name": 7})
    return [
        work(0, ids={"catalog": "https://catalog.example.org/W1", "doi": "https://dx.doi.org/10.1234/abc",
                     "mag": "42", "pmid": "https://pubmed.example.gov/77/", "pmcid": "PMC9"},
             primary_location={"source": venue}, title=" None",
             biblio={"volume": " ", "issue": "None ", "first_page": "null", "last_page": "e12"},
             authorships=[{"author_position": "middle", "author": {"display_name": " ", "orcid": None}},
                          {"author_position": "", "author": {"display_name": "X", "orcid": None}}],
             related_works=["https://catalog.example.org/W2", "W3x", "HTTPS://x.org/W4", "https://x.org/"]),
        work(1, ids=None),
        work(2, ids={"catalog": " W2", "doi": "10.1000/ok", "mag": "", "pmid": "1_000", "pmcid": None}),
        work(3, ids={"catalog": None, "doi": "", "mag": None, "pmid": "0", "pmcid": None}),
        work(4, ids={"catalog": "None", "doi": "bad", "mag": None, "pmid": "-5", "pmcid": None},
             created_date="2024-02-30", updated_date="2024-03-01T25:00"),
        work(5, ids={"catalog": "W5", "doi": None, "mag": None, "pmid": None, "pmcid": None},
             created_date="2024-03-15T00:00:00.000", publication_date="2024-03-15T10:00:00",
             updated_date="2024-03-15T23:59:59.123456-08:00", primary_location={"source": "{}"}),
        work(6, ids={"catalog": "W5", "doi": "https://doi.org/10.5555/X Y", "mag": None, "pmid": None, "pmcid": None},
             updated_date=None, primary_location=None),
        work(7, ids={"catalog": "W5", "doi": None, "mag": None, "pmid": None, "pmcid": None},
             updated_date="2024-03-15T23:59:59.123456"),
    ]


def _page(req, day, no, body, cursor="*"):
    return {"request_id": req, "date_basis": "created", "slice_date": day, "page_no": no, "cursor": cursor,
            "fetched_at": AT, "body": body}


def sample_pages():
    d1, d2 = dt.date(2024, 3, 15), dt.date(2024, 3, 16)
    good = _page(1, d1, 1, page_body([{"id": "W1"}, {"id": "W2"}], count=3, next_cursor="n"))
    chain = []
    # An eleven-page chain landed out of page order, and a slice whose cursors loop.
    for i in range(1, 12):
        nxt = f"k{i + 1}" if i < 11 else None
        chain.append(_page(5, d1, 20 - i, page_body([{"id": f"W9{i}"}], count=11, next_cursor=nxt),
                           cursor="*" if i == 1 else f"k{i}"))
    loop = [_page(6, d1, 1, page_body([{"id": "W1"}], next_cursor="a")),
            _page(6, d1, 2, page_body([{"id": "W2"}], next_cursor="b"), cursor="a"),
            _page(6, d1, 3, page_body([{"id": "W3"}], next_cursor="a"), cursor="b")]
    return chain + loop + [
        good, good,
        _page(1, d1, 2, page_body([{"id": "W3"}], count=4), cursor="n"),
        _page(1, d2, 1, '{"meta":{"count":"2"},"results":[{"id":"W4"}]}'),
        _page(1, d2, 2, '{"meta":{"count":2},"results":[{"id":"W5"}'),
        _page(2, d1, 1, '{"meta":{"count":1},"results":{"id":"W6"}}'),
        _page(2, d2, 1, page_body([{"id": "W7"}], count=1)),
    ]


def sample_requests():
    return [{"request_id": 1, "requested_at": AT, "source": "catalog", "date_basis": "created",
             "start_date": None, "stop_date": None, "work_limit": None, "today": dt.date(2024, 3, 30)},
            {"request_id": 2, "requested_at": AT, "source": None, "date_basis": None,
             "start_date": None, "stop_date": None, "work_limit": 1, "today": dt.date(2024, 3, 30)}]
