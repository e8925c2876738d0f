"""Landing recorded scans, and comparing scans, against small tables and a plain walk through the answers."""

import datetime as dt
import json

from bibflow.jobs.scans import compare_scans, differing_works, land_scans
from bibflow.schemas import SCAN_ANSWERS, WORK_PAGES
from bibflow.workspace import new_run_folder

DAY = dt.date(2024, 5, 1)


def page(*works, following=None):
    return json.dumps({"meta": {"count": len(works), "next_cursor": following}, "results": list(works)})


def answer(request, cursor, attempt, status, body=None, day=DAY):
    text = f"from_created_date:{day},to_created_date:{day}"
    return (request, "created", day, text, cursor, attempt, dt.datetime(2024, 6, 1, 9, attempt), status, body)


def land(spark, rows, limits):
    root = new_run_folder(spark, "test")
    requests = spark.createDataFrame(limits, "request_id bigint, work_limit bigint")
    pages = land_scans(spark, spark.createDataFrame(rows, SCAN_ANSWERS), requests, root).collect()
    failed = spark.read.parquet(f"{root}/failed_scans").collect()
    return (sorted((p.request_id, p.slice_date.day, p.page_no, p.cursor) for p in pages),
            {f.request_id: (f.cursor, f.reason) for f in failed})


def test_only_whole_scans_land(spark):
    one, next_day = {"id": "W1"}, dt.date(2024, 5, 2)
    rows = [
        answer(1, "*", 1, None), answer(1, "*", 2, 200, page(one, following="b")), answer(1, "b", 1, 200, page(one, following="")),
        answer(2, "*", 1, 200, page(one, following="b")), answer(2, "b", 1, 404), answer(2, "b", 2, 200, page(one)),
        *[answer(3, "*", n, 503) for n in range(1, 12)], answer(3, "*", 12, 200, page(one)),
        answer(4, "*", 1, 200, page(one, following="b")), answer(4, "b", 1, 200, page(one, following="*")),
        answer(5, "*", 1, 200, page(one)[:-4]),
        answer(6, "*", 1, 200, page(one, following="b")),
        # The limit is reached before the next day, which would fail.
        answer(7, "*", 1, 200, page(one, one)), answer(7, "*", 1, 404, day=next_day),
        answer(8, "*", 1, 200, page(one)),
        # The same answer recorded twice.
        answer(9, "*", 1, 200, page(one)), answer(9, "*", 1, 200, page(one)),
    ]
    pages, failed = land(spark, rows, [(1, None), (7, 2), (8, 0)])
    assert pages == [(1, 1, 1, "*"), (1, 1, 2, "b"), (7, 1, 1, "*"), (9, 1, 1, "*")]
    assert failed == {2: ("b", "not_found"), 3: ("*", "no_success"), 4: ("*", "repeated_cursor"),
                      5: ("*", "unparsable"), 6: ("b", "no_answer")}


def test_no_answers_land_nothing(spark):
    assert land(spark, [], [(1, None)]) == ([], {})


def landed(spark, *bodies):
    return spark.createDataFrame([(1, "created", DAY, n, "*", dt.datetime(2024, 6, 1), b) for n, b in enumerate(bodies, 1)], WORK_PAGES)


def test_differences_are_those_of_parsed_values(spark):
    old = landed(spark, '{"meta":{"count":3},"results":[{"id":"W1","a":{"x":1,"y":[1,2]}},{"id":"W2","t":"a"},{"id":"W3"},{"id":4}]}')
    new = landed(spark, '{"meta":{"count":3},"results":[{"a": {"y":[1,2], "x":1}, "id":"W1"},{"id":"W2","t":"b","n":null},{"id":"W5"}]}')
    found = {r.work_id: (r.change, r.changed_fields) for r in differing_works(old, new).collect()}
    assert found == {"W2": ("changed", ["n", "t"]), "W3": ("removed", None), "W5": ("added", None)}
    assert differing_works(old, old).count() == 0


def test_stored_scans_compare_as_plain_python_does(spark, data_dir):
    tables = f"{data_dir}/sf0.1"

    def works(pages):
        found = {}
        for p in sorted(pages, key=lambda p: p["page_no"]):
            try:
                results = json.loads(p["body"])["results"]
            except ValueError:
                continue
            for work in results:
                if isinstance(work.get("id"), str):
                    found[p["request_id"], p["slice_date"], work["id"]] = work
        return found

    answers = spark.read.parquet(f"{tables}/scan_answers.parquet").collect()
    limits = {r.request_id: r.work_limit for r in spark.read.parquet(f"{tables}/refresh_requests.parquet").collect()}
    new_pages = []
    for request in {a.request_id for a in answers}:
        asks = {}
        for a in sorted((a for a in answers if a.request_id == request and a.filter.count(",") == 1), key=lambda a: a.attempt_no):
            asks.setdefault((a.slice_date, a.cursor), []).append(a)
        scan, held = [], 0
        for day in sorted({a.slice_date for a in answers if a.request_id == request}):
            cursor, number, seen = "*", 0, set()
            while cursor and scan is not None and (limits[request] is None or held < limits[request]):
                settled = [a for a in asks.get((day, cursor), [])[:11] if a.status in (200, 404)][:1]
                try:
                    body = json.loads(settled[0].body) if settled and settled[0].status == 200 and cursor not in seen else None
                except ValueError:
                    body = None
                if body is None:
                    scan = None
                    break
                seen.add(cursor)
                number, held = number + 1, held + len(body["results"])
                scan.append({"request_id": request, "slice_date": day, "page_no": number, "body": settled[0].body})
                cursor = body["meta"]["next_cursor"]
        new_pages += scan or []
    old_pages = [r.asDict() for r in spark.read.parquet(f"{tables}/work_pages.parquet").collect()]
    shared = {(p["request_id"], p["slice_date"]) for p in old_pages} & {(p["request_id"], p["slice_date"]) for p in new_pages}
    old, new = works(old_pages), works(new_pages)
    expected = {}
    for key in old.keys() | new.keys():
        if key[:2] in shared and old.get(key) != new.get(key):
            a, b = old.get(key), new.get(key)
            fields = a and b and sorted(f for f in a.keys() | b.keys() if f not in a or f not in b or a[f] != b[f])
            expected[key] = ("added" if not a else "removed" if not b else "changed", fields or None)
    found = {(r.request_id, r.slice_date, r.work_id): (r.change, r.changed_fields) for r in compare_scans(spark, tables).collect()}
    assert found == expected and any(change == "changed" for change, _ in found.values())
