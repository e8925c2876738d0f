"""Merging the works snapshot with newer versions from landed pages."""

import datetime as dt
import glob

from bibflow.jobs import pages, works
from tests.tables import page_body, work, write_tables

AT = dt.datetime(2024, 3, 30, 8, 0)


def test_merge_and_duplicates(spark, scratch_dir):
    snapshot = [
        work(0, ids={"catalog": "https://catalog.example.org/W1"}, updated_date="2024-03-16T10:00:00"),
        work(1, ids={"catalog": "W2"}, updated_date="2024-03-20"),
        work(2, ids={"catalog": "W2"}, updated_date="2024-03-18T09:00:00+05:00"),
        work(3, ids={"catalog": "W3"}, updated_date="not-a-date"),
        work(4, ids={"catalog": "invalid_id"}, updated_date="2024-03-16"),
        work(5, ids={"catalog": "W2"}, updated_date="2024-03-20"),
    ]
    results = [
        {"id": "W1", "ids": {"catalog": "W1"}, "updated_date": "2024-03-16T10:00:00Z"},
        {"id": "W2", "ids": {"catalog": "W2"}, "updated_date": "2024-03-19"},
        {"id": "W3", "ids": {"catalog": "W3"}, "updated_date": None},
    ]
    landed = [{"request_id": 1, "date_basis": "updated", "slice_date": dt.date(2024, 3, 16), "page_no": 1,
               "cursor": "*", "fetched_at": AT, "body": page_body(results)}]
    d = write_tables(spark, works=snapshot, work_pages=landed)
    got = {r["work_id"]: (r["origin"], r["seq"], r["position"])
           for r in pages.merge_work_updates(spark, d, root=scratch_dir + "/merge").collect()}
    assert got == {"W1": ("page", None, 0), "W2": ("snapshot", 5, None), "W3": ("page", None, 2)}
    assert glob.glob(scratch_dir + "/merge/merged/*.parquet")
    assert spark.read.parquet(scratch_dir + "/merge/without_work_id").count() == 1
    dup = {r["work_id"]: (r["n_rows"], r["n_versions"], r["first_seq"], r["latest_seq"])
           for r in works.duplicate_works(spark, d).collect()}
    assert dup == {"W2": (3, 2, 1, 5)}
