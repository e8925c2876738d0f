"""Scanning the catalogue live, through a made-up client."""

import pytest

from bibflow.jobs.pages import completeness, scan_work_pages
from bibflow.jobs.scans import scan_catalogue
from bibflow.sources.fetch import CatalogAnswersReader
from bibflow.workspace import new_run_folder
from tests.fixtures.recorded_api import calls
from tests.tables import write_tables


@pytest.fixture
def scan(spark, tmp_path, monkeypatch):
    # The session's Python workers may have started earlier, so they are told the file by a setting of their own.
    notes = tmp_path / "calls"
    notes.touch()
    monkeypatch.setenv("CALLS_FILE", str(notes))
    monkeypatch.setitem(spark.sparkContext.environment, "CALLS_FILE", str(notes))

    def run(start="2024-03-15", stop="2024-03-16", **more):
        return scan_catalogue(spark, "tests.fixtures.recorded_api:fetch_page", 9, "created", start, stop, wait_seconds=0, **more)
    return run


def test_follows_cursors_per_day_and_retries(scan):
    rows = scan().orderBy("slice_date", "page_no").collect()
    assert [(r.slice_date.day, r.page_no, r.cursor) for r in rows] == [
        (15, 1, "*"), (15, 2, "c2"), (15, 3, "c3"), (16, 1, "*"), (16, 2, "c2"), (16, 3, "c3")]
    # Two failures, then success: three calls.
    assert calls().count("from_created_date:2024-03-16,to_created_date:2024-03-16 *") == 3


def test_a_final_error_is_asked_once_and_fails_the_scan(spark, scan):
    root = new_run_folder(spark, "test")
    assert scan("2024-03-19", "2024-03-20", root=root).count() == 0
    assert calls().count("from_created_date:2024-03-20,to_created_date:2024-03-20 *") == 1
    [failed] = spark.read.parquet(f"{root}/failed_scans").collect()
    assert (failed.request_id, failed.slice_date.day, failed.cursor, failed.reason) == (9, 20, "*", "not_found")


def test_a_limit_holds_for_the_whole_scan(scan):
    rows = scan("2024-03-17", "2024-03-20", limit=6).collect()
    assert sorted((r.slice_date.day, r.page_no) for r in rows) == [(17, 1), (17, 2), (17, 3), (18, 1)]
    assert len(calls()) == 4


def test_few_asks_at_a_time_and_small_pages_for_small_limits(scan):
    reader = lambda **more: CatalogAnswersReader({"fetcher": "tests:none", "start": "2024-03-01", "stop": "2024-03-30", **more})
    parts = reader(at_once="3").partitions()
    assert len(parts) == 3 and sorted(d.day for p in parts for d in p.days) == list(range(1, 31))
    assert [reader(**o).page_size for o in ({}, {"limit": "7"}, {"limit": "900"})] == [200, 7, 200]
    assert len(reader(limit="7", at_once="3").partitions()) == 1
    # The day after one that fails is asked all the same.
    scan("2024-03-20", "2024-03-21", at_once=1)
    assert len(calls()) == 4


def test_a_further_filter_is_sent(scan):
    assert scan("2024-03-17", "2024-03-17", filter="type:review").count() == 3
    assert calls()[0] == "from_created_date:2024-03-17,to_created_date:2024-03-17,type:review *"


def test_landed_pages_audit_and_chain(spark, scan):
    tables = write_tables(spark, work_pages=[r.asDict() for r in scan().collect()])
    chain = scan_work_pages(spark, tables).collect()
    assert len(chain) == 6 and all(r.complete for r in chain)
    requests = spark.createDataFrame([(9, None)], "request_id bigint, work_limit bigint")
    [v] = completeness(spark.read.parquet(f"{tables}/work_pages.parquet"), requests).collect()
    assert (v.expected, v.retrieved, v.verdict) == (10, 10, "pass")
