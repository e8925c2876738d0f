"""Reports over stored files, imports and dates, with the expected rows written by hand."""

import datetime as dt

import pytest

from bibflow.jobs import storage, works
from tests.tables import work, write_tables

AT = dt.datetime(2024, 4, 1, 12)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def tables(spark):
    stored = [("a", "exports/one.jsonl", 7), ("a", "exports/cut.jsonl", 9), ("a", "exports/none.jsonl", 0), ("b", "exports/one.jsonl", 3),
              ("a", "exports/notes.txt", 5), ("a", "Exports/x.jsonl", 1)]
    lines = [("a", "exports/one.jsonl", 1, "é1"), ("a", "exports/one.jsonl", 2, "ab"), ("a", "exports/cut.jsonl", 1, "abc")]
    batches = [("b1", "i1", "a", "exports/one.jsonl", "catalog"), ("b2", "i1", "a", "exports/gone.jsonl", "catalog"), ("b3", "i2", "a", "exports/cut.jsonl", "solr-mirror")]
    results = [("b1", "completed", "created", None), ("b1", "completed", "created", None), ("b1", "completed", "failed", "bad"),
               ("b2", "completed", "updated", None), ("b2", None, "failed", "bad"), ("b2", "started", "failed", "bad"), ("b2", "started", "failed", None),
               ("b9", "completed", "failed", " ")]
    return write_tables(
        spark,
        stored_files=[{"container": c, "path": p, "size_bytes": n, "modified_at": AT} for c, p, n in stored],
        export_lines=[dict(zip(("container", "path", "line_no", "line"), r)) for r in lines],
        import_batches=[{**dict(zip(("batch_id", "import_id", "container", "path", "source_name"), r)), "registered_at": AT} for r in batches],
        import_results=[dict(zip(("batch_id", "batch_status", "result_status", "failure_detail"), r)) for r in results],
        works=[
            work(0, created_date="2024-03-01", publication_date=None, updated_date="2024-03-31T23:59:59-05:00"),
            work(1, created_date="2024-03-31T00:00:00.0", publication_date="2019", updated_date="2024-04-01"),
            work(2, created_date="2024-02-30", publication_date="2024-03-15T10:00:00", updated_date=None),
            work(3, created_date="2024-04-01", updated_date="2024-03-01"), work(4, created_date=None, updated_date="soon")])


def test_stored_files(spark, tables):
    assert rows(storage.scan_file_inventory(spark, tables, "a", "exports/n")) == [("a", "exports/none.jsonl", 0, AT), ("a", "exports/notes.txt", 5, AT)]
    assert rows(storage.verify_export_sizes(spark, tables)) == [
        ("a", "exports/cut.jsonl", 9, 1, 4, "mismatch"), ("a", "exports/none.jsonl", 0, 0, 0, "empty"), ("a", "exports/one.jsonl", 7, 2, 7, "ok"),
        ("b", "exports/one.jsonl", 3, 0, 0, "mismatch")]
    assert rows(storage.find_orphan_parts(spark, tables)) == [("a", "exports/none.jsonl", 0, AT), ("b", "exports/one.jsonl", 3, AT)]
    assert rows(storage.missing_export_files(spark, tables)) == [("b2", "i1", "a", "exports/gone.jsonl")]


def test_import_outcomes(spark, tables):
    assert rows(storage.reconcile_imports(spark, tables)) == [
        ("b1", "i1", True, 2, 0, 1, 0), ("b2", "i1", False, 0, 1, 3, 0), ("b3", "i2", False, 0, 0, 0, 0)]
    assert rows(storage.reconcile_import_records(spark, tables)) == [("i1", "catalog", 2, 1, False, 2, 1, 4, 0), ("i2", "solr-mirror", 1, 0, False, 0, 0, 0, 0)]
    assert rows(storage.import_failures(spark, tables)) == [
        ("b1", "i1", "exports/one.jsonl", "bad", 1), ("b2", "i1", "exports/gone.jsonl", "bad", 2), ("b2", "i1", "exports/gone.jsonl", None, 1), ("b9", None, None, " ", 1)]


def test_work_dates(spark, tables):
    day = lambda month, n: dt.date(2024, month, n)
    assert rows(works.check_work_dates(spark, tables)) == [
        (1, "publication_date", "2019"), (2, "created_date", "2024-02-30"), (2, "publication_date", "2024-03-15T10:00:00")]
    assert rows(works.filter_date_window(spark, tables)) == [(0, day(3, 1)), (1, day(3, 31))]
    assert rows(works.filter_date_window(spark, tables, basis="updated")) == [(0, day(3, 31)), (3, day(3, 1))]
    assert rows(works.filter_date_window(spark, tables, "2024-03-31", "2024-03-01")) == []
