"""References that landed pages create or change, and whether finished windows arrived."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from bibflow.jobs.changes import export_changes
from bibflow.jobs.pages import merge_work_updates
from bibflow.jobs.storage import verify_commits
from bibflow.jobs.works import serialize_jsonl
from bibflow.sources.tables import TABLES
from tests.tables import page_body, work, write_tables


def result(own, updated="2024-03-20T00:00:00", **members):
    return {"id": own, "ids": {"catalog": own}, "title": "Same", "publication_year": 2020, "created_date": "2024-03-15", "publication_date": "2020-01-01",
            "updated_date": updated, "cited_by_count": 1, "is_retracted": False, "is_xpac": False, **members}


def landed(*results):
    return [{"request_id": 1, "date_basis": "updated", "slice_date": dt.date(2024, 3, 20), "page_no": 1, "cursor": "*",
             "fetched_at": dt.datetime(2024, 3, 20), "body": page_body(list(results))}]


def test_only_changed_references_are_exported(spark, scratch_dir):
    known = lambda seq, own, **fields: work(seq, id=own, ids={"catalog": own}, title="Same", **fields)
    snapshot = [known(0, "W1"), known(1, "W2"), known(2, "W3", referenced_works=["W1"]), known(3, "W4", updated_date="2024-04-01"),
                known(4, "W5", created_date="never"), known(5, "W6"), known(6, "W9")]
    pages = landed(
        result("W1"), result("W2", title="Other", ids={"catalog": "W2", "mag": "7"}), result("W3", related_works=["W2"]), result("W4", title="Stale"),
        result("W5"), result("W6", created_date="never"), result("W7"), result("W7", title="Last"), result("x"))
    tables, root = write_tables(spark, works=snapshot, work_pages=pages), scratch_dir + "/changes"
    got = {r.work_id: r for r in export_changes(spark, tables, root, size=2).collect()}
    assert {k: (r.action, r.changed) for k, r in got.items()} == {
        "W2": ("update", ["bibliographic", "identifiers"]), "W3": ("update", ["cites", "is_similar_to"]), "W5": ("create", None), "W7": ("create", None)}
    assert json.loads(got["W7"].line)["enhancements"][0]["content"]["title"] == "Last"
    folder = f"{root}/default/exports"
    written = [open(f"{folder}/{name}").read().splitlines() for name in sorted(os.listdir(folder)) if name.endswith(".jsonl")]
    assert written == [[got["W2"].line, got["W3"].line], [got["W5"].line, got["W7"].line]]
    assert [(r.part_no, r.n_rows) for r in spark.read.parquet(f"{root}/manifest").orderBy("part_no").collect()] == [(1, 2), (2, 2)]
    assert [(r.work_id, r.reason) for r in spark.read.parquet(f"{root}/rejected").collect()] == [("W6", "bad_date")]


def test_the_same_pages_change_nothing_once_merged(spark, sf001, scratch_dir):
    merge_work_updates(spark, sf001, scratch_dir + "/merged")
    new = spark.read.parquet(scratch_dir + "/merged/merged").where("origin = 'page'")
    works = spark.read.parquet(f"{sf001}/works.parquet")
    later = new.withColumn("seq", F.monotonically_increasing_id() + 10**9).select(*works.columns)
    folder = scratch_dir + "/later"
    os.mkdir(folder)
    for table in set(TABLES) - {"works"}:
        os.symlink(f"{sf001}/{table}.parquet", f"{folder}/{table}.parquet")
    works.union(later).write.parquet(f"{folder}/works.parquet")
    first = export_changes(spark, sf001)
    assert first.count() > 0 and export_changes(spark, folder).count() == 0
    lines = serialize_jsonl(spark, folder).select("line")
    assert first.select("line").exceptAll(lines).count() == 0


def test_no_changes_give_one_empty_part(spark, scratch_dir):
    root = scratch_dir + "/none"
    assert export_changes(spark, write_tables(spark), root).count() == 0
    assert [r.n_rows for r in spark.read.parquet(f"{root}/manifest").collect()] == [0]


def test_finished_windows_are_checked_for_arrival(spark):
    at = lambda day: dt.datetime(2024, 2, day)
    marker = lambda source, day: f"ingestion_metadata/repository_{source}_ingestion_batch_from_2024-01-{day}_to_2024-01-{day}.jsonl"
    part = lambda source, day, made, n: f"exports/any/{source}_refresh_from_date_2024-01-{day}_to_2024-01-{day}_refreshed_on_2024-02-{made}_part_{n:03d}.jsonl"
    stored = [marker("catalog", f"{d:02d}") for d in range(1, 8)] + [marker("solr-mirror", "01"), marker("catalog", "99")]
    stored += [part("catalog", "02", "01", 1), part("catalog", "03", "01", 2), part("catalog", "06", "05", 1)]
    batches = [("b3", part("catalog", "03", "01", 1), 1), ("b4", part("catalog", "04", "01", 1), 1), ("b5", part("catalog", "05", "01", 1), 1),
               ("b6", part("catalog", "06", "01", 1), 1), ("b7", part("catalog", "07", "01", 1), 1), ("b7z", part("catalog", "07", "01", 1), 2),
               ("s1", part("solr_mirror", "01", "01", 1), 1), ("s2", part("solr_mirror", "01", "01", 2), 1)]
    results = [("b4", "completed", "created"), ("b4", "cancelled", None), ("b6", "completed", "created"), ("b7", "failed", "failed"),
               ("b7z", "completed", "failed"), ("b7z", "completed", "failed"), ("s1", "completed", "created"), ("s2", "completed", "skipped")]
    tables = write_tables(
        spark, stored_files=[{"container": "c", "path": p, "size_bytes": 1, "modified_at": at(1)} for p in stored],
        import_batches=[{"batch_id": b, "import_id": "i", "container": "c", "path": p, "source_name": "catalog", "registered_at": at(day)} for b, p, day in batches],
        import_results=[{"batch_id": b, "batch_status": s, "result_status": r} for b, s, r in results])
    got = {(r.source, r.start.day): (r.n_parts, r.n_failed, r.verdict) for r in verify_commits(spark, tables).collect()}
    assert got == {
        ("catalog", 1): (0, 0, "unregistered"), ("catalog", 2): (0, 0, "unregistered"), ("catalog", 3): (2, 0, "unregistered"),
        ("catalog", 4): (1, 0, "failed"), ("catalog", 5): (1, 0, "pending"), ("catalog", 6): (1, 0, "arrived"), ("catalog", 7): (1, 2, "partial"),
        ("solr-mirror", 1): (2, 0, "arrived")}
