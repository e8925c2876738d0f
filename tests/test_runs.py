"""Export parts, manifests, the ledger, refresh runs and the streaming refresh."""

import datetime as dt
import glob
import json
import os
import shutil
import tempfile

import pytest

from bibflow.jobs import runs, storage, streams
from bibflow.jobs.pages import parse_page_works
from bibflow.plans.exports import write_parts
from bibflow.plans.ledger import read_ledger
from bibflow.streaming.refresh_stream import OUTPUT_SCHEMA, process_batch, read_output
from bibflow.workspace import new_run_folder, state_folder
from tests.tables import page_body, work, write_tables

TODAY = dt.date(2025, 6, 18)
AT = dt.datetime(2025, 6, 18, 8, 0)


def collect(df, *order):
    df = df.orderBy(*order) if order else df
    return [r.asDict(recursive=True) for r in df.collect()]


def day(n):
    return dt.date(2025, 6, n)


@pytest.mark.parametrize("n,sizes", [(0, [0]), (2, [2]), (10, [10]), (25, [10, 10, 5])])
def test_parts(spark, n, sizes):
    d = write_tables(spark, works=[work(i) for i in range(n)])
    root = tempfile.mkdtemp(prefix="bibflow-parts-")
    rows = collect(runs.write_jsonl_parts(spark, d, "2024-03-15", "2024-03-15", "2024-03-16", size=10, root=root),
                   "seq")
    files = sorted(glob.glob(f"{root}/exports/*.jsonl"))
    base = "catalog_refresh_from_date_2024-03-15_to_2024-03-15_refreshed_on_2024-03-16"
    assert [os.path.basename(f) for f in files] == [f"{base}_part_{i:03d}.jsonl" for i in range(1, len(sizes) + 1)]
    texts = [open(f, encoding="utf-8").read() for f in files]
    assert [t.count("\n") for t in texts] == sizes
    assert all(t == "" or t.endswith("\n") for t in texts)
    assert [r["seq"] for r in rows] == list(range(n))
    assert [(r["part_no"], r["line_no"]) for r in rows] == [(i // 10 + 1, i % 10 + 1) for i in range(n)]
    lines = [json.loads(x) for t in texts for x in t.splitlines()]
    assert len(lines) == n
    plan = collect(runs.plan_export_parts(spark, d, size=10), "part_no")
    assert [p["n_rows"] for p in plan] == sizes


def test_parts_without_works_or_dates(spark):
    root = tempfile.mkdtemp(prefix="bibflow-parts-")
    assert runs.write_jsonl_parts(spark, write_tables(spark), root=root).count() == 0
    [path] = glob.glob(f"{root}/exports/*")
    assert path.endswith("_part_001.jsonl") and os.path.getsize(path) == 0
    undated = write_tables(spark, works=[work(0, created_date=None)])
    assert runs.write_jsonl_parts(spark, undated).count() == 1


def test_a_failed_write_leaves_no_parts(spark):
    folder = tempfile.mkdtemp(prefix="bibflow-parts-")
    lines = spark.range(60).selectExpr("int(id + 1) as part_no", "1L as line_no", "string(id) as line")
    taken = f"{folder}/b_part_040.jsonl"
    open(taken, "w").close()
    with pytest.raises(FileExistsError):
        write_parts(spark, lines, folder, "b")
    assert glob.glob(f"{folder}/*") == [taken]
    assert [open(p).read() for p in write_parts(spark, lines, folder, "c")] == [f"{n}\n" for n in range(60)]


def _requests(rows):
    base = {"requested_at": AT, "source": "catalog", "date_basis": "created", "start_date": None,
            "stop_date": None, "work_limit": None, "today": TODAY}
    return [{**base, **r} for r in rows]


def marker(source, start, stop):
    return f"ingestion_metadata/repository_{source}_ingestion_batch_from_{start}_to_{stop}.jsonl"


def files(paths, container="c1"):
    return [{"container": container, "path": p, "size_bytes": 10, "modified_at": AT} for p in paths]


def test_windows(spark):
    stored = files([marker("catalog", "2025-06-10", "2025-06-11"), "exports/x.jsonl",
                    marker("catalog", "2025-06-12", "not-a-date"), marker("bulk_importer", "2025-06-01", "2025-06-16"),
                    "ingestion_metadata/repository_catalog_ingestion_batch_2025-06-11.jsonl"])
    reqs = _requests([{"request_id": 1}, {"request_id": 2, "source": "bulk_importer"},
                      {"request_id": 3, "source": "solr-mirror"}, {"request_id": 4, "start_date": TODAY},
                      {"request_id": 5, "start_date": dt.date(2025, 6, 19)},
                      {"request_id": 6, "start_date": dt.date(2025, 6, 12), "stop_date": dt.date(2025, 6, 14)}])
    d = write_tables(spark, stored_files=stored, refresh_requests=reqs)
    got = {r["request_id"]: (r["start"], r["stop"], r["runs"]) for r in collect(runs.select_unprocessed(spark, d))}
    assert got == {1: (day(12), day(17), True), 2: (day(17), day(17), True), 3: (day(17), day(17), True),
                   4: (day(18), day(18), True), 5: (day(19), day(17), False), 6: (day(12), day(14), True)}
    last = {(r["container"], r["source"]): r["last_stop"] for r in collect(storage.latest_committed_date(spark, d))}
    assert last == {("c1", "catalog"): day(11), ("c1", "bulk_importer"): day(16), ("c1", "solr-mirror"): None}


def test_gaps(spark):
    stored = files([marker("catalog", "2025-06-01", "2025-06-02"), marker("catalog", "2025-06-05", "2025-06-05"),
                    marker("catalog", "2025-06-03", "2025-06-03"), marker("catalog", "2025-06-09", "2025-06-10"),
                    marker("catalog", "2025-06-08", "2025-06-07")])
    d = write_tables(spark, stored_files=stored)
    gaps = [(r["gap_start"].day, r["gap_stop"].day, r["days"]) for r in collect(storage.ledger_gaps(spark, d), "gap_start")]
    assert gaps == [(4, 4, 1), (6, 8, 3)]
    days = [r["day"].day for r in collect(storage.uncommitted_days(spark, d, today="2025-06-13"), "day")]
    assert days == [4, 6, 7, 8, 11, 12]


def _pages(works, request_id=1, day=dt.date(2025, 6, 17)):
    return [{"request_id": request_id, "date_basis": "created", "slice_date": day, "page_no": 1, "cursor": "*",
             "fetched_at": AT, "body": page_body(works)}]


def _page_work(n):
    return {"id": f"W{n}", "created_date": "2025-06-17", "title": f"T{n}",
            "ids": {"catalog": f"https://catalog.example.org/W{n}"}}


def test_refresh_commits_once(spark):
    d = write_tables(spark, work_pages=_pages([_page_work(i) for i in range(5)]),
                     refresh_requests=_requests([{"request_id": 1}]), stored_files=files([]))
    root = tempfile.mkdtemp(prefix="bibflow-refresh-")
    first = collect(runs.refresh(spark, d, 1, root=root))
    assert len(first) == 1 and first[0]["n_lines"] == 5 and first[0]["complete"] is True
    again = collect(runs.refresh(spark, d, 1, root=root))
    assert again == first
    assert read_ledger(spark, root).count() == 1
    parts = glob.glob(f"{root}/*/exports/created/*/*.jsonl")
    assert len(parts) == 1


def test_refresh_keeps_its_ledger_without_a_root(spark):
    d = write_tables(spark, work_pages=_pages([_page_work(1)]), refresh_requests=_requests([{"request_id": 1}]))
    first = collect(runs.refresh(spark, d, 1))
    assert len(first) == 1 and collect(runs.refresh(spark, d, 1)) == first
    assert read_ledger(spark, state_folder(spark, "refresh", d)).count() == 1


def test_refresh_leaves_a_window_without_pages_open(spark):
    d = write_tables(spark, work_pages=_pages([_page_work(1)], 2), refresh_requests=_requests([{"request_id": 1}]))
    assert runs.refresh(spark, d, 1).count() == 0


def test_refresh_fails_on_fatal_record(spark):
    bad = {"id": "W9", "created_date": "2025-06-17", "ids": {"catalog": "invalid_id"}}
    d = write_tables(spark, work_pages=_pages([_page_work(1), bad]), refresh_requests=_requests([{"request_id": 1}]))
    root = tempfile.mkdtemp(prefix="bibflow-refresh-")
    assert runs.refresh(spark, d, 1, root=root).count() == 0
    assert glob.glob(f"{root}/*/exports/created/*/*.jsonl") == []
    out = collect(runs.ingest_range(spark, d, 1, on_error="quarantine", root=root))
    assert [r["arrival_no"] for r in out] == [1]


def test_replay_twice_commits_nothing_new(spark):
    pages = _pages([_page_work(1)], 1) + _pages([_page_work(2)], 2, dt.date(2025, 6, 16))
    reqs = _requests([{"request_id": 1, "start_date": dt.date(2025, 6, 17)},
                      {"request_id": 2, "start_date": dt.date(2025, 6, 16), "stop_date": dt.date(2025, 6, 16),
                       "requested_at": dt.datetime(2025, 6, 17)}])
    d = write_tables(spark, work_pages=pages, refresh_requests=reqs)
    root = tempfile.mkdtemp(prefix="bibflow-replay-")
    first = {r["request_id"]: r["committed"] for r in collect(runs.replay_refresh_requests(spark, d, root=root))}
    assert first == {1: True, 2: True}
    second = {r["request_id"]: r["committed"] for r in collect(runs.replay_refresh_requests(spark, d, root=root))}
    assert second == {1: False, 2: False}


def test_stream_restart_adds_no_duplicates(spark):
    pages = _pages([_page_work(i) for i in range(3)])
    d = write_tables(spark, work_pages=pages + pages)
    root = tempfile.mkdtemp(prefix="bibflow-stream-")
    once = collect(streams.refresh_stream(spark, d, root=root), "position")
    twice = collect(streams.refresh_stream(spark, d, root=root), "position")
    assert [r["position"] for r in once] == [0, 1, 2] and once == twice
    expected = parse_page_works(spark, d).count()
    assert expected == 3


def test_stream_reads_a_replaced_single_file(spark, tmp_path):
    first = _pages([_page_work(i) for i in range(3)])
    shutil.copytree(f"{write_tables(spark)}/import_profiles.parquet", tmp_path / "tables/import_profiles.parquet")
    counts = []
    for pages in (first, first + _pages([_page_work(i) for i in range(3, 5)], request_id=2)):
        d = write_tables(spark, work_pages=pages)
        shutil.copyfile(glob.glob(f"{d}/work_pages.parquet/*.parquet")[0], tmp_path / "tables/work_pages.parquet")
        counts += [streams.refresh_stream(spark, str(tmp_path / "tables"), root=str(tmp_path / "state")).count() for _ in range(2)]
    assert counts == [3, 3, 5, 5]


def test_stream_replays_a_batch_whole_or_not_at_all(spark):
    d = write_tables(spark, work_pages=_pages([_page_work(i) for i in range(3)]))
    out = new_run_folder(spark, "test")
    pages = spark.read.parquet(f"{d}/work_pages.parquet")
    # What an attempt left behind that crashed before its commit.
    rows = spark.createDataFrame([(1, day(17), 1, 0, "ok", "{}")], OUTPUT_SCHEMA)
    rows.write.parquet(f"{out}/lines/attempt=batch-0-crashed")
    for _ in range(2):
        process_batch(pages, 0, out, None)
        assert sorted(r.position for r in read_output(spark, out).collect()) == [0, 1, 2]


def test_a_chosen_run_is_imported_as_catalog_by_default(spark):
    stem = "solr_mirror_refresh_from_date_2025-06-10_to_2025-06-11_refreshed_on_2025-06-12"
    d = write_tables(spark, stored_files=files([f"exports/{stem}_part_001.jsonl"]))
    [chosen] = collect(runs.build_import_manifest(spark, d, "c1", stem))
    [solr] = collect(runs.build_import_manifest(spark, d, "c1", stem, "solr"))
    [named] = collect(runs.build_import_manifest(spark, d))
    assert chosen["processor_version"] == "catalog_v1" != solr["processor_version"] == named["processor_version"]


def test_manifest_and_commit(spark):
    stem = "catalog_refresh_from_date_2025-06-10_to_2025-06-11_refreshed_on_2025-06-12"
    stored = files([f"exports/created/{stem}_part_001.jsonl", f"exports/created/{stem}_part_002.jsonl",
                    marker("catalog", "2025-06-10", "2025-06-11")])
    lines = [{"container": "c1", "path": f"exports/created/{stem}_part_001.jsonl", "line_no": i, "line": "{}"}
             for i in (1, 2)]
    d = write_tables(spark, stored_files=stored, export_lines=lines)
    m1 = collect(runs.build_import_manifest(spark, d, "c1", stem), "part_no")
    m2 = collect(runs.build_import_manifest(spark, d, "c1", stem), "part_no")
    assert m1 == m2 and [r["n_rows"] for r in m1] == [2, 0] and len({r["import_id"] for r in m1}) == 1
    assert len({r["batch_id"] for r in m1}) == 2 and m1[0]["processor_version"] == "catalog_v1"
    root = tempfile.mkdtemp(prefix="bibflow-commit-")
    for _ in range(2):
        out = collect(runs.commit_run(spark, d, "c1", "catalog", "2025-06-12", "2025-06-12", root=root), "path")
    assert read_ledger(spark, root).count() == 1
    assert [(r["path"], r["is_new"]) for r in out] == [
        (marker("catalog", "2025-06-10", "2025-06-11"), False), (marker("catalog", "2025-06-12", "2025-06-12"), True)]
    with pytest.raises(ValueError):
        runs.import_stored_exports(spark, d, import_source="nope")
    imported = collect(runs.import_stored_exports(spark, d, root=root), "file_name")
    assert len(imported) == 2 and len({r["import_id"] for r in imported}) == 1
