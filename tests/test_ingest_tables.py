"""End to end on the stored tables: ingest in quarantine mode writes every convertible record once."""

import glob
import json
import os
import tempfile

from pyspark.sql import functions as F

from bibflow.jobs import runs
from bibflow.jobs.pages import parse_page_works
from bibflow.operators.identity import with_identity


def test_ingest_writes_each_convertible_record_once(spark, sf001):
    root = tempfile.mkdtemp(prefix="bibflow-ingest-")
    lines = runs.ingest_range(spark, sf001, request_id=1, on_error="quarantine", size=7, root=root)
    got = lines.orderBy("arrival_no").collect()
    works = with_identity(parse_page_works(spark, sf001).filter(F.col("request_id") == 1))
    expected = works.filter(F.col("status").isin("ok", "repaired")).count()
    assert len(got) == expected > 0
    assert [r.arrival_no for r in got] == sorted(r.arrival_no for r in got)
    assert [(r.part_no, r.line_no) for r in got] == [(i // 7 + 1, i % 7 + 1) for i in range(len(got))]
    files = sorted(glob.glob(f"{root}/exports/created/request_1_*/*.jsonl"))
    assert len(files) == (len(got) + 6) // 7
    written = [json.loads(x) for f in files for x in open(f, encoding="utf-8").read().splitlines()]
    assert written == [json.loads(r.line) for r in got]
    summary = glob.glob(f"{root}/runs/*/error_summary.json")
    assert summary and "1" in json.load(open(summary[0]))
    assert os.path.isdir(glob.glob(f"{root}/runs/*/quarantine_records")[0])


def test_stream_matches_batch_conversion(spark, sf001):
    from bibflow.jobs.streams import refresh_stream
    root = tempfile.mkdtemp(prefix="bibflow-stream-")
    streamed = refresh_stream(spark, sf001, root=root)
    works = with_identity(parse_page_works(spark, sf001))
    expected = works.filter(F.col("status").isin("ok", "repaired")).count()
    rows = streamed.collect()
    assert len(rows) == expected
    assert len({(r.request_id, r.slice_date, r.page_no, r.position) for r in rows}) == len(rows)
    assert all(json.loads(r.line)["enhancements"][0]["content"]["enhancement_type"] == "bibliographic" for r in rows)
