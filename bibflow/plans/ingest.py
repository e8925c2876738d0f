"""Backfilling scan windows: land, limit, audit, convert, export.

All requests of a call are handled by the same few Spark jobs: their pages
are parsed once (a checkpoint in the shared folder), audited together,
converted together and written in one part-writing job; only the decisions
(audit verdict, fatal records, limits) are taken per request. Nothing is
written to an export folder before a request has passed its audit and its
status check; a write that fails removes the parts it published.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bibflow.jobs.pages import completeness, within_limits
from bibflow.operators import convert as cv
from bibflow.operators.identity import with_identity
from bibflow.operators.ordinals import number_rows
from bibflow.plans.exports import DEFAULT_PART_SIZE, base_name, publish_parts
from bibflow.sources import pages as pg

LINE_SCHEMA = "request_id bigint, file_name string, part_no int, line_no bigint, arrival_no bigint, line string"


@dataclass
class IngestResult:
    request_id: int
    ok: bool
    base_name: str
    out_dir: str
    files: list[str] = field(default_factory=list)
    n_lines: int = 0
    limit_cut: bool = False
    reason: str | None = None


@dataclass
class Request:
    """One request's resolved window and where its parts go."""
    request_id: int
    source: str
    start: dt.date
    stop: dt.date
    today: dt.date
    work_limit: int | None
    out_dir: str

    @property
    def base(self) -> str:
        return base_name(self.source, self.start.isoformat(), self.stop.isoformat(), self.today.isoformat())

    @property
    def data_source(self) -> str:
        return self.source if self.source in ("catalog", "solr-mirror") else "catalog"


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    from bibflow.plans.ledger import _write_text as write
    write(spark, path, text)


def ingest_requests(spark: SparkSession, pages: DataFrame, requests: list[Request], robot_version: str | None,
                    run_dir: str, on_error: str = "fail", size: int = DEFAULT_PART_SIZE,
                    pct: float = 0.1) -> tuple[DataFrame, dict[int, IngestResult]]:
    """Ingest the given requests' landed pages; returns written lines and a result per request."""
    if on_error not in ("fail", "quarantine"):
        raise ValueError("on_error must be 'fail' or 'quarantine'")
    results: dict[int, IngestResult] = {}
    empty = spark.createDataFrame([], LINE_SCHEMA)
    if not requests:
        return empty, results
    by_id = {r.request_id: r for r in requests}
    ids = list(by_id)
    req_df = spark.createDataFrame([(r.request_id, r.work_limit) for r in requests],
                                   "request_id bigint, work_limit bigint")
    env = pg.landed(pages.filter(F.col("request_id").isin(ids))).checkpoint()

    env.filter(F.col("reason").isNotNull()).select(
        "request_id", "slice_date", "page_no", "fetched_at", "reason", F.length("body").alias("body_length")
    ).write.parquet(f"{run_dir}/quarantine_pages")

    verdicts = {r["request_id"]: r.asDict() for r in completeness(env, req_df, pct).collect()}
    todo = []
    for r in requests:
        v = verdicts.get(r.request_id)
        if v is None:
            # Without a landed page nobody knows whether the window is empty, so it stays open.
            results[r.request_id] = IngestResult(r.request_id, False, r.base, r.out_dir, reason="no_pages")
        elif v["verdict"] == "fail":
            results[r.request_id] = IngestResult(r.request_id, False, r.base, r.out_dir, reason="incomplete_scan")
        elif r.work_limit is not None and r.work_limit < 0:
            results[r.request_id] = IngestResult(r.request_id, False, r.base, r.out_dir, reason="negative_limit")
        else:
            todo.append(r)
    if not todo:
        _summaries(spark, run_dir, results, {}, {}, verdicts)
        return empty, results
    todo_ids = [r.request_id for r in todo]
    env_todo = env.filter(F.col("request_id").isin(todo_ids))
    sizes = pg.page_counts(env_todo)
    totals = {x["request_id"]: x["n"] for x in sizes.groupBy("request_id").agg(F.sum("_n").alias("n")).collect()}
    numbered = within_limits(pg.arrival_numbers(pg.unpack_pages(env_todo), sizes), req_df)
    # Typed works are parsed once; the status check and the conversion both read them.
    works = pg.parse_page_works(numbered, sizes).checkpoint()
    prepared = with_identity(works).select(
        "request_id", "slice_date", "page_no", "position", "arrival_no", "seq", "status", "reason", "invalid_doi")

    counts: dict[int, dict[str, int]] = {}
    for x in prepared.groupBy("request_id", "status").agg(F.count(F.lit(1)).alias("n")).collect():
        counts.setdefault(x["request_id"], {})[x["status"]] = x["n"]
    first = Window.partitionBy("request_id").orderBy("arrival_no")
    examples: dict[int, list[str]] = {}
    for x in (prepared.filter(F.col("status").isin("repaired", "dropped"))
              .withColumn("_k", F.row_number().over(first)).filter(F.col("_k") <= 5)
              .orderBy("request_id", "arrival_no").select("request_id", "invalid_doi").collect()):
        examples.setdefault(x["request_id"], []).append(x["invalid_doi"].split(": ")[-1])
    fatal = prepared.filter(F.col("status") == "fatal")
    if any(c.get("fatal", 0) for c in counts.values()):
        fatal.select("request_id", "seq", "slice_date", "page_no", "position", "status", "reason") \
             .write.parquet(f"{run_dir}/quarantine_records")

    writing = []
    for r in todo:
        if counts.get(r.request_id, {}).get("fatal", 0) and on_error == "fail":
            results[r.request_id] = IngestResult(r.request_id, False, r.base, r.out_dir, reason="fatal_records")
        else:
            writing.append(r)
    _summaries(spark, run_dir, results, counts, examples, verdicts)
    if not writing:
        return empty, results

    lines = None
    for source in sorted({r.data_source for r in writing}):
        chunk_ids = [r.request_id for r in writing if r.data_source == source]
        chunk = cv.convertible(cv.prepare(works.filter(F.col("request_id").isin(chunk_ids)), source)).select(
            "request_id", "arrival_no", cv.json_line(source, robot_version).alias("line"))
        lines = chunk if lines is None else lines.unionByName(chunk)
    # Converted once into the checkpoint; numbering then samples and shuffles that copy.
    numbered_lines = number_rows(lines.checkpoint(), ["request_id", "arrival_no"], "_g")
    starts = numbered_lines.groupBy("request_id").agg(F.min("_g").alias("_first"))
    names = F.create_map(*[x for r in writing for x in (F.lit(r.request_id), F.lit(r.base))])
    parts = (numbered_lines.join(starts, "request_id")
             .withColumn("_i", F.col("_g") - F.col("_first") + 1)
             .withColumn("part_no", F.ceil(F.col("_i") / F.lit(size)).cast("int"))
             .withColumn("line_no", F.col("_i") - (F.col("part_no").cast("long") - 1) * F.lit(size))
             .withColumn("file_name", F.format_string("%s_part_%03d.jsonl", F.element_at(names, F.col("request_id")),
                                                      F.col("part_no")))
             .select("request_id", "file_name", "part_no", "line_no", "arrival_no", "line"))
    files = publish_parts(spark, parts, {r.request_id: (r.out_dir, r.base) for r in writing}, f"{run_dir}/_staging-{uuid.uuid4().hex}")
    # Written lines are the request's ok and repaired records.
    n_lines = {rid: c.get("ok", 0) + c.get("repaired", 0) for rid, c in counts.items()}
    for r in writing:
        cut = r.work_limit is not None and totals.get(r.request_id, 0) > r.work_limit
        results[r.request_id] = IngestResult(r.request_id, True, r.base, r.out_dir, files[r.request_id],
                                             n_lines.get(r.request_id, 0), cut)
    return parts, results


def _summaries(spark, run_dir, results, counts, examples, verdicts) -> None:
    """The run's error summary: per request, DOI errors, drops, fatal records, examples and outcome."""
    summary = {}
    for rid in sorted(set(counts) | set(results) | set(verdicts)):
        c = counts.get(rid, {})
        res = results.get(rid)
        summary[str(rid)] = {
            "doi_errors": c.get("repaired", 0) + c.get("dropped", 0), "dropped": c.get("dropped", 0),
            "fatal": c.get("fatal", 0), "examples": examples.get(rid, []),
            "audit": (verdicts.get(rid) or {}).get("verdict"),
            "failed": None if res is None or res.ok else res.reason}
    _write_text(spark, f"{run_dir}/error_summary.json", json.dumps(summary, default=str) + "\n")
