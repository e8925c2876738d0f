"""Closing the gaps that finished runs have left in the ledger."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibflow.jobs.pages import page_summary
from bibflow.jobs.storage import covered_windows, gaps, source_names
from bibflow.plans import ledger as lg
from bibflow.plans.exports import DEFAULT_PART_SIZE
from bibflow.plans.imports import build_manifest
from bibflow.plans.ingest import Request, ingest_requests
from bibflow.sources.tables import profile, read_table
from bibflow.workspace import new_run_folder, shared_root

SOURCE = "catalog"
EPOCH = dt.date(1970, 1, 1)


def uncovered_days(markers: DataFrame, sources: list[str]) -> DataFrame:
    """Each `day` between the source's first and last covered day that no marker covers, all containers together."""
    windows = covered_windows(markers, sources).where(F.col("source") == SOURCE)
    return gaps(windows, ["source"]).select(F.explode(F.sequence("gap_start", "gap_stop")).alias("day"))


def backfill_gaps(
    spark: SparkSession, tables_dir: str, root: str | None = None, container: str | None = None, size: int = DEFAULT_PART_SIZE
) -> DataFrame:
    """Ingest, export, register and commit every skipped day whose pages have landed; report the days still missing.

    A day's works come from the last request that landed its pages. A day is `missing` without pages and `incomplete` if
    none can be read or too many works lack; all others are `committed`, fatal records aside. `root` holds the ledger:
    with the one of an earlier call, its committed days are no longer reported. By default it is a new folder.
    """
    shared_root(spark)
    root = root.rstrip("/") if root else new_run_folder(spark, "backfill")
    run = f"backfill_{uuid.uuid4().hex}"
    run_dir = f"{root}/runs/{run}"
    files, profiles = read_table(spark, tables_dir, "stored_files"), read_table(spark, tables_dir, "import_profiles")
    container = container or files.agg(F.min("container")).first()[0] or "default"
    days = uncovered_days(lg.marker_rows(files, lg.read_ledger(spark, root)), source_names(spark, tables_dir))

    landed = read_table(spark, tables_dir, "work_pages").where("date_basis = 'created'")
    landed = landed.join(F.broadcast(days), landed["slice_date"] == days["day"], "left_semi")
    last = landed.groupBy("slice_date").agg(F.max("request_id").alias("request_id"))
    landed = landed.join(F.broadcast(last), ["slice_date", "request_id"], "left_semi").select(*landed.columns)
    slices = page_summary(landed).groupBy("slice_date", "request_id").agg(
        F.coalesce(F.sum("n_results"), F.lit(0)).cast("bigint").alias("n_works"), F.bool_or("readable").alias("readable"))
    found = days.join(slices, days["day"] == slices["slice_date"], "left").select("day", "request_id", "n_works", "readable").orderBy("day").collect()

    # Each day is a request of its own, numbered by its date.
    number = lambda day: (day - EPOCH).days
    folder = f"exports/created/{run}"
    requests = [Request(number(r.day), SOURCE, r.day, r.day, dt.date.today(), None, f"{root}/{container}/{folder}") for r in found if r.readable]
    by_day = landed.withColumn("request_id", F.unix_date("slice_date").cast("bigint"))
    lines, results = ingest_requests(spark, by_day, requests, profile(spark, tables_dir, SOURCE)["processor_version"], run_dir, "quarantine", size)
    done = {n: result for n, result in results.items() if result.ok}

    written = [(container, f"{folder}/{path.rsplit('/', 1)[-1]}") for result in done.values() for path in result.files]
    stored = lines.select(F.lit(container).alias("container"), F.concat(F.lit(f"{folder}/"), "file_name").alias("path"), "line_no", "line")
    manifest = build_manifest(spark.createDataFrame(written, "container string, path string"), stored, profiles, container, None, SOURCE)
    manifest.write.parquet(f"{run_dir}/manifest")
    batches: dict[str, list] = {}
    for row in spark.read.parquet(f"{run_dir}/manifest").orderBy("part_no").select("file_name", "import_id", "batch_id").collect():
        batches.setdefault(row.file_name.rsplit("/", 1)[-1].rsplit("_part_", 1)[0], []).append(row)

    rows = []
    for r in found:
        result = done.get(number(r.day))
        if result:
            parts = batches[result.base_name]
            lg.commit(spark, root, container, SOURCE, "created", r.day, r.day, result.base_name, parts[0].import_id,
                      [part.batch_id for part in parts], True, r.request_id, len(parts), result.n_lines)
        status = "committed" if result else "missing" if r.request_id is None else "incomplete"
        rows.append((r.day, status, r.request_id, r.n_works or 0, result.n_lines if result else 0))
    return spark.createDataFrame(rows, "day date, status string, request_id bigint, n_works bigint, n_lines bigint")
