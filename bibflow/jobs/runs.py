"""Jobs that plan, write and register refresh runs.

Jobs that write take an optional `root` (a storage root with one folder per
container); by default each call gets a fresh folder under the session's
shared checkpoint folder. Only `refresh` keeps its folder from call to call.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibflow.functions.dates import conversion_date
from bibflow.jobs.storage import source_names
from bibflow.jobs.works import serialize_jsonl
from bibflow.plans import ledger as lg
from bibflow.plans.exports import DEFAULT_PART_SIZE, assign_parts, base_name, plan_parts, write_parts
from bibflow.plans.imports import build_manifest, register_files, retried_imports
from bibflow.plans.ingest import Request, ingest_requests
from bibflow.plans.windows import resolve_windows
from bibflow.sources.storage import marker_name
from bibflow.sources.tables import profile, read_table
from bibflow.workspace import new_run_folder, shared_root, state_folder

REFRESH_SCHEMA = ("source string, date_basis string, start_date date, stop_date date, base_name string, "
                  "n_parts int, n_lines bigint, complete boolean")


def _root(spark: SparkSession, root: str | None, kind: str) -> str:
    shared_root(spark)
    return root.rstrip("/") if root else new_run_folder(spark, kind)


def _default_container(spark: SparkSession, tables_dir: str) -> str:
    row = read_table(spark, tables_dir, "stored_files").agg(F.min("container").alias("c")).first()
    return row["c"] if row and row["c"] else "default"


def plan_export_parts(spark: SparkSession, tables_dir: str, size: int = DEFAULT_PART_SIZE) -> DataFrame:
    """Parts a run of the converted works needs, and the lines each will hold."""
    from bibflow.jobs.works import convert_works
    return plan_parts(convert_works(spark, tables_dir).select("seq"), "seq", size)


def _works_window(spark: SparkSession, tables_dir: str) -> tuple[dt.date, dt.date]:
    row = (read_table(spark, tables_dir, "works")
           .agg(F.min(conversion_date(F.col("created_date"))).alias("a"),
                F.max(conversion_date(F.col("created_date"))).alias("b")).first())
    return row["a"], row["b"]


def write_jsonl_parts(spark: SparkSession, tables_dir: str, start: str | None = None, stop: str | None = None,
                      today: str | None = None, source: str = "catalog", size: int = DEFAULT_PART_SIZE,
                      root: str | None = None) -> DataFrame:
    """Write the serialized references, in seq order, as numbered JSONL parts.

    Without dates the window is the works' created-date range and `today` its
    following day; without any created date it is the current day. Returns one row per written line.
    """
    if start is None or stop is None:
        a, b = _works_window(spark, tables_dir)
        start = start or (a or dt.date.today()).isoformat()
        stop = stop or (b or max(dt.date.today(), dt.date.fromisoformat(start))).isoformat()
    today = today or (dt.date.fromisoformat(stop) + dt.timedelta(days=1)).isoformat()
    base = base_name(source, start, stop, today)
    out = f"{_root(spark, root, 'exports')}/exports"
    # Lines are converted once into the checkpoint; numbering samples that copy.
    lines = serialize_jsonl(spark, tables_dir).checkpoint()
    parts = assign_parts(lines, ["seq"], size).withColumn(
        "file_name", F.format_string(f"{base}_part_%03d.jsonl", F.col("part_no")))
    write_parts(spark, parts, out, base)
    return parts.select("file_name", F.col("part_no").cast("int").alias("part_no"), "line_no", "seq")


def build_import_manifest(spark: SparkSession, tables_dir: str, container: str | None = None,
                          stem: str | None = None, import_source: str | None = None) -> DataFrame:
    """One import per stored export run (or the chosen one), one batch per part.

    A chosen run is registered under the `catalog` profile unless `import_source` names another; without a choice, each
    run takes the profile that its name tells.
    """
    if stem is not None and import_source is None:
        import_source = "catalog"
    return build_manifest(read_table(spark, tables_dir, "stored_files"), read_table(spark, tables_dir, "export_lines"),
                          read_table(spark, tables_dir, "import_profiles"), container, stem, import_source)


def import_stored_exports(spark: SparkSession, tables_dir: str, container: str | None = None,
                          prefix: str = "exports/", import_source: str = "catalog",
                          root: str | None = None) -> DataFrame:
    """Register stored files under a prefix as one import and write the manifest table."""
    manifest = register_files(read_table(spark, tables_dir, "stored_files"),
                              read_table(spark, tables_dir, "export_lines"),
                              read_table(spark, tables_dir, "import_profiles"), import_source, container, prefix)
    path = f"{_root(spark, root, 'imports')}/manifest"
    manifest.write.parquet(path)
    return spark.read.parquet(path)


def retry_imports(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Register the files of failed and cancelled imports again and write the new manifest.

    Files that are missing or cut short are reported and not registered.
    """
    retried = retried_imports(*[read_table(spark, tables_dir, t) for t in (
        "import_batches", "import_results", "stored_files", "export_lines", "import_profiles")])
    path = f"{_root(spark, root, 'retries')}/manifest"
    retried.write.parquet(path)
    return spark.read.parquet(path)


def commit_run(spark: SparkSession, tables_dir: str, container: str | None = None, source: str = "catalog",
               start: str | None = None, stop: str | None = None, base: str | None = None,
               import_id: str | None = None, batch_ids: list[str] | None = None,
               root: str | None = None) -> DataFrame:
    """Commit a window to the ledger and list the container's markers afterwards.

    By default the window is the day after the source's latest committed
    stop in the container.
    """
    root = _root(spark, root, "ledger")
    container = container or _default_container(spark, tables_dir)
    files = read_table(spark, tables_dir, "stored_files")
    if start is None:
        from bibflow.jobs.storage import committed_stops
        row = (committed_stops(files.filter(F.col("container") == container), source_names(spark, tables_dir))
               .filter(F.col("source") == source).first())
        last = row["last_stop"] if row else None
        day = (last + dt.timedelta(days=1)) if last else dt.date.today()
        start = day.isoformat()
    stop = stop or start
    base = base or base_name(source, start, stop, (dt.date.fromisoformat(stop) + dt.timedelta(days=1)).isoformat())
    import_id = import_id or str(uuid.uuid4())
    lg.commit(spark, root, container, source, "created", dt.date.fromisoformat(start), dt.date.fromisoformat(stop),
              base, import_id, batch_ids or [], True)
    ledger = lg.read_ledger(spark, root)
    markers = lg.marker_rows(files.filter(F.col("container") == container),
                             ledger.filter(F.col("container") == container))
    new_path = marker_name(source, start, stop)
    return (markers.filter(F.col("path").startswith("ingestion_metadata/"))
            .select("container", "path", (F.col("path") == F.lit(new_path)).alias("is_new")))


def _windows(spark: SparkSession, tables_dir: str, ledger: DataFrame | None = None) -> DataFrame:
    files = read_table(spark, tables_dir, "stored_files")
    markers = lg.marker_rows(files, ledger) if ledger is not None else files
    return resolve_windows(read_table(spark, tables_dir, "refresh_requests"), markers, source_names(spark, tables_dir))


def select_unprocessed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each refresh request resolved into the window it must fetch."""
    return _windows(spark, tables_dir).select("request_id", "source", "date_basis", "start", "stop", "runs")


def _request(r: dict, out_dir: str) -> Request:
    return Request(r["request_id"], r["source"], r["start"], r["stop"], r["today"], r["work_limit"], out_dir)


def _robot(spark: SparkSession, tables_dir: str) -> str:
    return profile(spark, tables_dir, "catalog")["processor_version"]


def ingest_range(spark: SparkSession, tables_dir: str, request_id: int | None = None, on_error: str = "fail",
                 size: int = DEFAULT_PART_SIZE, pct: float = 0.1, root: str | None = None) -> DataFrame:
    """Backfill a request's window into JSONL parts (every request with pages by default).

    A request that fails its audit, has a negative work limit, or meets a
    fatal record under on_error='fail' writes no parts and contributes no rows.
    """
    root = _root(spark, root, "ingest")
    run = uuid.uuid4().hex
    windows = _windows(spark, tables_dir)
    pages = read_table(spark, tables_dir, "work_pages")
    todo = windows.join(pages.select("request_id").distinct(), "request_id")
    if request_id is not None:
        todo = todo.filter(F.col("request_id") == F.lit(request_id))
    reqs = [_request(r.asDict(), f"{root}/exports/{r['date_basis']}/request_{r['request_id']}_{run}")
            for r in todo.orderBy("request_id").collect()]
    lines, _ = ingest_requests(spark, pages, reqs, _robot(spark, tables_dir), f"{root}/runs/{run}",
                               on_error, size, pct)
    return lines.select("file_name", "part_no", "line_no", "arrival_no", "line")


def refresh_request(spark: SparkSession, tables_dir: str, request_id: int, root: str,
                    container: str | None = None, on_error: str = "fail", size: int = DEFAULT_PART_SIZE,
                    pct: float = 0.1) -> dict | None:
    """Run one request end to end and return its ledger entry, or None when nothing was committed."""
    ledger = lg.read_ledger(spark, root)
    done = ledger.filter(F.col("request_id") == F.lit(request_id)).limit(1).collect()
    if done:
        return done[0].asDict()
    row = _windows(spark, tables_dir, ledger).filter(F.col("request_id") == F.lit(request_id)).first()
    if row is None or not row["runs"]:
        return None
    r = row.asDict()
    container = container or _default_container(spark, tables_dir)
    # A run that crashed before its commit leaves files behind; the next one writes beside them.
    run = f"request_{request_id}_{uuid.uuid4().hex}"
    folder = f"exports/{r['date_basis']}/{run}"
    req = _request(r, f"{root}/{container}/{folder}")
    run_dir = f"{root}/runs/{run}"
    lines, results = ingest_requests(spark, read_table(spark, tables_dir, "work_pages"), [req],
                                     _robot(spark, tables_dir), run_dir, on_error, size, pct)
    res = results[request_id]
    if not res.ok:
        return None
    import_source = {"solr-mirror": "solr", "bulk_importer": "bulk_importer"}.get(r["source"], "catalog")
    written = spark.createDataFrame([(container, f"{folder}/" + f.rsplit("/", 1)[-1]) for f in res.files],
                                    "container string, path string")
    line_rows = lines.select(F.lit(container).alias("container"),
                             F.concat(F.lit(f"{folder}/"), F.col("file_name")).alias("path"), "line_no", "line")
    manifest = build_manifest(written, line_rows, read_table(spark, tables_dir, "import_profiles"),
                              container, res.base_name, import_source)
    manifest.write.parquet(f"{run_dir}/manifest")
    ids = spark.read.parquet(f"{run_dir}/manifest").select("import_id", "batch_id", "part_no").collect()
    import_id = ids[0]["import_id"] if ids else str(uuid.uuid4())
    batch_ids = [x["batch_id"] for x in sorted(ids, key=lambda x: x["part_no"])]
    complete = not res.limit_cut and r["stop"] != r["today"]
    return lg.commit(spark, root, container, r["source"], r["date_basis"], r["start"], r["stop"], res.base_name,
                     import_id, batch_ids, complete, request_id, len(res.files), res.n_lines)


def _entry_frame(spark: SparkSession, entries: list[dict]) -> DataFrame:
    rows = [(e["source"], e["date_basis"], e["start_date"], e["stop_date"], e["base_name"], e["n_parts"],
             e["n_lines"], e["complete"]) for e in entries]
    return spark.createDataFrame(rows, REFRESH_SCHEMA)


def refresh(spark: SparkSession, tables_dir: str, request_id: int | None = None, root: str | None = None,
            on_error: str = "fail") -> DataFrame:
    """Catch up from the ledger: resolve, ingest, register, commit last.

    Without a request id the earliest request (by requested_at, request_id) runs. `root` holds the ledger; by default it
    is the tables' own folder in shared storage, so that a second call adds nothing. A window without any landed page
    isn't committed.
    """
    root = root.rstrip("/") if root else state_folder(spark, "refresh", tables_dir)
    if request_id is None:
        first = (read_table(spark, tables_dir, "refresh_requests")
                 .orderBy("requested_at", "request_id").select("request_id").first())
        if first is None:
            return _entry_frame(spark, [])
        request_id = first["request_id"]
    entry = refresh_request(spark, tables_dir, request_id, root, on_error=on_error)
    return _entry_frame(spark, [entry] if entry else [])


def replay_refresh_requests(spark: SparkSession, tables_dir: str, root: str | None = None,
                            on_error: str = "fail") -> DataFrame:
    """Run every request in (requested_at, request_id) order against one growing ledger."""
    root = _root(spark, root, "replay")
    order = (read_table(spark, tables_dir, "refresh_requests").orderBy("requested_at", "request_id")
             .select("request_id").collect())
    out = []
    for row in order:
        rid = row["request_id"]
        ledger = lg.read_ledger(spark, root)
        before = ledger.filter(F.col("request_id") == F.lit(rid)).count()
        w = _windows(spark, tables_dir, ledger).filter(F.col("request_id") == F.lit(rid)).first()
        committed = False
        if before == 0 and w["runs"]:
            committed = refresh_request(spark, tables_dir, rid, root, on_error=on_error) is not None
        out.append((rid, w["start"], w["stop"], bool(w["runs"]), committed))
    return spark.createDataFrame(out, "request_id bigint, start date, stop date, runs boolean, committed boolean")
