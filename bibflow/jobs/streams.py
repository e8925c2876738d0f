"""Streaming jobs over stored tables: the refresh over landed pages, and the watch over recorded answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from bibflow.sources.tables import profile, read_table
from bibflow.streaming.refresh_stream import read_output, run_stream
from bibflow.streaming.scan_watch import GAP, run_watch, watched_sessions, with_state
from bibflow.workspace import shared_root, state_folder


def _single_file(spark: SparkSession, path: str) -> str | None:
    """The time and size of a table that is a single file; None for a folder."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return "none"
    status = fs.getFileStatus(p)
    return None if status.isDirectory() else f"{status.getModificationTime()}-{status.getLen()}"


def refresh_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Convert every landed page's convertible works once, as a restartable stream.

    Reads `<tables_dir>/work_pages.parquet` as a file stream; `root` holds the
    checkpoint and the output, so calling again with the same root resumes. By default it is the
    tables' own folder in shared storage.
    """
    shared_root(spark)
    root = root.rstrip("/") if root else state_folder(spark, "stream", tables_dir)
    version = profile(spark, tables_dir, "catalog")["processor_version"]
    table = f"{tables_dir.rstrip('/')}/work_pages.parquet"
    state = _single_file(spark, table)
    if state is None:
        run_stream(spark, table, f"{root}/out", f"{root}/checkpoint", version)
    else:
        # A single-file table: stream its folder, restricted to that file name. A checkpoint knows files by path
        # alone, so each state of the file gets its own; pages already processed are skipped by their keys.
        run_stream(spark, tables_dir.rstrip("/"), f"{root}/out", f"{root}/checkpoints/{state}", version,
                   file_glob="work_pages.parquet")
    return read_output(spark, f"{root}/out")


def watch_scans(spark: SparkSession, tables_dir: str, root: str | None = None, gap: dt.timedelta = GAP) -> DataFrame:
    """Report every session of every scan, and which of them fell silent before their last page.

    Reads `<tables_dir>/scan_answers.parquet` as a file stream. `root` holds checkpoints and reports, so calling again with the
    same root takes in new answers only; by default it is the tables' own folder in shared storage.
    """
    shared_root(spark)
    root = root.rstrip("/") if root else state_folder(spark, f"watch-{gap.total_seconds():.0f}", tables_dir)
    folder = tables_dir.rstrip("/")
    state = _single_file(spark, f"{folder}/scan_answers.parquet")
    if state is None:
        run_watch(spark, f"{folder}/scan_answers.parquet", root, gap)
    else:
        # A replaced file is read as a new table, as a checkpoint knows files by path alone.
        root = f"{root}/{state}"
        run_watch(spark, folder, root, gap, file_glob="scan_answers.parquet")
    return with_state(watched_sessions(spark, root, gap), read_table(spark, tables_dir, "refresh_requests"))
