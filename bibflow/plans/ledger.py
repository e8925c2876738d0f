"""The run ledger: one entry per committed window, plus the marker file.

A commit is the last step of a run: it writes the marker (the window, the
export name, the import and batch ids) and appends one ledger row. Until
then a crashed run leaves no trace in the ledger, so the next refresh
redoes its window. The ledger is a Parquet table under the storage root.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibflow.sources.storage import marker_name

LEDGER_SCHEMA = (
    "container string, path string, source string, date_basis string, start_date date, stop_date date, "
    "base_name string, import_id string, batch_ids array<string>, complete boolean, request_id bigint, "
    "n_parts int, n_lines bigint, committed_at timestamp_ntz"
)


def ledger_path(root: str) -> str:
    return f"{root.rstrip('/')}/ledger"


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """All ledger entries under a storage root (empty when nothing was committed)."""
    path = ledger_path(root)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def commit(spark: SparkSession, root: str, container: str, source: str, date_basis: str,
           start: dt.date, stop: dt.date, base_name: str, import_id: str, batch_ids: list[str],
           complete: bool, request_id: int | None = None, n_parts: int = 0, n_lines: int = 0) -> dict:
    """Write the window's marker (replacing an earlier one) and append its ledger row, unless that is there already."""
    path = marker_name(source, start.isoformat(), stop.isoformat())
    body = json.dumps({"blob_name": base_name, "import_record": import_id, "import_batch_ids": batch_ids},
                      separators=(",", ":"))
    _write_text(spark, f"{root.rstrip('/')}/{container}/{path}", body + "\n")
    entry = dict(container=container, path=path, source=source, date_basis=date_basis, start_date=start,
                 stop_date=stop, base_name=base_name, import_id=import_id, batch_ids=list(batch_ids),
                 complete=bool(complete), request_id=request_id, n_parts=int(n_parts), n_lines=int(n_lines),
                 committed_at=dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    known = read_ledger(spark, root).where(
        F.col("complete") & (F.col("container") == container) & (F.col("path") == path)
        & F.col("request_id").eqNullSafe(F.lit(request_id).cast("bigint")))
    if complete and not known.isEmpty():
        return entry
    spark.createDataFrame([entry], LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(ledger_path(root))
    return entry


def marker_rows(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Inventory rows of stored markers plus the markers of complete ledger entries.

    Incomplete entries (a limited or same-day run) do not count as covered.
    """
    stored = files.select("container", "path")
    committed = ledger.filter(F.col("complete")).select("container", "path")
    return stored.unionByName(committed).dropDuplicates(["container", "path"])
