"""Jobs over the storage inventory, the run markers and the import registry.

The inventory and registries are one row per stored file or batch; all
joins here are equi-joins on (container, path) or batch id, and results are
aggregated map-side before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bibflow.sources.storage import file_inventory, parse_markers
from bibflow.sources.tables import read_table

RESULT_KINDS = ("created", "updated", "failed", "skipped")


def stored_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_files")


def source_names(spark: SparkSession, tables_dir: str) -> list[str]:
    """The source names of the (fixed, three-row) import profile table."""
    return [r[0] for r in read_table(spark, tables_dir, "import_profiles").select("source_name").distinct().collect()]


def scan_file_inventory(spark: SparkSession, tables_dir: str, container: str | None = None,
                        prefix: str = "") -> DataFrame:
    """Stored files under a name prefix, zero-byte files included."""
    return file_inventory(stored_files(spark, tables_dir), container, prefix)


def valid_markers(files: DataFrame, sources: list[str]) -> DataFrame:
    """Markers of known sources whose stop date is a real day."""
    return (parse_markers(files).filter(F.col("source").isin(*sources))
            .filter(F.col("stop_date").isNotNull()))


def committed_stops(files: DataFrame, sources: list[str]) -> DataFrame:
    """(container, source, last_stop) for every container and every source."""
    containers = files.select("container").distinct()
    pairs = containers.select("container", F.explode(F.array(*[F.lit(s) for s in sources])).alias("source"))
    last = valid_markers(files, sources).groupBy("container", "source").agg(F.max("stop_date").alias("last_stop"))
    return pairs.join(last, ["container", "source"], "left")


def latest_committed_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per container and source, the greatest stop date among valid run markers."""
    return committed_stops(stored_files(spark, tables_dir), source_names(spark, tables_dir))


def covered_windows(files: DataFrame, sources: list[str]) -> DataFrame:
    """Markers with a valid start and stop (start not after stop)."""
    return (valid_markers(files, sources).filter(F.col("start_date").isNotNull())
            .filter(F.col("start_date") <= F.col("stop_date")))


def gaps(windows: DataFrame, keys: list[str]) -> DataFrame:
    """Maximal runs of uncovered days between the earliest and latest covered day.

    Windows are sorted by start; a gap opens wherever a window starts more
    than one day after every earlier window has stopped.
    """
    w = Window.partitionBy(*keys).orderBy("start_date", "stop_date").rowsBetween(Window.unboundedPreceding, -1)
    df = windows.withColumn("_reach", F.max("stop_date").over(w))
    return (df.filter(F.col("_reach").isNotNull() & (F.col("start_date") > F.date_add("_reach", 1)))
              .select(*keys, F.date_add("_reach", 1).alias("gap_start"), F.date_sub("start_date", 1).alias("gap_stop"))
              .withColumn("days", (F.datediff("gap_stop", "gap_start") + 1).cast("int")))


def ledger_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between finished runs that no marker covers, per container and source."""
    windows = covered_windows(stored_files(spark, tables_dir), source_names(spark, tables_dir))
    return gaps(windows, ["container", "source"])


def uncommitted_days(spark: SparkSession, tables_dir: str, today: str | None = None) -> DataFrame:
    """Per source, days from its first covered day up to the day before `today` with no marker.

    `today` defaults to the day after the newest file in the inventory.
    """
    files = stored_files(spark, tables_dir)
    windows = covered_windows(files, source_names(spark, tables_dir)).select("source", "start_date", "stop_date")
    if today is None:
        day = F.date_add(F.to_date(F.max("modified_at")), 1)
        today_col = files.agg(day.alias("_today")).first()["_today"]
        today_lit = F.lit(today_col).cast("date")
    else:
        today_lit = F.lit(today).cast("date")
    inner = gaps(windows, ["source"]).select("source", "gap_start", "gap_stop")
    tail = (windows.groupBy("source").agg(F.max("stop_date").alias("_last"))
            .select("source", F.date_add("_last", 1).alias("gap_start"), F.date_sub(today_lit, 1).alias("gap_stop")))
    spans = inner.unionByName(tail).withColumn("gap_stop", F.least("gap_stop", F.date_sub(today_lit, 1))).filter(F.col("gap_start") <= F.col("gap_stop"))
    return spans.select("source", F.explode(F.sequence("gap_start", "gap_stop")).alias("day"))


def _exports(files: DataFrame) -> DataFrame:
    return files.filter(F.col("path").startswith("exports/") & F.col("path").endswith(".jsonl"))


def find_orphan_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export parts in storage that no import batch registered."""
    batches = read_table(spark, tables_dir, "import_batches").select("container", "path")
    parts = _exports(stored_files(spark, tables_dir))
    return (parts.join(batches, ["container", "path"], "left_anti")
                 .select("container", "path", "size_bytes", F.col("modified_at").cast("timestamp_ntz").alias("modified_at")))


def missing_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered import batches whose file is no longer in storage."""
    files = stored_files(spark, tables_dir).select("container", "path")
    return (read_table(spark, tables_dir, "import_batches").join(files, ["container", "path"], "left_anti")
            .select("batch_id", "import_id", "container", "path"))


def line_totals(lines: DataFrame) -> DataFrame:
    """Lines and UTF-8 bytes (each line plus its newline) per stored file."""
    return lines.groupBy("container", "path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.octet_length("line") + 1).cast("long").alias("line_bytes"))


def verify_export_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each export part's byte size checked against the lines it holds."""
    parts = _exports(stored_files(spark, tables_dir))
    totals = line_totals(read_table(spark, tables_dir, "export_lines"))
    df = parts.join(totals, ["container", "path"], "left").select(
        "container", "path", "size_bytes",
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce("line_bytes", F.lit(0)).cast("long").alias("line_bytes"))
    status = (F.when((F.col("size_bytes") == 0) & (F.col("n_lines") == 0), F.lit("empty"))
              .when(F.col("size_bytes") == F.col("line_bytes"), F.lit("ok")).otherwise(F.lit("mismatch")))
    return df.withColumn("status", status)


# ---- imports ----------------------------------------------------------------

def batch_outcomes(batches: DataFrame, results: DataFrame) -> DataFrame:
    """Per registered batch: completed or not, and result counts by kind."""
    per_batch = results.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.coalesce(F.col("batch_status") == "completed", F.lit(False))).alias("_done"),
        *[F.count_if(F.col("result_status") == k).alias(f"n_{k}") for k in RESULT_KINDS])
    df = batches.join(per_batch, "batch_id", "left")
    completed = F.coalesce((F.col("_n") > 0) & (F.col("_done") == F.col("_n")), F.lit(False))
    return df.select("batch_id", "import_id", "source_name", completed.alias("completed"),
                     *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in RESULT_KINDS])


def reconcile_imports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per import batch: completed or not, and references created, updated, failed, skipped."""
    df = batch_outcomes(read_table(spark, tables_dir, "import_batches"), read_table(spark, tables_dir, "import_results"))
    return df.drop("source_name")


def reconcile_import_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch outcomes rolled up to each import run."""
    df = batch_outcomes(read_table(spark, tables_dir, "import_batches"), read_table(spark, tables_dir, "import_results"))
    return df.groupBy("import_id").agg(
        F.first("source_name").alias("source_name"),
        F.count(F.lit(1)).alias("batches"),
        F.count_if("completed").alias("completed_batches"),
        F.bool_and("completed").alias("finished"),
        *[F.sum(f"n_{k}").cast("long").alias(f"n_{k}") for k in RESULT_KINDS])


def import_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed reference results per batch and failure detail, with the batch's file."""
    failed = read_table(spark, tables_dir, "import_results").filter(F.col("result_status") == "failed")
    grouped = failed.groupBy("batch_id", "failure_detail").agg(F.count(F.lit(1)).alias("n"))
    batches = read_table(spark, tables_dir, "import_batches").select("batch_id", "import_id", "path")
    return grouped.join(batches, "batch_id", "left").select("batch_id", "import_id", "path", "failure_detail", "n")


# Names of a refresh run's parts: the run, the day it was made, the part's number.
REFRESH_PART = r"\A(.+_refresh_from_date_.+_to_.+)_refreshed_on_([0-9]{4}-[0-9]{2}-[0-9]{2})_part_[0-9]+\.jsonl\z"


def part_outcomes(files: DataFrame, batches: DataFrame, results: DataFrame) -> DataFrame:
    """Each part of a refresh run, stored or registered, with its run, its day and what became of its latest import batch."""
    latest = batches.groupBy("container", "path").agg(F.max(F.struct("registered_at", "batch_id")).alias("_b")).select("container", "path", "_b.batch_id")
    stopped = results.where(F.col("batch_status").isin("failed", "cancelled")).select("batch_id", F.lit(True).alias("stopped")).distinct()
    outcomes = batch_outcomes(batches, results).select("batch_id", "completed", "n_failed").join(stopped, "batch_id", "left")
    paths = files.select("container", "path").union(batches.select("container", "path")).distinct()
    name = F.substring_index("path", "/", -1)
    parts = paths.where(name.rlike(REFRESH_PART)).select(
        "container", "path", F.regexp_extract(name, REFRESH_PART, 1).alias("run"), F.regexp_extract(name, REFRESH_PART, 2).try_cast("date").alias("day"))
    return parts.where("day IS NOT NULL").join(latest, ["container", "path"], "left").join(outcomes, "batch_id", "left")


def verify_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check that the works of every window marked as finished really reached the repository.

    Windows are marked before their import ends. Where a window was refreshed more than once, the last registered run counts.
    """
    files = stored_files(spark, tables_dir)
    parts = part_outcomes(files, read_table(spark, tables_dir, "import_batches"), read_table(spark, tables_dir, "import_results"))
    last = parts.where("batch_id IS NOT NULL").groupBy("container", "run").agg(F.max("day").alias("day"))
    runs = parts.join(last, ["container", "run", "day"]).groupBy("container", "run").agg(
        F.count("*").alias("n_parts"), F.sum("n_failed").alias("n_failed"), F.count_if(F.col("batch_id").isNull()).alias("_unregistered"),
        F.count_if("stopped").alias("_stopped"), F.count_if(~F.col("completed")).alias("_open"))
    run = F.concat(F.translate("source", "-", "_"), F.lit("_refresh_from_date_"), F.col("start_date").cast("string"), F.lit("_to_"), F.col("stop_date").cast("string"))
    windows = covered_windows(files, source_names(spark, tables_dir)).withColumn("run", run)
    verdict = (F.when(F.col("n_parts").isNull() | (F.col("_unregistered") > 0), "unregistered").when(F.col("_stopped") > 0, "failed")
               .when(F.col("_open") > 0, "pending").when(F.col("n_failed") > 0, "partial").otherwise("arrived"))
    return windows.join(runs, ["container", "run"], "left").select(
        "container", "path", "source", F.col("start_date").alias("start"), F.col("stop_date").alias("stop"),
        *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ("n_parts", "n_failed")], verdict.alias("verdict"))
