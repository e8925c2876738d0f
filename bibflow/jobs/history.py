"""The catalogue's history: every version of every work, with the time it was valid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bibflow.functions.dates import conversion_date, updated_on
from bibflow.jobs.pages import ARRIVAL, write_candidates
from bibflow.sources.pages import WORK_COLUMNS
from bibflow.sources.tables import read_table
from bibflow.workspace import new_run_folder, remove_folder, shared_root

COMPARED = sorted(set(WORK_COLUMNS) - {"updated_date"})


def _parsed(text: Column) -> Column:
    """JSON text in one spelling: members in name order, no blanks. Other text stays as it is."""
    return F.coalesce(F.to_json(F.try_parse_json(text)), text)


def _comparable(column: str) -> Column:
    if column == "primary_location":
        return F.when(F.col(column).isNotNull(), F.struct(_parsed(F.col(f"{column}.source")).alias("source")))
    if column in ("locations", "topics"):
        return F.transform(column, _parsed)
    if column == "abstract_inverted_index":
        return F.array_sort(F.map_entries(column))
    return F.col(column)


def signature() -> Column:
    """A hash of each compared column, in the order of COMPARED; equal values, nulls included, have equal hashes."""
    return F.array(*[F.xxhash64(F.to_json(F.struct(_comparable(c).alias("v")), {"ignoreNullFields": "false"})) for c in COMPARED])


def build_work_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Keep every version of every work, with the time it was valid and the columns that changed with it.

    A version is valid from its update time until the next one's. Of records with the same work and time, a landed page's
    counts before the snapshot's, and a later arrival before an earlier one. Writes under `root` (a new folder) the whole
    records as `history` and, aside, those without a work id or an update time as `undated`.
    """
    shared_root(spark)
    root = root.rstrip("/") if root else new_run_folder(spark, "history")
    candidates = write_candidates(spark, tables_dir, f"{root}/candidates", signature=signature())
    dated = F.col("work_id").isNotNull() & F.col("updated_at").isNotNull()
    versions = candidates.where(dated).groupBy("work_id", "updated_at").agg(F.max(F.struct(*ARRIVAL, "candidate", "signature")).alias("_v"))
    in_time = Window.partitionBy("work_id").orderBy("updated_at")
    versions = versions.select(
        "_v.candidate", "_v.signature", F.lead("updated_at").over(in_time).alias("valid_to"), F.lag("_v.signature").over(in_time).alias("_before"))
    names = [F.when(F.col("signature")[i] != F.col("_before")[i], F.lit(name)) for i, name in enumerate(COMPARED)]
    versions = versions.select("candidate", "valid_to", F.when(F.col("_before").isNotNull(), F.array_compact(F.array(*names))).alias("changed"))
    records = candidates.drop("from_page", "signature")
    records.where(~dated).drop("candidate").write.parquet(f"{root}/undated")
    records.withColumnRenamed("updated_at", "valid_from").join(versions, "candidate").drop("candidate").write.parquet(f"{root}/history")
    remove_folder(spark, f"{root}/candidates")
    return spark.read.parquet(f"{root}/history").select("work_id", "valid_from", "valid_to", "origin", "changed")


def import_windows(batches: DataFrame) -> DataFrame:
    """Each import with the time it was registered and the window that its files' names tell: import_id, imported_at, date_basis, start, stop.

    Imports with files of other names, or of different windows, are left out.
    """
    name = r"^exports/(created|updated)/.*_refresh_from_date_(\d{4}-\d\d-\d\d)_to_(\d{4}-\d\d-\d\d)_refreshed_on_"
    part = lambda i: F.regexp_extract("path", name, i)
    window = F.struct(part(1).alias("date_basis"), *[F.try_to_date(part(i), "yyyy-MM-dd").alias(n) for i, n in ((2, "start"), (3, "stop"))])
    found = batches.withColumn("_w", window).groupBy("import_id").agg(
        F.min("registered_at").alias("imported_at"), F.min("_w").alias("_first"), F.max("_w").alias("_last"))
    return found.where("_first = _last AND _first.start IS NOT NULL AND _first.stop IS NOT NULL").select("import_id", "imported_at", "_first.*")


def versions_at(history: DataFrame, imports: DataFrame) -> DataFrame:
    """The version of each work that was current when its day was imported.

    Versions meet imports on their day, created or updated as the import goes by, and never on a range of times; of these, the
    ones valid at the import's time stay.
    """
    days = F.array(
        F.struct(F.lit("created").alias("date_basis"), conversion_date(F.col("created_date")).alias("day")),
        F.struct(F.lit("updated").alias("date_basis"), updated_on(F.col("updated_date")).alias("day")),
    )
    versions = history.select("work_id", "valid_from", "valid_to", F.inline(days)).where("day IS NOT NULL")
    covered = imports.where("start <= stop").withColumn("day", F.explode(F.sequence("start", "stop")))
    current = (F.col("valid_from") <= F.col("imported_at")) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("imported_at")))
    return versions.join(covered, ["date_basis", "day"]).where(current)


def works_at_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Show which version of each work was current when its window was imported, and which of them are outdated by now."""
    root = new_run_folder(spark, "history")
    build_work_history(spark, tables_dir, root)
    imports = import_windows(read_table(spark, tables_dir, "import_batches"))
    found = versions_at(spark.read.parquet(f"{root}/history"), imports)
    return found.select("import_id", "work_id", "imported_at", "valid_from", "valid_to", F.col("valid_to").isNotNull().alias("outdated"))
