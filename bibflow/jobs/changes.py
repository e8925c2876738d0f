"""The export of what landed pages have changed in the catalogue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bibflow.jobs.pages import ARRIVAL, write_candidates
from bibflow.operators import convert as cv
from bibflow.plans.exports import DEFAULT_PART_SIZE, assign_parts, base_name, write_parts
from bibflow.plans.imports import build_manifest
from bibflow.sources.pages import WORK_COLUMNS
from bibflow.sources.tables import profile, read_table
from bibflow.workspace import new_run_folder, remove_folder, shared_root

# Members that hold whole values are read as their JSON text, which a converted line always spells in one way.
LINE_SCHEMA = ("visibility string, identifiers string, "
               "enhancements array<struct<source: string, visibility: string, robot_version: string, content: map<string, string>>>")


def line_parts(line: Column) -> Column:
    """The parts of a reference's line by name, as text: visibility, identifiers and each enhancement, without its updated_date."""
    parsed = F.from_json(line, LINE_SCHEMA)

    def enhancement(e: Column) -> Column:
        content = e.getField("content")
        name = F.coalesce(content["association_type"], content["enhancement_type"])
        kept = F.map_filter(content, lambda key, _: key != "updated_date")
        return F.struct(name.alias("name"), F.to_json(F.struct(e.getField("source"), e.getField("visibility"), e.getField("robot_version"), kept)).alias("text"))

    own = [F.struct(F.lit(name).alias("name"), parsed.getField(name).alias("text")) for name in ("visibility", "identifiers")]
    return F.map_from_entries(F.concat(F.array(*own), F.transform(parsed.getField("enhancements"), enhancement)))


def converted_versions(candidates: DataFrame, robot_version: str) -> DataFrame:
    """Both versions of each work that landed pages have renewed, converted: candidate, work_id, is_new, reason and line.

    The new version is the one to keep of all candidates, the old one that of the snapshot's own. `line` is null where a record doesn't convert.
    """
    version = F.struct("updated_at", *ARRIVAL, "candidate")
    kept = candidates.where("work_id IS NOT NULL").groupBy("work_id").agg(
        F.max(version).alias("new"), F.max(F.when(~F.col("from_page"), version)).alias("old"))
    sides = F.array(*[F.struct(F.col(f"{side}.candidate").alias("candidate"), F.lit(side == "new").alias("is_new")) for side in ("new", "old")])
    chosen = kept.where("new.from_page").select(F.inline(sides)).where("candidate IS NOT NULL")
    records = cv.prepare(candidates.join(chosen, "candidate").select("candidate", "is_new", *WORK_COLUMNS))
    return records.select("candidate", "work_id", "is_new", "reason", F.when(F.col("status").isin(*cv.CONVERTIBLE), cv.json_line("catalog", robot_version)).alias("line"))


def changed_references(versions: DataFrame) -> DataFrame:
    """The new lines that create a reference or differ from the old one: work_id, action, changed and line."""
    lines = versions.where("line IS NOT NULL")
    new = lines.where("is_new").select("work_id", "line", line_parts(F.col("line")).alias("now"))
    old = lines.where("NOT is_new").select("work_id", line_parts(F.col("line")).alias("before"))
    names = F.array_union(F.map_keys("now"), F.map_keys("before"))
    differ = F.array_sort(F.filter(names, lambda name: ~F.col("now")[name].eqNullSafe(F.col("before")[name])))
    compared = new.join(old, "work_id", "left").select(
        "work_id", F.when(F.col("before").isNull(), "create").otherwise("update").alias("action"), F.when(F.col("before").isNotNull(), differ).alias("changed"), "line")
    return compared.where("changed IS NULL OR size(changed) > 0")


def export_changes(spark: SparkSession, tables_dir: str, root: str | None = None, size: int = DEFAULT_PART_SIZE, container: str = "default") -> DataFrame:
    """Export only the references that landed pages have created or really changed, so that the others needn't be imported again.

    Writes under `root` (a new folder) the lines as JSONL parts in the order of work ids, the import manifest of these parts as
    `manifest`, and the new records that don't convert, with the reason, as `rejected`.
    """
    shared_root(spark)
    root = root.rstrip("/") if root else new_run_folder(spark, "changes")
    candidates = write_candidates(spark, tables_dir, f"{root}/candidates")
    converted_versions(candidates, profile(spark, tables_dir, "catalog")["processor_version"]).write.parquet(f"{root}/versions")
    versions = spark.read.parquet(f"{root}/versions")
    refused = versions.where("is_new AND line IS NULL").select("candidate", "reason")
    candidates.drop("from_page").join(refused, "candidate").drop("candidate").write.parquet(f"{root}/rejected")
    changed_references(versions).write.parquet(f"{root}/changes")
    changes = spark.read.parquet(f"{root}/changes")

    start, stop = candidates.where("from_page").agg(F.min("slice_date"), F.max("slice_date")).first()
    start, stop = start or dt.date.today(), stop or dt.date.today()
    base = base_name("catalog", start.isoformat(), stop.isoformat(), (stop + dt.timedelta(days=1)).isoformat())
    parts = assign_parts(changes, ["work_id"], size)
    names = [f"exports/{path.rsplit('/', 1)[-1]}" for path in write_parts(spark, parts, f"{root}/{container}/exports", base)]
    stored = spark.createDataFrame([(container, name) for name in names], "container string, path string")
    lines = parts.select(F.lit(container).alias("container"), F.format_string(f"exports/{base}_part_%03d.jsonl", "part_no").alias("path"), "line")
    build_manifest(stored, lines, read_table(spark, tables_dir, "import_profiles"), container, base, "catalog").write.parquet(f"{root}/manifest")
    for step in ("candidates", "versions"):
        remove_folder(spark, f"{root}/{step}")
    return changes
