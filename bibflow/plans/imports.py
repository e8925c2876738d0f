"""Import manifests: one import per export run, one batch per part file."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibflow.jobs.storage import line_totals

IMPORT_SOURCES = ("catalog", "solr", "bulk_importer")

# Export part names: `{source}_refresh_from_date_..._part_{digits}.jsonl`.
PART_NAME = r"\A(.+)_part_([0-9]+)\.jsonl\z"


def stable_uuid(*parts: Column) -> Column:
    """A UUID-shaped id derived from the given values, the same on every rerun."""
    h = F.sha2(F.concat_ws("\u001f", *parts), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def _file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def profile_columns(profiles: DataFrame, import_source: str) -> DataFrame:
    if import_source not in IMPORT_SOURCES:
        raise ValueError(f"unknown import source {import_source!r}")
    return profiles.filter(F.col("import_source") == F.lit(import_source))


def run_parts(files: DataFrame, container: str | None = None, stem: str | None = None) -> DataFrame:
    """Stored part files of export runs, with their stem and part number."""
    name = _file_name(F.col("path"))
    df = files if container is None else files.filter(F.col("container") == F.lit(container))
    df = df.filter(name.rlike(PART_NAME)).select(
        "container", "path", F.regexp_extract(name, PART_NAME, 1).alias("stem"),
        F.regexp_extract(name, PART_NAME, 2).cast("int").alias("part_no"))
    if stem is not None:
        df = df.filter(F.col("stem") == F.lit(stem))
    return df


def source_of_stem(stem: Column) -> Column:
    """The import source a run's stem names: `solr_mirror_...` is `solr`."""
    return (F.when(stem.startswith("solr_mirror_refresh_"), F.lit("solr"))
            .when(stem.startswith("bulk_importer_refresh_"), F.lit("bulk_importer"))
            .otherwise(F.lit("catalog")))


def build_manifest(files: DataFrame, lines: DataFrame, profiles: DataFrame, container: str | None = None,
                   stem: str | None = None, import_source: str | None = None) -> DataFrame:
    """One row per part file of the chosen export run(s).

    import_id hashes (container, stem, import source), batch_id hashes the
    import id and the file, so rerunning registers the same ids. Without an
    import source each run takes the profile its stem names.
    """
    parts = run_parts(files, container, stem)
    src = F.lit(import_source) if import_source is not None else source_of_stem(F.col("stem"))
    if import_source is not None and import_source not in IMPORT_SOURCES:
        raise ValueError(f"unknown import source {import_source!r}")
    parts = parts.withColumn("import_source", src)
    counts = line_totals(lines).select("container", "path", "n_lines")
    df = (parts.join(counts, ["container", "path"], "left")
          .join(profiles, "import_source"))
    import_id = stable_uuid(F.col("container"), F.col("stem"), F.col("import_source"))
    return df.select(
        import_id.alias("import_id"),
        stable_uuid(import_id, F.col("container"), F.col("path")).alias("batch_id"),
        "part_no", F.col("path").alias("file_name"),
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_rows"),
        "processor_name", "processor_version", "source_name", "expected_reference_count")


def register_files(files: DataFrame, lines: DataFrame, profiles: DataFrame, import_source: str,
                   container: str | None = None, prefix: str = "exports/") -> DataFrame:
    """Register stored `.jsonl` files under a prefix as one new import."""
    if import_source not in IMPORT_SOURCES:
        raise ValueError(f"unknown import source {import_source!r}")
    df = files if container is None else files.filter(F.col("container") == F.lit(container))
    df = df.filter(F.col("path").startswith(F.lit(prefix)) & F.col("path").endswith(".jsonl"))
    counts = line_totals(lines).select("container", "path", "n_lines")
    import_id = F.lit(str(uuid.uuid4()))
    rows = profile_columns(profiles, import_source).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"no single profile for import source {import_source!r}")
    prof = rows[0]
    out = df.join(counts, ["container", "path"], "left")
    return out.select(
        import_id.alias("import_id"),
        stable_uuid(import_id, F.col("container"), F.col("path")).alias("batch_id"),
        F.col("path").alias("file_name"),
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_rows"),
        F.lit(prof["processor_name"]).alias("processor_name"),
        F.lit(prof["processor_version"]).alias("processor_version"),
        F.lit(prof["source_name"]).alias("source_name"),
        F.lit(prof["expected_reference_count"]).cast("long").alias("expected_reference_count"))


def retried_imports(batches: DataFrame, results: DataFrame, files: DataFrame, lines: DataFrame,
                    profiles: DataFrame) -> DataFrame:
    """What to do about each file whose latest import failed or was cancelled.

    `registered` files get new ids that hash the batches they replace, so a
    rerun on the same tables gives the same ids and a later retry new ones.
    """
    latest = F.max(F.struct("registered_at", "batch_id", "source_name")).alias("_b")
    last = batches.groupBy("container", "path").agg(latest).select(
        "container", "path", F.col("_b.batch_id").alias("old_batch_id"), F.col("_b.source_name").alias("source_name"))
    broken = results.where(F.col("batch_status").isin("failed", "cancelled")).select(F.col("batch_id").alias("old_batch_id"))
    due = last.join(broken, "old_batch_id", "left_semi")
    sizes = files.groupBy("container", "path").agg(F.max("size_bytes").alias("size_bytes"), F.lit(True).alias("_stored"))
    df = due.join(sizes, ["container", "path"], "left").join(line_totals(lines), ["container", "path"], "left")
    action = (F.when(F.col("_stored").isNull(), F.lit("missing"))
              .when(F.col("size_bytes") < F.coalesce("line_bytes", F.lit(0)), F.lit("cut_short"))
              .otherwise(F.lit("registered")))
    df = df.withColumn("action", action)
    again = F.col("action") == "registered"
    # One row per source name, of which there are few.
    runs = df.where(again).groupBy("source_name").agg(F.max("old_batch_id").alias("_last"))
    import_id = stable_uuid(F.lit("retry"), F.col("source_name"), F.col("_last"))
    runs = runs.join(profiles.dropDuplicates(["source_name"]), "source_name", "left").select(
        "source_name", import_id.alias("import_id"), "processor_name", "processor_version", F.lit("registered").alias("action"))
    return df.join(runs, ["source_name", "action"], "left").select(
        "old_batch_id", "container", "path", "action", F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_rows"), "import_id",
        F.when(again, stable_uuid(F.lit("retry"), F.col("old_batch_id"))).alias("batch_id"), "processor_name", "processor_version")
