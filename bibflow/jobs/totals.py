"""Counts over the catalogue: totals with all subtotals, and distinct works of any window from daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibflow.functions.dates import conversion_date, updated_on
from bibflow.functions.text import strip_url
from bibflow.functions.venues import venue_type
from bibflow.jobs.references import resolve_references
from bibflow.jobs.runs import select_unprocessed
from bibflow.operators.identity import with_identity
from bibflow.operators.records import with_venue
from bibflow.sources.tables import read_table
from bibflow.workspace import new_run_folder, shared_root

GROUPS = ["publication_year", "venue_type", "status"]
#: Summaries hold 2^SUMMARY_BITS values at most; their estimates are off by 0.8 % as a rule.
SUMMARY_BITS = 14


def catalogue_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Works and citations by publication year, venue type and conversion status, for every choice of these three.

    Of several records of one work only the current one counts. `by_year`, `by_venue_type` and `by_status` tell what a row is grouped by, so that
    a null year differs from all years.
    """
    current = resolve_references(spark, tables_dir).where("is_current").select("seq")
    works = with_venue(with_identity(read_table(spark, tables_dir, "works"))).join(current, "seq", "left_semi")
    works = works.withColumn("venue_type", venue_type(F.col("source_type")))
    # The subtotals add up the finest groups, not the works again.
    finest = works.groupBy(*GROUPS).agg(F.count("*").alias("n"), F.sum(F.coalesce("cited_by_count", F.lit(0)).cast("decimal(28,0)")).alias("cited"))
    grouped = [(F.grouping(c) == 0).alias(name) for c, name in zip(GROUPS, ("by_year", "by_venue_type", "by_status"))]
    totals = finest.cube(*GROUPS).agg(*grouped, F.sum("n").alias("n_works"), F.sum("cited").cast("decimal(38,0)").alias("n_citations"))
    return totals.select("by_year", "by_venue_type", "by_status", *GROUPS, "n_works", "n_citations")


def daily_summaries(works: DataFrame) -> DataFrame:
    """One summary of the distinct work ids for each date basis and day: date_basis, day, works."""
    days = F.array(
        F.struct(F.lit("created").alias("date_basis"), conversion_date(F.col("created_date")).alias("day")),
        F.struct(F.lit("updated").alias("date_basis"), updated_on(F.col("updated_date")).alias("day")),
    )
    dated = works.select(strip_url(F.col("ids.catalog")).alias("work_id"), F.inline(days)).where("day IS NOT NULL AND work_id RLIKE '^W[0-9]+$'")
    return dated.groupBy("date_basis", "day").agg(F.hll_sketch_agg("work_id", F.lit(SUMMARY_BITS)).alias("works"))


def distinct_between(summaries: DataFrame, windows: DataFrame) -> DataFrame:
    """Add `n_works`, the estimated number of distinct works from start to stop, to windows (request_id, date_basis, start, stop).

    Only summaries are read: those of a window's days are united, so that a work counts once however often it changed.
    """
    first, last = summaries.agg(F.min("day"), F.max("day")).first()
    # Days without a summary at either end are left out of the search.
    ends = F.greatest("start", F.lit(first)), F.least("stop", F.lit(last))
    days = windows.where(ends[0] <= ends[1]).select("request_id", "date_basis", F.explode(F.sequence(*ends)).alias("day"))
    united = days.join(summaries, ["date_basis", "day"]).groupBy("request_id").agg(F.hll_sketch_estimate(F.hll_union_agg("works")).alias("n_works"))
    return windows.join(united, "request_id", "left").withColumn("n_works", F.coalesce("n_works", F.lit(0).cast("bigint")))


def distinct_works_between(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Estimate how many distinct works each refresh request's window holds, without counting them again.

    Writes the daily summaries under `root` (a new folder); `distinct_between` answers any further window from them.
    """
    shared_root(spark)
    root = root.rstrip("/") if root else new_run_folder(spark, "summaries")
    daily_summaries(read_table(spark, tables_dir, "works")).write.parquet(f"{root}/daily")
    windows = select_unprocessed(spark, tables_dir).where("runs").select("request_id", "date_basis", "start", "stop")
    return distinct_between(spark.read.parquet(f"{root}/daily"), windows).select("request_id", "start", "stop", "n_works")
