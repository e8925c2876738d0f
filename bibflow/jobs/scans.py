"""Jobs that scan the catalogue, land its result pages and compare scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibflow.operators.chains import SLICE
from bibflow.sources import pages as pg
from bibflow.sources import scans
from bibflow.sources.fetch import AT_ONCE, CatalogAnswers
from bibflow.sources.tables import read_table
from bibflow.workspace import new_run_folder, shared_root


def land_scans(spark: SparkSession, answers: DataFrame, requests: DataFrame, root: str, filter: str | None = None) -> DataFrame:
    """Write the pages of complete scans and, aside, the failed scans with cursor and reason; return the pages."""
    shared_root(spark)
    asks = scans.scan_asks(answers, requests, filter).checkpoint()
    scans.failed_scans(asks).write.parquet(f"{root}/failed_scans")
    scans.landed_pages(answers, asks).write.parquet(f"{root}/work_pages")
    return spark.read.parquet(f"{root}/work_pages")


def fetch_work_pages(spark: SparkSession, tables_dir: str, filter: str | None = None, root: str | None = None) -> DataFrame:
    """Land the result pages of the recorded scans, for an optional further upstream filter.

    `root` is a new folder for the landed pages and the report of failed scans.
    """
    return land_scans(spark, read_table(spark, tables_dir, "scan_answers"), read_table(spark, tables_dir, "refresh_requests"),
                      root or new_run_folder(spark, "scans"), filter)


def scan_catalogue(spark: SparkSession, fetcher: str, request_id: int, date_basis: str, start: str, stop: str,
                   limit: int | None = None, filter: str | None = None, wait_seconds: float = 5,
                   root: str | None = None, at_once: int = AT_ONCE) -> DataFrame:
    """Scan the live catalogue through `fetcher` ("module:function"), keep its answers and land the result pages.

    At most `at_once` asks run at a time.
    """
    root = root or new_run_folder(spark, "scans")
    spark.dataSource.register(CatalogAnswers)
    options = dict(fetcher=fetcher, request_id=request_id, date_basis=date_basis, start=start, stop=stop,
                   limit=limit, filter=filter, wait_seconds=wait_seconds, at_once=at_once)
    reader = spark.read.format("catalog_answers").options(**{k: v for k, v in options.items() if v is not None})
    reader.load().write.parquet(f"{root}/scan_answers")
    requests = spark.createDataFrame([(request_id, limit)], "request_id bigint, work_limit bigint")
    return land_scans(spark, spark.read.parquet(f"{root}/scan_answers"), requests, root, filter)


def _members(pages: DataFrame, side: str) -> DataFrame:
    """The works of readable pages, each top-level member as a hash of its parsed value."""
    readable = pg.landed(pages).where("reason IS NULL")
    works = pg.unpack_pages(readable).where("work_id IS NOT NULL")
    members = F.try_variant_get(F.try_parse_json("work"), "$", "map<string,variant>")
    # A parsed object writes its keys in order, so equal values give equal text.
    hashed = F.transform_values(members, lambda _, value: F.xxhash64(F.coalesce(F.to_json(value), F.lit("null"))))
    return works.select(*SLICE, "work_id", F.lit(side).alias("side"), F.struct("page_no", "position").alias("place"),
                        hashed.alias("members"))


def differing_works(old: DataFrame, new: DataFrame) -> DataFrame:
    """Works added, removed or changed between two landings of the same day slices.

    Slices that only one side has are left out. Where a side holds a work twice in a slice, the later one counts.
    """
    shared = old.select(*SLICE).distinct().join(new.select(*SLICE).distinct(), SLICE)
    rows = _members(old, "old").unionByName(_members(new, "new")).join(shared, SLICE, "left_semi")

    def latest(side: str):
        return F.max_by(F.struct("members"), F.when(F.col("side") == side, F.col("place"))).alias(side)

    found = rows.groupBy(*SLICE, "work_id").agg(latest("old"), latest("new"))
    a, b = F.col("old.members"), F.col("new.members")
    names = F.array_union(F.map_keys(a), F.map_keys(b))
    differing = F.array_sort(F.filter(names, lambda name: ~F.try_element_at(a, name).eqNullSafe(F.try_element_at(b, name))))
    change = (F.when(F.col("old").isNull(), F.lit("added")).when(F.col("new").isNull(), F.lit("removed"))
              .when(F.size(differing) > 0, F.lit("changed")))
    return (found.select(*SLICE, "work_id", change.alias("change"), F.when(change == "changed", differing).alias("changed_fields"))
            .where("change IS NOT NULL"))


def compare_scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What upstream has added, removed or changed since the stored pages landed, by the repeated scans."""
    return differing_works(read_table(spark, tables_dir, "work_pages"), fetch_work_pages(spark, tables_dir))
