"""Jobs over landed result pages: unpacking, quarantine, audits and typed works.

Identical page rows are counted once. Audits parse each page where it is read
and shuffle only page-level rows (counts, not bodies).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bibflow.functions.dates import conversion_date, updated_at
from bibflow.functions.json import json_kind_of
from bibflow.functions.text import is_work_id, strip_url
from bibflow.operators.bind import bind_once
from bibflow.operators.chains import chain_positions
from bibflow.sources import pages as pg
from bibflow.sources.tables import read_table
from bibflow.workspace import new_run_folder, remove_folder, shared_root


def landed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "work_pages")


def unpack_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per results element of every distinct JSON page, in arrival order."""
    return pg.unpack_pages(landed_pages(spark, tables_dir))


def quarantine_bad_pages(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Distinct pages whose body is not a readable result page, with the reason.

    The bad pages are written to a quarantine table under `root` (a fresh
    folder in the shared checkpoint folder by default); the readable ones are
    left for unpacking.
    """
    shared_root(spark)
    root = root.rstrip("/") if root else new_run_folder(spark, "quarantine")
    pg.quarantine_bad_pages(landed_pages(spark, tables_dir)).write.parquet(f"{root}/pages")
    return spark.read.parquet(f"{root}/pages")


def parse_page_works(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed results in the typed works shape, with a unique arrival-ordered seq."""
    return typed_works(landed_pages(spark, tables_dir))


def typed_works(pages: DataFrame) -> DataFrame:
    """All works of landed pages in the typed shape; the pages' bodies are read twice and shuffled once."""
    return pg.parse_page_works(pg.unpack_pages(pages), pg.page_counts(pages))


def page_summary(pages: DataFrame) -> DataFrame:
    """One row per distinct page: its readability, count and number of results."""
    # Repeated pages are removed after parsing, so that only small rows are shuffled; a hash stands for the body.
    env = pages if "reason" in pages.columns else pg.with_envelope(pages)
    readable = F.col("reason").isNull()
    rows = env.select(
        "request_id", "date_basis", "slice_date", "page_no", "cursor", "reason", "next_cursor",
        "fetched_at", F.xxhash64("body").alias("_body_hash"),
        F.when(readable, F.col("expected")).alias("expected"),
        F.when(readable, F.size("results")).cast("long").alias("n_readable"),
        F.when(F.col("results").isNotNull(), F.size("results")).alias("n_results"),
        readable.alias("readable"))
    return rows.distinct().drop("fetched_at", "_body_hash")


def _slices(pages: DataFrame) -> DataFrame:
    s = page_summary(pages)
    last_readable = F.max_by(F.col("expected"), F.when(F.col("readable"), F.col("page_no")))
    return s.groupBy("request_id", "slice_date").agg(
        F.first("date_basis").alias("date_basis"),
        F.count(F.lit(1)).alias("pages"),
        F.count_if(~F.col("readable")).alias("bad_pages"),
        F.coalesce(F.sum("n_readable"), F.lit(0)).cast("long").alias("retrieved"),
        last_readable.alias("expected"))


def audit_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scan day slice: pages landed, unreadable pages, promised and retrieved works."""
    s = _slices(landed_pages(spark, tables_dir))
    return s.select("request_id", "date_basis", "slice_date", "pages", "bad_pages", "retrieved", "expected",
                    (F.col("expected") - F.col("retrieved")).alias("shortfall"))


def completeness(pages: DataFrame, requests: DataFrame, pct: float = 0.1) -> DataFrame:
    """Per request: works promised and retrieved, the allowed shortfall and a verdict.

    The verdict is `skipped` when a positive work limit was reached, `fail`
    when the shortfall exceeds floor(pct% of expected), else `pass`.
    """
    per_request = _slices(pages).groupBy("request_id").agg(
        F.coalesce(F.sum("expected"), F.lit(0)).cast("long").alias("expected"),
        F.sum("retrieved").cast("long").alias("retrieved"))
    allowed = F.floor(F.lit(float(pct)) / F.lit(100.0) * F.col("expected").cast("double")).cast("long")
    df = per_request.join(requests.select("request_id", "work_limit"), "request_id", "left")
    limit_reached = (F.col("work_limit") > 0) & (F.col("retrieved") >= F.col("work_limit"))
    verdict = (F.when(limit_reached, F.lit("skipped"))
               .when(F.col("expected") - F.col("retrieved") > F.col("allowed"), F.lit("fail"))
               .otherwise(F.lit("pass")))
    return (df.withColumn("allowed", allowed).withColumn("verdict", verdict)
              .select("request_id", "expected", "retrieved", "allowed", "verdict"))


def audit_completeness(spark: SparkSession, tables_dir: str, pct: float = 0.1) -> DataFrame:
    """Pass or fail each scan: retrieved works against upstream's promise, within pct %."""
    return completeness(landed_pages(spark, tables_dir), read_table(spark, tables_dir, "refresh_requests"), pct)


def track_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative works retrieved against upstream's total after each page of a slice."""
    s = page_summary(landed_pages(spark, tables_dir))
    upto = Window.partitionBy("request_id", "slice_date").orderBy("page_no")
    retrieved = F.coalesce(F.sum("n_readable").over(upto), F.lit(0)).cast("long")
    total = F.col("expected")
    return s.select("request_id", "slice_date", "page_no", retrieved.alias("retrieved"), total.alias("total"),
                    F.when(total != 0, retrieved.cast("double") / total.cast("double")).alias("fraction"))


def within_limits(numbered: DataFrame, requests: DataFrame) -> DataFrame:
    """The numbered works (request_id, arrival_no) within their request's work limit: null means all, none if it isn't above 0."""
    numbered = numbered.join(requests.select("request_id", F.col("work_limit").alias("_limit")), "request_id", "left")
    return numbered.filter(F.col("_limit").isNull() | (F.col("arrival_no") <= F.col("_limit"))).drop("_limit")


def limit_works(spark: SparkSession, tables_dir: str, request_id: int | None = None,
                limit: int | None = None) -> DataFrame:
    """The first N raw works of each scan (its work limit by default), in arrival order.

    With request_id set, only that request is read; `limit` (if given) replaces the stored limits and must not be negative.
    """
    if limit is not None and limit < 0:
        raise ValueError("limit must not be negative")
    pages = landed_pages(spark, tables_dir)
    if request_id is not None:
        pages = pages.filter(F.col("request_id") == F.lit(request_id))
    places = pg.arrival_places(pg.page_counts(pages))
    if limit is not None:
        return places.filter(F.col("arrival_no") <= F.lit(limit))
    return within_limits(places, read_table(spark, tables_dir, "refresh_requests"))


# Declared members of a work record and the JSON types they accept.
STRING_FIELDS = ("doi", "title", "display_name", "language", "type", "type_crossref", "cited_by_api_url")
INTEGER_FIELDS = ("publication_year", "cited_by_count", "countries_distinct_count",
                  "institutions_distinct_count", "locations_count", "referenced_works_count")
BOOLEAN_FIELDS = ("has_fulltext", "is_retracted", "is_paratext", "is_xpac")
OBJECT_FIELDS = ("ids", "biblio", "primary_location", "open_access", "apc_list", "apc_paid",
                 "citation_normalized_percentile", "primary_topic", "best_oa_location",
                 "abstract_inverted_index")
ARRAY_FIELDS = ("indexed_in", "authorships", "corresponding_author_ids", "corresponding_institution_ids",
                "topics", "keywords", "concepts", "mesh", "locations", "sustainable_development_goals",
                "grants", "datasets", "versions", "referenced_works", "related_works", "counts_by_year")
DECLARED_FIELDS = (*STRING_FIELDS, *INTEGER_FIELDS, "fwci", *BOOLEAN_FIELDS, "publication_date", "updated_date",
                   *OBJECT_FIELDS, *ARRAY_FIELDS)


REQUIRED_FIELDS = ("id", "created_date")


def violations(unpacked: DataFrame) -> DataFrame:
    """One row per schema violation of each unpacked work.

    A work's members are exploded into (field, value) rows, those that it must have but lacks among them, so each check
    is a small expression on one member.
    """
    keys = ["request_id", "slice_date", "page_no", "position"]
    df = bind_once(unpacked.select(*keys, "work"), _m=F.try_variant_get(F.try_parse_json("work"), "$", "map<string,variant>"))
    none = F.lit(None).cast("variant").alias("value")
    lacking = F.array_compact(F.array(*[
        F.when(~F.coalesce(F.map_contains_key("_m", name), F.lit(False)), F.struct(F.lit(name).alias("key"), none))
        for name in REQUIRED_FIELDS]))
    entries = F.concat(F.coalesce(F.map_entries("_m"), F.array().cast("array<struct<key:string,value:variant>>")), lacking)
    # Outer form: a plain one would push an inferred non-empty filter below the parse and parse every record twice.
    members = df.select(*keys, F.inline_outer(entries).alias("field", "_value")).filter(F.col("field").isin(*REQUIRED_FIELDS, *DECLARED_FIELDS))
    kind = json_kind_of(F.col("_value"))
    text = F.when(kind == "string", F.variant_get(F.col("_value"), "$", "string"))
    field = F.col("field")
    ok = (
        F.when(field == "id", kind == "string")
        .when(field.isin("created_date", "publication_date"), conversion_date(text).isNotNull())
        .when(field == "updated_date", updated_at(text).isNotNull())
        .when(field.isin(*STRING_FIELDS), kind == "string")
        .when(field.isin(*INTEGER_FIELDS), (kind == "integer") | text.rlike(r"\A[0-9]+\z"))
        .when(field == "fwci", kind.isin("integer", "number"))
        .when(field.isin(*BOOLEAN_FIELDS), kind == "boolean")
        .when(field.isin(*OBJECT_FIELDS), kind == "object")
        .otherwise(kind == "array")
    )
    problem = (F.when(kind.isin("null", "missing"), F.when(field.isin(*REQUIRED_FIELDS), F.lit("missing")))
               .when(~F.coalesce(ok, F.lit(False)), F.lit("wrong_type")))
    return members.select(*keys, "field", problem.alias("problem")).filter(F.col("problem").isNotNull())


def validate_works(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every violation of the declared work schema in the landed results."""
    return violations(pg.unpack_pages(landed_pages(spark, tables_dir)))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Works landed in a created-day slice later than their own created date."""
    works = typed_works(landed_pages(spark, tables_dir))
    created = conversion_date(F.col("created_date"))
    df = works.filter(F.col("date_basis") == "created").withColumn("created_on", created)
    return (df.filter(F.col("created_on") < F.col("slice_date"))
              .select("request_id", "slice_date", "page_no", "position", "created_on",
                      F.datediff("slice_date", "created_on").alias("days_late")))


def scan_work_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pages reached by following each slice's cursor chain from its first page."""
    shared_root(spark)
    s = page_summary(landed_pages(spark, tables_dir)).withColumn(
        "follows", F.coalesce(F.col("reason") != "unparsable", F.lit(True))).checkpoint()
    pos = chain_positions(s)
    chain = s.join(pos, pg.PAGE_KEY)
    last = Window.partitionBy("request_id", "slice_date")
    ended = F.max_by(F.col("follows") & F.col("next_cursor").isNull(), F.col("pos")).over(last)
    return chain.select(
        "request_id", "slice_date", "page_no", (F.col("pos") + 1).cast("int").alias("chain_no"),
        F.when(F.col("reason").isNull() | (F.col("reason") == "bad_envelope"), F.col("n_results"))
         .cast("int").alias("n_results"),
        "next_cursor", ended.alias("complete"))


def _with_work_id(df: DataFrame) -> DataFrame:
    w = strip_url(F.col("ids").getField("catalog"))
    return df.withColumn("work_id", F.when(is_work_id(w), w))


def merge_candidates(works: DataFrame, page_works: DataFrame) -> DataFrame:
    """Snapshot and page rows in one works-shaped table, with origin keys and updated_at."""
    keys = (("request_id", "bigint"), ("slice_date", "date"), ("page_no", "bigint"), ("position", "int"))
    snap = _with_work_id(works).select(
        "work_id", F.lit("snapshot").alias("origin"), "seq",
        *[F.lit(None).cast(t).alias(c) for c, t in keys], *pg.WORK_COLUMNS)
    page = _with_work_id(page_works).select(
        "work_id", F.lit("page").alias("origin"), F.lit(None).cast("bigint").alias("seq"),
        *[c for c, _ in keys], *pg.WORK_COLUMNS)
    return snap.unionByName(page).withColumn("updated_at", updated_at(F.col("updated_date")))


#: What decides between candidates of one work and time: a page before the snapshot, then the later arrival.
ARRIVAL = ["from_page", "seq", "request_id", "slice_date", "page_no", "position"]


def write_candidates(spark: SparkSession, tables_dir: str, path: str, **more: Column) -> DataFrame:
    """Write all snapshot and page records once and read them back, each numbered as `candidate`, with the `more` columns.

    The number stands for the record, so that choosing among candidates moves no whole records.
    """
    page_works = typed_works(landed_pages(spark, tables_dir))
    candidates = merge_candidates(read_table(spark, tables_dir, "works"), page_works)
    candidates.withColumns({**more, "candidate": F.monotonically_increasing_id()}).write.parquet(path)
    return spark.read.parquet(path).withColumn("from_page", F.col("origin") == "page")


MERGE_KEYS = ["work_id", "origin", "seq", "request_id", "slice_date", "page_no", "position", "updated_at"]


def merge_work_updates(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Upsert the works snapshot with newer versions from landed pages.

    Writes the merged snapshot (whole records, one per work id) and, aside,
    the candidates without a valid work id, under `root` (a fresh folder in
    the shared checkpoint folder by default); returns the winner of each id.
    """
    shared_root(spark)
    root = root.rstrip("/") if root else new_run_folder(spark, "snapshot")
    candidates = write_candidates(spark, tables_dir, f"{root}/candidates")
    # The greatest updated_at wins; null is less than any time.
    latest = candidates.where("work_id IS NOT NULL").groupBy("work_id").agg(F.max(F.struct("updated_at", *ARRIVAL, "candidate")).alias("_w"))
    records = candidates.drop("from_page")
    records.where("work_id IS NULL").drop("candidate").write.parquet(f"{root}/without_work_id")
    records.join(latest.select("_w.candidate"), "candidate", "left_semi").drop("candidate").write.parquet(f"{root}/merged")
    remove_folder(spark, f"{root}/candidates")
    return spark.read.parquet(f"{root}/merged").select(*MERGE_KEYS)
