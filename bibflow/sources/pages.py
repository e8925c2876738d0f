"""Landed result pages: envelopes, quarantine, unpacking and typed works.

A landed page is one response of a catalogue scan: `{"meta": {"count",
"next_cursor", ...}, "results": [work, ...]}`. Pages may be landed twice,
truncated or malformed. Everything here is a narrow projection over the pages
table except the de-duplication of repeated page rows, which shuffles once on
the page key, and the pages' sizes, which are counted in a pass of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bibflow.functions.json import json_boolean, json_integer, json_string, json_text
from bibflow.operators.bind import bind_once
from bibflow.workspace import shared_root

PAGE_KEY = ["request_id", "slice_date", "page_no"]
ARRIVAL_ORDER = ["request_id", "slice_date", "page_no", "position"]

# The result envelope. Results are declared as text so each element keeps its
# own JSON text (and its abstract index keeps its key order).
ENVELOPE_SCHEMA = (
    "meta struct<count: bigint, next_cursor: string>, results array<string>, "
    "_corrupt_record string"
)

# Nested members of a work read straight from its JSON text. Venue, locations
# and topics stay JSON text; the abstract index keeps entry order and repeats.
WORK_NESTED_SCHEMA = (
    "ids struct<catalog: string, doi: string, mag: string, pmid: string, pmcid: string>, "
    "biblio struct<volume: string, issue: string, first_page: string, last_page: string>, "
    "primary_location struct<source: string>, "
    "locations array<string>, topics array<string>, "
    "referenced_works array<string>, related_works array<string>, "
    "abstract_inverted_index map<string, array<int>>"
)

WORK_COLUMNS = [
    "id", "doi", "title", "ids", "publication_year", "publication_date", "created_date",
    "updated_date", "cited_by_count", "is_retracted", "is_xpac", "biblio", "primary_location",
    "authorships", "locations", "topics", "referenced_works", "related_works",
    "abstract_inverted_index", "abstract",
]


def distinct_pages(pages: DataFrame) -> DataFrame:
    """Count identical landed page rows once.

    A hash aggregate over whole rows: pages landed twice are identical, and
    grouping on the full row avoids sorting page bodies, which a keyed
    de-duplication (first value per key) would do.
    """
    return pages.distinct()


def with_envelope(pages: DataFrame) -> DataFrame:
    """Parse each body's envelope and classify it.

    Adds `expected` (meta.count when an integer), `next_cursor`, `results`
    (element JSON texts) and `reason`: null for a readable page, `unparsable`
    when the body is not JSON, `bad_envelope` when it is JSON without an
    object meta holding an integer count or without an array of results.
    """
    env = F.from_json("body", ENVELOPE_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt_record"})
    df = bind_once(pages, _env=env)
    suspicious = F.col("_env").isNull() | F.col("_env._corrupt_record").isNotNull()
    # Only suspicious bodies are parsed a second time, to tell bad JSON from a bad envelope.
    reason = (
        F.when(suspicious & F.try_parse_json("body").isNull(), F.lit("unparsable"))
        .when(F.col("_env.meta.count").isNull() | F.col("_env.results").isNull(), F.lit("bad_envelope"))
    )
    return (df.withColumn("reason", reason)
              .withColumn("expected", F.col("_env.meta.count"))
              .withColumn("next_cursor", F.col("_env.meta.next_cursor"))
              .withColumn("results", F.when(F.col("reason").isNull() | (F.col("reason") == "bad_envelope"), F.col("_env.results")))
              .drop("_env"))


def landed(pages: DataFrame) -> DataFrame:
    """Distinct pages with their parsed envelope (see with_envelope).

    Accepts raw landed pages or an earlier result of this function (for
    example a checkpoint of it), which is returned unchanged, so a run can
    parse its pages once and hand the result to every step.
    """
    if "reason" in pages.columns and "results" in pages.columns:
        return pages
    return with_envelope(distinct_pages(pages))


def quarantine_bad_pages(pages: DataFrame) -> DataFrame:
    """Distinct landed pages whose body is not a readable result page, with the reason.

    Repeated pages are removed after parsing: a hash stands for the body, so that no body is shuffled.
    """
    env = pages if "reason" in pages.columns else with_envelope(pages)
    bad = env.filter(F.col("reason").isNotNull()).select(
        *PAGE_KEY, "date_basis", "cursor", F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"), "reason",
        F.length("body").alias("body_length"), F.xxhash64("body").alias("_body_hash"))
    return bad.distinct().select(*PAGE_KEY, "fetched_at", "reason", "body_length")


def unpack_pages(pages: DataFrame) -> DataFrame:
    """One row per results element of every distinct page whose body is JSON.

    Keeps the count the page reported (`expected`) and the element as JSON text.
    """
    env = landed(pages).filter(F.col("results").isNotNull())
    # Outer form, then a filter: a plain posexplode would infer a non-empty
    # filter on `results` and push it below the envelope parse.
    rows = env.select(
        "request_id", "date_basis", "slice_date", "page_no", "expected",
        F.posexplode_outer("results").alias("position", "work")).filter(F.col("position").isNotNull())
    return rows.select(
        "request_id", "date_basis", "slice_date", "page_no",
        F.col("position").cast("int").alias("position"), "expected", "work",
        json_string(F.try_parse_json("work"), "$.id").alias("work_id"))


def page_counts(pages: DataFrame) -> DataFrame:
    """The number of results, `_n`, of each landed page that has any.

    Counted in one pass, which shuffles no bodies, and kept as a checkpoint: the numbering of works reads it several times.
    """
    shared_root(pages.sparkSession)
    env = pages if "reason" in pages.columns else with_envelope(pages)
    counts = env.select(*PAGE_KEY, F.when(F.col("results").isNotNull(), F.size("results")).cast("long").alias("_size"))
    return counts.groupBy(*PAGE_KEY).agg(F.max("_size").alias("_n")).where("_n > 0").checkpoint()


def _page_starts(per_page: DataFrame) -> DataFrame:
    """Per page, how many works its request holds before it (`_start`), and how many earlier requests hold (`_before`)."""
    in_slice = Window.partitionBy("request_id", "slice_date").orderBy("page_no")
    per_page = per_page.withColumn("_page_start", F.sum("_n").over(in_slice) - F.col("_n"))
    per_slice = per_page.groupBy("request_id", "slice_date").agg(F.sum("_n").alias("_slice_n"))
    in_request = Window.partitionBy("request_id").orderBy("slice_date")
    per_slice = per_slice.withColumn("_slice_start", F.sum("_slice_n").over(in_request) - F.col("_slice_n"))
    # One row per request: the only table that a single task sorts.
    per_request = per_slice.groupBy("request_id").agg(F.sum("_slice_n").alias("_request_n"))
    per_request = per_request.withColumn(
        "_before", F.sum("_request_n").over(Window.orderBy("request_id")) - F.col("_request_n")).drop("_request_n")
    return (per_page.join(per_slice, ["request_id", "slice_date"]).join(per_request, "request_id")
            .select(*PAGE_KEY, (F.col("_slice_start") + F.col("_page_start")).alias("_start"), "_before", "_n"))


def arrival_places(counts: DataFrame) -> DataFrame:
    """The place of every landed work, numbered 1, 2, ... in arrival order within each request, from the `page_counts` alone.

    Arrival order is (request_id, slice_date, page_no, position). The running counts are taken over the page-level table (one row per
    page, no bodies), first within each day slice and then across the slices of a request, so no window ever holds the works themselves.
    """
    position = F.explode(F.sequence(F.lit(0), F.col("_n").cast("int") - 1)).alias("position")
    return _page_starts(counts).select(*PAGE_KEY, "_start", position).select(
        *PAGE_KEY, "position", (F.col("_start") + F.col("position") + 1).alias("arrival_no"))


def arrival_numbers(unpacked: DataFrame, counts: DataFrame) -> DataFrame:
    """Unpacked works with their number in arrival order (see `arrival_places`)."""
    return (unpacked.join(_page_starts(counts).drop("_before", "_n"), PAGE_KEY)
            .withColumn("arrival_no", F.col("_start") + F.col("position") + 1)
            .drop("_start"))


def _typed_members(v: Column) -> list[Column]:
    return [
        json_string(v, "$.id").alias("id"),
        json_string(v, "$.doi").alias("doi"),
        json_string(v, "$.title").alias("title"),
        json_integer(v, "$.publication_year").alias("publication_year"),
        json_string(v, "$.publication_date").alias("publication_date"),
        json_string(v, "$.created_date").alias("created_date"),
        json_string(v, "$.updated_date").alias("updated_date"),
        json_integer(v, "$.cited_by_count").alias("cited_by_count"),
        json_boolean(v, "$.is_retracted").alias("is_retracted"),
        json_boolean(v, "$.is_xpac").alias("is_xpac"),
        json_string(v, "$.abstract").alias("abstract"),
    ]


def _string_or_null(c: Column, v: Column, path: str) -> Column:
    # A nested text member that is not a JSON string reads as null.
    return F.when(F.schema_of_variant(F.variant_get(v, path, "variant")) == "STRING", c)


def _strings(v: Column, path: str) -> Column:
    # Elements that are not JSON strings read as null, and so does a member that is not an array.
    elements = F.when(F.schema_of_variant(F.variant_get(v, path, "variant")).startswith("ARRAY"),
                      F.try_variant_get(v, path, "array<variant>"))
    return F.transform(elements, lambda x: F.when(F.schema_of_variant(x) == "STRING", x.cast("string")))


def _authorships(v: Column) -> Column:
    # Every member is read by its own type; an author or authorship that is not an object reads as null.
    is_object = lambda x: F.schema_of_variant(x).startswith("OBJECT")
    author = lambda x: F.when(is_object(F.variant_get(x, "$.author", "variant")), F.struct(
        json_string(x, "$.author.display_name").alias("display_name"), json_string(x, "$.author.orcid").alias("orcid")))
    authorship = lambda x: F.when(is_object(x), F.struct(json_string(x, "$.author_position").alias("author_position"), author(x).alias("author")))
    return F.transform(F.try_variant_get(v, "$.authorships", "array<variant>"), authorship)


def parse_page_works(unpacked: DataFrame, counts: DataFrame) -> DataFrame:
    """Read unpacked page results into the typed works shape.

    A member of the wrong JSON type reads as null and is never coerced.
    `seq` numbers the works in arrival order over all requests, by the pages' `page_counts`; pages may hold
    any number of works.
    """
    nested = F.from_json("work", WORK_NESTED_SCHEMA)
    v = F.col("_v")
    df = bind_once(unpacked, _v=F.try_parse_json("work"), _n=nested)
    ids = F.col("_n.ids")
    ids_typed = F.when(F.schema_of_variant(F.variant_get(v, "$.ids", "variant")).startswith("OBJECT"), F.struct(
        *[_string_or_null(ids.getField(m), v, f"$.ids.{m}").alias(m) for m in ("catalog", "doi", "mag", "pmid", "pmcid")]))
    biblio = F.when(F.schema_of_variant(F.variant_get(v, "$.biblio", "variant")).startswith("OBJECT"), F.struct(
        *[_string_or_null(F.col(f"_n.biblio.{m}"), v, f"$.biblio.{m}").alias(m) for m in ("volume", "issue", "first_page", "last_page")]))
    source = json_text(v, "$.primary_location.source")
    primary = F.when(F.schema_of_variant(F.variant_get(v, "$.primary_location", "variant")).startswith("OBJECT"),
                     F.struct(source.alias("source")))
    typed = df.select(
        "request_id", "date_basis", "slice_date", "page_no", "position", "expected",
        *[c for c in unpacked.columns if c == "arrival_no"],
        *_typed_members(v),
        ids_typed.alias("ids"),
        biblio.alias("biblio"),
        primary.alias("primary_location"),
        _authorships(v).alias("authorships"),
        F.col("_n.locations").alias("locations"),
        F.col("_n.topics").alias("topics"),
        _strings(v, "$.referenced_works").alias("referenced_works"),
        _strings(v, "$.related_works").alias("related_works"),
        F.col("_n.abstract_inverted_index").alias("abstract_inverted_index"),
    )
    typed = (typed.join(_page_starts(counts), PAGE_KEY)
             .withColumn("seq", F.col("_before") + F.col("_start") + F.col("position") + 1))
    return typed.select(
        "request_id", "date_basis", "slice_date", "page_no", "position", "expected",
        *[c for c in typed.columns if c == "arrival_no"], "seq", *WORK_COLUMNS)
