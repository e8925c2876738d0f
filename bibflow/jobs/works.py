"""Jobs over the works table: cleaning, record building, conversion and status.

Each job reads `<tables_dir>/works.parquet`, so Catalyst prunes the scan to
the columns the job uses. None of them shuffles except the grouped reports
(status_by_day, duplicate_works, enhancement_counts), which aggregate
map-side before their single exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibflow.functions.dates import conversion_date, is_bad_conversion_date, updated_at, updated_on
from bibflow.functions.text import parse_int64, scrub, strip_url
from bibflow.operators import convert as cv
from bibflow.operators.identity import identifiers_column, with_identity
from bibflow.operators.records import (
    annotations_column, authors_column, links_column, locations_column, pagination_column,
    rebuild_abstract, with_venue,
)
from bibflow.sources.tables import profile, read_table


def array_length(c) -> F.Column:
    """Elements of an array, 0 for a null array (also where size(null) is -1)."""
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c)).cast("int")


def works(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "works")


def _positions(df: DataFrame, keep: list[str], array_col: str, names: tuple[str, str]) -> DataFrame:
    """posexplode of a computed array, one row per element.

    The outer form is used on purpose: for a plain explode the optimizer
    infers a `size(array) > 0` filter and pushes it below the projection that
    builds the array, which then builds every array twice. Rows of empty
    arrays are dropped after the generator instead.
    """
    rows = df.select(*keep, F.posexplode_outer(array_col).alias(*names))
    return rows.filter(F.col(names[0]).isNotNull())


def _exploded(df: DataFrame, array_col: str, fields: list[str]) -> DataFrame:
    """One row per element with a 1-based ordinal."""
    rows = _positions(df, ["seq"], array_col, ("_pos", "_e"))
    return rows.select("seq", (F.col("_pos") + 1).cast("int").alias("ordinal"),
                       *[F.col("_e").getField(f).alias(f) for f in fields])


# ---- cleaning ---------------------------------------------------------------

def scrub_placeholders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null placeholder values in the free-text columns of every work row."""
    b = F.col("biblio")
    return works(spark, tables_dir).select(
        "seq", scrub(F.col("title")).alias("title"),
        *[scrub(b.getField(f)).alias(f) for f in ("volume", "issue", "first_page", "last_page")],
        scrub(F.col("abstract")).alias("abstract"))


def strip_id_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work-id and PubMed-id URLs reduced to their last path segment."""
    ids = F.col("ids")
    return works(spark, tables_dir).select(
        "seq", strip_url(ids.getField("catalog")).alias("work_id_text"),
        strip_url(ids.getField("pmid")).alias("pmid_text"))


def parse_pubmed_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each work's PubMed id as a 64-bit integer, null when it does not parse."""
    return works(spark, tables_dir).select(
        "seq", parse_int64(strip_url(F.col("ids").getField("pmid"))).alias("pubmed_id"))


def normalize_dois(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DOIs without the resolver prefix, classed absent, valid or invalid."""
    df = with_identity(works(spark, tables_dir))
    return df.select("seq", F.col("doi_valid").alias("doi"), "doi_class", "raw_doi")


def derive_updated_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar date written in each work's updated datetime text."""
    return works(spark, tables_dir).select("seq", updated_on(F.col("updated_date")).alias("updated_on"))


def classify_venues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each work's venue source type mapped onto the five venue types or other."""
    from bibflow.functions.venues import venue_type
    df = with_venue(works(spark, tables_dir))
    return df.select("seq", "source_type", venue_type(F.col("source_type")).alias("venue_type"))


def rebuild_abstracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each work's inverted abstract index turned back into text."""
    df = rebuild_abstract(works(spark, tables_dir), "abstract_inverted_index", "abstract")
    return df.select("seq", "abstract")


def check_work_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Created or publication dates that would make a record fatal."""
    df = works(spark, tables_dir)
    checks = F.array_compact(F.array(*[
        F.when(is_bad_conversion_date(F.col(c)), F.struct(F.lit(c).alias("field"), F.col(c).alias("value")))
        for c in ("created_date", "publication_date")]))
    return df.select("seq", F.inline_outer(checks)).filter(F.col("field").isNotNull())


def filter_date_window(spark: SparkSession, tables_dir: str, start: str = "2024-03-01",
                       stop: str = "2024-03-31", basis: str = "created") -> DataFrame:
    """Works created (or updated) within the inclusive window [start, stop]."""
    if basis not in ("created", "updated"):
        raise ValueError("basis must be 'created' or 'updated'")
    df = works(spark, tables_dir)
    day = conversion_date(F.col("created_date")) if basis == "created" else updated_on(F.col("updated_date"))
    return (df.select("seq", day.alias("work_date"))
              .filter(F.col("work_date").between(F.lit(start).cast("date"), F.lit(stop).cast("date"))))


def require_identifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each work has a usable work id, DOI or PubMed id."""
    return with_identity(works(spark, tables_dir)).select("seq", F.col("has_identifier").alias("kept"))


# ---- record building --------------------------------------------------------

def extract_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifiers, venue host, pagination and list sizes flattened null-safely."""
    from bibflow.functions.json import json_string
    df = works(spark, tables_dir)
    ids, b = F.col("ids"), F.col("biblio")
    host = json_string(F.try_parse_json(F.col("primary_location").getField("source")), "$.host_organization_name")

    def n(c: str):
        return array_length(F.col(c))
    return df.select(
        "seq", strip_url(ids.getField("catalog")).alias("work_id"), ids.getField("doi").alias("raw_doi"),
        parse_int64(strip_url(ids.getField("pmid"))).alias("pubmed_id"),
        ids.getField("mag").alias("mag"), ids.getField("pmcid").alias("pmcid"),
        host.alias("host_organization_name"),
        *[b.getField(f).alias(f) for f in ("volume", "issue", "first_page", "last_page")],
        "is_xpac", "is_retracted",
        n("authorships").alias("n_authorships"), n("locations").alias("n_locations"),
        n("topics").alias("n_topics"), n("referenced_works").alias("n_referenced"),
        n("related_works").alias("n_related"))


def build_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed identifiers of each work whose work id is absent or well formed."""
    df = with_identity(works(spark, tables_dir)).filter("work_id_ok")
    df = df.select("seq", identifiers_column().alias("_ids"))
    return _exploded(df, "_ids", ["identifier", "identifier_type", "other_identifier_name"])


def build_authorships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors with a name and a known position, in author order."""
    df = works(spark, tables_dir).select("seq", authors_column().alias("_a"))
    return _exploded(df, "_a", ["display_name", "orcid", "position"])


def build_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned locations; malformed landing or PDF URLs drop their location."""
    df = works(spark, tables_dir).select("seq", locations_column().alias("_l"))
    return _exploded(df, "_l", ["is_oa", "version", "landing_page_url", "pdf_url", "license", "extra"])


def build_pagination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scrubbed volume, issue and pages for every work."""
    df = works(spark, tables_dir).select("seq", pagination_column().alias("_p"))
    return df.select("seq", "_p.*")


def build_venues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The publication venue of each work that has a non-empty venue object."""
    df = with_venue(works(spark, tables_dir)).filter(F.col("venue").isNotNull())
    return df.select("seq", "venue.*")


def build_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extra-catalogue flag and one true label per named topic."""
    df = works(spark, tables_dir).select("seq", annotations_column().alias("_a"))
    return _exploded(df, "_a", ["scheme", "label", "value", "data"])


def select_abstracts(spark: SparkSession, tables_dir: str, data_source: str = "catalog") -> DataFrame:
    """The abstract chosen by data source, tagged with its process."""
    df = works(spark, tables_dir)
    if data_source == "catalog":
        df, process = rebuild_abstract(df, "abstract_inverted_index", "_raw"), "uninverted"
    elif data_source == "solr-mirror":
        df, process = df.withColumn("_raw", F.col("abstract")), "other"
    else:
        raise ValueError(f"unknown data source {data_source!r}")
    df = df.select("seq", scrub(F.col("_raw")).alias("_text"))
    # Rows come from a zero-or-one element array rather than a filter, so the
    # optimizer cannot push a copy of the rebuilt text down into the scan.
    picked = F.array_compact(F.array(F.when(F.col("_text").isNotNull(), F.struct(
        F.lit(process).alias("process"), F.col("_text").alias("abstract")))))
    return df.select("seq", F.inline_outer(picked)).filter(F.col("process").isNotNull())


def _links(spark: SparkSession, tables_dir: str, column: str, association: str) -> DataFrame:
    df = works(spark, tables_dir).select("seq", links_column(column).alias("_l"))
    rows = _positions(df, ["seq"], "_l", ("_pos", "identifier"))
    return rows.select("seq", (F.col("_pos") + 1).cast("int").alias("ordinal"), "identifier",
                       F.lit("catalog").alias("identifier_type"), F.lit(association).alias("association_type"))


def build_related_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid related-work ids as the is_similar_to association."""
    return _links(spark, tables_dir, "related_works", "is_similar_to")


def build_citation_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid cited-work ids as the cites association."""
    return _links(spark, tables_dir, "referenced_works", "cites")


def build_bibliographic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title, counts, dates, publisher, venue presence and author count."""
    df = with_venue(works(spark, tables_dir))
    return df.select(
        "seq", "title", "cited_by_count",
        conversion_date(F.col("created_date")).alias("created_date"),
        updated_on(F.col("updated_date")).alias("updated_date"),
        conversion_date(F.col("publication_date")).alias("publication_date"),
        "publication_year", "publisher",
        F.col("venue").isNotNull().alias("has_venue"),
        array_length(authors_column()).alias("n_authors"))


def assign_visibility(spark: SparkSession, tables_dir: str, honor_retractions: bool = False) -> DataFrame:
    """Public, or hidden with restricted enhancements for honoured retractions."""
    vis, enh = cv.visibility_columns(honor_retractions)
    return works(spark, tables_dir).select("seq", vis.alias("visibility"), enh.alias("enhancement_visibility"))


# ---- conversion -------------------------------------------------------------

def repair_invalid_dois(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion status of every work: ok, repaired, dropped or fatal, with the reason."""
    return with_identity(works(spark, tables_dir)).select("seq", "status", "reason", "invalid_doi")


def _robot_version(spark: SparkSession, tables_dir: str) -> str:
    return profile(spark, tables_dir, "catalog")["processor_version"]


def assemble_references(spark: SparkSession, tables_dir: str, data_source: str = "catalog",
                        honor_retractions: bool = False) -> DataFrame:
    """Enhancements of each convertible work in fixed order, in their envelope."""
    version = _robot_version(spark, tables_dir)
    df = cv.convertible(cv.prepare(works(spark, tables_dir), data_source, honor_retractions))
    rows = _positions(df, ["seq", "enhancement_visibility"], "enhancement_kinds", ("_pos", "_k"))
    return rows.select(
        "seq", (F.col("_pos") + 1).cast("int").alias("ordinal"),
        F.col("_k.enhancement_type").alias("enhancement_type"),
        F.col("_k.association_type").alias("association_type"),
        F.lit(data_source).alias("source"), F.col("enhancement_visibility").alias("visibility"),
        F.lit(version).alias("robot_version"))


def _convert(spark: SparkSession, tables_dir: str, data_source: str, honor_retractions: bool) -> DataFrame:
    df = cv.convertible(cv.prepare(works(spark, tables_dir), data_source, honor_retractions))
    return df.select(
        "seq", "visibility", cv.reference_identifiers().alias("identifiers"),
        F.transform("enhancement_kinds", lambda k: k.getField("enhancement_type")).alias("enhancement_types"))


def convert_works(spark: SparkSession, tables_dir: str, honor_retractions: bool = False) -> DataFrame:
    """Every convertible work as a reference: visibility, identifiers, enhancement types."""
    return _convert(spark, tables_dir, "catalog", honor_retractions)


def convert_solr_works(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Works from the Solr mirror: plain-text abstracts, mirror as the source."""
    return _convert(spark, tables_dir, "solr-mirror", False)


def serialize_jsonl(spark: SparkSession, tables_dir: str, data_source: str = "catalog",
                    honor_retractions: bool = False) -> DataFrame:
    """One compact JSON line per converted reference."""
    version = _robot_version(spark, tables_dir)
    df = cv.convertible(cv.prepare(works(spark, tables_dir), data_source, honor_retractions))
    return df.select("seq", cv.json_line(data_source, version).alias("line"))


def _edges(spark: SparkSession, tables_dir: str, column: str, names: tuple[str, str]) -> DataFrame:
    df = cv.convertible(with_identity(works(spark, tables_dir))).filter(F.col("work_id").isNotNull())
    df = df.select("seq", "work_id", links_column(column).alias("_l"))
    rows = _positions(df, ["seq", "work_id"], "_l", ("_pos", "_to"))
    return rows.select("seq", F.col("work_id").alias(names[0]), (F.col("_pos") + 1).cast("int").alias("ordinal"),
                       F.col("_to").alias(names[1]))


def citation_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The citation graph: one row per valid cites link of each convertible work."""
    return _edges(spark, tables_dir, "referenced_works", ("citing_id", "cited_id"))


def similarity_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The related-works graph: one row per valid is_similar_to link."""
    return _edges(spark, tables_dir, "related_works", ("source_id", "target_id"))


# ---- reports ----------------------------------------------------------------

def summarize_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid-DOI and dropped counts, with the first five bad DOIs in seq order."""
    df = with_identity(works(spark, tables_dir)).filter(F.col("status").isin("repaired", "dropped"))
    example = F.when(F.col("invalid_doi").contains(": "), F.substring_index("invalid_doi", ": ", -1)) \
        .otherwise(F.col("invalid_doi"))
    # Top five by seq: each task keeps at most five rows, so memory stays bounded.
    first = (df.select("seq", example.alias("example")).orderBy("seq").limit(5)
               .agg(F.sort_array(F.collect_list(F.struct("seq", "example"))).alias("_ex"))
               .withColumn("_one", F.lit(1)))
    counts = (df.agg(F.count(F.lit(1)).alias("doi_errors"), F.count_if(F.col("status") == "dropped").alias("dropped"))
                .withColumn("_one", F.lit(1)))
    return counts.join(first, "_one").select(
        "doi_errors", "dropped",
        F.coalesce(F.transform("_ex", lambda x: x.getField("example")), F.array().cast("array<string>")).alias("examples"))


def status_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Works per created day and conversion status."""
    df = with_identity(works(spark, tables_dir))
    return (df.groupBy(conversion_date(F.col("created_date")).alias("created_on"), "status")
              .agg(F.count(F.lit(1)).alias("n")))


def duplicate_works(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work ids arriving more than once, with rows, versions and first/latest seq."""
    df = with_identity(works(spark, tables_dir)).filter(F.col("work_id").isNotNull())
    df = df.select("work_id", "seq", "updated_date", updated_at(F.col("updated_date")).alias("_at"))
    latest_key = F.struct(F.col("_at").isNotNull(), F.col("_at"), F.col("seq"))
    return (df.groupBy("work_id").agg(
                F.count(F.lit(1)).alias("n_rows"),
                (F.count_distinct("updated_date")
                 + F.max(F.col("updated_date").isNull().cast("int"))).cast("bigint").alias("n_versions"),
                F.min("seq").alias("first_seq"),
                F.max_by("seq", latest_key).alias("latest_seq"))
              .filter(F.col("n_rows") >= 2))


def enhancement_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many converted references carry each enhancement type.

    Counted as conditional sums in one aggregate over the converted works (a
    reference carries each type and association at most once), so no row is
    exploded and no distinct is shuffled; the six totals are then unpivoted.
    """
    df = cv.convertible(cv.prepare(works(spark, tables_dir)))
    kinds = [("bibliographic", None, F.lit(True)),
             ("abstract", None, F.col("abstract_text").isNotNull()),
             ("location", None, F.size("locations_clean") > 0),
             ("annotation", None, F.size("annotations") > 0),
             ("reference_association", "is_similar_to", F.size("related_ids") > 0),
             ("reference_association", "cites", F.size("cited_ids") > 0)]
    totals = df.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(f"_n{i}") for i, (_, _, c) in enumerate(kinds)])
    rows = F.array(*[F.struct(F.lit(t).alias("enhancement_type"), F.lit(a).cast("string").alias("association_type"),
                              F.col(f"_n{i}").alias("n_references")) for i, (t, a, _) in enumerate(kinds)])
    return totals.select(F.inline(rows)).filter(F.col("n_references") > 0)
