"""Work -> reference conversion: visibility, identifiers, enhancements, JSON lines.

The whole conversion is one projection per row, built from the columns of
`with_identity` and `with_records`; the plan has no exchange and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibflow.operators.identity import identifiers_column, with_identity
from bibflow.operators.records import with_records

CONVERTIBLE = ("ok", "repaired")

# Every field an enhancement's content can hold; a content struct sets the
# fields of its own type and leaves the rest null, which JSON output omits.
CONTENT_FIELDS = [
    ("enhancement_type", "string"),
    ("authorship", "array<struct<display_name: string, orcid: string, position: string>>"),
    ("cited_by_count", "bigint"),
    ("created_date", "date"),
    ("updated_date", "date"),
    ("publication_date", "date"),
    ("publication_year", "bigint"),
    ("publisher", "string"),
    ("title", "string"),
    ("pagination", "struct<volume: string, issue: string, first_page: string, last_page: string>"),
    ("publication_venue", "struct<display_name: string, venue_type: string, issn: array<string>, "
                          "issn_l: string, host_organization_name: string>"),
    ("process", "string"),
    ("abstract", "string"),
    ("locations", "array<struct<is_oa: boolean, version: string, landing_page_url: string, "
                  "pdf_url: string, license: string, extra: variant>>"),
    ("annotations", "array<struct<scheme: string, label: string, value: boolean, data: variant>>"),
    ("associated_reference_ids", "array<struct<identifier: string, identifier_type: string>>"),
    ("association_type", "string"),
]


def _content(**fields: Column) -> Column:
    return F.struct(*[
        (fields[name] if name in fields else F.lit(None)).cast(kind).alias(name)
        for name, kind in CONTENT_FIELDS])


def visibility_columns(honor_retractions: bool) -> tuple[Column, Column]:
    """(visibility, enhancement_visibility): hidden/restricted for honoured retractions."""
    if not honor_retractions:
        return F.lit("public"), F.lit("public")
    retracted = F.col("is_retracted") == F.lit(True)
    return (F.when(retracted, "hidden").otherwise("public"),
            F.when(retracted, "restricted").otherwise("public"))


def enhancement_kinds() -> Column:
    """(enhancement_type, association_type) of each enhancement, in fixed order."""
    def kind(t: str, a: str | None = None) -> Column:
        return F.struct(F.lit(t).alias("enhancement_type"), F.lit(a).cast("string").alias("association_type"))
    return F.array_compact(F.array(
        kind("bibliographic"),
        F.when(F.col("abstract_text").isNotNull(), kind("abstract")),
        F.when(F.size("locations_clean") > 0, kind("location")),
        F.when(F.size("annotations") > 0, kind("annotation")),
        F.when(F.size("related_ids") > 0, kind("reference_association", "is_similar_to")),
        F.when(F.size("cited_ids") > 0, kind("reference_association", "cites")),
    ))


def prepare(works: DataFrame, data_source: str = "catalog", honor_retractions: bool = False) -> DataFrame:
    """All identity, status and enhancement columns for each works row."""
    df = with_records(with_identity(works), data_source)
    vis, enh_vis = visibility_columns(honor_retractions)
    return df.select("*", vis.alias("visibility"), enh_vis.alias("enhancement_visibility"),
                     enhancement_kinds().alias("enhancement_kinds"))


def convertible(df: DataFrame) -> DataFrame:
    return df.filter(F.col("status").isin(*CONVERTIBLE))


def reference_identifiers() -> Column:
    """Identifiers of a reference; a repaired record has its invalid DOI cleared."""
    return identifiers_column(include_doi=F.col("status") != F.lit("repaired"))


def _links(name: str) -> Column:
    return F.transform(F.col(name), lambda x: F.struct(
        x.alias("identifier"), F.lit("catalog").alias("identifier_type")))


def drop_null_members(line: Column) -> Column:
    """Compact JSON text without the members whose value is null, at every level.

    Both patterns consume whole strings, so text inside a string is never taken for a member.
    """
    string = r'"(?:[^"\\]++|\\.)*+"'
    without = F.regexp_replace(line, rf"{string}:null(?=[,}}]),?|({string})", "$1")
    return F.regexp_replace(without, rf",(?=\}})|({string})", "$1")


def json_line(source: str, robot_version: str | None) -> Column:
    """One compact JSON object per reference; null fields are omitted."""
    def envelope(content: Column) -> Column:
        return F.struct(F.lit(source).alias("source"), F.col("enhancement_visibility").alias("visibility"),
                        F.lit(robot_version).cast("string").alias("robot_version"), content.alias("content"))

    authors = F.when(F.size("authors") > 0, F.col("authors"))
    bibliographic = _content(
        enhancement_type=F.lit("bibliographic"), authorship=authors,
        cited_by_count=F.col("cited_by_count"), created_date=F.col("created_on"),
        updated_date=F.col("updated_on"), publication_date=F.col("publication_on"),
        publication_year=F.col("publication_year"), publisher=F.col("publisher"),
        title=F.col("title"), pagination=F.col("pagination"), publication_venue=F.col("venue"))
    abstract = _content(enhancement_type=F.lit("abstract"), process=F.col("abstract_process"),
                        abstract=F.col("abstract_text"))
    locations = _content(enhancement_type=F.lit("location"), locations=F.transform(
        "locations_clean", lambda l: F.struct(
            l.getField("is_oa").alias("is_oa"), l.getField("version").alias("version"),
            l.getField("landing_page_url").alias("landing_page_url"), l.getField("pdf_url").alias("pdf_url"),
            l.getField("license").alias("license"), F.try_parse_json(l.getField("extra")).alias("extra"))))
    annotations = _content(enhancement_type=F.lit("annotation"), annotations=F.transform(
        "annotations", lambda a: F.struct(
            a.getField("scheme").alias("scheme"), a.getField("label").alias("label"),
            a.getField("value").alias("value"), F.try_parse_json(a.getField("data")).alias("data"))))
    related = _content(enhancement_type=F.lit("reference_association"),
                       associated_reference_ids=_links("related_ids"), association_type=F.lit("is_similar_to"))
    cited = _content(enhancement_type=F.lit("reference_association"),
                     associated_reference_ids=_links("cited_ids"), association_type=F.lit("cites"))
    enhancements = F.array_compact(F.array(
        envelope(bibliographic),
        F.when(F.col("abstract_text").isNotNull(), envelope(abstract)),
        F.when(F.size("locations_clean") > 0, envelope(locations)),
        F.when(F.size("annotations") > 0, envelope(annotations)),
        F.when(F.size("related_ids") > 0, envelope(related)),
        F.when(F.size("cited_ids") > 0, envelope(cited)),
    ))
    identifiers = F.transform(reference_identifiers(), lambda i: F.struct(
        F.when(i.getField("identifier_type") == "pm_id", F.parse_json(i.getField("identifier")))
         .otherwise(i.getField("identifier").cast("variant")).alias("identifier"),
        i.getField("identifier_type").alias("identifier_type"),
        i.getField("other_identifier_name").alias("other_identifier_name")))
    return drop_null_members(F.to_json(F.struct(
        F.col("visibility").alias("visibility"), identifiers.alias("identifiers"), enhancements.alias("enhancements"))))
