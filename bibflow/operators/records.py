"""Enhancement content of a reference, built as columns of the works table.

Every builder is a projection with higher-order array functions (`filter`,
`transform`), so a work's lists are cleaned inside its own row with no
explode-and-regroup shuffle, however long the lists are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibflow.functions.dates import conversion_date, updated_on
from bibflow.functions.json import json_object, json_string
from bibflow.operators.bind import bind_once
from bibflow.functions.text import is_placeholder, is_work_id, scrub, strip_url
from bibflow.functions.venues import venue_type

# Author positions a kept authorship must have (case-sensitive).
AUTHOR_POSITIONS = ("first", "middle", "last")

# A well-formed location URL: http or https in any case, `://`, a host without
# white space or `/ ? # [ ]`, then optionally one of `/ ? #` and any rest.
LOCATION_URL = r"(?isU)\Ahttps?://[^\s/?#\[\]]+([/?#].*)?\z"

# Annotation schemes: the extra-catalogue flag and topic labels.
XPAC_SCHEME = "catalog"
TOPIC_SCHEME = "catalog:topic"

DATA_SOURCES = {"catalog": "uninverted", "solr-mirror": "other"}


def _sorted_positions(index: Column) -> Column:
    empty_positions = F.array().cast("array<int>")
    triples = F.flatten(F.transform(
        F.map_entries(index),
        lambda e, i: F.transform(
            F.filter(F.coalesce(e.getField("value"), empty_positions), lambda p: p.isNotNull()),
            lambda p: F.struct(p.alias("pos"), i.alias("entry"), e.getField("key").alias("word")))))
    return F.array_sort(triples)


def _text_from_sorted(s: Column) -> Column:
    words = F.zip_with(s, F.slice(s, 2, F.size(s)), lambda t, nxt: F.when(
        nxt.isNull() | (nxt.getField("pos") != t.getField("pos")), t.getField("word")))
    return F.coalesce(F.array_join(words, " "), F.lit(""))


def rebuild_abstract(df: DataFrame, index: str, out: str) -> DataFrame:
    """Add column `out`: the text rebuilt from a word -> positions index.

    Positions are flattened with the index of their map entry and sorted once
    (its own projection, so the sort is bound and not repeated); an element is
    kept when the next one has another position, so the entry later in the
    map wins a shared position, a position repeated inside one entry counts
    once, and gaps collapse. A null or empty index gives "". The sorted array
    is paired with itself shifted by one (zip_with), so no lambda reads the
    whole array per element.
    """
    tmp = f"_{out}_sorted"
    return (df.withColumn(tmp, _sorted_positions(F.col(index)))
              .withColumn(out, _text_from_sorted(F.col(tmp))).drop(tmp))


def _venue_source() -> Column:
    return F.col("primary_location").getField("source")


def with_venue(df: DataFrame) -> DataFrame:
    """Add `_src` (the venue JSON as a variant), source_type, venue and publisher."""
    df = bind_once(df, _src=F.try_parse_json(_venue_source()))
    src = F.col("_src")
    obj = json_object(src, "$")
    has_venue = obj.isNotNull() & (F.size(obj) > 0)
    source_type = json_string(src, "$.type")
    venue = F.when(has_venue, F.struct(
        scrub(json_string(src, "$.display_name")).alias("display_name"),
        venue_type(source_type).alias("venue_type"),
        F.try_variant_get(src, "$.issn", "array<string>").alias("issn"),
        scrub(json_string(src, "$.issn_l")).alias("issn_l"),
        scrub(json_string(src, "$.host_organization_name")).alias("host_organization_name"),
    ))
    return df.select("*", source_type.alias("source_type"), venue.alias("venue"),
                     json_string(src, "$.host_organization_name").alias("publisher"))


def authors_column() -> Column:
    """Kept authorships, in order: a non-empty name and a known position."""
    kept = F.filter(
        F.col("authorships"),
        lambda a: a.getField("author").isNotNull()
        & (a.getField("author").getField("display_name") != F.lit(""))
        & a.getField("author_position").isin(*AUTHOR_POSITIONS))
    return F.transform(kept, lambda a: F.struct(
        a.getField("author").getField("display_name").alias("display_name"),
        a.getField("author").getField("orcid").alias("orcid"),
        a.getField("author_position").alias("position")))


def pagination_column() -> Column:
    b = F.col("biblio")
    return F.struct(*[scrub(b.getField(f)).alias(f) for f in ("volume", "issue", "first_page", "last_page")])


def _url_ok(c: Column) -> Column:
    return c.isNull() | c.rlike(LOCATION_URL)


def locations_column() -> Column:
    """Cleaned locations: placeholders nulled, malformed URLs dropped, venue as extra."""
    parsed = F.transform(F.col("locations"), lambda t: F.try_parse_json(t))

    def clean(v: Column) -> Column:
        is_oa_member = F.variant_get(v, "$.is_oa", "variant")
        is_oa = (F.when(is_oa_member.isNull(), F.lit(False))
                 .when(F.is_variant_null(is_oa_member), F.lit(None).cast("boolean"))
                 .otherwise(F.try_variant_get(v, "$.is_oa", "boolean")))
        src = json_object(v, "$.source")
        extra = F.when(F.size(src) > 0, F.to_json(F.variant_get(v, "$.source", "variant")))
        return F.struct(
            is_oa.alias("is_oa"),
            scrub(json_string(v, "$.version")).alias("version"),
            scrub(json_string(v, "$.landing_page_url")).alias("landing_page_url"),
            scrub(json_string(v, "$.pdf_url")).alias("pdf_url"),
            scrub(json_string(v, "$.license")).alias("license"),
            extra.alias("extra"))

    objects = F.filter(parsed, lambda v: json_object(v, "$").isNotNull())
    cleaned = F.transform(objects, clean)
    return F.filter(cleaned, lambda l: _url_ok(l.getField("landing_page_url")) & _url_ok(l.getField("pdf_url")))


def annotations_column() -> Column:
    """The extra-catalogue flag when is_xpac is true, then one label per named topic."""
    topics = F.transform(F.col("topics"), lambda t: F.struct(t.alias("raw"), F.try_parse_json(t).alias("v")))
    named = F.filter(topics, lambda t: ~is_placeholder(json_string(t.getField("v"), "$.display_name")))
    topic_labels = F.transform(named, lambda t: F.struct(
        F.lit(TOPIC_SCHEME).alias("scheme"),
        json_string(t.getField("v"), "$.display_name").alias("label"),
        F.lit(True).alias("value"),
        t.getField("raw").alias("data")))
    flag = F.when(F.col("is_xpac") == F.lit(True), F.array(F.struct(
        F.lit(XPAC_SCHEME).alias("scheme"), F.lit("is_xpac").alias("label"),
        F.lit(True).alias("value"), F.lit(None).cast("string").alias("data"))))
    empty = F.array().cast("array<struct<scheme: string, label: string, value: boolean, data: string>>")
    return F.concat(F.coalesce(flag, empty), F.coalesce(topic_labels, empty))


def links_column(name: str) -> Column:
    """Valid `W...` ids of a link list, in stored order, repeats kept."""
    return F.filter(F.transform(F.col(name), lambda x: strip_url(x)), lambda x: is_work_id(x))


def with_records(df: DataFrame, data_source: str = "catalog") -> DataFrame:
    """Add every enhancement's content as columns.

    Added: source_type, venue, publisher, authors, pagination, locations_clean,
    annotations, related_ids, cited_ids, abstract_candidate, abstract_process,
    abstract_text (null when no abstract), created_on, publication_on,
    updated_on.
    """
    if data_source not in DATA_SOURCES:
        raise ValueError(f"unknown data source {data_source!r}")
    df = with_venue(df)
    if data_source == "catalog":
        df = rebuild_abstract(df, "abstract_inverted_index", "abstract_candidate")
    else:
        df = df.withColumn("abstract_candidate", F.col("abstract"))
    return df.select(
        "*",
        authors_column().alias("authors"),
        pagination_column().alias("pagination"),
        locations_column().alias("locations_clean"),
        annotations_column().alias("annotations"),
        links_column("related_works").alias("related_ids"),
        links_column("referenced_works").alias("cited_ids"),
        F.lit(DATA_SOURCES[data_source]).alias("abstract_process"),
        scrub(F.col("abstract_candidate")).alias("abstract_text"),
        conversion_date(F.col("created_date")).alias("created_on"),
        conversion_date(F.col("publication_date")).alias("publication_on"),
        updated_on(F.col("updated_date")).alias("updated_on"),
    ).drop("_src")
