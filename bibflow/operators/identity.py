"""Identifier cleaning and the conversion status of each work row.

All columns are narrow projections over the works table: no shuffle, no
Python, so they run inside whole-stage code generation next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibflow.functions.dates import is_bad_conversion_date
from bibflow.functions.doi import doi_parts
from bibflow.functions.text import is_placeholder, is_work_id, parse_int64, strip_url

STATUSES = ("ok", "repaired", "dropped", "fatal")


def _nonempty(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(""))


def with_identity(works: DataFrame) -> DataFrame:
    """Add the cleaned identifiers and the conversion status of every row.

    Added columns: work_id_text and pmid_text (URLs stripped), pubmed_id,
    raw_doi, doi (valid DOIs only), doi_class, work_id (a well-formed `W...`
    id or null), work_id_ok (absent or well formed), has_identifier, bad_date,
    status, reason and invalid_doi.

    Status rules, first match wins:
    no identifier at all -> fatal/no_identifier; a work id that is neither a
    placeholder nor `W` + digits -> fatal/bad_work_id; an invalid DOI ->
    dropped (no other identifier, or a bad date) or repaired; a bad created
    or publication date -> fatal/bad_date; otherwise ok.
    """
    ids = F.col("ids")
    w = strip_url(ids.getField("catalog"))
    p_text = strip_url(ids.getField("pmid"))
    doi, doi_class = doi_parts(ids)
    df = works.select(
        "*",
        w.alias("work_id_text"),
        p_text.alias("pmid_text"),
        ids.getField("doi").alias("raw_doi"),
        doi.alias("doi_clean"),
        doi_class.alias("doi_class"),
        (is_bad_conversion_date(F.col("created_date"))
         | is_bad_conversion_date(F.col("publication_date"))).alias("bad_date"),
    )
    df = df.withColumn("pubmed_id", parse_int64(F.col("pmid_text")))
    w = F.col("work_id_text")
    p = F.col("pubmed_id")
    pubmed_counts = p.isNotNull() & (p != 0)
    df = df.select(
        "*",
        (ids.isNotNull() & (_nonempty(w) | _nonempty(F.col("raw_doi")) | pubmed_counts)).alias("has_identifier"),
        is_placeholder(w).alias("_work_absent"),
        (~_nonempty(w) & ~pubmed_counts).alias("_only_doi"),
    )
    w_ok = F.col("_work_absent") | is_work_id(w)
    invalid_doi = F.col("doi_class") == "invalid"
    # One case number per row (first match wins), then status and reason by lookup.
    case = (
        F.when(~F.col("has_identifier"), F.lit(0))
        .when(~w_ok, F.lit(1))
        .when(invalid_doi & F.col("_only_doi"), F.lit(2))
        .when(invalid_doi & F.col("bad_date"), F.lit(3))
        .when(invalid_doi, F.lit(4))
        .when(F.col("bad_date"), F.lit(5))
        .otherwise(F.lit(6))
    )
    df = df.select("*", case.alias("_case"), w_ok.alias("work_id_ok"))
    statuses = F.array(*[F.lit(x) for x in ("fatal", "fatal", "dropped", "dropped", "repaired", "fatal", "ok")])
    reasons = F.array(*[F.lit(x) for x in ("no_identifier", "bad_work_id", "doi_and_no_identifier",
                                             "doi_and_bad_date", "invalid_doi", "bad_date")])
    return df.select(
        "*",
        F.when(~F.col("_work_absent") & is_work_id(w), w).alias("work_id"),
        F.get(statuses, F.col("_case")).alias("status"),
        F.get(reasons, F.col("_case")).alias("reason"),
        F.when(F.col("_case").between(2, 4), F.col("raw_doi")).alias("invalid_doi"),
    ).drop("_case", "_work_absent", "_only_doi").withColumnRenamed("doi_clean", "doi_valid")


IDENTIFIER_TYPE = "struct<identifier: string, identifier_type: string, other_identifier_name: string>"

# Names of the identifiers written with type `other`.
MAG_NAME = "Microsoft Academic Graph ID"
PMC_NAME = "Pubmed Central ID"


def identifiers_column(include_doi: Column | None = None) -> Column:
    """Typed external identifiers in fixed order: work id, DOI, PubMed, MAG, PMC.

    Needs the columns of `with_identity`. `include_doi` can switch the DOI off
    per row (a repaired record has its DOI cleared).
    """
    ids = F.col("ids")

    def ident(value: Column, kind: str, name: str | None = None) -> Column:
        return F.struct(value.alias("identifier"), F.lit(kind).alias("identifier_type"),
                        F.lit(name).cast("string").alias("other_identifier_name"))

    doi_ok = F.col("doi_valid").isNotNull()
    if include_doi is not None:
        doi_ok = doi_ok & include_doi
    mag = ids.getField("mag")
    pmc = ids.getField("pmcid")
    return F.array_compact(F.array(
        F.when(F.col("work_id").isNotNull(), ident(F.col("work_id"), "catalog")),
        F.when(doi_ok, ident(F.col("doi_valid"), "doi")),
        F.when(F.col("pubmed_id").isNotNull(), ident(F.col("pubmed_id").cast("string"), "pm_id")),
        F.when(~is_placeholder(mag), ident(mag, "other", MAG_NAME)),
        F.when(~is_placeholder(pmc), ident(pmc, "other", PMC_NAME)),
    ))
