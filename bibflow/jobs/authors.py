"""Jobs that tell which authors are the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibflow.functions.text import scrub
from bibflow.jobs.references import resolve_references
from bibflow.jobs.works import build_authorships
from bibflow.operators.persons import group_persons
from bibflow.operators.text_search import text_words


def match_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group author names without ORCID into persons by the co-authors they share, and find the ORCID where it is known elsewhere."""
    current = resolve_references(spark, tables_dir).where("is_current").select("seq")
    mentions = build_authorships(spark, tables_dir).join(current, "seq", "left_semi")
    persons = group_persons(mentions.select("seq", "ordinal", scrub(F.col("orcid")).alias("orcid"), text_words(F.col("display_name")).alias("words")))
    return persons.select("seq", "ordinal", F.col("person.seq").alias("person_seq"), F.col("person.ordinal").alias("person_ordinal"), "orcid")
