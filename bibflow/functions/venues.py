"""Venue classification."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Catalogue source types and the venue types they map to; matched exactly and
# case-sensitively, everything else is `other`.
VENUE_TYPES = {
    "journal": "journal",
    "repository": "repository",
    "conference": "conference",
    "ebook platform": "ebook_platform",
    "book series": "book_series",
}


def venue_type(source_type: Column) -> Column:
    mapping = F.create_map(*[F.lit(x) for kv in VENUE_TYPES.items() for x in kv])
    return F.coalesce(F.when(source_type.isNotNull(), F.try_element_at(mapping, source_type)), F.lit("other"))
