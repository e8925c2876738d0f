"""DOI normalisation: strip the resolver prefix and classify the rest."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bibflow.functions.text import is_placeholder

# The resolver prefix removed from a DOI, matched without regard to case.
DOI_RESOLVER = r"(?i)\Ahttps?://(dx\.)?doi\.org/"
# A valid DOI: `10.`, 4 to 9 digits, `/`, then one or more non-white-space characters.
DOI_SHAPE = r"(?U)\A10\.[0-9]{4,9}/\S+\z"


def doi_parts(ids: Column) -> tuple[Column, Column]:
    """Return (doi, doi_class) for the `doi` member of an ids struct.

    doi_class is `absent` when ids is null or the DOI is a placeholder,
    `valid` when the stripped text has DOI shape, else `invalid`. doi is the
    stripped text when valid, else null.
    """
    raw = ids.getField("doi")
    stripped = F.regexp_replace(raw, DOI_RESOLVER, "")
    absent = ids.isNull() | is_placeholder(raw)
    valid = stripped.rlike(DOI_SHAPE)
    doi_class = F.when(absent, "absent").when(valid, "valid").otherwise("invalid")
    doi = F.when(~absent & valid, stripped)
    return doi, doi_class
