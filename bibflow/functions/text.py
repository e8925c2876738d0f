"""Placeholder scrubbing, URL stripping and integer parsing for text columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() defines it: Unicode white space plus the
# information separators U+001C..U+001F, which Java's \s does not include.
WHITE = r"[\s\x1c-\x1f]"

# Blank text, or `null` in any case surrounded by white space.
_BLANK_OR_NULL = rf"(?iU)\A{WHITE}*(null)?{WHITE}*\z"

# A catalogue work id: `W` followed by decimal digits, nothing else.
WORK_ID = r"\AW[0-9]+\z"


def is_placeholder(c: Column) -> Column:
    """True for values that stand for "no value".

    A value is a placeholder when it is null, empty or white space only,
    equals `null` after stripping and lower-casing, or equals `none` after
    lower-casing *without* stripping (so `" none "` is a real value).
    """
    return c.isNull() | c.rlike(_BLANK_OR_NULL) | (F.lower(c) == F.lit("none"))


def scrub(c: Column) -> Column:
    """Null placeholder values and keep every other value byte for byte."""
    return F.when(~is_placeholder(c), c)


def strip_url(c: Column) -> Column:
    """Reduce an http(s) URL to the text after its last slash.

    A trailing slash or a bare host gives the empty string. Values that are
    not an http(s) URL with at least one character after the scheme are
    returned unchanged.
    """
    return (
        F.when(c.rlike(r"(?is)\Ahttps?://[^/]*/"), F.substring_index(c, "/", -1))
        .when(c.rlike(r"(?is)\Ahttps?://."), F.lit(""))
        .otherwise(c)
    )


def parse_int64(c: Column) -> Column:
    """Parse ASCII decimal digits with an optional leading minus as a bigint.

    Anything else (white space, underscores, signs other than a leading minus,
    overflow) gives null.
    """
    return F.when(c.rlike(r"\A-?[0-9]+\z"), c.try_cast("bigint"))


def is_work_id(c: Column) -> Column:
    """True when the text is a well-formed catalogue work id."""
    return c.rlike(WORK_ID)
