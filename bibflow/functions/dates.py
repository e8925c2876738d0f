"""Date rules: calendar dates for conversion and ISO datetimes for updates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# `YYYY-MM-DD`; year 0000 is not a calendar year.
_DAY = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE = r"([01][0-9]|2[0-3]):[0-5][0-9]"

# A date, or a date at midnight (`T00:00:00` with an optional all-zero fraction).
CONVERSION_DATE = rf"\A{_DAY}(T00:00:00(\.0+)?)?\z"

# A date alone, or followed by `THH:MM`, optional `:SS` with an optional
# fraction of 1 to 6 digits, and an optional zone `Z` or `+HH:MM` / `-HH:MM`.
ISO_DATETIME = rf"\A{_DAY}(T{_HOUR_MINUTE}(:[0-5][0-9](\.[0-9]{{1,6}})?)?(Z|[+-]{_HOUR_MINUTE})?)?\z"

_ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"


def _calendar_day(c: Column) -> Column:
    # The shape is checked first, so only the day itself can still be wrong
    # (February 30, month 13); try_cast turns that into null.
    return F.substring(c, 1, 10).try_cast("date")


def conversion_date(c: Column) -> Column:
    """The date a created or publication date converts to; null when invalid."""
    return F.when(c.rlike(CONVERSION_DATE), _calendar_day(c))


def is_bad_conversion_date(c: Column) -> Column:
    """True when a non-null created or publication date would fail conversion."""
    return c.isNotNull() & conversion_date(c).isNull()


def updated_on(c: Column) -> Column:
    """The calendar date written in an ISO datetime text, with no zone conversion."""
    return F.when(c.rlike(ISO_DATETIME), _calendar_day(c))


def updated_at(c: Column) -> Column:
    """The local datetime written in an ISO datetime text, zone ignored.

    A bare date means midnight; invalid text gives null.
    """
    local = F.regexp_replace(c, _ZONE_SUFFIX, "")
    return F.when(c.rlike(ISO_DATETIME) & _calendar_day(c).isNotNull(), local.try_cast("timestamp_ntz"))
