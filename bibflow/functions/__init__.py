"""Column expressions for the cleaning rules applied to catalogue records."""

from bibflow.functions.text import is_placeholder, scrub, strip_url, parse_int64, is_work_id
from bibflow.functions.dates import conversion_date, updated_on, updated_at, is_bad_conversion_date
from bibflow.functions.doi import doi_parts
from bibflow.functions.venues import venue_type
from bibflow.functions.json import json_string, json_integer, json_boolean, json_object, json_text

__all__ = [
    "is_placeholder", "scrub", "strip_url", "parse_int64", "is_work_id",
    "conversion_date", "updated_on", "updated_at", "is_bad_conversion_date",
    "doi_parts", "venue_type",
    "json_string", "json_integer", "json_boolean", "json_object", "json_text",
]
