"""Typed access to members of JSON documents held as variants.

Values are read only when their JSON type matches; a number where text is
expected gives null instead of being coerced, as the record schema demands.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _kind(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def json_string(v: Column, path: str) -> Column:
    """The member as text when it is a JSON string, else null."""
    return F.when(_kind(v, path) == "STRING", F.variant_get(v, path, "string"))


def json_integer(v: Column, path: str) -> Column:
    """The member as a bigint when it is a JSON integer that fits, else null."""
    return F.when(_kind(v, path) == "BIGINT", F.variant_get(v, path, "bigint"))


def json_boolean(v: Column, path: str) -> Column:
    """The member when it is a JSON boolean, else null."""
    return F.when(_kind(v, path) == "BOOLEAN", F.variant_get(v, path, "boolean"))


def json_object(v: Column, path: str) -> Column:
    """The member as map<string, variant> when it is a JSON object, else null."""
    return F.try_variant_get(v, path, "map<string,variant>")


def json_text(v: Column, path: str) -> Column:
    """The member re-serialised as JSON text; null when absent or JSON null."""
    member = F.variant_get(v, path, "variant")
    return F.when(member.isNotNull() & ~F.is_variant_null(member), F.to_json(member))


def json_kind_of(member: Column) -> Column:
    """The JSON type of a variant value: missing (SQL null), null, string,
    integer, number, boolean, object or array.

    Containers are recognised by a cast rather than by their full schema, so a
    large object is never walked just to learn that it is an object.
    """
    scalar = F.schema_of_variant(member)
    return (
        F.when(member.isNull(), F.lit("missing"))
        .when(F.is_variant_null(member), F.lit("null"))
        .when(F.try_variant_get(member, "$", "array<variant>").isNotNull(), F.lit("array"))
        .when(F.try_variant_get(member, "$", "map<string,variant>").isNotNull(), F.lit("object"))
        .when(scalar == "STRING", F.lit("string"))
        .when((scalar == "BIGINT") | scalar.rlike(r"\ADECIMAL\([0-9]+,0\)\z"), F.lit("integer"))
        .when((scalar == "DOUBLE") | (scalar == "FLOAT") | scalar.startswith("DECIMAL"), F.lit("number"))
        .when(scalar == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lower(scalar))
    )


def json_kind(v: Column, path: str) -> Column:
    """The JSON type of the member at `path` (see json_kind_of)."""
    return json_kind_of(F.variant_get(v, path, "variant"))
