"""Strict JSON decoding of raw lines into Variant values.

Spark's ``try_parse_json`` is already strict about quoting, comments, ``NaN``,
leading zeros and control characters, but it stops after the first value and
ignores whatever follows it. To reject trailing text or a second value, each
line is parsed inside a two-element array whose second element is a hash of
the line itself: only a line holding exactly one JSON value yields an array
whose element 1 equals that hash.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STATUS_OBJECT = "object"
STATUS_MALFORMED = "json:malformed"
STATUS_NOT_OBJECT = "json:not_object"


def wrapped_parse(raw: Column) -> Column:
    """Parse ``[raw, xxhash64(raw)]`` as one Variant array (NULL when not JSON)."""
    return F.try_parse_json(F.concat(F.lit("["), raw, F.lit(","), F.xxhash64(raw).cast("string"), F.lit("]")))


def decode_status(raw: Column, wrapped: Column) -> Column:
    """Classify a line as one JSON object, one non-object value, or malformed."""
    single_value = wrapped.isNotNull() & (
        F.try_variant_get(wrapped, "$[1]", "bigint") == F.xxhash64(raw)
    )
    # Once the line is a single valid value, it is an object exactly when its
    # first character after JSON white space opens one.
    is_object = raw.rlike(r"^[ \t\r\n]*\{")
    return (
        F.when(~single_value | single_value.isNull(), F.lit(STATUS_MALFORMED))
        .when(is_object, F.lit(STATUS_OBJECT))
        .otherwise(F.lit(STATUS_NOT_OBJECT))
    )


def element_fields(wrapped: Column, keys) -> Column:
    """A struct of the Variant values under ``keys`` of the decoded line
    (element 0 of the wrapped array), read in one pass: a field is SQL NULL
    when its key is absent and a Variant null for JSON null. Only the values
    are copied out, never the whole line."""
    target = "struct<" + ",".join(f"`{key}`:variant" for key in keys) + ">"
    return F.try_variant_get(wrapped, "$[0]", target)


def json_type(value: Column) -> Column:
    """JSON type of a Variant field: STRING, BIGINT, DECIMAL(p,s), DOUBLE,
    BOOLEAN, VOID (JSON null), ARRAY<...> or OBJECT<...>; NULL when absent."""
    return F.schema_of_variant(value)
