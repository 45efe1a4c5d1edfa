"""Coercion and checks of single event fields.

Each field is described by columns computed once in an earlier projection
(see ``tidemark.operators.validate``): its JSON type (``kind``, from
``schema_of_variant``: SQL NULL when the key is absent, ``VOID`` for JSON
null), its text, its trimmed text and its value read as a 64-bit integer and
as an exact decimal. The functions below combine those into the typed value and the
error code of the field; the value is NULL on error, the error is NULL when
the field passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+$"

# Holds every 64-bit integer with 18 decimal places. A double would round large
# integers and drop small fractions.
EXACT_NUMBER = "decimal(38,18)"


def absent_or_null(kind: Column) -> Column:
    return kind.isNull() | (kind == "VOID")


def is_number(kind: Column) -> Column:
    return (kind == "BIGINT") | kind.startswith("DECIMAL") | (kind == "DOUBLE")


def required_string_error(kind: Column, name: str) -> Column:
    """A present, non-null JSON string is required; it is kept exactly as sent."""
    return F.when(absent_or_null(kind), F.lit(f"{name}:missing")).when(kind != "STRING", F.lit(f"{name}:invalid"))


def required_time_error(kind: Column, parsed: Column, name: str = "timestamp") -> Column:
    """A present time string in an accepted form is required."""
    return (
        F.when(absent_or_null(kind), F.lit(f"{name}:missing"))
        .when((kind != "STRING") | parsed.isNull(), F.lit(f"{name}:invalid"))
    )


def member_error(kind: Column, text: Column, members: Sequence[str], name: str, required: bool) -> Column:
    """Exact, case-sensitive membership of a JSON string in a fixed list."""
    ok = (kind == "STRING") & text.isin(*members)
    missing = F.lit(f"{name}:missing") if required else F.lit(None).cast("string")
    return F.when(absent_or_null(kind), missing).when(~ok, F.lit(f"{name}:invalid"))


def has_fraction(kind: Column, value: Column) -> Column:
    """Whether a decimal number has a digit other than 0 behind its point,
    however far behind; ``EXACT_NUMBER`` would round it away."""
    digits = F.when(kind.startswith("DECIMAL"), F.try_variant_get(value, "$", "string"))
    return F.coalesce(digits.rlike(r"\.[0-9]*[1-9]"), F.lit(False))


def latency_value(kind: Column, as_long: Column, exact: Column, fraction: Column, digits: Column) -> Column:
    """Latency in whole milliseconds, NULL when absent, null, empty or invalid.

    Integers are kept, numbers with a zero fraction give that integer, true
    and false give 1 and 0. Text is trimmed, one trailing lower-case ``ms`` is
    dropped and the rest (``digits``, trimmed again) must be a signed ASCII
    integer within 64 bits.
    """
    return (
        F.when(kind == "BIGINT", as_long)
        .when(is_number(kind) & ~fraction & (exact == as_long.cast(EXACT_NUMBER)), as_long)
        .when(kind == "BOOLEAN", as_long)
        .when((kind == "STRING") & digits.rlike(INTEGER_TEXT), digits.try_cast("bigint"))
    )


def latency_error(kind: Column, trimmed: Column, value: Column, name: str = "latency_ms") -> Column:
    passes_as_null = absent_or_null(kind) | ((kind == "STRING") & (trimmed == ""))
    return F.when(~passes_as_null & value.isNull(), F.lit(f"{name}:invalid"))


def status_value(kind: Column, as_long: Column, trimmed: Column) -> Column:
    """Status as a 64-bit integer before the range check: numbers truncate
    toward zero, true and false count as 1 and 0, text must be a signed ASCII
    integer after trimming."""
    return (
        F.when(is_number(kind) | (kind == "BOOLEAN"), as_long)
        .when((kind == "STRING") & trimmed.rlike(INTEGER_TEXT), trimmed.try_cast("bigint"))
    )


def status_error(
    kind: Column,
    trimmed: Column,
    value: Column,
    low: int = 100,
    high: int = 599,
    name: str = "status_code",
) -> Column:
    # A number or integer text too large for 64 bits is still an integer, just
    # far outside the range.
    huge = value.isNull() & (is_number(kind) | ((kind == "STRING") & trimmed.rlike(INTEGER_TEXT)))
    return (
        F.when(absent_or_null(kind), F.lit(None).cast("string"))
        .when(value.isNull() & ~huge, F.lit(f"{name}:invalid"))
        .when(huge | ~value.between(low, high), F.lit(f"{name}:out_of_range"))
    )


def lineage_time_error(kind: Column, parsed: Column, name: str = "processed_at") -> Column:
    """A supplied processing time must be a time string in an accepted form."""
    return F.when(kind.isNotNull() & ((kind != "STRING") | parsed.isNull()), F.lit(f"{name}:invalid"))


def lineage_name_error(kind: Column, name: str = "processed_by") -> Column:
    """A supplied processor name must be a JSON string."""
    return F.when(kind.isNotNull() & (kind != "STRING"), F.lit(f"{name}:invalid"))
