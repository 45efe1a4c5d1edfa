"""Parsing of event time text into UTC timestamps with built-in expressions.

Two forms are accepted after trimming white space:

* day-first ``d/M/yyyy H:m:s`` (one or two digits per part, a four-digit year,
  any run of white space between date and time), read as UTC;
* an ISO 8601 calendar date ``yyyy-MM-dd`` or basic ``yyyyMMdd``, optionally
  followed by ``T`` or a space and a time ``HH:mm[:ss[.fraction]]`` or basic
  ``HHmm[ss[.fraction]]``, then an optional ``Z`` or ``+hh:mm`` / ``+hhmm`` /
  ``+hh`` offset. A date alone is midnight, no offset means UTC and offsets
  are converted to UTC.

Anything else, including impossible calendar dates or times, gives NULL.

The work is split in two steps so that each regular expression runs once per
value: ``time_parts`` turns the text into an array of its eight parts (year,
month, day, hour, minute, second, fraction, zone), and ``time_from_parts``
builds the timestamp from that array. Callers put the two steps in separate
projections.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, Unicode-aware.
TRIM_PATTERN = r"(?U)^\s+|\s+$"

# Day-first form: day, month, year, hour, minute, second.
SLASH_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4})\s+(\d{1,2}):(\d{1,2}):(\d{1,2})$"
SLASH_PARTS = "$3|$2|$1|$4|$5|$6||"

# ISO form. Group 2 is the date separator and group 6 the time separator, each
# reused by a back-reference so that a date or a time is either fully extended
# or fully basic. Groups: 1 year, 3 month, 4 day, 5 hour, 7 minute, 8 second,
# 9 fraction, 10 zone.
ISO_PATTERN = (
    r"^(\d{4})(-?)(\d{2})\2(\d{2})"
    r"(?:[T ](\d{2})(:?)(\d{2})(?:\6(\d{2})(?:[.,](\d+))?)?"
    r"(Z|[+-]\d{2}(?::?\d{2})?)?)?$"
)
ISO_PARTS = "$1|$3|$4|$5|$7|$8|$9|$10"


def strip_text(text: Column) -> Column:
    """Remove leading and trailing white space (tabs and Unicode spaces too)."""
    return F.regexp_replace(text, TRIM_PATTERN, "")


def time_parts(trimmed: Column) -> Column:
    """The eight text parts of a trimmed time value, or NULL when it has
    neither accepted shape."""

    def parts(pattern: str, layout: str) -> Column:
        return F.when(
            trimmed.rlike(pattern), F.split(F.regexp_replace(trimmed, pattern, layout), r"\|", -1)
        )

    return F.when(trimmed.contains("/"), parts(SLASH_PATTERN, SLASH_PARTS)).otherwise(
        parts(ISO_PATTERN, ISO_PARTS)
    )


def _part(parts: Column, i: int) -> Column:
    text = F.get(parts, i)
    return F.when(text != "", text.cast("int"))


def time_from_parts(parts: Column) -> Column:
    """UTC timestamp from ``time_parts`` output; NULL for impossible values."""
    year, month, day = _part(parts, 0), _part(parts, 1), _part(parts, 2)
    hour = F.coalesce(_part(parts, 3), F.lit(0))
    minute = F.coalesce(_part(parts, 4), F.lit(0))
    second = F.coalesce(_part(parts, 5), F.lit(0))
    fraction = F.get(parts, 6)
    micros = F.when(fraction != "", F.rpad(F.substring(fraction, 1, 6), 6, "0").cast("int")).otherwise(F.lit(0))
    zone = F.get(parts, 7)
    # The zone is '', 'Z', '+hh', '+hhmm' or '+hh:mm'.
    has_offset = F.length(zone) >= 3
    zone_hours = F.when(has_offset, F.substring(zone, 2, 2).cast("int")).otherwise(F.lit(0))
    zone_minutes = (
        F.when(F.length(zone) == 5, F.substring(zone, 4, 2).cast("int"))
        .when(F.length(zone) == 6, F.substring(zone, 5, 2).cast("int"))
        .otherwise(F.lit(0))
    )
    sign = F.when(F.startswith(zone, F.lit("-")), F.lit(-1)).otherwise(F.lit(1))
    offset_micros = (sign * (zone_hours * 60 + zone_minutes)).cast("long") * F.lit(60_000_000)
    seconds = F.concat(second.cast("string"), F.lit("."), F.lpad(micros.cast("string"), 6, "0")).cast("decimal(8,6)")
    ok = (
        parts.isNotNull()
        & (year >= 1)
        & (hour <= 23)
        & (minute <= 59)
        & (second <= 59)
        & (zone_hours <= 23)
        & (zone_minutes <= 59)
    )
    local_micros = F.unix_micros(F.try_make_timestamp(year, month, day, hour, minute, seconds, F.lit("UTC")))
    return F.when(ok, F.timestamp_micros(local_micros - offset_micros))
