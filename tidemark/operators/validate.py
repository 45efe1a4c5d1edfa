"""Validation of raw feed lines: decoding, field checks, routing and quarantine.

All of it is a chain of projections over the feed, with no shuffle. Each line
is decoded once into a Variant, every field is checked with built-in
expressions, and the per-field error codes are gathered in schema order.
``valid_events`` and ``quarantine`` are the two complementary filters of that
projection, so every line lands in exactly one of them.

Every expensive intermediate (the parse, each field's JSON type and text,
trimmed text, the parts of a time value) is computed once in its own
projection and referenced by name afterwards. Catalyst does not inline a
non-trivial expression into a projection that references it more than once,
so the generated code evaluates each of them a single time. The result ends
in a fence (see ``_fence``) so that filters on the outcome do not copy the
parse back into a predicate.
"""

from __future__ import annotations

import datetime as dt
import pkgutil

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import fields
from tidemark.functions.literals import string_lit, timestamp_lit
from tidemark.functions.json import STATUS_OBJECT, decode_status, element_fields, json_type, wrapped_parse
from tidemark.functions.timestamps import strip_text, time_from_parts, time_parts
from tidemark.schemas import DEFAULT_JOB_NAME, ERROR_FIELD_ORDER, EVENT_COLUMNS, EVENT_TYPES, SERVICES

_FIELDS = ERROR_FIELD_ORDER  # the nine checked fields, in error-list order
# JSON keys read from a line; the time may come under either of two keys.
_KEYS = tuple(f for f in _FIELDS if f != "timestamp") + ("timestamp", "event_ts")
_TEXT_SCHEMA = T.StructType([T.StructField(key, T.StringType()) for key in _KEYS])


def decode_lines(feed: DataFrame, raw: str = "raw") -> DataFrame:
    """Add ``decode_status`` ('object', 'json:malformed' or 'json:not_object')
    and, for objects, the Variant value ``_v_<field>`` and the text
    ``_s_<field>`` of each checked field.

    The time field is the key ``timestamp`` when present, even if its value
    is null or bad, and ``event_ts`` otherwise. Texts come from one
    ``from_json`` pass that reads every checked key as a string: JSON strings
    arrive unescaped and other values as their JSON text, while the Variant
    keeps the JSON type of each value.
    """
    wrapped = feed.select("*", wrapped_parse(F.col(raw)).alias("_wrapped"))
    decoded = wrapped.select(
        *feed.columns,
        decode_status(F.col(raw), F.col("_wrapped")).alias("decode_status"),
        "_wrapped",
    )
    is_object = F.col("decode_status") == STATUS_OBJECT
    values = F.when(is_object, element_fields(F.col("_wrapped"), _KEYS))
    texts = F.when(is_object, F.from_json(F.col(raw), _TEXT_SCHEMA))
    fields_ = decoded.select(*feed.columns, "decode_status", values.alias("_values"), texts.alias("_texts")).select(
        *feed.columns,
        "decode_status",
        *[F.col(f"_values.{key}").alias(f"_v_{key}") for key in _KEYS],
        "_texts",
    )
    timestamp_present = F.col("_v_timestamp").isNotNull()
    return fields_.select(
        *feed.columns,
        "decode_status",
        *[F.col(f"_v_{f}") for f in _FIELDS if f != "timestamp"],
        F.when(timestamp_present, F.col("_v_timestamp")).otherwise(F.col("_v_event_ts")).alias("_v_timestamp"),
        *[F.col(f"_texts.{f}").alias(f"_s_{f}") for f in _FIELDS if f != "timestamp"],
        F.when(timestamp_present, F.col("_texts.timestamp")).otherwise(F.col("_texts.event_ts")).alias("_s_timestamp"),
    )


_STAGE_CACHE: dict = {}


def _check_stages(services: tuple[str, ...]) -> list[list[Column]]:
    """The column lists of the field-check projections, in order.

    Columns are unresolved, name-based expressions, so they are built once
    per JVM and reused by every validation plan; building them costs
    thousands of round trips to the JVM.
    """
    jvm = id(SparkContext._jvm)
    if _STAGE_CACHE.get("jvm") != jvm:
        _STAGE_CACHE.clear()
        _STAGE_CACHE["jvm"] = jvm
    if services not in _STAGE_CACHE:
        _STAGE_CACHE[services] = _build_check_stages(services)
    return _STAGE_CACHE[services]


def _build_check_stages(services: tuple[str, ...]) -> list[list[Column]]:
    stages: list[list[Column]] = []
    v = {f: F.col(f"_v_{f}") for f in _FIELDS}
    # JSON type of every field.
    stages.append([json_type(v[f]).alias(f"_k_{f}") for f in _FIELDS])
    k = {f: F.col(f"_k_{f}") for f in _FIELDS}
    text = {f: F.col(f"_s_{f}") for f in _FIELDS}
    numeric = ("latency_ms", "status_code")
    # Exact readings of fractional and very large numbers. They come from the
    # Variant, since texts of such numbers have passed through a double.
    wide = {f: fields.is_number(k[f]) & (k[f] != "BIGINT") for f in numeric}
    stages.append(
        [F.when(wide[f], F.try_variant_get(v[f], "$", fields.EXACT_NUMBER)).alias(f"_d_{f}") for f in numeric]
        + [fields.has_fraction(k["latency_ms"], v["latency_ms"]).alias("_fraction_latency_ms")]
    )
    stages.append(
        [
            F.when(k[f] == "BIGINT", text[f].try_cast("bigint"))
            .when(fields.is_number(k[f]), F.col(f"_d_{f}").try_cast("bigint"))
            .when(k[f] == "BOOLEAN", (text[f] == "true").cast("bigint"))
            .alias(f"_l_{f}")
            for f in numeric
        ]
    )
    trimmed_fields = ("timestamp", "latency_ms", "status_code", "processed_at")
    stages.append([strip_text(text[f]).alias(f"_t_{f}") for f in trimmed_fields])
    t = {f: F.col(f"_t_{f}") for f in trimmed_fields}
    stages.append(
        [
            time_parts(t["timestamp"]).alias("_p_timestamp"),
            time_parts(t["processed_at"]).alias("_p_processed_at"),
            strip_text(F.regexp_replace(t["latency_ms"], "ms$", "")).alias("_digits_latency_ms"),
        ]
    )
    stages.append(
        [
            time_from_parts(F.col("_p_timestamp")).alias("_ts_timestamp"),
            time_from_parts(F.col("_p_processed_at")).alias("_ts_processed_at"),
            fields.latency_value(
                k["latency_ms"],
                F.col("_l_latency_ms"),
                F.col("_d_latency_ms"),
                F.col("_fraction_latency_ms"),
                F.col("_digits_latency_ms"),
            ).alias("_val_latency_ms"),
            fields.status_value(k["status_code"], F.col("_l_status_code"), t["status_code"]).alias(
                "_val_status_code"
            ),
        ]
    )
    ts, val = F.col("_ts_timestamp"), {f: F.col(f"_val_{f}") for f in numeric}
    errors = {
        "event_id": fields.required_string_error(k["event_id"], "event_id"),
        "timestamp": fields.required_time_error(k["timestamp"], ts, "timestamp"),
        "service": fields.member_error(k["service"], text["service"], services, "service", required=False),
        "event_type": fields.member_error(
            k["event_type"], text["event_type"], EVENT_TYPES, "event_type", required=True
        ),
        "latency_ms": fields.latency_error(k["latency_ms"], t["latency_ms"], val["latency_ms"]),
        "status_code": fields.status_error(k["status_code"], t["status_code"], val["status_code"]),
        "user_id": fields.required_string_error(k["user_id"], "user_id"),
        "processed_at": fields.lineage_time_error(k["processed_at"], F.col("_ts_processed_at")),
        "processed_by": fields.lineage_name_error(k["processed_by"]),
    }
    stages.append([errors[f].alias(f"{f}_error") for f in _FIELDS])
    return stages


def check_fields(
    decoded: DataFrame, run_ts: dt.datetime | Column, job_name: str | Column, services: tuple[str, ...] = SERVICES
) -> DataFrame:
    """Add the typed event columns and one ``<field>_error`` column per field."""
    base = [c for c in decoded.columns if not c.startswith("_")]
    s = decoded
    for stage in _check_stages(tuple(services)):
        s = s.select("*", *stage)
    k = {f: F.col(f"_k_{f}") for f in ("processed_at", "processed_by")}
    text = {f: F.col(f"_s_{f}") for f in _FIELDS}
    values = {
        "event_id": text["event_id"],
        "event_ts": F.col("_ts_timestamp"),
        "service": text["service"],
        "event_type": text["event_type"],
        "latency_ms": F.col("_val_latency_ms"),
        "status_code": F.col("_val_status_code"),
        "user_id": text["user_id"],
        "processed_at": F.when(k["processed_at"].isNull(), timestamp_lit(run_ts)).otherwise(F.col("_ts_processed_at")),
        "processed_by": F.when(k["processed_by"].isNull(), string_lit(job_name)).otherwise(text["processed_by"]),
    }
    source_field = {"event_ts": "timestamp"}
    return s.select(
        *base,
        *[F.when(F.col(f"{source_field.get(c, c)}_error").isNull(), values[c]).alias(c) for c in EVENT_COLUMNS],
        *[f"{f}_error" for f in _FIELDS],
    )


def parse_lines(
    feed: DataFrame,
    run_ts: dt.datetime | Column,
    job_name: str | Column = DEFAULT_JOB_NAME,
    raw: str = "raw",
    services: tuple[str, ...] = SERVICES,
) -> DataFrame:
    """Every feed line with its decode status, typed event columns, the list
    of its error codes in field order, and ``is_valid``. ``services`` are the
    names that a line may give as its service.

    A line that is not one JSON object has exactly one error, its decode
    status; any other line lists one code per failing field.
    """
    checked = check_fields(decode_lines(feed, raw), run_ts, job_name, services)
    field_errors = F.array_compact(F.array(*[F.col(f"{f}_error") for f in _FIELDS]))
    errors = F.when(F.col("decode_status") == STATUS_OBJECT, field_errors).otherwise(F.array(F.col("decode_status")))
    with_errors = checked.select("*", errors.alias("errors"))
    routed = with_errors.select("*", (F.size("errors") == 0).alias("is_valid"))
    return _fence(routed)


def _fence(df: DataFrame) -> DataFrame:
    """Stop later filters from being pushed into the validation projection.

    Pushing a filter such as ``is_valid`` below a projection substitutes every
    alias it depends on, which would copy the whole parse into the filter
    condition, once per reference. A one-element ``explode`` is a generator,
    and filters on a generator's output stay above it.
    """
    packed = df.select(F.explode(F.array(F.struct(*df.columns))).alias("_line"))
    return packed.select("_line.*")


def valid_events(parsed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The valid-events table: one row per valid line, repeats kept."""
    return parsed.filter(F.col("is_valid")).select(*extra, *EVENT_COLUMNS)


def quarantine(
    parsed: DataFrame,
    run_ts: dt.datetime | Column,
    job_name: str | Column = DEFAULT_JOB_NAME,
    raw: str = "raw",
) -> DataFrame:
    """The dead-letter table: each invalid line as received with all its errors."""
    return parsed.filter(~F.col("is_valid")).select(
        F.col(raw).alias("raw"),
        "errors",
        timestamp_lit(run_ts).alias("processed_at"),
        string_lit(job_name).alias("processed_by"),
    )


# Reference SQL (DuckDB, over the feed_lines table) ---------------------------------

# Read as package data, so it also loads when the package is shipped as a zip.
PARSED_FEED_SQL = pkgutil.get_data(__name__, "parsed_feed.sql").decode("utf-8")

DECODE_JSON_SQL = PARSED_FEED_SQL + "SELECT line_id, decode_status AS status FROM parsed"

NORMALIZE_TIMESTAMPS_SQL = (
    PARSED_FEED_SQL + "SELECT line_id, event_ts, timestamp_error AS error FROM parsed WHERE decode_status = 'object'"
)

NORMALIZE_LATENCY_SQL = (
    PARSED_FEED_SQL + "SELECT line_id, latency_ms, latency_ms_error AS error FROM parsed WHERE decode_status = 'object'"
)

VALIDATE_STATUS_CODE_SQL = (
    PARSED_FEED_SQL
    + "SELECT line_id, status_code, status_code_error AS error FROM parsed WHERE decode_status = 'object'"
)

VALIDATE_ENUMS_SQL = (
    PARSED_FEED_SQL
    + "SELECT line_id, service, event_type, service_error, event_type_error FROM parsed WHERE decode_status = 'object'"
)

VALIDATE_REQUIRED_SQL = (
    PARSED_FEED_SQL
    + """SELECT line_id, event_id, user_id,
       list_filter([event_id_error, user_id_error], lambda x: x IS NOT NULL) AS errors
FROM parsed WHERE decode_status = 'object'"""
)

EVENT_SELECT = (
    "event_id, event_ts, service, event_type, latency_ms, status_code, user_id, processed_at, processed_by"
)

CONFORM_EVENTS_SQL = PARSED_FEED_SQL + f"SELECT line_id, {EVENT_SELECT} FROM valid_lines"

STAMP_LINEAGE_SQL = PARSED_FEED_SQL + "SELECT line_id, processed_at, processed_by FROM valid_lines"

VALID_EVENTS_SQL = PARSED_FEED_SQL + f"SELECT {EVENT_SELECT} FROM valid_lines"

QUARANTINE_SQL = (
    PARSED_FEED_SQL
    + """SELECT raw, errors, (SELECT run_ts FROM run) AS processed_at, (SELECT job_name FROM run) AS processed_by
FROM parsed WHERE len(errors) > 0"""
)
