"""Table schemas, member lists and the fixed names of the telemetry model."""

from __future__ import annotations

from pyspark.sql import types as T

# Accepted values of the two enumerated event fields, compared exactly.
SERVICES = ("auth", "catalog", "checkout", "payments", "search")
EVENT_TYPES = ("request_completed", "request_failed", "request_started")

# Job name stamped on rows whose line does not name its own processor.
DEFAULT_JOB_NAME = "tidemark.pipeline"

# The placeholder id some SDKs send; it is an ordinary event id to us.
PLACEHOLDER_EVENT_ID = "00000000-0000-0000-0000-000000000000"

FEED_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("raw", T.StringType()),
    ]
)

LANDING_FILES_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("producer", T.StringType()),
        T.StructField("sealed_at", T.TimestampType()),
        T.StructField("lines_sent", T.LongType()),
    ]
)

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("service", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("latency_ms", T.LongType()),
        T.StructField("status_code", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("processed_at", T.TimestampType()),
        T.StructField("processed_by", T.StringType()),
    ]
)
EVENT_COLUMNS = tuple(f.name for f in EVENT_SCHEMA.fields)

INVALID_SCHEMA = T.StructType(
    [
        T.StructField("raw", T.StringType()),
        T.StructField("errors", T.ArrayType(T.StringType())),
        T.StructField("processed_at", T.TimestampType()),
        T.StructField("processed_by", T.StringType()),
    ]
)

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("service", T.StringType()),
        T.StructField("event_date", T.StringType()),
        T.StructField("event_hour", T.LongType()),
        T.StructField("event_minute", T.LongType()),
        T.StructField("request_count", T.LongType()),
        T.StructField("avg_latency_ms", T.DoubleType()),
        T.StructField("error_rate", T.DoubleType()),
        T.StructField("processed_at", T.TimestampType()),
        T.StructField("processed_by", T.StringType()),
    ]
)
METRICS_COLUMNS = tuple(f.name for f in METRICS_SCHEMA.fields)
BUCKET_COLUMNS = ("service", "event_date", "event_hour", "event_minute")

AGGREGATE_SCHEMA = T.StructType(
    [
        T.StructField("service", T.StringType()),
        T.StructField("request_count", T.LongType()),
        T.StructField("avg_latency_ms", T.DoubleType()),
        T.StructField("error_rate", T.DoubleType()),
    ]
)

# Order in which per-field errors are listed for one line.
ERROR_FIELD_ORDER = (
    "event_id",
    "timestamp",
    "service",
    "event_type",
    "latency_ms",
    "status_code",
    "user_id",
    "processed_at",
    "processed_by",
)

# Stored table names inside one output directory.
TABLE_VALID = "events_valid"
TABLE_INVALID = "events_invalid"
TABLE_EVENTS = "events"
TABLE_METRICS = "metrics"
