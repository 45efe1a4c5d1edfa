"""Per-minute service metrics and the inputs they are built from.

An event is an error when its status is known and outside 200-299, so 1xx
and 3xx count; the event type plays no part. Per-minute metrics count every
event of the bucket, treat a missing latency as 0 in the mean, and leave out
events without a service. Buckets are grouped on the minute start (one
timestamp) and only split into date, hour and minute after the aggregation,
which keeps the shuffle key narrow; both aggregations combine on the map side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.literals import string_lit, timestamp_lit
from tidemark.operators.dedup import DEDUPLICATED_CTE
from tidemark.operators.validate import EVENT_SELECT, PARSED_FEED_SQL
from tidemark.schemas import DEFAULT_JOB_NAME, EVENT_COLUMNS, METRICS_COLUMNS


def is_error(status: Column) -> Column:
    """1 when the status is non-null and outside 200-299, else 0."""
    return F.when(status.isNotNull() & ~status.between(200, 299), F.lit(1)).otherwise(F.lit(0))


def bucket_parts(minute_start: Column) -> list[Column]:
    """``event_date`` ('yyyy-MM-dd'), ``event_hour`` and ``event_minute`` of a UTC minute."""
    return [
        F.date_format(minute_start, "yyyy-MM-dd").alias("event_date"),
        F.hour(minute_start).cast("long").alias("event_hour"),
        F.minute(minute_start).cast("long").alias("event_minute"),
    ]


def bucket_start(date: Column, hour: Column, minute: Column) -> Column:
    """UTC start of a stored bucket: its date at midnight plus hours and minutes."""
    return F.timestamp_seconds(
        F.unix_timestamp(F.try_to_timestamp(date, F.lit("yyyy-MM-dd"))) + hour * F.lit(3600) + minute * F.lit(60)
    )


def classify_events(events: DataFrame) -> DataFrame:
    """Each event's minute bucket and error flag."""
    return events.select(
        "event_id",
        "service",
        *bucket_parts(F.col("event_ts")),
        is_error(F.col("status_code")).alias("is_error"),
    )


def with_service(events: DataFrame) -> DataFrame:
    """Events that carry a service; the others stay out of per-minute metrics."""
    return events.filter(F.col("service").isNotNull()).select(*EVENT_COLUMNS)


def minute_totals(events: DataFrame) -> DataFrame:
    """Additive per-(service, minute) totals of events with a service:
    ``requests``, ``latency_sum`` (missing as 0) and ``errors``."""
    return (
        with_service(events)
        .groupBy("service", F.date_trunc("minute", "event_ts").alias("minute_start"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum(F.coalesce(F.col("latency_ms"), F.lit(0)).cast("decimal(38,0)")).alias("latency_sum"),
            F.sum(is_error(F.col("status_code"))).cast("long").alias("errors"),
        )
    )


def metrics_from_totals(
    totals: DataFrame, run_ts: dt.datetime | Column, job_name: str | Column = DEFAULT_JOB_NAME
) -> DataFrame:
    """Stored metric rows from per-minute totals (buckets with requests > 0)."""
    return totals.filter(F.col("requests") > 0).select(
        "service",
        *bucket_parts(F.col("minute_start")),
        F.col("requests").cast("long").alias("request_count"),
        (F.col("latency_sum").cast("double") / F.col("requests")).alias("avg_latency_ms"),
        (F.col("errors").cast("double") / F.col("requests")).alias("error_rate"),
        timestamp_lit(run_ts).alias("processed_at"),
        string_lit(job_name).alias("processed_by"),
    )


def minute_metrics(
    events: DataFrame, run_ts: dt.datetime | Column, job_name: str | Column = DEFAULT_JOB_NAME
) -> DataFrame:
    """Per service and UTC minute with events: request count, mean latency
    with missing as 0, and error rate. No rows for empty minutes."""
    return metrics_from_totals(minute_totals(events), run_ts, job_name).select(*METRICS_COLUMNS)


def with_bucket_start(metrics: DataFrame) -> DataFrame:
    """Metric rows with their UTC ``bucket_start``."""
    return metrics.select(
        "*", bucket_start(F.col("event_date"), F.col("event_hour"), F.col("event_minute")).alias("bucket_start")
    )


def sliding_error_rate(events: DataFrame, width_minutes: int = 5) -> DataFrame:
    """Error rate per service over windows ``[s, s + width)`` for every whole
    UTC minute ``s``, one row per window holding at least one event.

    Events are first summed per minute, then each minute's totals are
    credited to the ``width`` windows that contain it, so the expansion works
    on minute totals rather than on events.
    """
    per_minute = (
        with_service(events)
        .groupBy("service", F.date_trunc("minute", "event_ts").alias("minute_start"))
        .agg(F.count(F.lit(1)).alias("requests"), F.sum(is_error(F.col("status_code"))).alias("errors"))
    )
    spread = per_minute.select(
        "service",
        "requests",
        "errors",
        F.explode(F.sequence(F.lit(0), F.lit(width_minutes - 1))).alias("_back"),
        "minute_start",
    ).select(
        "service",
        "requests",
        "errors",
        F.timestamp_seconds(F.unix_timestamp("minute_start") - F.col("_back") * F.lit(60)).alias("window_start"),
    )
    return (
        spread.groupBy("service", "window_start")
        .agg(F.sum("requests").cast("long").alias("requests"), F.sum("errors").cast("long").alias("errors"))
        .select(
            "service",
            "window_start",
            F.timestamp_seconds(F.unix_timestamp("window_start") + F.lit(width_minutes * 60)).alias("window_end"),
            "requests",
            "errors",
            (F.col("errors") / F.col("requests")).alias("error_rate"),
        )
    )


# Reference SQL (DuckDB) --------------------------------------------------------------

_ERROR = "CASE WHEN status_code IS NOT NULL AND status_code NOT BETWEEN 200 AND 299 THEN 1 ELSE 0 END"

CLASSIFIED_EVENTS_SQL = (
    PARSED_FEED_SQL
    + DEDUPLICATED_CTE
    + f"""SELECT event_id, service, strftime(event_ts, '%Y-%m-%d') AS event_date,
       CAST(hour(event_ts) AS BIGINT) AS event_hour, CAST(minute(event_ts) AS BIGINT) AS event_minute,
       CAST({_ERROR} AS INTEGER) AS is_error
FROM deduplicated"""
)

EVENTS_WITH_SERVICE_SQL = (
    PARSED_FEED_SQL + DEDUPLICATED_CTE + f"SELECT {EVENT_SELECT} FROM deduplicated WHERE service IS NOT NULL"
)

# Appends the CTE `feed_metrics` (per-minute metrics of the feed) after `deduplicated`.
FEED_METRICS_CTE = f""", feed_metrics AS (
  SELECT service, strftime(date_trunc('minute', event_ts), '%Y-%m-%d') AS event_date,
         CAST(hour(date_trunc('minute', event_ts)) AS BIGINT) AS event_hour,
         CAST(minute(date_trunc('minute', event_ts)) AS BIGINT) AS event_minute,
         count(*) AS request_count,
         CAST(sum(coalesce(latency_ms, 0)) AS DOUBLE) / count(*) AS avg_latency_ms,
         CAST(sum({_ERROR}) AS DOUBLE) / count(*) AS error_rate,
         (SELECT run_ts FROM run) AS processed_at, (SELECT job_name FROM run) AS processed_by,
         date_trunc('minute', event_ts) AS bucket_start
  FROM deduplicated WHERE service IS NOT NULL
  GROUP BY service, date_trunc('minute', event_ts)
)
"""

METRICS_SELECT = (
    "service, event_date, event_hour, event_minute, request_count, avg_latency_ms, error_rate, "
    "processed_at, processed_by"
)

MINUTE_METRICS_SQL = PARSED_FEED_SQL + DEDUPLICATED_CTE + FEED_METRICS_CTE + f"SELECT {METRICS_SELECT} FROM feed_metrics"

SLIDING_ERROR_RATE_SQL = (
    PARSED_FEED_SQL
    + DEDUPLICATED_CTE
    + f""", spread AS (
  SELECT service, date_trunc('minute', event_ts) - to_minutes(k) AS window_start, {_ERROR} AS is_error
  FROM deduplicated, unnest(range(5)) AS t(k)
  WHERE service IS NOT NULL
)
SELECT service, window_start, window_start + to_minutes(5) AS window_end, count(*) AS requests,
       CAST(sum(is_error) AS BIGINT) AS errors, CAST(sum(is_error) AS DOUBLE) / count(*) AS error_rate
FROM spread GROUP BY service, window_start"""
)
