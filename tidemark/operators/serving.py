"""Read queries over the stored events and metrics tables.

Every argument is optional and the supplied ones are ANDed. Both ends of a
time range are inclusive and a reversed range matches nothing. A service
filter never matches a NULL service. The filters are plain column predicates
on stored columns, so they reach the Parquet scan as pushed filters; the
bucket-start predicate of ``list_metrics`` is computed, so it is paired with
a redundant ``event_date`` range that can be pushed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.literals import timestamp_lit
from tidemark.operators.metrics import bucket_start, is_error
from tidemark.schemas import AGGREGATE_SCHEMA, EVENT_COLUMNS, EVENT_TYPES, SERVICES

TimeBound = dt.datetime | str | None


def check_member(value: str | None, members: Sequence[str], name: str) -> None:
    """Raise ``ValueError`` unless ``value`` is None or one of ``members``."""
    if value is not None and value not in members:
        raise ValueError(f"{name} must be one of {', '.join(members)}; got {value!r}")


def to_bound(value: TimeBound, name: str) -> dt.datetime | None:
    """A time bound as an aware UTC datetime; naive values are read as UTC."""
    if value is None:
        return None
    if isinstance(value, str):
        try:
            value = dt.datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
        except ValueError as exc:
            raise ValueError(f"{name} must be a timestamp; got {value!r}") from exc
    if not isinstance(value, dt.datetime):
        raise ValueError(f"{name} must be a timestamp; got {value!r}")
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.UTC)
    return value.astimezone(dt.UTC)


def _time_range(column: Column, start: dt.datetime | None, end: dt.datetime | None) -> Column:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (column >= timestamp_lit(start))
    if end is not None:
        cond = cond & (column <= timestamp_lit(end))
    return cond


def _in_days(events: DataFrame, start: dt.datetime | None, end: dt.datetime | None) -> Column:
    """The days that a time range spans, for tables laid out by ``event_date``:
    a scan then skips the folders of all other days."""
    cond = F.lit(True)
    if "event_date" in events.columns:
        if start is not None:
            cond = cond & (F.col("event_date") >= F.lit(start.date()))
        if end is not None:
            cond = cond & (F.col("event_date") <= F.lit(end.date()))
    return cond


def list_events(
    events: DataFrame,
    service: str | None = None,
    event_type: str | None = None,
    start_ts: TimeBound = None,
    end_ts: TimeBound = None,
) -> DataFrame:
    """Stored events matching every supplied filter; no ordering or paging.
    A table laid out by ``event_date`` is read only for the days in range."""
    check_member(service, SERVICES, "service")
    check_member(event_type, EVENT_TYPES, "event_type")
    start, end = to_bound(start_ts, "start_ts"), to_bound(end_ts, "end_ts")
    cond = _in_days(events, start, end) & _time_range(F.col("event_ts"), start, end)
    if service is not None:
        cond = cond & (F.col("service") == F.lit(service))
    if event_type is not None:
        cond = cond & (F.col("event_type") == F.lit(event_type))
    return events.filter(cond).select(*EVENT_COLUMNS)


def get_event(events: DataFrame, event_id: str) -> DataFrame:
    """The stored event with exactly this id, or no row. Where files carry
    Bloom filters on the id, row groups without it aren't read."""
    if not isinstance(event_id, str):
        raise ValueError(f"event_id must be a string; got {event_id!r}")
    return events.filter(F.col("event_id") == F.lit(event_id)).select(*EVENT_COLUMNS).limit(1)


def list_metrics(
    metrics: DataFrame,
    service: str | None = None,
    start_ts: TimeBound = None,
    end_ts: TimeBound = None,
) -> DataFrame:
    """Stored metric rows, repeats included, whose bucket start lies in range."""
    check_member(service, SERVICES, "service")
    start, end = to_bound(start_ts, "start_ts"), to_bound(end_ts, "end_ts")
    start_col = bucket_start(F.col("event_date"), F.col("event_hour"), F.col("event_minute"))
    cond = _time_range(start_col, start, end)
    # The computed bucket start cannot be pushed to the scan; the date range
    # implied by the bounds can (dates are 'yyyy-MM-dd', so text order is date order).
    if start is not None:
        cond = cond & (F.col("event_date") >= F.lit(start.strftime("%Y-%m-%d")))
    if end is not None:
        cond = cond & (F.col("event_date") <= F.lit(end.strftime("%Y-%m-%d")))
    if service is not None:
        cond = cond & (F.col("service") == F.lit(service))
    return metrics.filter(cond)


def _aggregate_columns() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("request_count"),
        F.avg("latency_ms").alias("avg_latency_ms"),
        F.avg(is_error(F.col("status_code"))).alias("error_rate"),
    ]


def aggregate_metrics(
    events: DataFrame,
    service: str | None = None,
    start_ts: TimeBound = None,
    end_ts: TimeBound = None,
) -> DataFrame:
    """Exactly one row over the matching stored events: ``service`` echoes
    the argument, the mean latency skips NULLs, and no match gives
    ``(service, 0, 0.0, 0.0)``."""
    matched = list_events(events, service=service, start_ts=start_ts, end_ts=end_ts)
    return matched.agg(*_aggregate_columns()).select(
        F.lit(service).cast("string").alias("service"),
        F.col("request_count").cast("long").alias("request_count"),
        F.coalesce(F.col("avg_latency_ms"), F.lit(0.0)).alias("avg_latency_ms"),
        F.coalesce(F.col("error_rate"), F.lit(0.0)).alias("error_rate"),
    )


def aggregate_metrics_by_service(
    events: DataFrame, start_ts: TimeBound = None, end_ts: TimeBound = None
) -> DataFrame:
    """The on-demand aggregate for every service value at once (NULL service
    as its own row) over an optional inclusive event-time range."""
    matched = list_events(events, start_ts=start_ts, end_ts=end_ts)
    return (
        matched.groupBy("service")
        .agg(*_aggregate_columns())
        .select(
            "service",
            F.col("request_count").cast("long").alias("request_count"),
            F.coalesce(F.col("avg_latency_ms"), F.lit(0.0)).alias("avg_latency_ms"),
            F.col("error_rate"),
        )
    )


def register_views(spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
    """Register each table as a temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_sql(
    spark: SparkSession,
    sql: str,
    params: Sequence[object] | Mapping[str, object] | None = None,
    tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run a Spark SQL query or statement with positional (``?``) or named
    (``:name``) parameters, after registering ``tables`` as views."""
    if tables:
        register_views(spark, tables)
    if params is None:
        return spark.sql(sql)
    if isinstance(params, Mapping):
        return spark.sql(sql, args=dict(params))
    return spark.sql(sql, args=list(params))


AGGREGATE_COLUMNS = tuple(f.name for f in AGGREGATE_SCHEMA.fields)


# Reference SQL (DuckDB) --------------------------------------------------------------

# Stored events with times as naive UTC timestamps, as the CTE `stored`.
STORED_EVENTS_CTE = """WITH stored AS (
  SELECT event_id, timezone('UTC', event_ts) AS event_ts, service, event_type, latency_ms, status_code,
         user_id, timezone('UTC', processed_at) AS processed_at, processed_by
  FROM event_store
)
"""

STORED_METRICS_SQL = """SELECT service, event_date, event_hour, event_minute, request_count, avg_latency_ms,
       error_rate, timezone('UTC', processed_at) AS processed_at, processed_by
FROM metric_store"""

ALL_STORED_EVENTS_SQL = STORED_EVENTS_CTE + "SELECT * FROM stored"

PLACEHOLDER_EVENT_SQL = (
    STORED_EVENTS_CTE + "SELECT * FROM stored WHERE event_id = '00000000-0000-0000-0000-000000000000' LIMIT 1"
)

_ERROR_SQL = "CASE WHEN status_code IS NOT NULL AND status_code NOT BETWEEN 200 AND 299 THEN 1 ELSE 0 END"

OVERALL_AGGREGATE_SQL = (
    STORED_EVENTS_CTE
    + f"""SELECT CAST(NULL AS VARCHAR) AS service, count(*) AS request_count,
       coalesce(avg(latency_ms), 0.0) AS avg_latency_ms, coalesce(avg({_ERROR_SQL}), 0.0) AS error_rate
FROM stored"""
)

AGGREGATE_BY_SERVICE_SQL = (
    STORED_EVENTS_CTE
    + f"""SELECT service, count(*) AS request_count, coalesce(avg(latency_ms), 0.0) AS avg_latency_ms,
       avg({_ERROR_SQL}) AS error_rate
FROM stored GROUP BY service"""
)
