"""Analytics over stored events: traffic, errors, latency and users.

Service is a group key with NULL as its own group throughout. Times are UTC.
Shares against a total use a scalar subquery (``DataFrame.scalar``), which
Spark runs once and inlines as a value, instead of a join. Exact percentiles
and distinct counts are built from pre-aggregated (group, value) counts so
that a heavily loaded group never lands in one task as raw rows.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.metrics import is_error, with_bucket_start
from tidemark.operators.serving import STORED_EVENTS_CTE
from tidemark.schemas import SERVICES

PERCENTILES = (("p50", 0.50), ("p95", 0.95), ("p99", 0.99))


def hour_start(ts: str = "event_ts"):
    return F.date_trunc("hour", ts).alias("hour_start")


def worst_error_rate_last_hour(events: DataFrame, window_minutes: int = 60) -> DataFrame:
    """Services ranked by error rate over ``[T - window, T]``, T the latest
    event time; equal rates share a rank (competition ranking)."""
    latest = events.select(F.max("event_ts")).scalar()
    # The subtraction is part of the subquery, so the bound is a plain value that reaches the scan.
    first = F.timestamp_micros(F.unix_micros(F.max("event_ts")) - F.lit(window_minutes * 60_000_000))
    since = events.select(first).scalar()
    recent = events.filter(F.col("service").isNotNull() & (F.col("event_ts") >= since) & (F.col("event_ts") <= latest))
    per_service = recent.groupBy("service").agg(
        F.count(F.lit(1)).alias("request_count"), F.avg(is_error(F.col("status_code"))).alias("error_rate")
    )
    # At most one row per service, so this window runs over a handful of rows.
    return per_service.select(
        "service",
        "request_count",
        "error_rate",
        F.rank().over(Window.orderBy(F.desc("error_rate"))).alias("rank"),
    )


def service_health(events: DataFrame, metrics: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """One row per known service: its requests, mean latency and error rate in
    the hour before ``at`` (both ends included), the mean latency of the hour
    before that and the change, the start of its worst minute and its rank by
    error rate. Mean latencies are 0, and changes null, without any latency."""
    if at is None:
        at = events.agg(F.max("event_ts")).first()[0]
    last = F.lit(at).cast("timestamp")
    hour = F.expr("INTERVAL 1 HOUR")
    known = events.sparkSession.createDataFrame([(s,) for s in SERVICES], "service string")
    now, earlier = F.col("event_ts") >= last - hour, F.col("event_ts") <= last - hour
    recent = events.filter(F.col("event_ts").between(last - hour - hour, last))
    latency = F.col("latency_ms").cast("double")
    totals = recent.groupBy("service").agg(
        F.count_if(now).alias("requests"),
        F.avg(F.when(now, latency)).alias("latency"),
        F.avg(F.when(now, is_error(F.col("status_code")))).alias("error_rate"),
        F.avg(F.when(earlier, latency)).alias("earlier_latency"),
    )
    minutes = with_bucket_start(metrics).filter(F.col("bucket_start").between(last - hour, last))
    worst = minutes.groupBy("service").agg(
        F.min_by("bucket_start", F.struct(-F.col("error_rate"), "bucket_start")).alias("worst_minute")
    )
    rate = F.coalesce("error_rate", F.lit(0.0))
    # One row per known service, so the window runs over a handful of rows.
    return known.join(totals, "service", "left").join(worst, "service", "left").select(
        "service",
        F.coalesce("requests", F.lit(0)).cast("long").alias("requests"),
        F.coalesce("latency", F.lit(0.0)).alias("avg_latency_ms"),
        rate.alias("error_rate"),
        F.coalesce("earlier_latency", F.lit(0.0)).alias("prev_avg_latency_ms"),
        (F.col("latency") - F.col("earlier_latency")).alias("latency_change_ms"),
        "worst_minute",
        F.rank().over(Window.orderBy(rate.desc())).alias("error_rank"),
    )


def daily_service_summary(events: DataFrame) -> DataFrame:
    """Per service and UTC day: requests, mean latency (NULL when none),
    error rate and distinct users (exact ids).

    Events are first combined per (service, day, user), then per (service,
    day); distinct users are the rows of the first step, so no row is
    duplicated for the distinct count.
    """
    per_user = events.groupBy("service", F.to_date("event_ts").alias("event_date"), "user_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("latency_ms").cast("decimal(20,0)")).cast("decimal(38,0)").alias("_latency_sum"),
        F.count("latency_ms").alias("_latency_n"),
        F.sum(is_error(F.col("status_code"))).alias("_errors"),
    )
    return per_user.groupBy("service", "event_date").agg(
        F.sum("_n").cast("long").alias("requests"),
        (F.sum("_latency_sum").cast("double") / F.sum("_latency_n")).alias("avg_latency_ms"),
        (F.sum("_errors") / F.sum("_n")).alias("error_rate"),
        F.count(F.lit(1)).alias("users"),
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value: str, quantiles=PERCENTILES, count_name: str = "samples"
) -> DataFrame:
    """Nearest-rank percentiles per group: the k-th smallest value with
    ``k = ceil(q * n)``, so every result occurs in the data.

    Values are first counted per (group, value), which combines on the map
    side; the running count then only walks each group's distinct values.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*keys)
    running = counts.select(
        *keys,
        value,
        F.sum("_n").over(group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cum"),
        F.sum("_n").over(group).alias("_total"),
    )
    picks = [
        F.min(F.when(F.col("_cum") >= F.ceil(F.col("_total") * F.lit(q)), F.col(value))).alias(name)
        for name, q in quantiles
    ]
    return running.groupBy(*keys).agg(F.max("_total").cast("long").alias(count_name), *picks)


def latency_percentiles(events: DataFrame) -> DataFrame:
    """Exact p50, p95 and p99 latency per service and UTC hour."""
    hourly = events.select("service", hour_start(), "latency_ms")
    return exact_percentiles(hourly, ["service", "hour_start"], "latency_ms")


def approx_latency_percentiles(events: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """p50, p95 and p99 per service and hour from a quantile sketch whose rank
    error stays well inside ``rank_error``; ``samples`` is exact."""
    accuracy = max(100, int(math.ceil(10.0 / rank_error)))
    qs = [q for _, q in PERCENTILES]
    sketch = (
        events.filter(F.col("latency_ms").isNotNull())
        .groupBy("service", hour_start())
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.percentile_approx("latency_ms", qs, accuracy).alias("_q"),
        )
    )
    return sketch.select(
        "service",
        "hour_start",
        "samples",
        *[F.col("_q")[i].cast("long").alias(name) for i, (name, _) in enumerate(PERCENTILES)],
    )


def distinct_users_by_hour(events: DataFrame) -> DataFrame:
    """Exact distinct user ids per service and UTC hour."""
    return events.groupBy("service", hour_start()).agg(F.count_distinct("user_id").alias("users"))


def approx_distinct_users_by_hour(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct user ids per service and hour."""
    return events.groupBy("service", hour_start()).agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("users_estimate")
    )


def top_users_by_requests(events: DataFrame, k: int = 10) -> DataFrame:
    """The k users with the most events (ties by user id, code-point order),
    with their share of all events."""
    if not isinstance(k, int) or k < 1:
        raise ValueError(f"k must be a positive integer; got {k!r}")
    total = events.select(F.count(F.lit(1))).scalar()
    per_user = events.groupBy("user_id").agg(F.count(F.lit(1)).alias("requests"))
    top = per_user.orderBy(F.desc("requests"), F.asc("user_id")).limit(k)
    # k rows at most: ranking them in one partition is cheap.
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("requests"), F.asc("user_id"))).alias("rank"),
        "user_id",
        "requests",
        (F.col("requests") / total).alias("share"),
    )


def status_class(status: str = "status_code"):
    return F.when(F.col(status).isNull(), F.lit("none")).otherwise(
        F.concat(F.floor(F.col(status) / 100).cast("string"), F.lit("xx"))
    )


def status_code_breakdown(events: DataFrame) -> DataFrame:
    """Per service, events per status class ('1xx'..'5xx', 'none') and their
    share of the service's events."""
    per_class = events.groupBy("service", status_class().alias("status_class")).agg(
        F.count(F.lit(1)).alias("events")
    )
    # At most six rows per service value reach this window.
    return per_class.select(
        "service",
        "status_class",
        "events",
        (F.col("events") / F.sum("events").over(Window.partitionBy("service"))).alias("share"),
    )


def event_type_mix(events: DataFrame) -> DataFrame:
    """Per service and event type: events and error events."""
    return events.groupBy("service", "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.sum(is_error(F.col("status_code"))).cast("long").alias("error_events")
    )


def service_traffic_share(events: DataFrame) -> DataFrame:
    """Per UTC hour, each service's events and share of the hour's events."""
    per_hour = events.groupBy(hour_start(), "service").agg(F.count(F.lit(1)).alias("events"))
    # A handful of service rows per hour reach this window.
    return per_hour.select(
        "hour_start",
        "service",
        "events",
        (F.col("events") / F.sum("events").over(Window.partitionBy("hour_start"))).alias("share"),
    )


# Reference SQL (DuckDB) --------------------------------------------------------------

_ERROR_SQL = "CASE WHEN status_code IS NOT NULL AND status_code NOT BETWEEN 200 AND 299 THEN 1 ELSE 0 END"

WORST_ERROR_RATE_LAST_HOUR_SQL = (
    STORED_EVENTS_CTE
    + f""", recent AS (
  SELECT service, count(*) AS request_count, avg({_ERROR_SQL}) AS error_rate
  FROM stored
  WHERE service IS NOT NULL
    AND event_ts BETWEEN (SELECT max(event_ts) FROM stored) - INTERVAL 1 HOUR AND (SELECT max(event_ts) FROM stored)
  GROUP BY service
)
SELECT service, request_count, error_rate, CAST(rank() OVER (ORDER BY error_rate DESC) AS INTEGER) AS rank
FROM recent"""
)

DAILY_SERVICE_SUMMARY_SQL = (
    STORED_EVENTS_CTE
    + f"""SELECT service, CAST(event_ts AS DATE) AS event_date, count(*) AS requests,
       avg(latency_ms) AS avg_latency_ms, avg({_ERROR_SQL}) AS error_rate, count(DISTINCT user_id) AS users
FROM stored GROUP BY service, CAST(event_ts AS DATE)"""
)

LATENCY_PERCENTILES_SQL = (
    STORED_EVENTS_CTE
    + """, ranked AS (
  SELECT service, date_trunc('hour', event_ts) AS hour_start, latency_ms,
         row_number() OVER (PARTITION BY service, date_trunc('hour', event_ts) ORDER BY latency_ms) AS k,
         count(*) OVER (PARTITION BY service, date_trunc('hour', event_ts)) AS n
  FROM stored WHERE latency_ms IS NOT NULL
)
SELECT service, hour_start, max(n) AS samples,
       min(latency_ms) FILTER (WHERE k >= ceil(0.50 * n)) AS p50,
       min(latency_ms) FILTER (WHERE k >= ceil(0.95 * n)) AS p95,
       min(latency_ms) FILTER (WHERE k >= ceil(0.99 * n)) AS p99
FROM ranked GROUP BY service, hour_start"""
)

DISTINCT_USERS_BY_HOUR_SQL = (
    STORED_EVENTS_CTE
    + """SELECT service, date_trunc('hour', event_ts) AS hour_start, count(DISTINCT user_id) AS users
FROM stored GROUP BY service, date_trunc('hour', event_ts)"""
)

TOP_USERS_BY_REQUESTS_SQL = (
    STORED_EVENTS_CTE
    + """, per_user AS (SELECT user_id, count(*) AS requests FROM stored GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, user_id ASC) AS INTEGER) AS rank, user_id, requests,
       requests / (SELECT count(*) FROM stored) AS share
FROM per_user ORDER BY requests DESC, user_id ASC LIMIT 10"""
)

STATUS_CODE_BREAKDOWN_SQL = (
    STORED_EVENTS_CTE
    + """, classes AS (
  SELECT service,
         CASE WHEN status_code IS NULL THEN 'none' ELSE CAST(status_code // 100 AS VARCHAR) || 'xx' END AS status_class,
         count(*) AS events
  FROM stored GROUP BY ALL
)
SELECT service, status_class, events, events / sum(events) OVER (PARTITION BY service) AS share FROM classes"""
)

EVENT_TYPE_MIX_SQL = (
    STORED_EVENTS_CTE
    + f"""SELECT service, event_type, count(*) AS events, CAST(sum({_ERROR_SQL}) AS BIGINT) AS error_events
FROM stored GROUP BY service, event_type"""
)

SERVICE_TRAFFIC_SHARE_SQL = (
    STORED_EVENTS_CTE
    + """, per_hour AS (
  SELECT date_trunc('hour', event_ts) AS hour_start, service, count(*) AS events FROM stored GROUP BY ALL
)
SELECT hour_start, service, events, events / sum(events) OVER (PARTITION BY hour_start) AS share FROM per_hour"""
)
