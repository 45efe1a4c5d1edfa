"""Time-series views of per-minute metrics: current rows, trends, rollups,
rankings, smoothing and spike detection.

The inputs here are metric tables, one row per service and minute with
traffic, so per-service windows walk a series of minutes, never raw events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.dedup import CURRENT_METRICS_CTE, DEDUPLICATED_CTE, latest_metric_rows
from tidemark.operators.metrics import FEED_METRICS_CTE, with_bucket_start
from tidemark.operators.serving import check_member
from tidemark.operators.validate import PARSED_FEED_SQL
from tidemark.schemas import SERVICES


def _by_service_in_time():
    return Window.partitionBy("service").orderBy("bucket_start")


def reversed_minute_key(service: str = "service", start: str = "bucket_start"):
    """``service#minute`` with the minute written ``yyyy-MM-ddTHH:mm`` and
    every digit d replaced by 9 - d, so ascending keys list a service's
    minutes newest first."""
    minute = F.date_format(F.col(start), "yyyy-MM-dd'T'HH:mm")
    return F.concat(F.col(service), F.lit("#"), F.translate(minute, "0123456789", "9876543210"))


def metric_row_keys(metric_store: DataFrame) -> DataFrame:
    """Newest-first lookup keys for the current row of each stored bucket."""
    current = with_bucket_start(latest_metric_rows(metric_store))
    return current.select(
        reversed_minute_key().alias("row_key"),
        "service",
        "bucket_start",
        "request_count",
        "avg_latency_ms",
        "error_rate",
    )


def latency_trend(metric_store: DataFrame) -> DataFrame:
    """Per service and bucket: mean latency and its change since the
    service's previous bucket with traffic."""
    current = with_bucket_start(latest_metric_rows(metric_store))
    prev = F.lag("avg_latency_ms").over(_by_service_in_time())
    return current.select(
        "service",
        "bucket_start",
        "avg_latency_ms",
        prev.alias("prev_avg_latency_ms"),
        (F.col("avg_latency_ms") - prev).alias("delta_ms"),
    )


def hourly_service_metrics(metric_store: DataFrame) -> DataFrame:
    """Current per-minute rows rolled up to hours, weighted by request count."""
    current = latest_metric_rows(metric_store)
    weight = F.col("request_count")
    return current.groupBy("service", "event_date", "event_hour").agg(
        F.sum(weight).cast("long").alias("request_count"),
        (F.sum(F.col("avg_latency_ms") * weight) / F.sum(weight)).alias("avg_latency_ms"),
        (F.sum(F.col("error_rate") * weight) / F.sum(weight)).alias("error_rate"),
        F.count(F.lit(1)).alias("minutes"),
    )


def busiest_minutes(metrics: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest service-minutes by request count (ties by service, then
    bucket start)."""
    if not isinstance(k, int) or k < 1:
        raise ValueError(f"k must be a positive integer; got {k!r}")
    order = [F.desc("request_count"), F.asc("service"), F.asc("bucket_start")]
    top = with_bucket_start(metrics).orderBy(*order).limit(k)
    # k rows at most reach this window.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "service",
        "bucket_start",
        "request_count",
        "avg_latency_ms",
        "error_rate",
    )


def recent_service_metrics(metric_store: DataFrame, service: str, n: int = 10) -> DataFrame:
    """The n newest current minutes of one service, newest first."""
    check_member(service, SERVICES, "service")
    if service is None:
        raise ValueError("service is required")
    if not isinstance(n, int) or n < 1:
        raise ValueError(f"n must be a positive integer; got {n!r}")
    current = with_bucket_start(latest_metric_rows(metric_store.filter(F.col("service") == F.lit(service))))
    top = current.orderBy(F.desc("bucket_start")).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("bucket_start"))).alias("rank"),
        "bucket_start",
        "request_count",
        "avg_latency_ms",
        "error_rate",
    )


SMOOTHED_DAY_SCHEMA = T.StructType(
    [
        T.StructField("service", T.StringType()),
        T.StructField("bucket_start", T.TimestampType()),
        T.StructField("avg_latency_ms", T.DoubleType()),
        T.StructField("day", T.DateType()),
        T.StructField("minute", T.LongType()),
        T.StructField("own", T.DoubleType()),
        T.StructField("own_before", T.DoubleType()),
    ]
)


def _smoothed_day(alpha: float):
    """Smooth one service's minutes of one day, from a baseline of 0."""
    import numpy as np
    import pandas as pd

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("bucket_start", kind="stable")
        own = np.zeros(len(pdf) + 1)
        for i, latency in enumerate(pdf["avg_latency_ms"].to_numpy(dtype="float64")):
            own[i + 1] = alpha * latency + (1.0 - alpha) * own[i]
        return pdf.assign(minute=np.arange(1, len(pdf) + 1), own=own[1:], own_before=own[:-1])

    return run


def _carried_baselines(alpha: float):
    """The baseline before each day of one service, from one row per day. The
    first is the first latency, so that the first baseline equals it."""
    import pandas as pd

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day", kind="stable")
        carried = [float(pdf["first_latency"].iloc[0])]
        for own, minutes in zip(pdf["own"], pdf["minutes"]):
            carried.append(own + (1.0 - alpha) ** minutes * carried[-1])
        return pdf[["service", "day"]].assign(carried=carried[:-1], is_first=[i == 0 for i in range(len(pdf))])

    return run


def ewma_latency_baseline(metrics: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Per service, an exponentially smoothed latency baseline over its
    minutes with traffic, and each minute's deviation from the previous
    baseline (NULL for the first minute).

    The baseline is a recurrence over the ordered series, which no built-in
    window expresses. It is linear, so each day is smoothed by itself from 0,
    and the baseline before the day is added with the weight it has left. Only
    one row per day passes through a service's own task.
    """
    if not (0 < alpha <= 1):
        raise ValueError(f"alpha must lie in (0, 1]; got {alpha!r}")
    alpha = float(alpha)
    series = with_bucket_start(metrics).select("service", "bucket_start", "avg_latency_ms", F.to_date("bucket_start").alias("day"))
    smoothed = series.groupBy("service", "day").applyInPandas(_smoothed_day(alpha), SMOOTHED_DAY_SCHEMA)
    days = smoothed.groupBy("service", "day").agg(
        F.max_by("own", "minute").alias("own"),
        F.max("minute").alias("minutes"),
        F.min_by("avg_latency_ms", "minute").alias("first_latency"),
    )
    carried = days.groupBy("service").applyInPandas(_carried_baselines(alpha), "service string, day date, carried double, is_first boolean")
    left = F.lit(1.0 - alpha)
    before = F.col("own_before") + F.pow(left, F.col("minute") - 1) * F.col("carried")
    has_before = ~(F.col("is_first") & (F.col("minute") == 1))
    same_day = F.col("s.service").eqNullSafe(F.col("c.service")) & (F.col("s.day") == F.col("c.day"))
    return smoothed.alias("s").join(carried.alias("c"), same_day).select(
        "s.service",
        "bucket_start",
        "avg_latency_ms",
        (F.col("own") + F.pow(left, "minute") * F.col("carried")).alias("baseline"),
        F.when(has_before, F.col("avg_latency_ms") - before).alias("deviation"),
    )


def error_spike_minutes(metrics: DataFrame, theta: float = 0.2, n: int = 5) -> DataFrame:
    """Buckets with at least n requests and an error rate above theta, with
    the error rate of the service's previous bucket."""
    if not (0 <= theta < 1):
        raise ValueError(f"theta must lie in [0, 1); got {theta!r}")
    if not isinstance(n, int) or n < 1:
        raise ValueError(f"n must be a positive integer; got {n!r}")
    series = with_bucket_start(metrics).select(
        "service",
        "bucket_start",
        "request_count",
        "error_rate",
        F.lag("error_rate").over(_by_service_in_time()).alias("prev_error_rate"),
    )
    return series.filter((F.col("request_count") >= n) & (F.col("error_rate") > theta))


# Reference SQL (DuckDB) --------------------------------------------------------------

METRIC_ROW_KEYS_SQL = (
    CURRENT_METRICS_CTE
    + """SELECT service || '#' || translate(strftime(bucket_start, '%Y-%m-%dT%H:%M'), '0123456789', '9876543210')
         AS row_key, service, bucket_start, request_count, avg_latency_ms, error_rate
FROM current_metrics"""
)

LATENCY_TREND_SQL = (
    CURRENT_METRICS_CTE
    + """SELECT service, bucket_start, avg_latency_ms,
       lag(avg_latency_ms) OVER (PARTITION BY service ORDER BY bucket_start) AS prev_avg_latency_ms,
       avg_latency_ms - lag(avg_latency_ms) OVER (PARTITION BY service ORDER BY bucket_start) AS delta_ms
FROM current_metrics"""
)

HOURLY_SERVICE_METRICS_SQL = (
    CURRENT_METRICS_CTE
    + """SELECT service, event_date, event_hour, CAST(sum(request_count) AS BIGINT) AS request_count,
       sum(avg_latency_ms * request_count) / sum(request_count) AS avg_latency_ms,
       sum(error_rate * request_count) / sum(request_count) AS error_rate,
       count(*) AS minutes
FROM current_metrics GROUP BY service, event_date, event_hour"""
)

RECENT_CHECKOUT_METRICS_SQL = (
    CURRENT_METRICS_CTE
    + """SELECT CAST(row_number() OVER (ORDER BY bucket_start DESC) AS INTEGER) AS rank, bucket_start,
       request_count, avg_latency_ms, error_rate
FROM current_metrics WHERE service = 'checkout' ORDER BY bucket_start DESC LIMIT 10"""
)

_FEED_METRICS = PARSED_FEED_SQL + DEDUPLICATED_CTE + FEED_METRICS_CTE

BUSIEST_MINUTES_SQL = (
    _FEED_METRICS
    + """SELECT CAST(row_number() OVER (ORDER BY request_count DESC, service, bucket_start) AS INTEGER) AS rank,
       service, bucket_start, request_count, avg_latency_ms, error_rate
FROM feed_metrics ORDER BY request_count DESC, service, bucket_start LIMIT 10"""
)

ERROR_SPIKE_MINUTES_SQL = (
    _FEED_METRICS
    + """, with_prev AS (
  SELECT service, bucket_start, request_count, error_rate,
         lag(error_rate) OVER (PARTITION BY service ORDER BY bucket_start) AS prev_error_rate
  FROM feed_metrics
)
SELECT * FROM with_prev WHERE request_count >= 5 AND error_rate > 0.2"""
)

EWMA_LATENCY_BASELINE_SQL = (
    _FEED_METRICS.replace("WITH run AS", "WITH RECURSIVE run AS", 1)
    + """, numbered AS (
  SELECT service, bucket_start, avg_latency_ms,
         row_number() OVER (PARTITION BY service ORDER BY bucket_start) AS i
  FROM feed_metrics
), smoothed(service, i, bucket_start, avg_latency_ms, baseline, deviation) AS (
  SELECT service, i, bucket_start, avg_latency_ms, avg_latency_ms, CAST(NULL AS DOUBLE) FROM numbered WHERE i = 1
  UNION ALL
  SELECT n.service, n.i, n.bucket_start, n.avg_latency_ms,
         0.3 * n.avg_latency_ms + (1 - 0.3) * s.baseline, n.avg_latency_ms - s.baseline
  FROM smoothed s JOIN numbered n ON n.service = s.service AND n.i = s.i + 1
)
SELECT service, bucket_start, avg_latency_ms, baseline, deviation FROM smoothed"""
)
