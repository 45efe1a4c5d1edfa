"""Anomaly flags for per-minute service metrics.

Each service's normal behaviour is learned from the current rows of the
stored metric history: the request-weighted mean and standard deviation of
its per-minute error rate and mean latency. New minutes are scored as
z-scores against their service's profile and flagged when either score
exceeds a threshold with enough traffic to matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.dedup import latest_metric_rows
from tidemark.operators.metrics import with_bucket_start


def service_profiles(metric_history: DataFrame) -> DataFrame:
    """Per service: minutes, and weighted mean and deviation of error rate
    and latency over its current stored rows."""
    current = latest_metric_rows(metric_history)
    w = F.col("request_count").cast("double")

    def mean(c: str):
        return F.sum(F.col(c) * w) / F.sum(w)

    def var(c: str):
        return F.greatest(F.sum(F.col(c) * F.col(c) * w) / F.sum(w) - mean(c) * mean(c), F.lit(0.0))

    return current.groupBy("service").agg(
        F.count(F.lit(1)).alias("history_minutes"),
        mean("error_rate").alias("error_rate_mean"),
        F.sqrt(var("error_rate")).alias("error_rate_std"),
        mean("avg_latency_ms").alias("latency_mean"),
        F.sqrt(var("avg_latency_ms")).alias("latency_std"),
    )


def _z(value: str, mean: str, std: str):
    return F.when(F.col(std) > 0, (F.col(value) - F.col(mean)) / F.col(std))


def flag_anomalous_minutes(
    metric_history: DataFrame, new_minutes: DataFrame, threshold: float = 3.0, min_requests: int = 5
) -> DataFrame:
    """Every new minute with its z-scores against its service's profile and
    an ``is_anomaly`` flag. Services without history get NULL scores."""
    profiles = service_profiles(metric_history)
    scored = with_bucket_start(new_minutes).join(profiles, "service", "left")
    error_z = _z("error_rate", "error_rate_mean", "error_rate_std")
    latency_z = _z("avg_latency_ms", "latency_mean", "latency_std")
    return scored.select(
        "service",
        "bucket_start",
        "request_count",
        "error_rate",
        "avg_latency_ms",
        error_z.alias("error_z"),
        latency_z.alias("latency_z"),
        (
            (F.col("request_count") >= min_requests)
            & ((F.coalesce(error_z, F.lit(0.0)) > threshold) | (F.coalesce(latency_z, F.lit(0.0)) > threshold))
        ).alias("is_anomaly"),
    )
