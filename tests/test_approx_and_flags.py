"""Queries without exact SQL: sketches within their bounds, anomaly flags
against a brute-force computation."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from tidemark.plans import jobs
from tidemark.sources.tables import read_table


@pytest.fixture(scope="module")
def stored(spark, medium_dir):
    return read_table(spark, medium_dir, "event_store").collect()


def hour_of(ts):
    return ts.replace(minute=0, second=0, microsecond=0)


def test_approx_percentiles_within_rank_error(spark, medium_dir, stored):
    groups = defaultdict(list)
    for r in stored:
        if r.latency_ms is not None:
            groups[(r.service, hour_of(r.event_ts))].append(r.latency_ms)
    rows = jobs.approx_latency_percentiles(spark, medium_dir).collect()
    assert len(rows) == len(groups)
    for r in rows:
        values = sorted(groups[(r.service, r.hour_start)])
        n = len(values)
        assert r.samples == n
        for name, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            v = r[name]
            k = math.ceil(q * n)
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert v in values
            assert below <= k - 1 + 0.01 * n and at_or_below >= k - 0.01 * n


def test_approx_distinct_users_within_five_percent(spark, medium_dir, stored):
    users = defaultdict(set)
    for r in stored:
        users[(r.service, hour_of(r.event_ts))].add(r.user_id)
    rows = jobs.approx_distinct_users_by_hour(spark, medium_dir).collect()
    assert len(rows) == len(users)
    for r in rows:
        exact = len(users[(r.service, r.hour_start)])
        if exact < 20:
            assert abs(r.users_estimate - exact) <= 1
        else:
            assert abs(r.users_estimate - exact) <= 0.05 * exact


def test_anomaly_scores_match_brute_force(spark, small_dir):
    store = read_table(spark, small_dir, "metric_store").collect()
    current = {}
    for r in store:
        key = (r.service, r.event_date, r.event_hour, r.event_minute)
        if key not in current or r.processed_at > current[key].processed_at:
            current[key] = r
    profile = {}
    for service in {k[0] for k in current}:
        rows = [r for k, r in current.items() if k[0] == service]
        w = sum(r.request_count for r in rows)
        stats = {}
        for col in ("error_rate", "avg_latency_ms"):
            mean = sum(r[col] * r.request_count for r in rows) / w
            var = max(sum(r[col] ** 2 * r.request_count for r in rows) / w - mean * mean, 0.0)
            stats[col] = (mean, math.sqrt(var))
        profile[service] = stats
    flagged = jobs.error_spike_detector(spark, small_dir).collect()
    assert flagged
    for r in flagged:
        if r.service not in profile:
            assert r.error_z is None and not r.is_anomaly
            continue
        mean, std = profile[r.service]["error_rate"]
        expected = (r.error_rate - mean) / std if std > 0 else None
        assert (r.error_z is None) == (expected is None)
        if expected is not None:
            assert r.error_z == pytest.approx(expected, rel=1e-9, abs=1e-9)
        lat_mean, lat_std = profile[r.service]["avg_latency_ms"]
        lat_z = (r.avg_latency_ms - lat_mean) / lat_std if lat_std > 0 else None
        want = r.request_count >= 5 and ((expected or 0) > 3 or (lat_z or 0) > 3)
        assert r.is_anomaly == want
