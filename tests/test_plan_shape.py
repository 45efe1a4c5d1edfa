"""Physical plan checks: built-in expressions only, one parse, pushed filters."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from helpers import RUN_TS

from tidemark.operators import series
from tidemark.operators.dedup import deduplicate_events
from tidemark.operators.metrics import minute_metrics
from tidemark.operators.serving import list_events
from tidemark.operators.validate import parse_lines, valid_events
from tidemark.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_validation_runs_without_python(spark, small_dir):
    feed = read_table(spark, small_dir, "feed_lines")
    text = plan(minute_metrics(deduplicate_events(valid_events(parse_lines(feed, RUN_TS))), RUN_TS))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_each_line_parsed_once_even_when_filtered(spark, small_dir):
    feed = read_table(spark, small_dir, "feed_lines")
    filtered = valid_events(parse_lines(feed, RUN_TS)).filter("service IS NOT NULL AND latency_ms > 0")
    optimized = filtered._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("try_parse_json") + optimized.count("parseJson") == 1


def test_dedup_combines_before_the_shuffle(spark, small_dir):
    feed = read_table(spark, small_dir, "feed_lines")
    text = plan(deduplicate_events(valid_events(parse_lines(feed, RUN_TS))))
    assert "partial_max" in text


def test_event_filters_reach_the_scan(spark, small_dir):
    events = read_table(spark, small_dir, "event_store")
    text = plan(list_events(events, service="auth", start_ts="2026-03-16T14:00:00Z", end_ts="2026-03-16T15:00:00Z"))
    assert "PushedFilters: [IsNotNull(event_ts), IsNotNull(service)" in text or "EqualTo(service,auth)" in text
    assert "GreaterThanOrEqual(event_ts" in text


def test_latency_baseline_smooths_each_day_by_itself(spark):
    """Equal to the recurrence over the whole history, though no task holds it."""
    start = dt.datetime(2025, 3, 1, 23, 0)
    minutes = [start + dt.timedelta(minutes=17 * i) for i in range(250)]
    rows = [(s, m.date(), m.hour, m.minute, float((i * 37 + len(s)) % 101)) for s in ("auth", "search") for i, m in enumerate(minutes)]
    metrics = spark.createDataFrame(rows, "service string, event_date date, event_hour int, event_minute int, avg_latency_ms double")
    found = series.ewma_latency_baseline(metrics, 0.01)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"FlatMapGroupsInPandas \[service#\d+, day#\d+\]", plan)
    got = {}
    for r in found.orderBy("service", "bucket_start").collect():
        got.setdefault(r.service, []).append((r.baseline, r.deviation))
    for service, pairs in got.items():
        latencies = [r[4] for r in rows if r[0] == service]
        assert pairs[0] == (pytest.approx(latencies[0]), None) and len(pairs) == 250
        before = latencies[0]
        for latency, (baseline, deviation) in zip(latencies[1:], pairs[1:]):
            assert deviation == pytest.approx(latency - before)
            before = 0.01 * latency + 0.99 * before
            assert baseline == pytest.approx(before)
