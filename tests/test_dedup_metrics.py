"""Deduplication and per-minute metrics of made-up deliveries, with worked answers."""

from __future__ import annotations

import datetime as dt

from helpers import RUN_TS, at, feed, request

from tidemark.operators.dedup import deduplicate_events, dedupe_within_hour, latest_metric_rows
from tidemark.operators.metrics import classify_events, minute_metrics, sliding_error_rate, with_service
from tidemark.operators.validate import parse_lines, valid_events
from tidemark.schemas import METRICS_SCHEMA

# Deliveries around a failing payment service. Comments tell what becomes of each.
DELIVERIES = [
    request("p1", "19:58:59", "payments", 201, 80),
    request("p2", "19:58:03", "payments", 503, 900),  # replaced by the retry's report below
    request("p3", "19:58:10", "payments", 302),  # an error without a latency
    request("p2", "19:59:40", "payments", 200, 40),
    request("p1", "19:57:00", "payments", 503, 70),  # older than the stored version
    request("p4", "19:59:59", "payments", None, 20),  # no status, so no error
    request("p5", "19:59:00", "payments", 700, 5),  # refused
    request("s1", "19:59:30", "search", 299, 11),
    request("s1", "19:59:30", "search", 299, 11),  # delivered twice
    request("s2", "19:59:31", "search", 199, 13),
    request("n1", "19:59:31", None, 500, 17),  # counted nowhere, but stored
    request("s3", "19:59:00", "search", 200, 1),
    request("s3", "20:00:00", None, 200, 1),  # the later version names no service
]
WORKED_MINUTES = {
    ("payments", "2026-05-07", 19, 58): (2, 40.0, 0.5),  # p1, p3
    ("payments", "2026-05-07", 19, 59): (2, 30.0, 0.0),  # p2, p4
    ("search", "2026-05-07", 19, 59): (2, 12.0, 0.5),  # s1, s2
}


def valid(spark, raws=DELIVERIES):
    return valid_events(parse_lines(feed(spark, raws), RUN_TS))


def test_minutes_of_a_failing_service(spark):
    rows = minute_metrics(deduplicate_events(valid(spark)), RUN_TS, "night-load").collect()
    assert {tuple(row[:4]): tuple(row[4:7]) for row in rows} == WORKED_MINUTES
    assert len(rows) == len(WORKED_MINUTES)
    assert {tuple(row[7:]) for row in rows} == {(RUN_TS, "night-load")}


def test_latest_versions_are_stored(spark):
    events = deduplicate_events(valid(spark))
    times = {row.event_id: row.event_ts for row in events.collect()}
    expected = {"p1": "19:58:59", "p2": "19:59:40", "p3": "19:58:10", "p4": "19:59:59", "s1": "19:59:30",
                "s2": "19:59:31", "s3": "20:00:00", "n1": "19:59:31"}
    assert times == {name: at(clock) for name, clock in expected.items()}
    assert events.count() == len(expected)
    assert {row.event_id for row in events.collect()} - {row.event_id for row in with_service(events).collect()} == {"n1", "s3"}
    flags = {row.event_id: row.is_error for row in classify_events(events).collect()}
    assert {name for name, flag in flags.items() if flag} == {"p3", "s2", "n1"}


def test_versions_of_one_time_are_told_apart_by_their_values(spark):
    """A service beats none, then the later name, the longer latency and the higher status win."""
    versions = [("auth", 599, 90), ("search", 200, 30), ("search", 404, 30), ("search", 599, None), (None, 599, 95)]
    for order in (versions, versions[::-1]):
        [row] = deduplicate_events(valid(spark, [request("tie", "12:00", *v) for v in order])).collect()
        assert (row.service, row.latency_ms, row.status_code) == ("search", 30, 404)


def test_deduplication_does_not_depend_on_how_rows_are_dealt(spark):
    events = valid(spark)
    once = deduplicate_events(events)
    assert sorted(once.collect()) == sorted(deduplicate_events(once.union(events.repartition(7))).collect())


def test_one_version_for_every_hour(spark):
    clocks = ["08:00", "08:59:59", "09:00", "08:30", "11:10"]
    rows = dedupe_within_hour(valid(spark, [request("h", clock) for clock in clocks])).collect()
    expected = {"08:00": "08:59:59", "09:00": "09:00", "11:00": "11:10"}
    assert {row.window_start: row.event_ts for row in rows} == {at(hour): at(clock) for hour, clock in expected.items()}


def test_sliding_windows_over_two_requests(spark):
    rows = sliding_error_rate(valid(spark, [request("w1", "00:02:10", status=500), request("w2", "00:04:50")])).collect()
    first = at("00:00") - dt.timedelta(minutes=2)
    rates = {int((row.window_start - first).total_seconds()) // 60: row.error_rate for row in rows}
    # Windows from 23:58 to 00:04; those that hold both requests start from 00:00 to 00:02.
    assert rates == {0: 1.0, 1: 1.0, 2: 0.5, 3: 0.5, 4: 0.5, 5: 0.0, 6: 0.0}
    assert all(row.window_end - row.window_start == dt.timedelta(minutes=5) for row in rows)


def test_the_last_run_of_a_minute_counts(spark):
    def row(service, run, requests):
        return (service, "2026-05-07", 6, 30, requests, 2.5, 0.25, at(run), "load")

    store = [row("auth", "07:00", 9), row("auth", "09:00", 4), row("auth", "09:00", 4), row("search", "08:00", 1)]
    rows = latest_metric_rows(spark.createDataFrame(store, METRICS_SCHEMA)).collect()
    assert sorted(map(tuple, rows)) == [store[1], store[3]]
