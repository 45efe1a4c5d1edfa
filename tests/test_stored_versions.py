"""Tables that runs build on: versions, merges by bucket, daily loads, replays."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from helpers import RUN_TS, at, feed, request, spark_rows

from tidemark.operators.dedup import deduplicate_events
from tidemark.operators.metrics import minute_metrics
from tidemark.operators.serving import get_event, list_events
from tidemark.operators.validate import parse_lines, valid_events
from tidemark.plans import erasure, event_store, jobs, refresh
from tidemark.schemas import EVENT_COLUMNS, EVENT_SCHEMA, FEED_SCHEMA, SERVICES
from tidemark.sources import versions

LONGER = (*SERVICES, "billing")


def valid(spark, *raws, services=SERVICES):
    return valid_events(parse_lines(feed(spark, raws), RUN_TS, services=services))


def no_events(spark):
    return spark.createDataFrame([], EVENT_SCHEMA)


def scan_plan(df) -> str:
    text = df._jdf.queryExecution().executedPlan().toString()
    return next(line for line in text.splitlines() if "FileScan" in line)


def rows_scanned(df) -> int:
    """Rows that the scan of an already planned query hands on."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    leaf = plan.collectLeaves().head()
    return leaf.metrics().apply("numOutputRows").value()


# Versions -------------------------------------------------------------------


def test_versions_name_what_is_current(spark, scratch_dir):
    assert versions.current(spark, scratch_dir) is None
    first = versions.publish(spark, scratch_dir, None, "one", {"a": ["a/run=r1"], "b": ["b/run=r1", None]}, {"n": 3})
    versions.publish(spark, scratch_dir, first, "two", {"a": ["a/run=r2"]})
    now = versions.current(spark, scratch_dir)
    assert (now.number, now.run, now.facts) == (2, "two", {})
    assert now.tables == {"a": ["a/run=r2"], "b": ["b/run=r1", None]}
    assert spark_rows(versions.records(spark, scratch_dir).select("number", "run")) == {(1, "one"): 1, (2, "two"): 1}


def test_readers_keep_the_old_tables_until_a_refresh_ends(spark, scratch_dir, monkeypatch):
    refresh.refresh_tables(spark, feed(spark, [request("a", "10:00")]), scratch_dir, RUN_TS)
    before = {name: spark_rows(df) for name, df in refresh.read_refresh(spark, scratch_dir).items()}

    def stop(*_):
        raise RuntimeError("stopped")

    longer = feed(spark, [request("a", "10:05"), request("b", "11:00"), "not json"])
    with monkeypatch.context() as patched:
        patched.setattr(refresh, "minute_metrics", stop)
        with pytest.raises(RuntimeError):
            refresh.refresh_tables(spark, longer, scratch_dir, RUN_TS)
    assert before == {name: spark_rows(df) for name, df in refresh.read_refresh(spark, scratch_dir).items()}
    refresh.refresh_tables(spark, longer, scratch_dir, RUN_TS)
    assert refresh.read_refresh(spark, scratch_dir)["events"].count() == 2


# Reading refreshed tables -----------------------------------------------------


def test_time_ranges_read_only_their_days(spark, scratch_dir):
    raws = [request("a", "10:00"), request("b", "10:00").replace("05-07", "05-08"), request("c", "10:00").replace("05-07", "05-09")]
    refresh.refresh_tables(spark, feed(spark, raws), scratch_dir, RUN_TS)
    found = list_events(refresh.read_stored(spark, scratch_dir, "events"), start_ts="2026-05-08T09:00:00Z", end_ts="2026-05-08T23:00:00Z")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan and "event_date#" in scan_plan(found)
    assert [r.event_id for r in found.collect()] == ["b"] and found.columns == list(EVENT_COLUMNS)
    assert rows_scanned(found) == 1


def test_read_jobs_take_refreshed_tables(spark, small_dir, scratch_dir):
    jobs.refresh_telemetry_tables(spark, small_dir, store=scratch_dir)
    events = refresh.read_refresh(spark, scratch_dir)["events"]
    assert spark_rows(jobs.list_events(spark, small_dir, store=scratch_dir)) == spark_rows(events)
    some = events.first().event_id
    assert jobs.get_event(spark, small_dir, some, store=scratch_dir).first().event_id == some
    assert jobs.aggregate_metrics(spark, small_dir, store=scratch_dir).first().request_count == events.count()
    assert jobs.list_metrics(spark, small_dir, store=scratch_dir).count() > 0


def test_lookups_skip_files_without_the_id(spark, scratch_dir):
    ids = spark.range(120_000).selectExpr("sha2(cast(id as string), 256) AS event_id", "id")
    time = f"timestamp_seconds({int(at('10:00').timestamp())} + id % 3600)"
    events = ids.selectExpr("event_id", f"{time} AS event_ts", "'auth' AS service", "'request_failed' AS event_type",
                            "id AS latency_ms", "200L AS status_code", "'u' AS user_id", "event_ts AS processed_at", "'t' AS processed_by")
    parts = refresh._write_dated(refresh._with_date(events), scratch_dir, "events")
    stored = versions.read_parts(spark, scratch_dir, "events", parts, EVENT_SCHEMA)
    known = events.first().event_id
    assert get_event(stored, known).count() == 1
    missing = stored.filter(stored.event_id == known[:-1] + "x")
    assert missing.count() == 0 and rows_scanned(missing) == 0


# Merging by bucket --------------------------------------------------------------


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, scratch_dir):
    first = valid(spark, *[request(f"e{i}", "10:00", ms=i) for i in range(60)])
    event_store.merge_feed(first, scratch_dir, no_events(spark))
    before = versions.current(spark, scratch_dir)
    event_store.merge_feed(valid(spark, request("e7", "10:05"), request("e8", "09:00")), scratch_dir, no_events(spark))
    after = versions.current(spark, scratch_dir)
    changed = [a != b for a, b in zip(before.tables["events"], after.tables["events"])]
    assert 1 <= sum(changed) <= 2 < len(changed)
    assert after.facts == {"inserted_events": 0, "replaced_events": 1, "outdated_events": 1, "stored_events": 60}
    assert event_store.read_events(spark, scratch_dir).count() == 60
    [found] = event_store.find_event(spark, scratch_dir, "e7").collect()
    assert found.event_ts == at("10:05")
    assert event_store.find_event(spark, scratch_dir, "unknown").count() == 0


def test_merges_and_metric_upserts_build_on_each_other(spark, small_dir, scratch_dir):
    """Upserting a feed in a store again changes no metric value."""
    values = ("service", "event_date", "event_hour", "event_minute", "request_count", "avg_latency_ms", "error_rate")
    once = spark_rows(jobs.upsert_metric_store(spark, small_dir, store=scratch_dir).select(*values))
    assert once == spark_rows(jobs.upsert_metric_store(spark, small_dir, store=scratch_dir).select(*values))
    assert versions.current(spark, scratch_dir).number == 2


def test_backfilling_again_changes_nothing(spark, small_dir, scratch_dir):
    filled = spark_rows(jobs.backfill_metric_history(spark, small_dir, store=scratch_dir))
    stored = jobs.latest_metric_rows(spark, small_dir)
    assert spark_rows(stored) <= filled and len(filled) > stored.count()
    assert spark_rows(jobs.backfill_metric_history(spark, small_dir, run_ts=RUN_TS, store=scratch_dir)) == filled


# Daily loads -----------------------------------------------------------------------


def days_of_lines(spark):
    """Three arrival days; on the second, nothing is valid."""
    days = [[request("a", "10:00"), request("b", "10:00"), "bad"], ["bad"], [request("a", "10:00"), request("b", "09:00"), request("c", "12:00")]]
    rows, number = [], 0
    for day, raws in enumerate(days):
        for raw in raws:
            rows.append((number, "landing/x", number, at("12:00") + dt.timedelta(days=day), raw))
            number += 1
    return spark.createDataFrame(rows, FEED_SCHEMA)


REPORT = {("2026-05-07", 3, 1, 2, 0, 0, 3): 1, ("2026-05-08", 1, 1, 0, 0, 0, 3): 1, ("2026-05-09", 3, 0, 1, 1, 1, 4): 1}


def test_daily_load_reports_each_run(spark, scratch_dir):
    stored = valid(spark, request("old", "08:00"))
    assert spark_rows(event_store.load_by_day(spark, days_of_lines(spark), stored, scratch_dir)) == REPORT


@pytest.mark.parametrize("stopped_at", [1, 2, 3])
def test_a_stopped_load_goes_on_where_it_was(spark, scratch_dir, monkeypatch, stopped_at):
    stored, lines = valid(spark, request("old", "08:00")), days_of_lines(spark)
    whole = os.path.join(scratch_dir, "whole")
    event_store.load_by_day(spark, lines, stored, whole)
    halted, publish, calls = os.path.join(scratch_dir, "halted"), versions.publish, []

    def stop(*args, **named):
        calls.append(args)
        if len(calls) == stopped_at:
            raise RuntimeError("stopped")
        return publish(*args, **named)

    with monkeypatch.context() as patched:
        patched.setattr(versions, "publish", stop)
        with pytest.raises(RuntimeError):
            event_store.load_by_day(spark, lines, stored, halted)
    assert versions.records(spark, halted).count() == stopped_at - 1
    assert spark_rows(event_store.load_by_day(spark, lines, stored, halted)) == REPORT
    assert spark_rows(event_store.read_events(spark, halted)) == spark_rows(event_store.read_events(spark, whole))


def test_daily_load_of_an_empty_feed(spark, scratch_dir):
    found = event_store.load_by_day(spark, spark.createDataFrame([], FEED_SCHEMA), no_events(spark), scratch_dir)
    assert found.count() == 0 and event_store.read_events(spark, scratch_dir).count() == 0


# Replays ---------------------------------------------------------------------------


def test_a_recovered_line_replaces_an_older_version(spark, scratch_dir):
    """The event moves from one service, minute and day to others."""
    moved = request("moved", "00:10", "billing", ms=9).replace("05-07", "05-08")
    raws = [request("moved", "23:50", "auth", ms=5), moved, request("stays", "23:50", "auth", ms=7),
            request("older", "10:00", "billing"), request("older", "11:00", "search"),
            request("apart", "10:00").replace("05-07", "05-03"), request("x", "10:00", "unknown"), "bad"]
    refresh.refresh_tables(spark, feed(spark, raws), scratch_dir, RUN_TS)
    before = versions.current(spark, scratch_dir)
    refresh.replay_quarantine(spark, scratch_dir, LONGER, RUN_TS)
    after, tables = versions.current(spark, scratch_dir), refresh.read_refresh(spark, scratch_dir)
    apart = [p for p in before.tables["events"] if p.endswith("2026-05-03")]
    assert apart and apart[0] in after.tables["events"]
    events = deduplicate_events(valid(spark, *raws, services=LONGER))
    assert spark_rows(tables["events"]) == spark_rows(events)
    assert spark_rows(tables["metrics"]) == spark_rows(minute_metrics(events, RUN_TS))
    assert {(r.service, r.event_date, r.request_count, r.avg_latency_ms) for r in tables["metrics"].collect()} >= {
        ("billing", "2026-05-08", 1, 9.0), ("auth", "2026-05-07", 1, 7.0)
    }
    assert tables["events_valid"].count() == 6
    assert sorted(r.errors for r in tables["events_invalid"].collect()) == [["json:malformed"], ["service:invalid"]]
    refresh.replay_quarantine(spark, scratch_dir, LONGER, RUN_TS)
    again = refresh.read_refresh(spark, scratch_dir)
    assert {name: spark_rows(df) for name, df in again.items()} == {name: spark_rows(df) for name, df in tables.items()}
    assert versions.current(spark, scratch_dir).tables["events"] == after.tables["events"]


def test_erased_users_leave_no_line_and_no_event(spark, scratch_dir):
    raws = [request("a", "10:00"), request("b", "10:00").replace("ida", "Ida"), '{"user_id": "\\u0069da"}', '{"note": "ida"}',
            '{"user_id": "ida", "user_id": "eve"}', 'cut off "ida', "[]", None]
    first = {"lines": feed(spark, raws), "events": valid(spark, *raws[:2])}
    counts = [tuple(row) for row in erasure.erase_users(spark, scratch_dir, first, ["ida", "ann"]).collect()]
    assert counts == [("lines", 8, 3, 5), ("events", 2, 1, 1)]
    left = versions.read_parts(spark, scratch_dir, "lines", versions.current(spark, scratch_dir).tables["lines"], FEED_SCHEMA)
    assert spark_rows(left) == spark_rows(first["lines"].filter("line_id in (1, 3, 4, 6, 7)"))
    again = [tuple(row) for row in erasure.erase_users(spark, scratch_dir, first, ["ida", "ann"]).collect()]
    assert again == [("lines", 5, 0, 5), ("events", 1, 0, 1)]


# Numbers and files --------------------------------------------------------------------


@pytest.mark.parametrize(
    "number, latency",
    [("42.0000000000000000001", None), ("42.0000000000000000000", 42), ("42.50", None), ("4.2e1", 42), ("-3.0", -3),
     ("0.00000000000000000000000000001", None), ("9223372036854775807.0", 9223372036854775807)],
)
def test_only_whole_numbers_are_latencies(spark, number, latency):
    line = json.dumps(json.loads(request("a", "10:00")) | {"latency_ms": "N"}).replace('"N"', number)
    [row] = parse_lines(feed(spark, [line]), RUN_TS).collect()
    assert (row.latency_ms, row.is_valid) == (latency, latency is not None)
