"""Batch refresh, incremental upserts, layouts, the line reader and streams."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from helpers import RUN_TS, at, feed, request

from tidemark.operators.dedup import deduplicate_events
from tidemark.operators.metrics import minute_metrics
from tidemark.operators.validate import parse_lines, valid_events
from tidemark.plans import layout, refresh, upsert
from tidemark.schemas import EVENT_SCHEMA, FEED_SCHEMA, METRICS_SCHEMA
from tidemark.sources.tables import read_table, scan_table, write_table
from tidemark.streaming import metrics as streams

T = dt.datetime


def test_refresh_writes_four_consistent_tables(spark, small_dir, scratch_dir):
    feed_df = read_table(spark, small_dir, "feed_lines")
    refresh.refresh_tables(spark, feed_df, scratch_dir, RUN_TS)
    tables = refresh.read_refresh(spark, scratch_dir)
    lines = feed_df.count()
    valid, invalid = tables["events_valid"].count(), tables["events_invalid"].count()
    assert valid + invalid == lines
    events = tables["events"]
    assert events.select("event_id").distinct().count() == events.count()
    with_service = events.filter("service IS NOT NULL").count()
    assert tables["metrics"].agg({"request_count": "sum"}).first()[0] == with_service
    first = {name: sorted(df.collect()) for name, df in tables.items()}
    refresh.refresh_tables(spark, feed_df, scratch_dir, RUN_TS)
    again = {name: sorted(df.collect()) for name, df in refresh.read_refresh(spark, scratch_dir).items()}
    assert first == again


def test_refresh_of_empty_feed(spark, scratch_dir):
    empty = spark.createDataFrame([], FEED_SCHEMA)
    refresh.refresh_tables(spark, empty, scratch_dir, RUN_TS)
    assert all(df.count() == 0 for df in refresh.read_refresh(spark, scratch_dir).values())


def test_write_table_round_trip(spark, small_dir, scratch_dir):
    store = read_table(spark, small_dir, "metric_store")
    path = os.path.join(scratch_dir, "metrics")
    write_table(store, path, METRICS_SCHEMA)
    write_table(store, path, METRICS_SCHEMA)
    back = scan_table(spark, path, METRICS_SCHEMA)
    assert back.schema == METRICS_SCHEMA
    assert sorted(back.collect()) == sorted(store.collect())


def stored(spark, *rows):
    return spark.createDataFrame(
        [(eid, ts, svc, "request_completed", lat, 200, "u1", T(2025, 1, 1), "old") for eid, ts, svc, lat in rows],
        EVENT_SCHEMA,
    )


def test_merge_prefers_feed_on_ties_and_keeps_the_rest(spark):
    store = stored(spark, ("evt-1", at("10:30"), "auth", 5), ("other", at("09:00"), "auth", 1))
    feed_valid = valid_events(parse_lines(feed(spark, [request("evt-1", "10:30", "auth", ms=100)]), RUN_TS))
    merged = {r.event_id: r for r in upsert.merge_events(store, feed_valid).collect()}
    assert merged["evt-1"].latency_ms == 100 and merged["evt-1"].processed_at == RUN_TS
    assert merged["other"].processed_by == "old"


def test_merge_keeps_newer_stored_version(spark):
    store = stored(spark, ("evt-1", at("11:00"), "auth", 5))
    feed_valid = valid_events(parse_lines(feed(spark, [request("evt-1", "10:30", "auth", ms=100)]), RUN_TS))
    [row] = upsert.merge_events(store, feed_valid).collect()
    assert row.latency_ms == 5


def test_upsert_recomputes_touched_buckets_only(spark):
    store = stored(spark, ("evt-1", at("10:20"), "auth", 5), ("e2", at("09:00"), "auth", 7))
    metric_store = spark.createDataFrame(
        [
            ("auth", "2026-05-07", 10, 20, 1, 5.0, 0.0, T(2025, 1, 1), "old"),
            ("auth", "2026-05-07", 9, 0, 1, 7.0, 0.0, T(2025, 1, 1), "old"),
            ("auth", "2026-05-07", 9, 0, 1, 6.0, 0.0, T(2024, 12, 1), "older"),
        ],
        METRICS_SCHEMA,
    )
    feed_valid = valid_events(parse_lines(feed(spark, [request("evt-1", "10:30", "auth", ms=100)]), RUN_TS))
    merged = upsert.merge_versions(store, feed_valid)
    touched = upsert.touched_minutes(feed_valid, merged)
    rows = {(r.event_hour, r.event_minute): r for r in upsert.upsert_metrics(merged, touched, metric_store, RUN_TS).collect()}
    assert set(rows) == {(9, 0), (10, 30)}
    assert rows[(9, 0)].avg_latency_ms == 7.0 and rows[(9, 0)].processed_by == "old"
    assert rows[(10, 30)].avg_latency_ms == 100.0 and rows[(10, 30)].processed_at == RUN_TS


def test_partitioned_write_by_arrival_date(spark, scratch_dir):
    late = [request("a", "10:30"), request("b", "23:00")]
    parsed = parse_lines(feed(spark, late, arrived=T(2026, 5, 8, 0, 0, 1)), RUN_TS)
    rows = layout.with_ingest_date(valid_events(parsed, extra=("arrived_at",)))
    path = os.path.join(scratch_dir, "raw")
    layout.write_by_ingest_date(rows, path)
    layout.write_by_ingest_date(rows, path)
    back = layout.read_by_ingest_date(spark, path).collect()
    assert len(back) == 2 and {r.ingest_date for r in back} == {dt.date(2026, 5, 8)}
    assert os.listdir(path) and any(name.startswith("ingest_date=2026-05-08") for name in os.listdir(path))


def test_latest_view_fills_missing_columns(spark, scratch_dir):
    v1 = os.path.join(scratch_dir, "v1")
    v2 = os.path.join(scratch_dir, "v2")
    spark.createDataFrame([("a", T(2025, 1, 1), "auth"), ("b", T(2025, 1, 2), "auth")],
                          "event_id string, event_ts timestamp, service string").write.parquet(v1)
    stored(spark, ("b", T(2025, 1, 2), "catalog", 3)).write.parquet(v2)
    rows = {r.event_id: r for r in layout.latest_view(spark, {1: v1, 2: v2}).collect()}
    assert rows["a"].schema_version == 1 and rows["a"].status_code is None and rows["a"].service == "auth"
    assert rows["b"].schema_version == 2 and rows["b"].service == "catalog"


def land(spark, raws, landing, start):
    feed(spark, raws, arrived=start).coalesce(1).write.mode("append").parquet(landing)


@pytest.fixture
def stream_dirs(scratch_dir):
    return tuple(os.path.join(scratch_dir, name) for name in ("landing", "out", "checkpoint"))


def test_stream_metrics_equal_batch_across_restart(spark, stream_dirs):
    landing, out, checkpoint = stream_dirs
    first = [request("a", "10:05"), request("b", "10:30"), "not json"]
    second = [
        request("a", "10:00"),
        request("b", "10:40", "catalog", 500),
        request("c", "10:30", None),
    ]
    for batch, raws in enumerate([first, second]):
        land(spark, raws, landing, at("10:00") + dt.timedelta(hours=batch))
        query = streams.start_minute_metrics(spark, landing, out, checkpoint, RUN_TS)
        query.awaitTermination()
        assert query.exception() is None
    got = sorted(tuple(r) for r in streams.read_stream_metrics(spark, out, RUN_TS).collect())
    all_lines = feed(spark, first + second)
    want = minute_metrics(deduplicate_events(valid_events(parse_lines(all_lines, RUN_TS))), RUN_TS)
    assert got == sorted(tuple(r) for r in want.collect())
    assert streams.read_quarantine(spark, out).count() == 1


def test_stream_metrics_of_an_id_that_many_lines_share(spark, stream_dirs):
    """Half of all lines carry one id. Only its latest version counts, and a restart changes nothing."""
    landing, out, checkpoint = stream_dirs
    for phase, clock in enumerate(["10:05", "10:03"]):
        shared = [request("shared", f"{clock}:{second:02d}", ms=second) for second in range(60)]
        own = [request(f"{phase}-{i}", "10:05", status=500, ms=1) for i in range(60)]
        land(spark, [text for pair in zip(shared, own, strict=True) for text in pair], landing, at("11:00"))
        for _ in range(2):
            streams.start_minute_metrics(spark, landing, out, checkpoint, RUN_TS).awaitTermination()
    [row] = streams.read_stream_metrics(spark, out, RUN_TS).collect()
    assert (row.event_hour, row.event_minute, row.request_count) == (10, 5, 121)
    assert row.avg_latency_ms == pytest.approx((120 + 59) / 121) and row.error_rate == pytest.approx(120 / 121)


def test_stream_metrics_of_a_repeated_batch(spark, stream_dirs):
    """Latest versions are stored beside the metrics, not held in executor memory. A
    batch that runs again compares with earlier batches only, also after a compaction."""
    landing, out, checkpoint = stream_dirs
    phases = [
        [request("a", "10:05", ms=1), request("b", "10:05", ms=2), request("c", "10:06", None)],
        [request("a", "10:07", ms=3), request("b", "10:04", ms=4), request("c", "10:08", ms=5)],
    ]
    for phase, raws in enumerate(phases):
        land(spark, raws, landing, at("11:00") + dt.timedelta(hours=phase))
        before = shutil.copytree(checkpoint, f"{checkpoint}-before") if phase else checkpoint
        query = streams.start_minute_metrics(spark, landing, out, checkpoint, RUN_TS)
        query.awaitTermination()
        assert query.lastProgress["stateOperators"] == []
    for _ in range(2):
        rows = streams.read_stream_metrics(spark, out, RUN_TS).collect()
        assert sorted((r.event_minute, r.request_count, r.avg_latency_ms) for r in rows) == [(5, 1, 2), (7, 1, 3), (8, 1, 5)]
        streams.compact_log(spark, f"{out}/latest_versions", streams.VERSIONS_SCHEMA, streams._latest_only, 1)
        streams.start_minute_metrics(spark, landing, out, before, RUN_TS).awaitTermination()


def test_stream_valid_events_exactly_once(spark, stream_dirs):
    landing, out, checkpoint = stream_dirs
    raws = [request("a", "10:30"), request("a", "10:30"), request("b", "10:30", status=700)]
    land(spark, raws, landing, at("10:00"))
    for _ in range(2):
        query = streams.start_valid_events(spark, landing, out, checkpoint, RUN_TS)
        query.awaitTermination()
    assert streams.read_valid_events(spark, out).count() == 2
    assert streams.read_quarantine(spark, out).count() == 1


def test_stream_reject_rate(spark, stream_dirs):
    landing, out, checkpoint = stream_dirs
    land(spark, [request("a", "10:30"), "bad", request("a", "10:30")], landing, at("10:00"))
    query = streams.start_reject_rate(spark, landing, out, checkpoint)
    query.awaitTermination()
    [row] = streams.read_reject_rate(spark, out).collect()
    assert (row.lines, row.invalid_lines) == (3, 1)
    assert row.reject_rate == pytest.approx(1 / 3)


def test_watermarked_stream_drops_late_lines(spark, stream_dirs):
    landing, out, checkpoint = stream_dirs
    land(spark, [request("a", "10:00"), request("b", "12:00")], landing, at("12:00"))
    query = streams.start_minute_metrics_watermarked(spark, landing, out, checkpoint, RUN_TS, delay="10 minutes")
    query.awaitTermination()
    land(spark, [request("late", "10:00:30"), request("c", "13:00")], landing, at("13:00"))
    query = streams.start_minute_metrics_watermarked(spark, landing, out, checkpoint, RUN_TS, delay="10 minutes")
    query.awaitTermination()
    rows = {(r.event_hour, r.event_minute): r.request_count for r in streams.read_watermarked_metrics(spark, out).collect()}
    assert rows.get((10, 0)) == 1
    assert (12, 0) in rows


def test_watermarked_stream_keeps_its_state_on_disk(spark, stream_dirs):
    """The ids it remembers are in a store on disk, not in executor memory, and still count once after a restart."""
    landing, out, checkpoint = stream_dirs
    for clock in ("12:00", "12:01"):
        land(spark, [request("a", "12:00"), request(clock, "12:00")], landing, at(clock))
        query = streams.start_minute_metrics_watermarked(spark, landing, out, checkpoint, RUN_TS)
        query.awaitTermination()
        stores = query.lastProgress["stateOperators"]
        assert len(stores) == 2 and all("rocksdbSstFileSize" in store["customMetrics"] for store in stores)
    land(spark, [request("z", "13:00")], landing, at("13:00"))
    streams.start_minute_metrics_watermarked(spark, landing, out, checkpoint, RUN_TS).awaitTermination()
    [row] = streams.read_watermarked_metrics(spark, out).collect()
    assert (row.event_hour, row.event_minute, row.request_count) == (12, 0, 3)


def test_compacted_stream_logs_read_the_same(spark, stream_dirs):
    landing, out, checkpoint = stream_dirs
    first = [request("a", "10:05"), request("b", "10:30"), "bad"]
    second = [request("a", "10:00"), request("c", "10:30", "auth"), "bad"]
    reject_checkpoint = checkpoint + "-reject"
    for phase, raws in enumerate([first, second]):
        land(spark, raws, landing, at("10:00") + dt.timedelta(hours=phase))
        for query in (
            streams.start_minute_metrics(spark, landing, out, checkpoint, RUN_TS),
            streams.start_reject_rate(spark, landing, out, reject_checkpoint),
        ):
            query.awaitTermination()
        if phase == 0:
            batches = [int(n.split("=")[1]) for n in os.listdir(os.path.join(out, "bucket_changes")) if n.startswith("batch_id=")]
            streams.compact_stream_metrics(spark, out, max(batches))
            counted = [int(n.split("=")[1]) for n in os.listdir(os.path.join(out, "arrival_counts")) if n.startswith("batch_id=")]
            streams.compact_reject_rate(spark, out, max(counted))
    got = sorted(tuple(r) for r in streams.read_stream_metrics(spark, out, RUN_TS).collect())
    want = minute_metrics(deduplicate_events(valid_events(parse_lines(feed(spark, first + second), RUN_TS))), RUN_TS)
    assert got == sorted(tuple(r) for r in want.collect())
    rates = streams.read_reject_rate(spark, out).collect()
    assert sum(r.lines for r in rates) == 6 and sum(r.invalid_lines for r in rates) == 2
