"""Sessions and incidents of made-up events, and the audit of made-up files, with worked answers."""

from __future__ import annotations

import datetime as dt

from helpers import RUN_TS, at, feed, request

from tidemark.operators.quality import audit_producer_deliveries, survey_fields
from tidemark.operators.spans import error_incidents, purchase_funnel, user_sessions
from tidemark.operators.validate import parse_lines, valid_events
from tidemark.schemas import LANDING_FILES_SCHEMA


def events(spark, raws):
    return valid_events(parse_lines(feed(spark, raws), RUN_TS))


def test_a_gap_of_exactly_the_limit_continues_a_session(spark):
    raws = [request("a", "09:59"), request("b", "10:29", "auth", 500), request("c", "10:59:01", None)]
    rows = user_sessions(events(spark, raws)).collect()
    expected = {("ida", at("09:59"), at("10:29"), 2, 1, 2), ("ida", at("10:59:01"), at("10:59:01"), 1, 0, 0)}
    assert {tuple(row) for row in rows} == expected
    [alone] = user_sessions(events(spark, [raws[0], raws[0]]), dt.timedelta(0)).collect()
    assert alone.events == 2


def test_bad_minutes_join_across_a_good_one(spark):
    def minute(clock, failed, fine):
        return [request(f"{clock}-{i}", clock, status=500 if i < failed else 200) for i in range(failed + fine)]

    raws = minute("12:00", 4, 1) + minute("12:03", 0, 7) + minute("12:05", 3, 3) + minute("12:11", 5, 0) + minute("12:12", 4, 0)
    rows = {tuple(row) for row in error_incidents(events(spark, raws)).collect()}
    assert rows == {
        ("search", at("12:00"), at("12:06"), 2, 0.8, 18, 7, 1),
        ("search", at("12:11"), at("12:12"), 1, 1.0, 5, 5, 1),  # 12:12 has too few requests
    }


def test_lost_files_and_lines_by_producer(spark):
    lines = parse_lines(feed(spark, [request("none", "09:00"), "?", request("x", "09:00")]), RUN_TS)
    files = [("landing/test.jsonl", "shop", RUN_TS, 5), ("landing/lost.jsonl", "shop", RUN_TS, 2), ("landing/other.jsonl", None, RUN_TS, 1)]
    manifest = spark.createDataFrame(files, LANDING_FILES_SCHEMA)
    rows = {row.producer: tuple(row)[1:] for row in audit_producer_deliveries(lines, manifest, "none").collect()}
    assert rows == {"shop": (2, 1, 7, 4, 3, 1, 1, 1 / 3), None: (1, 1, 1, 1, 0, 0, 0, None)}
    [unknown] = audit_producer_deliveries(lines, manifest.limit(0), "none").collect()
    assert tuple(unknown) == (None, 0, 0, 0, 0, 3, 1, 1, 1 / 3)


def test_fields_by_producer_and_type(spark):
    raws = ['{"user_id": 7, "\\u0061": null, "a": [1]}', '{"user_id": 1.5, "A": {"a": "x"}}', '["user_id"]', '{"user_id"', "{}"]
    manifest = spark.createDataFrame([("landing/test.jsonl", "shop", RUN_TS, 5)] * 2, LANDING_FILES_SCHEMA)
    rows = {tuple(row) for row in survey_fields(feed(spark, raws), manifest).collect()}
    first, second = at("11:00"), at("11:00:01")
    assert rows == {
        ("shop", "user_id", "number", 2, first, second, True),
        ("shop", "a", "array", 1, first, first, False),
        ("shop", "A", "object", 1, second, second, False),
    }
    assert {row.producer for row in survey_fields(feed(spark, raws), manifest.limit(0)).collect()} == {None}


def test_steps_count_only_after_the_step_before_passed(spark):
    raws = [
        request("a", "08:00", "catalog"),  # before the search
        request("b", "08:05", "search", 500),
        request("c", "08:20", "search"),
        request("d", "08:20", "catalog"),  # at the same time is in time
        request("e", "08:45", "checkout", 503),
        request("f", "12:00", "search", None),
        request("g", "12:01", "checkout"),
        request("h", "18:00", "auth"),
    ]
    rows = {tuple(row)[1:] for row in purchase_funnel(events(spark, raws)).collect()}
    assert rows == {(1, "search", 2, 2), (2, "catalog", 1, 1), (3, "checkout", 1, 0), (4, "payments", 0, 0)}
