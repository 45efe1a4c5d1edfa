"""Validation of feed lines: what each field accepts, why lines are refused,
and every line of whole feeds against the rules in plain Python."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from helpers import RUN_TS, at, feed, request
from line_rules import check

from tidemark.operators.validate import parse_lines, quarantine, valid_events
from tidemark.schemas import DEFAULT_JOB_NAME, EVENT_COLUMNS
from tidemark.sources.tables import read_table

T = dt.datetime
REQUIRED = {
    "user_id": '"mo"',
    "event_type": '"request_started"',
    "timestamp": '"2026-05-07T09:14:00Z"',
    "event_id": '"q-31"',
}
ABSENT = ""
# Per field: the JSON text sent for it, and the value that the event gets.
# All texts here and below are made up for the test, many deliberately malformed.
ACCEPTED = {
    "timestamp": {
        '"7/5/2026 9:4:1"': T(2026, 5, 7, 9, 4, 1),
        '" 07/05/2026 09:04:01\\t"': T(2026, 5, 7, 9, 4, 1),
        '"2026-05-07"': T(2026, 5, 7),
        '"20260507T0904"': T(2026, 5, 7, 9, 4),
        '"2026-05-07 09:04"': T(2026, 5, 7, 9, 4),
        '"2026-05-07T00:15:00+05:30"': T(2026, 5, 6, 18, 45),
        '"2026-05-07T22:00:00.125-03:00"': T(2026, 5, 8, 1, 0, 0, 125000),
    },
    "latency_ms": {
        ABSENT: None, "null": None, '""': None, '"\\n"': None, "0": 0, "-8": -8, "7.0": 7, "false": 0,
        '"31"': 31, '"31ms"': 31, '" 31 ms "': 31,
    },
    "status_code": {ABSENT: None, "null": None, "100": 100, "599": 599, '"304"': 304, '" 304 "': 304, "304.99": 304},
    "service": {ABSENT: None, "null": None, '"payments"': "payments", '"p\\u0061yments"': "payments"},
    "event_type": {'"request_failed"': "request_failed"},
    "event_id": {'""': "", '" x "': " x "},
    "user_id": {'"40"': "40", '"Zo\\u00eb"': "Zoë", '"Zoë "': "Zoë "},
    "processed_at": {ABSENT: RUN_TS, '"8/5/2026 0:0:0"': T(2026, 5, 8)},
    "processed_by": {ABSENT: DEFAULT_JOB_NAME, '"night-load"': "night-load"},
}
REFUSED = {
    "timestamp:missing": [ABSENT, "null"],
    "timestamp:invalid": ["1778144640", '""', '"2026"', '"09:14"', '"5/31/2026 9:00:00"', '"31/6/2026 9:00:00"', '"7/5/2026"', '"2026-05-07T24:61"'],
    "latency_ms:invalid": ['"ms"', '"31 MS"', '"3.1ms"', '"31.0"', "3.1", "{}", "123456789012345678901234567890"],
    "status_code:invalid": ['""', '"304.0"', '"fine"', "[304]"],
    "status_code:out_of_range": ["99", "600", '"600"', "-304", "true"],
    "service:invalid": ['""', '"Payments"', '"payments "', '"refunds"', "3"],
    "event_type:missing": [ABSENT, "null"],
    "event_type:invalid": ['"request"', '"REQUEST_FAILED"', "1"],
    "event_id:missing": [ABSENT, "null"],
    "event_id:invalid": ["31", '["q-31"]'],
    "user_id:missing": [ABSENT, "null"],
    "user_id:invalid": ["40", "true"],
    "processed_at:invalid": ["null", '"later"', "0"],
    "processed_by:invalid": ["null", "5"],
}


def sent(**fields: str) -> str:
    """A line of the required fields and those given, as JSON text."""
    return "{" + ", ".join(f'"{k}": {v}' for k, v in (REQUIRED | fields).items() if v != ABSENT) + "}"


def parsed(spark, raws):
    return sorted(parse_lines(feed(spark, raws), RUN_TS).collect(), key=lambda row: row.line_id)


def test_accepted_values(spark):
    cases = [(field, text, value) for field, texts in ACCEPTED.items() for text, value in texts.items()]
    rows = parsed(spark, [sent(**{field: text}) for field, text, _ in cases])
    column = {"timestamp": "event_ts"}
    got = [(field, text, row[column.get(field, field)], row.errors) for (field, text, _), row in zip(cases, rows, strict=True)]
    assert got == [(*case, []) for case in cases]


def test_refused_values(spark):
    cases = [(code, text) for code, texts in REFUSED.items() for text in texts]
    rows = parsed(spark, [sent(**{code.split(":")[0]: text}) for code, text in cases])
    assert [(text, row.errors) for (_, text), row in zip(cases, rows, strict=True)] == [(text, [code]) for code, text in cases]
    assert not any(row.is_valid for row in rows)


def test_whole_lines(spark):
    good = sent()
    malformed = ["", " \t", good[:-1], good.replace('"', "'"), f"{good},", f"{good}{good}", f"﻿{good}", sent(latency_ms="Infinity")]
    others = ["[]", f"[{good}]", '"text"', "false", "null", "8"]
    fine = [good, f"{good}\r", f" {good} ", sent(note='{"a": [1, null]}'), sent(service='"auth", "service": "catalog"')]
    rows = parsed(spark, malformed + others + fine)
    expected = [["json:malformed"]] * len(malformed) + [["json:not_object"]] * len(others) + [[]] * len(fine)
    assert [row.errors for row in rows] == expected
    assert rows[-1].service == "catalog"  # the last of repeated keys counts


def test_errors_are_listed_in_field_order(spark):
    [row] = parsed(spark, [sent(user_id="1", status_code="7", service='"x"', timestamp=ABSENT, event_ts=ABSENT)])
    assert row.errors == ["timestamp:missing", "service:invalid", "status_code:out_of_range", "user_id:invalid"]


def test_older_time_key_counts_only_without_the_newer(spark):
    rows = parsed(spark, [sent(timestamp=when, event_ts='"2026-05-07T08:00:00Z"') for when in (ABSENT, REQUIRED["timestamp"])])
    assert [row.event_ts for row in rows] == [at("08:00"), at("09:14")]


def test_each_line_is_either_stored_or_quarantined(spark):
    bad = ["?", request("b", "09:00", status=42)]
    lines = parse_lines(feed(spark, [request("a", "09:00"), *bad, request("a", "09:00")]), RUN_TS)
    assert [row.event_id for row in valid_events(lines).collect()] == ["a", "a"]
    kept = {tuple(row[:1]) + tuple(row[2:]): row.errors for row in quarantine(lines, RUN_TS, "night-load").collect()}
    stamp = (RUN_TS, "night-load")
    assert kept == {(bad[0], *stamp): ["json:malformed"], (bad[1], *stamp): ["status_code:out_of_range"]}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_the_rules_in_plain_python(spark, data_root, folder):
    lines = read_table(spark, os.path.join(data_root, folder), "feed_lines")
    rows = parse_lines(lines, RUN_TS).select("raw", "is_valid", "errors", *EVENT_COLUMNS).collect()
    assert rows
    for row in rows:
        valid, errors, event = check(row.raw, RUN_TS, DEFAULT_JOB_NAME)
        assert (row.is_valid, row.errors) == (valid, errors), row.raw
        if valid:
            assert tuple(row[3:]) == event, row.raw
