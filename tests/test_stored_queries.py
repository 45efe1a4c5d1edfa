"""Queries over stored events, against plain Python over a made-up shift.

One event every 50 seconds for three hours, with services, types, users,
latencies and statuses in cycles of different length, so that filters meet
every combination and each answer can be counted out.
"""

from __future__ import annotations

import datetime as dt
import itertools
from collections import Counter

import pytest

from tidemark.operators import analytics, serving
from tidemark.operators.metrics import minute_metrics
from tidemark.schemas import EVENT_SCHEMA, EVENT_TYPES, SERVICES

OPEN = dt.datetime(2026, 3, 16, 21)
STAMP = dt.datetime(2026, 3, 17, 6)


@pytest.fixture(scope="module")
def shift():
    services, kinds = itertools.cycle([*SERVICES, None]), itertools.cycle(EVENT_TYPES)
    latencies, statuses = itertools.cycle([12, 80, None, 7, 950]), itertools.cycle([200, 204, 301, 503, None, 200, 200])
    users = itertools.cycle(["ann", "Ann", "bo", "ann"])
    return [
        (f"s{i:03}", OPEN + dt.timedelta(seconds=50 * i), next(services), next(kinds), next(latencies), next(statuses), next(users), STAMP, "shift")
        for i in range(216)
    ]


@pytest.fixture(scope="module")
def stored(spark, shift):
    return spark.createDataFrame(shift, EVENT_SCHEMA).cache()


def _failed(status):
    return status is not None and not 200 <= status <= 299


def _mean(values):
    values = [v for v in values if v is not None]
    return sum(values) / len(values) if values else 0.0


RANGES = [(None, None), (OPEN, OPEN), (OPEN + dt.timedelta(seconds=50), OPEN + dt.timedelta(minutes=40)), (STAMP, OPEN)]


@pytest.mark.parametrize("start,end", RANGES)
def test_listings_and_aggregates_over_every_range(stored, shift, start, end):
    for service in (None, "search"):
        expected = [
            e for e in shift
            if service in (None, e[2]) and (start is None or e[1] >= start) and (end is None or e[1] <= end)
        ]
        listed = serving.list_events(stored, service=service, start_ts=start, end_ts=end).collect()
        assert {r.event_id for r in listed} == {e[0] for e in expected}
        [total] = serving.aggregate_metrics(stored, service=service, start_ts=start, end_ts=end).collect()
        rate = _mean([float(_failed(e[5])) for e in expected])
        assert tuple(total) == (service, len(expected), pytest.approx(_mean([e[4] for e in expected])), pytest.approx(rate))


def test_lookup_is_exact(stored, shift):
    assert [tuple(r) for r in serving.get_event(stored, "s017").collect()] == [shift[17]]
    assert serving.get_event(stored, "S017").isEmpty()


@pytest.mark.parametrize("bad", [{"service": "Search"}, {"event_type": "finished"}, {"end_ts": "noon"}])
def test_unknown_filter_values_are_refused(stored, bad):
    with pytest.raises(ValueError):
        serving.list_events(stored, **bad)


def test_metric_rows_are_listed_by_the_start_of_their_minute(stored):
    rows = minute_metrics(stored, STAMP, "shift")
    found = serving.list_metrics(rows, start_ts=OPEN + dt.timedelta(seconds=1), end_ts=OPEN + dt.timedelta(minutes=3)).collect()
    assert {(r.event_hour, r.event_minute) for r in found} <= {(21, 1), (21, 2), (21, 3)}
    assert sum(r.request_count for r in found) == 3  # those 100, 150 and 200 seconds after opening


def test_sql_with_values_by_place_and_by_name(spark, stored, shift):
    tables = {"stored": stored}
    by_place = serving.run_sql(spark, "SELECT count(*) FROM stored WHERE user_id = ? AND latency_ms > ?", ["bo", 50], tables)
    assert by_place.first()[0] == sum(e[6] == "bo" and (e[4] or 0) > 50 for e in shift)
    by_name = serving.run_sql(spark, "SELECT max(event_id) FROM stored WHERE event_ts < :until", {"until": OPEN}, tables)
    assert by_name.first()[0] is None


def test_breakdowns(stored, shift):
    mix = {(r.service, r.event_type): r for r in analytics.event_type_mix(stored).collect()}
    counts = Counter((e[2], e[3]) for e in shift)
    assert {k: r[2] for k, r in mix.items()} == counts
    users = {(r.service, r.hour_start): r[2] for r in analytics.distinct_users_by_hour(stored).collect()}
    held = {(e[2], e[1].replace(minute=0, second=0), e[6]) for e in shift}
    assert users == Counter(k[:2] for k in held)
    assert analytics.top_users_by_requests(stored, 1).first().user_id == "ann"


def test_daily_sums_may_pass_64_bits(spark):
    rows = [(str(i), OPEN, "auth", "request_started", 2**63 - 1, 200, "ann", STAMP, "x") for i in range(4)]
    [day] = analytics.daily_service_summary(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()
    assert day.avg_latency_ms == pytest.approx(2**63)


def test_last_hour_and_health(spark, stored, shift):
    last = shift[-1][1]
    recent = [e for e in shift if e[1] >= last - dt.timedelta(hours=1)]
    before = [e for e in shift if last - dt.timedelta(hours=2) <= e[1] <= last - dt.timedelta(hours=1)]
    rates = {s: _mean([float(_failed(e[5])) for e in recent if e[2] == s]) for s in SERVICES}
    ranked = analytics.worst_error_rate_last_hour(stored).collect()
    assert {r.service: r.error_rate for r in ranked} == pytest.approx(rates)
    report = {r.service: r for r in analytics.service_health(stored, minute_metrics(stored, STAMP, "x")).collect()}
    assert set(report) == set(SERVICES)
    for service, row in report.items():
        own, earlier = ([e[4] for e in some if e[2] == service] for some in (recent, before))
        assert row.requests == len(own) and row.error_rate == pytest.approx(rates[service])
        assert row.latency_change_ms == pytest.approx(_mean(own) - _mean(earlier))
        assert row.error_rank == 1 + sum(r > rates[service] + 1e-12 for r in rates.values())
