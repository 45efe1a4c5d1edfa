"""Number limits, landing order, and line endings, each with a worked answer."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from helpers import RUN_TS, feed

from tidemark.operators.validate import parse_lines
from tidemark.schemas import FEED_SCHEMA
from tidemark.streaming import metrics as streams

# JSON numbers as text, with the latency and the status code (or error) that they stand for.
NUMBERS = {
    "9223372036854775807": (9223372036854775807, "out_of_range"),
    "9223372036854775808": ("invalid", "out_of_range"),
    "-9223372036854775809": ("invalid", "out_of_range"),
    "9007199254740992.5": ("invalid", "out_of_range"),
    "9007199254740993.0": (9007199254740993, "out_of_range"),
    "2.04e2": (204, 204),
    "204.75": ("invalid", 204),
    "1e400": ("invalid", "out_of_range"),
    "-0.0": (0, "out_of_range"),
}


@pytest.mark.parametrize("field,place", [("latency_ms", 0), ("status_code", 1)])
def test_numbers_are_read_exactly(spark, field, place):
    known = '"event_id": "n", "timestamp": "2026-03-16T08:00:00Z", "event_type": "request_started", "user_id": "mo"'
    raws = [f'{{{known}, "{field}": {number}}}' for number in NUMBERS]
    rows = parse_lines(feed(spark, raws), RUN_TS).select("line_id", field, "errors").collect()
    found = [row.errors[0].removeprefix(f"{field}:") if row.errors else row[field] for row in sorted(rows)]
    assert found == [expected[place] for expected in NUMBERS.values()]


def test_files_that_land_together_may_be_written_in_any_order(spark, scratch_dir):
    """Six hours of requests, one per minute, land in six files, the latest hour first."""
    start = dt.datetime(2026, 3, 16, 6)
    landing = os.path.join(scratch_dir, "landing")
    for hour in reversed(range(6)):
        rows = []
        for minute in range(60):
            at = start + dt.timedelta(hours=hour, minutes=minute)
            text = (
                f'{{"event_id": "{hour}-{minute}", "timestamp": "{at.isoformat()}Z", "service": "search", '
                f'"event_type": "request_completed", "user_id": "ida"}}'
            )
            rows.append((hour * 60 + minute, "s", minute, at, text))
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    out, checkpoint = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "checkpoint")
    streams.start_minute_metrics_watermarked(spark, landing, out, checkpoint, RUN_TS, delay="10 minutes").awaitTermination()
    rows = streams.read_watermarked_metrics(spark, out).collect()
    # The watermark ends ten minutes before the last request; later minutes are still open.
    assert {r.request_count for r in rows} == {1}
    assert len(rows) >= 345
