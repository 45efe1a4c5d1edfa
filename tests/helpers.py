"""Helpers for building small feeds and comparing result rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from tidemark.schemas import FEED_SCHEMA

DAY = dt.datetime(2026, 5, 7)
RUN_TS = DAY + dt.timedelta(hours=30)


def at(clock: str) -> dt.datetime:
    """A time of the test day, from ``HH:MM`` or ``HH:MM:SS``."""
    return dt.datetime.combine(DAY, dt.time.fromisoformat(clock))


def request(event_id: str, clock: str, service: str | None = "search", status: int | None = 204, ms: int | None = None) -> str:
    """One request as a collector reports it, made up for the tests. What is
    None isn't reported."""
    known = f'"event_type":"request_completed","event_id":"{event_id}","user_id":"ida","event_ts":"{at(clock).isoformat()}Z"'
    optional = {"service": service and f'"{service}"', "status_code": status, "latency_ms": None if ms is None else f'"{ms}ms"'}
    return "{" + known + "".join(f',"{name}":{value}' for name, value in optional.items() if value is not None) + "}"


def feed(spark, raws, arrived=None):
    """A feed of raw lines from one landing file, received one second apart."""
    first = arrived or at("11:00")
    rows = [(i, "landing/test.jsonl", i, first + dt.timedelta(seconds=i), raw) for i, raw in enumerate(raws)]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def norm(v):
    if v is None or isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.UTC).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, list | tuple):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in row) for row in df.collect())


def duck_rows(data_dir: str, sql: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("feed_lines", "event_store", "metric_store", "landing_files", "events_v1", "events_v2"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}.parquet')")
    return Counter(tuple(norm(x) for x in row) for row in con.execute(sql).fetchall())
