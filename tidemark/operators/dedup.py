"""Keeping the latest version of a keyed row.

``latest_by`` is an aggregation, not a ranking window: the whole row minus its
key is packed into a struct whose first fields are the ordering columns, and
``max`` of that struct is the latest version (struct comparison is field by
field, nulls lowest, strings in code-point order). Being an aggregate, it is
combined on the map side before the shuffle, so a key that holds a large share
of all rows (such as a placeholder event id) reaches its reducer as one
partial row per map task instead of all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.validate import EVENT_SELECT, PARSED_FEED_SQL
from tidemark.schemas import BUCKET_COLUMNS, EVENT_COLUMNS, METRICS_COLUMNS


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the greatest by ``order``, then by the remaining
    columns in their order. Exact repeats collapse into one row."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in (*order, *rest)])
    latest = df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
    return latest.select(*[F.col(k) for k in keys], *[F.col(f"_latest.{c}").alias(c) for c in (*order, *rest)]).select(
        *df.columns
    )


def deduplicate_events(valid: DataFrame) -> DataFrame:
    """One row per ``event_id``: the version with the greatest ``event_ts``.

    Ties go to the version greatest in service, event_type, latency_ms,
    status_code, user_id, processed_at and processed_by, in that order.
    """
    order = [c for c in EVENT_COLUMNS if c != "event_id"]
    return latest_by(valid.select(*EVENT_COLUMNS), ["event_id"], order)


def dedupe_within_hour(valid: DataFrame) -> DataFrame:
    """The latest version per ``event_id`` within each UTC clock hour of
    event time; versions in different hours stay separate rows."""
    hourly = valid.select(F.date_trunc("hour", "event_ts").alias("window_start"), *EVENT_COLUMNS)
    order = [c for c in EVENT_COLUMNS if c != "event_id"]
    return latest_by(hourly, ["event_id", "window_start"], order).select("window_start", *EVENT_COLUMNS)


def latest_metric_rows(metrics: DataFrame) -> DataFrame:
    """The current row of each metric bucket: the one from the latest run."""
    order = ["processed_at"]
    return latest_by(metrics.select(*METRICS_COLUMNS), list(BUCKET_COLUMNS), order)


# Reference SQL (DuckDB) --------------------------------------------------------------

_LATEST_ORDER = """event_ts DESC, service DESC NULLS LAST, event_type DESC NULLS LAST,
    latency_ms DESC NULLS LAST, status_code DESC NULLS LAST, user_id DESC NULLS LAST,
    processed_at DESC NULLS LAST, processed_by DESC NULLS LAST"""

# Appends the CTE `deduplicated` (latest valid version per event id) to the
# parsed-feed CTEs.
DEDUPLICATED_CTE = f""", deduplicated AS (
  SELECT {EVENT_SELECT} FROM valid_lines
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {_LATEST_ORDER}) = 1
)
"""

DEDUPLICATED_EVENTS_SQL = PARSED_FEED_SQL + DEDUPLICATED_CTE + f"SELECT {EVENT_SELECT} FROM deduplicated"

DEDUPE_WITHIN_HOUR_SQL = (
    PARSED_FEED_SQL
    + f"""SELECT date_trunc('hour', event_ts) AS window_start, {EVENT_SELECT} FROM valid_lines
QUALIFY row_number() OVER (PARTITION BY event_id, date_trunc('hour', event_ts) ORDER BY {_LATEST_ORDER}) = 1"""
)

# The current row of each stored metric bucket, as the CTE `current_metrics`.
CURRENT_METRICS_CTE = """WITH current_metrics AS (
  SELECT service, event_date, event_hour, event_minute, request_count, avg_latency_ms, error_rate,
         timezone('UTC', processed_at) AS processed_at, processed_by,
         timezone('UTC', make_timestamptz(CAST(substr(event_date, 1, 4) AS BIGINT),
             CAST(substr(event_date, 6, 2) AS BIGINT), CAST(substr(event_date, 9, 2) AS BIGINT),
             0, 0, 0.0, 'UTC')) + to_hours(event_hour) + to_minutes(event_minute) AS bucket_start
  FROM metric_store
  QUALIFY row_number() OVER (PARTITION BY service, event_date, event_hour, event_minute
                             ORDER BY processed_at DESC, request_count DESC, avg_latency_ms DESC,
                                      error_rate DESC, processed_by DESC) = 1
)
"""

LATEST_METRIC_ROWS_SQL = (
    CURRENT_METRICS_CTE
    + """SELECT service, event_date, event_hour, event_minute, request_count, avg_latency_ms, error_rate,
       processed_at, processed_by FROM current_metrics"""
)
