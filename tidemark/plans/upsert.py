"""Incremental maintenance of the stored tables from a new feed.

``merge_versions`` decides, for every event id, which version of the stored
table and the feed stays, and notes what that changed. Everything else follows
from its result: the merged events, the report of a run, and the metric
buckets that have to be computed again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.dedup import latest_metric_rows
from tidemark.operators.metrics import bucket_parts, metrics_from_totals, minute_totals
from tidemark.operators.validate import EVENT_SELECT, PARSED_FEED_SQL
from tidemark.plans.layout import LATEST_EVENTS_CTE
from tidemark.schemas import BUCKET_COLUMNS, DEFAULT_JOB_NAME, EVENT_COLUMNS, METRICS_COLUMNS

INSERTED, REPLACED, OUTDATED = "inserted", "replaced", "outdated"
CHANGE_COLUMNS = ("change", "replaced_service", "replaced_minute")

_ORDER = [c for c in EVENT_COLUMNS if c != "event_id"]


def merge_versions(stored: DataFrame, feed_valid: DataFrame, bucket: Column | None = None) -> DataFrame:
    """One row per event id over stored rows and valid feed versions: the
    version with the greatest event time, feed first on ties.

    ``change`` tells what became of an id that the feed holds: it was
    ``inserted``, its version ``replaced`` the stored one, or it is
    ``outdated``, since the stored version is later. It is null for other ids.
    ``replaced_service`` and ``replaced_minute`` say where a replaced version
    counted. With ``bucket``, a function of the id, rows are shuffled and
    returned by it, as a column ``bucket``, ready to be written bucket by bucket.
    """
    tagged = stored.select(*EVENT_COLUMNS, F.lit(0).alias("_from_feed")).unionByName(
        feed_valid.select(*EVENT_COLUMNS, F.lit(1).alias("_from_feed"))
    )
    within = () if bucket is None else ("bucket",)
    if within:
        tagged = tagged.withColumn("bucket", bucket).repartition("bucket")
    # Winner: greatest event_ts; at equal times the feed beats the stored row;
    # then the remaining columns decide, as in deduplication.
    winner = F.struct(F.col("event_ts"), F.col("_from_feed"), *[F.col(c) for c in _ORDER if c != "event_ts"])
    stored_version = F.when(
        F.col("_from_feed") == 0, F.struct(F.col("service"), F.date_trunc("minute", "event_ts").alias("minute_start"))
    )
    merged = tagged.groupBy(*within, "event_id").agg(
        F.max(winner).alias("_win"), F.max(stored_version).alias("_stored"), F.max("_from_feed").alias("_in_feed")
    )
    change = F.when(F.col("_stored").isNull(), INSERTED).when(F.col("_win._from_feed") == 1, REPLACED).otherwise(OUTDATED)
    merged = merged.withColumn("change", F.when(F.col("_in_feed") == 1, change))
    replaced = F.col("change") == REPLACED
    return merged.select(
        *within,
        "event_id",
        *[F.col(f"_win.{c}").alias(c) for c in _ORDER],
        "change",
        F.when(replaced, F.col("_stored.service")).alias("replaced_service"),
        F.when(replaced, F.col("_stored.minute_start")).alias("replaced_minute"),
    )


def merge_events(stored: DataFrame, feed_valid: DataFrame) -> DataFrame:
    """The merged events alone (see ``merge_versions``)."""
    return merge_versions(stored, feed_valid).select(*EVENT_COLUMNS)


def touched_minutes(feed_valid: DataFrame, changes: DataFrame) -> DataFrame:
    """The (service, minute_start) pairs whose metrics a feed can change: those
    of its valid lines with a service, and those of stored versions that it
    replaced. ``changes`` has the ``CHANGE_COLUMNS`` of the merge."""
    from_feed = feed_valid.select("service", F.date_trunc("minute", "event_ts").alias("minute_start"))
    replaced = changes.filter(F.col("change") == REPLACED).select(
        F.col("replaced_service").alias("service"), F.col("replaced_minute").alias("minute_start")
    )
    return from_feed.unionByName(replaced).filter(F.col("service").isNotNull()).distinct()


def upsert_metrics(
    events: DataFrame,
    touched: DataFrame,
    metric_store: DataFrame,
    run_ts: dt.datetime | Column,
    job_name: str | Column = DEFAULT_JOB_NAME,
) -> DataFrame:
    """The metric store after a merge: buckets in ``touched`` are computed from
    the merged ``events`` (and dropped when they hold none); every other bucket
    keeps its current stored row.

    Events are summed per minute before they meet the touched minutes, so
    both joins are between tables of buckets, not of events.
    """
    recomputed = metrics_from_totals(
        minute_totals(events).join(touched, ["service", "minute_start"], "left_semi"), run_ts, job_name
    )
    keys = touched.select("service", *bucket_parts(F.col("minute_start")))
    kept = latest_metric_rows(metric_store).join(keys, list(BUCKET_COLUMNS), "left_anti")
    return kept.select(*METRICS_COLUMNS).unionByName(recomputed.select(*METRICS_COLUMNS))


def backfill_metrics(
    events: DataFrame, metric_store: DataFrame, run_ts: dt.datetime | Column, job_name: str | Column = DEFAULT_JOB_NAME
) -> DataFrame:
    """The current stored metrics, and rows for the minutes that hold ``events``
    but aren't stored. Stored minutes stay as they are, whatever the events say,
    so doing it again adds nothing."""
    stored = latest_metric_rows(metric_store)
    computed = metrics_from_totals(minute_totals(events), run_ts, job_name).select(*METRICS_COLUMNS)
    return stored.unionByName(computed.join(stored.select(*BUCKET_COLUMNS), list(BUCKET_COLUMNS), "left_anti"))


# Reference SQL (DuckDB) --------------------------------------------------------------

# Appends the CTE `merged` (stored events upserted with the feed's valid
# events; `from_feed` tells where the winner came from) and `replaced`.
MERGED_CTE = f""", candidates AS (
  SELECT event_id, timezone('UTC', event_ts) AS event_ts, service, event_type, latency_ms, status_code, user_id,
         timezone('UTC', processed_at) AS processed_at, processed_by, 0 AS from_feed
  FROM event_store
  UNION ALL
  SELECT {EVENT_SELECT}, 1 AS from_feed FROM valid_lines
), merged AS (
  SELECT * FROM candidates
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_ts DESC, from_feed DESC,
      service DESC NULLS LAST, event_type DESC NULLS LAST, latency_ms DESC NULLS LAST,
      status_code DESC NULLS LAST, user_id DESC NULLS LAST, processed_at DESC NULLS LAST,
      processed_by DESC NULLS LAST) = 1
)
"""

MERGED_EVENTS_SQL = PARSED_FEED_SQL + MERGED_CTE + f"SELECT {EVENT_SELECT} FROM merged"

_ERROR_SQL = "CASE WHEN status_code IS NOT NULL AND status_code NOT BETWEEN 200 AND 299 THEN 1 ELSE 0 END"

UPSERTED_METRICS_SQL = (
    PARSED_FEED_SQL
    + MERGED_CTE
    + f""", replaced AS (
  SELECT c.service, date_trunc('minute', c.event_ts) AS minute_start
  FROM candidates c JOIN merged m ON c.event_id = m.event_id
  WHERE c.from_feed = 0 AND m.from_feed = 1
), touched AS (
  SELECT DISTINCT service, minute_start FROM (
    SELECT service, date_trunc('minute', event_ts) AS minute_start FROM valid_lines
    UNION ALL SELECT service, minute_start FROM replaced
  ) WHERE service IS NOT NULL
), recomputed AS (
  SELECT m.service, strftime(date_trunc('minute', m.event_ts), '%Y-%m-%d') AS event_date,
         CAST(hour(m.event_ts) AS BIGINT) AS event_hour, CAST(minute(m.event_ts) AS BIGINT) AS event_minute,
         count(*) AS request_count, CAST(sum(coalesce(m.latency_ms, 0)) AS DOUBLE) / count(*) AS avg_latency_ms,
         CAST(sum({_ERROR_SQL}) AS DOUBLE) / count(*) AS error_rate,
         (SELECT run_ts FROM run) AS processed_at, (SELECT job_name FROM run) AS processed_by
  FROM merged m JOIN touched t ON m.service = t.service AND date_trunc('minute', m.event_ts) = t.minute_start
  GROUP BY m.service, date_trunc('minute', m.event_ts), hour(m.event_ts), minute(m.event_ts)
), stored_current AS (
  SELECT service, event_date, event_hour, event_minute, request_count, avg_latency_ms, error_rate,
         timezone('UTC', processed_at) AS processed_at, processed_by
  FROM metric_store
  QUALIFY row_number() OVER (PARTITION BY service, event_date, event_hour, event_minute
                             ORDER BY processed_at DESC, request_count DESC, avg_latency_ms DESC,
                                      error_rate DESC, processed_by DESC) = 1
), kept AS (
  SELECT s.* FROM stored_current s
  WHERE NOT EXISTS (
    SELECT 1 FROM touched t
    WHERE t.service = s.service AND strftime(t.minute_start, '%Y-%m-%d') = s.event_date
      AND hour(t.minute_start) = s.event_hour AND minute(t.minute_start) = s.event_minute)
)
SELECT * FROM kept UNION ALL SELECT * FROM recomputed"""
)


BACKFILLED_METRICS_SQL = (
    LATEST_EVENTS_CTE
    + f""", stored_current AS (
  SELECT service, event_date, event_hour, event_minute, request_count, avg_latency_ms, error_rate,
         timezone('UTC', processed_at) AS processed_at, processed_by
  FROM metric_store
  QUALIFY row_number() OVER (PARTITION BY service, event_date, event_hour, event_minute
                             ORDER BY metric_store.processed_at DESC) = 1
), computed AS (
  SELECT service, strftime(event_ts, '%Y-%m-%d') AS event_date, CAST(hour(event_ts) AS BIGINT) AS event_hour,
         CAST(minute(event_ts) AS BIGINT) AS event_minute, count(*) AS request_count,
         CAST(sum(coalesce(latency_ms, 0)) AS DOUBLE) / count(*) AS avg_latency_ms,
         CAST(sum({_ERROR_SQL}) AS DOUBLE) / count(*) AS error_rate,
         (SELECT timezone('UTC', max(processed_at)) FROM metric_store) AS processed_at,
         'tidemark.pipeline' AS processed_by
  FROM latest_events WHERE service IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT * FROM stored_current
UNION ALL
SELECT c.* FROM computed c ANTI JOIN stored_current s
  ON s.service = c.service AND s.event_date = c.event_date AND s.event_hour = c.event_hour
 AND s.event_minute = c.event_minute"""
)
