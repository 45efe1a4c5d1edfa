"""Runnable jobs: each reads the tables of a data folder and returns its result.

Every job takes the session and the data folder (which holds
``feed_lines.parquet``, ``event_store.parquet`` and ``metric_store.parquet``)
plus optional parameters, and returns a DataFrame. Jobs that must store
tables write them under the session's shared folder (``spark.checkpoint.dir``)
and return what they wrote, read back.

Feed jobs stamp rows with a run timestamp and a job name. The run timestamp
defaults to the feed's latest arrival time, so a rerun over the same feed
reproduces its output exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import analytics, dedup, metrics, quality, series, serving, spans, validate
from tidemark.plans import erasure, event_store, layout, refresh, upsert
from tidemark.schemas import (
    DEFAULT_JOB_NAME,
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    INVALID_SCHEMA,
    METRICS_SCHEMA,
    PLACEHOLDER_EVENT_ID,
    SERVICES,
    TABLE_EVENTS,
    TABLE_METRICS,
)
from tidemark.session import configure, fresh_dir
from tidemark.sources import versions
from tidemark.sources.lines import read_texts
from tidemark.sources.tables import read_feed, read_table, scan_table, table_path, write_table


def _out(spark: SparkSession, job: str) -> str:
    """A folder of its own for each run, so earlier results stay readable."""
    return fresh_dir(spark, job)


def _feed(spark: SparkSession, data_dir: str, run_ts: dt.datetime | None, columns=("raw",)):
    """The feed's ``columns`` (only those reach the scan and the validation)
    and the run timestamp: the given one, else the feed's latest arrival."""
    configure(spark)
    if run_ts is None:
        run_ts = refresh.high_water_mark(read_table(spark, data_dir, "feed_lines"))
    return read_feed(spark, data_dir, columns), run_ts


def _parsed(
    spark, data_dir, run_ts=None, job_name=DEFAULT_JOB_NAME, columns=("raw",)
) -> tuple[DataFrame, dt.datetime]:
    feed, run_ts = _feed(spark, data_dir, run_ts, columns)
    return validate.parse_lines(feed, run_ts, job_name), run_ts


def _events(spark, data_dir, store: str | None = None) -> DataFrame:
    """Stored events: of the data folder, or as last refreshed in ``store``."""
    configure(spark)
    return refresh.read_stored(spark, store, TABLE_EVENTS) if store else read_table(spark, data_dir, "event_store")


def _metric_store(spark, data_dir, store: str | None = None) -> DataFrame:
    """Stored metrics: of the data folder, or as last refreshed in ``store``."""
    configure(spark)
    return refresh.read_stored(spark, store, TABLE_METRICS) if store else read_table(spark, data_dir, "metric_store")


def _deduplicated(spark, data_dir, run_ts=None, job_name=DEFAULT_JOB_NAME) -> DataFrame:
    parsed, _ = _parsed(spark, data_dir, run_ts, job_name)
    return dedup.deduplicate_events(validate.valid_events(parsed))


def _feed_metrics(spark, data_dir, run_ts=None, job_name=DEFAULT_JOB_NAME) -> DataFrame:
    parsed, run_ts = _parsed(spark, data_dir, run_ts, job_name)
    events = dedup.deduplicate_events(validate.valid_events(parsed))
    return metrics.minute_metrics(events, run_ts, job_name)


# Stored tables -------------------------------------------------------------


def scan_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored event row under the declared events schema."""
    return _events(spark, data_dir)


def write_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the metric store under the metrics schema and read it back."""
    path = _out(spark, "write_table") + "/metrics"
    write_table(_metric_store(spark, data_dir), path, METRICS_SCHEMA)
    return scan_table(spark, path, METRICS_SCHEMA)


# Validation of the feed ----------------------------------------------------


def decode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed line: 'object', 'json:malformed' or 'json:not_object'."""
    configure(spark)
    decoded = validate.decode_lines(read_feed(spark, data_dir, ("line_id", "raw")))
    return decoded.select("line_id", F.col("decode_status").alias("status"))


def _objects(spark, data_dir, run_ts=None, job_name=DEFAULT_JOB_NAME) -> DataFrame:
    parsed, _ = _parsed(spark, data_dir, run_ts, job_name, ("line_id", "raw"))
    return parsed.filter(F.col("decode_status") == "object")


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per JSON-object line: the event time in UTC, or its error."""
    return _objects(spark, data_dir).select("line_id", "event_ts", F.col("timestamp_error").alias("error"))


def normalize_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per JSON-object line: latency in whole milliseconds, or its error."""
    return _objects(spark, data_dir).select("line_id", "latency_ms", F.col("latency_ms_error").alias("error"))


def validate_status_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per JSON-object line: the status code in 100-599, or its error."""
    return _objects(spark, data_dir).select("line_id", "status_code", F.col("status_code_error").alias("error"))


def validate_enums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per JSON-object line: service and event type checked against their lists."""
    return _objects(spark, data_dir).select(
        "line_id", "service", "event_type", "service_error", "event_type_error"
    )


def validate_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per JSON-object line: event and user ids, with their errors."""
    return _objects(spark, data_dir).select(
        "line_id",
        "event_id",
        "user_id",
        F.array_compact(F.array("event_id_error", "user_id_error")).alias("errors"),
    )


def conform_events(spark: SparkSession, data_dir: str, run_ts=None, job_name=DEFAULT_JOB_NAME) -> DataFrame:
    """Per valid line: its line id and the nine typed event columns."""
    parsed, _ = _parsed(spark, data_dir, run_ts, job_name, ("line_id", "raw"))
    return validate.valid_events(parsed, extra=("line_id",))


def stamp_lineage(spark: SparkSession, data_dir: str, run_ts=None, job_name=DEFAULT_JOB_NAME) -> DataFrame:
    """Per valid line: processing time and job name (supplied values kept)."""
    parsed, _ = _parsed(spark, data_dir, run_ts, job_name, ("line_id", "raw"))
    return parsed.filter("is_valid").select("line_id", "processed_at", "processed_by")


def parse_events(spark: SparkSession, data_dir: str, run_ts=None, job_name=DEFAULT_JOB_NAME) -> DataFrame:
    """Write the valid-events table (one row per valid line) and read it back."""
    parsed, _ = _parsed(spark, data_dir, run_ts, job_name)
    path = _out(spark, "parse_events") + "/events_valid"
    write_table(validate.valid_events(parsed), path, EVENT_SCHEMA)
    return scan_table(spark, path, EVENT_SCHEMA)


def quarantine_events(spark: SparkSession, data_dir: str, run_ts=None, job_name=DEFAULT_JOB_NAME) -> DataFrame:
    """Write the quarantine table (invalid lines with all error codes) and read it back."""
    parsed, run_ts = _parsed(spark, data_dir, run_ts, job_name)
    path = _out(spark, "quarantine_events") + "/events_invalid"
    write_table(validate.quarantine(parsed, run_ts, job_name), path, INVALID_SCHEMA)
    return scan_table(spark, path, INVALID_SCHEMA)


# Deduplication and per-minute metrics -----------------------------------------


def deduplicate_events(spark: SparkSession, data_dir: str, run_ts=None, job_name=DEFAULT_JOB_NAME) -> DataFrame:
    """Write the deduplicated events table (latest version per id) and read it back."""
    path = _out(spark, "deduplicate_events") + "/events"
    write_table(_deduplicated(spark, data_dir, run_ts, job_name), path, EVENT_SCHEMA)
    return scan_table(spark, path, EVENT_SCHEMA)


def classify_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per deduplicated event: minute bucket and error flag."""
    return metrics.classify_events(_deduplicated(spark, data_dir))


def filter_with_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated events that carry a service."""
    return metrics.with_service(_deduplicated(spark, data_dir))


def minute_metrics(spark: SparkSession, data_dir: str, run_ts=None, job_name=DEFAULT_JOB_NAME) -> DataFrame:
    """Write the per-minute metrics of the feed and read them back."""
    path = _out(spark, "minute_metrics") + "/metrics"
    write_table(_feed_metrics(spark, data_dir, run_ts, job_name), path, METRICS_SCHEMA)
    return scan_table(spark, path, METRICS_SCHEMA)


def dedupe_within_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version per event id within each UTC hour of event time."""
    parsed, _ = _parsed(spark, data_dir)
    return dedup.dedupe_within_hour(validate.valid_events(parsed))


def sliding_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute error rate per service, sliding by one minute."""
    return metrics.sliding_error_rate(_deduplicated(spark, data_dir))


# Batch refresh and incremental maintenance --------------------------------------


def refresh_telemetry_tables(
    spark: SparkSession, data_dir: str, run_ts=None, job_name=DEFAULT_JOB_NAME, store: str | None = None
) -> DataFrame:
    """Rebuild the four tables from all feed lines; return the metrics table.
    With ``store``, a folder that earlier refreshes wrote to, readers of it
    switch to the new tables at once."""
    feed, run_ts = _feed(spark, data_dir, run_ts)
    root = store or _out(spark, "refresh")
    refresh.refresh_tables(spark, feed, root, run_ts, job_name)
    return refresh.read_stored(spark, root, TABLE_METRICS)


def refresh_from_files(spark: SparkSession, root: str, run_ts: dt.datetime, job_name=DEFAULT_JOB_NAME) -> DataFrame:
    """Rebuild the four tables from all JSON-lines files under ``root``;
    return the deduplicated events. An empty folder gives empty tables."""
    configure(spark)
    out = _out(spark, "refresh_from_files")
    refresh.refresh_tables(spark, read_texts(spark, root), out, run_ts, job_name)
    return refresh.read_refresh(spark, out)[TABLE_EVENTS]


def replay_quarantine(
    spark: SparkSession,
    data_dir: str,
    service: str = "billing",
    run_ts=None,
    job_name=DEFAULT_JOB_NAME,
    store: str | None = None,
) -> DataFrame:
    """Admit a new service: refresh the tables, then check the quarantined lines
    again and bring those now valid into them; return the metrics table.
    With ``store``, tables that were refreshed there before are used."""
    root = store or _out(spark, "replay_quarantine")
    feed, run_ts = _feed(spark, data_dir, run_ts)
    if versions.current(spark, root) is None:
        refresh.refresh_tables(spark, feed, root, run_ts, job_name)
    refresh.replay_quarantine(spark, root, (*SERVICES, service), run_ts, job_name)
    return refresh.read_stored(spark, root, TABLE_METRICS)


def service_health_report(
    spark: SparkSession, data_dir: str, at: dt.datetime | None = None, run_ts=None, job_name=DEFAULT_JOB_NAME
) -> DataFrame:
    """Refresh the tables, then report from them which service fails most in
    the hour before ``at`` (by default the latest event) and which slows down."""
    feed, run_ts = _feed(spark, data_dir, run_ts)
    out = _out(spark, "service_health_report")
    refresh.refresh_tables(spark, feed, out, run_ts, job_name)
    tables = refresh.read_refresh(spark, out)
    return analytics.service_health(tables["events"], tables["metrics"], at)


def refresh_run_summary(spark: SparkSession, data_dir: str, run_ts=None, job_name=DEFAULT_JOB_NAME) -> DataFrame:
    """Run the full refresh and return its one-row summary."""
    feed, run_ts = _feed(spark, data_dir, run_ts)
    out = _out(spark, "refresh")
    refresh.refresh_tables(spark, feed, out, run_ts, job_name)
    tables = refresh.read_refresh(spark, out)
    return quality.run_summary(
        feed,
        tables["events_valid"],
        tables["events_invalid"],
        tables["events"],
        tables["metrics"],
        run_ts,
        job_name,
    )


def merge_feed_into_event_store(
    spark: SparkSession, data_dir: str, run_ts=None, job_name=DEFAULT_JOB_NAME, store: str | None = None
) -> DataFrame:
    """Upsert the feed's valid events into the stored events; return the merged
    table, which takes the place of the one before.

    ``store`` is the folder of the merged table. When it holds one already, the
    feed is merged into that, and only buckets with its ids are written again;
    else into the stored events of the data folder.
    """
    parsed, _ = _parsed(spark, data_dir, run_ts, job_name)
    root = store or _out(spark, "merge_feed_into_event_store")
    event_store.merge_feed(validate.valid_events(parsed), root, _events(spark, data_dir))
    return event_store.read_events(spark, root)


def load_feed_day_by_day(
    spark: SparkSession, data_dir: str, job_name=DEFAULT_JOB_NAME, store: str | None = None
) -> DataFrame:
    """Load the feed in one run per arrival date, each merging into the events
    that the run before left, and report what each run changed. A load that
    was stopped goes on where it was when given the same ``store``."""
    configure(spark)
    root = store or _out(spark, "load_feed_day_by_day")
    feed = read_table(spark, data_dir, "feed_lines")
    return event_store.load_by_day(spark, feed, _events(spark, data_dir), root, job_name)


def upsert_metric_store(
    spark: SparkSession, data_dir: str, run_ts=None, job_name=DEFAULT_JOB_NAME, store: str | None = None
) -> DataFrame:
    """Merge the feed into the stored events, compute the metric buckets again
    that this touches, and return the metrics table, one current row per bucket.

    Lines are validated and events merged once; both are written, and the
    touched buckets and their events are read from there. Events and metrics
    in ``store`` change together. Later feeds build on them; the first starts
    from the stored tables of the data folder.
    """
    feed, run_ts = _feed(spark, data_dir, run_ts)
    root = store or _out(spark, "upsert_metric_store")
    folders, _ = refresh.write_checked_lines(feed, root, run_ts, job_name)
    valid = refresh.read_lines_part(spark, root, [folders[True]] if True in folders else [], EVENT_SCHEMA)
    before = versions.current(spark, root)
    stored_metrics = (before and before.tables.get(TABLE_METRICS)) or None
    metric_store = (
        versions.read_parts(spark, root, TABLE_METRICS, stored_metrics, METRICS_SCHEMA)
        if stored_metrics
        else _metric_store(spark, data_dir)
    )
    buckets, counts, part = event_store.merge_into_store(valid, root, _events(spark, data_dir))
    events = versions.read_parts(spark, root, TABLE_EVENTS, buckets, EVENT_SCHEMA)
    touched = upsert.touched_minutes(valid, event_store.changed_rows(spark, root, part))
    metrics_part = versions.new_part(TABLE_METRICS)
    write_table(upsert.upsert_metrics(events, touched, metric_store, run_ts, job_name), f"{root}/{metrics_part}", METRICS_SCHEMA)
    versions.publish(spark, root, before, "upsert", {TABLE_EVENTS: buckets, TABLE_METRICS: [metrics_part]}, counts)
    return versions.read_parts(spark, root, TABLE_METRICS, [metrics_part], METRICS_SCHEMA)


def schema_evolution_latest_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event as the newest of the three versions of the events table
    holds it, under the current schema."""
    return layout.latest_events(spark, data_dir)


def backfill_metric_history(
    spark: SparkSession, data_dir: str, run_ts=None, job_name=DEFAULT_JOB_NAME, store: str | None = None
) -> DataFrame:
    """Add metrics for the weeks that only older event tables cover; return the
    filled table, which takes the place of the stored one in ``store``.

    New rows are stamped with ``run_ts``, by default the time of the last run
    whose metrics are stored."""
    configure(spark)
    root = store or _out(spark, "backfill_metric_history")
    before = versions.current(spark, root)
    stored = _metric_store(spark, data_dir)
    if before and TABLE_METRICS in before.tables:
        stored = versions.read_parts(spark, root, TABLE_METRICS, before.tables[TABLE_METRICS], METRICS_SCHEMA)
    run_ts = run_ts or refresh.high_water_mark(stored, "processed_at")
    part = versions.new_part(TABLE_METRICS)
    filled = upsert.backfill_metrics(layout.latest_events(spark, data_dir), stored, run_ts, job_name)
    write_table(filled, f"{root}/{part}", METRICS_SCHEMA)
    versions.publish(spark, root, before, "backfill", {TABLE_METRICS: [part]})
    return versions.read_parts(spark, root, TABLE_METRICS, [part], METRICS_SCHEMA)


def write_partitioned_events(spark: SparkSession, data_dir: str, run_ts=None, job_name=DEFAULT_JOB_NAME) -> DataFrame:
    """Write valid events partitioned by ingestion date, ordered by event
    time, and read the table back.

    Ordering samples its input first, so valid lines are stored before it;
    otherwise every line would be validated twice."""
    parsed, _ = _parsed(spark, data_dir, run_ts, job_name, ("arrived_at", "raw"))
    rows = layout.with_ingest_date(validate.valid_events(parsed, extra=("arrived_at",)))
    out = _out(spark, "write_partitioned_events")
    write_table(rows, f"{out}/unordered", layout.RAW_EVENTS_SCHEMA)
    path = f"{out}/raw_events"
    layout.write_by_ingest_date(scan_table(spark, f"{out}/unordered", layout.RAW_EVENTS_SCHEMA), path)
    return layout.read_by_ingest_date(spark, path)


# Serving queries over stored tables ----------------------------------------------
#
# They read the stored tables of the data folder or, given a ``store``, the
# tables that the last refresh or replay left there.


def list_events(
    spark: SparkSession, data_dir: str, service=None, event_type=None, start_ts=None, end_ts=None, store=None
) -> DataFrame:
    """Stored events by optional service, event type and inclusive time range."""
    return serving.list_events(_events(spark, data_dir, store), service, event_type, start_ts, end_ts)


def get_event(spark: SparkSession, data_dir: str, event_id: str = PLACEHOLDER_EVENT_ID, store=None) -> DataFrame:
    """One stored event by id (by default the SDK placeholder id)."""
    return serving.get_event(_events(spark, data_dir, store), event_id)


def list_metrics(spark: SparkSession, data_dir: str, service=None, start_ts=None, end_ts=None, store=None) -> DataFrame:
    """Stored metric rows by optional service and inclusive bucket-start range."""
    return serving.list_metrics(_metric_store(spark, data_dir, store), service, start_ts, end_ts)


def aggregate_metrics(spark: SparkSession, data_dir: str, service=None, start_ts=None, end_ts=None, store=None) -> DataFrame:
    """One on-demand aggregate over stored events."""
    return serving.aggregate_metrics(_events(spark, data_dir, store), service, start_ts, end_ts)


def aggregate_metrics_by_service(spark: SparkSession, data_dir: str, start_ts=None, end_ts=None, store=None) -> DataFrame:
    """The on-demand aggregate for every service value at once."""
    return serving.aggregate_metrics_by_service(_events(spark, data_dir, store), start_ts, end_ts)


SERVICE_HEALTH_SQL = """
SELECT e.service,
       count(*) AS events,
       avg(e.latency_ms) AS avg_latency_ms,
       m.minutes
FROM event_store e
LEFT JOIN (SELECT service, count(*) AS minutes FROM metric_store GROUP BY service) m
  ON e.service = m.service
WHERE e.event_ts >= :since
GROUP BY e.service, m.minutes
"""


def run_sql(
    spark: SparkSession,
    data_dir: str,
    sql: str = SERVICE_HEALTH_SQL,
    params=None,
) -> DataFrame:
    """A parameterised Spark SQL query over ``event_store`` and ``metric_store``
    registered as views. By default: per service, stored events since a
    bound, their mean latency and the number of stored metric minutes."""
    if params is None and sql is SERVICE_HEALTH_SQL:
        params = {"since": dt.datetime(1970, 1, 1, tzinfo=dt.UTC)}
    tables = {"event_store": _events(spark, data_dir), "metric_store": _metric_store(spark, data_dir)}
    return serving.run_sql(spark, sql, params, tables)


# Analytics over stored events ---------------------------------------------------


def worst_error_rate_last_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.worst_error_rate_last_hour(_events(spark, data_dir))


def daily_service_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_service_summary(_events(spark, data_dir))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.latency_percentiles(_events(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_latency_percentiles(_events(spark, data_dir))


def distinct_users_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.distinct_users_by_hour(_events(spark, data_dir))


def approx_distinct_users_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_distinct_users_by_hour(_events(spark, data_dir))


def top_users_by_requests(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return analytics.top_users_by_requests(_events(spark, data_dir), k)


def status_code_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.status_code_breakdown(_events(spark, data_dir))


def event_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.event_type_mix(_events(spark, data_dir))


def service_traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.service_traffic_share(_events(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str, gap: dt.timedelta = spans.SESSION_GAP) -> DataFrame:
    """Stored events split into sessions of continuous activity per user."""
    return spans.user_sessions(_events(spark, data_dir), gap)


def purchase_funnel(spark: SparkSession, data_dir: str, steps=spans.PURCHASE_STEPS) -> DataFrame:
    """Sessions of stored events that attempt and pass each step, per day."""
    return spans.purchase_funnel(_events(spark, data_dir), steps)


# Metric time series -------------------------------------------------------------


def latest_metric_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.latest_metric_rows(_metric_store(spark, data_dir))


def metric_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.metric_row_keys(_metric_store(spark, data_dir))


def latency_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.latency_trend(_metric_store(spark, data_dir))


def hourly_service_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.hourly_service_metrics(_metric_store(spark, data_dir))


def recent_service_metrics(spark: SparkSession, data_dir: str, service: str = "checkout", n: int = 10) -> DataFrame:
    return series.recent_service_metrics(_metric_store(spark, data_dir), service, n)


def busiest_minutes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return series.busiest_minutes(_feed_metrics(spark, data_dir), k)


def ewma_latency_baseline(spark: SparkSession, data_dir: str, alpha: float = 0.3) -> DataFrame:
    return series.ewma_latency_baseline(_feed_metrics(spark, data_dir), alpha)


def error_spike_minutes(spark: SparkSession, data_dir: str, theta: float = 0.2, n: int = 5) -> DataFrame:
    return series.error_spike_minutes(_feed_metrics(spark, data_dir), theta, n)


def error_spike_detector(spark: SparkSession, data_dir: str, threshold: float = 3.0, min_requests: int = 5):
    """Score the feed's minutes against each service's stored history."""
    from tidemark.operators import anomaly

    return anomaly.flag_anomalous_minutes(
        _metric_store(spark, data_dir), _feed_metrics(spark, data_dir), threshold, min_requests
    )


def error_incidents(
    spark: SparkSession, data_dir: str, theta: float = 0.4, n: int = 5, gap: dt.timedelta = dt.timedelta(minutes=5)
) -> DataFrame:
    """Store the feed's deduplicated events, then join bad minutes into incidents."""
    return spans.error_incidents(deduplicate_events(spark, data_dir), theta, n, gap)


# Feed quality ---------------------------------------------------------------------


def _valid_lines(spark, data_dir) -> DataFrame:
    parsed, _ = _parsed(spark, data_dir, columns=("line_id", "source", "arrived_at", "raw"))
    return parsed.filter("is_valid").select("line_id", "source", "arrived_at", *EVENT_COLUMNS)


def reject_rate_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed, _ = _parsed(spark, data_dir, columns=("source", "arrived_at", "raw"))
    return quality.reject_rate_by_source(parsed)


def error_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed, run_ts = _parsed(spark, data_dir)
    return quality.error_code_counts(validate.quarantine(parsed, run_ts))


def missing_latency_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_latency_rate(_deduplicated(spark, data_dir))


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.data_freshness(_valid_lines(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_deliveries(_valid_lines(spark, data_dir))


def retry_share_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.retry_share_by_service(_valid_lines(spark, data_dir))


def late_arrivals_by_hour(
    spark: SparkSession, data_dir: str, delay: dt.timedelta = dt.timedelta(minutes=10)
) -> DataFrame:
    return quality.late_arrivals_by_hour(_valid_lines(spark, data_dir), delay)


def redelivered_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return quality.redelivered_sources(read_table(spark, data_dir, "feed_lines"))


def clock_skew_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.clock_skew_lines(_valid_lines(spark, data_dir))


def events_without_service(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.events_without_service(_valid_lines(spark, data_dir))


def ingest_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact arrival-delay percentiles per service and hour of event time."""
    return quality.ingest_lag_percentiles(_valid_lines(spark, data_dir))


def placeholder_id_share(spark: SparkSession, data_dir: str, placeholder: str = PLACEHOLDER_EVENT_ID) -> DataFrame:
    """Per landing file, the share of valid lines carrying the placeholder id."""
    parsed, _ = _parsed(spark, data_dir, columns=("source", "raw"))
    return quality.placeholder_id_share(parsed, placeholder)


def audit_producer_deliveries(spark: SparkSession, data_dir: str, placeholder: str = PLACEHOLDER_EVENT_ID) -> DataFrame:
    """Lost files and lines, refused lines and placeholder ids per producer."""
    parsed, _ = _parsed(spark, data_dir, columns=("source", "line_no", "raw"))
    return quality.audit_producer_deliveries(parsed, read_table(spark, data_dir, "landing_files"), placeholder)


def survey_feed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields each producer sends, with their JSON types and arrival span."""
    configure(spark)
    feed = read_feed(spark, data_dir, ("source", "arrived_at", "raw"))
    return quality.survey_fields(feed, read_table(spark, data_dir, "landing_files"))


def erase_user_data(spark: SparkSession, data_dir: str, users=("synthetic-probe",), store: str | None = None) -> DataFrame:
    """Erase all rows of ``users`` from the raw lines and both event tables;
    report the numbers. With ``store``, tables that an earlier run left there
    are replaced; the first run starts from those of the data folder."""
    configure(spark)
    first = {name: read_table(spark, data_dir, name) for name in ("feed_lines", "event_store")}
    first["events_v2"] = spark.read.parquet(table_path(data_dir, "events_v2"))
    return erasure.erase_users(spark, store or _out(spark, "erase_user_data"), first, users)


# Reference SQL (DuckDB) of the default parameterised query.
SERVICE_HEALTH_REFERENCE_SQL = """
SELECT e.service, count(*) AS events, avg(e.latency_ms) AS avg_latency_ms, m.minutes
FROM event_store e
LEFT JOIN (SELECT service, count(*) AS minutes FROM metric_store GROUP BY service) m ON e.service = m.service
WHERE e.event_ts >= TIMESTAMPTZ '1970-01-01 00:00:00+00'
GROUP BY e.service, m.minutes
"""
