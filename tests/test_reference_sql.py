"""Each job over a whole data folder against its DuckDB reference SQL."""

from __future__ import annotations

import pytest
from helpers import duck_rows, spark_rows

from tidemark.operators import analytics, dedup, metrics, quality, series, serving, spans, validate
from tidemark.plans import erasure, event_store, jobs, layout, refresh, upsert

PAIRS = [
    (jobs.scan_table_job, serving.ALL_STORED_EVENTS_SQL),
    (jobs.write_table_job, serving.STORED_METRICS_SQL),
    (jobs.decode_json, validate.DECODE_JSON_SQL),
    (jobs.normalize_timestamps, validate.NORMALIZE_TIMESTAMPS_SQL),
    (jobs.normalize_latency, validate.NORMALIZE_LATENCY_SQL),
    (jobs.validate_status_code, validate.VALIDATE_STATUS_CODE_SQL),
    (jobs.validate_enums, validate.VALIDATE_ENUMS_SQL),
    (jobs.validate_required, validate.VALIDATE_REQUIRED_SQL),
    (jobs.conform_events, validate.CONFORM_EVENTS_SQL),
    (jobs.stamp_lineage, validate.STAMP_LINEAGE_SQL),
    (jobs.parse_events, validate.VALID_EVENTS_SQL),
    (jobs.quarantine_events, validate.QUARANTINE_SQL),
    (jobs.deduplicate_events, dedup.DEDUPLICATED_EVENTS_SQL),
    (jobs.classify_events, metrics.CLASSIFIED_EVENTS_SQL),
    (jobs.filter_with_service, metrics.EVENTS_WITH_SERVICE_SQL),
    (jobs.minute_metrics, metrics.MINUTE_METRICS_SQL),
    (jobs.dedupe_within_hour, dedup.DEDUPE_WITHIN_HOUR_SQL),
    (jobs.sliding_error_rate, metrics.SLIDING_ERROR_RATE_SQL),
    (jobs.refresh_telemetry_tables, refresh.REFRESHED_METRICS_SQL),
    (jobs.refresh_run_summary, refresh.RUN_SUMMARY_SQL),
    (jobs.merge_feed_into_event_store, upsert.MERGED_EVENTS_SQL),
    (jobs.load_feed_day_by_day, event_store.DAILY_LOAD_SQL),
    (jobs.replay_quarantine, refresh.REPLAYED_METRICS_SQL),
    (jobs.upsert_metric_store, upsert.UPSERTED_METRICS_SQL),
    (jobs.schema_evolution_latest_view, layout.LATEST_EVENTS_SQL),
    (jobs.backfill_metric_history, upsert.BACKFILLED_METRICS_SQL),
    (jobs.write_partitioned_events, layout.RAW_EVENTS_BY_INGEST_DATE_SQL),
    (jobs.list_events, serving.ALL_STORED_EVENTS_SQL),
    (jobs.get_event, serving.PLACEHOLDER_EVENT_SQL),
    (jobs.list_metrics, serving.STORED_METRICS_SQL),
    (jobs.aggregate_metrics, serving.OVERALL_AGGREGATE_SQL),
    (jobs.aggregate_metrics_by_service, serving.AGGREGATE_BY_SERVICE_SQL),
    (jobs.run_sql, jobs.SERVICE_HEALTH_REFERENCE_SQL),
    (jobs.worst_error_rate_last_hour, analytics.WORST_ERROR_RATE_LAST_HOUR_SQL),
    (jobs.daily_service_summary, analytics.DAILY_SERVICE_SUMMARY_SQL),
    (jobs.latency_percentiles, analytics.LATENCY_PERCENTILES_SQL),
    (jobs.distinct_users_by_hour, analytics.DISTINCT_USERS_BY_HOUR_SQL),
    (jobs.top_users_by_requests, analytics.TOP_USERS_BY_REQUESTS_SQL),
    (jobs.status_code_breakdown, analytics.STATUS_CODE_BREAKDOWN_SQL),
    (jobs.event_type_mix, analytics.EVENT_TYPE_MIX_SQL),
    (jobs.service_traffic_share, analytics.SERVICE_TRAFFIC_SHARE_SQL),
    (jobs.latest_metric_rows, dedup.LATEST_METRIC_ROWS_SQL),
    (jobs.metric_row_keys, series.METRIC_ROW_KEYS_SQL),
    (jobs.latency_trend, series.LATENCY_TREND_SQL),
    (jobs.hourly_service_metrics, series.HOURLY_SERVICE_METRICS_SQL),
    (jobs.recent_service_metrics, series.RECENT_CHECKOUT_METRICS_SQL),
    (jobs.busiest_minutes, series.BUSIEST_MINUTES_SQL),
    (jobs.ewma_latency_baseline, series.EWMA_LATENCY_BASELINE_SQL),
    (jobs.error_spike_minutes, series.ERROR_SPIKE_MINUTES_SQL),
    (jobs.reject_rate_by_source, quality.REJECT_RATE_BY_SOURCE_SQL),
    (jobs.error_code_counts, quality.ERROR_CODE_COUNTS_SQL),
    (jobs.missing_latency_rate, quality.MISSING_LATENCY_RATE_SQL),
    (jobs.data_freshness, quality.DATA_FRESHNESS_SQL),
    (jobs.duplicate_deliveries, quality.DUPLICATE_DELIVERIES_SQL),
    (jobs.retry_share_by_service, quality.RETRY_SHARE_BY_SERVICE_SQL),
    (jobs.late_arrivals_by_hour, quality.LATE_ARRIVALS_BY_HOUR_SQL),
    (jobs.redelivered_sources, quality.REDELIVERED_SOURCES_SQL),
    (jobs.clock_skew_lines, quality.CLOCK_SKEW_LINES_SQL),
    (jobs.events_without_service, quality.EVENTS_WITHOUT_SERVICE_SQL),
    (jobs.ingest_lag_percentiles, quality.INGEST_LAG_PERCENTILES_SQL),
    (jobs.placeholder_id_share, quality.PLACEHOLDER_ID_SHARE_SQL),
    (jobs.user_sessions, spans.USER_SESSIONS_SQL),
    (jobs.error_incidents, spans.ERROR_INCIDENTS_SQL),
    (jobs.audit_producer_deliveries, quality.PRODUCER_DELIVERIES_SQL),
    (jobs.survey_feed_fields, quality.FEED_FIELDS_SQL),
    (jobs.purchase_funnel, spans.PURCHASE_FUNNEL_SQL),
    (jobs.erase_user_data, erasure.ERASED_PROBE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", PAIRS, ids=[job.__name__ for job, _ in PAIRS])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    """Whole tables, including the odd copy with nulls, repeated rows and keys."""
    data_dir = f"{data_root}/{folder}"
    got = spark_rows(job(spark, data_dir))
    want = duck_rows(data_dir, sql)
    assert sum(want.values()) > 0
    assert got == want
