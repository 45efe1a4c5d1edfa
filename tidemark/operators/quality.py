"""Data-quality views of the feed: rejects, retries, lateness and skew.

They take the parsed feed (``tidemark.operators.validate.parse_lines``),
which keeps each line's own feed columns next to its typed event columns, so
"valid lines with their feed row" needs no join. Per-id views aggregate by
event id once, combining on the map side, so a hot id does not gather its raw
lines in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.json import STATUS_OBJECT, decode_status, json_type, wrapped_parse
from tidemark.functions.literals import string_lit, timestamp_lit
from tidemark.operators.analytics import exact_percentiles, hour_start
from tidemark.operators.dedup import DEDUPLICATED_CTE
from tidemark.operators.validate import PARSED_FEED_SQL
from tidemark.schemas import DEFAULT_JOB_NAME, ERROR_FIELD_ORDER, EVENT_COLUMNS


def _seconds_between(later: str, earlier: str):
    return (F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / F.lit(1_000_000.0)


def reject_rate_by_source(parsed: DataFrame) -> DataFrame:
    """Per landing file: lines (redelivered copies included), invalid lines,
    reject rate and the arrival span."""
    return parsed.groupBy("source").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(F.col("is_valid"), 0).otherwise(1)).cast("long").alias("invalid_lines"),
        (F.sum(F.when(F.col("is_valid"), 0).otherwise(1)) / F.count(F.lit(1))).alias("reject_rate"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )


def error_code_counts(quarantined: DataFrame) -> DataFrame:
    """Invalid lines per error code, and their share of all invalid lines.

    Lines are first counted per combination of codes. These are few, so the
    feed is validated once, and the total is a window over them."""
    combined = quarantined.groupBy(F.array_distinct("errors").alias("errors")).agg(F.count(F.lit(1)).alias("n"))
    combined = combined.withColumn("total", F.sum("n").over(Window.partitionBy()))
    codes = combined.select(F.explode("errors").alias("error_code"), "n", "total")
    return codes.groupBy("error_code").agg(
        F.sum("n").cast("long").alias("lines"), (F.sum("n") / F.max("total")).alias("share")
    )


def missing_latency_rate(events: DataFrame) -> DataFrame:
    """Per service: events, events without latency, their share, and events
    with negative latency."""
    return events.groupBy("service").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("latency_ms").isNull()).alias("missing_latency"),
        (F.count_if(F.col("latency_ms").isNull()) / F.count(F.lit(1))).alias("missing_rate"),
        F.count_if(F.col("latency_ms") < 0).alias("negative_latency"),
    )


def data_freshness(valid_lines: DataFrame) -> DataFrame:
    """Per service: latest event time, latest arrival, and the lag between them."""
    latest = valid_lines.groupBy("service").agg(
        F.max("event_ts").alias("last_event_ts"), F.max("arrived_at").alias("last_arrived_at")
    )
    return latest.select("*", _seconds_between("last_arrived_at", "last_event_ts").alias("lag_seconds"))


def duplicate_deliveries(valid_lines: DataFrame) -> DataFrame:
    """Event ids with two or more valid lines: deliveries, distinct event
    times, and the spread of event and arrival times.

    Lines are first combined per (id, event time), which spreads a heavily
    repeated id over its versions, then per id; distinct event times are the
    rows of the first step, so no row is duplicated for a distinct count.
    """
    per_version = valid_lines.groupBy("event_id", "event_ts").agg(
        F.count(F.lit(1)).alias("_n"), F.min("arrived_at").alias("_first"), F.max("arrived_at").alias("_last")
    )
    per_id = per_version.groupBy("event_id").agg(
        F.sum("_n").cast("long").alias("deliveries"),
        F.count(F.lit(1)).alias("versions"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
        F.min("_first").alias("first_arrived_at"),
        F.max("_last").alias("last_arrived_at"),
    )
    return per_id.filter(F.col("deliveries") >= 2)


def _latest_with_deliveries(valid_lines: DataFrame) -> DataFrame:
    """Per event id: its deduplicated version's service, its valid line count,
    and whether any version had a service. One aggregation."""
    order = [c for c in EVENT_COLUMNS if c != "event_id"]
    return valid_lines.groupBy("event_id").agg(
        F.max(F.struct(*order)).getField("service").alias("service"),
        F.count(F.lit(1)).alias("deliveries"),
        F.max(F.col("service").isNotNull().cast("int")).alias("any_service"),
    )


def retry_share_by_service(valid_lines: DataFrame) -> DataFrame:
    """Per service of the deduplicated version: events, retried events,
    their share and the extra deliveries."""
    per_id = _latest_with_deliveries(valid_lines)
    return per_id.groupBy("service").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("deliveries") >= 2).alias("retried_events"),
        (F.count_if(F.col("deliveries") >= 2) / F.count(F.lit(1))).alias("retry_share"),
        F.sum(F.when(F.col("deliveries") >= 2, F.col("deliveries") - 1).otherwise(0)).cast("long").alias(
            "extra_deliveries"
        ),
    )


def events_without_service(valid_lines: DataFrame) -> DataFrame:
    """One row: deduplicated events, those without a service, their share,
    and those whose service was lost to a later version without one."""
    per_id = _latest_with_deliveries(valid_lines)
    return per_id.agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("service").isNull()).alias("without_service"),
        F.coalesce(F.count_if(F.col("service").isNull()) / F.count(F.lit(1)), F.lit(0.0)).alias("share"),
        F.count_if(F.col("service").isNull() & (F.col("any_service") == 1)).alias("lost_by_dedup"),
    )


def late_arrivals_by_hour(valid_lines: DataFrame, delay: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """Per UTC hour of event time: lines, lines arriving more than ``delay``
    after their event time, lines arriving before it, and the largest delay."""
    delay_s = delay.total_seconds()
    lag = _seconds_between("arrived_at", "event_ts")
    with_lag = valid_lines.select(hour_start(), lag.alias("_lag"))
    return with_lag.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_lag") > F.lit(delay_s)).alias("late_lines"),
        F.count_if(F.col("_lag") < 0).alias("early_lines"),
        F.max("_lag").alias("max_delay_seconds"),
    )


def redelivered_sources(feed: DataFrame) -> DataFrame:
    """Landing files with a line number received more than once: the most
    copies of one line, distinct lines and the arrival span."""
    per_line = feed.groupBy("source", "line_no").agg(
        F.count(F.lit(1)).alias("_copies"), F.min("arrived_at").alias("_first"), F.max("arrived_at").alias("_last")
    )
    per_source = per_line.groupBy("source").agg(
        F.max("_copies").alias("copies"),
        F.count(F.lit(1)).alias("lines"),
        F.min("_first").alias("first_arrival"),
        F.max("_last").alias("last_arrival"),
    )
    return per_source.filter(F.col("copies") > 1)


def clock_skew_lines(valid_lines: DataFrame) -> DataFrame:
    """Valid lines whose event time lies after their arrival time."""
    return valid_lines.filter(F.col("event_ts") > F.col("arrived_at")).select(
        "line_id",
        "event_id",
        "service",
        "event_ts",
        "arrived_at",
        _seconds_between("event_ts", "arrived_at").alias("skew_seconds"),
    )


def ingest_lag_percentiles(valid_lines: DataFrame) -> DataFrame:
    """Exact p50, p95 and p99 of the arrival delay per service and UTC hour
    of event time, in whole seconds (arrived_at - event_ts, floored), with
    the number of lines; negative delays are producer clocks running ahead.

    Delays are floored to seconds so per-value counts stay small: the
    percentiles come from (group, delay) counts, never from raw lines.
    """
    lags = valid_lines.select(
        "service",
        hour_start(),
        F.floor((F.unix_micros("arrived_at") - F.unix_micros("event_ts")) / F.lit(1_000_000)).cast("long").alias(
            "lag_seconds"
        ),
    )
    return exact_percentiles(lags, ["service", "hour_start"], "lag_seconds", count_name="lines")


def placeholder_id_share(parsed: DataFrame, placeholder: str) -> DataFrame:
    """Per landing file: valid lines, those carrying the placeholder event
    id, and their share, to find misconfigured producers."""
    valid = parsed.filter(F.col("is_valid"))
    return valid.groupBy("source").agg(
        F.count(F.lit(1)).alias("valid_lines"),
        F.count_if(F.col("event_id") == F.lit(placeholder)).alias("placeholder_lines"),
        (F.count_if(F.col("event_id") == F.lit(placeholder)) / F.count(F.lit(1))).alias("placeholder_share"),
    )


def run_summary(
    feed: DataFrame,
    valid: DataFrame,
    invalid: DataFrame,
    events: DataFrame,
    metrics: DataFrame,
    run_ts: dt.datetime,
    job_name: str = DEFAULT_JOB_NAME,
) -> DataFrame:
    """One row summing up a batch run from its input and its four tables.

    Every count is a scalar subquery over the table it describes, so the row
    reads the written tables rather than recomputing them.
    """

    def count(df: DataFrame, cond=None):
        return df.select(F.count(F.lit(1)) if cond is None else F.count_if(cond)).scalar()

    return feed.sparkSession.range(1).select(
        timestamp_lit(run_ts).alias("processed_at"),
        string_lit(job_name).alias("processed_by"),
        count(feed).alias("lines"),
        count(valid).alias("valid_lines"),
        count(invalid).alias("invalid_lines"),
        count(events).alias("events"),
        count(events, F.col("service").isNotNull()).alias("events_with_service"),
        count(metrics).alias("metric_rows"),
        metrics.select(F.coalesce(F.sum("request_count"), F.lit(0)).cast("long")).scalar().alias(
            "requests_in_metrics"
        ),
    )


def audit_producer_deliveries(parsed: DataFrame, landing_files: DataFrame, placeholder: str) -> DataFrame:
    """Per producer: files announced and missing, lines sent, lost, received and
    refused, and valid lines with the placeholder id.

    Lines are totalled per file before they meet the manifest. Files that the
    manifest lacks, or lists without a name, count under a null producer.
    """
    received = parsed.groupBy("source").agg(
        F.count(F.lit(1)).alias("received"),
        F.count_distinct("line_no").alias("places"),
        F.count_if(~F.col("is_valid")).alias("invalid"),
        F.count_if(F.col("is_valid") & (F.col("event_id") == placeholder)).alias("placeholders"),
    )
    sent = landing_files.select("source", "producer", "lines_sent", F.lit(True).alias("announced"))
    lost = F.greatest(F.col("lines_sent") - F.coalesce("places", F.lit(0)), F.lit(0))

    def total(value):
        return F.coalesce(F.sum(value), F.lit(0)).cast("long")

    totals = sent.join(received, "source", "full").groupBy("producer").agg(
        F.count("announced").alias("files_sent"),
        F.count_if(F.col("announced") & F.col("received").isNull()).alias("files_missing"),
        total("lines_sent").alias("lines_sent"),
        total(lost).alias("lines_lost"),
        total("received").alias("lines_received"),
        total("invalid").alias("invalid_lines"),
        total("placeholders").alias("placeholder_lines"),
    )
    return totals.withColumn("reject_rate", F.try_divide("invalid_lines", "lines_received"))


def survey_fields(lines: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Which fields with which JSON types each producer sends: lines that hold
    them, first and last arrival, and whether events are made from the field.

    Counts every line that is a JSON object, valid or not. Of a key that a line
    repeats, the last value counts. Fields are totalled per file before they
    meet the manifest; files that it lacks count under a null producer.
    """
    wrapped = lines.select("source", "arrived_at", "raw", wrapped_parse(F.col("raw")).alias("wrapped"))
    objects = wrapped.filter(decode_status(F.col("raw"), F.col("wrapped")) == STATUS_OBJECT)
    objects = objects.select("source", "arrived_at", F.try_variant_get("wrapped", "$[0]", "variant").alias("line"))
    fields = objects.lateralJoin(lines.sparkSession.tvf.variant_explode(F.col("line").outer()))
    kind = F.regexp_extract(json_type(F.col("value")), "^[A-Z]+", 0)
    names = {"STRING": "string", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array", "VOID": "null"}
    known = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    per_file = fields.groupBy("source", F.col("key").alias("field"), F.coalesce(known[kind], F.lit("number")).alias("json_type")).agg(
        F.count(F.lit(1)).alias("lines"), F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last")
    )
    return (
        per_file.join(landing_files.select("source", "producer").distinct(), "source", "left")
        .groupBy("producer", "field", "json_type")
        .agg(F.sum("lines").alias("lines"), F.min("first").alias("first_arrived_at"), F.max("last").alias("last_arrived_at"))
        .withColumn("in_model", F.col("field").isin(*ERROR_FIELD_ORDER, "event_ts"))
    )


# Reference SQL (DuckDB) --------------------------------------------------------------

REJECT_RATE_BY_SOURCE_SQL = (
    PARSED_FEED_SQL
    + """SELECT source, count(*) AS lines, count(*) FILTER (WHERE len(errors) > 0) AS invalid_lines,
       count(*) FILTER (WHERE len(errors) > 0) / count(*) AS reject_rate,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM parsed GROUP BY source"""
)

ERROR_CODE_COUNTS_SQL = (
    PARSED_FEED_SQL
    + """, invalid AS (SELECT line_id, errors FROM parsed WHERE len(errors) > 0),
codes AS (SELECT unnest(list_distinct(errors)) AS error_code FROM invalid)
SELECT error_code, count(*) AS lines, count(*) / (SELECT count(*) FROM invalid) AS share
FROM codes GROUP BY error_code"""
)

MISSING_LATENCY_RATE_SQL = (
    PARSED_FEED_SQL
    + DEDUPLICATED_CTE
    + """SELECT service, count(*) AS events, count(*) FILTER (WHERE latency_ms IS NULL) AS missing_latency,
       count(*) FILTER (WHERE latency_ms IS NULL) / count(*) AS missing_rate,
       count(*) FILTER (WHERE latency_ms < 0) AS negative_latency
FROM deduplicated GROUP BY service"""
)

DATA_FRESHNESS_SQL = (
    PARSED_FEED_SQL
    + """SELECT service, max(event_ts) AS last_event_ts, max(arrived_at) AS last_arrived_at,
       (epoch_us(max(arrived_at)) - epoch_us(max(event_ts))) / 1e6 AS lag_seconds
FROM valid_lines GROUP BY service"""
)

DUPLICATE_DELIVERIES_SQL = (
    PARSED_FEED_SQL
    + """SELECT event_id, count(*) AS deliveries, count(DISTINCT event_ts) AS versions,
       min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM valid_lines GROUP BY event_id HAVING count(*) >= 2"""
)

RETRY_SHARE_BY_SERVICE_SQL = (
    PARSED_FEED_SQL
    + DEDUPLICATED_CTE
    + """, per_id AS (
  SELECT d.event_id, d.service, (SELECT count(*) FROM valid_lines v WHERE v.event_id = d.event_id) AS deliveries
  FROM deduplicated d
)
SELECT service, count(*) AS events, count(*) FILTER (WHERE deliveries >= 2) AS retried_events,
       count(*) FILTER (WHERE deliveries >= 2) / count(*) AS retry_share,
       CAST(coalesce(sum(deliveries - 1) FILTER (WHERE deliveries >= 2), 0) AS BIGINT) AS extra_deliveries
FROM per_id GROUP BY service"""
)

LATE_ARRIVALS_BY_HOUR_SQL = (
    PARSED_FEED_SQL
    + """, lags AS (
  SELECT date_trunc('hour', event_ts) AS hour_start, (epoch_us(arrived_at) - epoch_us(event_ts)) / 1e6 AS lag
  FROM valid_lines
)
SELECT hour_start, count(*) AS lines, count(*) FILTER (WHERE lag > 600) AS late_lines,
       count(*) FILTER (WHERE lag < 0) AS early_lines, max(lag) AS max_delay_seconds
FROM lags GROUP BY hour_start"""
)

REDELIVERED_SOURCES_SQL = """WITH per_line AS (
  SELECT source, line_no, count(*) AS copies FROM feed_lines GROUP BY source, line_no
), per_source AS (
  SELECT source, max(copies) AS copies, count(*) AS lines FROM per_line GROUP BY source
), arrivals AS (
  SELECT source, timezone('UTC', min(arrived_at)) AS first_arrival, timezone('UTC', max(arrived_at)) AS last_arrival
  FROM feed_lines GROUP BY source
)
SELECT p.source, p.copies, p.lines, a.first_arrival, a.last_arrival
FROM per_source p JOIN arrivals a USING (source) WHERE p.copies > 1"""

CLOCK_SKEW_LINES_SQL = (
    PARSED_FEED_SQL
    + """SELECT line_id, event_id, service, event_ts, arrived_at,
       (epoch_us(event_ts) - epoch_us(arrived_at)) / 1e6 AS skew_seconds
FROM valid_lines WHERE event_ts > arrived_at"""
)

EVENTS_WITHOUT_SERVICE_SQL = (
    PARSED_FEED_SQL
    + DEDUPLICATED_CTE
    + """, lost AS (
  SELECT d.event_id FROM deduplicated d
  WHERE d.service IS NULL
    AND EXISTS (SELECT 1 FROM valid_lines v WHERE v.event_id = d.event_id AND v.service IS NOT NULL)
)
SELECT count(*) AS events, count(*) FILTER (WHERE service IS NULL) AS without_service,
       coalesce(count(*) FILTER (WHERE service IS NULL) / count(*), 0.0) AS share,
       (SELECT count(*) FROM lost) AS lost_by_dedup
FROM deduplicated"""
)

INGEST_LAG_PERCENTILES_SQL = (
    PARSED_FEED_SQL
    + """, lags AS (
  SELECT service, date_trunc('hour', event_ts) AS hour_start,
         CAST(floor((epoch_us(arrived_at) - epoch_us(event_ts)) / 1000000) AS BIGINT) AS lag_seconds
  FROM valid_lines
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY service, hour_start ORDER BY lag_seconds) AS k,
         count(*) OVER (PARTITION BY service, hour_start) AS n
  FROM lags
)
SELECT service, hour_start, max(n) AS lines,
       min(lag_seconds) FILTER (WHERE k >= ceil(0.50 * n)) AS p50,
       min(lag_seconds) FILTER (WHERE k >= ceil(0.95 * n)) AS p95,
       min(lag_seconds) FILTER (WHERE k >= ceil(0.99 * n)) AS p99
FROM ranked GROUP BY service, hour_start"""
)

PLACEHOLDER_ID_SHARE_SQL = (
    PARSED_FEED_SQL
    + """SELECT source, count(*) AS valid_lines,
       count(*) FILTER (WHERE event_id = '00000000-0000-0000-0000-000000000000') AS placeholder_lines,
       count(*) FILTER (WHERE event_id = '00000000-0000-0000-0000-000000000000') / count(*) AS placeholder_share
FROM valid_lines GROUP BY source"""
)

PRODUCER_DELIVERIES_SQL = (
    PARSED_FEED_SQL
    + """, received AS (
  SELECT source, count(*) AS received, count(DISTINCT line_no) AS places, count(*) FILTER (len(errors) > 0) AS invalid,
         count(*) FILTER (len(errors) = 0 AND event_id = '00000000-0000-0000-0000-000000000000') AS placeholders
  FROM parsed GROUP BY source
)
SELECT producer, count(l.source) AS files_sent, count(l.source) FILTER (received IS NULL) AS files_missing,
       CAST(coalesce(sum(lines_sent), 0) AS BIGINT) AS lines_sent,
       CAST(coalesce(sum(greatest(lines_sent - coalesce(places, 0), 0)) FILTER (l.source IS NOT NULL), 0) AS BIGINT) AS lines_lost,
       CAST(coalesce(sum(received), 0) AS BIGINT) AS lines_received, CAST(coalesce(sum(invalid), 0) AS BIGINT) AS invalid_lines,
       CAST(coalesce(sum(placeholders), 0) AS BIGINT) AS placeholder_lines, sum(invalid) / sum(received) AS reject_rate
FROM landing_files l FULL JOIN received r ON l.source = r.source GROUP BY producer"""
)

FEED_FIELDS_SQL = (
    PARSED_FEED_SQL
    + """SELECT f.producer, m.key AS field,
       CASE m.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
                   WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(*) AS lines, min(d.arrived_at) AS first_arrived_at, max(d.arrived_at) AS last_arrived_at,
       m.key IN ('event_id', 'timestamp', 'event_ts', 'service', 'event_type', 'latency_ms', 'status_code', 'user_id',
                 'processed_at', 'processed_by') AS in_model
FROM members m JOIN decoded d USING (line_id) LEFT JOIN (SELECT DISTINCT source, producer FROM landing_files) f USING (source)
GROUP BY ALL"""
)
