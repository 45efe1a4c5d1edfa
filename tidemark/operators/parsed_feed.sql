-- The feed's lines after validation, in DuckDB SQL: a plain statement of the
-- line rules, independent of the Spark expressions, used to check them.
-- Defines the CTE `parsed` (one row per feed line) and `valid_lines`.
-- Run timestamp: the feed's latest arrival; job name: tidemark.pipeline.
WITH run AS (
  SELECT timezone('UTC', max(arrived_at)) AS run_ts, 'tidemark.pipeline' AS job_name FROM feed_lines
), lines AS (
  SELECT line_id, source, line_no, timezone('UTC', arrived_at) AS arrived_at, raw,
         -- the line with every string literal emptied, to look at its structure
         regexp_replace(raw, '"(\\.|[^"\\])*"', '""', 'g') AS skeleton
  FROM feed_lines
), decoded AS (
  SELECT *,
    CASE
      WHEN NOT coalesce(json_valid(raw), false) THEN 'json:malformed'
      WHEN regexp_matches(skeleton, 'NaN|Infinity') THEN 'json:malformed'
      WHEN regexp_matches(skeleton, ',\s*[}\]]') THEN 'json:malformed'
      WHEN json_type(raw) = 'OBJECT' THEN 'object'
      ELSE 'json:not_object'
    END AS status
  FROM lines
), members AS (
  -- the last occurrence of each top-level key counts
  SELECT d.line_id, j.key, j.value, j.type
  FROM decoded d, json_each(CASE WHEN d.status = 'object' THEN d.raw END) j
  QUALIFY row_number() OVER (PARTITION BY d.line_id, j.key ORDER BY j.id DESC) = 1
), fields AS (
  SELECT line_id,
    max(type) FILTER (WHERE key = 'event_id') AS t_event_id,
    max(value ->> '$') FILTER (WHERE key = 'event_id') AS s_event_id,
    max(type) FILTER (WHERE key = 'timestamp') AS t_timestamp,
    max(value ->> '$') FILTER (WHERE key = 'timestamp') AS s_timestamp,
    max(type) FILTER (WHERE key = 'event_ts') AS t_event_ts,
    max(value ->> '$') FILTER (WHERE key = 'event_ts') AS s_event_ts,
    max(type) FILTER (WHERE key = 'service') AS t_service,
    max(value ->> '$') FILTER (WHERE key = 'service') AS s_service,
    max(type) FILTER (WHERE key = 'event_type') AS t_event_type,
    max(value ->> '$') FILTER (WHERE key = 'event_type') AS s_event_type,
    max(type) FILTER (WHERE key = 'latency_ms') AS t_latency,
    max(value ->> '$') FILTER (WHERE key = 'latency_ms') AS s_latency,
    max(type) FILTER (WHERE key = 'status_code') AS t_status,
    max(value ->> '$') FILTER (WHERE key = 'status_code') AS s_status,
    max(type) FILTER (WHERE key = 'user_id') AS t_user_id,
    max(value ->> '$') FILTER (WHERE key = 'user_id') AS s_user_id,
    max(type) FILTER (WHERE key = 'processed_at') AS t_processed_at,
    max(value ->> '$') FILTER (WHERE key = 'processed_at') AS s_processed_at,
    max(type) FILTER (WHERE key = 'processed_by') AS t_processed_by,
    max(value ->> '$') FILTER (WHERE key = 'processed_by') AS s_processed_by
  FROM members GROUP BY line_id
), typed AS (
  SELECT d.line_id, d.source, d.line_no, d.arrived_at, d.raw, d.status, f.*,
    CASE WHEN f.t_timestamp IS NOT NULL THEN f.t_timestamp ELSE f.t_event_ts END AS t_time,
    regexp_replace(CASE WHEN f.t_timestamp IS NOT NULL THEN f.s_timestamp ELSE f.s_event_ts END,
                   '^\s+|\s+$', '', 'g') AS time_text,
    regexp_replace(f.s_processed_at, '^\s+|\s+$', '', 'g') AS pa_text,
    regexp_replace(f.s_latency, '^\s+|\s+$', '', 'g') AS lat_text,
    regexp_replace(f.s_status, '^\s+|\s+$', '', 'g') AS status_text
  FROM decoded d LEFT JOIN fields f USING (line_id)
), times AS (
  -- time texts split into date part and the rest, in either accepted form
  SELECT *,
    CASE WHEN regexp_matches(time_text, '^\d{4}-\d{2}-\d{2}') THEN substr(time_text, 11)
         WHEN regexp_matches(time_text, '^\d{8}') THEN substr(time_text, 9) END AS time_rest,
    CASE WHEN regexp_matches(time_text, '^\d{4}-\d{2}-\d{2}') THEN replace(substr(time_text, 1, 10), '-', '')
         WHEN regexp_matches(time_text, '^\d{8}') THEN substr(time_text, 1, 8) END AS time_date,
    CASE WHEN regexp_matches(pa_text, '^\d{4}-\d{2}-\d{2}') THEN substr(pa_text, 11)
         WHEN regexp_matches(pa_text, '^\d{8}') THEN substr(pa_text, 9) END AS pa_rest,
    CASE WHEN regexp_matches(pa_text, '^\d{4}-\d{2}-\d{2}') THEN replace(substr(pa_text, 1, 10), '-', '')
         WHEN regexp_matches(pa_text, '^\d{8}') THEN substr(pa_text, 1, 8) END AS pa_date
  FROM typed
), clocks AS (
  -- the rest after the date: '' or [T ] time [zone]; time as HHMMSS, fraction, zone
  SELECT *,
    CASE
      WHEN time_rest = '' THEN '000000'
      WHEN regexp_full_match(time_rest, '[T ]\d{2}:\d{2}(:\d{2}([.,]\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?')
        THEN rpad(replace(regexp_extract(time_rest, '^[T ](\d{2}:\d{2}(:\d{2})?)', 1), ':', ''), 6, '0')
      WHEN regexp_full_match(time_rest, '[T ]\d{4}(\d{2}([.,]\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?')
        THEN rpad(regexp_extract(time_rest, '^[T ](\d{4}(\d{2})?)', 1), 6, '0')
    END AS time_hms,
    regexp_extract(time_rest, '[.,](\d+)', 1) AS time_frac,
    regexp_extract(time_rest, '(Z|[+-]\d{2}(:?\d{2})?)$', 1) AS time_zone,
    CASE
      WHEN pa_rest = '' THEN '000000'
      WHEN regexp_full_match(pa_rest, '[T ]\d{2}:\d{2}(:\d{2}([.,]\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?')
        THEN rpad(replace(regexp_extract(pa_rest, '^[T ](\d{2}:\d{2}(:\d{2})?)', 1), ':', ''), 6, '0')
      WHEN regexp_full_match(pa_rest, '[T ]\d{4}(\d{2}([.,]\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?')
        THEN rpad(regexp_extract(pa_rest, '^[T ](\d{4}(\d{2})?)', 1), 6, '0')
    END AS pa_hms,
    regexp_extract(pa_rest, '[.,](\d+)', 1) AS pa_frac,
    regexp_extract(pa_rest, '(Z|[+-]\d{2}(:?\d{2})?)$', 1) AS pa_zone
  FROM times
), stamped AS (
  SELECT *,
    CASE
      WHEN time_text LIKE '%/%' THEN
        CASE WHEN regexp_full_match(time_text, '\d{1,2}/\d{1,2}/\d{4}\s+\d{1,2}:\d{1,2}:\d{1,2}')
             AND CAST(regexp_extract(time_text, '\s(\d{1,2}):', 1) AS INT) <= 23
             AND CAST(regexp_extract(time_text, ':(\d{1,2}):', 1) AS INT) <= 59
             AND CAST(regexp_extract(time_text, ':(\d{1,2})$', 1) AS INT) <= 59
             AND CAST(regexp_extract(time_text, '/(\d{4})', 1) AS INT) >= 1
        THEN try(make_timestamp(
               CAST(regexp_extract(time_text, '/(\d{4})', 1) AS BIGINT),
               CAST(regexp_extract(time_text, '^\d{1,2}/(\d{1,2})/', 1) AS BIGINT),
               CAST(regexp_extract(time_text, '^(\d{1,2})/', 1) AS BIGINT),
               CAST(regexp_extract(time_text, '\s(\d{1,2}):', 1) AS BIGINT),
               CAST(regexp_extract(time_text, ':(\d{1,2}):', 1) AS BIGINT),
               CAST(regexp_extract(time_text, ':(\d{1,2})$', 1) AS DOUBLE))) END
      WHEN time_hms IS NOT NULL AND time_date IS NOT NULL
           AND CAST(substr(time_hms, 1, 2) AS INT) <= 23 AND CAST(substr(time_hms, 3, 2) AS INT) <= 59
           AND CAST(substr(time_hms, 5, 2) AS INT) <= 59 AND CAST(substr(time_date, 1, 4) AS INT) >= 1
           AND (length(time_zone) < 3 OR (CAST(substr(time_zone, 2, 2) AS INT) <= 23
                AND CAST(coalesce(nullif(substr(replace(time_zone, ':', ''), 4, 2), ''), '0') AS INT) <= 59))
      THEN try(make_timestamp(
             CAST(substr(time_date, 1, 4) AS BIGINT), CAST(substr(time_date, 5, 2) AS BIGINT),
             CAST(substr(time_date, 7, 2) AS BIGINT), CAST(substr(time_hms, 1, 2) AS BIGINT),
             CAST(substr(time_hms, 3, 2) AS BIGINT), CAST(substr(time_hms, 5, 2) AS DOUBLE)))
           + to_microseconds(CAST(rpad(coalesce(substr(time_frac, 1, 6), ''), 6, '0') AS BIGINT))
           - CASE WHEN length(time_zone) >= 3 THEN
               (CASE WHEN substr(time_zone, 1, 1) = '-' THEN -1 ELSE 1 END)
               * to_minutes(CAST(substr(time_zone, 2, 2) AS BIGINT) * 60
                 + CAST(coalesce(nullif(substr(replace(time_zone, ':', ''), 4, 2), ''), '0') AS BIGINT))
             ELSE to_minutes(0) END
    END AS parsed_time,
    CASE
      WHEN pa_text LIKE '%/%' THEN
        CASE WHEN regexp_full_match(pa_text, '\d{1,2}/\d{1,2}/\d{4}\s+\d{1,2}:\d{1,2}:\d{1,2}')
             AND CAST(regexp_extract(pa_text, '\s(\d{1,2}):', 1) AS INT) <= 23
             AND CAST(regexp_extract(pa_text, ':(\d{1,2}):', 1) AS INT) <= 59
             AND CAST(regexp_extract(pa_text, ':(\d{1,2})$', 1) AS INT) <= 59
        THEN try(make_timestamp(
               CAST(regexp_extract(pa_text, '/(\d{4})', 1) AS BIGINT),
               CAST(regexp_extract(pa_text, '^\d{1,2}/(\d{1,2})/', 1) AS BIGINT),
               CAST(regexp_extract(pa_text, '^(\d{1,2})/', 1) AS BIGINT),
               CAST(regexp_extract(pa_text, '\s(\d{1,2}):', 1) AS BIGINT),
               CAST(regexp_extract(pa_text, ':(\d{1,2}):', 1) AS BIGINT),
               CAST(regexp_extract(pa_text, ':(\d{1,2})$', 1) AS DOUBLE))) END
      WHEN pa_hms IS NOT NULL AND pa_date IS NOT NULL
           AND CAST(substr(pa_hms, 1, 2) AS INT) <= 23 AND CAST(substr(pa_hms, 3, 2) AS INT) <= 59
           AND CAST(substr(pa_hms, 5, 2) AS INT) <= 59
           AND (length(pa_zone) < 3 OR (CAST(substr(pa_zone, 2, 2) AS INT) <= 23
                AND CAST(coalesce(nullif(substr(replace(pa_zone, ':', ''), 4, 2), ''), '0') AS INT) <= 59))
      THEN try(make_timestamp(
             CAST(substr(pa_date, 1, 4) AS BIGINT), CAST(substr(pa_date, 5, 2) AS BIGINT),
             CAST(substr(pa_date, 7, 2) AS BIGINT), CAST(substr(pa_hms, 1, 2) AS BIGINT),
             CAST(substr(pa_hms, 3, 2) AS BIGINT), CAST(substr(pa_hms, 5, 2) AS DOUBLE)))
           + to_microseconds(CAST(rpad(coalesce(substr(pa_frac, 1, 6), ''), 6, '0') AS BIGINT))
           - CASE WHEN length(pa_zone) >= 3 THEN
               (CASE WHEN substr(pa_zone, 1, 1) = '-' THEN -1 ELSE 1 END)
               * to_minutes(CAST(substr(pa_zone, 2, 2) AS BIGINT) * 60
                 + CAST(coalesce(nullif(substr(replace(pa_zone, ':', ''), 4, 2), ''), '0') AS BIGINT))
             ELSE to_minutes(0) END
    END AS parsed_pa
  FROM clocks
), numbers AS (
  SELECT *,
    CASE
      WHEN t_latency IS NULL OR t_latency = 'NULL' THEN NULL
      WHEN t_latency IN ('BIGINT', 'UBIGINT') THEN try_cast(s_latency AS BIGINT)
      WHEN t_latency = 'DOUBLE' THEN
        CASE WHEN try_cast(s_latency AS DECIMAL(38, 18)) = trunc(try_cast(s_latency AS DECIMAL(38, 18)))
             THEN try_cast(trunc(try_cast(s_latency AS DECIMAL(38, 18))) AS BIGINT) END
      WHEN t_latency = 'BOOLEAN' THEN CASE WHEN s_latency = 'true' THEN 1 ELSE 0 END
      WHEN t_latency = 'VARCHAR' AND lat_text <> '' THEN
        try_cast(CASE WHEN regexp_full_match(
                   regexp_replace(regexp_replace(lat_text, 'ms$', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
                 THEN regexp_replace(regexp_replace(lat_text, 'ms$', ''), '^\s+|\s+$', '', 'g') END AS BIGINT)
    END AS latency_value,
    CASE
      WHEN t_status IN ('BIGINT', 'UBIGINT') THEN try_cast(s_status AS HUGEINT)
      WHEN t_status = 'DOUBLE' THEN coalesce(CAST(trunc(try_cast(s_status AS DECIMAL(38, 18))) AS HUGEINT), 1000)
      WHEN t_status = 'BOOLEAN' THEN CASE WHEN s_status = 'true' THEN 1 ELSE 0 END
      WHEN t_status = 'VARCHAR' AND regexp_full_match(status_text, '[+-]?[0-9]+') THEN
        CASE WHEN length(ltrim(status_text, '+-0')) > 30 THEN 1000 ELSE CAST(status_text AS HUGEINT) END
    END AS status_value
  FROM stamped
), checked AS (
  SELECT *,
    CASE WHEN t_event_id IS NULL OR t_event_id = 'NULL' THEN 'event_id:missing'
         WHEN t_event_id <> 'VARCHAR' THEN 'event_id:invalid' END AS e_event_id,
    CASE WHEN t_time IS NULL OR t_time = 'NULL' THEN 'timestamp:missing'
         WHEN t_time <> 'VARCHAR' OR parsed_time IS NULL THEN 'timestamp:invalid' END AS e_timestamp,
    CASE WHEN t_service IS NULL OR t_service = 'NULL' THEN NULL
         WHEN t_service <> 'VARCHAR' OR s_service NOT IN ('auth', 'catalog', 'checkout', 'payments', 'search')
         THEN 'service:invalid' END AS e_service,
    CASE WHEN t_event_type IS NULL OR t_event_type = 'NULL' THEN 'event_type:missing'
         WHEN t_event_type <> 'VARCHAR'
              OR s_event_type NOT IN ('request_completed', 'request_failed', 'request_started')
         THEN 'event_type:invalid' END AS e_event_type,
    CASE WHEN t_latency IS NULL OR t_latency = 'NULL' OR (t_latency = 'VARCHAR' AND lat_text = '') THEN NULL
         WHEN latency_value IS NULL THEN 'latency_ms:invalid' END AS e_latency,
    CASE WHEN t_status IS NULL OR t_status = 'NULL' THEN NULL
         WHEN status_value IS NULL THEN 'status_code:invalid'
         WHEN status_value NOT BETWEEN 100 AND 599 THEN 'status_code:out_of_range' END AS e_status,
    CASE WHEN t_user_id IS NULL OR t_user_id = 'NULL' THEN 'user_id:missing'
         WHEN t_user_id <> 'VARCHAR' THEN 'user_id:invalid' END AS e_user_id,
    CASE WHEN t_processed_at IS NOT NULL AND (t_processed_at <> 'VARCHAR' OR parsed_pa IS NULL)
         THEN 'processed_at:invalid' END AS e_processed_at,
    CASE WHEN t_processed_by IS NOT NULL AND t_processed_by <> 'VARCHAR'
         THEN 'processed_by:invalid' END AS e_processed_by
  FROM numbers
), parsed AS (
  SELECT line_id, source, line_no, arrived_at, raw, status AS decode_status,
    CASE WHEN e_event_id IS NULL THEN s_event_id END AS event_id,
    CASE WHEN e_timestamp IS NULL THEN parsed_time END AS event_ts,
    CASE WHEN e_service IS NULL THEN s_service END AS service,
    CASE WHEN e_event_type IS NULL THEN s_event_type END AS event_type,
    CASE WHEN e_latency IS NULL THEN latency_value END AS latency_ms,
    CASE WHEN e_status IS NULL THEN CAST(status_value AS BIGINT) END AS status_code,
    CASE WHEN e_user_id IS NULL THEN s_user_id END AS user_id,
    CASE WHEN e_processed_at IS NULL THEN
      CASE WHEN t_processed_at IS NULL THEN (SELECT run_ts FROM run) ELSE parsed_pa END END AS processed_at,
    CASE WHEN e_processed_by IS NULL THEN
      CASE WHEN t_processed_by IS NULL THEN (SELECT job_name FROM run) ELSE s_processed_by END END AS processed_by,
    e_event_id AS event_id_error, e_timestamp AS timestamp_error, e_service AS service_error,
    e_event_type AS event_type_error, e_latency AS latency_ms_error, e_status AS status_code_error,
    e_user_id AS user_id_error, e_processed_at AS processed_at_error, e_processed_by AS processed_by_error,
    CASE WHEN status <> 'object' THEN [status]
         ELSE list_filter([e_event_id, e_timestamp, e_service, e_event_type, e_latency, e_status, e_user_id,
                           e_processed_at, e_processed_by], lambda x: x IS NOT NULL) END AS errors
  FROM checked
), valid_lines AS (
  SELECT * FROM parsed WHERE len(errors) = 0
)
