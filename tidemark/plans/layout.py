"""Storage layouts: ingestion-date partitions and a versioned latest view."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.fields import INTEGER_TEXT
from tidemark.functions.timestamps import strip_text
from tidemark.operators.dedup import latest_by
from tidemark.operators.validate import EVENT_SELECT, PARSED_FEED_SQL
from tidemark.schemas import EVENT_COLUMNS, EVENT_SCHEMA
from tidemark.session import configure
from tidemark.sources.tables import table_path

RAW_EVENTS_SCHEMA = T.StructType([*EVENT_SCHEMA.fields, T.StructField("ingest_date", T.DateType())])


def with_ingest_date(valid_lines: DataFrame, arrived: str = "arrived_at") -> DataFrame:
    """Valid lines with ``ingest_date``, the UTC date of arrival: a late event
    lands in the partition of its arrival, not of its event time."""
    return valid_lines.select(*EVENT_COLUMNS, F.to_date(arrived).alias("ingest_date"))


def write_by_ingest_date(rows: DataFrame, path: str) -> None:
    """Write one partition per ingestion date with rows ordered by event time.

    Range partitioning on (ingest_date, event_ts) splits a busy day across
    many tasks while keeping each task's rows a contiguous, sorted slice of
    the day; dynamic overwrite replaces only the dates being written, so a
    rerun does not add rows twice.
    """
    configure(rows.sparkSession)
    ordered = rows.repartitionByRange("ingest_date", "event_ts").sortWithinPartitions("ingest_date", "event_ts")
    (
        ordered.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ingest_date")
        .parquet(path)
    )


def read_by_ingest_date(spark: SparkSession, path: str) -> DataFrame:
    """The partitioned raw events table, with ``ingest_date`` from the folders."""
    configure(spark)
    return spark.read.schema(RAW_EVENTS_SCHEMA).parquet(path).select(*RAW_EVENTS_SCHEMA.fieldNames())


def latency_from_text(text: Column) -> Column:
    """Whole milliseconds from a latency kept as text, such as "123ms" or
    " 123 "; null where it isn't one."""
    digits = strip_text(F.regexp_replace(strip_text(text), "ms$", ""))
    return F.when(digits.rlike(INTEGER_TEXT), digits.try_cast("bigint"))


def latest_view(
    spark: SparkSession,
    versions: Mapping[int, str],
    schema: T.StructType = EVENT_SCHEMA,
    derived: Mapping[int, Mapping[str, Column]] | None = None,
) -> DataFrame:
    """A stable view over versioned tables of one entity.

    Each version is read with its own stored schema; ``derived`` gives, by
    version, the current columns that it stored under another name or type.
    Columns it lacks are filled with NULL and every column is cast to the
    current ``schema``. For an id present in several versions, the row from the
    newest version is served. ``schema_version`` tells which table a row came from.
    """
    configure(spark)
    frames = []
    for version, path in sorted(versions.items()):
        df = spark.read.parquet(path)
        known = {name: F.col(name) for name in df.columns} | dict((derived or {}).get(version, {}))
        columns = [known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields]
        frames.append(df.select(F.lit(version).alias("schema_version"), *columns))
    union = frames[0]
    for df in frames[1:]:
        union = union.unionByName(df)
    key = schema.fieldNames()[0]
    rest = [c for c in schema.fieldNames() if c != key]
    return latest_by(union, [key], ["schema_version", *rest])


def latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """``latest_view`` over the events table and its two older versions. The
    oldest named the time otherwise and kept latencies as text."""
    paths = {i + 1: table_path(data_dir, name) for i, name in enumerate(("events_v1", "events_v2", "event_store"))}
    oldest = {"event_ts": F.col("timestamp"), "latency_ms": latency_from_text(F.col("latency"))}
    return latest_view(spark, paths, derived={1: oldest})


# Reference SQL (DuckDB) --------------------------------------------------------------

RAW_EVENTS_BY_INGEST_DATE_SQL = (
    PARSED_FEED_SQL + f"SELECT {EVENT_SELECT}, CAST(arrived_at AS DATE) AS ingest_date FROM valid_lines"
)

# The CTE `latest_events`: each event as the newest of the three tables holds it.
LATEST_EVENTS_CTE = """WITH texts AS (
  SELECT *, trim(regexp_replace(trim(latency), 'ms$', '')) AS digits FROM events_v1
), all_versions AS (
  SELECT 1 AS schema_version, event_id, timezone('UTC', "timestamp") AS event_ts, service, event_type,
         CASE WHEN regexp_full_match(digits, '[+-]?[0-9]+') THEN try_cast(digits AS BIGINT) END AS latency_ms,
         status_code, NULL AS user_id, NULL AS processed_at, NULL AS processed_by
  FROM texts
  UNION ALL
  SELECT 2, event_id, timezone('UTC', event_ts), service, event_type, latency_ms, status_code, user_id, NULL, NULL
  FROM events_v2
  UNION ALL
  SELECT 3, event_id, timezone('UTC', event_ts), service, event_type, latency_ms, status_code, user_id,
         timezone('UTC', processed_at), processed_by
  FROM event_store
), latest_events AS (
  SELECT * FROM all_versions
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY schema_version DESC, event_ts DESC) = 1
)
"""

LATEST_EVENTS_SQL = LATEST_EVENTS_CTE + "SELECT * FROM latest_events"
