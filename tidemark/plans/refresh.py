"""Full batch refresh: feed lines in, four tables out; and replays of its quarantine.

Order of work: validate, deduplicate, drop events without a service,
aggregate. Validated lines are written once, split into valid and invalid
ones, and every later stage reads the tables written before it, so a lost
executor costs a reread, not another parse of the feed.

Events and metrics are laid out by event date, and the files of the events
table carry Bloom filters on the event id, so a time range reads only its days
and a lookup by id only the row groups that may hold it. The four tables form
one group of versions (``tidemark.sources.versions``): readers switch to a
finished refresh at once, and a replay rewrites only the days it changes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.literals import string_lit, timestamp_lit
from tidemark.operators.dedup import DEDUPLICATED_CTE, deduplicate_events
from tidemark.operators.metrics import FEED_METRICS_CTE, MINUTE_METRICS_SQL, minute_metrics
from tidemark.operators.validate import PARSED_FEED_SQL, parse_lines
from tidemark.schemas import (
    DEFAULT_JOB_NAME,
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    INVALID_SCHEMA,
    METRICS_SCHEMA,
    SERVICES,
    TABLE_EVENTS,
    TABLE_INVALID,
    TABLE_METRICS,
    TABLE_VALID,
)
from tidemark.session import configure
from tidemark.sources import versions
from tidemark.sources.versions import Version

LINES = "lines"
DATED_EVENT_SCHEMA = T.StructType([*EVENT_SCHEMA.fields, T.StructField("event_date", T.DateType())])
DATED_SCHEMAS = {TABLE_EVENTS: DATED_EVENT_SCHEMA, TABLE_METRICS: METRICS_SCHEMA}


def high_water_mark(feed: DataFrame, column: str = "arrived_at") -> dt.datetime:
    """Latest arrival time in the feed, as an aware UTC datetime.

    Used as the default run timestamp, so a rerun over the same input stamps
    the same ``processed_at`` and reproduces its tables exactly.
    """
    micros = feed.select(F.unix_micros(F.max(column))).first()[0]
    if micros is None:
        return dt.datetime(1970, 1, 1, tzinfo=dt.UTC)
    return dt.datetime(1970, 1, 1, tzinfo=dt.UTC) + dt.timedelta(microseconds=micros)


def write_checked_lines(
    feed: DataFrame,
    root: str,
    run_ts: dt.datetime,
    job_name: str = DEFAULT_JOB_NAME,
    services: tuple[str, ...] = SERVICES,
) -> tuple[dict[bool, str], dict[bool, int]]:
    """Validate lines and write them once, the valid and the invalid ones to
    folders of their own. Returns the folders and numbers of lines by validity;
    a kind that doesn't occur has no folder."""
    parsed = parse_lines(feed, run_ts, job_name, services=services)
    stamps = {"processed_at": timestamp_lit(run_ts), "processed_by": string_lit(job_name)}
    part = versions.new_part(LINES)
    parsed.select(
        *[F.col(c) for c in EVENT_COLUMNS if c not in stamps],
        *[F.when(F.col("is_valid"), F.col(c)).otherwise(stamp).alias(c) for c, stamp in stamps.items()],
        F.when(~F.col("is_valid"), F.col("raw")).alias("raw"),
        F.when(~F.col("is_valid"), F.col("errors")).alias("errors"),
        "is_valid",
    ).write.partitionBy("is_valid").parquet(f"{root}/{part}")
    written = feed.sparkSession.read.schema("is_valid boolean").parquet(f"{root}/{part}")
    found = {row.is_valid: row["count"] for row in written.groupBy("is_valid").count().collect()}
    counts = {kind: found.get(kind, 0) for kind in (True, False)}
    return {kind: f"{part}/is_valid={str(kind).lower()}" for kind in found}, counts


def read_lines_part(spark: SparkSession, root: str, folders: Iterable[str], schema: T.StructType) -> DataFrame:
    """Checked lines of one kind: valid ones under ``EVENT_SCHEMA``, invalid
    ones under ``INVALID_SCHEMA``."""
    return versions.read_parts(spark, root, LINES, list(folders), schema)


def _write_dated(rows: DataFrame, root: str, table: str) -> list[str]:
    """Write rows with an ``event_date`` in one folder per date; returns the
    folders. Busy dates are split over several tasks, small ones put together.
    Events are ordered by time, so a range within a day skips row groups too."""
    part = versions.new_part(table)
    dealt = rows.hint("rebalance", "event_date")
    writer = dealt.write
    if table == TABLE_EVENTS:
        writer = dealt.sortWithinPartitions("event_date", "event_ts").write
        writer = writer.option("parquet.bloom.filter.enabled#event_id", "true")
        writer = writer.option("parquet.bloom.filter.adaptive.enabled", "true")
    writer.partitionBy("event_date").parquet(f"{root}/{part}")
    dates = rows.sparkSession.read.schema("event_date string").parquet(f"{root}/{part}").distinct().collect()
    return sorted(f"{part}/event_date={row.event_date}" for row in dates)


def _with_date(events: DataFrame) -> DataFrame:
    return events.select(*EVENT_COLUMNS, F.to_date("event_ts").alias("event_date"))


def _part_date(part: str) -> str:
    return part.rsplit("=", 1)[1]


def refresh_tables(
    spark: SparkSession,
    feed: DataFrame,
    out_dir: str,
    run_ts: dt.datetime,
    job_name: str = DEFAULT_JOB_NAME,
) -> Version:
    """Validate every feed line and rebuild the valid, quarantine,
    deduplicated-event and per-minute metric tables under ``out_dir``.

    All four become current together, once the last is written. Rerunning with
    the same input, run timestamp and job name gives the same four tables.
    """
    configure(spark)
    folders, counts = write_checked_lines(feed, out_dir, run_ts, job_name)
    valid = [folders[True]] if True in folders else []
    invalid = [folders[False]] if False in folders else []
    latest = deduplicate_events(read_lines_part(spark, out_dir, valid, EVENT_SCHEMA))
    events = _write_dated(_with_date(latest), out_dir, TABLE_EVENTS)
    stored = versions.read_parts(spark, out_dir, TABLE_EVENTS, events, EVENT_SCHEMA)
    metrics = _write_dated(minute_metrics(stored, run_ts, job_name), out_dir, TABLE_METRICS)
    tables = {TABLE_VALID: valid, TABLE_INVALID: invalid, TABLE_EVENTS: events, TABLE_METRICS: metrics}
    facts = {"valid_lines": counts[True], "invalid_lines": counts[False]}
    return versions.publish(spark, out_dir, versions.current(spark, out_dir), "refresh", tables, facts)


def read_stored(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One of the four tables as the newest refresh or replay left it. Events
    come with their ``event_date``, by which whole days are skipped."""
    configure(spark)
    version = versions.current(spark, root)
    if version is None:
        raise ValueError(f"no tables have been published under {root}")
    return _read(spark, root, version, table)


def _read(spark: SparkSession, root: str, version: Version, table: str) -> DataFrame:
    parts = version.tables[table]
    if table in DATED_SCHEMAS:
        return versions.read_parts(spark, root, table, parts, DATED_SCHEMAS[table])
    return read_lines_part(spark, root, parts, EVENT_SCHEMA if table == TABLE_VALID else INVALID_SCHEMA)


def read_refresh(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four current tables under their plain schemas, by table name."""
    version = versions.current(spark, root)
    tables = {name: _read(spark, root, version, name) for name in (TABLE_VALID, TABLE_INVALID, TABLE_EVENTS, TABLE_METRICS)}
    return tables | {TABLE_EVENTS: tables[TABLE_EVENTS].select(*EVENT_COLUMNS)}


def replay_quarantine(
    spark: SparkSession,
    root: str,
    services: tuple[str, ...],
    run_ts: dt.datetime,
    job_name: str = DEFAULT_JOB_NAME,
) -> Version:
    """Check the quarantined lines under ``root`` again, with ``services`` as the
    accepted ones, and bring those now valid into the other tables.

    The other lines stay quarantined, with their errors under the longer list.
    Recovered lines join the valid ones as a further folder. A recovered line
    can be the latest version of an event that is stored already, maybe on
    another day: only the days that gain or lose a version are written again,
    in events and metrics. Replaying again changes nothing.
    """
    configure(spark)
    before = versions.current(spark, root)
    quarantined = _read(spark, root, before, TABLE_INVALID).select("raw")
    folders, counts = write_checked_lines(quarantined, root, run_ts, job_name, services)
    tables = {TABLE_INVALID: [folders[False]] if False in folders else []}
    if True in folders:
        recovered = deduplicate_events(read_lines_part(spark, root, [folders[True]], EVENT_SCHEMA))
        events = _read(spark, root, before, TABLE_EVENTS)
        ids = recovered.select("event_id")
        rivals = events.join(ids, "event_id", "left_semi").select(*EVENT_COLUMNS)
        part = versions.new_part("replayed")
        _with_date(recovered.unionByName(rivals)).write.parquet(f"{root}/{part}")
        versions_of_ids = versions.read_parts(spark, root, "replayed", [part], DATED_EVENT_SCHEMA)
        dates = {str(row.event_date) for row in versions_of_ids.select("event_date").distinct().collect()}
        old = {name: before.tables[name] for name in DATED_SCHEMAS}
        changed = [p for p in old[TABLE_EVENTS] if _part_date(p) in dates]
        others = versions.read_parts(spark, root, TABLE_EVENTS, changed, EVENT_SCHEMA).join(
            versions_of_ids.select("event_id"), "event_id", "left_anti"
        )
        written = _write_dated(_with_date(others.unionByName(deduplicate_events(versions_of_ids))), root, TABLE_EVENTS)
        again = minute_metrics(versions.read_parts(spark, root, TABLE_EVENTS, written, EVENT_SCHEMA), run_ts, job_name)
        new = {TABLE_EVENTS: written, TABLE_METRICS: _write_dated(again, root, TABLE_METRICS)}
        tables[TABLE_VALID] = [*before.tables[TABLE_VALID], folders[True]]
        for name in DATED_SCHEMAS:
            tables[name] = [p for p in old[name] if _part_date(p) not in dates] + new[name]
    facts = {"recovered_lines": counts[True], "invalid_lines": counts[False]}
    return versions.publish(spark, root, before, "replay", tables, facts)


# Reference SQL (DuckDB) --------------------------------------------------------------

REFRESHED_METRICS_SQL = MINUTE_METRICS_SQL

# The metrics when one more service, "billing", is accepted.
REPLAYED_METRICS_SQL = MINUTE_METRICS_SQL.replace("'payments', 'search')", "'payments', 'search', 'billing')")

RUN_SUMMARY_SQL = (
    PARSED_FEED_SQL
    + DEDUPLICATED_CTE
    + FEED_METRICS_CTE
    + """SELECT (SELECT run_ts FROM run) AS processed_at, (SELECT job_name FROM run) AS processed_by,
       (SELECT count(*) FROM parsed) AS lines,
       (SELECT count(*) FROM valid_lines) AS valid_lines,
       (SELECT count(*) FROM parsed WHERE len(errors) > 0) AS invalid_lines,
       (SELECT count(*) FROM deduplicated) AS events,
       (SELECT count(*) FROM deduplicated WHERE service IS NOT NULL) AS events_with_service,
       (SELECT count(*) FROM feed_metrics) AS metric_rows,
       (SELECT CAST(coalesce(sum(request_count), 0) AS BIGINT) FROM feed_metrics) AS requests_in_metrics"""
)
