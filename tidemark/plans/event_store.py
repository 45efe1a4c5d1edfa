"""A stored events table that feeds are merged into, one after the other.

Events are kept in buckets by a hash of their id. A merge reads and rewrites
only the buckets that the feed has ids of; the folders of all others stay as
they are and are listed again in the next version of the table
(``tidemark.sources.versions``). Within a bucket, rows are ordered by id, so a
lookup reads one bucket and skips most of it.

The number of buckets is fixed when a store is made, from the size of the
events it starts with.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.dedup import deduplicate_events
from tidemark.operators.validate import PARSED_FEED_SQL
from tidemark.plans.refresh import read_lines_part, write_checked_lines
from tidemark.plans.upsert import CHANGE_COLUMNS, INSERTED, OUTDATED, REPLACED, merge_versions
from tidemark.schemas import DEFAULT_JOB_NAME, EVENT_COLUMNS, EVENT_SCHEMA, TABLE_EVENTS
from tidemark.session import configure
from tidemark.sources import versions
from tidemark.sources.tables import spread
from tidemark.sources.versions import Version

BUCKET_EVENTS = 4_000_000
MIN_BUCKETS = 8

DAY_REPORT_SCHEMA = (
    "run_date date, lines bigint, invalid_lines bigint, inserted_events bigint, replaced_events bigint, "
    "outdated_events bigint, stored_events bigint"
)


def bucket_of(event_id: Column, buckets: int) -> Column:
    """The bucket that holds an id."""
    return F.pmod(F.xxhash64(event_id), F.lit(buckets)).cast("int")


def merge_into_store(feed_valid: DataFrame, root: str, first: DataFrame) -> tuple[list[str | None], dict[str, int], str]:
    """Merge valid feed lines into the store at ``root``, or, where nothing is
    stored yet, into the events in ``first``.

    Writes the buckets with ids of the feed, without publishing them. Returns
    the folders of all buckets, how many events the merge inserted, replaced
    and found outdated, with the number stored now, and the folder of the rows
    written, in which ``CHANGE_COLUMNS`` tell what changed.
    """
    spark = feed_valid.sparkSession
    before = versions.current(spark, root)
    latest = deduplicate_events(feed_valid)
    if before is None:
        folders: list[str | None] = [None] * max(MIN_BUCKETS, -(-first.count() // BUCKET_EVENTS))
        stored, kept = first.select(*EVENT_COLUMNS), 0
    else:
        folders = list(before.tables[TABLE_EVENTS])
        part = versions.new_part("arrived")
        latest.write.parquet(f"{root}/{part}")
        latest = versions.read_parts(spark, root, "arrived", [part], EVENT_SCHEMA)
        touched = [row.bucket for row in latest.select(bucket_of(F.col("event_id"), len(folders)).alias("bucket")).distinct().collect()]
        stored = versions.read_parts(spark, root, TABLE_EVENTS, [folders[b] for b in touched], EVENT_SCHEMA)
        kept = before.facts["stored_events"]
    merged = merge_versions(stored, latest, bucket_of(F.col("event_id"), len(folders)))
    part = versions.new_part(TABLE_EVENTS)
    merged.write.partitionBy("bucket").parquet(f"{root}/{part}")
    written = spark.read.schema("change string, bucket int").parquet(f"{root}/{part}")
    counts = written.groupBy("bucket", "change").count().collect()  # at most four rows for each bucket
    for row in counts:
        folders[row.bucket] = f"{part}/bucket={row.bucket}"
    facts = {f"{kind}_events": sum(r["count"] for r in counts if r.change == kind) for kind in (INSERTED, REPLACED, OUTDATED)}
    new = facts["inserted_events"] if before else sum(r["count"] for r in counts)
    return folders, {**facts, "stored_events": kept + new}, part


def merge_feed(feed_valid: DataFrame, root: str, first: DataFrame, run: str = "merge", facts: dict[str, int] | None = None) -> Version:
    """``merge_into_store``, and make the merged table the current one."""
    spark = feed_valid.sparkSession
    folders, counts, _ = merge_into_store(feed_valid, root, first)
    return versions.publish(spark, root, versions.current(spark, root), run, {TABLE_EVENTS: folders}, {**(facts or {}), **counts})


def read_events(spark: SparkSession, root: str) -> DataFrame:
    """The stored events as the last finished merge left them."""
    configure(spark)
    version = versions.current(spark, root)
    return versions.read_parts(spark, root, TABLE_EVENTS, version.tables[TABLE_EVENTS] if version else [], EVENT_SCHEMA)


def find_event(spark: SparkSession, root: str, event_id: str) -> DataFrame:
    """The stored event with this id, or no row. Reads the id's bucket alone."""
    configure(spark)
    version = versions.current(spark, root)
    folders = version.tables[TABLE_EVENTS] if version else [None]
    bucket = spark.range(1).select(bucket_of(F.lit(event_id), len(folders)).alias("bucket")).first().bucket
    rows = versions.read_parts(spark, root, TABLE_EVENTS, [folders[bucket]], EVENT_SCHEMA)
    return rows.filter(F.col("event_id") == F.lit(event_id))


def load_by_day(
    spark: SparkSession, feed: DataFrame, first: DataFrame, root: str, job_name: str = DEFAULT_JOB_NAME
) -> DataFrame:
    """Load a feed in one run per UTC date of arrival, in order, each merging
    into the store that the run before left; the first starts from ``first``.

    Every finished run is a version of the store that carries its report, so a
    load that was stopped goes on with the first unfinished day when it is
    called again with the same ``root``. A day counts as finished once loaded:
    load it when it is over. Lines are stamped with the day's last arrival.

    Returns one row per day: lines received and refused; events inserted,
    replaced and outdated; and the events stored afterwards.
    """
    configure(spark)
    arrived = F.col("arrived_at")
    days = feed.groupBy(F.to_date(arrived).alias("day")).agg(F.count(F.lit(1)).alias("lines"), F.unix_micros(F.max(arrived)).alias("last"))
    finished = {row.run for row in versions.records(spark, root).select("run").collect()}
    for day, lines, last in days.orderBy("day").collect():  # one row per day
        if str(day) in finished:
            continue
        start = dt.datetime.combine(day, dt.time(), dt.UTC)
        received = feed.filter((arrived >= F.lit(start)) & (arrived < F.lit(start + dt.timedelta(days=1)))).select("raw")
        run_ts = dt.datetime(1970, 1, 1, tzinfo=dt.UTC) + dt.timedelta(microseconds=last)
        folders, counts = write_checked_lines(spread(received), root, run_ts, job_name)
        valid = read_lines_part(spark, root, [folders[True]] if True in folders else [], EVENT_SCHEMA)
        merge_feed(valid, root, first, str(day), {"lines": lines, "invalid_lines": counts[False]})
    fact = lambda name: F.col("facts")[name].alias(name)
    names = [name.split()[0] for name in DAY_REPORT_SCHEMA.split(", ")[1:]]
    runs = versions.records(spark, root).select(F.col("run").try_cast("date").alias("run_date"), *map(fact, names))
    return runs.filter("run_date IS NOT NULL")


def changed_rows(spark: SparkSession, root: str, part: str) -> DataFrame:
    """What a merge changed: the ``CHANGE_COLUMNS`` of the rows it wrote."""
    columns = "change string, replaced_service string, replaced_minute timestamp"
    return spark.read.schema(columns).parquet(f"{root}/{part}").select(*CHANGE_COLUMNS)


# Reference SQL (DuckDB) --------------------------------------------------------------

# An id's stored version before a day is the latest one of all earlier days and of
# the table that the load starts from.
DAILY_LOAD_SQL = (
    PARSED_FEED_SQL
    + """, daily AS (
  SELECT event_id, CAST(arrived_at AS DATE) AS run_date, max(event_ts) AS event_ts FROM valid_lines GROUP BY ALL
), seen AS (
  SELECT d.*, greatest(s.event_ts, max(d.event_ts) OVER (PARTITION BY d.event_id ORDER BY run_date
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS stored_ts
  FROM daily d LEFT JOIN (SELECT event_id, timezone('UTC', event_ts) AS event_ts FROM event_store) s
    ON s.event_id = d.event_id
), changes AS (
  SELECT run_date, count(*) FILTER (WHERE stored_ts IS NULL) AS inserted,
         count(*) FILTER (WHERE event_ts >= stored_ts) AS replaced,
         count(*) FILTER (WHERE event_ts < stored_ts) AS outdated
  FROM seen GROUP BY run_date
), days AS (
  SELECT CAST(arrived_at AS DATE) AS run_date, count(*) AS lines,
         count(*) FILTER (WHERE len(errors) > 0) AS invalid_lines
  FROM parsed GROUP BY ALL
)
SELECT run_date, lines, invalid_lines, coalesce(inserted, 0) AS inserted_events,
       coalesce(replaced, 0) AS replaced_events, coalesce(outdated, 0) AS outdated_events,
       (SELECT count(*) FROM event_store) + CAST(sum(coalesce(inserted, 0)) OVER (ORDER BY run_date) AS BIGINT)
         AS stored_events
FROM days LEFT JOIN changes USING (run_date)"""
)
