"""Streaming validation and per-minute metrics over a feed of landing files.

Feed lines arrive as Parquet files in a landing folder and are read with
Spark's file stream source. Each stream keeps its progress and state in a
checkpoint folder, so a stopped stream restarts where it left off: it
neither loses nor double counts a line.

* ``start_valid_events``: validates lines as they arrive and appends valid
  events and quarantined lines to their tables, each batch exactly once.
* ``start_minute_metrics``: keeps exact per-minute metrics current. The
  latest version of each event id is kept in a table beside the metrics; when
  a newer version arrives the old one is retracted from its bucket and the new
  one added, so late and out-of-order versions are handled exactly as in the
  batch job. Each batch appends its bucket changes; the table is their sum.
* ``start_minute_metrics_watermarked``: bounded-state variant. Lines whose
  event time is older than the watermark are dropped, duplicates are removed
  within the watermark (first arrival wins) and minutes are emitted once
  the watermark passes them.
* ``start_reject_rate``: received and quarantined lines per arrival minute.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.literals import string_lit
from tidemark.operators.metrics import bucket_parts, is_error, metrics_from_totals, minute_totals
from tidemark.operators.validate import parse_lines, quarantine, valid_events
from tidemark.schemas import DEFAULT_JOB_NAME, EVENT_COLUMNS, EVENT_SCHEMA, FEED_SCHEMA, INVALID_SCHEMA, METRICS_SCHEMA
from tidemark.session import configure
from tidemark.streaming.sinks import (
    batch_path,
    compact_changes,
    compact_log,
    read_batches,
    read_changes,
    read_log,
    write_batch,
)


def feed_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Feed lines from Parquet files landing in ``landing_dir``.

    Files that wait together form one batch. Parallel writers finish in any
    order, so taking them one by one could push a watermark past lines that
    aren't late. A limit of ``files_per_trigger`` suits streams without one.
    """
    configure(spark)
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# Valid events and quarantine ------------------------------------------------------


def _routed_lines(feed: DataFrame, run_ts: dt.datetime, job_name: str) -> DataFrame:
    """Parsed lines as the sinks keep them: the text of invalid ones only."""
    return parse_lines(feed, run_ts, job_name).select(
        *EVENT_COLUMNS, "errors", "is_valid", F.when(~F.col("is_valid"), F.col("raw")).alias("raw")
    )


def start_valid_events(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint: str,
    run_ts: dt.datetime,
    job_name: str = DEFAULT_JOB_NAME,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each batch's valid events to ``<out_dir>/events_valid`` and its
    invalid lines to ``<out_dir>/events_invalid``."""
    valid_table, invalid_table = f"{out_dir}/events_valid", f"{out_dir}/events_invalid"
    routed = _routed_lines(feed_stream(spark, landing_dir, files_per_trigger), run_ts, job_name)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(valid_events(batch), valid_table, batch_id, EVENT_SCHEMA)
            write_batch(quarantine(batch, run_ts, job_name), invalid_table, batch_id, INVALID_SCHEMA)
        finally:
            batch.unpersist()

    return _start(routed.writeStream.foreachBatch(sink), checkpoint, available_now)


# Exact per-minute metrics -------------------------------------------------------------

# All columns of an event but its id, in the comparison order of versions (see
# ``deduplicate_events``).
_VERSION = T.StructType([f for f in EVENT_SCHEMA.fields if f.name != "event_id"])
# One row per event id and batch that changed its latest version; ``replaced``
# is the version that counted before, if any.
VERSIONS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("latest", _VERSION),
        T.StructField("replaced", _VERSION),
    ]
)
TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("service", T.StringType()),
        T.StructField("minute_start", T.TimestampType()),
        T.StructField("requests", T.LongType()),
        T.StructField("latency_sum", T.DecimalType(38, 0)),
        T.StructField("errors", T.LongType()),
    ]
)


def _changed_versions(valid: DataFrame, known: DataFrame) -> DataFrame:
    """The event ids of ``valid`` whose latest version is not among ``known``
    versions or greater than those, with the one it replaces.

    Known versions of other ids are left out before the grouping, so a small
    batch reads the stored versions but doesn't shuffle them.
    """
    newest = valid.groupBy("event_id").agg(F.max(F.struct(*_VERSION.fieldNames())).alias("latest"))
    ids = valid.select("event_id").distinct()
    before = known.join(ids, "event_id", "left_semi").groupBy("event_id").agg(F.max("latest").alias("replaced"))
    return newest.join(before, "event_id", "left").filter(
        F.col("replaced").isNull() | (F.col("latest") > F.col("replaced"))
    )


def _bucket_changes(changed: DataFrame) -> DataFrame:
    """What changed versions add to their buckets, less what the replaced ones had added."""
    keys, sums = _TOTALS_KEYS
    added = minute_totals(changed.select("event_id", "latest.*"))
    retracted = minute_totals(changed.filter(F.col("replaced").isNotNull()).select("event_id", "replaced.*"))
    both = added.unionByName(retracted.select(*keys, *[(-F.col(c)).alias(c) for c in sums]))
    return both.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])


def start_minute_metrics(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint: str,
    run_ts: dt.datetime,
    job_name: str = DEFAULT_JOB_NAME,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each batch's per-bucket changes to ``<out_dir>/bucket_changes``
    and its invalid lines to ``<out_dir>/events_invalid``.

    The latest version per event id is kept in ``<out_dir>/latest_versions``,
    to which each batch appends the versions it changes. A batch writes into
    folders of its own and compares only with those of earlier batches, so a
    repeated batch replaces its own output; ``read_stream_metrics`` sums the
    changes. Keep ``out_dir`` and ``checkpoint`` together: a restart needs both.
    """
    changes_table, versions_table = f"{out_dir}/bucket_changes", f"{out_dir}/latest_versions"
    invalid_table = f"{out_dir}/events_invalid"

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(quarantine(batch, run_ts, job_name), invalid_table, batch_id, INVALID_SCHEMA)
            known = read_log(session, versions_table, VERSIONS_SCHEMA, before=batch_id).select("event_id", "latest")
            write_batch(_changed_versions(valid_events(batch), known), versions_table, batch_id, VERSIONS_SCHEMA)
        finally:
            batch.unpersist()
        changed = session.read.schema(VERSIONS_SCHEMA).parquet(batch_path(versions_table, batch_id))
        write_batch(_bucket_changes(changed), changes_table, batch_id, TOTALS_SCHEMA)

    routed = _routed_lines(feed_stream(spark, landing_dir, files_per_trigger), run_ts, job_name)
    return _start(routed.writeStream.foreachBatch(sink), checkpoint, available_now)


def read_stream_metrics(
    spark: SparkSession, out_dir: str, run_ts: dt.datetime, job_name: str = DEFAULT_JOB_NAME
) -> DataFrame:
    """The current per-minute metrics of a metrics stream: the sum of the
    bucket changes of every batch, buckets left without events dropped."""
    totals = read_changes(spark, f"{out_dir}/bucket_changes", TOTALS_SCHEMA, *_TOTALS_KEYS)
    return metrics_from_totals(totals, run_ts, job_name)


_TOTALS_KEYS = (("service", "minute_start"), ("requests", "latency_sum", "errors"))
_COUNTS_KEYS = (("minute_start",), ("lines", "invalid_lines"))


def compact_stream_metrics(spark: SparkSession, out_dir: str, upto: int) -> None:
    """Compact a metrics stream's bucket changes and latest versions up to batch ``upto``."""
    compact_changes(spark, f"{out_dir}/bucket_changes", TOTALS_SCHEMA, *_TOTALS_KEYS, upto)
    compact_log(spark, f"{out_dir}/latest_versions", VERSIONS_SCHEMA, _latest_only, upto)


def _latest_only(versions: DataFrame) -> DataFrame:
    latest = versions.groupBy("event_id").agg(F.max("latest").alias("latest"))
    return latest.withColumn("replaced", F.lit(None).cast(_VERSION))


# Bounded-state metrics -----------------------------------------------------------------

# State lives in RocksDB on the executors' local disks, whose memory is limited
# for all of an executor's partitions together. Spark's default keeps it whole in
# the heap, where it grows with the lines that wait together.
_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def start_minute_metrics_watermarked(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint: str,
    run_ts: dt.datetime,
    job_name: str = DEFAULT_JOB_NAME,
    delay: str = "10 minutes",
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Per-minute metrics with a watermark of ``delay`` on event time,
    written to ``<out_dir>/metrics`` as minutes close. State is bounded by
    the watermark: lines older than it are dropped, and an event id is
    deduplicated within it (its first valid arrival counts). It is kept on
    disk, as is that of streams started later in the same session."""
    events = valid_events(parse_lines(feed_stream(spark, landing_dir, files_per_trigger), run_ts, job_name))
    per_minute = (
        events.withWatermark("event_ts", delay)
        .dropDuplicatesWithinWatermark(["event_id"])
        .filter(F.col("service").isNotNull())
        .groupBy("service", F.window("event_ts", "1 minute").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("request_count"),
            F.avg(F.coalesce(F.col("latency_ms"), F.lit(0))).alias("avg_latency_ms"),
            F.avg(is_error(F.col("status_code"))).alias("error_rate"),
        )
        .select(
            "service",
            *bucket_parts(F.col("w.start")),
            "request_count",
            "avg_latency_ms",
            "error_rate",
            F.lit(run_ts).cast("timestamp").alias("processed_at"),
            string_lit(job_name).alias("processed_by"),
        )
    )
    for key, value in _STATE_ON_DISK.items():
        spark.conf.set(key, value)
    writer = per_minute.writeStream.outputMode("append").format("parquet").option("path", f"{out_dir}/metrics")
    return _start(writer, checkpoint, available_now)


def read_watermarked_metrics(spark: SparkSession, out_dir: str) -> DataFrame:
    configure(spark)
    return spark.read.schema(METRICS_SCHEMA).parquet(f"{out_dir}/metrics")


# Reject rate per arrival minute ------------------------------------------------------

ARRIVAL_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("minute_start", T.TimestampType()),
        T.StructField("lines", T.LongType()),
        T.StructField("invalid_lines", T.LongType()),
    ]
)


def start_reject_rate(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Lines and invalid lines per UTC minute of arrival. Each batch appends
    its own counts to ``<out_dir>/arrival_counts``; no state is kept, since
    received lines only ever add to their minute's counts."""
    counts_table = f"{out_dir}/arrival_counts"
    parsed = parse_lines(feed_stream(spark, landing_dir, files_per_trigger), dt.datetime(1970, 1, 1))

    def sink(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(F.date_trunc("minute", "arrived_at").alias("minute_start")).agg(
            F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("is_valid")).alias("invalid_lines")
        )
        write_batch(counts, counts_table, batch_id, ARRIVAL_COUNTS_SCHEMA)

    return _start(parsed.select("arrived_at", "is_valid").writeStream.foreachBatch(sink), checkpoint, available_now)


def read_reject_rate(spark: SparkSession, out_dir: str) -> DataFrame:
    """Received lines, invalid lines and reject rate per arrival minute so far."""
    totals = read_changes(spark, f"{out_dir}/arrival_counts", ARRIVAL_COUNTS_SCHEMA, *_COUNTS_KEYS)
    return totals.select("*", (F.col("invalid_lines") / F.col("lines")).alias("reject_rate"))


def compact_reject_rate(spark: SparkSession, out_dir: str, upto: int) -> None:
    """Compact a reject-rate stream's per-batch counts up to batch ``upto``."""
    compact_changes(spark, f"{out_dir}/arrival_counts", ARRIVAL_COUNTS_SCHEMA, *_COUNTS_KEYS, upto)


def read_valid_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """The valid-events table a validation stream has appended so far."""
    return read_batches(spark, f"{out_dir}/events_valid", EVENT_SCHEMA)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantine table a stream has appended so far."""
    return read_batches(spark, f"{out_dir}/events_invalid", INVALID_SCHEMA)
