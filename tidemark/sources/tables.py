"""Stored Parquet tables: scans under a declared schema and schema-exact writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.schemas import EVENT_SCHEMA, FEED_SCHEMA, LANDING_FILES_SCHEMA, METRICS_SCHEMA
from tidemark.session import configure

# Declared schema of each stored table by name.
SCHEMAS = {
    "feed_lines": FEED_SCHEMA,
    "event_store": EVENT_SCHEMA,
    "metric_store": METRICS_SCHEMA,
    "landing_files": LANDING_FILES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (``<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select exactly the schema's columns, in order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def scan_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All Parquet shards under ``path`` as one relation under ``schema``.

    The declared schema is passed to the reader, so nothing is inferred and
    later filters and projections are pushed into the scan.
    """
    configure(spark)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A named table of a data folder under its declared schema."""
    return scan_table(spark, table_path(data_dir, name), SCHEMAS[name])


def spread(df: DataFrame) -> DataFrame:
    """Redistribute a scan that yields fewer partitions than there are task
    slots, so row-local work such as line validation uses every core. Large
    inputs already have many splits and are returned as they are.

    Rows are hash-partitioned on all their columns: deterministic on retry
    without the sort that a round-robin repartition needs for that."""
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots, *df.columns)
    return df


def read_feed(spark: SparkSession, data_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """The feed lines table (only ``columns`` when given), spread over all
    task slots."""
    feed = read_table(spark, data_dir, "feed_lines")
    return spread(feed.select(*columns) if columns else feed)


def write_table(df: DataFrame, path: str, schema: T.StructType, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as Parquet under ``schema``, replacing what is at ``path``.

    Timestamps are stored as UTC microseconds (see ``tidemark.session``).
    """
    configure(df.sparkSession)
    writer = conform(df, schema).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
