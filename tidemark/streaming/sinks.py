"""Idempotent table writes for ``foreachBatch`` sinks.

A micro-batch may run again after a failure, with the same batch id and the
same input. Writing each batch's rows to a folder named by its batch id, in
overwrite mode, makes a repeated batch replace its own earlier attempt, so
every input row is stored exactly once. A table is the union of its batch
folders; tables of changes are read by summing them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.tables import conform
from tidemark.session import configure


def batch_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch_id={batch_id:012d}"


def write_batch(df: DataFrame, table: str, batch_id: int, schema: T.StructType) -> None:
    """Store one micro-batch's rows of ``table``, replacing any earlier attempt."""
    conform(df, schema).write.mode("overwrite").parquet(batch_path(table, batch_id))


def read_batches(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All rows of a table written batch by batch, under ``schema`` (no rows
    before the first batch has been written)."""
    configure(spark)
    if not _exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table).select(*schema.fieldNames())


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path))


# Logs of batches and their compaction ----------------------------------------------------------


def _compacted_root(table: str) -> str:
    return table.rstrip("/") + "_compacted"


def latest_compaction(spark: SparkSession, table: str, before: int | None = None) -> int:
    """The batch id (less than ``before``, if given) up to which ``table`` has been compacted, or -1."""
    root = _compacted_root(table)
    if not _exists(spark, root):
        return -1
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(path)]
    done = [int(n[len("upto="):]) for n in names if n.startswith("upto=") and _exists(spark, f"{root}/{n}/_SUCCESS")]
    return max((n for n in done if before is None or n < before), default=-1)


def read_log(spark: SparkSession, table: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The rows of a table's newest compacted snapshot plus those of the
    batches written after it (older batch folders are pruned by id), as they
    were ahead of batch ``before`` if given."""
    configure(spark)
    upto = latest_compaction(spark, table, before)
    parts = []
    if upto >= 0:
        parts.append(spark.read.schema(schema).parquet(f"{_compacted_root(table)}/upto={upto:012d}"))
    if _exists(spark, table):
        with_id = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
        recent = spark.read.schema(with_id).parquet(table).filter(F.col("batch_id") > upto)
        if before is not None:
            recent = recent.filter(F.col("batch_id") < before)
        parts.append(recent.select(*schema.fieldNames()))
    if not parts:
        parts.append(spark.createDataFrame([], schema))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows


def compact_log(
    spark: SparkSession, table: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame], upto: int
) -> None:
    """Write ``table``'s batches up to batch id ``upto``, merged by ``merge``,
    as a new snapshot, unless there is one. Nothing is deleted; later reads
    simply skip the batches the snapshot covers. Run it between stream runs or
    from a maintenance job."""
    if latest_compaction(spark, table, upto + 1) == upto:
        return
    merged = merge(read_log(spark, table, schema, before=upto + 1))
    conform(merged, schema).write.mode("overwrite").parquet(f"{_compacted_root(table)}/upto={upto:012d}")


def _summed(rows: DataFrame, schema: T.StructType, keys, sums) -> DataFrame:
    types = {f.name: f.dataType for f in schema.fields}
    return rows.groupBy(*keys).agg(*[F.sum(c).cast(types[c]).alias(c) for c in sums])


def read_changes(spark: SparkSession, table: str, schema: T.StructType, keys, sums) -> DataFrame:
    """A change table summed per ``keys``."""
    return _summed(read_log(spark, table, schema), schema, keys, sums)


def compact_changes(spark: SparkSession, table: str, schema: T.StructType, keys, sums, upto: int) -> None:
    """Write the sum of ``table``'s batches up to batch id ``upto`` as a new snapshot."""
    compact_log(spark, table, schema, lambda rows: _summed(rows, schema, keys, sums), upto)
