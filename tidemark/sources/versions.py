"""Which folders make up a group of stored tables, kept in numbered versions.

Parquet files never change. A run writes new folders, and then one small
record that lists the folders each table now consists of. Readers follow the
newest record, so all tables of a group switch to the new run at once, and
folders that a run didn't touch are simply listed again. A run that stops
before its record changes nothing that readers see, and can be run again.

One run at a time may write to a group. Older versions stay readable until
their folders are removed, which is left to the operator.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SCHEMA = "number int, run string, tables map<string,array<string>>, facts map<string,bigint>"


@dataclass(frozen=True)
class Version:
    """One record: its number, the name of the run that wrote it, for each
    table its folders (relative to the group's; None for an empty part), and
    what the run counted."""

    number: int
    run: str
    tables: Mapping[str, Sequence[str | None]]
    facts: Mapping[str, int] = field(default_factory=dict)


def records(spark: SparkSession, root: str) -> DataFrame:
    """All records of the group at ``root``, none if nothing was published."""
    try:
        return spark.read.schema(RECORD_SCHEMA).option("recursiveFileLookup", "true").json(f"{root}/versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RECORD_SCHEMA)


def current(spark: SparkSession, root: str) -> Version | None:
    """The newest version of the group, or None."""
    newest = records(spark, root).orderBy(F.col("number").desc()).first()
    return newest and Version(newest.number, newest.run, newest.tables, newest.facts or {})


def publish(
    spark: SparkSession,
    root: str,
    before: Version | None,
    run: str,
    tables: Mapping[str, Sequence[str | None]],
    facts: Mapping[str, int] | None = None,
) -> Version:
    """Make ``tables`` current. Tables that are not named stay as ``before`` has
    them. The record is a single file, so it appears whole or not at all."""
    version = Version(before.number + 1 if before else 1, run, {**(before.tables if before else {}), **tables}, facts or {})
    row = (version.number, run, {name: list(parts) for name, parts in version.tables.items()}, dict(version.facts))
    spark.createDataFrame([row], RECORD_SCHEMA).coalesce(1).write.json(f"{root}/versions/{uuid.uuid4().hex}")
    return version


def new_part(table: str) -> str:
    """An unused folder for a run's rows of ``table``, relative to the group's.
    It reads as a partition, so parts of several runs can be scanned together."""
    return f"{table}/run=r{uuid.uuid4().hex}"


def read_parts(spark: SparkSession, root: str, table: str, parts: Sequence[str | None], schema: T.StructType) -> DataFrame:
    """The rows in ``parts`` of a table as one relation under ``schema``, which
    may name columns that are kept in folder names; filters on those leave out
    whole folders."""
    paths = [f"{root}/{part}" for part in parts if part]
    if not paths:
        return spark.createDataFrame([], schema)
    scan = spark.read.schema(schema).option("basePath", f"{root}/{table}").parquet(*paths)
    return scan.select(*schema.fieldNames())
