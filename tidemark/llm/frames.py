"""Shared steps of the operators: staged tables, document keys, bounded
samples, groups within sorted partitions, and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import configure, fresh_dir
from tidemark.sources.tables import table_path


def read_columns(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table under its own schema."""
    configure(spark)
    return spark.read.parquet(table_path(data_dir, name))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared one and read it back.

    This cuts the lineage: a lost executor costs a reread of the table, not
    the work that led to it, and several readers share one computation.
    """
    path = fresh_dir(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents that no model learns from, chosen
    by a checksum of the id."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def bounded_sample(rows: DataFrame, key: str, limit: int, seed: int = 11) -> DataFrame:
    """About ``limit`` rows, or all if there are fewer, picked by a hash of
    ``key``: the same rows on every run, found without a sort."""
    share = min(1.0, limit / max(1, rows.count()))
    return rows.filter(F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 30)) < int(share * (1 << 30)))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """``(doc_id, text, label)`` of at most about ``limit`` labelled documents that
    aren't held out. The chosen labels are few, so they are broadcast and the
    texts aren't shuffled."""
    known = labels.filter(F.col(label).isNotNull() & ~held_out()).select("doc_id", F.col(label).cast("int").alias("label"))
    chosen = F.broadcast(bounded_sample(known, "doc_id", limit))
    return documents.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "text", "label")


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Whole groups from a partition whose rows are sorted by ``key``, many at
    a time: a table and the bounds of its groups. A group that spans Arrow
    batches is put together first."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.schema.get_field_index(key)
        keys = batch.column(column).to_numpy(zero_copy_only=False)
        if waiting and waiting[-1].column(column)[-1].as_py() != keys[0]:
            yield _bounded(waiting, key)
            waiting = []
        last = int(np.searchsorted(keys, keys[-1], "left"))
        if last:
            yield _bounded([*waiting, batch.slice(0, last)], key)
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield _bounded(waiting, key)


def _bounded(batches: list[pa.RecordBatch], key: str) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    keys = table[key].to_numpy()
    return table, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def map_groups(df: DataFrame, key: str, function: Callable, schema: str) -> DataFrame:
    """Apply ``function`` to Arrow batches of ``df`` in which equal values of
    the long column ``key`` are together (see ``sorted_groups``)."""
    return df.repartition(key).sortWithinPartitions(key).mapInArrow(function, schema)


def in_blocks(rows: DataFrame, group: str, member: str, block_rows: int) -> DataFrame:
    """Split large groups so that no task compares more than about two blocks.

    A group of n rows is dealt into ceil(n / block_rows) blocks by a hash of
    ``member``; every row goes to each pair of blocks that holds its own. The
    result has the columns of ``rows``, ``pair`` (the key of a pair of blocks),
    ``side`` (-1 where both are the same block, else 0 or 1). Groups of one row
    are left out. Each two rows of a group meet: once if their blocks differ,
    else in the pair of that block with itself.
    """
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    blocks = F.ceil(F.col("size") / F.lit(block_rows)).cast("int")
    own = F.pmod(F.xxhash64(F.lit(3), F.col(member)), F.col("blocks")).cast("int")
    low, high = F.least("own", "other"), F.greatest("own", "other")
    return (
        rows.join(sizes, group)
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("side", F.when(F.col("own") == F.col("other"), -1).otherwise((F.col("own") > F.col("other")).cast("int")))
        .withColumn("pair", F.xxhash64(group, low, high))
        .drop("size", "blocks", "own", "other")
    )


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node that ``links`` joins to another
    one; a component is named by its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest it knows. Each is an
    aggregation that combines before its shuffle and a join, so a node with
    very many links is no burden. The links never grow in number, and each
    round is written to the shared folder.
    """
    pairs = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).filter("node <> to").distinct()
    pairs, before = staged(pairs, "links"), None
    while True:
        found = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if found == before:
            return pairs.groupBy("node").agg(F.min("to").alias("component")).transform(_with_roots)
        before = found
        both = pairs.union(pairs.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("least")).withColumn("least", F.least("node", "least"))
        large = both.filter("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        large = large.distinct()
        least = large.groupBy("node").agg(F.min("to").alias("least"))
        small = large.join(least, "node")
        small = small.select(F.col("to").alias("node"), F.col("least").alias("to")).union(least.select("node", "least"))
        pairs = staged(small.filter("node <> to").distinct(), "links")


def _with_roots(members: DataFrame) -> DataFrame:
    roots = members.select(F.col("component").alias("node"), "component").distinct()
    return members.union(roots)


def local_components(adjacent: np.ndarray) -> np.ndarray:
    """For each node of a symmetric boolean matrix, the first node of its
    connected component."""
    labels = np.arange(len(adjacent))
    while True:
        least = np.minimum(labels, np.where(adjacent, labels[None, :], len(labels)).min(axis=1, initial=len(labels)))
        least = least[least]
        if (least == labels).all():
            return labels
        labels = least
