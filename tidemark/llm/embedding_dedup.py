"""Near-duplicate vectors: random-hyperplane hashing, exact check, components."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.frames import (
    connected_components,
    in_blocks,
    local_components,
    map_groups,
    read_columns,
    sorted_groups,
    staged,
)

BUCKET_ROWS = 256
BLOCK_ROWS = 1024


def hash_plan(vectors: int, min_cosine: float, recall: float) -> tuple[int, int]:
    """Bits of a signature and number of tables.

    Bits grow with the logarithm of the number of vectors, so that unrelated
    vectors share a bucket with about ``BUCKET_ROWS`` others at any size. The
    tables then suffice for a pair exactly at ``min_cosine`` to share a bucket
    in one of them with probability ``recall``.
    """
    bits = min(31, max(4, math.ceil(math.log2(max(1, vectors) / BUCKET_ROWS))))
    together = (1 - math.acos(min(1.0, min_cosine)) / math.pi) ** bits
    return bits, 1 if together >= 1 else max(1, math.ceil(math.log(1 - recall) / math.log(1 - together)))


def _matrix(lists: pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _codes(bits: int, tables: int, seed: int):
    """Add each vector's bucket number in every table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = np.diff(batch.column("embedding").offsets.to_numpy())
            for width in np.unique(widths):
                rows = batch.take(pa.array(np.flatnonzero(widths == width)))
                planes = np.random.default_rng([seed, width]).standard_normal((width, tables * bits))
                above = _matrix(rows.column("embedding")).astype(np.float64) @ planes > 0
                codes = above.reshape(rows.num_rows, tables, bits) @ (1 << np.arange(bits, dtype=np.int32))
                bounds = np.arange(0, codes.size + 1, tables, dtype=np.int32)
                codes = pa.ListArray.from_arrays(bounds, codes.ravel().astype(np.int32))
                yield pa.RecordBatch.from_arrays([*rows.columns, codes], [*rows.schema.names, "codes"])

    return run


def _links(min_cosine: float):
    """Within every pair of blocks, find all links by their exact cosine. A
    link is counted only in the first table in which both share a bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in sorted_groups(batches, "pair"):
            ids, copies, place, side = (table[c].to_numpy() for c in ("rep", "copies", "place", "side"))
            lists, codes = table["embedding"].combine_chunks(), _matrix(table["codes"].combine_chunks())
            found: list[tuple[np.ndarray, ...]] = []
            for low, high in zip(bounds[:-1], bounds[1:]):
                own = _matrix(lists.slice(low, high - low)).astype(np.float64)
                own /= np.abs(own).max(axis=1, keepdims=True)
                own /= np.linalg.norm(own, axis=1, keepdims=True)
                close = own @ own.T >= min_cosine
                np.fill_diagonal(close, False)
                if side[low] >= 0:
                    close &= side[low:high, None] != side[None, low:high]
                if not close.any():
                    continue
                first = local_components(close)
                for earlier in range(place[low]):
                    code = codes[low:high, earlier]
                    close &= code[:, None] != code[None, :]
                linked = np.flatnonzero((first != np.arange(high - low)) | close.any(axis=1))
                found.append((ids[low + linked], (close[linked] @ copies[low:high]).astype(np.int64), ids[low + first[linked]]))
            if found:
                yield pa.RecordBatch.from_arrays([np.concatenate(x) for x in zip(*found)], ["rep", "links", "to"])

    return run


def _usable(vector: Column) -> Column:
    """Not null, of finite numbers only, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float = 0.9, recall: float = 0.998, seed: int = 5
) -> DataFrame:
    """Link vectors whose cosine is at least ``min_cosine`` and group them.

    ``vectors`` has ``vec_id`` (long) and ``embedding`` (array of numbers);
    other columns are ignored. Returns one row per input row: ``vec_id``,
    ``n_links`` (other vectors linked directly, copies included),
    ``component_id`` (the smallest ``vec_id`` reachable over links) and
    ``kept`` (whether that is the vector itself).

    Equal vectors are compared as one. Signs against random hyperplanes deal
    the distinct ones into buckets of several tables; within a bucket, cosines
    are computed exactly in double precision, so no link is below the
    threshold, and a pair exactly on it is found with probability ``recall``.
    Buckets of any size are compared whole, in pairs of bounded blocks.

    A vector that is null, empty or zero, or holds nulls, NaN or infinities,
    links with nothing, and so do vectors of different lengths. Rows that
    share an id count as one vector with the links of them all. A null id
    gives no links and a null component. An empty table gives an empty result.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    usable = rows.filter(_usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    distinct = usable.groupBy("embedding").agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"))
    distinct = staged(distinct, "distinct-vectors")
    bits, tables = hash_plan(distinct.count(), min_cosine, recall)
    schema = "embedding array<double>, rep long, copies long, codes array<int>"
    coded = staged(distinct.mapInArrow(_codes(bits, tables, seed), schema), "vector-codes")
    dealt = coded.select("*", F.posexplode("codes").alias("place", "code"))
    dealt = dealt.withColumn("bucket", F.xxhash64("place", "code", F.size("embedding"))).drop("code")
    blocks = in_blocks(dealt, "bucket", "rep", BLOCK_ROWS).drop("bucket")
    found = staged(map_groups(blocks, "pair", _links(min_cosine), "rep long, links long, to long"), "vector-links")
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "rep", "to").withColumnRenamed("node", "rep")
    about = distinct.join(links, "rep", "left").join(groups, "rep", "left")
    about = about.select(
        "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "rep").alias("component_id"),
    )
    result = rows.join(about, "embedding", "left").select(
        "vec_id",
        F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id")).alias("component_id"),
    )
    return result.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate vectors among all ``embeddings``."""
    return near_duplicate_vectors(read_columns(spark, data_dir, "embeddings"))
