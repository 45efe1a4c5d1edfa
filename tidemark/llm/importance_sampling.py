"""Resampling towards a target distribution by hashed n-gram importance weights."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.frames import read_columns, staged
from tidemark.llm.text_arrays import WORD_BYTES, Texts, find_words, text_slices

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 10
SEED = "2024"

BLOCK = 64
SPAN_BYTES = 1 << 20
PLACE_BITS = 33  # monotonically_increasing_id counts rows in these bits, partitions above them

# A CRC is linear, so it is the XOR of what each byte adds at its distance from
# the end, and of a constant for the length. _BYTES[d, b] is what byte b adds
# when d bytes follow it; _START[n] is the register after n zero bytes.
_BYTES = np.array(
    [[zlib.crc32(bytes([b]) + bytes(d)) ^ zlib.crc32(bytes(d + 1)) for b in range(256)] for d in range(BLOCK)], np.uint32
)
_START = np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], np.uint32) ^ np.uint32(0xFFFFFFFF)


def _after_block(register: np.ndarray) -> np.ndarray:
    """CRC registers after ``BLOCK`` more zero bytes: a register acts like the
    first four bytes of the block."""
    result = np.zeros_like(register)
    for place in range(4):
        result ^= _BYTES[BLOCK - 1 - place, (register >> np.uint32(8 * place)) & np.uint32(255)]
    return result


def span_crcs(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of many non-empty byte ranges of ``data``, which may overlap.

    Ranges are cut into blocks from their end. One XOR over all bytes of each
    block gives its part; the parts of long ranges are then folded in order.
    """
    result = np.empty(len(start), np.uint32)
    total = np.concatenate([[0], np.cumsum(end - start)])
    low = 0
    while low < len(start):
        high = max(low + 1, int(np.searchsorted(total, total[low] + SPAN_BYTES, "right")) - 1)
        result[low:high] = _crcs(data, start[low:high], end[low:high])
        low = high
    return result


def _crcs(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    length = end - start
    offset = np.cumsum(length) - length
    blocks = (length + BLOCK - 1) // BLOCK
    first = np.cumsum(blocks) - blocks
    head = length - (blocks - 1) * BLOCK
    at = np.arange(length.sum())
    left = np.repeat(offset + length - 1, length) - at
    added = _BYTES[left % BLOCK, data[at + np.repeat(start - offset, length)]]
    step = np.arange(blocks.sum()) - np.repeat(first, blocks)
    opens = np.repeat(offset, blocks) + np.where(step > 0, np.repeat(head, blocks) + (step - 1) * BLOCK, 0)
    parts = np.bitwise_xor.reduceat(added, opens)
    register = _START[head] ^ parts[first]
    long = np.flatnonzero(blocks > 1)
    for step in range(1, int(blocks.max())):
        long = long[blocks[long] > step]
        register[long] = _after_block(register[long]) ^ parts[first[long] + step]
    return register ^ np.uint32(0xFFFFFFFF)


def _features(texts: Texts, max_words: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's number of words, and for every run of 1 to ``max_words``
    words the text it is in and its bucket."""
    words = find_words(texts)
    length = words.end - words.start
    # The words once more, with one space after each, so that a run of words is one range.
    start = np.cumsum(length + 1) - length - 1
    at = np.arange(int((length + 1).sum()))
    source = at + np.repeat(words.start - start, length + 1)
    joined = WORD_BYTES[texts.data[np.minimum(source, len(texts.data) - 1)]] if len(at) else np.zeros(0, np.uint8)
    joined[start + length] = ord(" ")
    row, rows, found = words.row, [], []
    for more in range(max_words):
        whole = np.flatnonzero(row[: len(row) - more] == row[more:])
        rows.append(row[whole])
        found.append(span_crcs(joined, start[whole], (start + length)[whole + more]) % np.uint32(buckets))
    return np.diff(words.bounds), np.concatenate(rows), np.concatenate(found).astype(np.int64)


def _counts(max_words: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                total += np.bincount(_features(texts, max_words, buckets)[2], minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([seen, total[seen]], ["bucket", "found"])

    return run


def bucket_counts(texts: DataFrame, max_words: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket. Tasks count their
    own rows, so only their bucket totals are shuffled."""
    found = texts.select("text").mapInArrow(_counts(max_words, buckets), "bucket long, found long")
    counts = np.zeros(buckets, np.int64)
    for row in found.groupBy("bucket").agg(F.sum("found").alias("found")).collect():  # at most one row per bucket
        counts[row.bucket] = row.found
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the log ratio of its smoothed share in the
    target to that in the source, rounded down. Whole numbers make a document's
    sum independent of the order of its features."""
    s, t, size = float(source.sum()), float(target.sum()), len(source)
    ratio = [(b + 1.0) * (s + size) / ((a + 1.0) * (t + size)) for a, b in zip(source.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], np.int64)


def _weights(gains: np.ndarray, max_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                words, row, bucket = _features(texts, max_words, len(gains))
                weight = np.zeros(len(texts), np.int64)
                np.add.at(weight, row, gains[bucket])
                ids = batch.column("doc_id").slice(texts.first, len(texts))
                columns = [ids, words, np.bincount(row, minlength=len(texts)), weight]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    return run


def _with_places(rows: DataFrame, *order) -> DataFrame:
    """Add ``place``, each row's number from 1 in the given order. Rows are
    sorted in ranges, so no task holds them all; only the ranges' sizes are
    put together."""
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = staged(ordered.withColumn("__at", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("__at", PLACE_BITS)
    sizes = {r.part: r["count"] for r in ordered.groupBy(part.alias("part")).count().collect()}  # one row per partition
    before, offsets = 0, []
    for number in sorted(sizes):
        offsets.append((number, before))
        before += sizes[number]
    offsets = F.broadcast(rows.sparkSession.createDataFrame(offsets, "__part long, __before long"))
    within = F.col("__at").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    placed = ordered.join(offsets, part == F.col("__part"))
    return placed.withColumn("place", F.col("__before") + within + 1).drop("__at", "__part", "__before")


def resample_towards(
    documents: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    max_words: int = 1,
    buckets: int = BUCKETS,
    seed: str = SEED,
) -> DataFrame:
    """Draw the documents that make a sample most like the ``target`` texts.

    ``documents`` has ``doc_id`` and ``text``, ``target`` has ``text``; other
    columns are ignored. Features are all runs of 1 to ``max_words`` words,
    hashed by CRC-32 into buckets, and a document's weight is the sum of its
    features' ``bucket_gains``. Adding Gumbel noise, fixed by the seed and the
    id, and taking the highest scores draws without replacement in proportion
    to the weights. ``percent`` of the documents with at least ``min_words``
    words are drawn; equal scores go to the smaller id.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_features``,
    ``weight``, ``score`` and ``rank`` (from 1 in the order drawn, else null).
    Null and empty texts have no features and weight 0. Repeated rows are
    ranked one after the other, and a null id counts as an empty one. An empty
    target makes rare features count more; an empty table gives an empty result.
    """
    gains = bucket_gains(bucket_counts(documents, max_words, buckets), bucket_counts(target, max_words, buckets))
    rows = documents.select("doc_id", "text")
    counts = {name: F.lit(0).cast("long") for name in ("n_words", "n_features", "weight")}
    weighed = rows.mapInArrow(_weights(gains, max_words), rows.select("doc_id").withColumns(counts).schema)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(float(1 << 32))
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))
    scored = weighed.withColumn("score", F.col("weight") + noise).withColumn("__enough", F.col("n_words") >= min_words)
    scored = staged(scored, "weighed")
    drawn = scored.filter("__enough").count() * percent // 100
    placed = _with_places(scored, F.col("__enough").desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    return placed.select(
        "doc_id", "n_words", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank")
    )


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of all ``documents``, and a draw of a tenth of them, towards the
    words of ``benchmark``."""
    return resample_towards(read_columns(spark, data_dir, "documents"), read_columns(spark, data_dir, "benchmark"))
