"""Passages that repeat across documents, found by content-defined chunks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.frames import read_columns, staged
from tidemark.llm.text_arrays import RangeHash, Texts, text_slices

CHUNK_BYTES = 32
WINDOW_BYTES = 32
LEAST_GAP = 8
MIN_RUN_BYTES = 100

_GEAR = np.random.default_rng(13).integers(0, 1 << 32, 256, dtype=np.uint32)


def chunk_ends(texts: Texts) -> np.ndarray:
    """Ends of all chunks, as places in the bytes of ``texts``.

    The gear hash of a byte depends on it and the 31 before it; a chunk ends
    where it is small, on average every ``CHUNK_BYTES``. So an insertion moves
    the cuts near it and no others. A cut follows a whole character, and of
    cuts closer than ``LEAST_GAP`` to the one before only the first stays.
    """
    hashes = _GEAR[texts.data]
    for step in (1, 2, 4, 8, 16):
        hashes[step:] = hashes[step:] + (hashes[:-step] << np.uint32(step))
    cut = hashes < np.uint32((1 << 32) // CHUNK_BYTES)
    cut[:-1] &= texts.data[1:] & 0xC0 != 0x80
    ends = np.flatnonzero(cut) + 1
    start = texts.bounds[np.searchsorted(texts.bounds, ends, "left") - 1]
    ends = ends[ends - start >= WINDOW_BYTES]
    ends = ends[np.diff(ends, prepend=-LEAST_GAP) >= LEAST_GAP]
    return np.union1d(ends, texts.bounds[1:][np.diff(texts.bounds) > 0])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch.column("text")):
            ends = chunk_ends(texts)
            starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)[: len(ends)]
            row = np.searchsorted(texts.bounds, starts, "right") - 1
            digests = RangeHash(texts.data).of(starts, ends).view(np.int64)
            ids = batch.column("doc_id").slice(texts.first, len(texts)).take(pa.array(row))
            places = [pa.array((x - texts.bounds[row]).astype(np.int32)) for x in (starts, ends)]
            yield pa.RecordBatch.from_arrays([ids, pa.array(digests), *places], ["doc_id", "digest", "start", "end"])


def _long_runs(min_bytes: int):
    """Join adjacent repeated chunks of each document; keep the long runs."""
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, all_spans, sources = [], [], []
            for doc_id, chunks in zip(batch.column("doc_id").to_pylist(), batch.column("chunks")):
                values = chunks.values
                start, end, first = (values.field(i).to_numpy(zero_copy_only=False) for i in range(3))
                opens = np.flatnonzero(np.concatenate([[True], start[1:] != end[:-1]]))
                closes = np.append(opens[1:], len(start)) - 1
                long = end[closes] - start[opens] >= min_bytes
                if long.any():
                    ids.append(doc_id)
                    all_spans.append([{"start": a, "end": b} for a, b in zip(start[opens[long]].tolist(), end[closes[long]].tolist())])
                    held = np.concatenate([first[a : b + 1] for a, b in zip(opens[long], closes[long])])
                    sources.append(np.unique(held).tolist())
            columns = [pa.array(ids, pa.int64()), pa.array(all_spans, pa.list_(span)), pa.array(sources, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "spans", "first_doc_ids"])

    return run


def repeated_passages(documents: DataFrame, min_bytes: int = MIN_RUN_BYTES) -> DataFrame:
    """Passages that a document with a smaller id holds too.

    ``documents`` has ``doc_id`` (long) and ``text``; other columns are
    ignored. Returns one row per document with such passages: ``doc_id``,
    ``spans`` (their byte ranges in the UTF-8 text) and ``first_doc_ids`` (the
    first documents that hold their parts).

    Texts are cut into chunks where a rolling gear hash says so, and chunks are
    compared by digest: the smallest id among all that hold a digest keeps the
    chunk. That is an aggregation, so a passage in very many documents is no
    burden. Adjacent repeated chunks join; runs under ``min_bytes`` don't
    count. The chunks at the edges of a passage reach beyond it and stay.

    Repeats within a document stay, as do rows that share an id. Null and
    empty texts and rows without an id have no passages.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
    chunks = staged(rows.mapInArrow(_chunks, "doc_id long, digest long, start int, end int"), "chunks")
    holders = chunks.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    shared = holders.filter("first <> last").drop("last")
    repeated = chunks.join(shared, "digest").filter(F.col("doc_id") > F.col("first"))
    parts = F.array_sort(F.collect_set(F.struct("start", "end", "first"))).alias("chunks")
    schema = "doc_id long, spans array<struct<start:int,end:int>>, first_doc_ids array<long>"
    return repeated.groupBy("doc_id").agg(parts).mapInArrow(_long_runs(min_bytes), schema)


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("__spans").to_pylist()):
            if text is not None and spans:
                data, at, left = text.encode(), 0, []
                for span in spans:
                    left.append(data[at : span["start"]])
                    at = span["end"]
                text = b"".join([*left, data[at:]]).decode()
            texts.append(text)
        columns = dict(zip(batch.schema.names, batch.columns)) | {"text": pa.array(texts, pa.string())}
        del columns["__spans"]
        yield pa.RecordBatch.from_pydict(columns)


def deduplicate_substrings(documents: DataFrame, min_bytes: int = MIN_RUN_BYTES) -> DataFrame:
    """``documents`` without the passages that ``repeated_passages`` finds. All
    other columns pass unchanged."""
    found = repeated_passages(documents, min_bytes).select("doc_id", F.col("spans").alias("__spans"))
    joined = documents.join(found, "doc_id", "left").select(*documents.columns, "__spans")
    return joined.mapInArrow(_without, documents.schema)


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` that repeat passages of earlier ones."""
    return repeated_passages(read_columns(spark, data_dir, "documents"))
