"""Documents that share most of their word n-grams: a chosen-path join."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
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
from tidemark.llm.text_arrays import find_words, hash_runs, text_slices

SAMPLES = 64  # sampled tokens a set offers for splitting
BRANCHES = 2  # tokens that a bucket is split on
SMALL_BUCKET = 64
MAX_DEPTH = 6
WHOLE_SHARE = 0.75  # a bucket that keeps so much of the one before it holds close copies
BLOCK_ROWS = 512


def runs_for_recall(min_jaccard: float, recall: float) -> int:
    """Runs after which a pair at the threshold has met with probability
    ``recall``. Two sets stay together on a sampled token with the probability
    of their similarity, so in one run they meet at depth d with probability
    p(d) = 1 - (1 - min_jaccard * p(d - 1)) ** BRANCHES."""
    meet = 1.0
    for _ in range(MAX_DEPTH):
        meet = 1 - (1 - min_jaccard * meet) ** BRANCHES
    return 1 if meet >= 1 else max(1, math.ceil(math.log(1 - recall) / math.log(1 - meet)))


def _sampled_tokens(words: int):
    """Each text's sample of its n-grams: the smallest under each of
    ``SAMPLES`` hash functions. Texts without words have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = np.random.default_rng(1).integers(1, 1 << 63, SAMPLES, dtype=np.uint64)
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                grams, bounds = hash_runs(find_words(texts), words)
                some = np.flatnonzero(np.diff(bounds))
                if not len(some):
                    continue
                tokens = np.empty((len(some), SAMPLES), np.int32)
                for i, seed in enumerate(seeds):
                    order = (grams ^ seed) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)
                    tokens[:, i] = np.minimum.reduceat(order.astype(np.uint32), bounds[some]).view(np.int32)
                lists = pa.ListArray.from_arrays(np.arange(0, tokens.size + 1, SAMPLES, dtype=np.int32), tokens.ravel())
                keys = [batch.column(name).take(pa.array(texts.first + some)) for name in ("rep", "digest")]
                yield pa.RecordBatch.from_arrays([*keys, lists], ["rep", "digest", "tokens"])

    return run


def _split(rows: DataFrame) -> DataFrame:
    """One level of the recursion: each bucket draws ``BRANCHES`` positions
    from its own hash, and its rows go on to the buckets of their tokens there."""
    branch = F.explode(F.array(*[F.lit(i) for i in range(BRANCHES)]))
    rows = rows.select("rep", "tokens", "bucket", "size", branch.alias("branch"))
    place = F.pmod(F.xxhash64("bucket", "branch"), F.lit(SAMPLES)).cast("int")
    token = F.element_at("tokens", place + 1)
    return rows.select("rep", "tokens", F.xxhash64("bucket", "branch", token).alias("bucket"), F.col("size").alias("before"))


def _buckets(sampled: DataFrame, runs: int) -> DataFrame:
    """The buckets to compare in full. Buckets of one row end; small ones are
    done, and so are those that hardly lost a row, since close copies never
    part; others are split again, at most ``MAX_DEPTH`` times."""
    rows = sampled.select("*", F.explode(F.array(*[F.lit(i) for i in range(runs)])).alias("run"))
    rows = rows.select("rep", "tokens", F.xxhash64("run").alias("bucket"), F.lit(1 << 60).alias("size"))
    done = []
    for depth in range(1, MAX_DEPTH + 1):
        rows = _split(rows)
        sizes = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
        rows = staged(rows.join(sizes, "bucket"), "buckets")
        large = (F.col("size") > SMALL_BUCKET) & (F.col("size") < WHOLE_SHARE * F.col("before"))
        more = rows.filter(large).drop("before")
        if depth == MAX_DEPTH or more.isEmpty():
            done.append(rows.drop("size", "before"))
            break
        done.append(rows.filter(~large).drop("size", "before"))
        rows = more
    found = done[0]
    for more in done[1:]:
        found = found.unionByName(more)
    return found


def _candidates(least_share: float):
    """Group the rows of each bucket whose samples agree in at least
    ``least_share`` of the places: one link each to the first of its group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in sorted_groups(batches, "pair"):
            ids = table["rep"].to_numpy()
            tokens = table["tokens"].combine_chunks().flatten().to_numpy().reshape(len(ids), SAMPLES)
            nodes, firsts = [], []
            for low, high in zip(bounds[:-1], bounds[1:]):
                own = tokens[low:high]
                same = np.zeros((high - low, high - low), np.uint8)
                for place in range(SAMPLES):
                    same += own[:, place, None] == own[None, :, place]
                first = local_components(same >= least_share * SAMPLES)
                linked = np.flatnonzero(first != np.arange(high - low))
                if len(linked):
                    nodes.append(ids[low + linked]), firsts.append(ids[low + first[linked]])
            if nodes:
                yield pa.RecordBatch.from_arrays([np.concatenate(nodes), np.concatenate(firsts)], ["a", "b"])

    return run


def _overlaps(own: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets, by matrix products over
    the elements that at least two of them hold."""
    rows = np.repeat(np.arange(len(own)), [len(x) for x in own])
    _, column, held = np.unique(np.concatenate(own), return_inverse=True, return_counts=True)
    shared = held > 1
    number = np.cumsum(shared) - 1
    rows, column = rows[shared[column]], number[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    total = np.zeros((len(own), len(own)), np.float32)
    width = 4096
    for start in range(0, int(shared.sum()), width):
        low, high = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(own), width), np.float32)
        part[rows[low:high], column[low:high] - start] = 1
        total += part @ part.T
    return total


def _links(words: int, min_jaccard: float):
    """Compare the n-gram sets within each pair of blocks exactly. A row that
    the table holds more than once is compared once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in sorted_groups(batches, "pair"):
            ids, copies, side, row = (table[c].to_numpy() for c in ("rep", "copies", "side", "row"))
            sets: list[np.ndarray] = []
            for texts in text_slices(table["text"]):
                grams, at = hash_runs(find_words(texts), words)
                sets += [np.unique(grams[i:j]) for i, j in zip(at[:-1], at[1:])]
            sizes = np.array([len(x) for x in sets], np.float32)
            found: list[tuple[np.ndarray, ...]] = []
            for low, high in zip(bounds[:-1], bounds[1:]):
                own = low + np.sort(np.unique(row[low:high], return_index=True)[1])
                both = _overlaps([sets[i] for i in own])
                size = sizes[own]
                close = both >= min_jaccard * (size[:, None] + size[None, :] - both) - 1e-3
                np.fill_diagonal(close, False)
                if side[low] >= 0:
                    close &= side[own][:, None] != side[own][None, :]
                linked = np.flatnonzero(close.any(axis=1))
                if len(linked):
                    first = local_components(close)
                    number = (close[linked] @ copies[own]).astype(np.int64)
                    found.append((ids[own[linked]], number, ids[own[first[linked]]]))
            if found:
                yield pa.RecordBatch.from_arrays([np.concatenate(x) for x in zip(*found)], ["rep", "links", "to"])

    return run


def similar_documents(
    documents: DataFrame, min_jaccard: float = 0.8, words: int = 5, recall: float = 0.999
) -> DataFrame:
    """Link documents whose sets of ``words``-grams have a Jaccard similarity
    of at least ``min_jaccard``, and group them.

    ``documents`` has ``doc_id`` (long) and ``text``; other columns are
    ignored. Words are runs of letters and digits in lower case; a text of
    fewer words than an n-gram has one of all its words. Returns one row per
    input row: ``doc_id``, ``n_links`` (other documents linked directly,
    copies included), ``class_id`` (the smallest ``doc_id`` reachable over
    links) and ``kept`` (whether that is the document itself).

    Equal texts are compared as one. The join recursively splits the sets:
    each bucket samples some n-grams, and sets that share one go on together,
    until a bucket is small enough to compare all its sets. Independent runs
    repeat this until a pair at the threshold has met with probability
    ``recall``. Sets whose samples agree well form candidate groups, and within
    these the sets themselves are compared exactly, a large group in pairs of
    bounded blocks.

    Null texts and texts without words link with nothing. Rows that share an
    id count as one document with the links of them all; a null id has no
    links and a null class. An empty table gives an empty result.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    usable = rows.filter(F.col("text").isNotNull() & F.col("doc_id").isNotNull())
    texts = usable.select(F.col("doc_id").alias("rep"), F.md5("text").alias("digest"), "text")
    copies = texts.select("digest", "rep").distinct().groupBy("digest")
    copies = staged(copies.agg(F.min("rep").alias("rep"), F.count(F.lit(1)).alias("copies")), "text-copies")

    # Samples and ids move between tasks here; whole texts only once they are candidates.
    sampled = texts.mapInArrow(_sampled_tokens(words), "rep long, digest string, tokens array<int>")
    sampled = sampled.join(copies.select("digest", "rep").hint("merge"), ["digest", "rep"]).dropDuplicates(["digest", "rep"])
    buckets = _buckets(staged(sampled.select("rep", "tokens"), "sampled-tokens"), runs_for_recall(min_jaccard, recall))
    spread = math.sqrt(min_jaccard * (1 - min_jaccard) / SAMPLES)
    blocks = in_blocks(buckets, "bucket", "rep", BLOCK_ROWS)
    candidates = map_groups(blocks, "pair", _candidates(min_jaccard - 4 * spread), "a long, b long")
    groups = staged(connected_components(candidates), "candidate-groups")

    compared = staged(copies.join(groups.withColumnRenamed("node", "rep"), "rep"), "compared-texts")
    grouped = texts.join(compared.hint("merge"), ["digest", "rep"]).withColumn("row", F.xxhash64("rep", "digest")).drop("digest")
    blocks = in_blocks(grouped, "component", "rep", BLOCK_ROWS)
    found = map_groups(blocks, "pair", _links(words, min_jaccard), "rep long, links long, to long")
    found = staged(found, "document-links")
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    classes = connected_components(found, "rep", "to").withColumnRenamed("node", "rep")
    about = copies.join(links, "rep", "left").join(classes, "rep", "left").select(
        "digest",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "rep").alias("class_id"),
    )
    result = rows.select("doc_id", F.md5("text").alias("digest")).join(about, "digest", "left")
    known = F.col("doc_id").isNotNull()
    result = result.select(
        "doc_id",
        F.when(known, F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
        F.when(known, F.coalesce("class_id", "doc_id")).alias("class_id"),
    )
    return result.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True)))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate texts among all ``documents``."""
    return similar_documents(read_columns(spark, data_dir, "documents"))
