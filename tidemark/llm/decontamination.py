"""Benchmark passages in training documents, found with suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.frames import read_columns, staged
from tidemark.llm.text_arrays import Words, find_words, text_slices

WINDOW = 10
BLOCK_BYTES = 8 << 20

MATCH = "struct<start:int,length:int,item_id:string,item_start:int>"


@dataclass
class ItemSuffixes:
    """Every suffix of some benchmark items that starts a window, as numbers
    in ``vocabulary`` (0: past the item), grouped by the window's length."""

    vocabulary: np.ndarray
    items: list[str | None]
    groups: list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]


def item_suffixes(items: list[str | None], texts: list[str | None], window: int) -> ItemSuffixes:
    """Windows of ``window`` words; a shorter item is one window."""
    found = [(t.first, find_words(t)) for t in text_slices(pa.array(texts, pa.string()))]
    vocabulary = np.unique(np.concatenate([w.hash for _, w in found] or [np.zeros(0, np.uint64)]))
    rows: dict[int, list] = {}
    for first, words in found:
        numbers = np.searchsorted(vocabulary, words.hash) + 1
        for i, (low, high) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
            length = min(window, high - low)
            for start in range(low, high - length + 1) if length else ():
                rows.setdefault(length, []).append((numbers[start : start + length], first + i, start - low))
    groups = []
    for length, some in sorted(rows.items()):
        keys, item, at = zip(*some)
        groups.append((length, np.array(keys), np.array(item), np.array(at)))
    return ItemSuffixes(vocabulary, items, groups)


def _compare(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """-1, 0 or 1 for each pair of rows, by their first difference."""
    differs = left != right
    place = differs.argmax(axis=1)
    rows = np.arange(len(left))
    return np.where(differs[rows, place], np.sign(left[rows, place] - right[rows, place]), 0)


def _search(keys: np.ndarray, sorted_keys: np.ndarray, after: bool) -> np.ndarray:
    """Binary search for every row of ``keys`` at once: the first place whose
    row isn't less (``after``: that is greater)."""
    low, high = np.zeros(len(keys), np.int64), np.full(len(keys), len(sorted_keys), np.int64)
    while (open_ := low < high).any():
        middle = (low + high) // 2
        order = _compare(sorted_keys[np.minimum(middle, len(sorted_keys) - 1)], keys)
        right = open_ & (order <= 0 if after else order < 0)
        low, high = np.where(right, middle + 1, low), np.where(open_ & ~right, middle, high)
    return low


def find_matches(words: Words, tests: ItemSuffixes) -> Iterator[tuple[np.ndarray, ...]]:
    """Longest matches of test items in one shard of documents, as arrays
    (document, start, length, item, start in the item).

    The shard's suffix array holds the suffixes that can match at all: those
    that go on with benchmark words for a whole window. Every test suffix is
    looked up in it by binary search; hits on the next word of both texts join
    into the longest match.
    """
    if not len(tests.vocabulary):
        return
    numbers = np.searchsorted(tests.vocabulary, words.hash)
    known = tests.vocabulary[np.minimum(numbers, len(tests.vocabulary) - 1)] == words.hash
    numbers = np.where(known, numbers + 1, 0)
    end = np.repeat(words.bounds[1:], np.diff(words.bounds))
    places = np.arange(len(numbers))
    breaks = np.append(np.where(known, len(numbers), places), len(numbers))
    stop = np.minimum(np.minimum.accumulate(breaks[::-1])[::-1][:-1], end)
    row = words.row
    for length, keys, item, item_at in tests.groups:
        starts = np.zeros(len(tests.vocabulary) + 1, bool)
        starts[keys[:, 0]] = True
        suffixes = np.flatnonzero((stop - places >= length) & starts[numbers])
        if not len(suffixes):
            continue
        shard = numbers[suffixes[:, None] + np.arange(length)]
        order = np.lexsort(shard.T[::-1])
        suffixes, shard = suffixes[order], shard[order]
        low, high = _search(keys, shard, False), _search(keys, shard, True)
        hits = high - low
        test = np.repeat(np.arange(len(keys)), hits)
        place = suffixes[np.arange(hits.sum()) + np.repeat(low - np.cumsum(hits) + hits, hits)]
        order = np.lexsort((place, place - item_at[test], item[test], row[place]))
        test, place = test[order], place[order]
        new = np.ones(len(test), bool)
        new[1:] = (np.diff(place) != 1) | (np.diff(item_at[test]) != 1) | (np.diff(item[test]) != 0) | (np.diff(row[place]) != 0)
        first = np.flatnonzero(new)
        spans = np.diff(np.append(first, len(test))) + length - 1
        at = place[first]
        yield row[at], at - words.bounds[row[at]], spans, item[test[first]], item_at[test[first]]


def _matched(block: Broadcast, window: int):
    """Per document: the number of its words and its matches with the items of
    ``block``."""
    parts = [("start", pa.int32()), ("length", pa.int32()), ("item_id", pa.string()), ("item_start", pa.int32())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tests = item_suffixes(*block.value, window)
        for batch in batches:
            for shard in text_slices(batch.column("text")):
                words = find_words(shard)
                matches: list[list[dict]] = [[] for _ in range(len(shard))]
                for found in find_matches(words, tests):
                    for document, start, length, item, item_start in zip(*(x.tolist() for x in found)):
                        match = {"start": start, "length": length, "item_id": tests.items[item], "item_start": item_start}
                        matches[document].append(match)
                rows = batch.slice(shard.first, len(shard))
                counts, found = pa.array(np.diff(words.bounds), pa.int64()), pa.array(matches, pa.list_(pa.struct(parts)))
                columns = {"doc_id": rows.column("doc_id"), "row": rows.column("row"), "n_words": counts, "matches": found}
                yield pa.RecordBatch.from_pydict(columns)

    return run


def _covered(matches: str):
    """Words within any of the matches: the length of their union."""
    step = lambda a, m: F.struct(
        (a.n + F.greatest(m.start + m.length - F.greatest(m.start, a.end), F.lit(0))).alias("n"),
        F.greatest(a.end, m.start + m.length).alias("end"),
    )
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(F.array_sort(matches), start, step, lambda a: a.n.cast("long"))


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Find where documents hold passages of benchmark items word for word.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id``
    and ``text``; other columns are ignored. Words are runs of ASCII letters
    and digits, with A-Z lower-cased, and of other characters beyond ASCII. A
    passage counts from ``window`` words in a row; an item of fewer words
    counts whole. Returns one row per document: ``doc_id``, ``n_words``,
    ``n_hit`` (words within any match) and ``matches``, the longest matches
    with their place in the document and in the item, in words.

    Documents are read once for every ``BLOCK_BYTES`` of benchmark text, and
    never shuffled. Each task builds suffix arrays of its own texts, shard by
    shard, and looks up all suffixes of one block of items in them, so a task
    holds one shard and one block whatever the size of either table.

    Null and empty texts have no words and no matches, whether in documents or
    items. Repeated rows give repeated rows. Items without an id match too.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").filter("text is not null").distinct()
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    count = 1 + total // BLOCK_BYTES
    keyed = documents.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    empty = {"n_words": F.lit(0).cast("long"), "matches": F.lit(None).cast(f"array<{MATCH}>")}
    schema = keyed.drop("text").withColumns(empty).schema
    passes = []
    for block in range(count):
        some = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block).collect()
        sent = spark.sparkContext.broadcast(([r.item_id for r in some], [r.text for r in some]))
        passes.append(keyed.mapInArrow(_matched(sent, window), schema))
    found = reduce(DataFrame.union, passes)
    if count > 1:
        matches = F.flatten(F.collect_list("matches")).alias("matches")
        found = found.groupBy("doc_id", "row").agg(F.max("n_words").alias("n_words"), matches)
    return staged(found, "benchmark-matches").select("doc_id", "n_words", _covered("matches").alias("n_hit"), "matches")


def decontaminate(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``documents`` without those that hold a benchmark passage. All columns
    pass unchanged; a document goes with all rows of its id."""
    found = benchmark_matches(documents, benchmark, window).filter("n_hit > 0")
    return documents.join(found.select("doc_id").distinct().hint("merge"), "doc_id", "left_anti").select(*documents.columns)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each of the ``documents`` lies in ``benchmark`` passages,
    and a digest of the items concerned."""
    found = benchmark_matches(read_columns(spark, data_dir, "documents"), read_columns(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.filter(F.transform("matches", lambda m: m.item_id), lambda i: i.isNotNull())))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
