"""Hard negatives: for anchors and their positives, the closest vectors of other labels."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.frames import map_groups, sorted_groups, staged

SCALE = 256
ANCHOR_ROWS = 4096
VECTOR_ROWS = 8192
BUCKET_ROWS = 1024
FOCUS = 5
LARGEST = 1 << 53

_HITS = "anchor_id long, target int, vec_id long, score long"
_LISTS = ("embedding", "low", "high")


class LengthBucket:
    """Vectors of similar length with, for every coordinate of their
    directions, the list of rows sorted by it."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.points, self.longest = ids, labels, points, lengths.max()
        directions = points / np.where(lengths > 0, lengths, 1)[:, None]
        self.order = directions.argsort(axis=0).T
        self.sorted = np.take_along_axis(directions.T, self.order, axis=1)
        self.places = self.order.argsort(axis=1)

    def near(self, query: np.ndarray, length: float, score: float) -> np.ndarray | None:
        """Rows that may reach ``score`` with ``query``; None if the longest can't.

        A row that reaches it lies within some angle of the query. So does its
        angle to each axis: the query's own, plus or minus that angle. The
        ranges this leaves for the query's largest coordinates are looked up in
        the sorted lists, and the rows in all of them are left.
        """
        if score <= 0:
            return np.arange(len(self.ids))
        cosine = score / max(length * self.longest, 1e-300) * (1 - 1e-9)
        if cosine > 1:
            return None
        reach = np.arccos(cosine) + 1e-7
        focus = np.argsort(-np.abs(query))[:FOCUS]
        own = np.arccos(np.clip(query[focus] / length, -1, 1))
        least, most = np.cos(np.minimum(own + reach, np.pi)) - 1e-9, np.cos(np.maximum(own - reach, 0)) + 1e-9
        ranges = [
            (int(self.sorted[axis].searchsorted(a, "left")), int(self.sorted[axis].searchsorted(b, "right")), axis)
            for axis, a, b in zip(focus, least, most)
        ]
        (low, high, axis), *others = sorted(ranges, key=lambda r: r[1] - r[0])
        rows = self.order[axis, low:high]
        for low, high, axis in others:
            if high - low < len(self.ids):
                place = self.places[axis, rows]
                rows = rows[(place >= low) & (place < high)]
        return rows


def _length_buckets(ids: np.ndarray, labels: np.ndarray, points: np.ndarray) -> list[LengthBucket]:
    """Buckets from the longest vectors to the shortest."""
    lengths = np.linalg.norm(points, axis=1)
    order = np.argsort(-lengths, kind="stable")
    cuts = [order[i : i + BUCKET_ROWS] for i in range(0, len(order), BUCKET_ROWS)]
    return [LengthBucket(ids[rows], labels[rows], points[rows], lengths[rows]) for rows in cuts]


def _best(buckets, anchor, label, query, low, high, same_label, count):
    """For each of an anchor's score ranges, its ``count`` best rows in the
    buckets: row ids and scores."""
    length = float(np.linalg.norm(query))
    ids = [np.zeros(0, np.int64) for _ in low]
    scores = [np.zeros(0, np.int64) for _ in low]
    least = low.copy()  # rises to the last of the best, once there are enough
    for bucket in buckets:
        rows = bucket.near(query, length, float(least.min()))
        if rows is None:
            break
        rows = rows[((bucket.labels[rows] == label) == same_label) & (bucket.ids[rows] != anchor)]
        exact = np.clip(np.nan_to_num(bucket.points[rows] @ query), -LARGEST, LARGEST).astype(np.int64)
        for i in range(len(low)):
            fits = (exact >= least[i]) & (exact <= high[i])
            if fits.any():
                joined, found = np.append(scores[i], exact[fits]), np.append(ids[i], bucket.ids[rows[fits]])
                first = np.lexsort((found, -joined))[:count]
                scores[i], ids[i] = joined[first], found[first]
                if len(first) == count:
                    least[i] = scores[i][-1]
    return ids, scores


def _searched(same_label: bool, count: int, scale: int):
    """Search every cell: some anchors against some vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in sorted_groups(batches, "cell"):
            ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
            asks = table["low"].is_valid().to_numpy()
            vectors, lows, highs = (table[name].combine_chunks() for name in _LISTS)
            widths = np.diff(vectors.offsets.to_numpy())
            for first, last in zip(bounds[:-1], bounds[1:]):
                for width in np.unique(widths[first:last]):
                    rows = first + np.flatnonzero(widths[first:last] == width)
                    points = vectors.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), width)
                    points = np.floor(points.astype(np.float64) * scale)
                    asking = asks[rows]
                    buckets = _length_buckets(ids[rows][~asking], labels[rows][~asking], points[~asking])
                    found = []
                    for row, query in zip(rows[asking], points[asking]):
                        low, high = np.array(lows[row].as_py(), np.int64), np.array(highs[row].as_py(), np.int64)
                        best = _best(buckets, ids[row], labels[row], query, low, high, same_label, count)
                        found += [(np.full(len(a), ids[row]), np.full(len(a), i), a, b) for i, (a, b) in enumerate(zip(*best))]
                    if found:
                        columns = [np.concatenate(column) for column in zip(*found)]
                        columns[1] = columns[1].astype(np.int32)
                        yield pa.RecordBatch.from_arrays(columns, ["anchor_id", "target", "vec_id", "score"])

    return run


def _search(vectors: DataFrame, anchors: DataFrame, sizes: tuple[int, int], same_label: bool, count: int, scale: int) -> DataFrame:
    """The ``count`` best vectors for every score range of every anchor.

    Vectors and anchors are dealt into blocks of bounded size, and each block
    of one meets each of the other in a cell of its own. A cell returns only
    its best, so few rows are left to merge.
    """
    across, down = -(-sizes[0] // VECTOR_ROWS) or 1, -(-sizes[1] // ANCHOR_ROWS) or 1
    block = lambda blocks: F.pmod(F.xxhash64(F.lit(9), "vec_id"), F.lit(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    none = F.lit(None).cast("array<long>")
    rows = vectors.select("*", none.alias("low"), none.alias("high"), block(across).alias("x"), every(down).alias("y"))
    asking = anchors.select("vec_id", "label", *_LISTS, every(across).alias("x"), block(down).alias("y"))
    cells = rows.unionByName(asking).withColumn("cell", F.col("x") * down + F.col("y")).drop("x", "y")
    found = map_groups(cells, "cell", _searched(same_label, count, scale), _HITS)
    best = Window.partitionBy("anchor_id", "target").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count)


def _complete(vector: Column) -> Column:
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
    scale: int = SCALE,
) -> DataFrame:
    """For each anchor and each of its closest rows of the same label, find the
    closest rows of other labels that are hard, but not too hard.

    ``vectors`` has ``vec_id`` (long), ``label`` (integer) and ``embedding``
    (array of numbers); other columns are ignored. ``anchors`` is a condition
    on ``vec_id`` and ``label``. Components become whole numbers,
    ``floor(scale * x)``, and scores are inner products, so they are exact and
    ties are real; ties go to the smaller id. Scores beyond 2**53 are cut there.

    An anchor's positives are its ``positives`` best rows of the same label. A
    negative scores between ``low_percent`` and ``high_percent`` of the
    positive. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows take no part when their id, label or vector is null, or a component is
    null or not finite. Of rows that share an id, the least by label and vector
    counts. Vectors of other lengths are not compared. Positives with a score
    below 0 have no negatives. An empty table gives an empty result.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding"
    )
    known = rows.filter(F.coalesce(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & _complete(F.col("embedding")), F.lit(False)))
    rows = known.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    rows = staged(rows, "labelled-vectors")
    chosen = rows.filter(anchors)
    sizes = rows.count(), chosen.count()

    bound = lambda value: F.array(F.lit(value).cast("long"))
    anywhere = chosen.withColumn("low", bound(-LARGEST)).withColumn("high", bound(LARGEST))
    near = staged(_search(rows, anywhere, sizes, True, positives, scale).filter("score >= 0"), "positives")

    low = F.expr(f"({low_percent} * score + 99) div 100").alias("low")
    high = F.expr(f"({high_percent} * score) div 100").alias("high")
    ranges = near.select("anchor_id", F.struct("rank", low, high).alias("range")).groupBy("anchor_id")
    ranges = ranges.agg(F.sort_array(F.collect_list("range")).alias("ranges"))  # at most ``positives`` each
    asking = chosen.join(ranges, F.col("vec_id") == F.col("anchor_id"))
    asking = asking.withColumn("low", F.col("ranges.low")).withColumn("high", F.col("ranges.high"))
    far = _search(rows, asking, sizes, False, negatives, scale)

    pairs = near.select("anchor_id", (F.col("rank") - 1).alias("target"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    found = far.select("anchor_id", "target", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return found.join(pairs, ["anchor_id", "target"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
