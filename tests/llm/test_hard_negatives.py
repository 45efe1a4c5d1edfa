"""Hard negatives against a comparison of all pairs."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import hard_negatives


def _plain(rows, is_anchor):
    """Every anchor against every row, by whole numbers."""
    usable = {
        i: (label, [math.floor(256 * x) for x in vector])
        for i, label, vector in rows
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)
    }
    result = []
    for anchor, (label, query) in usable.items():
        if not is_anchor(anchor):
            continue
        scores = [
            (-sum(a * b for a, b in zip(query, point)), i, other)
            for i, (other, point) in usable.items()
            if i != anchor and len(point) == len(query)
        ]
        for p, positive, _ in sorted(s for s in scores if s[2] == label)[:5]:
            fits = sorted(s for s in scores if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p)[:10]
            result += [(anchor, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(fits, 1)]
    return result


def _vectors():
    """Clusters whose labels are partly wrong, copies, and odd rows."""
    rng = random.Random(8)
    centres = [[rng.gauss(0, 0.3) for _ in range(12)] for _ in range(5)]
    rows = []
    for i in range(700):
        label = rng.randrange(5)
        length = rng.choice([0.2, 1, 1, 3])
        vector = [length * (x + rng.gauss(0, 0.15)) for x in centres[label]]
        rows.append((i, label if i % 7 else (label + 1) % 5, vector))
    rows += [(700 + i, i % 3, list(rows[3][2])) for i in range(40)]
    odd = [None, [], [], [0.0] * 12, [None] + [1.0] * 11, [math.nan] * 12, [math.inf] + [0.0] * 11, [1.0] * 3, [2.0] * 3, [1.0] * 3]
    rows += [(1000 + i, i % 2, v) for i, v in enumerate(odd)]
    return [*rows, (None, 1, [1.0] * 12), (2000, None, [1.0] * 12)]


def test_equal_to_all_pairs(spark, monkeypatch):
    for name, value in (("ANCHOR_ROWS", 20), ("VECTOR_ROWS", 150), ("BUCKET_ROWS", 16)):
        monkeypatch.setattr(hard_negatives, name, value)
    rows = _vectors()
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<double>, score string")
    found = hard_negatives.mine_hard_negatives(frame, F.col("vec_id") % 9 == 1).collect()
    assert sorted(map(tuple, found)) == sorted(_plain(rows, lambda i: i % 9 == 1))
    assert len(found) > 1000


def test_bounds_leave_out_rows_but_no_match():
    rng = np.random.default_rng(2)
    points = rng.integers(-90, 90, (800, 10)).astype(float)
    ids = rng.permutation(800)
    buckets = hard_negatives._length_buckets(ids, ids % 3, points)
    seen = {0.3: 0, 0.8: 0, 0.95: 0}
    for query in points[:50]:
        for share in seen:
            least = share * float(query @ query)
            for bucket in buckets:
                near = bucket.near(query, float((query @ query) ** 0.5), least)
                near = [] if near is None else near.tolist()
                seen[share] += len(near)
                assert set((bucket.points @ query >= least).nonzero()[0]) <= set(near)
    assert seen[0.95] < seen[0.8] < seen[0.3] and seen[0.95] < 0.6 * 50 * 800, seen


def test_repeated_rows_count_once_and_empty_tables(spark):
    rows = [(0, 1, [1.0, 0.0]), (0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.0]), (2, 2, [0.5, 0.0]), (2, 2, [0.5, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    found = hard_negatives.mine_hard_negatives(frame, F.col("vec_id") == 0)
    assert list(map(tuple, found.collect())) == [(0, 1, 1, 2, 65536, 32768)]
    assert hard_negatives.mine_hard_negatives(frame.limit(0), F.lit(True)).count() == 0
