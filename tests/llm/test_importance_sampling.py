"""Importance resampling against a plain statement of its rules."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import importance_sampling
from tidemark.llm.importance_sampling import resample_towards, span_crcs


def test_crcs_of_ranges():
    rng = np.random.default_rng(1)
    data = rng.integers(0, 256, 70_000, dtype=np.uint8)
    start = rng.integers(0, 60_000, 3000)
    length = np.concatenate([rng.integers(1, 300, 2989), [1, 4, 63, 64, 65, 127, 128, 129, 192, 9000, 10_000]])
    expected = [zlib.crc32(data[a : a + n].tobytes()) for a, n in zip(start, length)]
    assert span_crcs(data, start, start + length).tolist() == expected
    assert not len(span_crcs(data, start[:0], start[:0]))


def _features(text, most):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
    return words, [" ".join(words[i : i + n]) for n in range(1, most + 1) for i in range(len(words) - n + 1)]


def _plain(documents, target, percent, least, most, buckets):
    bucket = lambda feature: zlib.crc32(feature.encode()) % buckets
    source = Counter(bucket(f) for _, text in documents for f in _features(text, most)[1])
    aim = Counter(bucket(f) for text in target for f in _features(text, most)[1])
    s, t = sum(source.values()), sum(aim.values())
    gain = lambda b: math.floor(1000 * math.log((aim[b] + 1) * (s + buckets) / ((source[b] + 1) * (t + buckets))))
    rows, ready = {}, []
    for doc_id, text in documents:
        words, features = _features(text, most)
        weight = sum(gain(bucket(f)) for f in features)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = [len(features), weight, score, None]
        if len(words) >= least:
            ready.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(ready)[: len(ready) * percent // 100], 1):
        rows[doc_id][3] = rank
    return rows


@pytest.mark.parametrize("most, percent", [(1, 10), (3, 55)])
def test_weights_and_draws_equal_the_plain_rules(spark, monkeypatch, most, percent):
    monkeypatch.setattr(importance_sampling, "SPAN_BYTES", 500)
    rng = random.Random(5)
    word = lambda: rng.choice(["the", "The", "bär", "x1", "量子", "q" * rng.randint(1, 200), "tail", "ÄÖ"])
    text = lambda: rng.choice([" ", ", ", "\n"]).join(word() for _ in range(rng.randint(0, 60)))
    documents = [(i, text()) for i in range(400)] + [(400, None), (401, ""), (402, " .,! "), (403, "z" * 9000)]
    target = [text() for _ in range(30)] + [None, ""]
    found = resample_towards(
        spark.createDataFrame([(i, t, i) for i, t in documents], "doc_id long, text string, place int").repartition(7),
        spark.createDataFrame([(t,) for t in target], "text string"),
        percent=percent, max_words=most, buckets=97,
    ).collect()
    expected = _plain(documents, target, percent, 20, most, 97)
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found} == expected
    assert len(found) == len(documents)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = "word " * 30
    rows = [(1, text), (1, text), (None, text), (2, "short")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    target = spark.createDataFrame([("word",)], "text string")
    found = resample_towards(documents, target, percent=100).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3]
    assert [r["rank"] for r in found if r.doc_id == 2] == [None]
    assert resample_towards(documents.limit(0), target).count() == 0
    assert resample_towards(documents, target.limit(0)).count() == 4
