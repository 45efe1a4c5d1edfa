"""Near-duplicate vectors and documents against all-pairs comparisons."""

import math
import random

import pytest

from tidemark.llm import embedding_dedup, jaccard_join
from tidemark.llm.frames import connected_components


def _components(nodes, linked):
    """Smallest reachable node of each, by repeated passes over all pairs."""
    found = {n: n for n in nodes}
    while True:
        before = dict(found)
        for a, b in linked:
            found[a] = found[b] = min(found[a], found[b])
        if before == found:
            return found


def test_connected_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    star = [(100, i) for i in range(101, 160)]
    links = [*chain, *star, (7, 7), (2, 1)]
    random.Random(1).shuffle(links)
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 160)}


def test_vectors_link_as_all_pairs_do(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 7)  # so that groups span blocks
    rng = random.Random(4)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    vectors = [[x + rng.gauss(0, 0.12) for x in rng.choice(centres)] for _ in range(120)]
    rows = list(enumerate(vectors)) + [(200, vectors[3]), (201, vectors[3]), (202, [3 * x for x in vectors[3]])]
    odd = [None, [], [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] + [0.0] * 7]
    found = embedding_dedup.near_duplicate_vectors(
        spark.createDataFrame([(i, v, "x") for i, v in [*rows, *zip(range(300, 306), odd)]], "vec_id long, embedding array<double>, rep string")
    ).collect()
    cosine = lambda a, b: sum(x * y for x, y in zip(a, b)) / math.hypot(*a) / math.hypot(*b)
    linked = [(a, b) for a, v in rows for b, w in rows if a != b and cosine(v, w) >= 0.9]
    groups = _components([i for i, _ in rows], linked)
    for row in found:
        if row.vec_id >= 300:
            assert (row.n_links, row.component_id, row.kept) == (0, row.vec_id, True)
        else:
            assert row.n_links == sum(a == row.vec_id for a, _ in linked)
            assert row.component_id == groups[row.vec_id]
            assert row.kept == (row.component_id == row.vec_id)
    assert len(found) == len(rows) + len(odd)


@pytest.fixture
def texts():
    """Made-up texts: families that differ in a few words, and odd ones."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    found = []
    for _ in range(8):
        base = [word() for _ in range(120)]
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = word()
            found.append(" ".join(copy))
    return [*found, found[0], found[0].upper(), None, "", "  ...", "one two", "One, two!", "one"]


def test_documents_link_as_all_pairs_do(spark, texts, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SMALL_BUCKET", 3)
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", 5)
    rows = list(enumerate(texts))
    sets = []
    for text in texts:
        words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    similar = lambda a, b: bool(a and b) and len(a & b) / len(a | b) >= 0.8
    linked = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets) if i != j and similar(a, b)]
    groups = _components(range(len(sets)), linked)
    frame = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, digest int")
    found = jaccard_join.similar_documents(frame).collect()
    assert {r.doc_id: (r.n_links, r.class_id) for r in found} == {
        i: (sum(a == i for a, _ in linked), groups[i]) for i, _ in rows
    }


def test_empty_tables(spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert embedding_dedup.near_duplicate_vectors(vectors).count() == 0
    assert jaccard_join.similar_documents(documents).count() == 0


def test_a_repeated_row_does_not_link_to_itself(spark):
    one, two = " ".join(f"w{i}" for i in range(90)), " ".join(f"w{i}" for i in range(92))
    rows = [(1, one), (1, one), (2, two), (2, two), (3, one), (4, "alone"), (4, "alone")]
    found = jaccard_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(set(map(tuple, found))) == [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False), (4, 0, 4, True)]
    assert len(found) == len(rows)
