"""Repeated lines, repeated passages and benchmark passages in documents."""

import random
import re

import pytest

from tidemark.llm import decontamination, line_dedup, substring_dedup


def _prose(rng, words):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(words))


def test_later_runs_of_lines_go(spark):
    rng = random.Random(3)
    long, first, second, third = _prose(rng, 60), _prose(rng, 30), _prose(rng, 25), _prose(rng, 4)
    own = [_prose(rng, 40) for _ in range(5)]
    texts = {
        1: f"{own[0]}\n{long}\n{first}\n{second}\n{third}\n{own[1]}",
        2: f"{own[2]}\n  {long}  ",  # one line of enough words
        3: f"{first}\n\n{second}\n{third}\n{own[3]}",  # a run of short lines; the last one extends it
        4: f"{first}\n{own[4]}",  # too short to count
        5: "",
        6: None,
        7: f"{long}\n{third}\n{long}",  # repeats its own line too
    }
    frame = spark.createDataFrame([(i, t, 0, "x") for i, t in texts.items()], "doc_id long, text string, line int, doc string")
    left = {r.doc_id: r.text for r in line_dedup.deduplicate_lines(frame).collect()}
    assert left == texts | {2: own[2], 3: f"\n{own[3]}", 7: third}
    found = {r.doc_id: r for r in line_dedup.documents_with_repeats(frame).collect()}
    assert {i: r.lines for i, r in found.items()} == {2: [1], 3: [0, 2, 3], 7: [0, 2]}
    assert found[3].first_doc_ids == [1]
    again = line_dedup.deduplicate_lines(frame.union(frame))
    assert sorted(str(r.text) for r in again.collect()) == sorted(str(t) for t in left.values() for _ in range(2))


def test_repeated_lines_match_a_plain_search(spark):
    rng = random.Random(9)
    kinds = ["a", "b b", "c c c", "d d d d d", "e e e e e e e"]
    texts = [[rng.choice(kinds) for _ in range(rng.randint(0, 14))] for _ in range(60)] + [["a"] * 40, ["a"] * 40]
    size, seen, expected = 8, set(), {}
    for doc_id, lines in enumerate(texts):
        for i in range(len(lines)):
            for j in range(i + 1, len(lines) + 1):
                run = tuple(lines[i:j])
                if len(" ".join(run).split()) >= size:
                    if run in seen:
                        expected.setdefault(doc_id, set()).update(range(i, j))
                    seen.add(run)
    frame = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: set(r.lines) for r in line_dedup.documents_with_repeats(frame, size).collect()}
    assert found == expected and len(expected) > 20


def test_repeated_passages_are_found_wherever_they_start(spark):
    rng = random.Random(5)
    passage = _prose(rng, 90)
    texts = {i: f"{_prose(rng, 50 + i)} {passage} {_prose(rng, 40)}" for i in range(1, 6)}
    texts |= {10: _prose(rng, 200), 11: "", 12: None, 13: "é" * 500, 14: "x" * 5000}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in substring_dedup.repeated_passages(frame).collect()}
    assert set(found) == {2, 3, 4, 5}
    for doc_id, row in found.items():
        assert row.first_doc_ids[0] == 1
        data = texts[doc_id].encode()
        removed = b"".join(data[s.start : s.end] for s in row.spans).decode()
        # The next letters may happen to be equal in two texts.
        assert removed[4:-4] in passage and len(removed) > len(passage) - 250
    left = {r.doc_id: r.text for r in substring_dedup.deduplicate_substrings(frame).collect()}
    assert {i for i in texts if left[i] != texts[i]} == {2, 3, 4, 5}


WORD = re.compile("[a-z0-9\u0080-\U0010ffff]+")


def _expected(text, items):
    """Words hit by any window, and the items hit, by plain search."""
    words = WORD.findall((text or "").lower())
    hit, names = set(), set()
    for name, item in items:
        item = WORD.findall((item or "").lower())
        size = min(10, len(item))
        for i in range(len(item) - size + 1) if size else ():
            for j in range(len(words) - size + 1):
                if words[j : j + size] == item[i : i + size]:
                    hit |= set(range(j, j + size))
                    names.add(name)
    return len(words), len(hit), names


@pytest.mark.parametrize("block_bytes", [8 << 20, 200])
def test_benchmark_passages_match_a_plain_search(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rng = random.Random(8)
    items = [(str(i), _prose(rng, 25)) for i in range(6)] + [("s", "Short one"), ("n", None), ("e", " "), ("r", "la " * 14)]
    part = lambda i, a, b: " ".join(items[i][1].split()[a:b])
    texts = [
        f"{_prose(rng, 20)} {part(0, 3, 20)}, {_prose(rng, 5)} {part(0, 0, 12)}",
        f"{part(1, 0, 9)} {_prose(rng, 9)}",
        part(2, 0, 25).upper().replace(" ", " -- "),
        "a short one here", "la " * 30, "", None, "short", part(3, 15, 25), _prose(rng, 300),
    ]
    texts.append(texts[0])
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.benchmark_matches(documents, spark.createDataFrame(items, "item_id string, text string"))
    got = {r.doc_id: (r.n_words, r.n_hit, {m.item_id for m in r.matches}) for r in found.collect()}
    assert got == {i: _expected(t, items) for i, t in enumerate(texts)}
    kept = decontamination.decontaminate(documents, spark.createDataFrame(items, "item_id string, text string"))
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, hit, _) in got.items() if not hit}


def test_no_benchmark_and_no_documents(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    nothing = documents.filter("doc_id > 1")
    items = nothing.withColumnRenamed("doc_id", "item_id")
    assert [r.n_hit for r in decontamination.benchmark_matches(documents, items).collect()] == [0]
    assert decontamination.benchmark_matches(nothing, items).count() == 0
    assert line_dedup.deduplicate_lines(nothing).count() == 0
    assert substring_dedup.repeated_passages(nothing).count() == 0
