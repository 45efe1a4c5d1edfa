"""Toxicity by the nearest labelled examples, found in a block-max index."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.frames import held_out, labelled_texts, read_columns
from tidemark.llm.text_arrays import Texts, find_words, text_slices

EXAMPLES = 8000
TERMS = 1000
CERTAINTY = 5.0
NEIGHBOURS = 25
BLOCK = 64
CACHED_VECTORS = 100_000


def choose_terms(words: np.ndarray, example: np.ndarray, toxic: np.ndarray, limit: int = TERMS) -> np.ndarray:
    """Hashes of the words whose presence depends on the label, sorted: at most
    ``limit``, the clearest first. ``words`` and ``example`` hold each distinct
    word of each example.

    The test is the log-likelihood ratio, which holds for rare words too. Its
    bound rises with the number of words tested, so that hardly any passes by
    chance.
    """
    terms, which = np.unique(words, return_inverse=True)
    total, bad = float(len(toxic)), float(toxic.sum())
    having = np.bincount(which, minlength=len(terms)).astype(float)
    both = np.bincount(which, toxic[example], len(terms))
    ratio = np.zeros(len(terms))
    for seen, row, column in (
        (both, having, bad),
        (having - both, having, total - bad),
        (bad - both, total - having, bad),
        (total - having - bad + both, total - having, total - bad),
    ):
        expected = np.maximum(row * column / max(total, 1), 1e-12)
        ratio += 2 * np.where(seen > 0, seen * np.log(np.maximum(seen, 1e-12) / expected), 0)
    chosen = np.argsort(-ratio, kind="stable")[:limit]
    return np.sort(terms[chosen[ratio[chosen] >= 2 * np.log(max(len(terms), 1)) + CERTAINTY]])


def term_counts(texts: Texts, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, term and count of every term that a text holds, in this order."""
    words = find_words(texts)
    if not len(terms):
        return (np.zeros(0, np.int64),) * 3
    place = np.minimum(np.searchsorted(terms, words.hash), len(terms) - 1)
    held = terms[place] == words.hash
    pairs, counts = np.unique(words.row[held] * len(terms) + place[held], return_counts=True)
    return pairs // len(terms), pairs % len(terms), counts


def _weigh(terms: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    return (1 + np.log(counts)) * rarity[terms]


@dataclass
class BlockMaxIndex:
    """Postings of unit-length example vectors, by term and example. Examples
    stand in blocks of ``BLOCK``, and every term knows its largest weight in
    each block that holds it. ``given`` has each example's number when the
    index was built."""

    toxic: np.ndarray
    term_starts: np.ndarray
    postings: np.ndarray
    weights: np.ndarray
    block_starts: np.ndarray
    blocks: np.ndarray
    tops: np.ndarray
    block_postings: np.ndarray
    given: np.ndarray

    @classmethod
    def build(cls, example: np.ndarray, term: np.ndarray, weight: np.ndarray, toxic: np.ndarray, terms: int) -> BlockMaxIndex:
        length = np.sqrt(np.bincount(example, weight**2, len(toxic)))
        weight = weight / length[example]
        strongest = np.full(len(toxic), terms)
        order = np.lexsort((weight, example))
        strongest[example[order]] = term[order]
        ranks = np.empty(len(toxic), np.int64)
        sequence = np.argsort(strongest, kind="stable")  # like examples share blocks
        ranks[sequence] = np.arange(len(toxic))
        example = ranks[example]
        order = np.lexsort((example, term))
        example, term, weight = example[order], term[order], weight[order]
        keys = term * (len(toxic) // BLOCK + 1) + example // BLOCK
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        tops = np.maximum.reduceat(weight, first) if len(first) else weight
        numbers = np.arange(terms + 1)
        return cls(
            toxic[sequence], np.searchsorted(term, numbers), example, weight,
            np.searchsorted(term[first], numbers), example[first] // BLOCK, tops, np.append(first, len(term)), sequence,
        )

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int, but: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of the largest cosine above 0, and the cosines.

        A block can't hold a better example than the sum of its tops, so blocks
        are scored in the order of these sums, until none left can matter.
        """
        weights = weights / np.sqrt((weights**2).sum())
        bounds = np.zeros(len(self.toxic) // BLOCK + 1)
        for term, weight in zip(terms, weights):
            some = slice(self.block_starts[term], self.block_starts[term + 1])
            bounds[self.blocks[some]] += weight * self.tops[some]
        order = np.argsort(-bounds, kind="stable")
        found, cosines = np.zeros(0, np.int64), np.zeros(0)
        done, size = 0, 4
        while done < len(order) and bounds[order[done]] > 0 and (len(found) < k or bounds[order[done]] > cosines[-1]):
            batch = order[done : done + size]
            place = np.full(len(bounds), -1)
            place[batch] = np.arange(len(batch))
            scores = np.zeros(len(batch) * BLOCK)
            for term, weight in zip(terms, weights):
                some = np.arange(self.block_starts[term], self.block_starts[term + 1])
                for block in some[place[self.blocks[some]] >= 0]:
                    held = slice(self.block_postings[block], self.block_postings[block + 1])
                    at = self.postings[held]
                    scores[place[at // BLOCK] * BLOCK + at % BLOCK] += weight * self.weights[held]
            hits = np.flatnonzero(scores > 0)
            examples = batch[hits // BLOCK] * BLOCK + hits % BLOCK
            hits, examples = hits[examples != but], examples[examples != but]
            found, cosines = np.concatenate([found, examples]), np.concatenate([cosines, scores[hits]])
            best = np.lexsort((found, -cosines))[:k]
            found, cosines = found[best], cosines[best]
            done, size = done + size, size * 2
        return found, cosines


@dataclass
class ToxicityModel:
    """The index and the ids of its examples, the terms and their rarity, the
    share of toxic examples without any term, and how votes translate to
    probabilities."""

    index: BlockMaxIndex
    doc_ids: list
    terms: np.ndarray
    rarity: np.ndarray
    plain: float
    votes: np.ndarray
    shares: np.ndarray

    def nearest(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.index.nearest(terms, _weigh(terms, counts, self.rarity), NEIGHBOURS)

    def vote(self, found: np.ndarray, cosines: np.ndarray) -> float:
        """Share of toxic examples among the nearest, weighted by cosine."""
        return float((self.index.toxic[found] * cosines).sum() / cosines.sum()) if len(found) else self.plain

    def calibrated(self, vote: float) -> float:
        return float(np.interp(vote, self.votes, self.shares)) if len(self.votes) else vote


def rising_shares(votes: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression: the share of toxic examples for each vote, such
    that it never falls as the vote rises."""
    order = np.argsort(votes, kind="stable")
    pools: list[list[float]] = []
    for vote, label in zip(votes[order], toxic[order]):
        pools.append([float(label), 1.0, vote])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            label_sum, count, _ = pools.pop()
            last = pools[-1]
            last[2] = (last[2] * last[1] + vote * count) / (last[1] + count)
            last[0], last[1] = last[0] + label_sum, last[1] + count
    return np.array([p[2] for p in pools]), np.array([(p[0] + 0.5) / (p[1] + 1) for p in pools])


def _holders(sent: Broadcast):
    """How many texts hold each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, total = sent.value, 0
        counts = np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            total += batch.num_rows
            for texts in text_slices(batch.column("text")):
                counts[:-1] += np.bincount(term_counts(texts, terms)[1], minlength=len(terms))
        counts[-1] = total
        yield pa.RecordBatch.from_pydict({"term": np.arange(len(counts)), "n": counts})

    return run


def learn_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic", limit: int = EXAMPLES) -> ToxicityModel:
    """Index about ``limit`` labelled documents that aren't held out.

    Terms are the words that tell the labels apart; their document frequencies
    come from all ``documents``. Each example's vote without itself shows what
    share of such votes is toxic, which calibrates the scores.
    """
    rows = labelled_texts(documents, labels, label, limit).collect()
    toxic = np.array([r.label for r in rows], dtype=float)
    slices = list(text_slices(pa.array([r.text for r in rows], pa.string())))
    found = [(find_words(texts), texts.first) for texts in slices]
    words = np.concatenate([w.hash for w, _ in found] or [np.zeros(0, np.uint64)])
    example = np.concatenate([w.row + first for w, first in found] or [np.zeros(0, np.int64)])
    order = np.lexsort((words, example))
    words, example = words[order], example[order]
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (example[1:] != example[:-1])
    words, example = words[new], example[new]
    terms = choose_terms(words, example, toxic)
    sent = documents.sparkSession.sparkContext.broadcast(terms)
    counts = documents.select("text").mapInArrow(_holders(sent), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    frequency = np.zeros(len(terms) + 1)
    for row in counts.collect():
        frequency[row.term] = row.n
    rarity = np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1e-3
    parts = [term_counts(texts, terms) for texts in slices]
    owner = np.concatenate([p[0] + t.first for p, t in zip(parts, slices)] or [np.zeros(0, np.int64)])
    term, count = (np.concatenate([p[i] for p in parts] or [np.zeros(0, np.int64)]) for i in (1, 2))
    some = np.unique(owner)
    without = np.ones(len(toxic), bool)
    without[some] = False
    plain = float((toxic[without].sum() + 0.5) / (without.sum() + 1))
    place = np.searchsorted(some, owner)
    index = BlockMaxIndex.build(place, term, _weigh(term, count, rarity), toxic[some], len(terms))
    model = ToxicityModel(index, [rows[some[i]].doc_id for i in index.given], terms, rarity, plain, np.zeros(0), np.zeros(0))
    by_example = np.lexsort((index.postings,))
    number, at = index.postings[by_example], np.repeat(np.arange(len(terms)), np.diff(index.term_starts))[by_example]
    bounds = np.searchsorted(number, np.arange(len(some) + 1))
    votes = []
    for i in range(len(some)):
        own = slice(bounds[i], bounds[i + 1])
        found, cosines = index.nearest(at[own], index.weights[by_example[own]], NEIGHBOURS, i)
        votes.append(model.vote(found, cosines))
    if votes:
        model.votes, model.shares = rising_shares(np.array(votes), index.toxic)
    return model


def _scored(sent: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = sent.value, {}
        nothing = np.zeros(0, np.int64), np.zeros(0)
        for batch in batches:
            doc_ids = pa.array(model.doc_ids, batch.column("doc_id").type)
            for texts in text_slices(batch.column("text")):
                scores = np.full(len(texts), model.plain)
                nearest = [nothing] * len(texts)
                row, term, count = term_counts(texts, model.terms)
                first = np.flatnonzero(np.diff(row, prepend=-1))
                for low, high in zip(first, np.append(first[1:], len(row))):
                    key = (term[low:high].tobytes(), count[low:high].tobytes())
                    if key not in known:
                        if len(known) >= CACHED_VECTORS:
                            known.clear()
                        found = model.nearest(term[low:high], count[low:high])
                        known[key] = model.calibrated(model.vote(*found)), found
                    scores[row[low]], nearest[row[low]] = known[key]
                found, cosines = (np.concatenate(part) for part in zip(*nearest))
                labels = model.index.toxic[found].astype(np.int32)
                examples = pa.StructArray.from_arrays([doc_ids.take(pa.array(found)), pa.array(labels), pa.array(cosines)], ["doc_id", "toxic", "cosine"])
                bounds = np.cumsum([0, *(len(f) for f, _ in nearest)]).astype(np.int32)
                columns = {"doc_id": batch.column("doc_id").slice(texts.first, len(texts)), "score": scores}
                yield pa.RecordBatch.from_pydict(columns | {"nearest": pa.ListArray.from_arrays(bounds, examples)})

    return run


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``; ``score``, the probability from 0 to 1 that the text is
    toxic, from a vote of its nearest examples by exact TF-IDF cosine; and
    ``nearest``, the examples that voted, the nearest first, each with its
    ``doc_id``, its label ``toxic`` and its ``cosine``.

    A text without any of the model's terms, be it null or empty, gets the
    share of toxic examples among those without terms, and no examples.
    Repeated rows give repeated rows.
    """
    rows = documents.select("doc_id", "text")
    sent = documents.sparkSession.sparkContext.broadcast(model)
    doc_type = rows.schema["doc_id"].dataType.simpleString()
    nearest = f"array<struct<doc_id:{doc_type},toxic:int,cosine:double>>"
    return rows.mapInArrow(_scored(sent), f"doc_id {doc_type}, score double, nearest {nearest}")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of all ``documents``, learned from ``labels`` of those that
    aren't held out."""
    documents = read_columns(spark, data_dir, "documents")
    scored = score_toxicity(documents, learn_toxicity(documents, read_columns(spark, data_dir, "labels")))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted, "nearest")
