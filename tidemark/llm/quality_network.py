"""Text quality from raw bytes: a small convolutional network."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.frames import held_out, labelled_texts, read_columns
from tidemark.llm.text_arrays import Texts, text_slices

TRAINING_TEXTS = 3000
FILTERS = 16
WIDTH = 8
CHUNK_BYTES = 448  # a chunk also reads the first WIDTH - 1 bytes of the next one
CHUNKS_AT_ONCE = 512  # bounds the memory for responses, whatever the length of a text
EPOCHS = 6
BATCH = 64
SLICE_BYTES = 1 << 19


@dataclass
class QualityNetwork:
    """``filters[j, b]``: what byte b at place j of a window adds to each
    filter; ``weights`` of the pooled filters and ``bias`` of the result."""

    filters: np.ndarray
    weights: np.ndarray
    bias: float

    def responses(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Response of every filter to the windows that start at ``at``."""
        total = self.filters[0].take(data[at], axis=0)
        for place in range(1, WIDTH):
            total += self.filters[place].take(data[at + place], axis=0)
        return total

    def probabilities(self, texts: Texts) -> np.ndarray:
        """One probability per text: filters run over all its chunks; each takes
        its maximum in a chunk, and the maximum and the mean over chunks are
        combined. A text shorter than a window is filled up with zeros."""
        sizes = np.maximum(np.diff(texts.bounds), WIDTH)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        data = np.zeros(bounds[-1], np.uint8)
        row = np.repeat(np.arange(len(texts)), np.diff(texts.bounds))
        data[np.arange(len(texts.data)) + (bounds[:-1] - texts.bounds[:-1])[row]] = texts.data
        windows = sizes - WIDTH + 1
        first = np.concatenate([[0], np.cumsum(windows)])
        inside = np.arange(first[-1]) - np.repeat(first[:-1], windows)
        at = inside + np.repeat(bounds[:-1], windows)
        chunks = np.flatnonzero(inside % CHUNK_BYTES == 0)
        pooled = []
        ends = np.append(chunks, len(at))
        for first_chunk in range(0, len(chunks), CHUNKS_AT_ONCE):
            some = ends[first_chunk : first_chunk + CHUNKS_AT_ONCE + 1]
            responses = self.responses(data, at[some[0] : some[-1]])
            pooled.append(np.maximum.reduceat(responses, some[:-1] - some[0], axis=0))
        pooled = np.tanh(np.concatenate(pooled))
        starts = np.searchsorted(chunks, first[:-1])
        counts = np.diff(np.append(starts, len(chunks)))[:, None]
        document = np.hstack([np.maximum.reduceat(pooled, starts, axis=0), np.add.reduceat(pooled, starts, axis=0) / counts])
        return 1 / (1 + np.exp(-(document @ self.weights + self.bias)))


def _chunks(text: str) -> tuple[np.ndarray, np.ndarray]:
    """All chunks of a text, filled up with zeros, and how many windows start
    in each."""
    data = np.frombuffer(text.encode(), np.uint8)
    windows = max(1, len(data) - WIDTH + 1)
    starts = np.arange(0, windows, CHUNK_BYTES)
    data = np.pad(data, (0, starts[-1] + CHUNK_BYTES + WIDTH - 1 - len(data)))
    return data[starts[:, None] + np.arange(CHUNK_BYTES + WIDTH - 1)], np.minimum(windows - starts, CHUNK_BYTES)


def _strongest(network: QualityNetwork, data: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each chunk and filter, the window of the largest response and that
    response."""
    best, top = [], []
    at = np.arange(CHUNK_BYTES)
    for first in range(0, len(data), CHUNKS_AT_ONCE):
        some = data[first : first + CHUNKS_AT_ONCE]
        places = np.arange(len(some))[:, None] * data.shape[1] + at
        responses = network.responses(some.ravel(), places.ravel()).reshape(len(some), len(at), FILTERS)
        responses[at >= windows[first : first + CHUNKS_AT_ONCE, None]] = -np.inf
        best.append(responses.argmax(axis=1))
        top.append(np.take_along_axis(responses, best[-1][:, None, :], 1)[:, 0])
    return np.concatenate(best), np.concatenate(top)


def train(texts: list[str], labels: list[int], seed: int = 2) -> QualityNetwork:
    """Learn filters and weights by stochastic gradient descent (Adam), from all
    chunks of every text."""
    rng = np.random.default_rng(seed)
    share = min(0.99, max(0.01, float(np.mean(labels)) if labels else 0.5))
    filters = rng.normal(0, 0.15, (WIDTH, 256, FILTERS)).astype(np.float32)
    network = QualityNetwork(filters, np.zeros(2 * FILTERS, np.float32), float(np.log(share / (1 - share))))
    if len(set(labels)) < 2:
        return network
    network.weights[:] = rng.normal(0, 0.3, 2 * FILTERS)
    truth = np.array(labels, np.float32)
    parameters = [network.filters, network.weights]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    chunks = [_chunks(text) for text in texts]
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(texts))
        for batch in np.split(order, range(BATCH, len(order), BATCH)):
            data, windows = (np.concatenate([chunks[i][part] for i in batch]) for part in (0, 1))
            counts = np.array([len(chunks[i][1]) for i in batch])
            starts = np.cumsum(counts) - counts
            lines = np.arange(len(data))
            best, responses = _strongest(network, data, windows)
            pooled = np.tanh(responses)
            owner = np.repeat(np.arange(len(batch)), counts)
            top = np.maximum.reduceat(pooled, starts, axis=0)
            document = np.hstack([top, np.add.reduceat(pooled, starts, axis=0) / counts[:, None]])
            error = 1 / (1 + np.exp(-(document @ network.weights + network.bias))) - truth[batch]
            back = error[:, None] * network.weights / len(batch)
            to_chunks = back[owner, :FILTERS] * (pooled == top[owner]) + back[owner, FILTERS:] / counts[owner, None]
            to_chunks *= 1 - pooled**2
            slope = np.zeros_like(filters)
            for place in range(WIDTH):
                seen = data[lines[:, None], best + place]
                np.add.at(slope[place], (seen, np.arange(FILTERS)), to_chunks)
            network.bias -= 0.05 * float(error.mean())
            step += 1
            for parameter, (mean, square), gradient in zip(parameters, moments, (slope, document.T @ error / len(batch))):
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient**2 - square)
                parameter -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return network


def _scored(network: QualityNetwork):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text"), SLICE_BYTES):
                ids = batch.column("doc_id").slice(texts.first, len(texts))
                yield pa.RecordBatch.from_pydict({"doc_id": ids, "score": network.probabilities(texts).astype(np.float64)})

    return run


def learn_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", limit: int = TRAINING_TEXTS) -> QualityNetwork:
    """Train on about ``limit`` labelled documents that aren't held out."""
    rows = labelled_texts(documents, labels, label, limit).collect()
    return train([r.text or "" for r in rows], [r.label for r in rows])


def score_quality(documents: DataFrame, network: QualityNetwork) -> DataFrame:
    """``doc_id`` and ``score``, the probability from 0 to 1 that the text is
    good. The network reads every byte of it. Null texts count as empty, and
    empty ones get a score too. Repeated rows give repeated rows."""
    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(_scored(network), rows.select("doc_id").withColumn("score", F.lit(0.0)).schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of all ``documents``, learned from ``labels`` of those that
    aren't held out."""
    documents = read_columns(spark, data_dir, "documents")
    scored = score_quality(documents, learn_quality(documents, read_columns(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
