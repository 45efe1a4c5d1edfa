"""Words and windows of many texts at once, as numpy arrays.

Spark hands tasks their texts as Arrow columns. The functions here read such a
column's UTF-8 bytes in place and find every word and its hash with a few
array operations, so no Python code runs per word. A slice of texts is bounded
in bytes (a longer text makes a slice of its own), which bounds the memory of
a task whatever the size of an Arrow batch.

Hashes of byte ranges come from prefix sums of a polynomial modulo 2**64 with
an odd, hence invertible, base: a range's hash is independent of its place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _word_bytes() -> np.ndarray:
    """Folding table: A-Z to a-z, other ASCII but letters and digits to 0."""
    table = np.arange(256, dtype=np.uint8)
    keep = np.zeros(256, dtype=bool)
    keep[ord("0") : ord("9") + 1] = keep[ord("a") : ord("z") + 1] = keep[128:] = True
    table[ord("A") : ord("Z") + 1] += 32
    keep[ord("A") : ord("Z") + 1] = True
    table[~keep] = 0
    return table


WORD_BYTES = _word_bytes()


@dataclass
class Texts:
    """Some consecutive rows of a text column: ``data[bounds[i]:bounds[i+1]]``
    holds the bytes of row ``first + i``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """The words of some texts: byte range and hash of each, and per text the
    range of its words."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_slices(column: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a text column into runs of rows of at most ``max_bytes`` (or one
    longer row). Null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Texts(first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits of the result."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class RangeHash:
    """Hashes of any byte ranges of one array."""

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(data) >= len(RangeHash._powers):
            length = max(len(data) + 1, SLICE_BYTES + 1)
            for name, base in (("_powers", _BASE), ("_inverses", _BASE_INVERSE)):
                steps = np.full(length, base, np.uint64)
                steps[0] = 1
                setattr(RangeHash, name, np.multiply.accumulate(steps))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * RangeHash._powers[: len(data)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * RangeHash._inverses[start])


def find_words(texts: Texts, table: np.ndarray = WORD_BYTES) -> Words:
    """All words: longest runs of bytes that ``table`` doesn't map to 0, hashed
    as the table folds them."""
    folded = table[texts.data]
    inside = np.zeros(len(folded) + 2, dtype=bool)
    inside[1:-1] = folded != 0
    opens = inside[1:] & ~inside[:-1]
    closes = inside[:-1] & ~inside[1:]
    # A word that reaches the end of its text ends there, though the next text goes on.
    seams = texts.bounds[1:-1]
    seams = seams[inside[seams] & inside[seams + 1]]
    opens[seams] = closes[seams] = True
    start, end = np.flatnonzero(opens), np.flatnonzero(closes)
    return Words(start, end, RangeHash(folded).of(start, end), np.searchsorted(start, texts.bounds))


def hash_runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``length`` words within a text, and for each text
    the range of its runs. A text of fewer words, but not none, has one run:
    all its words."""
    counts = np.diff(words.bounds)
    runs = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    first = np.repeat(words.bounds[:-1] - bounds[:-1], runs) + np.arange(bounds[-1])
    last = np.repeat(words.bounds[1:], runs)
    padded = np.append(words.hash, np.uint64(0))
    total = np.zeros(len(first), np.uint64)
    for step in range(length):
        place = first + step
        total = total * np.uint64(_BASE) + padded[np.where(place < last, place, len(words.hash))]
    return mix(total), bounds
