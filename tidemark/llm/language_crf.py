"""Language identification word by word: a linear-chain conditional random field."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.frames import bounded_sample, held_out, read_columns
from tidemark.llm.text_arrays import RangeHash, Texts, Words, find_words, text_slices

TRAINING_TEXTS = 3000
SEQUENCE_WORDS = 48
SLICE_BYTES = 1 << 19  # of text whose features a task holds at once
WEIGHTS = 1 << 17
STEPS = 40
NO_LANGUAGE = "und"
NAMES = ("lang_pred", "score", "spans")
SPANS = "array<struct<start:int,end:int,language:string>>"


def _letter_bytes() -> np.ndarray:
    """Folding table: letters only, A-Z lower-cased; bytes of other characters
    than ASCII stay."""
    table = np.zeros(256, np.uint8)
    for low, high, shift in ((ord("A"), ord("Z"), 32), (ord("a"), ord("z"), 0), (128, 255, 0)):
        table[low : high + 1] = np.arange(low, high + 1) + shift
    return table


LETTERS = _letter_bytes()


def letter_words(texts: Texts) -> tuple[np.ndarray, Words]:
    """Folded bytes and words of letters. The second byte of an accented Latin
    capital becomes that of the small letter. Runs of other characters than
    ASCII are words only if they hold a letter: emoji, dashes and digits of
    other scripts aren't."""
    data = texts.data.copy()
    capital = (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)
    data[1:][capital] += 0x20
    folded, words = LETTERS[data], find_words(Texts(texts.first, data, texts.bounds), LETTERS)
    latin = np.concatenate([[0], np.cumsum((folded > 0) & (folded < 128))])
    foreign = np.flatnonzero(latin[words.end] == latin[words.start])
    _, first, which = np.unique(words.hash[foreign], return_index=True, return_inverse=True)
    spans = zip(words.start[foreign[first]], words.end[foreign[first]])
    lettered = np.array([any(map(str.isalpha, texts.data[a:b].tobytes().decode())) for a, b in spans], bool)
    keep = np.ones(len(words.start), bool)
    keep[foreign] = lettered[which]
    bounds = np.concatenate([[0], np.cumsum(keep)])[words.bounds]
    return folded, Words(words.start[keep], words.end[keep], words.hash[keep], bounds)


def word_features(folded: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Places in the weight table and the words they belong to: the word itself
    (lexicon), its first and last two to four bytes (affixes), and its runs of
    three bytes (n-grams)."""
    hashes = RangeHash(folded)
    start, end = words.start, words.end
    places, owners = [words.hash], [np.arange(len(start))]
    for kind, size in enumerate((2, 3, 4)):
        some = np.flatnonzero(end - start >= size)
        places += [hashes.of(start[some], start[some] + size) + np.uint64(1 + kind), hashes.of(end[some] - size, end[some]) + np.uint64(11 + kind)]
        owners += [some, some]
    counts = np.maximum(end - start - 2, 0)
    owner = np.repeat(np.arange(len(start)), counts)
    at = np.arange(len(owner)) + np.repeat(start - np.cumsum(counts) + counts, counts)
    places.append(hashes.of(at, at + 3) + np.uint64(21))
    owners.append(owner)
    return (np.concatenate(places) % np.uint64(WEIGHTS)).astype(np.int64), np.concatenate(owners)


def _sum_rows(values: np.ndarray, to: np.ndarray, size: int) -> np.ndarray:
    return np.stack([np.bincount(to, values[:, i], size) for i in range(values.shape[1])], axis=1)


@dataclass
class LanguageModel:
    """Weights per feature and language, and the log weights of passing from
    the language of one word to that of the next."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def word_scores(self, folded: np.ndarray, words: Words) -> np.ndarray:
        """Scores of every word in each language. Equal words are scored once."""
        _, first, which = np.unique(words.hash, return_index=True, return_inverse=True)
        distinct = Words(words.start[first], words.end[first], words.hash[first], np.array([0, len(first)]))
        places, owners = word_features(folded, distinct)
        return _sum_rows(self.weights[places], owners, len(first))[which]


def chain_sums(scores: np.ndarray, transitions: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward sums of each word and language, each word's in a
    scale of its own. Their product is proportional to the probability that the
    word has that language, given all words of its text.

    ``scores`` holds the words of many texts one after another, and ``opens``
    marks the first of each. Forward and backward sums run over equal lanes cut
    from this sequence, all lanes at once. A first run carries, per lane, the
    sums from each possible language before it; these give every lane its true
    start, wherever texts begin and end, so a very long text is no slower.
    """
    words, languages = scores.shape
    if not words:
        return scores, scores
    steps = int(np.ceil(np.sqrt(words)))
    lanes = -(-words // steps)
    weights = np.exp(scores - scores.max(axis=1, keepdims=True))
    weights = np.concatenate([weights, np.ones((lanes * steps - words, languages))]).reshape(lanes, steps, languages)
    fresh = np.concatenate([opens, np.ones(lanes * steps - words, bool)]).reshape(lanes, steps)
    passing = np.exp(transitions - transitions.max())

    def sweep(weights: np.ndarray, fresh: np.ndarray, passing: np.ndarray, before: bool) -> np.ndarray:
        """Sums over all earlier words, with (forward) or without (backward,
        ``before``) the word itself."""

        def run(state: np.ndarray, keep: np.ndarray | None) -> np.ndarray:
            for step in range(steps):
                moved = state @ passing
                moved[fresh[:, step]] = 1.0
                weighed = moved * (weights[:, step, None, :] if state.ndim == 3 else weights[:, step])
                if keep is not None:
                    keep[:, step] = moved if before else weighed
                state = weighed / weighed.sum(axis=-1, keepdims=True) if state.ndim == 2 else weighed / weighed.sum(axis=(1, 2), keepdims=True)
            return state

        whole = run(np.tile(np.eye(languages), (lanes, 1, 1)), None)
        starts = np.ones((lanes, languages))
        for lane in range(1, lanes):
            start = starts[lane - 1] @ whole[lane - 1]
            starts[lane] = start / start.sum()
        kept = np.empty_like(weights)
        run(starts, kept)
        return kept

    forward = sweep(weights, fresh, passing, False)
    ends = np.concatenate([fresh.ravel()[1:], [True]])[::-1].reshape(lanes, steps)
    turned = weights.reshape(-1, languages)[::-1].reshape(lanes, steps, languages)
    backward = sweep(turned, ends, passing.T, True).reshape(-1, languages)[::-1]
    return forward.reshape(-1, languages)[:words], backward[:words]


def marginals(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    both = forward * backward
    return both / both.sum(axis=1, keepdims=True)


def train(texts: list[str], labels: list[str], seed: int = 3) -> LanguageModel:
    """Fit the field to texts of known language by gradient ascent.

    A training sequence joins two passages of up to half of
    ``SEQUENCE_WORDS`` words from different texts, so that transitions between
    languages are learned too.
    """
    languages = sorted(set(labels))
    model = LanguageModel(languages, np.zeros((WEIGHTS, len(languages))), np.eye(len(languages)))
    if len(languages) < 2:
        return model
    rng = np.random.default_rng(seed)
    passages = []
    for text in texts:
        words = text.split()
        at = rng.integers(0, max(1, len(words) - SEQUENCE_WORDS // 2 + 1))
        passages.append(" ".join(words[at : at + SEQUENCE_WORDS // 2]))
    order = rng.permutation(len(texts))
    column = pa.array([passages[i] for i in order])
    parts = next(text_slices(column, 1 << 30))
    folded, words = letter_words(parts)
    truth = np.array([languages.index(labels[order[i]]) for i in words.row], dtype=np.int64)
    opens = np.zeros(len(words.start), bool)
    opens[words.bounds[:-1:2][words.bounds[:-1:2] < len(opens)]] = True
    places, owners = word_features(folded, words)
    joined = np.flatnonzero(~opens[1:])
    expected = np.eye(len(languages))[truth]
    seen = np.zeros((len(languages), len(languages)))
    np.add.at(seen, (truth[joined], truth[joined + 1]), 1)
    squares, passing_squares = np.full_like(model.weights, 1e-8), np.full_like(seen, 1e-8)
    for _ in range(STEPS):
        scores = _sum_rows(model.weights[places], owners, len(truth))
        forward, backward = chain_sums(scores, model.transitions, opens)
        found = marginals(forward, backward)
        slope = _sum_rows((expected - found)[owners], places, WEIGHTS) / len(truth) - 1e-7 * model.weights
        passing = np.exp(model.transitions)
        onward = np.exp(scores - scores.max(axis=1, keepdims=True)) * backward
        pairs = forward[joined, :, None] * passing * onward[joined + 1, None, :]
        pairs = pairs / pairs.sum(axis=(1, 2), keepdims=True)
        passing_slope = (seen - pairs.sum(axis=0)) / len(truth)
        squares += slope**2
        passing_squares += passing_slope**2
        model.weights += 0.3 * slope / np.sqrt(squares)
        model.transitions += 0.3 * passing_slope / np.sqrt(passing_squares)
    return model


def language_spans(words: Words, labels: np.ndarray, text_starts: np.ndarray, languages: np.ndarray) -> pa.ListArray:
    """Per text the runs of words with one label, from the first byte of the
    first word to the end of the last."""
    row = words.row
    opens = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(labels, prepend=-1) != 0))
    closes = np.append(opens[1:], len(row))[: len(opens)] - 1
    start, end = (at - text_starts[row[opens]] for at in (words.start[opens], words.end[closes]))
    columns = [pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)), pa.array(languages[labels[opens]], pa.string())]
    bounds = np.searchsorted(opens, words.bounds).astype(np.int32)
    return pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(columns, ["start", "end", "language"]))


def _identified(model: LanguageModel, names: tuple[str, str, str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = np.array([*model.languages, NO_LANGUAGE], dtype=object)
        for batch in batches:
            for texts in text_slices(batch.column("text"), SLICE_BYTES):
                folded, words = letter_words(texts)
                opens = np.zeros(len(words.start), bool)
                counts = np.diff(words.bounds)
                opens[words.bounds[:-1][counts > 0]] = True
                found = marginals(*chain_sums(model.word_scores(folded, words), model.transitions, opens))
                shares = _sum_rows(found, words.row, len(texts)) / np.maximum(counts, 1)[:, None]
                best = np.where(counts > 0, shares.argmax(axis=1), len(model.languages))
                columns = dict(zip(batch.schema.names, batch.slice(texts.first, len(texts)).columns))
                columns |= {names[0]: pa.array(languages[best], pa.string()), names[1]: np.minimum(shares.max(axis=1), 1.0)}
                columns[names[2]] = language_spans(words, found.argmax(axis=1), texts.bounds, languages)
                yield pa.RecordBatch.from_pydict(columns)

    return run


def learn_languages(documents: DataFrame, limit: int = TRAINING_TEXTS) -> LanguageModel:
    """Train on about ``limit`` of the documents with a known ``lang`` that
    aren't held out. Without any, the model knows no language."""
    known = documents.select("doc_id", "text", "lang").filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    rows = bounded_sample(known.filter(~held_out()), "doc_id", limit).select("text", "lang").collect()
    return train([r.text for r in rows], [r.lang for r in rows])


def identify_languages(
    documents: DataFrame, model: LanguageModel, names: tuple[str, str, str] = NAMES
) -> DataFrame:
    """Label every word of every text with a language, and the text with the
    one that most of its words have.

    Returns the columns of ``documents`` (``text`` among them), and under
    ``names`` the language; its score, the expected share of that language in
    the words, from 0 to 1; and the labels of the words, as spans of
    neighbours with one language: ``start`` and ``end`` (bytes of the UTF-8
    text) and ``language``. Columns that had these names are replaced.

    A word's label depends on its letters and on all other words of its text,
    so passages in other languages are told apart. A text that is null or has
    no letter gets ``und``, 0 and no spans, as does every text if the model
    knows no language. Repeated rows give repeated rows.
    """
    unknown = documents.withColumns(dict(zip(names, (F.lit(NO_LANGUAGE), F.lit(0.0), F.array().cast(SPANS)))))
    return documents.mapInArrow(_identified(model, names), unknown.schema) if model.languages else unknown


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of all ``documents``, learned from those that
    aren't held out."""
    documents = read_columns(spark, data_dir, "documents")
    found = identify_languages(documents.select("doc_id", "text"), learn_languages(documents))
    return found.select("doc_id", held_out().alias("held_out"), *NAMES)
