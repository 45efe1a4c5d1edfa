"""Cross-entropy difference: how much more a text resembles a target domain."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.frames import map_groups, read_columns, sorted_groups, staged
from tidemark.llm.text_arrays import Texts, find_words, mix, text_slices

BUCKET_BYTES = 16 << 20
PART_BYTES = 8 << 20  # texts that ask for counts together, each key once
PAIR_SHARE = 0.5
TEXT_START = np.uint64(1)

_ASKED = "bucket int, part long, keys binary, n binary"
_TOTALS = ("distinct_words", "background_words", "target_words")
_ANSWERED = f"bucket int, part long, background binary, target binary, {', '.join(f'{t} long' for t in _TOTALS)}"


def _keys(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each word's text, and the keys of the word before it (``TEXT_START`` at
    the start of a text), of the word, and of both. Those of words are odd,
    those of pairs even."""
    words = find_words(texts)
    word = words.hash | np.uint64(1)
    before = np.concatenate([[TEXT_START], word[:-1]])[: len(word)]
    before[words.bounds[:-1][np.diff(words.bounds) > 0]] = TEXT_START
    pair = mix(before * np.uint64(0x9E3779B97F4A7C15) + word) & ~np.uint64(1)
    return words.row, before, word, pair


def _distinct(before: np.ndarray, word: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, ...]:
    """All keys, sorted, the place of each word's and pair's, and the counts."""
    starts = before[before == TEXT_START]
    return np.unique(np.concatenate([word, pair, starts]), return_inverse=True, return_counts=True)


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers by planes: the first byte of all, then the second. The
    high bytes of small numbers are zeros side by side, which Spark's
    compression leaves out."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _unpacked(packed: bytes, dtype: type) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put a task's rows together by ``PART_BYTES`` of text. Where a part ends
    follows from the texts alone, not from how Arrow batches cut them, so two
    reads with other columns give the same parts."""
    waiting: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        ends = size + np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        first = 0
        while (last := int(np.searchsorted(ends, PART_BYTES))) < batch.num_rows:
            yield _joined([*waiting, batch.slice(first, last + 1 - first)])
            waiting, first = [], last + 1
            ends -= ends[last]
            ends[:first] = 0
        size = int(ends[-1]) if first < batch.num_rows else 0
        if first < batch.num_rows:
            waiting.append(batch.slice(first))
    if waiting:
        yield _joined(waiting)


def _joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(batches).combine_chunks().to_batches()[0]


def _part_keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All distinct keys of a part's texts, sorted, and their counts."""
    found = [_distinct(*_keys(texts)[1:]) for texts in text_slices(column)]
    keys, place = np.unique(np.concatenate([keys for keys, _, _ in found]), return_inverse=True)
    return keys, np.bincount(place, np.concatenate([n for _, _, n in found]), len(keys)).astype(np.int32)


def _part(number: int, keys: np.ndarray) -> int:
    """Names some texts of a task by their place and their words."""
    place = np.uint64((TaskContext.get().partitionId() << 32) + number)
    return int(mix(mix(np.array([place])) + keys.sum(dtype=np.uint64)).view(np.int64)[0])


def _asked(buckets: int, is_target: bool):
    """The words and pairs of some texts at a time, with their counts in these,
    dealt to ``buckets`` by ranges of their keys. Sorted keys are sent as the
    differences between them."""
    edges = np.arange(1, buckets, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // buckets)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, rows in enumerate(_parts(batches)):
            keys, n = _part_keys(rows.column("text"))
            bounds = np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])
            used = np.flatnonzero(np.diff(bounds))
            spans = [slice(bounds[b], bounds[b + 1]) for b in used]
            part = None if is_target else _part(number, keys)
            columns = {
                "bucket": pa.array(used, pa.int32()),
                "part": pa.array([part] * len(used), pa.int64()),
                "keys": pa.array([_packed(np.diff(keys[span], prepend=np.uint64(0))) for span in spans], pa.binary()),
                "n": pa.array([_packed(n[span]) for span in spans], pa.binary()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return run


def _answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts in the whole corpus and the target of all keys that were asked
    for, and with the first row of a bucket, how many words it has."""
    for table, bounds in sorted_groups(batches, "bucket"):
        for low, high in zip(bounds[:-1], bounds[1:]):
            rows = table.slice(low, high - low).combine_chunks()
            asked = [np.cumsum(_unpacked(k, np.uint64), dtype=np.uint64) for k in rows["keys"].to_pylist()]
            n = np.concatenate([_unpacked(k, np.int32) for k in rows["n"].to_pylist()])
            lengths = np.array([len(k) for k in asked])
            keys, which = np.unique(np.concatenate(asked), return_inverse=True)
            from_target = rows["part"].is_null().to_numpy()
            of_target = np.repeat(from_target, lengths)
            sums = [np.bincount(which[side], n[side], len(keys)).astype(np.int64) for side in (~of_target, of_target)]
            is_word = (keys & np.uint64(1) == 1) & (keys != TEXT_START)
            ends = np.cumsum(lengths)
            mine = np.flatnonzero(~from_target)
            found = [
                pa.array([_packed(s[which[ends[i] - lengths[i] : ends[i]]].astype(np.int32)) for i in mine], pa.binary()) for s in sums
            ]
            totals = np.zeros((3, len(mine)), np.int64)
            totals[:, :1] = np.array([is_word.sum(), *(s[is_word].sum() for s in sums)])[:, None]
            keyed = [rows[name].combine_chunks().take(pa.array(mine)) for name in ("bucket", "part")]
            yield pa.RecordBatch.from_arrays([*keyed, *found, *map(pa.array, totals)], ["bucket", "part", "background", "target", *_TOTALS])


def corpus_counts(documents: DataFrame, target: DataFrame) -> DataFrame:
    """For all parts of ``documents``, how often each of their words and pairs
    of words occurs in all documents and in the target texts.

    A part asks for each of its keys once, however often it holds it, so a very
    common word is no burden to the task that counts it.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    asked = [texts.select("text").mapInArrow(_asked(buckets, side), _ASKED) for texts, side in ((documents, False), (target, True))]
    return staged(map_groups(asked[0].union(asked[1]), "bucket", _answered, _ANSWERED), "counts")


def _in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for number, rows in enumerate(_parts(batches)):
        part = np.full(rows.num_rows, _part(number, _part_keys(rows.column("text"))[0]))
        yield pa.RecordBatch.from_arrays([pa.array(part), *rows.columns], ["part", "doc_id", "text"])


def word_losses(pair: np.ndarray, before: np.ndarray, word: np.ndarray, total: int, distinct: int) -> np.ndarray:
    """Losses of words after words, from the counts of the pair, of the word
    before and of the word: a mix of the counts of pairs and those of single
    words, each smoothed by one."""
    alone = (word + 1) / (total + distinct)
    return -np.log(PAIR_SHARE * pair / np.maximum(before, pair + 1) + (1 - PAIR_SHARE) * alone)


def _scored(distinct: int, totals: tuple[int, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in sorted_groups(batches, "part"):
            for low, high in zip(bounds[:-1], bounds[1:]):
                rows = table.slice(low, high - low)
                is_text = rows["bucket"].is_null()
                answers = rows.filter(pa.array(~is_text.to_numpy())).sort_by("bucket")
                rows = rows.filter(is_text).combine_chunks()
                text, ids = rows["text"].combine_chunks(), rows["doc_id"].combine_chunks()
                keys, _ = _part_keys(text)
                none = [np.zeros(0, np.int32)]
                counts = [np.concatenate(none + [_unpacked(c, np.int32) for c in answers[side].to_pylist()]) for side in ("target", "background")]
                if len(counts[0]) != len(keys):
                    raise RuntimeError("the documents changed between two reads; store them first")
                for texts in text_slices(text):
                    row, before, word, pair = _keys(texts)
                    of_pair, of_before, of_word = (np.searchsorted(keys, some) for some in (pair, before, word))
                    n_words = np.bincount(row, minlength=len(texts))
                    means = [
                        np.bincount(row, word_losses(c[of_pair], c[of_before], c[of_word], total, distinct), len(texts)) / np.maximum(n_words, 1)
                        for c, total in zip(counts, totals)
                    ]
                    columns = {"doc_id": ids.slice(texts.first, len(texts)), "n_words": n_words}
                    columns |= {"target_loss": means[0], "background_loss": means[1], "score": means[1] - means[0]}
                    yield pa.RecordBatch.from_pydict(columns)

    return run


def score_by_domain(documents: DataFrame, target: DataFrame) -> DataFrame:
    """Score every text by the difference of two language models' losses.

    ``documents`` has ``doc_id`` and ``text``, ``target`` has ``text``. One
    model learns from all documents, one from the target texts; they share the
    words, the order and the smoothing. Returns ``doc_id``, ``n_words``,
    the mean loss per word under each model (``target_loss``,
    ``background_loss``) and ``score``, by how much the target model's is
    smaller: the higher, the more a text resembles the target.

    Both models count every word and every pair of words. No task holds a whole
    model: the texts, some at a time, are joined to the counts of their own
    words and pairs. ``documents`` are read twice and must come in the same
    order, as stored tables do; if they don't, the job fails.

    Null and empty texts have no words, losses of 0 and a score of 0. Without
    target texts all words are equally likely to the target model. Repeated
    rows give repeated rows.
    """
    rows = documents.select("doc_id", "text")
    counts = corpus_counts(rows, target)
    distinct, background, of_target = (int(n or 0) for n in counts.agg(*(F.sum(t) for t in _TOTALS)).first())
    doc_type = rows.schema["doc_id"].dataType.simpleString()
    parts = rows.mapInArrow(_in_parts, f"part long, doc_id {doc_type}, text string")
    both = parts.unionByName(counts.drop(*_TOTALS), allowMissingColumns=True)
    numbers = "n_words long, target_loss double, background_loss double, score double"
    return map_groups(both, "part", _scored(distinct, (of_target, background)), f"doc_id {doc_type}, {numbers}")


def document_domain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each of the ``documents`` resembles those labelled as good."""
    documents = read_columns(spark, data_dir, "documents")
    good = read_columns(spark, data_dir, "labels").filter("quality = 1").select("doc_id").distinct().hint("merge")
    return score_by_domain(documents, documents.select("doc_id", "text").join(good, "doc_id", "left_semi"))
