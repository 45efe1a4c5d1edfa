"""SentencePiece BPE encoding by backtracking, and decoding."""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.frames import read_columns

SPACE = "▁"
CACHED_WORDS = 600_000


class PieceModel:
    """The pieces of a SentencePiece BPE model, and encoding and decoding by
    them.

    Merging always joins the adjacent pieces whose union ranks best, so its
    result is the one split in which every two neighbours would stay apart if
    merged alone. ``_encode_part`` finds it from left to right: it takes the
    longest piece at each place (from an Aho-Corasick automaton), falls back to
    shorter ones where a piece doesn't go with the one before, and marks places
    from which no split works in a bit field, so none is tried twice.

    No piece continues from a word into the space after it, so words are
    encoded by themselves, and frequent ones only once. Nothing merges across
    two characters that no piece has side by side either, so a new word is cut
    there, and its parts are looked up before they are encoded.
    """

    def __init__(self, serialized: bytes, cached_words: int = CACHED_WORDS):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto.FromString(serialized)
        rules, kind = model.normalizer_spec, model.trainer_spec
        if kind.model_type != 2 or not kind.byte_fallback or rules.remove_extra_whitespaces or rules.precompiled_charsmap:
            raise ValueError("only BPE models with byte fallback that keep texts as they are can be used")
        self.end_id = kind.eos_id
        self.cached_words = cached_words
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == 6}
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == 1}
        self.scores = {p.piece: p.score for p in model.pieces if p.type == 1}
        self.dummy = SPACE if rules.add_dummy_prefix else ""
        spaces = {p for p in self.ids if len(p) > 1 and not p.strip(SPACE)}
        others = {p for p in self.ids if len(p) > 1} - spaces
        if any(SPACE in p.lstrip(SPACE) or p.startswith(SPACE * 2) for p in others):
            raise ValueError("a piece spans the start of a word")
        if max((self.scores[p] for p in spaces), default=-1e30) >= min(self.scores[p] for p in others):
            raise ValueError("spaces merge before words do")
        self._apart: dict[tuple[str, str], bool] = {}
        self._words: dict[str, tuple[int, ...]] = {}
        self._parts: dict[str, list[str]] = {}
        self._neighbours = {p[i : i + 2] for p in self.ids for i in range(len(p) - 1)}
        whole = {p for p in self.ids if len(p) == 1 or (p.strip(SPACE) and self.merge(p) == [p])}
        self._shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in whole), None) for p in whole}
        self._matcher = ahocorasick.Automaton()  # of reversed pieces: it finds the longest that starts at a place
        for piece in whole:
            self._matcher.add_word(piece[::-1], piece)
        self._matcher.make_automaton()
        self._texts = [p.piece if p.type == 1 else "" for p in model.pieces]
        for value, i in self.bytes.items():
            self._texts[i] = bytes([value]).decode("utf-8", "surrogateescape")
        inner = {c for p in self.ids if len(p) > 1 for c in p}
        alone = "".join(c for c in "\n\t\r" if c not in inner)
        self._split = re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+|[{alone}]+" if alone else f"{SPACE}*[^{SPACE}]+|{SPACE}+")

    def merge(self, text: str) -> list[str]:
        """Pieces by merging: the best pair first, of equal ones the leftmost."""
        parts: list[str | None] = list(text)
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        queue: list[tuple[float, int, int, str]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(parts) and (score := self.scores.get(joined := parts[left] + parts[right])) is not None:
                heapq.heappush(queue, (-score, left, right, joined))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while queue:
            _, left, right, joined = heapq.heappop(queue)
            if parts[left] is None or parts[right] is None or parts[left] + parts[right] != joined or after[left] != right:
                continue
            parts[left], parts[right] = joined, None
            after[left] = after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [p for p in parts if p is not None]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the two pieces' text gives the two pieces again."""
        known = self._apart.get((left, right))
        if known is None:
            if len(self._apart) >= self.cached_words:
                self._apart.clear()
            known = self._apart[left, right] = self.merge(left + right) == [left, right]
        return known

    def _pieces(self, word: str) -> list[str]:
        """Pieces of a word, from those of its parts."""
        pieces: list[str] = []
        start = 0
        for end in range(1, len(word) + 1):
            if end < len(word) and word[end - 1 : end + 1] in self._neighbours:
                continue
            part = word[start:end]
            found = self._parts.get(part)
            if found is None:
                if len(self._parts) >= self.cached_words:
                    self._parts.clear()
                found = self._encode_part(part)
                if len(part) <= 64:
                    self._parts[part] = found
            pieces += found
            start = end
        return pieces

    def _encode_part(self, word: str) -> list[str]:
        """Pieces of a text; characters that no piece has stay as they are."""
        if word in self._shorter or len(word) == 1:
            return [word]
        size = len(word)
        longest: list[str | None] = [None] * size
        for last, piece in self._matcher.iter(word[::-1]):
            if longest[size - 1 - last] is None:
                longest[size - 1 - last] = piece
        failed, place = 0, 0
        pieces: list[str] = []
        piece = longest[0] or word[0]
        while True:
            while piece and (failed >> (place + len(piece)) & 1 or (pieces and not self._stay_apart(pieces[-1], piece))):
                piece = self._shorter.get(piece)
            if piece:
                pieces.append(piece)
                place += len(piece)
                if place == size:
                    return pieces
                piece = longest[place] or word[place]
            else:
                failed |= 1 << place
                piece = pieces.pop()
                place -= len(piece)
                piece = self._shorter.get(piece)

    def _word_ids(self, word: str) -> tuple[int, ...]:
        """Ids of a word with the spaces before it. Spaces that the word leaves
        over merge last of all."""
        spaces = len(word) - len(word.lstrip(SPACE))
        pieces = self._pieces(word[max(0, spaces - 1) :]) if spaces < len(word) else []
        if spaces and pieces and pieces[0] != SPACE:
            spaces -= 1
        elif pieces and pieces[0] == SPACE:
            pieces = pieces[1:]
        ids: list[int] = []
        for piece in [*self.merge(SPACE * spaces), *pieces] if spaces else pieces:
            number = self.ids.get(piece)
            ids += [number] if number is not None else [self.bytes[b] for b in piece.encode()]
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        """Ids of a text, without an end id."""
        known, ids = self._words, []
        for word in self._split.findall(self.dummy + text.replace(" ", SPACE)) if text else ():
            found = known.get(word)
            if found is None:
                if len(known) >= self.cached_words:
                    known.clear()
                found = self._word_ids(word)
                if len(word) <= 64:
                    known[word] = found
            ids += found
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of ids; ids of bytes join into characters, and control ids
        such as the end have no text."""
        text = "".join(map(self._texts.__getitem__, ids))
        if not text.isprintable():  # bytes beyond ASCII stand as lone surrogates
            text = text.encode("utf-8", "surrogateescape").decode("utf-8", "replace")
        return text[len(self.dummy) if text.startswith(self.dummy) else 0 :].replace(SPACE, " ")


@lru_cache(maxsize=1)
def piece_model(serialized: bytes, cached_words: int = CACHED_WORDS) -> PieceModel:
    """The model, loaded once in each Python worker, so that its tasks share
    the words seen before."""
    return PieceModel(serialized, cached_words)


def model_bytes(path: str | None = None) -> bytes:
    """The model file at ``path``, by default the one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def _encoded(model: bytes, keys: list[str], full: bool, cached_words: int = CACHED_WORDS):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = piece_model(model, cached_words)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = batch.slice(first, 500)
                tokens, decoded, digests = [], [], []
                for text in rows.column("text"):
                    ids = tokenizer.encode(text.as_py() or "")
                    ids.append(tokenizer.end_id)
                    back = tokenizer.decode(ids)
                    if full:
                        tokens.append(ids), decoded.append(back)
                    else:
                        named = hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
                        tokens.append(len(ids)), decoded.append(hashlib.sha256(back.encode()).hexdigest()), digests.append(named)
                columns = {k: rows.column(k) for k in keys}
                if full:
                    columns |= {"token_ids": pa.array(tokens, pa.list_(pa.int32())), "decoded": pa.array(decoded, pa.string())}
                else:
                    columns |= {"n_tokens": pa.array(tokens, pa.int64()), "ids_sha256": digests, "decoded_sha256": decoded}
                yield pa.RecordBatch.from_pydict(columns)

    return run


def encode_texts(documents: DataFrame, model: bytes, cached_words: int = CACHED_WORDS) -> DataFrame:
    """Tokenise every text with a SentencePiece BPE model, and decode it again.

    Returns ``doc_id``, ``token_ids`` (ending in the end id) and ``decoded``,
    which equals the text, but for U+2581, which comes back as a space. A null
    or empty text has the end id alone. Repeated rows give repeated rows.
    Every Python worker keeps the pieces of up to ``cached_words`` words, about
    0.6 KB each, until Spark ends it.
    """
    rows = documents.select("doc_id", "text")
    schema = rows.select("doc_id").withColumns({"token_ids": F.array().cast("array<int>"), "decoded": F.lit("")}).schema
    return rows.mapInArrow(_encoded(model, ["doc_id"], True, cached_words), schema)


def token_digests(documents: DataFrame, model: bytes) -> DataFrame:
    """Like ``encode_texts``, with digests in place of ids and texts:
    ``n_tokens``, ``ids_sha256`` (of the decimal ids, joined by spaces) and
    ``decoded_sha256``. Two runs or two encoders are compared by them without
    the texts."""
    rows = documents.select("doc_id", "text")
    texts = {"n_tokens": F.lit(0).cast("long"), "ids_sha256": F.lit(""), "decoded_sha256": F.lit("")}
    return rows.mapInArrow(_encoded(model, ["doc_id"], False), rows.select("doc_id").withColumns(texts).schema)


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all ``documents``."""
    return token_digests(read_columns(spark, data_dir, "documents"), model_bytes())
