"""Personal data: patterns propose spans, checksums confirm them, words nearby weigh in."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.frames import read_columns

CONTEXT_CHARS = 40
CONTEXT_GAIN = 0.35
MIN_SCORE = 0.5
BATCH_ROWS = 500

SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"
_SPAN_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
)

# Patterns use possessive repeats, so a long run of letters or digits is read once.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_ADDRESS = re.compile(r"[0-9]++(?:\.[0-9]++\.[0-9]++\.[0-9]++)?+")
_CARD = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_LOCAL_PHONE = re.compile(r"(?<![0-9A-Za-z])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[.-][0-9]{4}(?![0-9A-Za-z])")
_SOCIAL = re.compile(r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])")
_WORD = re.compile(r"[^\W\d_]+")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses with a dotted domain. The part before the ``@`` is read
    backwards from it, up to the end of the address before."""
    taken = 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > taken and text[start - 1] in _MAILBOX:
            start -= 1
        if start < domain.start():
            taken = domain.end()
            yield start, taken


def accounts(text: str) -> Iterator[tuple[int, int]]:
    """International account numbers. Capital words may follow one, so groups
    are dropped from the end until the check digits fit."""
    for found in _IBAN.finditer(text):
        start, end = found.span()
        while end > start and not _is_iban(text[start:end]):
            end = text.rfind(" ", start, end)
        if end > start:
            yield start, end


def _matches(pattern: re.Pattern) -> Callable[[str], Iterator[tuple[int, int]]]:
    return lambda text: (found.span() for found in pattern.finditer(text))


def _digits(span: str) -> str:
    return "".join(c for c in span if "0" <= c <= "9")


def passes_luhn(number: str) -> bool:
    """The check digit of payment cards: every second digit from the right is
    doubled, and the digits of all add up to a multiple of ten."""
    doubled = (int(c) * 2 for c in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """The check digits of international account numbers: with the first four
    characters moved to the end and letters as 10 to 35, the rest by 97 is 1."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _is_address(span: str) -> bool:
    parts = [part.lstrip("0") for part in span.split(".")]
    return len(parts) == 4 and all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def _is_card(span: str) -> bool:
    return len(span) >= 13 and 13 <= len(number := _digits(span)) <= 19 and passes_luhn(number)


def _is_iban(span: str) -> bool:
    account = span.replace(" ", "")
    return 15 <= len(account) <= 34 and passes_mod_97(account)


def _is_social(span: str) -> bool:
    return span[:3] not in ("000", "666") and span[0] != "9" and span[4:6] != "00" and span[7:] != "0000"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data. ``prior`` is the score of a confirmed span by
    itself; a word of ``context`` shortly before it adds ``CONTEXT_GAIN``."""

    name: str
    propose: Callable[[str], Iterator[tuple[int, int]]]
    confirm: Callable[[str], bool]
    prior: float
    context: frozenset[str]


def _kind(name: str, propose, confirm, prior: float, context: str) -> Kind:
    return Kind(name, propose if callable(propose) else _matches(propose), confirm, prior, frozenset(context.split()))


# The first four are unmistakable once confirmed. The others are kept where
# their checksum or the words before them support them, and never inside an
# earlier span.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    _kind("email", emails, lambda _: True, 0.65, "email mail contact write correo courriel"),
    _kind("ip", _ADDRESS, _is_address, 0.5, "ip address host server client login"),
    _kind("card", _CARD, _is_card, 0.6, "card credit debit visa mastercard payment karte tarjeta carte"),
    _kind("phone", _PHONE, lambda span: 9 <= len(_digits(span)) <= 15, 0.6, "phone tel telephone call mobile fax telefon"),
    _kind("iban", accounts, _is_iban, 0.6, "iban account bank konto cuenta compte"),
    _kind("local_phone", _LOCAL_PHONE, lambda _: True, 0.3, "phone tel telephone call mobile fax telefon"),
    _kind("social_security", _SOCIAL, _is_social, 0.3, "ssn social security"),
)


def find_spans(text: str, min_score: float = MIN_SCORE) -> list[tuple[str, int, int, float]]:
    """Kind, start, end (exclusive, both in characters) and score of each span,
    in the order of ``KINDS``, then of the text."""
    found: list[tuple[str, int, int, float]] = []
    taken = bytearray(len(text))
    for kind in KINDS:
        for start, end in kind.propose(text):
            if not kind.confirm(text[start:end]) or (kind.name not in BASE_KINDS and any(taken[start:end])):
                continue
            before = _WORD.findall(text[max(0, start - CONTEXT_CHARS) : start].lower())
            score = kind.prior + CONTEXT_GAIN * (not kind.context.isdisjoint(before))
            if score >= min_score or kind.name in BASE_KINDS:
                found.append((kind.name, start, end, round(score, 2)))
                taken[start:end] = b"\1" * (end - start)
    return found


def masked(text: str, spans: list[tuple[str, int, int, float]]) -> str:
    """The text with every span replaced by its kind in angle brackets; spans
    that overlap become one, named by the first."""
    parts, at = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1:3]):
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _found(min_score: float, mask: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BATCH_ROWS):
                rows = batch.slice(first, BATCH_ROWS)
                spans, texts = [], []
                for value in rows.column("text"):
                    text = value.as_py()
                    spans.append(find_spans(text or "", min_score))
                    if mask:
                        texts.append(None if text is None else masked(text, spans[-1]))
                listed = pa.array([[dict(zip(("kind", "start", "end", "score"), s)) for s in row] for row in spans], _SPAN_TYPE)
                columns = [rows.column("doc_id"), listed] + ([pa.array(texts, pa.string())] if mask else [])
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "spans", "masked"][: len(columns)])

    return run


def find_personal_data(documents: DataFrame, min_score: float = MIN_SCORE, mask: bool = False) -> DataFrame:
    """Find personal data in every whole text.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``spans`` (``kind``, ``start``,
    ``end``, ``score``) and, with ``mask``, ``masked``: the text with its spans
    replaced by their kinds.

    Patterns propose e-mail and IP addresses, card, phone, account and social
    security numbers. Checksums and value ranges confirm them: Luhn for cards,
    mod 97 for accounts. A fitting word in the characters before raises a
    span's score. The kinds in ``BASE_KINDS`` are always returned; others need
    ``min_score``, so a phone number without a country code counts only near
    a word such as "call".

    Null and empty texts have no spans (and stay null or empty when masked).
    Repeated rows give repeated rows. The time taken grows with a text's
    length, whatever it holds.
    """
    rows = documents.select("doc_id", "text")
    columns = {"spans": F.array().cast(SPANS)} | ({"masked": F.lit(None).cast("string")} if mask else {})
    return rows.mapInArrow(_found(min_score, mask), rows.select("doc_id").withColumns(columns).schema)


def _joined(spans: Column) -> Column:
    named = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return F.array_join(named, ",")


def personal_data_digests(found: DataFrame) -> DataFrame:
    """Per document, the number of spans of each base kind, a digest of them,
    and all spans as ``kind:start:end``. Two runs are compared by these
    without carrying the personal data itself."""
    kept = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined(kept), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in all ``documents``."""
    return personal_data_digests(find_personal_data(read_columns(spark, data_dir, "documents")))
