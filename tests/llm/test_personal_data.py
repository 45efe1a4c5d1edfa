"""Spans of personal data against the patterns as they stand, worked answers,
and odd rows. All addresses and numbers here are made up for the test."""

import hashlib
import random
import re
import time

import pytest

from tidemark.llm.personal_data import find_personal_data, find_spans, masked, passes_luhn, passes_mod_97, personal_data_digests

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value // 10 + value % 10
    return total % 10 == 0


def _plain_spans(text):
    """The base kinds by their plain patterns, one after the other."""
    found = []
    for kind, pattern in PLAIN.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match.group())
            good = {
                "email": True,
                "ip": all(int(part) <= 255 for part in match.group().split(".")) if kind == "ip" else None,
                "card": 13 <= len(digits) <= 19 and _luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if good:
                found.append((kind, *match.span()))
    return found


def _noise(rng):
    pieces = ["1.2.3.4", "4111 1111 1111 1111", "+49 (30) 1234-567", "a.b@c.de", "@", ".", "-", " ", "é", "😀", "+", "_", "255", "4", "x"]
    return "".join(rng.choice(pieces) for _ in range(rng.randint(0, 40)))


def test_base_spans_equal_the_plain_patterns(spark):
    rng = random.Random(3)
    texts = [_noise(rng) for _ in range(3000)] + [None, "", "a@b.c_d@e.f", "a@b@c.d", "1.2.3.4.5.6.7.8", "1.2..3.4.5.6"]
    found = personal_data_digests(
        find_personal_data(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string"))
    ).collect()
    assert len(found) == len(texts)
    for row in found:
        expected = _plain_spans(texts[row.doc_id] or "")
        named = ",".join(f"{kind}:{start}:{end}" for kind, start, end in expected)
        assert row.base_sha256 == hashlib.sha256(named.encode()).hexdigest(), texts[row.doc_id]
        assert row.spans.startswith(named)
        for kind in PLAIN:
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in expected)


@pytest.mark.parametrize(
    "text, kinds",
    [
        ("IBAN DE89 3704 0044 0532 0130 00 IST OK", ["iban"]),
        ("DE89370400440532013000", ["iban"]),
        ("DE88370400440532013000", []),  # wrong check digits
        ("call (212) 555-0100 today", ["local_phone"]),
        ("see (212) 555-0100 today", []),  # nothing says that it is a phone number
        ("tel +1 (212) 555-0100", ["phone"]),  # counted once
        ("SSN 123-45-6789", ["social_security"]),
        ("SSN 666-45-6789", []),  # never issued
        ("4111 1111 1111 1112", []),  # fails Luhn
        ("300.1.1.1", []),
    ],
)
def test_checksums_and_context_decide(text, kinds):
    assert [span[0] for span in find_spans(text)] == kinds


def test_context_raises_the_score():
    by_itself, near_a_word = find_spans("4111111111111111")[0], find_spans("card 4111111111111111")[0]
    assert by_itself[3] < near_a_word[3] <= 1
    assert passes_luhn("4111111111111111") and passes_mod_97("GB82WEST12345698765432")


def test_masked_texts(spark):
    rows = [(1, "mail a@b.example or +1 (212) 555-0100."), (2, None), (3, ""), (1, "nothing here")]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), mask=True).collect()
    assert sorted((r.doc_id, r.masked) for r in found if r.masked is not None) == [
        (1, "mail <email> or <phone>."), (1, "nothing here"), (3, "")
    ]
    assert masked("abcdef", [("b", 2, 4, 1.0), ("a", 1, 3, 1.0)]) == "a<a>ef"


@pytest.mark.parametrize("unit", ["a", "1", "1.", "1-", "a@", "+1 ", "+", "A1", "@a.", "US12 "])
def test_long_runs_take_linear_time(unit):
    begun = time.perf_counter()
    find_spans(unit * (600_000 // len(unit)))
    assert time.perf_counter() - begun < 10


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
