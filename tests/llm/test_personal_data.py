"""Spans of invented personal data against Python's own regular expressions."""

import random
import re

import pytest

from slotwise.llm.personal_data import find_personal_data

PLAIN = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def expected(text):
    spans = []
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = (
                True,
                all(int(part) <= 255 for part in m[0].split(".")) if kind == 1 else True,
                16 <= len(digits) <= 19 and luhn(digits),
                8 <= len(digits) <= 15,
            )[kind]
            if good:
                spans.append((kind, m.start(), m.end()))
    return spans


@pytest.fixture(scope="module")
def texts():
    source = random.Random(4)
    parts = ["a@b.c", "x.y@mail-1.example.com", "_k@z.org", "@", ".", "1.2.3.4", "256.1.1.1", "007.08.9.255.3"]
    parts += ["4111 1111 1111 1111", "4111111111111111", "4111-1111-1111-1112", "+1 (415) 555-0100", "+49 30 1234567"]
    parts += ["+", "12", " ", "-", "é👍", "\n", "word", "0", "++1 2", "%"]
    return ["".join(source.choices(parts, k=source.randrange(14))) for _ in range(3000)]


def test_strict_spans(table, texts):
    texts = [None, "", "9" * 100_000, "a" * 5_000 + "@", "a@b" + ".c" * 50_000, *texts, texts[0]]
    rows = find_personal_data(table(texts, ", strict int, row int, kind int")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert [tuple(s) for s in r.strict] == expected(texts[r.doc_id]), texts[r.doc_id]


def test_added_spans(table):
    texts = [
        "Please call me at (415) 555-0100 today.",
        "You can write to joe15 (at) mail7 dot org about it.",
        "Paid with credit card 3782 822463 10005 in May.",
        "From 1999-2004 we met on 2024-03-01 there.",
        "Version 10.2 serial 0012345678 and order 4411 2233 1234.",
        "Call +1 (415) 555-0100 or mail a@b.org.",
    ]
    rows = {r.doc_id: r for r in find_personal_data(table(texts)).collect()}
    matches = {i: [(s.kind, texts[i][s.start : s.end]) for s in rows[i].added] for i in rows}
    assert matches == {
        0: [(3, "(415) 555-0100")],
        1: [(0, "joe15 (at) mail7 dot org")],
        2: [(2, "3782 822463 10005")],
        3: [],
        4: [],
        5: [],
    }


def test_repeated_rows_null_ids_and_no_rows(table):
    rows = find_personal_data(table([(1, "a@b.c"), (1, "a@b.c"), (None, "call me at (415) 555-0100")])).collect()
    assert sorted((r.doc_id or 0, len(r.strict), len(r.added)) for r in rows) == [(0, 0, 1), (1, 1, 0), (1, 1, 0)]
    assert find_personal_data(table([])).count() == 0
