"""Licence notices in made-up texts."""

import re

from slotwise.llm.licenses import NOTICES, find_licenses


def test_every_notice_is_found_at_any_place(table, prose):
    notices = [(name, text) for name, own in NOTICES.items() for text in own]
    texts = [f"{prose(i * 7 % 31, i)}\n{text.upper()} {prose(i % 13, i)}" for i, (_, text) in enumerate(notices * 4)]
    rows = find_licenses(table(texts, ", license int, band int")).collect()
    found = {(r.doc_id, r.license) for r in rows}
    assert {(i, name) for i, (name, _) in enumerate(notices * 4)} <= found
    assert all(r.containment >= 0.8 for r in rows)


def test_small_changes_and_odd_texts(table, prose):
    notice = NOTICES["GPL-3.0"][1]
    words = notice.split()
    texts = [
        " ".join(words[:30]) + " indeed",  # nearly whole, but without its version
        " ".join(words[:12]),  # less than half
        prose(2000, 1),
        None,
        "",
        "License",
        prose(20_000, 2) + " Released under the MIT License. " + prose(20_000, 3),
    ]
    rows = find_licenses(table(texts)).collect()
    assert {(r.doc_id, r.license) for r in rows} == {(0, "GPL-2.0"), (0, "GPL-3.0"), (6, "MIT")}
    assert abs(next(r.first_word for r in rows if r.doc_id == 6) - 20_000) <= 2


def test_repeated_rows_null_ids_and_no_rows(table):
    text = "Licensed under CC BY-SA 4.0."
    rows = find_licenses(table([(1, text), (1, text), (None, text)])).collect()
    assert sorted((r.doc_id or 0, r.license) for r in rows) == [(0, "CC-BY-SA-4.0"), (1, "CC-BY-SA-4.0")]
    assert find_licenses(table([])).count() == 0


def test_notices_shorter_than_a_shingle(table, prose):
    texts = [f"{prose(50, 1)}. All rights reserved.", "ALL RIGHTS\nRESERVED", "All rights are reserved.", "reserved", None]
    rows = find_licenses(table(texts)).collect()
    assert sorted((r.doc_id, r.license, r.containment, r.first_word) for r in rows) == [
        (0, "All-Rights-Reserved", 1.0, 50),
        (1, "All-Rights-Reserved", 1.0, 0),
    ]
    rows = find_licenses(table(["Under the MIT License"]), {"MIT": ("MIT License",)}).collect()
    assert [(r.license, r.first_word) for r in rows] == [("MIT", 2)]


def plain_words(text):
    return re.findall(r"[^\W_]+", text.lower())


def plain_shingles(text):
    words = plain_words(text)
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_related_licences_are_told_apart(table, prose):
    notices = [(name, text) for name, own in NOTICES.items() for text in own if len(plain_words(text)) >= 5]
    texts = [f"{prose(40, i)}\n# {text}\n{prose(90, i + 500)}" for i, (_, text) in enumerate(notices)]
    # with one word changed, a notice still fits better than its relatives
    changed = [text.replace("redistribute", "share") for text in texts if "redistribute it" in text]
    found = {}
    for row in find_licenses(table(texts + changed)).collect():
        found.setdefault(row.doc_id, {})[row.license] = row.containment
    for doc_id, text in enumerate(texts + changed):
        # by plain containment in the whole text, which holds one notice only
        shares = {}
        for name, notice in notices:
            wanted = plain_shingles(notice)
            fit = (len(wanted & plain_shingles(text)) / len(wanted), len(wanted))
            shares[name] = max(shares.get(name, fit), fit)
        best = max(shares, key=shares.get)
        if shares[best][0] >= 0.8:
            assert found[doc_id] == {best: shares[best][0]}, text
    assert [set(found[i]) for i in range(len(notices))] == [{name} for name, _ in notices]
