"""Filter interactions against filters that are really applied one by one."""

import re
from itertools import permutations

from slotwise.llm.filter_audit import audit_filters, gallop, overlaps

CAPITAL = re.compile("[A-Z]")


def failed(rows):
    """Filters that each (id, text, part) fails, worked out plainly."""
    result = {}
    for doc_id, text, part in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(CAPITAL.findall(text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any(other < doc_id and (t or "") == text for other, t, _ in rows),
        }
        result[doc_id] = (part or "", {name for name, bad in fails.items() if bad})
    return result


def plain_audit(rows, good, toxic):
    fails = failed(rows)
    result = {}
    for part in {p for p, _ in fails.values()}:
        own = {i: f for i, (p, f) in fails.items() if p == part}
        removals = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(own)
            for step, name in enumerate(order, 1):
                bad = {i for i in own if name in own[i]}
                gone = bad & left
                left -= gone
                removals[name] += len(gone)
                alone = sum(own[i] == {name} for i in own)
                counts = (len(left), len(gone), len(bad - gone), alone, len(gone & good), len(gone & toxic))
                result[part, "".join(order), step] = (name, counts)
        for key in [k for k in result if k[0] == part]:
            name, counts = result[key]
            result[key] = (*counts, removals[name])
    return result


def test_every_order_matches_filters_applied_one_by_one(spark, prose):
    long = prose(260, 1)
    few = " ".join(["same words"] * 150)
    texts = [long, long, few, few + " #", long.upper(), prose(50, 2), "Ä" * 90 + "ABC", "", None, " \x0b\n", long + "|", "A$", "A$", prose(199, 4), prose(200, 5)]
    parts = ["en", "de", None, "", "en"]
    # ids far apart and below zero fall into ranges of their own
    rows = [(i * 40_000 - 100_000, text, parts[i % 5]) for i, text in enumerate(texts * 3)]
    ids = [i for i, _, _ in rows]
    labels = [(i, int(n % 2 == 0), int(n % 5 == 0)) for n, i in enumerate(ids) if n % 7]
    docs = spark.createDataFrame([(*row, 1, 1) for row in rows], "doc_id bigint, text string, lang string, part int, A int")
    marks = spark.createDataFrame(labels + [(labels[0][0], None, None), (None, 1, 1)], "doc_id bigint, quality int, toxic int")
    found = audit_filters(docs, marks).collect()
    expected = plain_audit(rows, {i for i, q, _ in labels if q}, {i for i, _, t in labels if t})
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected
    assert len(found) == len(expected) == 3 * 600


def test_repeated_rows_null_ids_and_no_rows(spark):
    schema = "doc_id bigint, text string, lang string"
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    docs = spark.createDataFrame([(1, "a", "en"), (1, "a", "en"), (None, "a", "en"), (2, "a", "en")], schema)
    first = audit_filters(docs, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (first.removed, first.kept, first.good_lost) == (1, 1, 0)
    assert audit_filters(spark.createDataFrame([], schema), labels).count() == 0


def test_merge_of_sorted_lists():
    lists = [list(range(0, 1000)), [5, 1000, 2000], [], list(range(990, 1500, 2))]
    plain = {}
    for i in set().union(*lists):
        held = sum(1 << n for n, ids in enumerate(lists) if i in ids)
        plain[held] = plain.get(held, 0) + 1
    assert dict(overlaps(lists)) == plain
    ids = [1, 4, 4, 9, 30, 31, 90]
    for start in range(len(ids)):
        for bound in range(ids[start] + 1, 99):
            assert gallop(ids, start, bound) == next((i for i in range(start, len(ids)) if ids[i] >= bound), len(ids))
