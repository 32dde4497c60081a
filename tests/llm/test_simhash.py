"""SimHash groups against a plain computation over all pairs."""

import random

import numpy as np
import xxhash

from slotwise.llm.components import connected_components
from slotwise.llm.simhash import close_roots, fingerprint, near_duplicate_groups


def plain_fingerprint(text, width=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, ids, reach):
    group = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if bin(values[i] ^ values[j]).count("1") <= reach:
                a, b = group[i], group[j]
                group = [b if g == a else g for g in group]
    return {i: min(ids[k] for k in range(len(ids)) if group[k] == group[n]) for n, i in enumerate(ids)}


def test_fingerprints_of_odd_texts(prose):
    for text in [None, "", " \n\t", "One", "one two", "Äpfel  und\x0bBIRNEN", prose(400, 1), "a " * 70_000]:
        assert fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def test_bit_planes_find_all_close_pairs():
    source = random.Random(3)
    for reach in (0, 1, 2, 3):
        sizes = np.array([90, 40, 7, 2, 2, 1])
        marks = []
        for size in sizes:
            centre = source.getrandbits(64)
            flips = [[source.randrange(64) for _ in range(source.randrange(5))] for _ in range(size)]
            marks += [centre ^ sum(1 << b for b in set(f)) for f in flips]
        root = close_roots(np.array(marks, dtype=np.uint64), sizes, reach)
        start = 0
        for size in sizes:
            ids = list(range(start, start + size))
            expected = plain_groups(marks[start : start + size], ids, reach)
            assert {i: int(root[i]) for i in ids} == expected
            start += size


def test_groups_match_all_pairs(table, prose):
    texts = [prose(60, seed) for seed in range(12)]
    for seed in range(60):
        words = texts[seed % 12].split()
        words[seed % 50] = "changed"
        texts.append(" ".join(words))
    texts += [None, "", "  ", texts[0], texts[0].upper(), prose(3000, 99)]
    docs = table(texts, ", fingerprint int, component_id int, node int")
    rows = near_duplicate_groups(docs).collect()
    values = [plain_fingerprint(t) for t in texts]
    expected = plain_groups(values, list(range(len(texts))), 2)
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in rows} == dict(enumerate(values))


def test_repeated_rows_null_ids_and_no_rows(table):
    rows = near_duplicate_groups(table([(4, "a b c d"), (4, "a b c d"), (None, "a b c d"), (None, "x y z")])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (0, 4), (4, 4), (4, 4)]
    assert near_duplicate_groups(table([])).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(3, 3), (None, 5), (9, 7)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in found} == {
        **{i: 100 for i in range(101, 161)},
        **{i: 7 for i in range(8, 40)},
    }
