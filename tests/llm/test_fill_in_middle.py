"""Fill-in-the-middle examples against plain cuts of whole texts."""

import re
from hashlib import sha256

from pyspark.sql import functions as F

from slotwise.llm.fill_in_middle import fill_in_middle, restored, seekable_store


def plain_example(doc_id, text):
    """The units, form, lengths and output, worked out on the whole text."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, low), (low, high), (high, None)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_match_plain_cuts_whatever_the_frames(table, prose):
    texts = [None, "", " ", "a", "é", "\n", "<P>", "a<M", "x" * 500, "ab1 cd2\n" * 40, "naïve Äpfel 日本語 🙂 [x]`{y}@", "a < P > b"]
    texts += [prose(n, n) for n in range(60)] + ["long " * 50_000 + "z" * 70_000]
    docs = table(texts, ", n int, form int, frames int")
    for size in (7, 1 << 16):
        examples = fill_in_middle(seekable_store(docs, size)).withColumn("text", restored(F.col("output"), F.col("form")))
        rows = examples.collect()
        assert len(rows) == len(texts)
        for row in rows:
            expected = plain_example(row.doc_id, texts[row.doc_id])
            assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output) == expected
            assert row.output_sha256 == sha256(row.output.encode()).hexdigest()
            assert row.text == (texts[row.doc_id] or "")
        assert {row.form for row in rows} == {"plain", "psm", "spm"}


def test_seeds_repeated_rows_null_ids_and_no_rows(table, prose):
    store = seekable_store(table([(i, prose(50, 1)) for i in (1, 1, 2, None)]))
    rows = fill_in_middle(store).collect()
    assert sorted(r.doc_id or 0 for r in rows) == [0, 1, 1, 2]
    assert len({r.output for r in rows if r.doc_id == 1}) == 1
    assert {r.output for r in rows} != {r.output for r in fill_in_middle(store, seed=2).collect()}
    assert fill_in_middle(seekable_store(table([]))).count() == 0
