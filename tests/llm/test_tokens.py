"""Token counts, ids and decoded texts against the tokenizers library."""

import random

import pytest
from tokenizers import Tokenizer

from slotwise.llm.bpe_codec import encode_and_decode
from slotwise.llm.bpe_vocabulary import Memo, tokenizer_path
from slotwise.llm.token_count import count_tokens

SIGNS = ["a", "b", "Z", " the", "ing", "'s", "'LL", "0", "19", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "!", "$$"]
SIGNS += ["é", "é", "Σ", "İ", "中文", "👍🏽", "‍", "½", "<|endoftext|>", "<|startoftext|>", "<|"]


@pytest.fixture(scope="module")
def texts():
    source = random.Random(5)
    made = ["".join(source.choices(SIGNS, k=source.randrange(30))) for _ in range(1500)]
    return [None, "", "ab" * 20_000, "word " * 20_000, *made, made[0]]


def test_counts(table, texts):
    library = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    rows = count_tokens(table(texts, ", n_bytes int"), tokenizer_path("byte_bpe_50k.json")).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in rows} == {
        i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids))
        for i, t in enumerate(texts)
    }


def test_ids_and_round_trip(table, texts):
    library = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    rows = encode_and_decode(table(texts, ", ids int"), tokenizer_path("word_bpe_49k.json")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_no_rows_and_null_ids(table):
    path = tokenizer_path("word_bpe_49k.json")
    assert encode_and_decode(table([]), path).count() == 0
    assert count_tokens(table([]), tokenizer_path("byte_bpe_50k.json")).count() == 0
    assert [r.doc_id for r in encode_and_decode(table([(None, "x"), (None, "x")]), path).collect()] == [None, None]


def test_a_full_memo_starts_anew():
    memo = Memo(str, 3)
    assert [memo[i] for i in (1, 2, 3, 4, 1)] == ["1", "2", "3", "4", "1"]
    assert len(memo) == 2
