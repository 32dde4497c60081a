import random

import pytest

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture
def table(spark):
    """Makes a documents table from texts or from (id, text) pairs."""

    def make(texts, extra=""):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        rows = [(i, t, "en", None, None if t is None else len(t)) + (7,) * extra.count(",") for i, t in rows]
        return spark.createDataFrame(rows, DOCUMENT + extra)

    return make


@pytest.fixture
def prose():
    """Makes invented prose: so many words from a vocabulary of made-up ones."""

    def make(words, seed, vocabulary=5000):
        source = random.Random(seed)
        letters = str.maketrans("0123456789", "ghijklmnop")
        return " ".join(f"w{source.randrange(vocabulary):x}o".translate(letters) for _ in range(words))

    return make
