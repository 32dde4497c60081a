"""Encode texts to byte-pair token ids and decode ids to text.

Each word's adjacent symbol pairs are the leaves of a segment tree that holds
their merge ranks. The tree's root names the leftmost pair of lowest rank; a
merge changes at most three leaves, each in logarithmic time, until no pair
can be merged.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame

from slotwise.llm.bpe_vocabulary import Memo, Vocabulary, read_vocabulary, special_pattern

# How vocabularies with word ends split normalised text: English contractions,
# words, single digits, signs. White space is dropped.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

WORDS_REMEMBERED = 800_000

# Documents in a batch that is handed back to Spark.
BATCH = 500

# A pair that cannot be merged, and a symbol merged into the one before it.
_NONE = 1 << 62
_GONE = -1


def merge_all(symbols: list[int], vocabulary: Vocabulary) -> list[int]:
    """``symbols`` after all merges, lowest rank first, leftmost first."""
    rank_of, merged = vocabulary.ranks.get, vocabulary.merged
    count = len(symbols)
    leaves = 1 << max(0, count - 2).bit_length()
    # a leaf holds rank * count + position, so the least is also the leftmost
    tree = [_NONE] * (2 * leaves)
    for i, (a, b) in enumerate(zip(symbols, symbols[1:])):
        if (rank := rank_of(a << 24 | b)) is not None:
            tree[leaves + i] = rank * count + i
    for i in range(leaves - 1, 0, -1):
        left, right = tree[2 * i], tree[2 * i + 1]
        tree[i] = left if left < right else right

    def put(i: int, rank: int | None) -> None:
        value = _NONE if rank is None else rank * count + i
        i += leaves
        while i and tree[i] != value:
            tree[i] = value
            other = tree[i ^ 1]
            if other < value:
                value = other
            i >>= 1

    before, after = list(range(-1, count - 1)), list(range(1, count + 1))
    while (least := tree[1]) != _NONE:
        rank, i = divmod(least, count)
        j = after[i]
        symbol = symbols[i] = merged[rank]
        symbols[j] = _GONE
        after[i] = k = after[j]
        if k < count:
            before[k] = i
            put(j, None)
            put(i, rank_of(symbol << 24 | symbols[k]))
        else:
            put(i, None)
        if (h := before[i]) >= 0:
            put(h, rank_of(symbols[h] << 24 | symbol))
    return [s for s in symbols if s != _GONE]


class Codec:
    """Encodes and decodes under one vocabulary; remembers words it has encoded."""

    def __init__(self, definition: bytes):
        self.vocabulary = read_vocabulary(definition)
        self.special = special_pattern(self.vocabulary)
        self.split = regex.compile(SPLIT)
        self.pieces = Memo(self._encode_piece, WORDS_REMEMBERED)
        self.words = Memo(self._encode_word, WORDS_REMEMBERED)

    def _encode_piece(self, piece: str) -> tuple[int, ...]:
        return tuple(merge_all(self.vocabulary.symbols(piece), self.vocabulary))

    def _encode_word(self, word: str) -> tuple[int, ...]:
        pieces = self.split.findall(word)
        if len(pieces) == 1:
            return self.pieces[pieces[0]]
        return tuple(chain.from_iterable(map(self.pieces.__getitem__, pieces)))

    def _encode_plain(self, text: str) -> Iterator[int]:
        # lower() turns a capital sigma at a word's end into another letter than elsewhere
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return chain.from_iterable(map(self.words.__getitem__, text.split(" ")))

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text; special tokens written in it keep their ids."""
        ids, at = [], 0
        for match in self.special.finditer(text):
            ids += self._encode_plain(text[at : match.start()])
            ids.append(self.vocabulary.specials[match[0]])
            at = match.end()
        ids += self._encode_plain(text[at:] if at else text)
        return ids

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens of the ids, with a space between them."""
        return " ".join(map(self.vocabulary.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def _codec(definition: bytes) -> Codec:
    return Codec(definition)


def _codec_batches(batches: Iterable[pa.RecordBatch], definition: Broadcast) -> Iterator[pa.RecordBatch]:
    codec = _codec(definition.value)
    for whole in batches:
        for start in range(0, whole.num_rows, BATCH):
            batch = whole.slice(start, BATCH)
            ids = [codec.encode(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(map(codec.decode, ids), pa.string())],
                ["doc_id", "ids", "decoded"],
            )


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``(doc_id, ids, decoded)`` for every row of ``docs``.

    ``ids`` are the token ids of the whole text, ``decoded`` is the text that
    they give back. ``tokenizer`` is the path of the tokenizer's JSON file.
    Null and empty texts have no ids and decode to an empty text. Null doc ids
    and repeated rows are kept as they are; other columns are not read.
    """
    with open(tokenizer, "rb") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    return docs.select("doc_id", "text").mapInArrow(
        partial(_codec_batches, definition=definition), "doc_id bigint, ids array<int>, decoded string"
    )
