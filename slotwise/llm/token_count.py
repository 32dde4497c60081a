"""Count a text's byte-pair tokens without making the tokens.

Every merge turns two symbols into one, so a piece has as many tokens as it
has bytes, less the merges it allows. The merges are found with a heap of
adjacent pairs by rank over a linked list of symbols.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.bpe_vocabulary import Memo, Vocabulary, read_vocabulary, special_pattern

# How byte-level vocabularies of this kind split text before merging: English
# contractions, then words, numbers and signs with a space before them, then
# white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

WORDS_REMEMBERED = 1_000_000

# Stands for a symbol that was merged into the one before it; no pair has it.
_GONE = (1 << 24) - 1


def merges_in(symbols: list[int], vocabulary: Vocabulary) -> int:
    """How many merges the vocabulary allows, always taking the lowest rank
    and, of equal ranks, the leftmost pair."""
    rank_of, merged = vocabulary.ranks.get, vocabulary.merged
    last = len(symbols)
    # an entry is rank * last + position, so the least is also the leftmost
    heap = [
        rank * last + i
        for i, (a, b) in enumerate(zip(symbols, symbols[1:]))
        if (rank := rank_of(a << 24 | b)) is not None
    ]
    heapify(heap)
    before, after = list(range(-1, last - 1)), list(range(1, last + 1))
    merges = 0
    while heap:
        rank, i = divmod(heappop(heap), last)
        j = after[i]
        if j == last or rank_of(symbols[i] << 24 | symbols[j]) != rank:
            continue  # one of the two has changed since
        merges += 1
        symbol = symbols[i] = merged[rank]
        symbols[j] = _GONE
        after[i] = k = after[j]
        if k < last:
            before[k] = i
            if (found := rank_of(symbol << 24 | symbols[k])) is not None:
                heappush(heap, found * last + i)
        h = before[i]
        if h >= 0 and (found := rank_of(symbols[h] << 24 | symbol)) is not None:
            heappush(heap, found * last + h)
    return merges


class TokenCounter:
    """Counts tokens under one vocabulary; remembers words it has counted."""

    def __init__(self, definition: bytes):
        self.vocabulary = read_vocabulary(definition)
        self.special = special_pattern(self.vocabulary)
        self.split = regex.compile(SPLIT)
        self.unsure = regex.compile(r"\x20\s")
        self.pieces = Memo(self._count_piece, WORDS_REMEMBERED)
        self.words = Memo(self._count_split, WORDS_REMEMBERED)

    def _count_piece(self, piece: str) -> int:
        symbols = self.vocabulary.symbols(piece)
        return len(symbols) - merges_in(symbols, self.vocabulary)

    def _count_split(self, text: str) -> int:
        return sum(map(self.pieces.__getitem__, self.split.findall(text)))

    def count(self, text: str) -> int:
        """Tokens of a whole text; special tokens written in it count as one."""
        parts = self.special.split(text)
        return len(parts) - 1 + sum(map(self._count_plain, parts))

    def _count_plain(self, text: str) -> int:
        # A space belongs to the word after it, so single spaces part the text
        # into words that can be counted apart. A space before other white
        # space may join it; such a text is split as a whole.
        if self.unsure.search(text):
            return self._count_split(text)
        first, *rest = text.split(" ")
        return self.words[first] + sum(map(self.words.__getitem__, map(" ".__add__, rest)))


@lru_cache(maxsize=1)
def _counter(definition: bytes) -> TokenCounter:
    return TokenCounter(definition)


def _count_batches(batches: Iterable[pa.RecordBatch], definition: Broadcast) -> Iterator[pa.RecordBatch]:
    counter = _counter(definition.value)
    for batch in batches:
        counts = [counter.count(text.as_py() or "") for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
        )


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for every row of ``docs``.

    ``tokenizer`` is the path of a byte-level tokenizer's JSON file. Null and
    empty texts have 0 bytes and 0 tokens. Null ids and repeated rows are kept
    as they are; other columns are not read.
    """
    with open(tokenizer, "rb") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    return docs.select("doc_id", "text", size).mapInArrow(
        partial(_count_batches, definition=definition), "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )
