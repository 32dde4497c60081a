"""Find documents that hold passages of a benchmark, up to small edits.

An item may differ from a passage in a number of edits that is a share of its
length. Cut into one piece more than that number, at least one piece must
occur unchanged, so an automaton over all pieces finds every candidate place
in one pass over a text. Myers' bit-parallel edit distance then decides.

Items too short to prove a leak inside a sentence are looked for as whole lines.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property, partial

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Edits allowed for each character of an item.
EDIT_SHARE = 0.05

# Items with fewer characters are too common as phrases, so they must be lines.
LEAST_CHARS = 24

# Characters of benchmark text that one pass over the documents looks for; the
# automaton takes about fifty times as many bytes.
BLOCK_CHARS = 4_000_000


def plain(text: str | None) -> str:
    """Lower case, with single spaces for white space."""
    return " ".join((text or "").lower().split())


def edits_allowed(item: str, share: float) -> int:
    return int(len(item) * share)


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """``edits + 1`` pieces that cover the item, each with its offset."""
    cuts = [len(item) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_match(item: str, passage: str) -> tuple[int, int]:
    """Least edit distance of ``item`` to any part of ``passage``, and where
    the first such part ends (Myers' algorithm, one step a character)."""
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, score = full, 0, len(item)
    best, end = score, 0
    for at, c in enumerate(passage, 1):
        same = places.get(c, 0)
        level = (((same & up) + up) ^ up) | same | down
        rise = down | ~(level | up) & full
        fall = up & level
        if rise & last:
            score += 1
        elif fall & last:
            score -= 1
        rise, fall = rise << 1 & full, fall << 1 & full
        up = fall | ~(level | rise) & full
        down = rise & level
        if score < best:
            best, end = score, at
    return best, end


class PassageFinder:
    """Looks for all items of one block in a text.

    It is sent to the workers without its automaton, which each of them builds
    once.
    """

    def __init__(self, items: list[tuple[int, str]], share: float):
        self.items = [(item_id, text, edits_allowed(text, share)) for item_id, text in items if len(text) >= LEAST_CHARS]
        self.lines: dict[str, list[int]] = {}
        for item_id, text in items:
            if 0 < len(text) < LEAST_CHARS:
                self.lines.setdefault(text, []).append(item_id)

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        places: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text, edits) in enumerate(self.items):
            for offset, piece in pieces(text, edits):
                places.setdefault(piece, []).append((number, offset + len(piece)))
        automaton = ahocorasick.Automaton()
        for piece, where in places.items():
            automaton.add_word(piece, where)
        automaton.make_automaton()
        return automaton

    def find(self, text: str) -> dict[int, tuple[int, int, int]]:
        """For each item found: its least distance, start and end in the plain text."""
        found = self._find_lines(text) if self.lines else {}
        if self.items:
            found |= self._find_passages(plain(text))
        return found

    def _find_lines(self, text: str) -> dict[int, tuple[int, int, int]]:
        found: dict[int, tuple[int, int, int]] = {}
        at = 0
        for line in map(plain, text.splitlines()):
            for item_id in self.lines.get(line, ()):
                found.setdefault(item_id, (0, at, at + len(line)))
            at += len(line) + 1 if line else 0
        return found

    def _find_passages(self, text: str) -> dict[int, tuple[int, int, int]]:
        found: dict[int, tuple[int, int, int]] = {}
        tried: dict[int, int] = {}
        for last, where in self.automaton.iter(text):
            for number, offset in where:
                item_id, item, edits = self.items[number]
                start = last + 1 - offset
                # one window holds every match that begins at most `edits` characters
                # from any of the next 2 * edits starts, so those need no look of their own
                if 0 <= start - tried.get(number, start + 1) <= 2 * edits or found.get(item_id, (1,))[0] == 0:
                    continue
                tried[number] = start
                low = max(0, start - edits)
                distance, end = best_match(item, text[low : max(0, start + len(item) + 3 * edits)])
                if distance <= edits and distance < found.get(item_id, (edits + 1,))[0]:
                    # read backwards from its end, the passage ends at its start
                    _, length = best_match(item[::-1], text[low : low + end][::-1])
                    found[item_id] = (distance, low + end - length, low + end)
        return found


def _leak_batches(batches: Iterable[pa.RecordBatch], finder: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            {"doc_id": doc_id.as_py(), "item_id": item_id, "edits": edits, "start": start, "end": end}
            for doc_id, text in zip(batch.column(0), batch.column(1))
            for item_id, (edits, start, end) in finder.value.find(text.as_py() or "").items()
        ]
        yield pa.RecordBatch.from_pylist(rows, schema=_LEAKS)


_LEAKS = pa.schema([(name, pa.int64()) for name in ("doc_id", "item_id", "edits", "start", "end")])


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, share: float = EDIT_SHARE, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Benchmark items that documents hold: ``(doc_id, item_id, edits, start, end)``.

    One row for each item found in a row of ``docs``, at the place with the
    fewest edits; the place counts characters of the text in lower case with
    single spaces. Clean documents give no row, nor do null and empty texts.
    Items of fewer than ``LEAST_CHARS`` characters are found only as whole
    lines, letter for letter; null and blank items are not looked for. The benchmark is taken in blocks of about ``block_chars``
    characters, so what is sent to the executors at once stays bounded.
    """
    spark = docs.sparkSession
    wanted = benchmark.select("item_id", "text").where("item_id is not null and text is not null")
    chars = wanted.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // block_chars)
    texts = docs.select("doc_id", "text")
    leaks = spark.range(0).select(*(F.col("id").alias(name) for name in _LEAKS.names))
    for block in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        finder = PassageFinder(sorted({(row.item_id, plain(row.text)) for row in rows}), share)
        if finder.items or finder.lines:
            sent = spark.sparkContext.broadcast(finder)
            leaks = leaks.unionByName(texts.mapInArrow(partial(_leak_batches, finder=sent), leaks.schema))
    return leaks


def without_leaks(docs: DataFrame, benchmark: DataFrame, share: float = EDIT_SHARE) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    leaking = find_leaks(docs, benchmark, share).select("doc_id").distinct()
    return docs.join(leaking, "doc_id", "left_anti")
