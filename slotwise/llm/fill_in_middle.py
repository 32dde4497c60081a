"""Turn texts into training examples whose middle is to be filled in.

Texts are kept in a seekable store: independent zstandard frames, each with the
number of units and characters before it. A unit is a word of ASCII letters or
any other single character. An example cuts a text at two units, so only the
frames that hold the cuts are unpacked to find them; all others are passed on
in the order in which the example needs them. The store is made once and serves
any number of examples.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.llm.tables import settle

# Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")

# Percentages of texts that are rearranged, and of those that begin with the suffix.
REARRANGED = 90
SUFFIX_FIRST = 20

# Characters in one frame.
FRAME_CHARS = 1 << 16

_PACKER = zstandard.ZstdCompressor(level=3)
_UNPACKER = zstandard.ZstdDecompressor()

_FRAME = pa.struct([("units", pa.int64()), ("chars", pa.int64()), ("in_word", pa.bool_()), ("data", pa.binary())])
_STORE = pa.schema(
    [("doc_id", pa.int64()), ("n", pa.int64()), ("n_chars", pa.int64()), ("marked", pa.bool_()), ("frames", pa.list_(_FRAME))]
)
_STORE_DDL = (
    "doc_id bigint, n bigint, n_chars bigint, marked boolean, "
    "frames array<struct<units:bigint,chars:bigint,in_word:boolean,data:binary>>"
)


def unit_starts(text: str, in_word: bool = False) -> np.ndarray:
    """Places where units begin. ``in_word`` tells that a letter stands before ``text``."""
    codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
    letters = (codes | 32) - np.uint32(ord("a")) < 26
    inside = letters.copy()
    inside[1:] &= letters[:-1]
    inside[:1] &= in_word
    return np.flatnonzero(~inside)


def _is_letter(text: str) -> bool:
    return text.isascii() and text.isalpha()


def frames_of(text: str, size: int = FRAME_CHARS) -> tuple[int, list[dict]]:
    """The number of units in ``text``, and its frames."""
    frames, units = [], 0
    for start in range(0, len(text), size):
        piece, in_word = text[start : start + size], start > 0 and _is_letter(text[start - 1])
        frames.append({"units": units, "chars": start, "in_word": in_word, "data": _PACKER.compress(piece.encode())})
        units += len(unit_starts(piece, in_word))
    return units, frames


class StoredText:
    """A text in the store, read frame by frame."""

    def __init__(self, units: int, chars: int, frames: list[dict]):
        self.units, self.chars, self.frames = units, chars, frames

    def place(self, unit: int) -> int:
        """The character at which a unit begins; the text's length after the last one."""
        if unit >= self.units:
            return self.chars
        # the last frame with no more units before it holds the start
        frame = self.frames[bisect_right(self.frames, unit, key=lambda f: f["units"]) - 1]
        starts = unit_starts(_UNPACKER.decompress(frame["data"]).decode(), frame["in_word"])
        return frame["chars"] + int(starts[unit - frame["units"]])

    def stream(self, start: int, end: int) -> Iterator[bytes]:
        """The characters from ``start`` to ``end`` in UTF-8, a frame at a time."""
        ends = [frame["chars"] for frame in self.frames[1:]] + [self.chars]
        for frame, stop in zip(self.frames, ends):
            low, high = max(start, frame["chars"]), min(end, stop)
            if low >= high:
                continue
            data = _UNPACKER.decompress(frame["data"])
            if (low, high) != (frame["chars"], stop):
                data = data.decode()[low - frame["chars"] : high - frame["chars"]].encode()
            yield data


class Draw(NamedTuple):
    """The four numbers that decide how a document is cut and rearranged."""

    first: int
    second: int
    rearranged: int
    order: int


def draw(doc_id: int | None, seed: int) -> Draw:
    digest = sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    return Draw(*(int(digest[i : i + 8], 16) for i in range(0, 32, 8)))


def example_form(text: StoredText, marked: bool, drawn: Draw) -> str:
    """``plain``, or the order in which prefix, suffix and middle come:
    ``psm`` or ``spm``. A text with marks of its own could not be restored."""
    if not text.chars or marked or drawn.rearranged % 100 >= REARRANGED:
        return "plain"
    return "spm" if drawn.order % 100 < SUFFIX_FIRST else "psm"


def _example_batches(batches: Iterable[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            text = StoredText(row["n"], row["n_chars"], row["frames"])
            drawn = draw(row["doc_id"], seed)
            form = example_form(text, row["marked"], drawn)
            example = {"doc_id": row["doc_id"], "n": text.units, "form": form, "prefix_chars": None, "middle_chars": None}
            if form == "plain":
                pieces = [("", 0, text.chars)]
            else:
                low, high = map(text.place, sorted((drawn.first % (text.units + 1), drawn.second % (text.units + 1))))
                example |= {"prefix_chars": low, "middle_chars": high - low}
                pieces = [(PREFIX, 0, low), (SUFFIX, high, text.chars)]
                pieces = [*(pieces if form == "psm" else reversed(pieces)), (MIDDLE, low, high)]
            digest, output = sha256(), []
            for mark, start, end in pieces:
                for data in (mark.encode(), *text.stream(start, end)):
                    digest.update(data)
                    output.append(data)
            rows.append(example | {"output": b"".join(output).decode(), "output_sha256": digest.hexdigest()})
        yield pa.RecordBatch.from_pylist(rows, schema=_EXAMPLES)


_EXAMPLES = pa.schema(
    [("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64())]
    + [("middle_chars", pa.int64()), ("output", pa.string()), ("output_sha256", pa.string())]
)


def _store_batches(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            text = text or ""
            units, frames = frames_of(text, size)
            marked = any(mark in text for mark in MARKS)
            rows.append({"doc_id": doc_id, "n": units, "n_chars": len(text), "marked": marked, "frames": frames})
        yield pa.RecordBatch.from_pylist(rows, schema=_STORE)


def seekable_store(docs: DataFrame, size: int = FRAME_CHARS) -> DataFrame:
    """The texts of ``docs`` as a stored table of frames, one row for each document.

    Null texts are stored as empty ones. Null ids and repeated rows are kept.
    """
    return settle(docs.select("doc_id", "text").mapInArrow(partial(_store_batches, size=size), _STORE_DDL), "text-frames")


def fill_in_middle(store: DataFrame, seed: int = 1) -> DataFrame:
    """One example for each text of a seekable store.

    ``(doc_id, n, form, prefix_chars, middle_chars, output, output_sha256)``:
    ``n`` counts the text's units, ``output`` is the example, and the lengths
    are null where it is the plain text. ``seed`` and the id alone decide about
    the cuts and the form, so another seed gives other examples. Empty texts
    and those that hold a mark stay plain. Rows with a null id are cut alike.
    """
    return store.mapInArrow(
        partial(_example_batches, seed=seed),
        "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string, output_sha256 string",
    )


def restored(output: Column, form: Column) -> Column:
    """The text from which an example was made."""
    parts = F.split(output, "|".join(MARKS), -1)
    order = F.when(form == "psm", F.array(*map(F.lit, (1, 3, 2)))).otherwise(F.array(*map(F.lit, (2, 3, 1))))
    return F.when(form == "plain", output).otherwise(F.array_join(F.transform(order, lambda i: F.get(parts, i)), ""))
