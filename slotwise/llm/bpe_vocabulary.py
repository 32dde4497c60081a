"""Vocabulary and merge ranks of a byte-pair tokenizer file."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import lru_cache

import regex


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Vocabulary:
    """``ranks`` tells the rank of a pair of ids by ``pair_key``, ``merged``
    the id that a merge of that rank makes. ``first`` has the id of each byte,
    ``final`` that of each byte at the end of a word."""

    tokens: dict[int, str]
    ranks: dict[int, int]
    merged: list[int]
    first: list[int]
    final: list[int]
    specials: dict[str, int]

    def symbols(self, piece: str) -> list[int]:
        """The ids a piece of text starts with: one for each UTF-8 byte."""
        content = piece.encode()
        found = [self.first[b] for b in content]
        found[-1] = self.final[content[-1]]
        return found


def pair_key(left: int, right: int) -> int:
    return left << 24 | right


def read_vocabulary(definition: bytes) -> Vocabulary:
    """The vocabulary in a tokenizer's JSON definition."""
    content = json.loads(definition)
    model = content["model"]
    ids, end = model["vocab"], model.get("end_of_word_suffix") or ""
    merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    specials = {t["content"]: t["id"] for t in content["added_tokens"]}
    return Vocabulary(
        tokens={i: token for token, i in (*ids.items(), *specials.items())},
        ranks={pair_key(ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)},
        merged=[ids[a + b] for a, b in merges],
        first=[ids[letter] for letter in byte_letters()],
        final=[ids[letter + end] for letter in byte_letters()],
        specials=specials,
    )


@lru_cache(maxsize=1)
def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in such vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the letters from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


def special_pattern(vocabulary: Vocabulary) -> regex.Pattern:
    """Finds special tokens that are written out in a text."""
    return regex.compile("|".join(map(regex.escape, sorted(vocabulary.specials, key=len, reverse=True))) or r"(?!)")


class Memo(dict):
    """Results of ``work`` by argument, for as many arguments as ``limit``.

    When it is full it starts anew; frequent arguments are back at once.
    """

    def __init__(self, work, limit: int):
        super().__init__()
        self.work, self.limit = work, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.work(key)
        return value
