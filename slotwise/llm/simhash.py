"""Near-duplicate texts by SimHash fingerprints that differ in a few bits.

Two fingerprints within ``reach`` bits of each other agree on all but
``reach`` of their eight bytes at least. So each distinct fingerprint goes
into one bucket for every choice of ``reach`` bytes to leave out, and every
close pair meets in some bucket. A bucket's members differ only in the bytes
left out, which bounds its size whatever the corpus (65,536 for two bytes).

Inside the buckets the comparison is bit-sliced: the fingerprints are stored
as 64 bit planes, and bitwise counters with carries work out the distances of
many pairs at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.components import connected_components
from slotwise.llm.tables import settle

SHINGLE_WORDS = 3
REACH = 2
HASH_SEED = 42

_BYTES = 8
_CHUNK = 1 << 16

# Pairs that are compared at a time, and given up as soon as all are too far apart.
_BLOCK_PAIRS = 1 << 13

# Distinct fingerprints that one task deals into buckets.
_TASK_MARKS = 20_000


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit integer.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text of fewer than ``width`` words is one shingle; a null text or one
    without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    total = len(words) - width + 1
    set_bits = np.zeros(64, dtype=np.int64)
    for start in range(0, total, _CHUNK):
        size = min(_CHUNK, total - start)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED, size)), dtype="<u8", count=size)
        set_bits += _planes(hashes).sum(axis=0, dtype=np.uint32)
    majority = np.packbits(set_bits * 2 > total, bitorder="little")
    return int(majority.view("<i8")[0])


def _planes(values: np.ndarray) -> np.ndarray:
    """One row of 64 bits for each value, lowest bit first."""
    return np.unpackbits(values.view(np.uint8).reshape(-1, _BYTES), axis=1, bitorder="little")


def _fingerprint_batches(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        marks = [fingerprint(text.as_py(), width) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks, pa.int64())], ["doc_id", "fingerprint"])


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` for every row of ``docs``, from its whole text."""
    return docs.select("doc_id", "text").mapInArrow(
        partial(_fingerprint_batches, width=width), "doc_id bigint, fingerprint bigint"
    )


def _beyond(planes: np.ndarray, reach: int, pairs: int) -> np.ndarray:
    """Which pairs differ in more than ``reach`` bits, as packed bits.

    ``planes`` holds, for each bit position, the packed differences of all
    pairs. The counters start so high that the carry out of the last one
    tells that a pair has gone beyond ``reach``; once all have, the rest of
    the planes is left unread.
    """
    width = max(1, reach.bit_length())
    start = (1 << width) - 1 - reach
    counters = [np.full(planes.shape[1], 255 * (start >> i & 1), dtype=np.uint8) for i in range(width)]
    over = np.packbits(np.arange(planes.shape[1] * 8) >= pairs)
    for plane in planes:
        if not plane.any():
            continue
        carry = plane
        for i in range(width):
            counters[i], carry = counters[i] ^ carry, counters[i] & carry
        over |= carry
        if over.min() == 255:
            break
    return over


def close_roots(marks: np.ndarray, sizes: np.ndarray, reach: int) -> np.ndarray:
    """For each fingerprint the position of a representative of its group.

    ``marks`` lists buckets one after the other, the largest first, with
    ``sizes`` members each. Members of a bucket within ``reach`` bits of each
    other, directly or through others, get the same representative.
    """
    bits = np.ascontiguousarray(_planes(np.ascontiguousarray(marks, dtype="<u8")).T)
    bucket = np.repeat(np.arange(len(sizes)), sizes)
    ends = np.cumsum(sizes)
    root = np.arange(len(marks))
    for lag in range(1, int(sizes.max(initial=0))):
        active = int(ends[np.searchsorted(-sizes, -lag, side="left") - 1])  # rows of buckets with more than lag members
        pairs = active - lag
        differences = np.packbits(bits[:, :pairs] ^ bits[:, lag:active], axis=1)
        blocks = range(0, pairs, _BLOCK_PAIRS)
        apart = [
            _beyond(differences[:, at // 8 : (at + _BLOCK_PAIRS) // 8], reach, min(_BLOCK_PAIRS, pairs - at)) for at in blocks
        ]
        close = np.unpackbits(np.concatenate(apart), count=pairs) == 0
        left = np.flatnonzero(close & (bucket[:pairs] == bucket[lag:active]))
        left = left[root[left] != root[left + lag]]
        if len(left):
            for a, b in zip(left.tolist(), (left + lag).tolist()):
                a, b = _find(root, a), _find(root, b)
                root[max(a, b)] = min(a, b)
            while (higher := root[root]).tolist() != root.tolist():
                root = higher
    return root


def _find(root: np.ndarray, i: int) -> int:
    while root[i] != i:
        i = int(root[i])
    return i


def _link_batches(batches: Iterable[pa.RecordBatch], reach: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column(0)
        sizes = np.diff(lists.offsets.to_numpy())
        members = lists.flatten()
        marks = members.field("fingerprint").to_numpy().view(np.uint64)
        ids = members.field("first_id").to_numpy(zero_copy_only=False)
        order = np.argsort(-sizes, kind="stable")
        starts = np.cumsum(sizes) - sizes
        sizes = sizes[order]
        rows = np.repeat(starts[order] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        root = close_roots(marks[rows], sizes, reach)
        linked = np.flatnonzero(root != np.arange(len(root)))
        ids = ids[rows]
        yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])


def _bucket_masks(reach: int) -> list[int]:
    """Masks that clear ``reach`` of the eight bytes, as signed integers."""
    masks = []
    for left_out in combinations(range(_BYTES), reach):
        mask = sum(0xFF << 8 * i for i in range(_BYTES) if i not in left_out)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def close_fingerprint_links(marks: DataFrame, reach: int = REACH) -> DataFrame:
    """Links ``(a, b)`` between ``first_id`` values of close fingerprints.

    ``marks`` has one row ``(fingerprint, first_id)`` for each distinct
    fingerprint. The links join all fingerprints within ``reach`` bits of each
    other, directly or through further links; they are a few for each
    fingerprint, not one for each close pair.
    """
    # the fingerprints are few bytes, but give many rows
    tasks = -(-marks.count() // _TASK_MARKS)
    keys = F.array(*(F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in _bucket_masks(reach)))
    buckets = (
        marks.where(F.col("first_id").isNotNull())
        .repartition(max(1, tasks), "fingerprint")
        .select("fingerprint", "first_id", F.posexplode(keys).alias("choice", "key"))
        .groupBy("choice", "key")
        .agg(F.collect_list(F.struct("fingerprint", "first_id")).alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )
    return buckets.mapInArrow(partial(_link_batches, reach=reach), "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, width: int = SHINGLE_WORDS, reach: int = REACH) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over
    fingerprints at most ``reach`` bits apart, the document's own included.
    Documents without words share fingerprint 0 and are linked like any other.
    Rows with a null ``doc_id`` get a component only through other documents.
    Repeated rows give repeated results; an empty table gives an empty one.
    """
    marked = settle(fingerprints(docs, width), "fingerprints")
    distinct = settle(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(close_fingerprint_links(distinct, reach))
    named = distinct.join(groups, distinct["first_id"] == groups["node"], "left").select(
        F.col("fingerprint").alias("mark"), F.coalesce("component", "first_id").alias("component_id")
    )
    return marked.join(named, marked["fingerprint"] == named["mark"]).select("doc_id", "fingerprint", "component_id")
