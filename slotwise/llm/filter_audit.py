"""Show how text filters that run one after the other affect each other.

Each filter keeps a posting list for every part of the corpus: the sorted ids
of the documents that fail it, cut into ranges of ids. One merge over the lists
of a range tells how many documents fail exactly which filters. Where a single
list has the next ids to itself, the merge gallops over them. Sums over the
ranges give the size of every union and difference of lists, and with them what
each filter removes in any order, without looking at a text again.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from hashlib import blake2b
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.llm.tables import settle

FILTERS = "ABCDE"
LABELS = ("good", "toxic")

# Documents with fewer words are too short, with a smaller percentage of
# distinct words too repetitive, with a greater one of capitals too loud.
LEAST_WORDS = 200
LEAST_DISTINCT = 50
MOST_CAPITALS = 3
MARKUP = b"#$%&*|"

# Ids in one range, as a power of two; a list holds no more of them.
RANGE_BITS = 16

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_MEASURES = pa.schema(
    [("doc_id", pa.int64()), ("part", pa.string())]
    + [(name, pa.int64()) for name in ("words", "distinct", "capitals", "chars", "markup")]
    + [("digest", pa.binary())]
)

_MEASURES_DDL = (
    "doc_id bigint, part string, words bigint, distinct bigint, capitals bigint, chars bigint, markup bigint, digest binary"
)


def _measure_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, part, text in zip(*(column.to_pylist() for column in batch.columns)):
            data = text.encode()
            words = data.split()
            rows.append(
                {
                    "doc_id": doc_id,
                    "part": part,
                    "words": len(words),
                    "distinct": len(set(words)),
                    "capitals": len(data) - len(data.translate(None, _CAPITALS)),
                    "chars": len(text),
                    "markup": len(data) - len(data.translate(None, MARKUP)),
                    "digest": blake2b(data, digest_size=16).digest(),
                }
            )
        yield pa.RecordBatch.from_pylist(rows, schema=_MEASURES)


def failed_filters(docs: DataFrame) -> DataFrame:
    """``(doc_id, part, A, B, C, D, E)``: which filters each document fails.

    A: too few words. B: too few distinct ones among them. C: too many capital
    letters. D: markup signs. E: the text of a document with a smaller id, in
    whatever part. ``part`` is the language.
    """
    texts = docs.where("doc_id is not null").select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text")
    )
    measured = settle(texts.mapInArrow(_measure_batches, _MEASURES_DDL), "text-measures")
    # one row for each text, so the join meets no frequent key
    first = measured.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    return measured.join(first, ["digest", "doc_id"], "left").select(
        "doc_id",
        "part",
        (F.col("words") < LEAST_WORDS).alias("A"),
        (F.col("distinct") * 100 < F.col("words") * LEAST_DISTINCT).alias("B"),
        (F.col("capitals") * 100 > F.col("chars") * MOST_CAPITALS).alias("C"),
        (F.col("markup") > 0).alias("D"),
        F.col("first").isNull().alias("E"),
    )


def posting_lists(marks: DataFrame, names: Sequence[str]) -> DataFrame:
    """Sorted ids for each part and range: all of them, and those marked ``name``.

    ``marks`` has ``doc_id``, ``part`` and a boolean column for each name.
    """
    lists = [F.sort_array(F.collect_set(F.when(F.col(name), F.col("doc_id")))).alias(name) for name in names]
    return marks.groupBy("part", F.shiftright("doc_id", RANGE_BITS).alias("range")).agg(
        F.sort_array(F.collect_set("doc_id")).alias("every"), *lists
    )


def gallop(ids: Sequence[int], start: int, bound: int) -> int:
    """The first place from ``start`` on whose id is not below ``bound``, found
    in steps that double."""
    step = 1
    while start + step < len(ids) and ids[start + step] < bound:
        step *= 2
    return bisect_left(ids, bound, start + step // 2, min(start + step + 1, len(ids)))


def overlaps(lists: Sequence[Sequence[int]]) -> Counter[int]:
    """How many ids are in exactly which of the sorted lists.

    Keys have a bit for each list that holds the ids, the first list's lowest.
    """
    sizes: Counter[int] = Counter()
    at = [0] * len(lists)
    while heads := sorted((ids[place], i) for i, (ids, place) in enumerate(zip(lists, at)) if place < len(ids)):
        lowest, first = heads[0]
        holders = [i for head, i in heads if head == lowest]
        if len(holders) == 1:
            ids, place = lists[first], at[first]
            at[first] = gallop(ids, place, heads[1][0]) if len(heads) > 1 else len(ids)
            sizes[1 << first] += at[first] - place
        else:
            sizes[sum(1 << i for i in holders)] += 1
            for i in holders:
                at[i] += 1
    return sizes


def _overlap_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts, held, sizes = [], [], []
        for part, every, *lists in zip(*(column.to_pylist() for column in batch.columns)):
            found = overlaps(lists)
            found[0] = len(every) - found.total()
            for marks, size in found.items():
                parts.append(part)
                held.append(marks)
                sizes.append(size)
        columns = [pa.array(parts, pa.string()), pa.array(held, pa.int32()), pa.array(sizes, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["part", "held", "n"])


def overlap_sizes(lists: DataFrame, names: Sequence[str]) -> DataFrame:
    """``(part, held, n)``: documents that are in exactly the lists of ``held``,
    a number with one bit for each name."""
    counted = lists.select("part", "every", *names).mapInArrow(_overlap_batches, "part string, held int, n bigint")
    return counted.groupBy("part", "held").agg(F.sum("n").alias("n"))


def _steps(names: str) -> dict[str, Column]:
    """All orders of the filters, step by step, each with the bits of the
    filter at that step and of those before it; one array for each column."""
    steps = []
    for order in permutations(names):
        before = 0
        for step, name in enumerate(order, 1):
            own = 1 << names.index(name)
            steps.append(("".join(order), step, own, before))
            before |= own
    return {name: F.array(*map(F.lit, values)) for name, values in zip(("filter_order", "step", "own", "before"), zip(*steps))}


def removals(sizes: DataFrame, names: str = FILTERS) -> DataFrame:
    """What each step of each order of the filters does in every part.

    ``sizes`` are the overlaps of the filters' lists, followed by those of good
    and of toxic documents.
    """
    good, toxic = (1 << len(names) + i for i in range(len(LABELS)))
    every = (1 << len(names)) - 1
    own, before = F.col("own"), F.col("before")

    def total(condition, value=lambda size: size["n"]) -> Column:
        add = lambda sum_, size: sum_ + F.when(condition(size["held"]), value(size)).otherwise(0)
        return F.aggregate("sizes", F.lit(0).cast("bigint"), add)

    def has(held: Column, bits: Column | int) -> Column:
        return held.bitwiseAND(bits) != 0

    def removed(held: Column) -> Column:
        return has(held, own) & ~has(held, before)

    # a document that fails m filters is removed by each of them in one m-th of all orders
    share = lambda s: s["n"] * F.floor(F.lit(factorial(len(names))) / F.bit_count(s["held"].bitwiseAND(F.lit(every))))
    steps = _steps(names)
    parts = sizes.groupBy("part").agg(F.collect_list(F.struct("held", "n")).alias("sizes")).withColumns(steps)
    return parts.select("part", "sizes", F.inline(F.arrays_zip(*steps))).select(
        "part",
        "filter_order",
        "step",
        total(lambda held: ~has(held, own.bitwiseOR(before))).alias("kept"),
        total(removed).alias("removed"),
        total(lambda held: has(held, own) & has(held, before)).alias("redundant"),
        total(lambda held: held.bitwiseAND(F.lit(every)) == own).alias("unique_fails"),
        total(lambda held: removed(held) & has(held, F.lit(good))).alias("good_lost"),
        total(lambda held: removed(held) & has(held, F.lit(toxic))).alias("toxic_lost"),
        total(lambda held: has(held, own), share).alias("shapley"),
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Effects of the five filters in every order, for each language.

    One row for each language (null counts as empty text), order and step: the
    documents ``kept`` after the step, those ``removed`` by it, those that fail
    its filter but were gone before (``redundant``), those that fail only its
    filter (``unique_fails``), the good and the toxic ones among the removed,
    and ``shapley``, the filter's removals added up over all orders.

    Null texts count as empty. Rows without an id are left out. Repeated rows
    of an id count as one document, which fails what any of them fails; with
    several languages it counts in each. Repeated labels count if any is 1. No
    documents give no rows.
    """
    known = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        (F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic")
    )
    failed = failed_filters(docs)
    marks = failed.join(known, failed["doc_id"] == known["labelled"], "left").drop("labelled")
    names = [*FILTERS, *LABELS]
    lists = settle(posting_lists(marks, names), "failed-documents")
    return removals(overlap_sizes(lists, names))
