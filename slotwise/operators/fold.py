"""An order-dependent running mean over groups of any size.

The stepwise mean rounds after every merge, so it has no associative partial
form and each group must be folded in order. Collecting a group into an
array would hold it in memory at once; instead the rows are hash-partitioned
on the group key, sorted within partitions, and streamed through one pass
that keeps only the running mean and count of the current group. Memory per
task stays at one Arrow batch however many copies a group has.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from slotwise.functions.numbers import EXACT_LIMIT


def _fold_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    key = None
    a = 0.0
    m = 0
    out_keys_t: list = []
    out_keys_l: list = []
    out_a: list = []
    for pdf in batches:
        ks = pdf["_bucket_us"].to_numpy()
        ls = pdf["Location"].to_numpy()
        bs = pdf["TempAvg"].to_numpy(dtype="float64")
        ns = pdf["TempCnt"].to_numpy(dtype="int64")
        for i in range(len(pdf)):
            k = (int(ks[i]), ls[i])
            b = float(bs[i])
            n = int(ns[i])
            if k != key:
                if key is not None:
                    out_keys_t.append(key[0])
                    out_keys_l.append(key[1])
                    out_a.append(a)
                key, a, m = k, b, n
            else:
                a = (a * m + b * n) / (m + n)
                if abs(a) < EXACT_LIMIT:
                    a = math.floor(a * 100 + 0.5) / 100
                m = m + n
        if len(out_a) >= 10000:
            yield pd.DataFrame({"_bucket_us": out_keys_t, "Location": out_keys_l, "TempAvg": out_a})
            out_keys_t, out_keys_l, out_a = [], [], []
    if key is not None:
        out_keys_t.append(key[0])
        out_keys_l.append(key[1])
        out_a.append(a)
    if out_a:
        yield pd.DataFrame({"_bucket_us": out_keys_t, "Location": out_keys_l, "TempAvg": out_a})


_OUT = T.StructType(
    [
        T.StructField("_bucket_us", T.LongType()),
        T.StructField("Location", T.StringType()),
        T.StructField("TempAvg", T.DoubleType()),
    ]
)


def stepwise_mean_by_group(rows: DataFrame, order: list[str]) -> DataFrame:
    """Fold ``TempAvg``/``TempCnt`` of ``rows`` per ``(_bucket_us, Location)``
    in ``order``; returns ``_bucket_us, Location, TempAvg``."""
    keys = ["_bucket_us", "Location"]
    prepared = (
        rows.select(*keys, *[c for c in order if c not in keys], "TempAvg", "TempCnt")
        .repartition(*keys)
        .sortWithinPartitions(*keys, *order)
    )
    return prepared.mapInPandas(_fold_batches, _OUT)
