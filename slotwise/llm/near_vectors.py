"""Near-duplicate embeddings by locality-sensitive hashing with exact checks.

Vectors of length 1 are projected on random directions whose entries follow a
normal distribution, which is stable under Euclidean distance. Each
projection is cut into cells; a few cells together name a bucket, and several
tables of buckets make sure that close vectors meet in one of them. Inside a
bucket the cosines are worked out exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.components import connected_components
from slotwise.llm.tables import settle

COSINE = 0.9

# Share of the pairs just at the threshold that must meet in a bucket; closer
# pairs meet more often.
RECALL = 0.97

# Width of a projection's cells, for vectors of length 1.
CELL = 2.0

# Unrelated vectors that a vector may meet in one table.
STRANGERS = 500

# Buckets are compared in tiles of about this many vectors a side.
TILE = 2048

SEED = 11


def meeting_chance(distance: float) -> float:
    """How likely one projection puts two vectors this far apart in one cell."""
    ratio = CELL / distance
    outside = math.erfc(ratio / math.sqrt(2))
    return 1 - outside - 2 / (math.sqrt(2 * math.pi) * ratio) * (1 - math.exp(-(ratio**2) / 2))


def table_plan(rows: int, cosine: float = COSINE, recall: float = RECALL) -> tuple[int, int]:
    """Projections in a table and number of tables for so many vectors.

    Enough projections to part unrelated vectors, which lie at a right angle
    to each other, and enough tables to reach the recall.
    """
    strange, close = meeting_chance(math.sqrt(2)), meeting_chance(math.sqrt(2 - 2 * cosine))
    projections = max(1, math.ceil(math.log(max(rows, 1) / STRANGERS) / -math.log(strange)))
    return projections, math.ceil(math.log(1 - recall) / math.log(1 - close**projections))


def bucket_keys(vectors: np.ndarray, projections: int, tables: int) -> np.ndarray:
    """One bucket number for each vector (row) and table (column)."""
    random = np.random.default_rng([SEED, vectors.shape[1]])
    directions = random.normal(size=(vectors.shape[1], tables * projections))
    shifts = random.uniform(0, CELL, tables * projections)
    cells = np.floor((vectors @ directions + shifts) / CELL).astype(np.int64).reshape(-1, tables, projections)
    factors = random.integers(1, 1 << 62, projections) | 1
    return (cells * factors).sum(axis=2) + vectors.shape[1]


def _unit(lists: pa.ListArray) -> np.ndarray:
    vectors = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _key_batches(batches: Iterable[pa.RecordBatch], projections: int, tables: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = np.diff(batch.column("embedding").offsets.to_numpy())
        for length in np.unique(lengths):
            rows = batch.filter(pa.array(lengths == length))
            keys = bucket_keys(_unit(rows.column("embedding")), projections, tables)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), tables).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*rows.columns, lists], [*rows.schema.names, "keys"])


def _tile_links(tile: pa.Table, cosine: float) -> pa.Table:
    """Links between the two sides of a tile, which are the same side if the
    tile is on the diagonal: for each vector how many vectors it links with,
    and the smallest id it reaches in the tile."""
    tile = tile.combine_chunks()
    side = tile.column("side").to_numpy()
    ids, copies = tile.column("first_id").to_numpy(), tile.column("copies").to_numpy()
    table = tile.column("table")[0].as_py()
    vectors = _unit(tile.column("embedding").chunk(0))
    keys = tile.column("keys").chunk(0).flatten().to_numpy().reshape(len(ids), -1)
    rows = np.flatnonzero(side == 0)
    diagonal = bool(tile.column("diagonal")[0].as_py())
    columns = rows if diagonal else np.flatnonzero(side == 1)
    close = vectors[rows] @ vectors[columns].T >= cosine
    if diagonal:
        np.fill_diagonal(close, False)
    for earlier in range(table):  # such pairs have met before
        close &= keys[rows, earlier][:, None] != keys[columns, earlier]
    links, low = np.zeros(len(ids), dtype=np.int64), ids.copy()
    links[rows] += close @ copies[columns]
    if not diagonal:
        links[columns] += copies[rows] @ close
    linked = np.flatnonzero(links)
    top = np.iinfo(np.int64).max
    while len(linked) and len(rows) and len(columns):
        before = low.copy()
        low[rows] = np.minimum(low[rows], np.where(close, low[columns], top).min(axis=1))
        low[columns] = np.minimum(low[columns], np.where(close, low[rows][:, None], top).min(axis=0))
        if (before == low).all():
            break
    return pa.table({"node": ids[linked], "links": links[linked], "low": low[linked]})


def near_vector_groups(
    vectors: DataFrame, cosine: float = COSINE, recall: float = RECALL, tile: int = TILE
) -> DataFrame:
    """``(vec_id, n_links, component_id)`` for every row of ``vectors``.

    ``n_links`` counts the other rows with a cosine of ``cosine`` or more,
    ``component_id`` is the smallest ``vec_id`` that can be reached over such
    links. No link below the threshold is made; of those above it at least a
    share of about ``recall`` is found. Equal vectors are compared once and
    counted as often as they occur. Vectors that are null, empty or zero, or
    hold a null or a value that is not finite, link with nothing; vectors of
    different lengths never link. Rows need an id to be linked.
    """
    rows = vectors.select("vec_id", "embedding")
    sound = F.coalesce(
        F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        & F.exists("embedding", lambda x: x != 0)
        & F.col("vec_id").isNotNull(),
        F.lit(False),
    )
    distinct = settle(
        rows.where(sound).groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count("vec_id").alias("copies")),
        "distinct-vectors",
    )
    projections, tables = table_plan(distinct.count(), cosine, recall)
    keyed = settle(
        distinct.mapInArrow(
            partial(_key_batches, projections=projections, tables=tables),
            "embedding array<float>, first_id bigint, copies bigint, keys array<bigint>",
        ),
        "vector-buckets",
    )
    met = settle(
        _tiles(keyed, tile).groupBy("table", "key", "length", "row", "column").applyInArrow(
            lambda rows: _tile_links(rows, cosine), "node bigint, links bigint, low bigint"
        ),
        "vector-links",
    )
    counts = met.groupBy("node").agg(F.sum("links").alias("others"))
    groups = connected_components(met.select("node", "low")).withColumnRenamed("node", "member")
    named = (
        distinct.join(counts, distinct["first_id"] == counts["node"], "left")
        .join(groups, F.col("first_id") == F.col("member"), "left")
        .select(
            F.col("embedding").alias("shared"),
            (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links"),
            F.coalesce("component", "first_id").alias("component"),
        )
    )
    return rows.join(named, sound & (rows["embedding"] == named["shared"]), "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    )


def _tiles(keyed: DataFrame, tile: int) -> DataFrame:
    """Rows of all buckets that hold more than one vector, dealt into tiles.

    A bucket is cut into parts of about ``tile`` vectors, and each two parts
    make a tile, as does each part with itself. So no task gets more than two
    parts, however many vectors share a bucket.
    """
    in_table = keyed.select("*", F.size("embedding").alias("length"), F.posexplode("keys").alias("table", "key"))
    bucket = ["table", "key", "length"]
    parts = in_table.groupBy(*bucket).agg(F.count("first_id").alias("size")).where("size > 1")
    parts = parts.select(*bucket, F.ceil(F.col("size") / tile).cast("int").alias("parts"))
    own, other = F.col("own"), F.col("other")
    return (
        in_table.join(parts, bucket)
        .withColumn("own", F.pmod(F.xxhash64("first_id"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            *bucket,
            F.least(own, other).alias("row"),
            F.greatest(own, other).alias("column"),
            (own > other).cast("int").alias("side"),
            (own == other).alias("diagonal"),
            "first_id",
            "copies",
            "embedding",
            "keys",
        )
    )
