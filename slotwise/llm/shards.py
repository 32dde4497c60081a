"""Deal documents into shards of nearly equal size, by way of fixed slots.

Records hash into a fixed number of virtual slots that never changes. Their
bytes are summed by slot, and a small map says which shard owns each slot.
The map is a stored table with a version: to rebalance, a few slots are
moved in a new version of it, and the other records stay where they are.
"""

from __future__ import annotations

from heapq import heapify, heapreplace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.config import fresh_dir
from slotwise.llm.tables import settle
from slotwise.streaming.common import read_if_exists

SLOTS = 4096

# Bytes that a stored record takes besides its text.
RECORD_BYTES = 8

# A shard may be this share above the mean size before slots leave it.
TOLERANCE = 0.01


def sized_records(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``(doc_id, size, text_crc32, virtual_slot)`` for every row of ``docs``."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(RECORD_BYTES)).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
    ).withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(slots)).cast("int"))


def first_map(slot_bytes: dict[int, int], shards: int, slots: int = SLOTS) -> list[int]:
    """The owner of each slot: the largest slots first, each to the shard
    with the fewest bytes so far."""
    loads = [(0, shard) for shard in range(shards)]
    heapify(loads)
    owners = [0] * slots
    for slot in sorted(range(slots), key=lambda s: (-slot_bytes.get(s, 0), s)):
        load, shard = loads[0]
        owners[slot] = shard
        heapreplace(loads, (load + slot_bytes.get(slot, 0), shard))
    return owners


def edited_map(owners: list[int], slot_bytes: dict[int, int], shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """``owners`` with as few slots moved as it takes to even out the shards.

    Slots of shards that no longer exist move first. Then, while the fullest
    shard is over the mean by more than ``tolerance``, it gives the slot that
    best fits the gap to the emptiest one.
    """
    owners = list(owners)
    loads = [0] * shards
    for slot, shard in enumerate(owners):
        if shard < shards:
            loads[shard] += slot_bytes.get(slot, 0)
    for slot, shard in enumerate(owners):
        if shard >= shards:
            owners[slot] = loads.index(min(loads))
            loads[owners[slot]] += slot_bytes.get(slot, 0)
    mean = sum(loads) / shards
    while max(loads) > mean * (1 + tolerance):
        full, empty = loads.index(max(loads)), loads.index(min(loads))
        gap = loads[full] - loads[empty]
        fits = [(abs(gap / 2 - n), s) for s, n in slot_bytes.items() if owners[s] == full and 0 < n < gap]
        if not fits:
            break
        slot = min(fits)[1]
        owners[slot] = empty
        loads[full] -= slot_bytes[slot]
        loads[empty] += slot_bytes[slot]
    return owners


def slot_sizes(records: DataFrame) -> tuple[dict[int, int], dict[int, int]]:
    """Bytes and records of each slot; at most one entry for each slot."""
    rows = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("size").alias("records")).collect()
    return {r.virtual_slot: r.bytes for r in rows}, {r.virtual_slot: r.records for r in rows}


def slot_map(spark: SparkSession, owners: list[int], slot_records: dict[int, int], version: int, map_dir: str) -> DataFrame:
    """The map, written to ``map_dir`` beside its earlier versions, as a table ``(version, virtual_slot, shard, first_position)``.

    ``first_position`` is how many records of the same shard lie in earlier
    slots. The table has one row for each slot, whatever the input's size.
    """
    rows, filled = [], {}
    for slot, shard in enumerate(owners):
        rows.append(f"({version}, {slot}, {shard}, {filled.get(shard, 0)}L)")
        filled[shard] = filled.get(shard, 0) + slot_records.get(slot, 0)
    names = "version, virtual_slot, shard, first_position"
    table = spark.sql(f"SELECT * FROM VALUES {', '.join(rows)} AS slots({names})")
    table.coalesce(1).write.parquet(f"{map_dir}/map_version={version}")
    return spark.read.schema(table.schema).parquet(f"{map_dir}/map_version={version}")


def latest_owners(spark: SparkSession, map_dir: str) -> tuple[int, list[int]]:
    """The latest version of the stored map and its owner of each slot; 0 and
    none if there is no map yet."""
    maps = read_if_exists(spark, map_dir)
    version = maps and maps.agg(F.max("version")).first()[0]
    if version is None:
        return 0, []
    return version, [row.shard for row in maps.where(F.col("version") == version).orderBy("virtual_slot").collect()]


def shard_documents(docs: DataFrame, shards: int, slots: int = SLOTS, map_dir: str | None = None) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, position)`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus eight for the record, a null text
    counting as empty. The shards' sizes are as equal as whole slots allow.
    ``position`` numbers the records of each shard from 0 without gaps. Rows
    with a null ``doc_id`` are dealt by their text; equal rows share a slot.
    An empty table gives an empty one.

    ``map_dir`` is where the slot map is kept. If it has a map of an earlier
    run, a new version of that is made, in which only so many slots move as it
    takes to even out the shards, also when their number has changed. A map
    keeps its number of slots.
    """
    spark = docs.sparkSession
    map_dir = map_dir or fresh_dir(spark, "slot-map")
    version, earlier = latest_owners(spark, map_dir)
    slots = len(earlier) or slots
    records = settle(sized_records(docs, slots), "sized-records")
    slot_bytes, slot_records = slot_sizes(records)
    owned = edited_map(earlier, slot_bytes, shards) if earlier else first_map(slot_bytes, shards, slots)
    owners = slot_map(spark, owned, slot_records, version + 1, map_dir)
    in_slot = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")) - 1
    return (
        records.withColumn("in_slot", in_slot)
        .join(F.broadcast(owners), "virtual_slot")
        .select(
            "doc_id", "size", "text_crc32", "shard", (F.col("first_position") + F.col("in_slot")).alias("position")
        )
    )
