"""Shards of equal size, and maps that change little."""

import tempfile
from collections import Counter
from zlib import crc32

from slotwise.llm.shards import edited_map, first_map, shard_documents


def test_sizes_and_positions(table, prose):
    texts = [prose(5 + i * 37 % 200, i) for i in range(2000)] + [None, "", "é" * 3000, None]
    rows = shard_documents(table(texts, ", shard int, size int, slots int"), 7).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    loads = Counter()
    for r in rows:
        content = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(content) + 8, crc32(content))
        loads[r.shard] += r.size
    assert set(loads) == set(range(7))
    assert max(loads.values()) - min(loads.values()) < 0.01 * min(loads.values())
    for shard in range(7):
        positions = sorted(r.position for r in rows if r.shard == shard)
        assert positions == list(range(len(positions)))


def test_repeated_rows_null_ids_and_no_rows(table):
    rows = shard_documents(table([(1, "a")] * 3 + [(None, "b"), (None, "c")]), 2).collect()
    assert len(rows) == 5 and len({(r.shard, r.position) for r in rows}) == 5
    assert shard_documents(table([]), 3).count() == 0


def test_rebalancing_moves_few_slots():
    sizes = {slot: 100 + slot * 7919 % 400 for slot in range(1000)}
    owners = first_map(sizes, 8, 1000)
    assert edited_map(owners, sizes, 8) == owners
    grown = edited_map(owners, sizes, 9)
    moved = [slot for slot in range(1000) if grown[slot] != owners[slot]]
    assert len(moved) < 1000 / 9 * 1.5
    assert {grown[slot] for slot in moved} == {8}
    shrunk = edited_map(owners, sizes, 7)
    assert max(shrunk) == 6 and all(shrunk[s] == owners[s] for s in range(1000) if owners[s] < 6)
    loads = Counter()
    for slot, shard in enumerate(shrunk):
        loads[shard] += sizes[slot]
    assert max(loads.values()) <= 1.02 * sum(loads.values()) / 7


def test_later_runs_edit_the_stored_map(spark, table, prose):
    texts = [prose(5 + i * 37 % 200, i) for i in range(1500)]
    map_dir = tempfile.mkdtemp(prefix="slot-map-")
    owners = []
    for count, shards in ((1400, 5), (1500, 5), (1500, 6)):
        rows = shard_documents(table(texts[:count]), shards, map_dir=map_dir).collect()
        loads = Counter()
        for r in rows:
            loads[r.shard] += r.size
        assert len(loads) == shards and max(loads.values()) < 1.02 * sum(loads.values()) / shards
        owners.append({r.doc_id: r.shard for r in rows})
    stored = spark.read.parquet(map_dir)
    assert sorted(r.version for r in stored.select("version").distinct().collect()) == [1, 2, 3]
    moved = [sum(before[i] != after[i] for i in before) for before, after in zip(owners, owners[1:])]
    assert moved[0] < 1400 * 0.05
    assert moved[1] < 1500 / 6 * 1.3
