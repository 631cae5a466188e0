from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from shelfcast.llm.sharding import assign_shards, balance_slots, load_slot_map
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, table


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    return list(
        enumerate(
            [
                *EDGE_CASE_TEXTS * 3,
                *(generate_text(rng, rng.randint(1, 60)) for _ in range(3000)),
            ]
        )
    )


def placed(docs, slot_map) -> list:
    """Assign shards, assert that they are balanced with contiguous positions, and return the rows."""
    assigned_rows = assign_shards(docs, slot_map).collect()
    positions = defaultdict(list)
    shard_bytes = Counter()
    for row in assigned_rows:
        positions[row.shard].append(row.position)
        shard_bytes[row.shard] += len((row.text or "").encode()) + 1
    assert sorted(positions) == list(range(slot_map.shards))
    assert all(
        sorted(shard_positions) == list(range(len(shard_positions)))
        for shard_positions in positions.values()
    )
    assert max(shard_bytes.values()) < 1.01 * min(shard_bytes.values())
    assert shard_bytes.total() == sum(slot_map.slot_bytes)
    return assigned_rows


def test_identical_texts_share_a_shard_and_other_columns_pass_through(
    spark, rows, tmp_path
):
    docs = table(spark, [*rows, *rows[:50], (None, "no id")])
    assigned_rows = placed(docs, balance_slots(docs, str(tmp_path), 8))
    assert len(assigned_rows) == len(rows) + 50
    assert len({(row.text, row.shard) for row in assigned_rows}) == len(
        {text for _, text in rows}
    )
    assert {(row.lane, row.ahead, row.size) for row in assigned_rows} == {
        ("my lane", "my ahead", "my size")
    }


def test_duplicates_exceeding_shard_capacity_are_spread_across_shards(
    spark, rows, tmp_path
):
    docs = table(
        spark,
        [*rows, *((doc_id, "the same text " * 12) for doc_id in range(10_000, 11_500))],
    )
    slot_map = balance_slots(docs, str(tmp_path), 8)
    assert len(slot_map.overflowing) == 1
    assert (
        len({row.shard for row in placed(docs, slot_map) if row.doc_id >= 10_000}) == 8
    )


def test_resharding_minimizes_data_movement_and_keeps_old_versions_readable(
    spark, rows, tmp_path
):
    docs, path = table(spark, rows), str(tmp_path)
    map_v1, map_v2, map_v3 = (balance_slots(docs, path, shards) for shards in (8, 9, 7))
    initial, scaled_up, scaled_down = (
        {row.doc_id: row.shard for row in placed(docs, slot_map)}
        for slot_map in (map_v1, map_v2, map_v3)
    )
    assert (
        sum(map_v2.slot_bytes[slot] for slot in map_v2.moved_since(map_v1))
        < 1.02 * sum(map_v2.slot_bytes) / 9
    )
    assert {
        scaled_up[doc_id] for doc_id in initial if scaled_up[doc_id] != initial[doc_id]
    } == {8}
    assert {
        scaled_up[doc_id]
        for doc_id in initial
        if scaled_up[doc_id] != scaled_down[doc_id]
    } == {7, 8}
    assert (load_slot_map(spark, path), load_slot_map(spark, path, version=1)) == (
        map_v3,
        map_v1,
    )
    assert load_slot_map(spark, f"{path}/elsewhere") is None
