"""Hash-based sharding with a fixed number of virtual slots.

Each record hashes to one of thousands of slots, and a small persisted map assigns each slot to a shard.
Rebalancing or changing the shard count updates the map, so only records in reassigned slots move.
"""

from __future__ import annotations

import dataclasses
import heapq
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.frames import drop_null_ids, with_offsets
from shelfcast.sources.locations import Location


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard mapping, with each slot's size in bytes at creation time.

    Records are hashed by text, so identical texts share a shard. The exception is `overflowing` slots, which
    exceed the target shard size on their own: their records are rehashed by `doc_id` across all slots.
    """

    version: int
    shards: int
    shard_of: list[int]
    slot_bytes: list[int]
    overflowing: list[int]

    def moved_since(self, previous: SlotMap) -> list[int]:
        """Return the slots whose shard assignment has changed since `previous`."""
        return [
            slot
            for slot, shard in enumerate(self.shard_of)
            if shard != previous.shard_of[slot]
        ]


def record_size() -> Column:
    """Return the UTF-8 byte length of `text` (0 if null) plus one byte for a separator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def load_slot_map(
    spark: SparkSession, path: str, version: int | None = None
) -> SlotMap | None:
    """Load a slot map version (the latest by default) from `path`. Return None if there is no latest version yet."""
    directory = Location(spark, path)
    file_name = directory.last_name() if version is None else _file_name(version)
    return (
        SlotMap(**json.loads((directory / file_name).read_text()))
        if file_name
        else None
    )


def balance_slots(
    docs: DataFrame, path: str, n_shards: int, n_slots: int = 4096
) -> SlotMap:
    """Balance the slots of `docs` across shards by size and save the next slot map version under `path`.

    The first version fixes the number of slots. Later versions only move slots out of overloaded or removed
    shards. Duplicate rows are each counted. For an empty table, slots are assigned round-robin.
    """
    previous = load_slot_map(docs.sparkSession, path) or SlotMap(
        0, 0, [-1] * n_slots, [0] * n_slots, []
    )
    n_slots = len(previous.shard_of)
    if not 0 < n_shards <= n_slots:
        raise ValueError(f"shards must be between 1 and {n_slots}")
    sizes = _slot_bytes(docs, n_slots, previous.overflowing)
    target_size = sum(sizes) / n_shards
    oversized_slots = sorted(
        {
            *previous.overflowing,
            *(slot for slot, size in enumerate(sizes) if size > target_size),
        }
    )
    if oversized_slots != previous.overflowing:
        sizes = _slot_bytes(docs, n_slots, oversized_slots)
    slot_map = SlotMap(
        previous.version + 1,
        n_shards,
        _rebalance_slots(previous.shard_of, sizes, n_shards),
        sizes,
        oversized_slots,
    )
    file = Location(docs.sparkSession, path) / _file_name(slot_map.version)
    file.write_text(json.dumps(dataclasses.asdict(slot_map)))
    return slot_map


def assign_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add `virtual_slot`, `shard` and a contiguous, zero-based `position` within the shard to `docs`.

    Existing columns with those names are replaced. Duplicate rows get the same shard but distinct positions.
    """
    slot_to_shard = F.split(F.lit(",".join(map(str, slot_map.shard_of))), ",").cast(
        "array<int>"
    )
    docs_with_slots = drop_null_ids(docs).withColumn(
        "virtual_slot", _hash_slot(len(slot_map.shard_of), slot_map.overflowing)
    )
    return with_offsets(
        docs_with_slots.withColumn("shard", slot_to_shard[F.col("virtual_slot")]),
        "shard",
        F.lit(1),
        "position",
    )


def _hash_slot(n_slots: int, oversized_slots: Sequence[int]) -> Column:
    text_slot = F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(n_slots))
    id_slot = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(n_slots))
    return (
        F.when(text_slot.isin(list(oversized_slots)), id_slot)
        .otherwise(text_slot)
        .cast("int")
    )


def _slot_bytes(
    docs: DataFrame, n_slots: int, oversized_slots: Sequence[int]
) -> list[int]:
    bytes_by_slot = dict(
        drop_null_ids(docs)
        .groupBy(_hash_slot(n_slots, oversized_slots))
        .agg(F.sum(record_size()))
        .collect()
    )
    return [bytes_by_slot.get(slot, 0) for slot in range(n_slots)]


def _rebalance_slots(
    slot_to_shard: Sequence[int], sizes: Sequence[int], n_shards: int
) -> list[int]:
    """Evict slots from overloaded shards, then place unassigned slots, largest first, on the least-loaded shard."""
    slot_to_shard = list(slot_to_shard)
    loads = [0] * n_shards
    target_size = sum(sizes) / n_shards
    for shard, size in zip(slot_to_shard, sizes):
        if 0 <= shard < n_shards:
            loads[shard] += size
    unassigned_slots = []
    for slot in sorted(range(len(sizes)), key=lambda slot: -sizes[slot]):
        shard = slot_to_shard[slot]
        if not 0 <= shard < n_shards:
            unassigned_slots.append(slot)
        elif 0 < sizes[slot] <= loads[shard] - target_size:
            loads[shard] -= sizes[slot]
            unassigned_slots.append(slot)
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in unassigned_slots:
        load, shard = load_heap[0]
        slot_to_shard[slot] = shard if sizes[slot] else slot % n_shards
        heapq.heapreplace(load_heap, (load + sizes[slot], shard))
    return slot_to_shard


def _file_name(version: int) -> str:
    return f"{version:012d}.json"
