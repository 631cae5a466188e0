"""Detect near-duplicate documents with SimHash, using Golay-code fuzzy hashing to generate candidates."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfcast.llm.batches import Batches, split_by_text_size
from shelfcast.llm.components import connected_components
from shelfcast.llm.frames import select_id_and_text, salted_left_join
from shelfcast.llm.golay import MAX_DISTANCE, GolayHasher, bit_flip_masks
from shelfcast.session import materialise

HASH_SEED = 42
SHINGLE_BATCH_SIZE = 1 << 16


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return `doc_id` and the 64-bit SimHash `fingerprint` for each row.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the XXH64 hash of more
    than half the shingles, counting duplicates. A text shorter than `shingle_words` forms a single shingle, and
    a text with no words has fingerprint 0.
    """

    def fingerprint_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_by_text_size(batches):
            fingerprints = [
                _fingerprint(text, shingle_words)
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": pa.array(fingerprints, pa.int64()),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        fingerprint_batches, "doc_id long, fingerprint long"
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, max_bucket_size: int = 64
) -> DataFrame:
    """Add `component_id`, the smallest `doc_id` reachable via edges of Hamming distance at most `max_distance`.

    Identical fingerprints are collapsed into one node before any join. Nodes that share a Golay key are joined
    and their distance is verified. That self-join is quadratic, so buckets larger than `max_bucket_size` use
    `_midpoint_links` instead. Both methods are exact, so the threshold never changes the result.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")

    def add_bucket_keys(batches: Batches) -> Iterator[pa.RecordBatch]:
        hasher = GolayHasher()
        for batch in batches:
            rows, keys = hasher.keys(batch["fingerprint"].to_numpy(), max_distance)
            yield batch.take(rows).append_column("key", pa.array(keys))

    nodes = materialise(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    keyed_nodes = nodes.mapInArrow(
        add_bucket_keys, "fingerprint long, node long, key long"
    )
    candidates = materialise(
        keyed_nodes.join(
            materialise(keyed_nodes.groupBy("key").count().filter("count > 1")), "key"
        )
    )
    is_oversized = F.col("count") > max_bucket_size
    edges = _verified_links(candidates.filter(~is_oversized), max_distance).union(
        _midpoint_links(
            candidates.filter(is_oversized).select("fingerprint", "node").distinct(),
            max_distance,
        )
    )
    components = nodes.join(connected_components(edges.distinct()), "node", "left")
    labels = components.select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return salted_left_join(
        fingerprints, labels, "fingerprint", spread_by="doc_id"
    ).select("doc_id", "fingerprint", "component_id")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row, including duplicate rows.

    Null and empty texts share a fingerprint, so they belong to the same group.
    """
    return group_fingerprints(
        materialise(compute_fingerprints(docs, shingle_words)), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each near-duplicate group, preserving all columns."""
    representatives = near_duplicate_groups(docs, shingle_words, max_distance).filter(
        "doc_id = component_id"
    )
    return docs.join(
        representatives, docs["doc_id"] == representatives["doc_id"], "left_semi"
    ).dropDuplicates(["doc_id"])


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _verified_links(candidates: DataFrame, max_distance: int) -> DataFrame:
    high_nodes = candidates.selectExpr(
        "key", "node AS high", "fingerprint AS high_print"
    )
    low_nodes = candidates.selectExpr("key", "node AS low", "fingerprint AS low_print")
    match_condition = (
        f"high > low AND bit_count(high_print ^ low_print) <= {max_distance}"
    )
    return (
        high_nodes.join(low_nodes, "key").filter(match_condition).select("high", "low")
    )


def _midpoint_links(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Return edges that connect all `nodes` within `max_distance`, at a cost linear in the number of nodes.

    Each node probes the values within Hamming distance ceil(max_distance / 2) and is a *host* for those within
    floor(max_distance / 2). Two nodes are within `max_distance` if and only if one probes a value that the other
    hosts, so it is enough to link each node to the smallest host of every value it probes.
    """
    masks = np.array(bit_flip_masks(64, (max_distance + 1) // 2), np.uint64).view(
        np.int64
    )
    mask = F.explode(F.split(F.lit(",".join(map(str, masks))), ",").cast("array<long>"))
    probes = nodes.withColumn("mask", mask).selectExpr(
        "node", "fingerprint ^ mask AS point", "bit_count(mask) AS away"
    )
    hosts = (
        probes.filter(F.col("away") <= max_distance // 2)
        .groupBy("point")
        .agg(F.min("node").alias("host"))
    )
    matches = probes.join(hosts, "point").filter("node <> host")
    return matches.selectExpr(
        "greatest(node, host) AS high", "least(node, host) AS low"
    )
