from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from shelfcast.llm import components
from shelfcast.llm.components import connected_components
from shelfcast.llm.golay import GolayHasher, bit_flip_masks
from shelfcast.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    near_duplicate_groups,
)
from tests.building import make_df
from tests.llm.corpora import generate_edge_case_rows, generate_text, table


def compute_reference_simhash(text: str | None) -> int:
    words = re.findall(
        "[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), seed=42)
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_reference_components(nodes, edges) -> dict[int, int]:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            component_by_node[src] |= component_by_node[dst]
            component_by_node.update(
                dict.fromkeys(component_by_node[dst], component_by_node[src])
            )
    return {node: min(members) for node, members in component_by_node.items()}


def cluster_brute_force(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return find_reference_components(fingerprints, edges)


def to_signed_int64(values) -> np.ndarray:
    return np.array(list(values), np.uint64).view(np.int64)


def test_golay_hasher_maps_each_word_to_one_or_six_indices():
    counts = (GolayHasher().nearby(np.arange(0, 1 << 23, 97)) >= 0).sum(axis=1)
    assert set(counts) == {1, 6}


@pytest.mark.parametrize("distance", [2, 5])
def test_fingerprints_within_hamming_distance_share_a_bucket_key(distance):
    rng = random.Random(distance)
    hasher = GolayHasher()
    for _ in range(20):
        base_fingerprint = rng.getrandbits(64)
        masks = [
            *bit_flip_masks(64, 2),
            *(
                sum(1 << bit for bit in rng.sample(range(64), distance))
                for _ in range(500)
            ),
        ]
        rows, keys = hasher.keys(
            to_signed_int64(base_fingerprint ^ mask for mask in masks), distance
        )
        assert len(set(rows[np.isin(keys, keys[rows == 0])])) == len(masks)


@pytest.mark.parametrize(
    "distance, bucket_limit", [(2, 10_000), (2, 8), (2, 1), (1, 8), (3, 40), (0, 8)]
)
def test_groups_match_brute_force_regardless_of_bucket_limit(
    spark, distance, bucket_limit
):
    rng = random.Random(distance)
    values = [0, (1 << 64) - 1, *(rng.getrandbits(64) for _ in range(10))]
    while len(values) < 300:
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        )
    fingerprints = dict(zip(rng.sample(range(-100, 900), len(values)), values))
    fingerprints_df = make_df(
        spark,
        "doc_id long, fingerprint long",
        zip(fingerprints, to_signed_int64(values).tolist()),
    )
    result_df = group_fingerprints(fingerprints_df, distance, bucket_limit).select(
        "doc_id", "component_id"
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(
        cluster_brute_force(fingerprints, distance).items()
    )


def test_finds_components_spanning_multiple_tasks(spark):
    rng = random.Random(3)
    chain = rng.sample(range(120), 120)
    spokes = range(200, 260)
    edges = [
        (max(pair), min(pair))
        for pair in [*zip(chain, chain[1:]), *((999, spoke) for spoke in spokes)]
    ]
    result_df = connected_components(
        make_df(spark, "high long, low long", edges), links_per_task=50
    )
    expected = find_reference_components([*chain, *spokes, 999], edges)
    assert sorted(map(tuple, result_df.collect())) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_small_graph_is_still_partitioned_across_tasks(spark, monkeypatch):
    edges = [(node + 1, node) for node in range(40)]
    original_contracted = components._contracted

    def contract_with_partition_check(batches):
        batches = list(batches)
        task_edges = {
            edge
            for batch in batches
            for edge in zip(batch["high"].to_pylist(), batch["low"].to_pylist())
        }
        assert task_edges != set(edges)
        return original_contracted(batches)

    monkeypatch.setattr(components, "_contracted", contract_with_partition_check)
    result_df = connected_components(make_df(spark, "high long, low long", edges))
    assert sorted(map(tuple, result_df.collect())) == [
        (node, 0) for node in range(1, 41)
    ]


def test_fingerprints_match_reference_and_deduplication_keeps_one_document_per_group(
    spark,
):
    original = generate_text(random.Random(1), 5000)
    duplicates = [(1000 + i, original) for i in range(20)]
    rows = [
        *generate_edge_case_rows(),
        *duplicates,
        (2000, original.upper()),
        (2001, original + " more"),
    ]
    fingerprints = {doc_id: compute_reference_simhash(text) for doc_id, text in rows}
    groups = cluster_brute_force(fingerprints, 2)
    assert groups[2000] == groups[2001] == 1000

    docs = table(spark, [*rows, duplicates[0], (None, original)])
    results = near_duplicate_groups(docs).collect()
    assert len(results) == len(rows) + 1
    assert {row.doc_id: row.fingerprint % (1 << 64) for row in results} == fingerprints
    assert {row.doc_id: row.component_id for row in results} == groups
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(
        set(groups.values())
    )
