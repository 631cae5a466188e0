from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm.mixing import (
    capped_targets,
    feistel_permute,
    plan_mix,
    shard_quotas,
    list_sources,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, table

WEIGHTS = {"web": 1, "Books": 3, "é": 50, None: 1, "absent": 4}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randint(1, 40)) for _ in range(3000)),
    ]
    sources = rng.choices(
        ["web", "Books", "é", None, "unweighted"], [60, 20, 2, 10, 8], k=len(texts)
    )
    return [
        (doc_id, text, None, source)
        for doc_id, (text, source) in enumerate(zip(texts, sources))
    ]


def test_capped_targets_redistributes_excess_without_exceeding_caps():
    assert capped_targets([10, 100, 890, 0], [5, 2, 1, 5], 1000, 3) == [30, 300, 670, 0]
    assert capped_targets([500, 500], [3, 1], 1000, 3) == [750, 250]
    assert capped_targets([10, 990], [1, 0], 1000, 3) == [30, 0]


@pytest.mark.parametrize("shards", [1, 7, 64])
def test_shard_quotas_assign_each_block_once_and_balance_shards(shards):
    quotas = np.array([5000, 0, 1, 333, 1200])
    offsets, counts = map(
        np.array,
        zip(*(shard_quotas(quotas, shards, shard, seed=1) for shard in range(shards))),
    )
    assert np.array_equal(counts.sum(axis=0), quotas)
    assert np.array_equal(offsets, counts.cumsum(axis=0) - counts)
    assert np.ptp(counts.sum(axis=1)) <= 1


def test_shard_quotas_match_global_shuffle_mean_and_variance():
    counts = [
        shard_quotas(np.array([300, 700]), 10, 4, seed)[1][0] for seed in range(2000)
    ]
    assert np.mean(counts) == pytest.approx(30, abs=0.4)
    assert np.var(counts) == pytest.approx(100 * 0.3 * 0.7 * 900 / 999, rel=0.1)


@pytest.mark.parametrize("size", [1, 2, 3, 64, 1025])
def test_feistel_permute_returns_a_permutation(size):
    assert sorted(feistel_permute(np.arange(size), size, [0, size])) == list(
        range(size)
    )


def test_sources_are_sorted_by_code_point_with_null_last(spark, rows):
    assert list_sources(table(spark, rows)) == ["Books", "unweighted", "web", "é", None]


def test_mix_meets_source_targets_with_whole_documents_regardless_of_partitioning(
    spark, rows
):
    mix = plan_mix(
        table(spark, [*rows, *rows[:40], (None, "no id", None, "web")]), WEIGHTS
    )
    sizes = {doc_id: len((text or "").encode().split()) for doc_id, text, *_ in rows}
    documents = {row.doc_id: row for row in mix.documents.collect()}
    draws = sorted(mix.draws.collect())
    assert {doc_id: row.size for doc_id, row in documents.items()} == sizes
    draw_counts = Counter(row.doc_id for row in draws)
    targets = {}
    for source in {row[3] for row in rows}:
        doc_ids = [row[0] for row in rows if row[3] == source and sizes[row[0]]]
        targets[source], counts = documents[doc_ids[0]].target, [
            draw_counts[doc_id] for doc_id in doc_ids
        ]
        assert documents[doc_ids[0]].source_size == sum(map(sizes.get, doc_ids))
        assert (
            abs(
                sum(sizes[doc_id] * draw_counts[doc_id] for doc_id in doc_ids)
                - targets[source]
            )
            <= 20
        )
        assert max(counts) <= min(min(counts) + 1, 3)
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert (
        targets["Books"] == pytest.approx(3 * targets["web"])
        and targets["unweighted"] == 0
    )
    assert (
        sorted(
            plan_mix(table(spark, rows[::-1], partitions=5), WEIGHTS).draws.collect()
        )
        == draws
    )
    assert (
        sorted(plan_mix(table(spark, rows), WEIGHTS, seed=1).draws.collect()) != draws
    )


def test_exact_mix_meets_targets_by_truncating_at_most_one_draw_per_source(spark, rows):
    long_text = "\t🙂 no\u00a0break\x0b\n" + generate_text(random.Random(1), 90_000)
    rows = [*rows, (-1, long_text, None, "epic")]
    docs = table(spark, rows)
    source_by_id = {row[0]: row[3] for row in rows}
    mix = plan_mix(docs, {**WEIGHTS, "epic": 1}, share=0.5, exact=True)
    targets = {
        source_by_id[row.doc_id]: row.target
        for row in mix.documents.where("target > 0").collect()
    }
    mixed_rows = mix.apply(docs).collect()
    word_counts = Counter()
    for row in mixed_rows:
        word_counts[row.source] += len(row.text.encode().split())
    assert word_counts == pytest.approx(targets, abs=0.5)
    truncated = [row for row in mixed_rows if row.text != rows[row.doc_id][1]]
    assert all(rows[row.doc_id][1].startswith(f"{row.text} ") for row in truncated)
    assert "epic" in {row.source for row in truncated} and len(
        {row.source for row in truncated}
    ) == len(truncated)


def test_shards_are_shuffled_partitions_with_similar_source_proportions(spark, rows):
    docs = table(spark, [*rows, *rows[:40]])
    mix = plan_mix(docs, WEIGHTS, min_shards=4)
    mixed_df = mix.apply(docs)
    result = mixed_df.select(F.spark_partition_id().alias("part"), "source").toPandas()
    assert mixed_df.columns == docs.columns and len(result) == mix.draws.count()
    assert result.part.nunique() == 4
    for _, sources in result.groupby("part").source:
        is_book = (sources == "Books").to_numpy()
        assert is_book.mean() == pytest.approx(
            (result.source == "Books").mean(), abs=0.1
        )
        assert np.mean(is_book[1:] != is_book[:-1]) > 0.4
