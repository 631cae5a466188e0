from __future__ import annotations

import math
from types import SimpleNamespace

import duckdb
import numpy as np
import pytest

from shelfcast.llm import queries
from shelfcast.llm.vector_search import (
    BLOCKS_AT_ONCE,
    Block,
    to_fixed_point,
    top_inner_products,
    write_approximation_file,
)
from tests.building import make_df
from tests.comparing import assert_same_rows, data_folder

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, score string, vector string"


def find_top_k_brute_force(vectors: dict[int, list[int]], k: int) -> list[tuple]:
    top_k = []
    for query_id, query in vectors.items():
        candidates = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        top_k += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], start=1)
        ]
    return sorted(top_k)


@pytest.mark.parametrize("bits, k", [(1, 3), (6, 10), (8, 500)])
def test_matches_brute_force_with_ties_duplicates_and_edge_case_vectors(
    spark, tmp_path, bits, k
):
    rng = np.random.default_rng(bits)
    valid_vectors = [
        *rng.normal(size=(80, 6)).tolist(),
        *rng.integers(-1, 2, (60, 6)).astype(float).tolist(),
    ]
    valid_vectors += [valid_vectors[0]] * 70 + [
        [0.0] * 6,
        [],
        [1.5, -2.0],
        [1e6] * 7,
        [1e6] * 6 + [1e6 + 1e-3],
        [-1e-9] * 6,
    ]
    rows = dict(zip(rng.permutation(1000).tolist(), valid_vectors))
    invalid_rows = [
        (-1, None),
        (-2, [1.0, None]),
        (-3, [math.nan]),
        (-4, [-math.inf]),
        (None, [1.0]),
    ]
    vectors_df = to_fixed_point(
        make_df(
            spark,
            EMBEDDINGS_SCHEMA,
            [(*row, "", "") for row in [*rows.items(), *invalid_rows]],
        )
    )
    write_approximation_file(vectors_df.repartition(3), str(tmp_path), bits)
    result_df = top_inner_products(
        vectors_df.union(vectors_df), str(tmp_path), k, group_values=len(rows) * (k + 4)
    )
    expected = find_top_k_brute_force(
        {
            vec_id: [math.floor(1024 * x) for x in vector]
            for vec_id, vector in rows.items()
        },
        k,
    )
    assert sorted(map(tuple, result_df.collect())) == expected


def test_score_bounds_prune_most_exact_vector_reads():
    vectors = (
        np.random.default_rng(0).normal(scale=128, size=(4000, 64)).astype(np.int64)
    )
    ids = np.zeros((50, 10), np.int64)
    scores = np.full((50, 10), -(1 << 62))
    reads = []
    reader_spy = SimpleNamespace(
        read=lambda indices: reads.extend(indices) or vectors[indices]
    )
    Block.of(np.arange(4000), vectors, bits=6).improve(
        reader_spy, np.arange(50), vectors[:50], ids, scores
    )
    products = vectors[:50] @ vectors.T
    np.fill_diagonal(products, -(1 << 62))
    assert np.array_equal(scores, np.sort(products)[:, :-11:-1])
    assert len(reads) < 0.03 * products.size


def test_task_maintains_top_k_across_blocks(spark, tmp_path):
    vectors = np.random.default_rng(1).integers(-300, 300, (10_000, 4))
    vectors[::3] = vectors[0]
    vectors_df = make_df(
        spark, "vec_id long, vector array<long>", enumerate(vectors.tolist())
    ).coalesce(1)
    write_approximation_file(vectors_df, str(tmp_path))
    results = (
        top_inner_products(vectors_df.filter("vec_id < 20"), str(tmp_path))
        .orderBy("query_id", "rank")
        .collect()
    )
    products = vectors[:20] @ vectors.T
    np.fill_diagonal(products, -(1 << 62))
    assert [row.vec_id for row in results] == np.argsort(-products, kind="stable")[
        :, :10
    ].ravel().tolist()


def test_query_groups_share_one_scan_when_blocks_exceed_task_buffer(spark, tmp_path):
    vectors = dict(
        enumerate(
            np.random.default_rng(2)
            .integers(-9, 9, (2 * BLOCKS_AT_ONCE + 20, 3))
            .tolist()
        )
    )
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    vectors_df = make_df(
        session, "vec_id long, vector array<long>", vectors.items()
    ).coalesce(1)
    write_approximation_file(vectors_df, str(tmp_path))
    assert session.read.parquet(str(tmp_path / "cells")).count() > BLOCKS_AT_ONCE
    result_df = top_inner_products(vectors_df, str(tmp_path), k=3, group_values=400)
    assert [file.split("/")[-2] for file in result_df.inputFiles()] == ["cells"]
    assert sorted(map(tuple, result_df.collect())) == find_top_k_brute_force(vectors, 3)
    assert top_inner_products(vectors_df.limit(0), str(tmp_path)).count() == 0


def test_single_vector_has_no_neighbours_and_large_norm_raises_overflow(
    spark, tmp_path
):
    single_df, large_norm_df = (
        to_fixed_point(make_df(spark, EMBEDDINGS_SCHEMA, [(0, [value], "", "")]))
        for value in (1.0, 1e9)
    )
    write_approximation_file(single_df, str(tmp_path))
    assert top_inner_products(single_df, str(tmp_path)).count() == 0
    with pytest.raises(OverflowError):
        top_inner_products(large_norm_df, str(tmp_path))


def test_job_matches_reference_sql(spark):
    data_dir = data_folder("sf0.1")
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/embeddings.parquet").create_view("embeddings")
    expected = connection.sql(queries.NEAREST_EMBEDDINGS_SQL).to_arrow_table()
    assert_same_rows(queries.nearest_embeddings(spark, data_dir), expected)
