"""Exact top-k search by inner product over vector-approximation files (Weber, Schek and Blott, 1998).

    cells/  Parquet: blocks of vectors, each quantised to one cell index per dimension
    exact/  the exact vectors, as raw arrays that can be read one page at a time

Each block divides every dimension into equal-frequency cells. A search scans only the cells, which give lower and
upper bounds on every score. It then reads exact vectors in descending order of upper bound, until no remaining
bound reaches the k-th best score. With the negated score as the distance, this is ascending lower-bound order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.batches import (
    Batches,
    to_list_array,
    lengths_to_offsets,
    split_batch,
)
from shelfcast.llm.task_files import TaskFolder, require_empty
from shelfcast.session import new_scratch_folder, materialise
from shelfcast.sources.locations import Location

BLOCK_VECTORS, BLOCK_COMPONENTS = 4096, 1 << 20
PAGE_VECTORS = 32
BLOCKS_AT_ONCE, QUERIES_AT_ONCE = 128, 256
_BLOCKS_SCHEMA = (
    "ids array<long>, copy_ranks array<long>, bits long, marks binary, cells binary, "
    "file string, offset long, type string"
)
_NO_SCORE = np.iinfo(np.int64).min + 1


def to_fixed_point(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return `vec_id` and an integer `vector` with `floor(scale * x)` for each component of `embedding`.

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    values = F.col("embedding").cast("array<double>")

    def is_finite(value: Column) -> Column:
        return value.isNotNull() & (F.abs(value) < math.inf)

    valid_embeddings = embeddings.filter(
        F.col("vec_id").isNotNull() & F.forall(values, is_finite)
    )
    vector = F.transform(values, lambda value: F.floor(value * scale))
    return valid_embeddings.select(F.col("vec_id").cast("long"), vector.alias("vector"))


def write_approximation_file(vectors: DataFrame, path: str, bits: int = 6) -> None:
    """Write an index of `vectors` (`vec_id`, `vector`) to a new `path`, with `2 ** bits` cells per dimension.

    No shuffle is needed. The job fails if a vector's norm is so large that its scores could overflow 64 bits.
    """
    if not 1 <= bits <= 8:
        raise ValueError("bits must be between 1 and 8")
    root = Location(vectors.sparkSession, path)
    require_empty(root)
    exact_files = TaskFolder(root / "exact")

    def write_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
        with exact_files.new_file(".bin") as (name, stream):
            for batch in batches:
                sizes = np.maximum(
                    batch["vector"].value_lengths().to_numpy(),
                    BLOCK_COMPONENTS // BLOCK_VECTORS,
                )
                for rows in split_batch(batch, sizes, BLOCK_COMPONENTS):
                    matrix = _to_matrix(rows["vector"])
                    dtype = np.min_scalar_type(-np.abs(matrix).max(initial=0) - 1)
                    columns = Block.of(
                        rows["vec_id"].to_numpy(), matrix, bits
                    ).to_columns()
                    yield pa.record_batch(
                        {
                            **columns,
                            "file": [name],
                            "offset": [stream.tell()],
                            "type": [dtype.str],
                        }
                    )
                    stream.write(matrix.astype(dtype).tobytes())

    vectors.select("vec_id", "vector").mapInArrow(
        write_blocks, _BLOCKS_SCHEMA
    ).write.parquet((root / "cells").path)


def top_inner_products(
    queries: DataFrame, path: str, k: int = 10, group_values: int = 1 << 22
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for each query's top `k` vectors in the index at `path`.

    Ties go to the smaller id, and a query never matches its own `vec_id`. Queries are deduplicated by id, but a
    vector that was indexed twice is returned twice. Shorter vectors are zero-padded.

    Queries are staged in the shared folder in groups of about `group_values` values, and each task evaluates
    the groups in turn against its buffered blocks. The cells are thus scanned once for any number of queries,
    nothing is collected or broadcast, and only each query's top `k` per batch of blocks is shuffled.
    """
    root = Location(queries.sparkSession, path)
    query_groups = _write_query_groups(queries, k, group_values)
    exact_files = TaskFolder(root / "exact")

    def search_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        rows = (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
        while block_rows := list(islice(rows, BLOCKS_AT_ONCE)):
            yield from (
                _search_blocks(block_rows, exact_files, group, k)
                for group in query_groups.tables()
            )

    blocks = root.spark.read.schema(_BLOCKS_SCHEMA).parquet((root / "cells").path)
    candidates = blocks.mapInArrow(
        search_partition, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


@dataclass(frozen=True)
class Block:
    """A block of quantised vectors.

    Component `d` of vector `i` lies between `marks[c, d]` and `marks[c + 1, d]`, where `c = cells[i, d]`.
    `copy_ranks` counts each vector's duplicates with a smaller id, all of which rank ahead of it.
    """

    ids: np.ndarray
    copy_ranks: np.ndarray
    marks: np.ndarray
    cells: np.ndarray

    @staticmethod
    def of(ids: np.ndarray, vectors: np.ndarray, bits: int) -> Block:
        marks = np.sort(vectors, axis=0)[
            np.linspace(0, len(ids) - 1, 2**bits + 1).astype(int)
        ]
        cells = np.empty(vectors.shape, np.uint8)
        for dimension in range(vectors.shape[1]):
            cells[:, dimension] = np.searchsorted(
                marks[1:-1, dimension], vectors[:, dimension]
            )
        sorted_rows, positions = np.unique(
            np.column_stack([vectors, ids]), axis=0, return_inverse=True
        )
        group_ids = lengths_to_offsets(
            (sorted_rows[1:, :-1] != sorted_rows[:-1, :-1]).any(axis=1)
        )
        return Block(
            ids,
            positions - np.searchsorted(group_ids, group_ids[positions]),
            marks,
            cells,
        )

    @staticmethod
    def from_row(row: pa.RecordBatch) -> Block:
        ids, copy_ranks = (
            row[name].flatten().to_numpy() for name in ("ids", "copy_ranks")
        )
        bits, marks, cells = (
            row[name][0].as_py() for name in ("bits", "marks", "cells")
        )
        n_dims = len(cells) // len(ids)
        marks = np.frombuffer(marks, "<i8").reshape(2**bits + 1, n_dims)
        return Block(
            ids,
            copy_ranks,
            marks,
            np.frombuffer(cells, np.uint8).reshape(len(ids), n_dims),
        )

    def to_columns(self) -> dict:
        return {
            "ids": to_list_array([0, len(self.ids)], self.ids),
            "copy_ranks": to_list_array([0, len(self.ids)], self.copy_ranks),
            "bits": [int(math.log2(len(self.marks) - 1))],
            "marks": [self.marks.astype("<i8").tobytes()],
            "cells": [self.cells.tobytes()],
        }

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds for each query-vector pair, using only the cells."""
        marks = self.marks.astype(float)
        midpoints = np.take_along_axis(marks[1:] + marks[:-1], self.cells, axis=0) / 2
        # The second term is a safety margin that covers floating-point error in the products.
        half_widths = np.take_along_axis(
            marks[1:] - marks[:-1], self.cells, axis=0
        ) / 2 + 1e-9 * np.abs(marks).max(axis=0)
        estimate = queries @ midpoints.T
        max_error = np.abs(queries) @ half_widths.T
        return estimate - max_error, estimate + max_error

    def improve(
        self,
        reader: ExactVectors,
        query_ids: np.ndarray,
        queries: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        """Merge the block's vectors into each query's running top-k `ids` and `scores`, in place."""
        k = ids.shape[1]
        lower, upper = self.bounds(queries)
        is_excluded = (query_ids[:, None] == self.ids) | (self.copy_ranks > k)
        lower[is_excluded] = upper[is_excluded] = -np.inf
        thresholds = np.partition(np.hstack([lower, scores]), -k, axis=1)[:, -k]
        query_rows, candidates = np.nonzero(upper >= thresholds[:, None])
        order = np.lexsort((-upper[query_rows, candidates], query_rows))
        query_rows = query_rows[order]
        candidates = candidates[order]
        batch_size = k
        while len(query_rows):
            in_batch = (
                np.arange(len(query_rows)) - np.searchsorted(query_rows, query_rows)
                < batch_size
            )
            products = np.einsum(
                "ij,ij->i",
                queries[query_rows[in_batch]],
                reader.read(candidates[in_batch]),
            )
            _merge(
                ids,
                scores,
                query_rows[in_batch],
                self.ids[candidates[in_batch]],
                products,
            )
            remaining = ~in_batch & (
                upper[query_rows, candidates] >= scores[query_rows, -1]
            )
            query_rows = query_rows[remaining]
            candidates = candidates[remaining]
            batch_size = min(2 * batch_size, 16 * k)


class ExactVectors:
    """Lazy reader for one block's exact vectors. Each page is loaded from the file on first access."""

    def __init__(
        self, stream: pa.NativeFile, offset: int, kind: str, shape: tuple[int, int]
    ):
        self._stream, self._offset = stream, offset
        self._vectors = np.empty(shape, kind)
        self._pages = set()

    def read(self, indices: np.ndarray) -> np.ndarray:
        for page in set((indices // PAGE_VECTORS).tolist()) - self._pages:
            start = page * PAGE_VECTORS
            vectors = self._vectors[start : start + PAGE_VECTORS]
            page_bytes = self._stream.read_at(
                vectors.nbytes, self._offset + self._vectors[:start].nbytes
            )
            vectors[:] = np.frombuffer(page_bytes, vectors.dtype).reshape(vectors.shape)
            self._pages.add(page)
        return self._vectors[indices].astype(np.int64)


def _write_query_groups(queries: DataFrame, k: int, group_values: int) -> TaskFolder:
    """Deduplicate `queries` and write them to a new scratch folder, one Parquet file per group."""
    folder = Location(queries.sparkSession, new_scratch_folder(queries.sparkSession))
    deduplicated = materialise(
        queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    n_queries, n_dims, max_squared_norm = deduplicated.agg(
        F.count("*"), F.max(F.size("vector")), F.max(squared_norm)
    ).first()
    _check_score_overflow(max_squared_norm or 0)
    deduplicated.repartition(
        n_queries * ((n_dims or 0) + k) // group_values + 1, "vec_id"
    ).write.parquet(folder.path)
    return TaskFolder(folder)


def _search_blocks(
    block_rows: Sequence[pa.RecordBatch],
    exact_files: TaskFolder,
    query_group: pa.Table,
    k: int,
) -> pa.RecordBatch:
    """Return the top `k` vectors in `block_rows` for each query in `query_group`."""
    query_ids = query_group["vec_id"].to_numpy()
    queries = _to_matrix(query_group["vector"].combine_chunks())
    ids = np.zeros((len(queries), k), np.int64)
    scores = np.full((len(queries), k), _NO_SCORE)
    for row in block_rows:
        block, (name, offset, dtype) = Block.from_row(row), (
            row[c][0].as_py() for c in ("file", "offset", "type")
        )
        with exact_files.open(name) as stream:
            reader, n_dims = (
                ExactVectors(stream, offset, dtype, block.cells.shape),
                block.cells.shape[1],
            )
            for start in range(0, len(queries), QUERIES_AT_ONCE):
                query_slice = slice(start, start + QUERIES_AT_ONCE)
                resized_queries = np.pad(
                    queries[query_slice, :n_dims],
                    ((0, 0), (0, max(n_dims - queries.shape[1], 0))),
                )
                block.improve(
                    reader,
                    query_ids[query_slice],
                    resized_queries,
                    ids[query_slice],
                    scores[query_slice],
                )
    hits = np.nonzero(scores != _NO_SCORE)
    return pa.record_batch(
        {"query_id": query_ids[hits[0]], "vec_id": ids[hits], "score": scores[hits]}
    )


def _merge(
    ids: np.ndarray,
    scores: np.ndarray,
    query_rows: np.ndarray,
    new_ids: np.ndarray,
    new_scores: np.ndarray,
) -> None:
    n_queries, k = ids.shape
    query_rows = np.concatenate([np.repeat(np.arange(n_queries), k), query_rows])
    all_ids = np.concatenate([ids.ravel(), new_ids])
    all_scores = np.concatenate([scores.ravel(), new_scores])
    order = np.lexsort((all_ids, -all_scores, query_rows))
    top_k = order[
        np.searchsorted(query_rows[order], np.arange(n_queries))[:, None] + np.arange(k)
    ]
    ids[:], scores[:] = all_ids[top_k], all_scores[top_k]


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    _check_score_overflow(np.square(matrix, dtype=float).sum(axis=1).max(initial=0))
    return matrix


def _check_score_overflow(squared_norm: float) -> None:
    if squared_norm >= 2.0**63:
        raise OverflowError(
            "a vector is too long for its inner products to fit 64 bits; use a smaller scale"
        )
