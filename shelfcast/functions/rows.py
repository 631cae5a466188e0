"""Skew-tolerant helpers to union, deduplicate, replicate and number rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

COPIES_PER_CHUNK = 100_000
ROWS_PER_BLOCK = 100_000
# This many narrow rows (ids and a few numbers) build a hash table of roughly 100 MB.
MAX_BROADCAST_ROWS = 1_000_000
# A task can group, sort and write this many narrow rows without spilling.
ROWS_PER_TASK = 750_000
_KEY_COUNT_BUCKETS = 16_384


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which has a known size and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def max_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the greatest `order_cols` tuple for each key, with nulls ordered lowest, plus any `extra_aggs`.

    Unlike a ranking window, an aggregate reduces a hot key before the shuffle.
    """
    max_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_cols)).alias("_winner"), *extra_aggs
    )
    return max_df.select(*keys, "_winner.*", *max_df.columns[len(keys) + 1 :])


def with_copies(df: DataFrame) -> DataFrame:
    """Add a `copies` column (the number of rows each row represents) set to 1, unless it already exists."""
    return (
        df if "copies" in df.columns else df.withColumn("copies", F.lit(1).cast("long"))
    )


def repeat_rows(
    df: DataFrame, at_most: int | None = None, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row `copies` times and drop that column.

    Copies beyond the first `chunk` are split into chunks and repartitioned, so no single task has to emit
    every copy of a hot row. This needs a second scan of `df`, which is skipped if `at_most`, a known upper
    bound on `copies`, does not exceed `chunk`.
    """
    chunks_df = df.withColumn(
        "copies", F.least(F.col("copies").cast("long"), F.lit(chunk))
    )
    if at_most is None or at_most > chunk:
        overflow_df = (
            df.where(F.col("copies") > chunk)
            .withColumn(
                "_emitted",
                F.expr(f"explode(sequence({chunk}L, copies - 1L, {chunk}L))"),
            )
            .repartition(task_count(df.sparkSession), "_emitted", *df.columns)
            .withColumn("copies", F.expr(f"least(copies - _emitted, {chunk}L)"))
        )
        chunks_df = chunks_df.unionByName(overflow_df.drop("_emitted"))
    return chunks_df.withColumn(
        "copies", F.expr("explode(array_repeat(0, int(copies)))")
    ).drop("copies")


def with_row_number(
    df: DataFrame, keys: Sequence[str], block: Column, order_col: str, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group without moving a whole group into one partition.

    `block` must split each group into small, consecutive ranges of the sort order. Rows are numbered
    within their block, then offset by the row count of the preceding blocks.
    """
    df = df.withColumn("_block", block)
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        df.groupBy(*keys, "_block")
        .count()
        .select(
            *keys,
            "_block",
            F.coalesce(F.sum("count").over(preceding_blocks), F.lit(0)).alias(
                "_offset"
            ),
        )
    )
    block_row_number = F.row_number().over(
        Window.partitionBy(*keys, "_block").orderBy(order_col)
    )
    numbered_df = df.join(offsets_df, [*keys, "_block"]).withColumn(
        output_col, F.col("_offset") + block_row_number
    )
    return numbered_df.drop("_block", "_offset")


def task_count(spark: SparkSession) -> int:
    """Return a partition count for compute-heavy work on small inputs, which Spark would otherwise coalesce."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_key_skew(df: DataFrame, keys: Sequence[str]) -> tuple[int, int]:
    """Return the row count and an upper bound on rows per key. Keys are counted in a fixed set of hash buckets."""
    bucket_counts_df = df.groupBy(
        F.pmod(F.xxhash64(*keys), F.lit(_KEY_COUNT_BUCKETS))
    ).count()
    n_rows, max_key_rows = bucket_counts_df.agg(F.sum("count"), F.max("count")).first()
    return n_rows or 0, max_key_rows or 0


def repartition_evenly(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` to about `ROWS_PER_TASK` rows per task, so groups and windows on them need no shuffle.

    Spark sizes tasks by compressed bytes, and a fact row takes only a few, so by default a task gets tens of
    millions of rows. Keys are counted first, so `df` should be cheap to read. It is returned unchanged if it fits
    in one task, or if a hot key would cause a straggler: partial aggregation has to reduce that key first.
    """
    n_tasks = _balanced_task_count(df, keys)
    return df.repartition(n_tasks, *keys) if n_tasks else df


def aggregate_balanced(
    df: DataFrame,
    keys: Sequence[str],
    group_cols: Sequence[str],
    measures: Iterable[Column],
    n_expanded: int = 0,
) -> DataFrame:
    """Aggregate `measures` by `group_cols`, which must include `keys`, partitioning as in `repartition_evenly`.

    If the caller will expand the result to `n_expanded` rows, partitions are sized for that as well. Input that
    `repartition_evenly` would leave unchanged is then repartitioned by `keys` after the aggregation.
    """
    n_tasks = _balanced_task_count(df, keys)
    n_expansion_tasks = (
        task_count_for_rows(df.sparkSession, n_expanded)
        if n_expanded > ROWS_PER_TASK
        else 0
    )
    if n_tasks:
        return (
            df.repartition(max(n_tasks, n_expansion_tasks), *keys)
            .groupBy(*group_cols)
            .agg(*measures)
        )
    aggregated_df = df.groupBy(*group_cols).agg(*measures)
    return (
        aggregated_df.repartition(n_expansion_tasks, *keys)
        if n_expansion_tasks
        else aggregated_df
    )


def join_balanced(
    unique_df: DataFrame, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join, partitioning as in `repartition_evenly`. A shuffle hash join built on `unique_df` avoids sorting."""
    n_tasks = _balanced_task_count(
        df.dropna(subset=list(keys)), keys, n_others=unique_df.count()
    )
    if n_tasks:
        unique_df = unique_df.repartition(n_tasks, *keys).hint("shuffle_hash")
        df = df.repartition(n_tasks, *keys)
    return unique_df.join(df, list(keys))


def task_count_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that is a multiple of the core count and keeps tasks within about `ROWS_PER_TASK` rows."""
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores * max(math.ceil(n_rows / (n_cores * ROWS_PER_TASK)), 1)


def _balanced_task_count(
    df: DataFrame, keys: Sequence[str], n_others: int = 0
) -> int | None:
    n_rows, max_key_rows = estimate_key_skew(df, keys)
    n_rows = n_rows + n_others
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if n_rows <= ROWS_PER_TASK or max_key_rows > max(
        ROWS_PER_TASK, n_rows / min(2 * n_cores, _KEY_COUNT_BUCKETS / 4)
    ):
        return None
    return task_count_for_rows(df.sparkSession, n_rows)
