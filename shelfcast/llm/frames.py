"""DataFrame transformations shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.session import materialise

N_HASH_BUCKETS = 4096


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null `doc_id`."""
    return docs.filter(F.col("doc_id").isNotNull())


def select_id_and_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id`, `text` as non-null valid UTF-8, and `extra_cols`, dropping rows with a null id."""
    text = F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))
    return drop_null_ids(docs).select(
        F.col("doc_id").cast("long"), text.alias("text"), *extra_cols
    )


def exclude_docs(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti join `docs` to `excluded_docs` on `doc_id`. No text is shuffled if the ids can be broadcast."""
    ids = materialise(excluded_docs.select("doc_id"))
    return drop_null_ids(docs).join(ids, docs["doc_id"] == ids["doc_id"], "left_anti")


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def salted_left_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left join to a `lookup` table with one row per `key`, salting the join to spread skewed keys across tasks.

    Each `lookup` row is replicated only for the salts that occur with its key, so rare keys add no overhead.
    """
    salt_col = unused_column_name(df, "salt")
    salted = df.withColumn(
        salt_col, F.pmod(F.xxhash64(spread_by), F.lit(N_HASH_BUCKETS))
    )
    salted_lookup = salted.select(key, salt_col).distinct().join(lookup, key)
    return salted.join(
        salted_lookup.repartition(key, salt_col), [key, salt_col], "left"
    ).drop(salt_col)


def with_offsets(
    df: DataFrame, group_col: str, weight: Column, output_col: str, seed: int = 0
) -> DataFrame:
    """Add `output_col`, the exclusive prefix sum of `weight` within each group, in a seeded random order.

    Each group is hashed by `doc_id` into buckets that are summed independently, so only the bucket totals are
    processed in a single task. `group_col` must not contain nulls.
    """
    bucket_col = unused_column_name(df, "lane")
    offset_col = unused_column_name(df, "ahead")
    sort_key = F.xxhash64(F.col("doc_id").cast("long"), F.lit(seed))
    bucketed = df.withColumn(bucket_col, F.pmod(sort_key, F.lit(N_HASH_BUCKETS)))
    bucket_totals = bucketed.groupBy(group_col, bucket_col).agg(
        F.sum(weight).alias(offset_col)
    )
    bucket_offsets = bucket_totals.withColumn(
        offset_col,
        F.sum(offset_col).over(Window.partitionBy(group_col).orderBy(bucket_col))
        - F.col(offset_col),
    )
    running_window = (
        Window.partitionBy(group_col, bucket_col)
        .orderBy(sort_key, "doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    result = bucketed.join(bucket_offsets, [group_col, bucket_col]).withColumn(
        output_col, F.col(offset_col) + F.sum(weight).over(running_window) - weight
    )
    return result.select(
        *(f"`{column}`" for column in df.drop(output_col).columns), output_col
    )
