"""Key columns of the data model and null-safe join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.rows import MAX_BROADCAST_ROWS

SERIES_KEY = ["store_id", "sku_id"]
SERIES_DAY_KEY = ["d", *SERIES_KEY]
ORDER_LINE_KEY = ["po_id", *SERIES_KEY]
N_SALTS = 16


def all_not_null(*cols: str) -> Column:
    """Check that none of the columns is null. Unlike `dropna`, this is pushed down to the Parquet scan."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in cols))


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def with_trimmed_ids(df: DataFrame) -> DataFrame:
    """Trim the padding that POS terminals and scanners add to store and SKU ids."""
    return df.withColumns({name: trim_to_null(name) for name in SERIES_KEY})


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None = None,
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping the left key columns. `where` is an extra join condition.

    Spark reshuffles both sides of a null-safe join, even one that was just grouped by these keys. Adaptive
    query execution needs that shuffle to measure a side for a broadcast, or to split a skewed partition.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    keys_match = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    condition = keys_match if where is None else keys_match & where
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def semi_join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    broadcast: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Return the rows of `left` with a null-safe key match in `right`. Tolerates key skew on either side.

    `where` is an extra join condition that may reference columns from both sides.
    """
    lookup_df = right.select(*keys).distinct() if where is None else right
    return join_null_safe(
        left,
        F.broadcast(lookup_df) if broadcast else lookup_df,
        keys,
        "left_semi",
        where,
    )


def anti_join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    max_broadcast: int = MAX_BROADCAST_ROWS,
    where: Column | None = None,
) -> DataFrame:
    """Return the rows scanned from `left` that have no null-safe key match in `right`.

    `right` is broadcast if it has at most `max_broadcast` rows. Otherwise the join is salted by input partition
    id, which also spreads identical rows across tasks. `where` works as in `semi_join_null_safe`.
    """
    lookup_df = right.select(*keys).distinct() if where is None else right
    if right.count() <= max_broadcast:
        return join_null_safe(left, F.broadcast(lookup_df), keys, "left_anti", where)
    salted_left = left.withColumn("_salt", F.spark_partition_id() % N_SALTS)
    salted_right = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(N_SALTS - 1)))
    )
    return join_null_safe(
        salted_left, salted_right, [*keys, "_salt"], "left_anti", where
    ).drop("_salt")
