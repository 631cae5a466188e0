"""Cleanse bronze rows for the silver layer and merge product changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.keys import (
    SERIES_KEY,
    SERIES_DAY_KEY,
    all_not_null,
    with_trimmed_ids,
)
from shelfcast.functions.rows import max_per_key
from shelfcast.sources.schemas import SKUS

_SKU_VALUE_COLUMNS = [name for name in SKUS.schema.names if name != SKUS.key]


def _with_status(
    df: DataFrame, required_cols: list[str], stores: DataFrame, skus: DataFrame
) -> DataFrame:
    """Add `status`: the row's first validation failure, or 'valid'."""
    joined = df.join(
        stores.selectExpr("store_id", "true AS store_known"), "store_id", "left"
    ).join(skus.selectExpr("sku_id", "true AS sku_known"), "sku_id", "left")
    status = (
        F.when(~all_not_null(*SERIES_KEY, *required_cols), "missing_value")
        .when(~all_not_null("store_known"), "unknown_store")
        .when(~all_not_null("sku_known"), "unknown_sku")
        .otherwise("valid")
    )
    return joined.select(*df.columns, status.alias("status"))


def deduplicate_lines(sales_lines: DataFrame) -> DataFrame:
    """Trim IDs and deduplicate sales lines, keeping the earliest `loaded_at` and the number of `copies`."""
    grouped = with_trimmed_ids(sales_lines).groupBy(
        "txn_ts", *SERIES_KEY, "qty", "revenue"
    )
    return grouped.agg(
        F.min("loaded_at").alias("loaded_at"), F.count("*").alias("copies")
    )


def conform_sales(
    sales_lines: DataFrame, stores: DataFrame, skus: DataFrame
) -> DataFrame:
    """Deduplicate sales lines and add a validation `status`."""
    return _with_status(deduplicate_lines(sales_lines), ["txn_ts", "qty"], stores, skus)


def closing_snapshots(
    snapshots: DataFrame, stores: DataFrame, skus: DataFrame
) -> DataFrame:
    """Return the last-loaded snapshot per day for each known store and SKU, breaking ties by highest quantity."""
    valid = (
        with_trimmed_ids(snapshots)
        .withColumnRenamed("as_of_date", "d")
        .filter(all_not_null("d", "on_hand"))
    )
    n_snapshots = F.count("*").alias("n_snapshots")
    closing = max_per_key(
        valid, SERIES_DAY_KEY, ["loaded_at", "on_hand", "on_order"], n_snapshots
    )
    matched = closing.join(stores, "store_id", "left_semi").join(
        skus, "sku_id", "left_semi"
    )
    return matched.select(*SERIES_DAY_KEY, "on_hand", "on_order", "n_snapshots")


def rejected_snapshots(
    snapshots: DataFrame, stores: DataFrame, skus: DataFrame
) -> DataFrame:
    """Return the snapshots that `closing_snapshots` drops as invalid, with a rejection `reason`."""
    validated = _with_status(
        with_trimmed_ids(snapshots), ["as_of_date", "on_hand"], stores, skus
    )
    return validated.filter("status <> 'valid'").withColumnRenamed("status", "reason")


def latest_skus(changes: DataFrame) -> DataFrame:
    """Return the most recently landed change per SKU, projected to the dimension's columns."""
    latest = max_per_key(
        changes, ["sku_id"], ["landed_at", "file_name", "line_no", *_SKU_VALUE_COLUMNS]
    )
    return latest.select(*SKUS.schema.names)


def with_merge_outcome(skus: DataFrame, existing_skus: DataFrame) -> DataFrame:
    """Add `outcome`: 'inserted', 'updated' or 'unchanged' relative to `existing_skus`."""
    values = F.struct(*_SKU_VALUE_COLUMNS)
    outcome = (
        F.when(~all_not_null("before"), "inserted")
        .when(F.col("before") == values, "unchanged")
        .otherwise("updated")
    )
    joined = skus.join(
        existing_skus.select("sku_id", values.alias("before")), "sku_id", "left"
    )
    return joined.select(*skus.columns, outcome.alias("outcome"))
