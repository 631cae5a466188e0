"""Approximate distinct counts and quantiles from mergeable sketches, using fixed memory per group."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import iso_weekday, month_start
from shelfcast.functions.keys import SERIES_KEY, all_not_null
from shelfcast.functions.rows import union_by_name

# 2^14 registers give a standard error of 0.8%, so a 5% tolerance covers six standard deviations.
REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _build_distinct_sketch(*columns: str) -> Column:
    """Build a HyperLogLog sketch of the non-null values, hashed first to support any type and empty strings."""
    return F.hll_sketch_agg(
        F.when(all_not_null(*columns), F.xxhash64(*columns)), REGISTER_BITS
    )


def _approx_quantile_columns(column: Column | str) -> list[Column]:
    estimates = F.percentile_approx(
        column, list(QUANTILES.values()), PERCENTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(QUANTILES)]


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and approximate distinct counts for every column in a single pass over each table."""
    return union_by_name(
        _profile_table(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def _profile_table(df: DataFrame) -> DataFrame:
    n_rows = F.count("*")
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            n_rows.alias("n_rows"),
            (n_rows - F.count(name)).alias("n_null"),
            F.hll_sketch_estimate(_build_distinct_sketch(name)).alias(
                "approx_distinct"
            ),
        )
        for name in df.columns
    )
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def estimate_distinct_stockouts(snapshots: DataFrame, stores: DataFrame) -> DataFrame:
    """Estimate distinct out-of-stock SKUs and series per region and month, with subtotals and a grand total."""
    stockouts = snapshots.filter(all_not_null("as_of_date", "sku_id")).filter(
        "on_hand <= 0"
    )
    cell_sketches = (
        stockouts.join(stores.select("store_id", "region"), "store_id")
        .groupBy("region", month_start("as_of_date").alias("month"))
        .agg(
            _build_distinct_sketch("sku_id").alias("skus"),
            _build_distinct_sketch(*SERIES_KEY).alias("series"),
        )
    )
    # A placeholder row with null sketches ensures a grand total even when there are no stockouts.
    placeholder = snapshots.sparkSession.sql("SELECT binary(NULL) AS skus")
    level_expr = "CASE grouping_id() WHEN 0 THEN 'region_month' WHEN 1 THEN 'region' WHEN 2 THEN 'month' ELSE 'total' END"
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in ("skus", "series")
    )
    cube = (
        union_by_name([cell_sketches, placeholder])
        .cube("region", "month")
        .agg(F.expr(level_expr).alias("level"), *estimates)
    )
    filtered_cube = cube.filter("approx_skus > 0 OR level = 'total'")
    return filtered_cube.select(
        "level", "region", "month", "approx_skus", "approx_series"
    )


def estimate_demand_quantiles(selling_days: DataFrame, skus: DataFrame) -> DataFrame:
    """Estimate quantiles of units sold per selling day, by category and weekday."""
    with_category = selling_days.join(skus.select("sku_id", "category"), "sku_id")
    grouped = with_category.groupBy("category", iso_weekday("d").alias("dow"))
    return grouped.agg(F.count("*").alias("n_days"), *_approx_quantile_columns("qty"))


def estimate_delay_quantiles(order_lines: DataFrame) -> DataFrame:
    """Estimate quantiles of delivery delay in days per store. Negative values mean early delivery."""
    delivered = order_lines.filter(all_not_null("promised_date", "delivered_date"))
    delay = F.datediff("delivered_date", "promised_date")
    return delivered.groupBy("store_id").agg(
        F.count("*").alias("n_lines"), *_approx_quantile_columns(delay)
    )
