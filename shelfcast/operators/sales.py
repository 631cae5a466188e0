"""Daily aggregates, margins and sampling of point-of-sale lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import month_start
from shelfcast.functions.hashing import hash_bucket
from shelfcast.functions.keys import SERIES_KEY, SERIES_DAY_KEY, all_not_null
from shelfcast.functions.numbers import MONEY_TYPE, UNITS_TYPE, round_to_cents

CUBE_DIMENSIONS = ("region", "category", "month")


def aggregate_daily_sales(sales_lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate units, revenue and `extra_aggs` per day, store and SKU. Rows with null keys are kept."""
    grouped = sales_lines.withColumn("d", F.to_date("txn_ts")).groupBy(*SERIES_DAY_KEY)
    return grouped.agg(
        F.sum("qty").alias("qty"), F.sum("revenue").alias("revenue"), *extra_aggs
    )


def aggregate_daily_sales_with_load_stats(sales_lines: DataFrame) -> DataFrame:
    """Extend `aggregate_daily_sales` with each group's line count and first and last load timestamps."""
    return aggregate_daily_sales(
        sales_lines,
        F.count("*").alias("n_lines"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def merge_daily_totals(partial_totals: DataFrame) -> DataFrame:
    """Merge partial aggregates from `aggregate_daily_sales_with_load_stats`, such as stored totals and a new batch."""
    return partial_totals.groupBy(*SERIES_DAY_KEY).agg(
        F.sum("qty").cast(UNITS_TYPE).alias("qty"),
        F.sum("revenue").cast(MONEY_TYPE).alias("revenue"),
        F.sum("n_lines").alias("n_lines"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )


def selling_days(daily_sales: DataFrame) -> DataFrame:
    """Keep the daily sales rows with a non-null series key, date and quantity."""
    return daily_sales.filter(all_not_null(*SERIES_DAY_KEY, "qty")).select(
        *SERIES_DAY_KEY, "qty"
    )


def sample_series(df: DataFrame, percent: int) -> DataFrame:
    """Return all rows for a deterministic sample of series, with their hash `bucket` from 0 to 99.

    A series is included or excluded as a whole, regardless of other rows. Larger samples are supersets of smaller ones.
    """
    return df.withColumn("bucket", hash_bucket(SERIES_KEY, 100)).filter(
        F.col("bucket") < percent
    )


def build_margin_cube(
    sales_lines: DataFrame, stores: DataFrame, skus: DataFrame
) -> DataFrame:
    """Build a cube of line count, units, revenue and margin over region, category and month.

    Margin is additive, so lines are pre-aggregated per series and month before the dimension joins,
    and again per cell before the cube expands each row into eight grouping sets.
    """
    monthly = sales_lines.groupBy(
        *SERIES_KEY, month_start("txn_ts").alias("month")
    ).agg(
        F.count("*").alias("n_lines"),
        F.sum("qty").alias("qty"),
        F.sum("revenue").alias("revenue"),
        F.expr("sum(qty) FILTER (WHERE revenue IS NOT NULL) AS paid_qty"),
        F.expr("sum(revenue) FILTER (WHERE qty IS NOT NULL) AS paid"),
    )
    sum_aggs = [
        F.sum(name).alias(name) for name in ("n_lines", "qty", "revenue", "margin")
    ]
    cells = (
        monthly.join(stores.select("store_id", "region"), "store_id", "left")
        .join(skus.select("sku_id", "category", "unit_cost"), "sku_id", "left")
        .withColumn("margin", F.expr("paid - paid_qty * unit_cost"))
        .groupBy(*CUBE_DIMENSIONS)
        .agg(*sum_aggs)
    )
    grouping_label = F.concat_ws(
        ",", *(F.when(F.grouping(dim) == 0, dim) for dim in CUBE_DIMENSIONS)
    )
    cube = cells.cube(*CUBE_DIMENSIONS).agg(grouping_label.alias("axes"), *sum_aggs)
    return cube.select(
        F.expr("coalesce(nullif(axes, ''), 'total') AS grouped_by"),
        *CUBE_DIMENSIONS,
        "n_lines",
        F.col("qty").cast(UNITS_TYPE),
        F.col("revenue").cast(MONEY_TYPE),
        round_to_cents(F.col("margin")).alias("margin"),
    )
