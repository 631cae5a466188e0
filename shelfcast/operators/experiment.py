"""Store-level A/B tests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import in_date_range
from shelfcast.functions.hashing import hash_label
from shelfcast.functions.numbers import MONEY_TYPE, zero_if_null, safe_divide
from shelfcast.operators.orders import otif_counts
from shelfcast.operators.stockouts import stockout_count_aggs

ARMS = ("control", "test")
METRICS = ("otif_rate", "stockout_rate", "revenue")


def assign_arms(stores: DataFrame) -> DataFrame:
    """Assign each store an `arm` by hashing its ID, so assignments are stable when other stores open or close."""
    return stores.select(
        "store_id", "region", hash_label(["store_id"], ARMS).alias("arm")
    )


def with_pre_period(
    assignments: DataFrame, sales: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Add each store's pre-period revenue and trading day count, to check that the arms are balanced."""
    pre_period = (
        sales.filter(in_date_range("txn_ts", start_date, end_date))
        .groupBy("store_id", F.to_date("txn_ts"))
        .agg(F.sum("revenue").alias("revenue"))
        .groupBy("store_id")
        .agg(
            F.sum("revenue").cast(MONEY_TYPE).alias("pre_revenue"),
            F.count("*").alias("pre_days"),
        )
    )
    return assignments.join(pre_period, "store_id", "left").withColumns(
        {name: zero_if_null(name) for name in ("pre_revenue", "pre_days")}
    )


def store_metrics(series_days: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Compute OTIF rate, stockout rate and revenue per store from the given series days and order lines."""
    totals = series_days.groupBy("store_id").agg(
        F.sum("revenue").alias("revenue"), *stockout_count_aggs()
    )
    return totals.join(otif_counts(order_lines, "store_id"), "store_id", "full").select(
        "store_id",
        safe_divide("n_otif", "n_lines").alias("otif_rate"),
        safe_divide("lost_sale_rows", "sales_rows").alias("stockout_rate"),
        F.col("revenue").cast("double"),
    )


def compare_arms(assignments: DataFrame, metrics: DataFrame) -> DataFrame:
    """Compute the test and control means, their difference and Welch's t-statistic for each metric."""
    summaries = (
        F.struct(
            F.lit(name).alias("metric"),
            *(_arm_summary_stats(name, arm) for arm in ARMS),
        )
        for name in METRICS
    )
    arm_stats = (
        assignments.join(metrics, "store_id")
        .agg(F.array(*summaries).alias("metrics"))
        .select(F.inline("metrics"))
    )
    difference = F.expr("test.mean - control.mean")
    return arm_stats.select(
        "metric",
        F.col("test.n").alias("n_test"),
        F.col("control.n").alias("n_control"),
        F.col("test.mean").alias("mean_test"),
        F.col("control.mean").alias("mean_control"),
        difference.alias("difference"),
        safe_divide(
            difference, F.expr("sqrt(test.variance_of_mean + control.variance_of_mean)")
        ).alias("t_stat"),
    )


def _arm_summary_stats(metric: str, arm: str) -> Column:
    value = F.when(F.col("arm") == arm, F.col(metric))
    # Force zero variance when all values are equal; merging partial aggregates can leave floating-point error.
    variance = F.var_samp(value) * (F.min(value) < F.max(value)).cast("int")
    return F.struct(
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        safe_divide(variance, F.count(value)).alias("variance_of_mean"),
    ).alias(arm)
