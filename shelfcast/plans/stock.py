"""Inventory reports: stockouts, lost sales and stockout risk."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.keys import SERIES_KEY
from shelfcast.operators import (
    conform,
    cover,
    inventory,
    replenishment,
    sketches,
    stockouts,
)
from shelfcast.operators.ledger import keyed_series_days
from shelfcast.operators.orders import latest_order_lines
from shelfcast.operators.promotions import build_promo_coverage
from shelfcast.plans.period import AS_OF
from shelfcast.sources.inputs import Inputs, open_workspace
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming.increments import sync_table
from shelfcast.streaming.refresh import COVER, refresh


def get_current_cover(inputs: Inputs, as_of: date) -> DataFrame:
    """Return the latest days of cover for each series in the week ending on `as_of`."""
    facts = cover.facts_for_latest_cover(inputs.snapshots, inputs.sales, as_of)
    return cover.latest_cover(cover.days_of_cover(*facts), as_of)


def merge_risk_alerts(warehouse: Warehouse, daily_cover: DataFrame) -> DataFrame:
    """Merge alerts derived from days of cover into `gold.risk_alerts`, updating only those that changed."""
    return sync_table(
        warehouse.table("gold", "risk_alerts"),
        cover.risk_alerts(daily_cover),
        [*SERIES_KEY, "raised_on"],
    )


def stockout_rate(spark: SparkSession, source: str) -> DataFrame:
    """Compute the stockout rate per store and month, over selling days and over all days with a snapshot."""
    inputs = Inputs(spark, source)
    promo_coverage = build_promo_coverage(inputs.promotions, inputs.calendar)
    return stockouts.stockout_rate(
        keyed_series_days(inputs.sales, inputs.snapshots, promo_coverage)
    )


def stockout_episodes(spark: SparkSession, source: str) -> DataFrame:
    """Return each contiguous out-of-stock period per store and SKU."""
    return stockouts.find_stockout_episodes(Inputs(spark, source).snapshots).drop(
        "on_order"
    )


def stockout_causes(spark: SparkSession, source: str) -> DataFrame:
    """Attribute each stockout episode to a late or short delivery, a promotion, or the store's own ordering."""
    inputs = Inputs(spark, source)
    episodes = stockouts.find_stockout_episodes(inputs.snapshots)
    promo_coverage = build_promo_coverage(inputs.promotions, inputs.calendar)
    return stockouts.with_cause(
        episodes, latest_order_lines(inputs.orders), promo_coverage
    ).drop("restocked", "on_order")


def lost_sales_estimate(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the units and revenue lost on each out-of-stock day, including days with no sales."""
    inputs = Inputs(spark, source)
    return stockouts.estimate_lost_sales(
        keyed_series_days(inputs.sales, inputs.snapshots), inputs.skus
    )


def approx_stockout_reach(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of distinct SKUs and series with a stockout, per region and month and overall."""
    inputs = Inputs(spark, source)
    return sketches.estimate_distinct_stockouts(inputs.snapshots, inputs.stores)


def inventory_days(spark: SparkSession, source: str) -> DataFrame:
    """Compute days of inventory on hand per store, valued at cost."""
    inputs = Inputs(spark, source)
    return inventory.inventory_days(inputs.snapshots, inputs.sales, inputs.skus)


def inventory_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Return the days on which cleansed stock movements don't reconcile with sales and deliveries."""
    inputs = Inputs(spark, source)
    return inventory.unexplained_movements(
        conform.closing_snapshots(inputs.snapshots, inputs.stores, inputs.skus),
        conform.deduplicate_lines(inputs.sales),
        latest_order_lines(inputs.orders),
    )


def days_of_cover(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Refresh `gold.days_of_cover` with the days of cover and stockout risk per series and day."""
    inputs, warehouse = open_workspace(spark, source, output)
    refresh(inputs, warehouse, [COVER])
    return COVER.table(warehouse).read().select(cover.COVER_COLUMNS)


def stockout_risk(spark: SparkSession, source: str, as_of: date = AS_OF) -> DataFrame:
    """Summarise each store's series by current stockout risk, with the daily revenue at risk."""
    inputs = Inputs(spark, source)
    return cover.risk_summary(get_current_cover(inputs, as_of), inputs.skus)


def risk_alerts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Raise one alert each time a series enters high stockout risk, and clear it when the risk is no longer high."""
    inputs, warehouse = open_workspace(spark, source, output)
    return merge_risk_alerts(
        warehouse, cover.days_of_cover(inputs.snapshots, inputs.sales)
    )


def reorder_policy_backtest(
    spark: SparkSession,
    source: str,
    target_days: Sequence[int] = (7, 14, 30),
    lead_days: int = replenishment.LEAD_DAYS,
) -> DataFrame:
    """Backtest the reorder policy on every series at several cover targets, totalling lost sales and stock held."""
    inputs = Inputs(spark, source)
    return replenishment.simulate_reorder_policy(
        cover.stock_days(inputs.snapshots, inputs.sales), target_days, lead_days
    )


def stock_projection(
    spark: SparkSession, source: str, as_of: date = AS_OF, n_days: int = 14
) -> DataFrame:
    """Project stock from `as_of` using expected demand and promised deliveries to identify shortages."""
    inputs = Inputs(spark, source)
    return cover.stock_projection(
        get_current_cover(inputs, as_of),
        latest_order_lines(inputs.orders),
        as_of,
        n_days,
    )
