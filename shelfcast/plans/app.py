"""Sales reports and serving tables for the planning app."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import dashboards, sales, sketches
from shelfcast.operators.ledger import keyed_series_days, series_days
from shelfcast.operators.promotions import build_promo_coverage
from shelfcast.sources.inputs import Inputs, open_workspace


def kpi_overview(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write revenue, OTIF rate, stockout rate and inventory days per region and month to `app.kpi_overview`."""
    inputs, warehouse = open_workspace(spark, source, output)
    daily = series_days(
        inputs.sales,
        inputs.snapshots,
        build_promo_coverage(inputs.promotions, inputs.calendar),
    )
    overview = dashboards.kpi_overview(
        daily, inputs.orders, inputs.calendar, inputs.stores, inputs.skus
    )
    return warehouse.table("app", "kpi_overview").replace(overview)


def store_sku_detail(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write sales versus forecast, stock, anomalies and days of cover per series and day to `app.store_sku_detail`."""
    inputs, warehouse = open_workspace(spark, source, output)
    daily = keyed_series_days(
        inputs.sales,
        inputs.snapshots,
        build_promo_coverage(inputs.promotions, inputs.calendar),
    )
    detail = dashboards.store_sku_detail(daily, inputs.stores, inputs.skus)
    return warehouse.table("app", "store_sku_detail").replace(detail)


def sales_margin_cube(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate units, revenue and margin for every dashboard slice of region, category and month."""
    inputs = Inputs(spark, source)
    return sales.build_margin_cube(inputs.sales, inputs.stores, inputs.skus)


def approx_demand_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate daily demand quantiles per category and weekday, as a basis for safety stock."""
    inputs = Inputs(spark, source)
    return sketches.estimate_demand_quantiles(
        sales.selling_days(sales.aggregate_daily_sales(inputs.sales)), inputs.skus
    )


def series_hash_sample(
    spark: SparkSession, source: str, percent: int = 10
) -> DataFrame:
    """Return all sales lines for a deterministic, hash-based sample of series."""
    return sales.sample_series(Inputs(spark, source).sales.drop("loaded_at"), percent)
