"""Build the tables for the planning app's overview and detail pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import month_start
from shelfcast.functions.keys import SERIES_KEY, SERIES_DAY_KEY, join_null_safe
from shelfcast.functions.numbers import MONEY_TYPE, safe_divide
from shelfcast.functions.rows import union_by_name
from shelfcast.functions.windows import ordered_series_window
from shelfcast.operators.anomalies import with_z_score
from shelfcast.operators.cover import with_cover
from shelfcast.operators.inventory import with_cost_values
from shelfcast.operators.orders import monthly_otif_counts
from shelfcast.operators.stockouts import stockout_count_aggs

# The widest decimal type for quantities that Spark can multiply by a unit cost without precision loss.
_COSTED_UNITS_TYPE = "decimal(25,3)"


def kpi_overview(
    series_days: DataFrame,
    order_lines: DataFrame,
    calendar: DataFrame,
    stores: DataFrame,
    skus: DataFrame,
) -> DataFrame:
    """Compute revenue, OTIF rate, stockout rate and inventory days for every region and calendar month.

    Each series is pre-aggregated by month within its partitions, so only monthly rows are shuffled for the unit cost join.
    """
    series_months = series_days.groupBy(
        *SERIES_KEY, month_start("d").alias("month")
    ).agg(
        F.sum("revenue").alias("revenue"),
        F.sum("on_hand").alias("on_hand"),
        F.sum("qty").cast(_COSTED_UNITS_TYPE).alias("qty"),
        *stockout_count_aggs(),
    )
    sum_cols = (
        "revenue",
        "stock_value",
        "cost_of_sales",
        "sales_rows",
        "lost_sale_rows",
    )
    totals = (
        with_cost_values(series_months, skus)
        .groupBy("store_id", "month")
        .agg(*(F.sum(c).alias(c) for c in sum_cols))
    )
    kpis = (
        union_by_name([totals, monthly_otif_counts(order_lines)])
        .join(stores.select("store_id", "region"), "store_id")
        .groupBy("region", "month")
        .agg(
            F.sum("revenue").cast(MONEY_TYPE).alias("revenue"),
            safe_divide(F.sum("n_otif"), F.sum("n_lines")).alias("otif_rate"),
            safe_divide(F.sum("lost_sale_rows"), F.sum("sales_rows")).alias(
                "stockout_rate"
            ),
            safe_divide(F.sum("stock_value"), F.sum("cost_of_sales")).alias(
                "inventory_days"
            ),
        )
    )
    months = calendar.agg(F.collect_set(month_start("d"))).scalar()
    regions = stores.select("region").distinct().withColumn("months", months)
    region_months = regions.select("region", F.explode("months").alias("month"))
    return join_null_safe(region_months, kpis, ["region", "month"], "left")


def store_sku_detail(
    series_days: DataFrame, stores: DataFrame, skus: DataFrame
) -> DataFrame:
    """Return sales, forecast, stock, days of cover and promotion flag for each series and day with sales or stock data.

    The forecast is computed over days with sales, and cover over days with a stock snapshot. Both windows
    are partitioned by series, so they share one shuffle and need no join.
    """
    series_days = series_days.selectExpr(
        "*", "qty IS NOT NULL AS sold", "on_hand IS NOT NULL AS counted"
    )
    series_days = series_days.filter("sold OR counted").repartition(*SERIES_KEY)
    scored = with_cover(
        with_z_score(series_days, ordered_series_window("sold")),
        ordered_series_window("counted"),
    )
    enriched = scored.join(
        stores.select("store_id", "region"), "store_id", "left"
    ).join(skus.select("sku_id", "sku_name"), "sku_id", "left")
    return enriched.selectExpr(
        *SERIES_DAY_KEY,
        "region",
        "sku_name",
        *(f"if(sold, {name}, NULL) AS {name}" for name in ("qty", "forecast", "z")),
        *(
            f"if(counted, {name}, NULL) AS {name}"
            for name in ("on_hand", "on_order", "cover_days", "risk")
        ),
        "n_promos > 0 AS promo_active",
    )
