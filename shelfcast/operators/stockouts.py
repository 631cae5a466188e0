"""Stockout days, rates, episodes and lost sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import explode_date_range, month_start
from shelfcast.functions.keys import SERIES_KEY, SERIES_DAY_KEY, all_not_null
from shelfcast.functions.numbers import flag, zero_if_null, safe_divide
from shelfcast.functions.rows import repartition_evenly, join_balanced, union_by_name
from shelfcast.functions.windows import (
    TrailingWindow,
    ordered_series_window,
    series_range_window,
    consecutive_days_group,
)
from shelfcast.operators.ledger import EMPTY_POSITION_ROWS, POSITION_ROWS, series_days

BASELINE_DEMAND_DAYS = 28


def stockout_days(daily: DataFrame, position: DataFrame) -> DataFrame:
    """Join daily sales to inventory positions and flag rows with units sold but no stock on hand."""
    lost_sale_flag = flag("on_hand <= 0 AND qty > 0").alias("lost_sale_flag")
    return join_balanced(daily, position, SERIES_DAY_KEY).select(
        *SERIES_DAY_KEY, "qty", "on_hand", lost_sale_flag
    )


def stockout_count_aggs() -> list[Column]:
    """Return aggregates over series days that count the total and flagged rows `stockout_days` would produce.

    This lets rates be computed without materialising the join fan-out.
    """
    return [
        F.expr(f"sum(if(has_sales, {POSITION_ROWS}, 0)) AS sales_rows"),
        F.expr(f"sum(if(qty > 0, {EMPTY_POSITION_ROWS}, 0)) AS lost_sale_rows"),
    ]


def stockout_rate(daily: DataFrame) -> DataFrame:
    """Compute the stockout rate per store and month, over days with sales and over all days with a stock count."""
    counts = (
        daily.filter("n_snapshots > 0")
        .groupBy("store_id", month_start("d").alias("month"))
        .agg(
            *stockout_count_aggs(),
            F.count("on_hand").alias("stock_days"),
            F.expr("count_if(on_hand <= 0) AS empty"),
        )
    )
    return counts.select(
        "store_id",
        "month",
        "sales_rows",
        safe_divide("lost_sale_rows", "sales_rows").alias("stockout_rate"),
        "stock_days",
        safe_divide("empty", "stock_days").alias("empty_rate"),
    )


def find_stockout_episodes(snapshots: DataFrame) -> DataFrame:
    """Find runs of consecutive out-of-stock days, with the `on_order` quantity at the start of each.

    A day without a stock count also ends a run, but does not mark it as `restocked`.
    """
    daily = series_days(snapshots=snapshots.filter(all_not_null("on_hand")))
    next_day_stocked = (
        F.datediff(F.lead("d").over(ordered_series_window()), "d") == 1
    ) & (F.lead("on_hand").over(ordered_series_window()) > 0)
    stockouts = daily.withColumn(
        "restocked", F.coalesce(next_day_stocked, F.lit(False))
    ).filter("on_hand <= 0")
    runs = stockouts.withColumn("run", consecutive_days_group()).groupBy(
        *SERIES_KEY, "run"
    )
    return runs.agg(
        F.min("d").alias("first_day"),
        F.max("d").alias("last_day"),
        F.count("*").cast("int").alias("n_days"),
        F.bool_or("restocked").alias("restocked"),
        F.min_by("on_order", "d").alias("on_order"),
    ).drop("run")


def with_cause(
    episodes: DataFrame,
    order_lines: DataFrame,
    promo_coverage: DataFrame,
    n_days: int = 14,
) -> DataFrame:
    """Add the most likely `cause` of each stockout episode, based on its first day.

    In priority order: 'late_delivery' if an order line promised in the trailing `n_days` had not arrived,
    'short_delivery' if one delivered in that window was short, 'promotion' if a promotion was active, 'nothing_ordered'
    if no stock was on order, otherwise 'ordered_too_late'. Order line dates are deduplicated before being exploded.
    """
    line_dates = order_lines.selectExpr(
        *SERIES_KEY,
        "promised_date",
        "delivered_date",
        "shipped_qty < ordered_qty AS short",
    )
    line_dates = line_dates.distinct()
    overdue_until = F.least(
        F.date_add("promised_date", n_days - 1), F.date_sub("delivered_date", 1)
    )
    overdue_dates = explode_date_range(F.col("promised_date"), overdue_until)
    shortage_dates = explode_date_range(
        F.col("delivered_date"), F.date_add("delivered_date", n_days - 1)
    )
    cause_flags = [
        line_dates.select(
            overdue_dates.alias("d"), *SERIES_KEY, F.lit(True).alias("late")
        ),
        line_dates.filter("short").select(
            shortage_dates.alias("d"), *SERIES_KEY, "short"
        ),
        promo_coverage.select(*SERIES_DAY_KEY, F.lit(True).alias("promoted")),
    ]
    daily_flags = repartition_evenly(
        union_by_name(cause_flags), SERIES_DAY_KEY
    ).groupBy(F.col("d").alias("first_day"), *SERIES_KEY)
    daily_flags = daily_flags.agg(
        *(F.bool_or(name).alias(name) for name in ("late", "short", "promoted"))
    )
    return episodes.join(daily_flags, ["first_day", *SERIES_KEY], "left").selectExpr(
        *episodes.columns,
        """CASE WHEN late THEN 'late_delivery'
                WHEN short THEN 'short_delivery'
                WHEN promoted THEN 'promotion'
                WHEN on_order > 0 THEN 'ordered_too_late'
                ELSE 'nothing_ordered' END AS cause""",
    )


def with_lost_qty(
    daily: DataFrame, baseline_days: int = BASELINE_DEMAND_DAYS
) -> DataFrame:
    """Keep the series days with a stock count and add `lost_qty`, the estimated unmet demand on stockout days.

    `usual_qty` is the mean quantity sold on in-stock days in the preceding `baseline_days` calendar days.
    """
    stock_days = daily.filter(all_not_null("on_hand")).withColumn(
        "sold", zero_if_null("qty")
    )
    baseline_window = TrailingWindow(
        series_range_window(), oldest=baseline_days, newest=1, by_range=True
    )
    with_baseline = stock_days.withColumn(
        "usual_qty", baseline_window.mean(F.expr("CASE WHEN on_hand > 0 THEN sold END"))
    )
    lost_qty_expr = "CASE WHEN on_hand <= 0 AND usual_qty IS NOT NULL THEN greatest(usual_qty - sold, 0) END"
    return with_baseline.withColumn("lost_qty", F.expr(lost_qty_expr))


def estimate_lost_sales(daily: DataFrame, skus: DataFrame) -> DataFrame:
    """Estimate lost units and revenue for each stockout day, including days with no sales."""
    stockouts = with_lost_qty(daily).filter("on_hand <= 0")
    with_prices = stockouts.join(skus.select("sku_id", "unit_price"), "sku_id", "left")
    return with_prices.selectExpr(
        *SERIES_DAY_KEY,
        "sold",
        "usual_qty",
        "lost_qty",
        "lost_qty * unit_price AS lost_revenue",
    )
