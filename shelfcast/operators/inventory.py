"""Inventory positions, stock valuation and unexplained stock movements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.keys import (
    SERIES_KEY,
    SERIES_DAY_KEY,
    all_not_null,
    join_null_safe,
)
from shelfcast.functions.numbers import UNITS_TYPE, zero_if_null, safe_divide
from shelfcast.functions.rows import (
    MAX_BROADCAST_ROWS,
    max_per_key,
    repartition_evenly,
    repeat_rows,
    union_by_name,
)
from shelfcast.functions.windows import ordered_series_window
from shelfcast.operators.ledger import keyed_series_days
from shelfcast.operators.promotions import estimate_coverage_size, build_promo_coverage


def inventory_position(
    snapshots: DataFrame,
    promotions: DataFrame,
    calendar: DataFrame,
    max_broadcast: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return each snapshot with `promo_active`: once per matching promotion row, or once with false if none match.

    Promotion coverage of up to `max_broadcast` rows is broadcast; otherwise it is shuffled to the snapshots' partitions.
    """
    coverage_size = estimate_coverage_size(promotions, calendar)
    coverage = build_promo_coverage(promotions, calendar).select(
        *SERIES_DAY_KEY, "n_promos"
    )
    stock = repartition_evenly(_select_stock(snapshots), SERIES_DAY_KEY)
    joined = stock.join(
        F.broadcast(coverage) if coverage_size.n_rows <= max_broadcast else coverage,
        SERIES_DAY_KEY,
        "left",
    )
    flagged = joined.withColumn("promo_active", all_not_null("n_promos"))
    weighted = flagged.withColumn("copies", F.expr("coalesce(n_promos, 1)")).drop(
        "n_promos"
    )
    return repeat_rows(weighted, at_most=coverage_size.most_repeats)


def inventory_position_dedup(
    snapshots: DataFrame,
    promotions: DataFrame,
    calendar: DataFrame,
    max_broadcast: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return each snapshot exactly once, with `promo_active` set if any promotion covers it."""
    coverage = (
        build_promo_coverage(promotions, calendar)
        .groupBy(*SERIES_DAY_KEY)
        .agg(F.sum("n_promos").alias("n_promos"))
    )
    can_broadcast = estimate_coverage_size(promotions, calendar).n_rows <= max_broadcast
    # The coverage has no null join keys; the null-safe join is only used so Spark can split a skewed series-day key.
    joined = join_null_safe(
        _select_stock(snapshots),
        F.broadcast(coverage) if can_broadcast else coverage,
        SERIES_DAY_KEY,
        "left",
    )
    return joined.withColumn("promo_active", all_not_null("n_promos")).drop("n_promos")


def _select_stock(snapshots: DataFrame) -> DataFrame:
    return snapshots.selectExpr("as_of_date AS d", *SERIES_KEY, "on_hand", "on_order")


def current_stock(snapshots: DataFrame) -> DataFrame:
    """Return the latest valid snapshot per series, by snapshot date and then load time. Supports streaming input."""
    valid = snapshots.filter(all_not_null("as_of_date", *SERIES_KEY, "on_hand"))
    latest = max_per_key(
        valid, SERIES_KEY, ["as_of_date", "loaded_at", "on_hand", "on_order"]
    )
    return latest.selectExpr(
        *SERIES_KEY, "as_of_date", "on_hand", "on_order", "on_hand <= 0 AS out_of_stock"
    )


def with_cost_values(days: DataFrame, skus: DataFrame) -> DataFrame:
    """Add `stock_value` and `cost_of_sales` to each series day; both are null if the unit cost is missing."""
    with_cost = days.join(skus.select("sku_id", "unit_cost"), "sku_id", "left")
    return with_cost.selectExpr(
        "*", "on_hand * unit_cost AS stock_value", "qty * unit_cost AS cost_of_sales"
    )


def inventory_days(
    snapshots: DataFrame, sales: DataFrame, skus: DataFrame
) -> DataFrame:
    """Compute days of inventory per store: mean stock value / mean daily cost of sales, over days with reported stock."""
    store_days = (
        with_cost_values(keyed_series_days(sales, snapshots), skus)
        .groupBy("store_id", "d")
        .agg(
            F.sum("stock_value").alias("stock_value"),
            F.sum("cost_of_sales").alias("cost_of_sales"),
        )
        .filter(all_not_null("stock_value"))
    )
    n_days = F.count("*")
    store_averages = store_days.groupBy("store_id").agg(
        n_days.alias("n_days"),
        safe_divide(F.sum("stock_value"), n_days).alias("avg_stock_value"),
        safe_divide(zero_if_null(F.sum("cost_of_sales")), n_days).alias(
            "avg_daily_cost"
        ),
    )
    return store_averages.withColumn(
        "inventory_days", safe_divide("avg_stock_value", "avg_daily_cost")
    )


def unexplained_movements(
    closing_stock: DataFrame, sales: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Return the days whose closing stock doesn't reconcile with the previous day's plus deliveries minus sales.

    A negative `unexplained` indicates shrinkage. Sales and deliveries without a closing stock count,
    such as those with unknown ids, are ignored.
    """
    movements = [
        closing_stock.selectExpr(*SERIES_DAY_KEY, "on_hand AS closing"),
        sales.selectExpr("to_date(txn_ts) AS d", *SERIES_KEY, "qty AS sold"),
        order_lines.selectExpr(
            "delivered_date AS d", *SERIES_KEY, "shipped_qty AS received"
        ),
    ]
    days = (
        union_by_name(movements)
        .groupBy(*SERIES_DAY_KEY)
        .agg(
            F.max("closing").alias("closing"),
            zero_if_null(F.sum("received")).alias("received"),
            zero_if_null(F.sum("sold")).alias("sold"),
        )
        .filter(all_not_null("closing"))
    )
    has_previous_day = F.datediff("d", F.lag("d").over(ordered_series_window())) == 1
    with_opening = days.withColumn(
        "opening",
        F.when(has_previous_day, F.lag("closing").over(ordered_series_window())),
    )
    unexplained = (
        F.expr("closing - opening - received + sold")
        .cast(UNITS_TYPE)
        .alias("unexplained")
    )
    reconciliation = with_opening.select(
        *SERIES_DAY_KEY, "opening", "received", "sold", "closing", unexplained
    )
    return reconciliation.filter("unexplained <> 0")
