"""Reorder policy simulation on historical data, to measure the trade-off between stockouts and inventory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.keys import SERIES_KEY
from shelfcast.functions.numbers import UNITS_TYPE

LEAD_DAYS = 4
# Quantities are simulated as integer thousandths (fixed point) to avoid rounding errors.
_QTY_SCALE = 1000
_TOTAL_COLUMNS = ("n_orders", "served", "lost", "short_days", "stock_sum")


def simulate_reorder_policy(
    stock_days: DataFrame, target_days: Sequence[int], lead_days: int = LEAD_DAYS
) -> DataFrame:
    """Simulate an order-up-to policy for each series in `cover.stock_days` and each days-of-cover target.

    Inventory starts at the first stock count. Each day, orders placed at least `lead_days` earlier arrive, demand is
    served from available stock, and whole units are ordered up to the target, counting open orders. Each day
    depends on the previous one, so a series is collected into one array and folded. The calendar bounds its size.
    """
    day_struct = F.struct(
        F.unix_date("d").alias("number"),
        *(_parts(name).alias(name) for name in ("on_hand", "qty", "recent_units")),
        "recent_days",
    )
    series = stock_days.groupBy(*SERIES_KEY).agg(
        F.sort_array(F.collect_list(day_struct)).alias("days")
    )

    def simulate_day(state: Column, day: Column) -> Column:
        """Advance the state by one day. `position` is the inventory position: stock on hand plus open orders."""
        open_orders = F.filter(
            state.open_orders, lambda order: order.placed > day.number - lead_days
        )
        on_order = F.aggregate(
            open_orders, F.lit(0).cast("long"), lambda total, order: total + order.qty
        )
        available = state.position - on_order
        served = F.least(available, day.qty)
        scaled_shortfall = F.col("target_days") * day.recent_units - day.recent_days * (
            state.position - served
        )
        unit_scale = day.recent_days * _QTY_SCALE
        order_qty = (
            F.call_function(
                "div",
                F.greatest(scaled_shortfall, F.lit(0)) + unit_scale - 1,
                unit_scale,
            )
            * _QTY_SCALE
        )
        increments = (
            order_qty > 0,
            served,
            day.qty - served,
            served < day.qty,
            available - served,
        )
        return F.struct(
            (state.position - served + order_qty).alias("position"),
            F.array_append(
                open_orders,
                F.struct(day.number.alias("placed"), order_qty.alias("qty")),
            ).alias("open_orders"),
            *(
                (state[name] + increment.cast("long")).alias(name)
                for name, increment in zip(_TOTAL_COLUMNS, increments)
            ),
        )

    initial_state = F.struct(
        F.col("days")[0].on_hand.alias("position"),
        F.array().cast("array<struct<placed: int, qty: long>>").alias("open_orders"),
        *(F.lit(0).cast("long").alias(name) for name in _TOTAL_COLUMNS),
    )
    simulated = series.withColumn(
        "target_days", F.explode(F.lit(sorted(set(target_days))))
    ).select(
        *SERIES_KEY,
        "target_days",
        F.size("days").cast("long").alias("n_days"),
        F.aggregate("days", initial_state, simulate_day).alias("end"),
    )
    return simulated.selectExpr(
        *SERIES_KEY,
        "target_days",
        "n_days",
        "end.n_orders",
        f"CAST(end.served * 0.001 AS {UNITS_TYPE}) AS served_qty",
        f"CAST(end.lost * 0.001 AS {UNITS_TYPE}) AS lost_qty",
        "end.short_days",
        f"end.stock_sum / (n_days * {_QTY_SCALE}) AS avg_stock",
    )


def _parts(qty_col: str) -> Column:
    """Convert a quantity to integer thousandths, treating null and negative values as zero."""
    return (F.greatest(qty_col, F.lit(0)) * _QTY_SCALE).cast("long")
