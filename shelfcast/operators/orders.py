"""Purchase orders: the latest state of each line and on-time, in-full (OTIF) delivery metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import day_literal, month_start
from shelfcast.functions.keys import ORDER_LINE_KEY, all_not_null
from shelfcast.functions.numbers import UNITS_TYPE, flag, zero_if_null, safe_divide
from shelfcast.functions.rows import max_per_key, union_by_name
from shelfcast.operators.calendar import expand_to_days

# The latest load takes precedence. The other columns are tie-breakers that keep results independent of row order.
_STATE_ORDER = [
    "loaded_at",
    "delivered_date",
    "shipped_qty",
    "shipped_date",
    "promised_date",
    "ordered_qty",
]
_STATE_COLUMNS = [
    "ordered_qty",
    "promised_date",
    "shipped_qty",
    "shipped_date",
    "delivered_date",
    "loaded_at",
]

OTIF_COUNTS = ["n_lines", "n_on_time", "n_in_full", "n_otif"]


def otif_lines(lines: DataFrame) -> DataFrame:
    """Return each order line with 1/0 OTIF flags. A null date or quantity gives 0, even if the line isn't due yet."""
    flagged = lines.select(
        *ORDER_LINE_KEY,
        "ordered_qty",
        "shipped_qty",
        "promised_date",
        "delivered_date",
        flag("delivered_date <= promised_date").alias("on_time"),
        flag("shipped_qty >= ordered_qty").alias("in_full"),
    )
    return flagged.withColumn("otif_flag", F.expr("on_time * in_full"))


def latest_order_lines(
    updates: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Return the latest state and first load time of each order line with non-null keys.

    `existing` is a previous result to upsert into. The merge is idempotent and does not depend on how
    the updates are batched or ordered.
    """
    updates = updates.filter(all_not_null(*ORDER_LINE_KEY)).withColumn(
        "first_loaded_at", F.col("loaded_at")
    )
    if existing is not None:
        updates = union_by_name([existing, updates])
    latest = max_per_key(
        updates,
        ORDER_LINE_KEY,
        _STATE_ORDER,
        F.min("first_loaded_at").alias("first_loaded_at"),
    )
    return latest.select(*ORDER_LINE_KEY, *_STATE_COLUMNS, "first_loaded_at")


def lines_with_null_keys(updates: DataFrame) -> DataFrame:
    """Return the rows that `latest_order_lines` drops because of a null key."""
    return updates.filter(~all_not_null(*ORDER_LINE_KEY)).withColumn(
        "reason", F.lit("missing_key")
    )


def otif_counts(lines: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count the total, on-time, in-full and OTIF lines per group."""
    return (
        otif_lines(lines)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_lines"),
            F.sum("on_time").alias("n_on_time"),
            F.sum("in_full").alias("n_in_full"),
            F.sum("otif_flag").alias("n_otif"),
        )
    )


def monthly_otif_counts(lines: DataFrame) -> DataFrame:
    """Compute `otif_counts` per store and month of the promised date."""
    return otif_counts(lines, "store_id", month_start("promised_date").alias("month"))


def _otif_rates(counts: DataFrame, *group_cols: Column | str) -> DataFrame:
    return counts.select(
        *group_cols,
        "n_lines",
        safe_divide("n_on_time", "n_lines").alias("on_time_rate"),
        safe_divide("n_in_full", "n_lines").alias("in_full_rate"),
        safe_divide("n_otif", "n_lines").alias("otif_rate"),
    )


def otif_by_store_month(lines: DataFrame) -> DataFrame:
    """Compute OTIF rates per store and month, with the percentage-point change from the previous calendar month."""
    window = Window.partitionBy("store_id").orderBy("month")
    has_previous_month = F.add_months(F.lag("month").over(window), 1) == F.col("month")
    change = F.when(
        has_previous_month, 100 * (F.col("otif_rate") - F.lag("otif_rate").over(window))
    )
    return _otif_rates(monthly_otif_counts(lines), "store_id", "month").withColumn(
        "otif_points_change", change
    )


def otif_rollup(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Roll up OTIF rates by store, region and chain, computing each from line counts rather than averaging rates."""
    per_store = otif_counts(lines, "store_id").join(
        stores.select("store_id", "region"), "store_id", "left"
    )
    # A zero-count placeholder row ensures the grand total is present even when there are no lines.
    placeholder = lines.sparkSession.sql("SELECT 0L AS n_lines")
    level = F.expr(
        "CASE grouping_id() WHEN 0 THEN 'store' WHEN 1 THEN 'region' ELSE 'total' END AS level"
    )
    counts = (
        union_by_name([per_store, placeholder])
        .rollup("region", "store_id")
        .agg(level, *(F.sum(name).alias(name) for name in OTIF_COUNTS))
    )
    return _otif_rates(
        counts.filter("n_lines > 0 OR level = 'total'"), "level", "region", "store_id"
    )


def otif_by_order(lines: DataFrame) -> DataFrame:
    """Return each order's unit fill rate and whether all its lines were on time and in full.

    Each line's shipped quantity is capped at its ordered quantity, so over-shipping one never offsets another's shortfall.
    """
    ordered = F.expr("sum(ordered_qty) FILTER (WHERE ordered_qty > 0)")
    shipped = F.expr(
        "sum(least(greatest(shipped_qty, 0), ordered_qty)) FILTER (WHERE ordered_qty > 0)"
    )
    return (
        otif_lines(lines)
        .groupBy("po_id")
        .agg(
            F.count("*").alias("n_lines"),
            *(F.min(name).alias(name) for name in ("on_time", "in_full", "otif_flag")),
            safe_divide(shipped, ordered).alias("fill_rate"),
        )
    )


def miss_reasons(lines: DataFrame, skus: DataFrame, as_of: date) -> DataFrame:
    """Break down the lines due by `as_of` by category and delivery outcome, such as met, late, short or undelivered."""
    due_lines = lines.filter(F.col("promised_date") <= day_literal(as_of)).selectExpr(
        "sku_id",
        "greatest(datediff(delivered_date, promised_date), 0) AS days_late",
        "greatest(ordered_qty - shipped_qty, 0) AS short_qty",
        """CASE WHEN delivered_date IS NULL THEN 'undelivered'
                WHEN ordered_qty IS NULL OR shipped_qty IS NULL THEN 'qty_unknown'
                WHEN days_late > 0 AND short_qty > 0 THEN 'late_and_short'
                WHEN days_late > 0 THEN 'late'
                WHEN short_qty > 0 THEN 'short'
                ELSE 'met' END AS reason""",
    )
    reasons = (
        due_lines.groupBy("sku_id", "reason")
        .agg(
            F.count("*").alias("n_lines"),
            *(F.sum(name).alias(name) for name in ("short_qty", "days_late")),
        )
        .join(skus.select("sku_id", "category"), "sku_id", "left")
        .groupBy("category", "reason")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_lines", "short_qty", "days_late"))
        )
    )
    share = safe_divide(
        "n_lines", F.sum("n_lines").over(Window.partitionBy("category"))
    ).alias("share")
    return reasons.select(
        "category",
        "reason",
        "n_lines",
        share,
        F.col("short_qty").cast(UNITS_TYPE),
        "days_late",
    )


def overdue_backlog(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Summarise the lines past their promised date and not yet delivered, per store and calendar day.

    Lines with the same overdue date range are pre-aggregated before the range is exploded into days.
    """
    overdue_ranges = (
        lines.filter(
            "delivered_date IS NULL OR datediff(delivered_date, promised_date) > 1"
        )
        .groupBy("store_id", "promised_date", "delivered_date")
        .agg(F.count("*").alias("n_lines"), F.sum("ordered_qty").alias("qty"))
        .selectExpr(
            "*",
            "date_add(promised_date, 1) AS first_day",
            "coalesce(date_sub(delivered_date, 1), DATE '9999-12-31') AS last_day",
        )
    )
    return (
        expand_to_days(overdue_ranges, "first_day", "last_day", calendar)
        .groupBy("store_id", "d")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            zero_if_null(F.sum("qty")).cast(UNITS_TYPE).alias("overdue_qty"),
            F.max(F.datediff("d", "promised_date")).alias("max_days_overdue"),
        )
    )
