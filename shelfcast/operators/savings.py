"""Realised savings of executed actions, estimated by difference-in-differences against untreated series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import day_literal
from shelfcast.functions.keys import SERIES_KEY, SERIES_DAY_KEY, all_not_null
from shelfcast.functions.numbers import MONEY_TYPE, round_to_cents, zero_if_null
from shelfcast.functions.rows import max_per_key, task_count_for_rows
from shelfcast.functions.windows import series_window
from shelfcast.operators.calendar import day_span
from shelfcast.operators.ledger import keyed_series_days
from shelfcast.operators.stockouts import BASELINE_DEMAND_DAYS, with_lost_qty

_EXACT_DECIMAL_TYPE = "decimal(28,9)"


def get_executed_plans(plans: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the plans whose latest reported outcome is 'done', with that report's execution date, units and cost.

    Later reports supersede earlier ones. Ties on `reported_at` are broken by the highest `report_id`.
    """
    outcomes = reports.filter(
        all_not_null("plan_id") & F.col("status").isin("done", "cancelled")
    )
    latest_outcomes = max_per_key(
        outcomes,
        ["plan_id"],
        ["reported_at", "report_id", "status", "executed_on", "qty", "cost"],
    )
    completed = latest_outcomes.filter("status = 'done'")
    completed = completed.selectExpr(
        "plan_id", "executed_on", "qty AS executed_qty", "cost AS action_cost"
    )
    return plans.join(completed, "plan_id").filter(
        all_not_null(*SERIES_KEY, "executed_on")
    )


def compute_realised_savings(
    executed_plans: DataFrame,
    sales: DataFrame,
    snapshots: DataFrame,
    skus: DataFrame,
    n_days: int = 14,
    yearly_holding_rate: float = 0.25,
) -> DataFrame:
    """Compute savings per row of `get_executed_plans`, comparing the `n_days` from execution with the `n_days` before.

    Each day, a series is compared with the mean of its controls: stores that stock the same SKU and had no action near
    that day. The effect is the change in that difference, for lost units and for stock, so seasonal and supplier effects
    common to all stores cancel out. The `n_sharing` actions on a series within `n_days` of each other each get an equal
    share of their effect. `realised_saving` is the margin on recovered sales plus the holding cost saved, minus the action
    cost. It is null if the series or its controls have no stock counts in one of the periods, or SKU prices are missing.
    """
    action_dates = executed_plans.groupBy(*SERIES_KEY, "executed_on").count()
    overlap_window = (
        series_window()
        .orderBy(F.unix_date("executed_on"))
        .rangeBetween(1 - n_days, n_days - 1)
    )
    action_dates = action_dates.select(
        *SERIES_KEY,
        "executed_on",
        F.sum("count").over(overlap_window).alias("n_sharing"),
    )
    effects = action_dates.join(
        _estimate_action_effects(action_dates, sales, snapshots, n_days),
        [*SERIES_KEY, "executed_on"],
        "left",
    )
    prices = skus.select("sku_id", "unit_cost", "unit_price")
    with_prices = executed_plans.join(effects, [*SERIES_KEY, "executed_on"]).join(
        prices, "sku_id", "left"
    )
    days_per_action = F.lit(n_days) / F.col("n_sharing")
    savings = with_prices.select(
        "plan_id",
        *SERIES_KEY,
        "action",
        "executed_on",
        "executed_qty",
        "n_sharing",
        F.expr("est_impact - est_cost").cast(MONEY_TYPE).alias("est_saving"),
        round_to_cents(
            F.expr("-lost_change * (unit_price - unit_cost)") * days_per_action
        ).alias("lost_sales_saved"),
        round_to_cents(
            F.expr("-stock_change * unit_cost")
            * days_per_action
            * yearly_holding_rate
            / 365
        ).alias("holding_cost_saved"),
        "action_cost",
    )
    net_saving = F.expr("lost_sales_saved + holding_cost_saved") - zero_if_null(
        "action_cost"
    )
    return savings.withColumn("realised_saving", net_saving.cast(MONEY_TYPE))


def _estimate_action_effects(
    action_dates: DataFrame, sales: DataFrame, snapshots: DataFrame, n_days: int
) -> DataFrame:
    """Estimate the change in daily lost units and stock relative to the controls, per series and action date.

    Actions are joined to the daily rows within the existing series partitions. One more shuffle co-locates all
    stores for each SKU and day, and no join sorts the daily rows.
    """
    first_day, last_day = map(
        day_literal, day_span(action_dates.selectExpr("executed_on AS d"))
    )
    in_date_range = F.col("d").between(
        F.date_sub(first_day, n_days + BASELINE_DEMAND_DAYS),
        F.date_add(last_day, n_days),
    )
    daily = with_lost_qty(
        keyed_series_days(sales, snapshots).filter(in_date_range)
    ).select(
        *SERIES_DAY_KEY,
        zero_if_null("lost_qty").cast(_EXACT_DECIMAL_TYPE).alias("lost"),
        F.expr("greatest(on_hand, 0) AS stock"),
    )
    series_actions = action_dates.groupBy(*SERIES_KEY).agg(
        F.collect_list("executed_on").alias("action_days")
    )
    nearby_actions = F.filter(
        "action_days",
        lambda action_date: F.datediff("d", action_date).between(-n_days, n_days - 1),
    )
    joined = daily.join(
        series_actions.hint("shuffle_hash"), SERIES_KEY, "left"
    ).withColumn("executed_on", F.explode_outer(nearby_actions))
    max_rows = (
        snapshots.selectExpr("as_of_date AS d").filter(in_date_range).count()
        + 2 * n_days * action_dates.count()
    )
    repartitioned = joined.drop("action_days").repartition(
        task_count_for_rows(daily.sparkSession, max_rows), "sku_id", "d"
    )
    is_control = F.col("executed_on").isNull()
    sku_day_window = Window.partitionBy("sku_id", "d")
    control_means = {
        f"usual_{name}": F.avg(F.when(is_control, F.col(name))).over(sku_day_window)
        for name in ("lost", "stock")
    }

    def compute_diff_in_diff(measure: str) -> Column:
        mean_diff = f"avg({measure} - usual_{measure})"
        after, before = (
            f"{mean_diff} FILTER (WHERE d {op} executed_on)" for op in (">=", "<")
        )
        return F.expr(f"double({after} - {before}) AS {measure}_change")

    treated = repartitioned.withColumns(control_means).filter(~is_control)
    return treated.groupBy(*SERIES_KEY, "executed_on").agg(
        compute_diff_in_diff("lost"), compute_diff_in_diff("stock")
    )
