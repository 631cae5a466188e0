"""Schema validation, grounding checks and aggregation for LLM-generated action plans."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import month_start
from shelfcast.functions.keys import SERIES_KEY, all_not_null
from shelfcast.functions.numbers import MONEY_TYPE
from shelfcast.functions.parsing import parse_json_value, with_json_object
from shelfcast.functions.rows import max_per_key
from shelfcast.operators.actions import ACTION_KINDS
from shelfcast.operators.as_of import join_as_of
from shelfcast.sources.schemas import AMOUNT, QUANTITY, STRING

PLAN_FIELDS = {
    "action": STRING,
    "qty": QUANTITY,
    "est_cost": AMOUNT,
    "est_impact": AMOUNT,
}
COST_TOLERANCE = Decimal("0.25")


def validate_answers(answers: DataFrame) -> DataFrame:
    """Add a validation `status` and the typed plan fields, which are null unless the answer is 'valid'.

    Parsing is strict: code-fenced or truncated answers are 'not_json', and quoted numbers are rejected.
    """
    parsed = with_json_object(answers, "response", "fields")
    values = {
        name: parse_json_value(F.col("fields")[name], field_type)
        for name, field_type in PLAN_FIELDS.items()
    }
    typed = parsed.withColumns({**values, "action": F.lower(F.trim(values["action"]))})
    status = f"""CASE WHEN fields IS NULL THEN 'not_json'
                      WHEN (action IN {ACTION_KINDS}) IS NOT TRUE THEN 'bad_action'
                      WHEN (qty > 0) IS NOT TRUE THEN 'bad_qty'
                      WHEN (est_cost >= 0 AND est_impact >= 0) IS NOT TRUE THEN 'bad_amount'
                      ELSE 'valid' END"""
    field_exprs = (
        f"CASE WHEN status = 'valid' THEN {name} END AS {name}" for name in PLAN_FIELDS
    )
    validated = typed.withColumn("status", F.expr(status))
    # The inline_outer generator blocks predicate pushdown on status, which would parse the JSON again.
    return validated.selectExpr(
        *answers.columns,
        f"inline_outer(array(struct(status, {', '.join(field_exprs)})))",
    )


def valid_plans(answers: DataFrame) -> DataFrame:
    """Return the answers that pass validation, with typed plan fields."""
    return validate_answers(answers).filter("status = 'valid'").drop("status")


def grounding_verdict() -> Column:
    """Check a plan against its row's `on_hand` and `unit_cost`, returning 'grounded' or the failure reason."""
    return F.expr(f"""CASE WHEN on_hand IS NULL THEN 'no_stock_data'
                 WHEN action IN ('price', 'exposure') AND qty > on_hand THEN 'exceeds_stock'
                 WHEN action = 'reorder'
                      AND abs(est_cost - qty * unit_cost) > {COST_TOLERANCE} * qty * unit_cost THEN 'cost_off'
                 ELSE 'grounded' END""")


def ground_plans(plans: DataFrame, snapshots: DataFrame, skus: DataFrame) -> DataFrame:
    """Add the stock level known as of each plan's creation time and a grounding `verdict`."""
    valid_snapshots = snapshots.filter(all_not_null("as_of_date", "on_hand"))
    joined = join_as_of(
        plans, "created_at", valid_snapshots, ["as_of_date", "loaded_at", "on_hand"]
    )
    with_stock = joined.selectExpr(
        *plans.columns, "known.as_of_date AS stock_day", "known.on_hand"
    )
    with_cost = with_stock.join(skus.select("sku_id", "unit_cost"), "sku_id", "left")
    return with_cost.select(*with_stock.columns, grounding_verdict().alias("verdict"))


def latest_plans(plans: DataFrame) -> DataFrame:
    """Deduplicate retries by keeping the latest plan per series, action and `month`."""
    keyed = plans.filter(all_not_null(*SERIES_KEY)).withColumn(
        "month", month_start("created_at")
    )
    order_cols = ["created_at", "plan_id", "qty", "est_cost", "est_impact"]
    return max_per_key(keyed, [*SERIES_KEY, "action", "month"], order_cols)


def estimated_savings(plans: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate the latest plans' estimated cost, impact and savings by region, month and action."""
    with_region = latest_plans(plans).join(
        stores.select("store_id", "region"), "store_id", "left"
    )
    totals = with_region.groupBy("region", "month", "action").agg(
        F.count("*").alias("n_plans"),
        F.sum("est_cost").alias("est_cost"),
        F.sum("est_impact").alias("est_impact"),
    )
    return totals.withColumn(
        "est_saving", F.expr("est_impact - est_cost").cast(MONEY_TYPE)
    )
