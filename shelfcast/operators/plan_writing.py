"""Action plan generation: prompt context, text model inference, response validation and a rule-based fallback."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.keys import SERIES_KEY, semi_join_null_safe
from shelfcast.functions.numbers import UNITS_TYPE, round_to_cents
from shelfcast.functions.rows import max_per_key, task_count
from shelfcast.operators.action_plans import validate_answers, grounding_verdict
from shelfcast.operators.actions import (
    ACTION_KINDS,
    DEFAULT_POLICY,
    StockPolicy,
    units_short,
)
from shelfcast.operators.cover import MEDIUM_RISK_DAYS

# A text model maps a batch of prompts to responses. It is created once per task by a zero-argument factory.
TextModel = Callable[[Sequence[str]], Sequence[str | None]]

CONTEXT_DAYS = 28
JSON_OPTIONS = {"ignoreNullFields": "false"}
PROMPTS_PER_CALL = 16
PLAN_PROMPT = (
    "You plan stock for a retail chain. The facts below describe one product in one store that is about "
    f"to run out. Answer with one JSON object and nothing else, with the fields action ({', '.join(ACTION_KINDS)}), "
    "qty, est_cost and est_impact (numbers), rationale (one sentence) and, for a transfer, from_store. Use only "
    "these facts.\n"
)


def filter_at_risk(series: DataFrame) -> DataFrame:
    """Return the series with less than a week of stock cover."""
    return series.where("risk IN ('HIGH', 'MEDIUM')")


def with_context(
    series: DataFrame, recent_sales: DataFrame, order_lines: DataFrame, skus: DataFrame
) -> DataFrame:
    """Add each series' stock, recent sales and open orders, excluding costs, as a `facts` struct and JSON `context`.

    Open orders are filtered to `series` first, so no list is larger than a context document requires.
    """
    sales = recent_sales.groupBy(*SERIES_KEY).agg(
        F.expr("sort_array(collect_list((d, qty))) AS sales")
    )
    orders = semi_join_null_safe(
        order_lines.where("delivered_date IS NULL"), series, SERIES_KEY
    ).groupBy(*SERIES_KEY)
    orders = orders.agg(
        F.expr(
            "sort_array(collect_list((po_id, ordered_qty, promised_date))) AS open_orders"
        )
    )
    facts = (
        series.join(sales, SERIES_KEY, "left")
        .join(orders, SERIES_KEY, "left")
        .join(skus.select("sku_id", "sku_name", "unit_price"), "sku_id", "left")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("sales", "open_orders")}
        )
    )
    fields = [
        *SERIES_KEY,
        "risk",
        "on_hand",
        "on_order",
        "cover_days",
        "sku_name",
        "unit_price",
        "sales",
        "open_orders",
    ]
    return facts.select(
        *series.columns,
        F.size("sales").alias("n_sales"),
        F.size("open_orders").alias("n_open_orders"),
        F.struct(*fields).alias("facts"),
    ).withColumn("context", F.to_json("facts", JSON_OPTIONS))


def with_model_response(
    contexts: DataFrame, model_factory: Callable[[], TextModel]
) -> DataFrame:
    """Add the model's `response` for each context, or null if the call fails.

    Model calls cost money and are non-deterministic, so persist the result before using it downstream.
    """

    def generate_responses(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = model_factory()
        for batch in batches:
            responses = []
            for start in range(0, len(batch), PROMPTS_PER_CALL):
                prompts = [
                    PLAN_PROMPT + context
                    for context in batch.iloc[start : start + PROMPTS_PER_CALL]
                ]
                try:
                    responses += [
                        text for _, text in zip(prompts, model(prompts), strict=True)
                    ]
                except Exception:
                    logging.getLogger(__name__).exception(
                        "the text model failed on %d prompts", len(prompts)
                    )
                    responses += [None] * len(prompts)
            yield pd.Series(responses, dtype=object)

    repartitioned = contexts.repartition(task_count(contexts.sparkSession), *SERIES_KEY)
    return repartitioned.withColumn(
        "response",
        F.pandas_udf(generate_responses, "string").asNondeterministic()("context"),
    )


def validate_responses(
    responses: DataFrame,
    needs: DataFrame,
    skus: DataFrame,
    policy: StockPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Parse each (`attempt`, `response`) of an at-risk series into a typed `plan`, with any validation error in `fault`.

    `needs` is the output of `with_needs` for all series. A plan must be well-formed and may neither sell off more than
    is on hand nor replenish beyond `policy.ample_days` of cover. A transfer must name another store in the same region
    with enough surplus. The model is given no costs, so its estimates are replaced with those from `policy`.
    """
    parsed = validate_answers(responses.select(*SERIES_KEY, "attempt", "response"))
    from_store = F.when(
        F.col("action") == "transfer",
        F.trim(F.get_json_object("response", "$.from_store")),
    )
    source_stores = needs.selectExpr(
        "store_id AS from_store", "sku_id", "region", "surplus AS spare"
    )
    candidates = _with_cost_and_price(filter_at_risk(needs), skus).join(
        parsed.withColumn("from_store", from_store), SERIES_KEY
    )
    candidates = candidates.join(
        source_stores, ["from_store", "sku_id", "region"], "left"
    )
    candidates = candidates.withColumn(
        "plan", _build_plan_struct(F.get_json_object("response", "$.rationale"), policy)
    )
    max_inbound_qty = units_short("on_hand", policy.ample_days)
    validation_error = (
        F.when(F.col("response").isNull(), "no_answer")
        .when(F.col("status") != "valid", F.col("status"))
        .when(
            F.expr("action = 'transfer' AND (spare >= qty) IS NOT TRUE"), "no_surplus"
        )
        .when(
            F.col("action").isin("reorder", "transfer")
            & (F.col("qty") > max_inbound_qty),
            "exceeds_need",
        )
        .otherwise(F.nullif(grounding_verdict(), F.lit("grounded")))
    )
    with_cost = candidates.withColumn("est_cost", F.col("plan.est_cost"))
    return with_cost.select(
        *SERIES_KEY, "attempt", "plan", validation_error.alias("fault")
    )


def build_rule_based_plans(
    needs: DataFrame, skus: DataFrame, policy: StockPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Build a rule-based `plan` for each at-risk series in `needs`, the output of `with_best_giver`.

    The rule reorders up to the target stock. If enough is already on order, it covers the coming week's shortfall
    from the best source store's surplus, or with a reorder if there is none. Each series is planned independently;
    see `transfer_plan` for transfers that are jointly feasible.
    """
    week_shortfall = units_short("on_hand", MEDIUM_RISK_DAYS)
    should_transfer = (F.col("shortfall") <= 0) & (F.col("giver.surplus") > 0)
    actions = _with_cost_and_price(filter_at_risk(needs), skus).withColumns(
        {
            "action": F.when(should_transfer, "transfer").otherwise("reorder"),
            "qty": F.when(should_transfer, F.least(week_shortfall, "giver.surplus"))
            .when(F.col("shortfall") > 0, F.col("shortfall"))
            .otherwise(week_shortfall),
            "from_store": F.when(should_transfer, F.col("giver.store_id")),
        }
    )
    rationale_template = (
        "Stock covers %.1f days at %.2f units a day, with %.0f units on order."
    )
    rationale = F.format_string(
        rationale_template, "cover_days", "demand", F.col("on_order").cast("double")
    )
    return actions.select(
        *SERIES_KEY, "risk", _build_plan_struct(rationale, policy).alias("plan")
    )


def select_final_plans(model_plans: DataFrame, rule_plans: DataFrame) -> DataFrame:
    """Select one plan per series: the model's first valid attempt, falling back to the rule-based plan.

    `author` records the source. If no attempt is valid, `model_fault` records why the first was rejected.
    """
    ranked = model_plans.withColumns(
        {"is_usable": F.col("fault").isNull(), "earliness": -F.col("attempt")}
    )
    order_cols = ["is_usable", "earliness", "fault", "plan"]
    best_attempts = max_per_key(
        ranked, SERIES_KEY, order_cols, F.count("*").alias("n_attempts")
    )
    joined = rule_plans.withColumnRenamed("plan", "fallback").join(
        best_attempts, SERIES_KEY, "left"
    )
    return joined.withColumn(
        "plan", F.expr("if(is_usable, plan, fallback)")
    ).selectExpr(
        *SERIES_KEY,
        "risk",
        "plan.*",
        "if(is_usable, 'model', 'rule') AS author",
        "coalesce(n_attempts, 0) AS n_attempts",
        "if(n_attempts IS NULL, 'no_answer', fault) AS model_fault",
    )


def _with_cost_and_price(series: DataFrame, skus: DataFrame) -> DataFrame:
    return series.join(
        skus.select("sku_id", "unit_cost", "unit_price"), "sku_id", "left"
    )


def _build_plan_struct(rationale: Column, policy: StockPolicy) -> Column:
    """Build a plan struct from `action`, `qty` and `from_store`, with cost and impact estimated from `policy`."""
    qty = F.col("qty").cast(UNITS_TYPE)
    cost = f"""CASE action WHEN 'reorder' THEN unit_cost
                           WHEN 'transfer' THEN unit_price * {policy.transfer_cost}
                           WHEN 'price' THEN unit_price * {policy.markdown_cost}
                           ELSE 0 END"""
    impact = f"unit_price * if(action = 'exposure', {policy.exposure_gain}, 1.0)"
    return F.struct(
        "action",
        qty.alias("qty"),
        "from_store",
        round_to_cents(qty * F.expr(cost)).alias("est_cost"),
        round_to_cents(qty * F.expr(impact)).alias("est_impact"),
        rationale.alias("rationale"),
    )
