"""Supplier delivery performance reports: on-time, in-full (OTIF) rates and delays."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import day_literal
from shelfcast.models import lateness
from shelfcast.models.store import save_pipeline
from shelfcast.operators import orders, sketches
from shelfcast.plans.period import AS_OF, month_start
from shelfcast.session import cached
from shelfcast.sources.inputs import Inputs, open_workspace


def otif_by_store_month(spark: SparkSession, source: str) -> DataFrame:
    """Compute on-time, in-full and OTIF rates per store and month, with the change in percentage points."""
    return orders.otif_by_store_month(Inputs(spark, source).orders)


def otif_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Compute on-time, in-full and OTIF rates per store, per region and for the whole chain."""
    inputs = Inputs(spark, source)
    return orders.otif_rollup(inputs.orders, inputs.stores)


def otif_by_order(spark: SparkSession, source: str) -> DataFrame:
    """Compute order-level OTIF. An order passes only if the latest version of every line is on time and in full."""
    return orders.otif_by_order(orders.latest_order_lines(Inputs(spark, source).orders))


def otif_miss_reasons(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Break down OTIF misses for lines due by `as_of` by product category and reason: undelivered, late, short or both."""
    inputs = Inputs(spark, source)
    return orders.miss_reasons(
        orders.latest_order_lines(inputs.orders), inputs.skus, as_of
    )


def overdue_po_backlog(spark: SparkSession, source: str) -> DataFrame:
    """Report the count and age of overdue order lines per store and day."""
    inputs = Inputs(spark, source)
    return orders.overdue_backlog(
        orders.latest_order_lines(inputs.orders), inputs.calendar
    )


def approx_delivery_delay(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and tail quantiles of each store's delivery delays."""
    return sketches.estimate_delay_quantiles(
        orders.latest_order_lines(Inputs(spark, source).orders)
    )


def late_delivery_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date = AS_OF,
    n_months: int = 3,
) -> DataFrame:
    """Write late-delivery probabilities for order lines promised in the last `n_months` to `ml.delivery_risk`.

    The classifier is trained on lines promised before those months and saved to the model store. Its miss-rate
    features per store, SKU, category and weekday are written to `ml.delivery_track_records`.
    """
    inputs, warehouse = open_workspace(spark, source, output)
    train_end = month_start(as_of, 1 - n_months) - timedelta(1)
    due_lines = orders.latest_order_lines(inputs.orders).filter(
        F.col("promised_date") <= day_literal(as_of)
    )
    with cached(
        lateness.label_order_lines(due_lines, inputs.skus, train_end)
    ) as labelled_lines:
        model = lateness.LatenessModel.fit(
            labelled_lines, warehouse.table("ml", "delivery_track_records")
        )
        metadata = {"model": save_pipeline(warehouse, "late_delivery", model.pipeline)}
        return warehouse.table("ml", "delivery_risk").replace(
            model.score(labelled_lines), metadata
        )
