"""Reports on promotions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import promotions
from shelfcast.operators.sales import aggregate_daily_sales
from shelfcast.sources.inputs import Inputs


def promo_days(spark: SparkSession, source: str) -> DataFrame:
    """Explode each promotion into one row per calendar day it covers."""
    inputs = Inputs(spark, source)
    return promotions.explode_promo_days(inputs.promotions, inputs.calendar)


def promo_periods_merged(spark: SparkSession, source: str) -> DataFrame:
    """Merge overlapping and adjacent promotions into periods, and report their overlap depth."""
    inputs = Inputs(spark, source)
    return promotions.merge_promo_periods(inputs.promotions, inputs.calendar)


def promo_lift_realised(spark: SparkSession, source: str) -> DataFrame:
    """Compare each promotion's planned and realised lift, using the preceding four weeks as the baseline."""
    inputs = Inputs(spark, source)
    return promotions.compute_realised_lift(
        inputs.promotions, inputs.sales, inputs.calendar
    )


def expected_demand(spark: SparkSession, source: str) -> DataFrame:
    """Project units and revenue for every series and day from mean demand, weekend uplift and planned lift."""
    inputs = Inputs(spark, source)
    base_demand = promotions.compute_base_demand(
        aggregate_daily_sales(inputs.sales), inputs.stores, inputs.skus
    )
    return promotions.expected_demand(base_demand, inputs.promotions, inputs.calendar)
