"""Store-level A/B trial to measure the impact of the planning system."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import day_literal, in_date_range
from shelfcast.operators import experiment
from shelfcast.operators.ledger import series_days
from shelfcast.operators.promotions import build_promo_coverage
from shelfcast.plans.period import AS_OF, TRIAL_START, month_start
from shelfcast.sources.inputs import Inputs, open_workspace


def ab_store_assignment(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    start: date = TRIAL_START,
    months_before: int = 3,
) -> DataFrame:
    """Assign stores to test and control arms, and write them with pre-period revenue to `meta.trial_arms`."""
    inputs, warehouse = open_workspace(spark, source, output)
    arms = experiment.with_pre_period(
        experiment.assign_arms(inputs.stores),
        inputs.sales,
        month_start(start, -months_before),
        start - timedelta(1),
    )
    return warehouse.table("meta", "trial_arms").replace(arms)


def ab_readout(
    spark: SparkSession, source: str, start: date = TRIAL_START, end: date = AS_OF
) -> DataFrame:
    """Compare test and control stores on OTIF rate, stockout rate and revenue from `start` to `end`."""
    inputs = Inputs(spark, source)

    def filter_to_trial_period(df: DataFrame, date_col: str) -> DataFrame:
        return df.filter(F.col(date_col).between(day_literal(start), day_literal(end)))

    daily_series = series_days(
        inputs.sales.filter(in_date_range("txn_ts", start, end)),
        filter_to_trial_period(inputs.snapshots, "as_of_date"),
        build_promo_coverage(
            inputs.promotions, filter_to_trial_period(inputs.calendar, "d")
        ),
    )
    metrics = experiment.store_metrics(
        daily_series, filter_to_trial_period(inputs.orders, "promised_date")
    )
    return experiment.compare_arms(experiment.assign_arms(inputs.stores), metrics)
