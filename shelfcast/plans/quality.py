"""Data quality jobs: stored data tests and built-in checks on the fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.keys import SERIES_KEY
from shelfcast.operators import data_tests, integrity, quality, sketches
from shelfcast.sources.inputs import Inputs, open_workspace
from shelfcast.sources.schemas import (
    DATA_TESTS,
    DIMENSIONS,
    FACTS,
    ORDERS,
    PROMOTIONS,
    SALES,
    SNAPSHOTS,
)

# SQL expression for the event date, by fact table.
_EVENT_DATE_EXPRS = {
    SALES: "to_date(txn_ts)",
    SNAPSHOTS: "as_of_date",
    ORDERS: "delivered_date",
}
# The recency sort column and the amount column to report, by fact table.
_SORT_AND_AMOUNT_COLUMNS = {
    SALES: ("txn_ts", "qty"),
    SNAPSHOTS: ("as_of_date", "on_hand"),
    ORDERS: ("promised_date", "ordered_qty"),
    PROMOTIONS: ("start_date", "lift_factor"),
}


def dq_run_tests(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Run the stored data tests, writing results to `meta.test_results` and blocking alerts to `meta.test_alerts`."""
    inputs, warehouse = open_workspace(spark, source, output)
    results = data_tests.run_data_tests(
        inputs.table(DATA_TESTS), inputs.by_name((*DIMENSIONS, *FACTS))
    )
    results = warehouse.table("meta", "test_results").replace(results)
    warehouse.table("meta", "test_alerts").replace(data_tests.blocking_alerts(results))
    return results.drop("error")


def dq_integrity_checks(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Check keys, IDs, signs, date order and promotion overlaps, and write the counts to `meta.integrity`."""
    inputs, warehouse = open_workspace(spark, source, output)
    results = integrity.check_integrity(inputs.by_name((*DIMENSIONS, *FACTS)))
    return warehouse.table("meta", "integrity").replace(results)


def dq_orphan_keys(spark: SparkSession, source: str) -> DataFrame:
    """List store and SKU IDs in the fact tables that are missing from the dimensions, with a suggested match."""
    inputs = Inputs(spark, source)
    return quality.find_orphan_keys(inputs.by_name(FACTS), inputs.stores, inputs.skus)


def dq_feed_gaps(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Find date gaps in each store's sales and inventory feeds and write them to `meta.feed_gap_alerts`."""
    inputs, warehouse = open_workspace(spark, source, output)
    feeds = {
        name: inputs.table(spec).selectExpr(
            "store_id", f"{_EVENT_DATE_EXPRS[spec]} AS d"
        )
        for name, spec in (("sales", SALES), ("inventory", SNAPSHOTS))
    }
    gaps = quality.find_feed_gaps(feeds, inputs.stores, inputs.calendar)
    return warehouse.table("meta", "feed_gap_alerts").replace(gaps)


def late_arrival_report(spark: SparkSession, source: str) -> DataFrame:
    """Report fact arrival delays, which determine the lookback window a refresh needs."""
    inputs = Inputs(spark, source)
    return quality.compute_arrival_delays(
        {
            spec.name: inputs.table(spec).selectExpr(f"{date_expr} AS d", "loaded_at")
            for spec, date_expr in _EVENT_DATE_EXPRS.items()
        }
    )


def latest_fact_rows(spark: SparkSession, source: str, n_rows: int = 20) -> DataFrame:
    """Return the latest rows of each fact table as a post-load sanity check."""
    inputs = Inputs(spark, source)
    facts = {
        spec.name: inputs.table(spec).selectExpr(
            f"{sort_col} AS sort_time", *SERIES_KEY, f"{amount_col} AS amount"
        )
        for spec, (sort_col, amount_col) in _SORT_AND_AMOUNT_COLUMNS.items()
    }
    return quality.get_latest_rows(facts, n_rows)


def column_profile(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write null counts and approximate distinct counts for every fact column to `meta.column_profile`."""
    inputs, warehouse = open_workspace(spark, source, output)
    profile = sketches.profile_columns(inputs.by_name(FACTS))
    return warehouse.table("meta", "column_profile").replace(profile)
