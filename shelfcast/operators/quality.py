"""Data quality checks on loaded tables: orphan keys, feed gaps, late-arriving rows and latest rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.keys import SERIES_KEY, all_not_null
from shelfcast.functions.numbers import safe_divide
from shelfcast.functions.rows import union_by_name
from shelfcast.operators.calendar import join_calendar
from shelfcast.sources.schemas import QUANTITY, TIMESTAMP


def _union_with_label(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    return union_by_name(
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )


def find_orphan_keys(
    facts: Mapping[str, DataFrame], stores: DataFrame, skus: DataFrame
) -> DataFrame:
    """Find the store and SKU ids in each fact table that are missing from their dimension, including nulls.

    `likely_id` suggests the dimension id that matches after trimming spaces and ignoring case.
    """
    fact_keys = _union_with_label(
        {name: df.select(*SERIES_KEY, "loaded_at") for name, df in facts.items()},
        "table_name",
    )
    key_counts = (
        fact_keys.unpivot(["table_name", "loaded_at"], SERIES_KEY, "column_name", "id")
        .groupBy("table_name", "column_name", "id")
        .agg(F.count("*").alias("n_rows"), F.min("loaded_at").alias("first_loaded_at"))
    )
    dim_keys = _union_with_label(
        {
            "store_id": stores.selectExpr("store_id AS id"),
            "sku_id": skus.selectExpr("sku_id AS id"),
        },
        "column_name",
    )
    normalised_id = F.upper(F.trim("id")).alias("plain")
    suggested_ids = dim_keys.groupBy("column_name", normalised_id).agg(
        F.min("id").alias("likely_id")
    )
    orphans = key_counts.join(dim_keys, ["column_name", "id"], "left_anti").select(
        "*", normalised_id
    )
    return orphans.join(suggested_ids, ["column_name", "plain"], "left").selectExpr(
        "table_name",
        "column_name",
        "id AS bad_id",
        "n_rows",
        "first_loaded_at",
        "likely_id",
    )


def find_feed_gaps(
    feeds: Mapping[str, DataFrame], stores: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Find date gaps between consecutive reports of each known store. Each feed needs `store_id` and a date `d`."""
    reports = join_calendar(_union_with_label(feeds, "feed").distinct(), calendar).join(
        stores, "store_id", "left_semi"
    )
    next_report_date = F.lead("d").over(
        Window.partitionBy("feed", "store_id").orderBy("d")
    )
    gaps = reports.withColumn("next_report", next_report_date).selectExpr(
        "feed",
        "store_id",
        "date_add(d, 1) AS first_day",
        "date_sub(next_report, 1) AS last_day",
        "datediff(next_report, d) - 1 AS n_days",
    )
    return gaps.filter("n_days > 0")


def compute_arrival_delays(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's rows by days between event date `d` and load date, with the cumulative share loaded."""
    dated_rows = _union_with_label(facts, "table_name").filter(all_not_null("d"))
    by_delay = dated_rows.groupBy(
        "table_name", F.datediff(F.to_date("loaded_at"), "d").alias("days_late")
    )
    table_window = Window.partitionBy("table_name")
    cumulative_share = safe_divide(
        F.sum("n_rows").over(table_window.orderBy("days_late")),
        F.sum("n_rows").over(table_window),
    )
    return by_delay.agg(F.count("*").alias("n_rows")).withColumn(
        "arrived_share", cumulative_share
    )


def get_latest_rows(facts: Mapping[str, DataFrame], n_rows: int) -> DataFrame:
    """Return each table's latest `n_rows` by `sort_time`, nulls last, with series key, `amount` and rank (`place`).

    The remaining columns break ties so that the result is deterministic.
    """
    sort_cols = [F.desc_nulls_last("sort_time"), *SERIES_KEY, "amount"]
    typed_cols = [
        F.col("sort_time").cast(TIMESTAMP),
        *SERIES_KEY,
        F.col("amount").cast(QUANTITY),
    ]
    latest = {
        name: df.orderBy(*sort_cols).limit(n_rows).select(*typed_cols)
        for name, df in facts.items()
    }
    rank = F.row_number().over(Window.partitionBy("table_name").orderBy(*sort_cols))
    return _union_with_label(latest, "table_name").select(
        "table_name", rank.alias("place"), "sort_time", *SERIES_KEY, "amount"
    )
