"""Tests for the five derived tables against manually calculated results."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from shelfcast.functions.rows import repeat_rows
from shelfcast.operators.calendar import build_calendar
from shelfcast.operators.features import (
    demand_features,
    feature_days,
    next_day_features,
    weighted_features,
)
from shelfcast.operators.inventory import inventory_position
from shelfcast.operators.orders import otif_lines
from shelfcast.operators.sales import aggregate_daily_sales
from shelfcast.operators.stockouts import stockout_days
from shelfcast.sources.schemas import CALENDAR, ORDERS, PROMOTIONS, SALES, SNAPSHOTS
from tests.building import (
    to_multiset,
    make_calendar_rows,
    day,
    days,
    make_df,
    values,
    write_table,
)
from tests.comparing import assert_same_rows


@pytest.fixture
def march(spark):
    return make_df(
        spark, CALENDAR, make_calendar_rows(days("2024-03-01", "2024-03-31"))
    )


def test_calendar_fields_follow_iso(spark):
    assert values(
        build_calendar(spark, day("2021-01-03"), day("2021-01-04"))
    ) == to_multiset(
        ("2021-01-03", 7, 3, 1, 2021, True, 53, "Jan", False),
        ("2021-01-04", 1, 4, 1, 2021, False, 1, "Jan", False),
    )


def test_daily_sales_include_day_boundaries_returns_and_null_keys(spark):
    sales_rows = [
        ("2024-03-01 00:00:00", "S1", "K1", 3, 6),
        ("2024-03-01 23:59:59.999999", "S1", "K1", -1, None),
        ("2024-03-02 00:00:00", "S1", "K1", None, None),
        (None, None, "K1", 1, 2),
        (None, None, "K1", 1, 2),
    ]
    assert values(
        aggregate_daily_sales(make_df(spark, SALES, sales_rows))
    ) == to_multiset(
        ("2024-03-01", "S1", "K1", 2, 6),
        ("2024-03-02", "S1", "K1", None, None),
        (None, None, "K1", 2, 4),
    )


def test_otif_thresholds_are_inclusive_and_nulls_count_as_misses(spark):
    order_lines = [
        ("exact", "S1", "K1", 5, "2024-03-02", 5, None, "2024-03-02"),
        ("late", "S1", "K1", 5, "2024-03-02", 6, None, "2024-03-03"),
        ("short", "S1", "K1", 5, "2024-03-02", "4.999", None, "2024-03-01"),
        ("open", "S1", "K1", 5, "2099-01-01", None, None, None),
    ]
    flags = values(
        otif_lines(make_df(spark, ORDERS, order_lines)),
        "po_id",
        "on_time",
        "in_full",
        "otif_flag",
    )
    assert flags == to_multiset(
        ("exact", 1, 1, 1), ("late", 0, 1, 0), ("short", 1, 0, 0), ("open", 0, 0, 0)
    )


def test_overlapping_promotions_duplicate_snapshot_and_stockout_rows(spark, march):
    snapshot_rows = [
        (d, "S1", "K1", 0, None)
        for d in ("2024-03-01", "2024-03-02", "2024-03-03", "2024-04-01")
    ]
    date_ranges = [
        ("2024-03-02", "2024-03-02"),
        ("2024-03-02", "2024-03-02"),
        ("2024-03-02", "9999-12-31"),
        ("2024-03-03", "2024-03-01"),
        ("2024-03-01", None),
    ]
    promotions_df = make_df(
        spark, PROMOTIONS, [(*dates, "S1", "K1", None, 2) for dates in date_ranges]
    )
    position_df = inventory_position(
        make_df(spark, SNAPSHOTS, snapshot_rows), promotions_df, march
    )
    assert values(position_df, "d", "promo_active") == to_multiset(
        ("2024-03-01", False),
        *[("2024-03-02", True)] * 3,
        ("2024-03-03", True),
        ("2024-04-01", False),
    )
    sales_df = make_df(
        spark,
        SALES,
        [("2024-03-01", "S1", "K1", 0, 0), ("2024-03-02", "S1", "K1", 1, 1)],
    )
    flags = values(
        stockout_days(aggregate_daily_sales(sales_df), position_df),
        "d",
        "lost_sale_flag",
    )
    assert flags == to_multiset(("2024-03-01", 0), *[("2024-03-02", 1)] * 3)


def test_lags_are_row_based_and_include_duplicates_and_null_quantities(spark, march):
    daily_quantities = [
        ("2024-03-01", 7),
        ("2024-03-05", None),
        ("2024-03-06", 14),
        ("2024-03-20", 21),
        ("2024-04-01", 1),
    ]
    sales_df = make_df(
        spark, SALES, [(d, "S1", "K1", qty, 0) for d, qty in daily_quantities]
    )
    snapshots_df = make_df(spark, SNAPSHOTS, [("2024-03-06", "S1", "K1", 1, 0)] * 1000)
    series_df = feature_days(
        sales_df, snapshots_df, make_df(spark, PROMOTIONS, []), march
    )
    assert values(
        demand_features(series_df, chunk=100), "qty", "qty_lag1", "qty_lag7", "qty_avg7"
    ) == to_multiset(
        (7, None, None, 7),
        (14, None, None, 21 / 2),
        *((14, 14, None, (7 + 14 * copies) / (1 + copies)) for copies in (2, 3, 4, 5)),
        (14, 14, 7, 14),
        (14, 14, None, 14),
        *[(14, 14, 14, 14)] * 993,
        (21, 14, 14, 15),
    )
    assert weighted_features(series_df).count() == 10
    assert_same_rows(
        repeat_rows(weighted_features(series_df)), demand_features(series_df)
    )


def test_next_day_features_use_only_prior_days(spark, march):
    sales_df = make_df(
        spark,
        SALES,
        [
            (f"2024-03-{day_of_month}", "S1", "K1", day_of_month, 0)
            for day_of_month in range(10, 25)
        ],
    )
    promotions_df = make_df(
        spark, PROMOTIONS, [("2024-03-20", "2024-03-20", "S1", "K1", None, 2)] * 2
    )
    features_df = demand_features(
        feature_days(sales_df, make_df(spark, SNAPSHOTS, []), promotions_df, march)
    )
    next_day_df = next_day_features(
        features_df, promotions_df, march, day("2024-03-20")
    )
    assert values(next_day_df) == to_multiset(
        ("2024-03-20", "S1", "K1", None, 19, 13, (99 + 14.5) / 7, 3, False, True, 14.5)
    )
