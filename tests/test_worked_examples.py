"""Test reports on small inputs against hand-calculated results, covering boundaries, ties and nulls."""

from __future__ import annotations

import hashlib
import itertools

import pytest

from shelfcast.plans.catalog import JOBS
from shelfcast.sources.schemas import (
    CALENDAR,
    ORDERS,
    PLAN_ANSWERS,
    PROMOTIONS,
    SALES,
    SKUS,
    SNAPSHOTS,
    STORES,
)
from tests.building import to_multiset, make_calendar_rows, days, values, write_source

DIMENSIONS = {
    STORES: [("S1", None, "North", None, None), ("S2", None, None, None, None)],
    SKUS: [
        ("K1", "Tea", "Drinks", None, 2, "2.505"),
        ("K2", "Gift", None, None, None, None),
    ],
    CALENDAR: make_calendar_rows(days("2024-03-01", "2024-03-31")),
}


def march_date(day: int | None) -> str | None:
    return day and f"2024-03-{day:02d}"


def make_sale_row(
    day: int | None, qty, revenue=None, store: str = "S1", sku: str = "K1"
) -> tuple:
    return march_date(day), store, sku, qty, revenue


def make_snapshot_row(
    day: int | None, on_hand, on_order=0, store: str = "S1", sku: str = "K1"
) -> tuple:
    return march_date(day), store, sku, on_hand, on_order


def make_promo_row(
    start_day: int | None, end_day: int | None, lift=2, store: str = "S1"
) -> tuple:
    return march_date(start_day), march_date(end_day), store, "K1", None, lift


def make_order_row(
    po_id: str,
    promised_day: int | None,
    delivered_day: int | None,
    qty=5,
    shipped=5,
    store="S1",
    sku="K1",
) -> tuple:
    return (
        po_id,
        store,
        sku,
        qty,
        march_date(promised_day),
        shipped,
        None,
        march_date(delivered_day),
    )


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, tables, **options: JOBS[job](
        spark, write_source(tmp_path, {**DIMENSIONS, **tables}), **options
    )


def test_expected_demand_rounds_down_and_repeats_a_day_per_promotion(run):
    tables = {
        CALENDAR: make_calendar_rows(days("2024-03-01", "2024-03-04")),
        SALES: [
            make_sale_row(1, 4),
            make_sale_row(1, 5),
            make_sale_row(20, 11),
            make_sale_row(21, None),
            make_sale_row(None, 99),
            make_sale_row(1, 5, store="S9"),
        ],
        PROMOTIONS: [
            make_promo_row(3, 3, "1.3"),
            make_promo_row(3, 3, None),
            make_promo_row(4, 4, "0.099"),
        ],
    }
    assert values(
        run("expected_demand", tables), "d", "lift", "qty", "revenue"
    ) == to_multiset(
        (march_date(1), 1, 10, 25.05),
        (march_date(2), 1, 11, 27.56),
        (march_date(3), 1.3, 15, 37.58),
        (march_date(3), 1, 12, 30.06),
    )


def test_kpi_overview_covers_every_region_and_month_and_counts_duplicates(run):
    tables = {
        SALES: [
            make_sale_row(1, 2, 5),
            make_sale_row(2, 3, None),
            make_sale_row(2, 9, 1, sku="K2"),
            make_sale_row(2, 50, 50, store="S9"),
        ],
        SNAPSHOTS: [
            make_snapshot_row(1, 0),
            make_snapshot_row(1, 0),
            make_snapshot_row(1, 4),
            make_snapshot_row(2, 6),
        ],
        ORDERS: [make_order_row("a", 5, 5), *[make_order_row("b", 5, 6)] * 3],
    }
    assert values(run("kpi_overview", tables)) == to_multiset(
        ("North", march_date(1), 6, 1 / 4, 2 / 4, (4 + 6) / (2 + 3)),
        (None, march_date(1), None, None, None, None),
    )


def test_margin_cube_distinguishes_null_group_from_total_and_requires_non_null_margin_inputs(
    run,
):
    cube_df = run(
        "sales_margin_cube",
        {
            SALES: [
                make_sale_row(1, 1, 5),
                make_sale_row(1, 3, None),
                make_sale_row(None, "0.003", 1, store="S2"),
            ]
        },
    )
    assert values(
        cube_df.filter("grouped_by IN ('total', 'region')").drop("category", "month")
    ) == to_multiset(
        ("total", None, 3, 4.003, 6, 3.99),
        ("region", "North", 2, 4, 5, 3),
        ("region", None, 1, 0.003, 1, 0.99),
    )
    assert cube_df.count() == 14


def test_inventory_days_uses_only_snapshot_days_and_skus_with_cost(run):
    tables = {
        SNAPSHOTS: [
            make_snapshot_row(1, 10),
            make_snapshot_row(1, 14),
            make_snapshot_row(2, -2),
            make_snapshot_row(3, 99, sku="K2"),
            make_snapshot_row(1, 5, 0, "S2"),
        ],
        SALES: [make_sale_row(1, 4), make_sale_row(2, -1), make_sale_row(3, 100)],
    }
    assert values(run("inventory_days", tables)) == to_multiset(
        ("S1", 2, 12, 3, 4), ("S2", 1, 10, 0, None)
    )


def test_reconciliation_requires_previous_day_snapshot_and_deduplicates_lines(run):
    tables = {
        SNAPSHOTS: [
            make_snapshot_row(1, 10),
            make_snapshot_row(2, 12),
            make_snapshot_row(3, 7),
            make_snapshot_row(5, 0),
        ],
        SALES: [make_sale_row(2, 3, 1), make_sale_row(2, 3, 1), make_sale_row(3, 1, 1)],
        ORDERS: [make_order_row("a", 2, 2), make_order_row("a", 2, 2)],
    }
    assert values(run("inventory_reconciliation", tables)) == to_multiset(
        (march_date(3), "S1", "K1", 12, 0, 1, 7, -4)
    )


def test_lost_sales_uses_in_stock_days_within_28_day_lookback(run):
    tables = {
        SNAPSHOTS: [
            make_snapshot_row(1, 5),
            make_snapshot_row(2, 0),
            make_snapshot_row(2, 1),
            make_snapshot_row(29, 0),
            make_snapshot_row(30, -1),
            make_snapshot_row(31, 0),
        ],
        SALES: [make_sale_row(1, 8), make_sale_row(29, 2), make_sale_row(30, 3)],
    }
    assert values(
        run("lost_sales_estimate", tables).drop("store_id", "sku_id")
    ) == to_multiset(
        (march_date(29), 2, 4, 2, 5.01),
        (march_date(30), 3, 0, 0, 0),
        (march_date(31), 0, None, None, None),
    )


def test_order_line_is_overdue_strictly_between_promised_and_delivery_dates(run):
    orders = [
        make_order_row("late", 27, 30),
        make_order_row("open", 28, None, None),
        make_order_row("next day", 1, 2),
        make_order_row("?", None, 9),
    ]
    assert values(
        run("overdue_po_backlog", {ORDERS: orders}).drop("store_id")
    ) == to_multiset(
        (march_date(28), 1, 5, 1),
        (march_date(29), 2, 5, 2),
        (march_date(30), 1, 0, 2),
        (march_date(31), 1, 0, 3),
    )


def test_otif_miss_is_assigned_first_matching_reason(run):
    orders = [
        make_order_row("met", 5, 5),
        make_order_row("open and short", 5, None, shipped=1),
        make_order_row("late, quantity unknown", 5, 8, shipped=None),
        make_order_row("both", 5, 7, shipped="4.5"),
        make_order_row("late", 5, 6, sku="K2"),
        make_order_row("short", 5, 4, shipped=4, sku="K9"),
        make_order_row("never promised", None, 4),
    ]
    assert values(run("otif_miss_reasons", {ORDERS: orders})) == to_multiset(
        ("Drinks", "met", 1, 0.25, 0, 0),
        ("Drinks", "undelivered", 1, 0.25, 4, 0),
        ("Drinks", "qty_unknown", 1, 0.25, 0, 3),
        ("Drinks", "late_and_short", 1, 0.25, 0.5, 2),
        (None, "late", 1, 0.5, 0, 1),
        (None, "short", 1, 0.5, 1, 0),
    )


def test_realised_lift_excludes_promo_days_from_baseline(run):
    tables = {
        PROMOTIONS: [
            make_promo_row(1, 2, None),
            make_promo_row(5, 6, 2),
            make_promo_row(5, 6, 3),
            make_promo_row(4, 3),
        ],
        SALES: [
            make_sale_row(1, 50),
            make_sale_row(3, 4),
            make_sale_row(5, 7),
            make_sale_row(5, 3),
        ],
    }
    assert values(
        run("promo_lift_realised", tables).drop("store_id", "sku_id", "end_date")
    ) == to_multiset(
        (march_date(1), None, 25, None, None), (march_date(5), 3, 5, 2, 2.5)
    )


def test_promo_periods_merge_when_overlapping_or_adjacent_and_split_on_gaps(run):
    date_ranges = [(1, 3), (1, 3), (3, 4), (5, 5), (7, 8), (6, None), (12, 10)]
    periods_df = run(
        "promo_periods_merged",
        {PROMOTIONS: [make_promo_row(*date_range) for date_range in date_ranges]},
    )
    assert values(periods_df.drop("store_id", "sku_id")) == to_multiset(
        (march_date(1), march_date(5), 4, 3), (march_date(7), march_date(8), 1, 1)
    )


def test_smoothing_selects_best_alpha_and_breaks_ties_by_smallest(run):
    sales = [
        make_sale_row(29, 2),
        make_sale_row(30, 10),
        make_sale_row(31, 10),
        make_sale_row(31, -3, store="S2"),
        make_sale_row(30, 20, sku="K2"),
    ]
    assert values(run("forecast_smoothing", {SALES: sales})) == to_multiset(
        ("S1", "K1", 3, 0.5, 8**2 + 4**2, 8),
        ("S2", "K1", 1, 0.05, 0, 0),
        ("S1", "K2", 2, 0.05, 20**2, 19),
    )


def test_feed_gaps_are_detected_only_between_reported_days_of_known_stores(run):
    tables = {
        SALES: [
            make_sale_row(2, 1),
            make_sale_row(3, None, sku=None),
            make_sale_row(7, 1),
            make_sale_row(1, 1, store="S9"),
            make_sale_row(9, 1, store="S9"),
        ],
        SNAPSHOTS: [
            make_snapshot_row(28, 1),
            make_snapshot_row(30, 1),
            ("2024-04-05", "S1", "K1", 1, 0),
        ],
    }
    assert values(run("dq_feed_gaps", tables)) == to_multiset(
        ("sales", "S1", march_date(4), march_date(6), 3),
        ("inventory", "S1", march_date(29), march_date(29), 1),
    )


def test_ab_readout_weights_stores_equally_within_experiment_period(run):
    def get_two_stores_in_arm(parity: int) -> list[str]:
        store_ids = (f"T{i}" for i in itertools.count())
        arm_store_ids = (
            store_id
            for store_id in store_ids
            if int(hashlib.md5(store_id.encode()).hexdigest()[:8], 16) % 2 == parity
        )
        return list(itertools.islice(arm_store_ids, 2))

    stores = [*get_two_stores_in_arm(1), *get_two_stores_in_arm(0)]
    sales = [
        ("2024-11-01", store, "K1", 1, revenue)
        for store, revenue in zip(stores, (17, 20, 6, 14))
    ]
    boundary_timestamps = ("2024-10-31 23:59:59", "2025-01-31 23:59:59", "2025-02-01")
    sales += [(timestamp, stores[1], "K1", 1, 3) for timestamp in boundary_timestamps]
    order = ("P1", stores[0], "K1", 5, "2025-01-31", 5, None, "2025-01-31")
    tables = {
        STORES: [(store, None, None, None, None) for store in stores],
        SALES: sales,
        ORDERS: [order],
    }
    assert values(run("ab_readout", tables)) == to_multiset(
        ("revenue", 2, 2, 20, 10, 10, 10 / (18 / 2 + 32 / 2) ** 0.5),
        ("otif_rate", 1, 0, 1, None, None, None),
        ("stockout_rate", 0, 0, None, None, None, None),
    )


def test_stockout_is_assigned_first_matching_cause(run):
    on_order_by_store = {"late": 5, "short": 0, "promoted": 5, "slow": 5, "long ago": 0}
    tables = {
        SNAPSHOTS: [
            make_snapshot_row(20, 0, on_order, store)
            for store, on_order in on_order_by_store.items()
        ],
        PROMOTIONS: [
            make_promo_row(20, 20, store=store)
            for store in ("late", "short", "promoted")
        ],
        ORDERS: [
            make_order_row("a", 7, 21, store="late"),
            make_order_row("b", 7, 7, shipped=4, store="short"),
            make_order_row("c", 19, 20, store="slow"),
            make_order_row("d", 6, None, store="long ago"),
        ],
    }
    causes = [
        "late_delivery",
        "short_delivery",
        "promotion",
        "ordered_too_late",
        "nothing_ordered",
    ]
    assert values(run("stockout_causes", tables), "store_id", "cause") == to_multiset(
        *zip(on_order_by_store, causes)
    )


def test_integrity_checks_count_violations_but_not_boundary_values_or_nulls(run):
    tables = {
        SALES: [
            make_sale_row(None, 0),
            make_sale_row(1, -1, store="S9"),
            make_sale_row(1, None, store="S9"),
            make_sale_row(1, 1, store=None),
        ],
        SNAPSHOTS: [make_snapshot_row(1, 0, -1), make_snapshot_row(1, -1, -1)],
        PROMOTIONS: [
            make_promo_row(1, 3),
            make_promo_row(2, 9),
            make_promo_row(10, 10),
            make_promo_row(5, 4),
        ],
    }
    assert values(
        run("dq_integrity_checks", tables).filter("NOT passed"),
        "table_name",
        "rule",
        "failed_rows",
    ) == to_multiset(
        (SALES.name, "time_filled", 1),
        (SALES.name, "quantity_not_negative", 1),
        (SALES.name, "store_id_known", 2),
        (SNAPSHOTS.name, "quantity_not_negative", 2),
        (PROMOTIONS.name, "dates_in_order", 1),
        (PROMOTIONS.name, "no_overlap", 2),
    )


def test_backtest_orders_arrive_after_four_calendar_days_and_unmet_demand_is_lost(run):
    # Estimated demand is 2, 3, 2, 2.5 and 1.8. With a two-day stock target, the policy orders 3 on the 1st, 3 on the 2nd
    # and 2 on the 5th. The first order arrives on the 5th and the others on the 9th. Closing stock is 1, 0, 0, 0 and 5.
    tables = {
        SNAPSHOTS: [
            make_snapshot_row(1, 3),
            *(make_snapshot_row(day, 99) for day in (2, 4, 5, 9)),
            make_snapshot_row(1, -4, store="S2"),
        ],
        SALES: [
            make_sale_row(1, 2),
            make_sale_row(2, 4),
            make_sale_row(3, 50),
            make_sale_row(5, 4),
            make_sale_row(9, -1),
            make_sale_row(1, "0.001", store="S2"),
        ],
    }
    assert values(
        run("reorder_policy_backtest", tables, target_days=[2]).drop(
            "sku_id", "target_days"
        )
    ) == to_multiset(("S1", 5, 3, 6, 4, 2, 6 / 5), ("S2", 1, 1, 0, 0.001, 1, 0))
