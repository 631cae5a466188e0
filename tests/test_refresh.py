"""Tests that incremental warehouse refreshes lose no rows and recompute only what changed."""

from __future__ import annotations

import dataclasses
import re
from functools import partial

import pytest

from shelfcast.functions.dates import day_number
from shelfcast.operators.ledger import series_days
from shelfcast.plans import streams
from shelfcast.session import PARTITION_DAYS_SETTING
from shelfcast.sources.bronze import ARRIVAL, to_bronze
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.schemas import (
    CALENDAR,
    FACTS,
    ORDERS,
    PROMOTIONS,
    SALES,
    SNAPSHOTS,
    STAGED_LINES,
    TableSpec,
)
from shelfcast.sources.tables import Table
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming.refresh import DAILY, FEATURES, STOCKOUTS, refresh
from tests.building import (
    to_multiset,
    make_calendar_rows,
    day,
    days,
    make_df,
    values,
    write_source,
    write_table,
)

MARCH_CALENDAR = make_calendar_rows(days("2024-03-01", "2024-03-31"))


def sale(
    qty: int, d: str = "2024-03-01", store: str = "S1", loaded_at: str = "2025-02-01"
) -> tuple:
    return d, store, "K1", qty, 0, loaded_at


def append(warehouse: Warehouse, spec: TableSpec, rows: list[tuple]) -> None:
    bronze_table = warehouse.declared(spec)
    bronze_table.put_slice(
        f"load-{bronze_table.version()}",
        to_bronze(make_df(warehouse.spark, spec, rows), spec, ARRIVAL),
    )


@pytest.fixture
def daily_warehouse(spark, tmp_path):
    """Return a warehouse partitioned by day, as on a cluster, with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set(PARTITION_DAYS_SETTING, "1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return Warehouse(session, str(tmp_path / "warehouse"))


@pytest.fixture
def rewritten(monkeypatch):
    """Capture the latest DataFrame passed to `Table.rewrite_days` for each table."""
    original_rewrite_days = Table.rewrite_days
    dfs_by_table = {}

    def spy_rewrite_days(table, days, rows, marks):
        dfs_by_table[table.location.name] = rows
        original_rewrite_days(table, days, rows, marks)

    monkeypatch.setattr(Table, "rewrite_days", spy_rewrite_days)
    return dfs_by_table


def test_replay_ingests_new_rows_and_fails_if_source_lost_rows(
    spark, tmp_path, warehouse
):
    def run_replay(sales: list[tuple], promotions: list[tuple]) -> dict:
        snapshots = [("2024-03-01", "S1", "K1", 1, 0)]
        source = write_source(
            tmp_path,
            {
                CALENDAR: MARCH_CALENDAR,
                SALES: sales,
                SNAPSHOTS: snapshots,
                PROMOTIONS: promotions,
            },
        )
        return values(
            streams.stream_demand_features(spark, source, warehouse.root.path),
            "qty",
            "promo_active",
        )

    assert run_replay([sale(1)], []) == to_multiset((1, False))
    promotion = ("2024-03-01", "2024-03-02", "S1", "K1", None, 2)
    assert run_replay([sale(1), sale(1), sale(10)], [promotion]) == to_multiset(
        (12, True)
    )
    with pytest.raises(ValueError, match="has lost rows"):
        run_replay([sale(10)], [])


def test_single_day_batch_reads_and_writes_only_its_partition(
    tmp_path, daily_warehouse, rewritten
):
    week = list(map(str, days("2024-03-01", "2024-03-07")))
    tables = {
        SALES: [sale(1, d) for d in week],
        SNAPSHOTS: [(d, "S1", "K1", 0, 0) for d in week],
        CALENDAR: MARCH_CALENDAR,
    }
    inputs = Inputs(
        daily_warehouse.spark,
        write_source(tmp_path / "source", tables),
        daily_warehouse,
    )
    refresh(inputs, daily_warehouse, [STOCKOUTS])
    append(daily_warehouse, SALES, [sale(10, "2024-03-04")])
    refresh(inputs, daily_warehouse, [STOCKOUTS])

    changed_day = day_number(day("2024-03-04"))
    assert rewritten.keys() == {DAILY.name, STOCKOUTS.name}
    for table in (DAILY, STOCKOUTS):
        input_files = [
            path
            for path in rewritten[table.name].inputFiles()
            if "/bronze/" not in path
        ]
        assert input_files and all(f"={changed_day}/" in path for path in input_files)
        assert table.table(daily_warehouse).days_changed_since(1) == [changed_day]
        assert values(table.table(daily_warehouse).read(), "qty") == {(1,): 6, (11,): 1}


def test_refresh_filters_to_changed_series_before_aggregating(
    tmp_path, daily_warehouse, rewritten, capsys
):
    sales_rows = [
        sale(1, d, store)
        for d in ("2024-03-01", "2024-03-30")
        for store in ("S1", "S2")
    ]
    source = write_source(
        tmp_path / "source", {SALES: sales_rows, CALENDAR: MARCH_CALENDAR}
    )
    inputs = Inputs(daily_warehouse.spark, source, daily_warehouse)
    features_table = FEATURES.table(daily_warehouse)
    refresh(inputs, daily_warehouse, [FEATURES])
    append(daily_warehouse, SALES, [sale(5, "2024-03-29", "S2")])
    refresh(inputs, daily_warehouse, [FEATURES])

    assert sorted(features_table.days_changed_since(1)) == list(
        map(day_number, days("2024-03-29", "2024-03-30"))
    )
    lags = values(
        features_table.read().filter("d > '2024-03-01'"), "d", "store_id", "qty_lag1"
    )
    assert lags == to_multiset(
        ("2024-03-29", "S2", 1), ("2024-03-30", "S2", 5), ("2024-03-30", "S1", 1)
    )
    rewritten[FEATURES.name].explain()
    plan = capsys.readouterr().out
    assert plan.index("partial_sum(qty") < plan.index("LeftSemi")
    assert re.search(r"GreaterThanOrEqual\(d,2024-03-08", plan)


def test_sales_for_new_days_are_aggregated_only_once(spark, tmp_path, warehouse):
    inputs = Inputs(
        spark, write_source(tmp_path / "source", {SALES: [sale(1)]}), warehouse
    )
    combine_inputs = []

    def spy_combine(df):
        combine_inputs.append(values(df, "qty"))
        return series_days(df)

    refresh(inputs, warehouse, [DAILY])
    append(
        warehouse,
        SALES,
        [sale(10), sale(100, "2024-06-01"), sale(100, "2024-06-01"), sale(1000, None)],
    )
    refresh(
        inputs,
        warehouse,
        [dataclasses.replace(DAILY, update=partial(DAILY.update, combine=spy_combine))],
    )

    assert combine_inputs == [to_multiset((1,), (10,))]
    totals = values(DAILY.table(warehouse).read(), "d", "qty")
    assert totals == to_multiset(("2024-03-01", 11), ("2024-06-01", 200), (None, 1000))
