from __future__ import annotations

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from shelfcast.plans import streams
from shelfcast.plans.catalog import JOBS
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.schemas import FACTS, ORDERS, SALES, SNAPSHOTS, TableSpec
from shelfcast.streaming.catalog import STREAMS
from tests.awkward import generate_edge_case_tables
from tests.building import to_multiset, make_df, values, write_source, write_table
from tests.comparing import assert_same_rows, run_reference_sql
from tests.stopping import restart_until_done, fail_first_commit_per_table

STREAMING_JOBS = [
    name for name, job in JOBS.items() if job.__module__ == streams.__name__
]


@pytest.fixture(scope="module")
def shuffled_source(tmp_path_factory):
    """Write the edge-case tables with shuffled load timestamps so that rows arrive out of order."""
    tables = generate_edge_case_tables(seed=11)
    for spec in FACTS:
        load_times = random.Random(3).sample(
            [row[-1] for row in tables[spec]], len(tables[spec])
        )
        tables[spec] = [
            (*row[:-1], loaded_at) for row, loaded_at in zip(tables[spec], load_times)
        ]
    return write_source(tmp_path_factory.mktemp("shuffled"), tables)


@pytest.fixture(scope="module")
def stopped_replays(spark, shuffled_source, tmp_path_factory):
    """Replay every streaming job, injecting a commit failure and restarting at each table of each batch."""
    root = tmp_path_factory.mktemp("stopped")

    def run_with_restarts(name: str):
        return restart_until_done(
            lambda: JOBS[name](spark, shuffled_source, str(root / name))
        )

    with pytest.MonkeyPatch.context() as monkeypatch, ThreadPoolExecutor(6) as pool:
        fail_first_commit_per_table(monkeypatch)
        return {name: pool.submit(run_with_restarts, name) for name in STREAMING_JOBS}


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_matches_batch_despite_out_of_order_data_and_restarts(
    stopped_replays, shuffled_source, name
):
    assert_same_rows(
        stopped_replays[name].result(), run_reference_sql(name, shuffled_source)
    )


@pytest.fixture
def arrive(spark, warehouse, empty_source):
    """Return a function that writes rows to a new landing file and runs a stream until it has caught up."""

    def ingest_rows(stream_name: str, spec: TableSpec, rows: list[tuple]) -> None:
        folder = warehouse.area("landing") / spec.name
        write_table(Path(folder.path) / f"{len(folder.names())}.parquet", spec, rows)
        STREAMS[stream_name].catch_up(Inputs(spark, empty_source, warehouse), warehouse)

    return ingest_rows


def test_closed_days_are_immutable_and_late_rows_are_stored_separately(
    warehouse, arrive
):
    def make_sale(
        qty: int, loaded_at: str, txn_ts: str | None = "2024-03-01 10:00:00"
    ) -> tuple:
        return txn_ts, "S1", "K1", qty, None, loaded_at

    closed_table, late_table = (
        warehouse.table("silver", name)
        for name in ("sales_closed_days", "sales_late_lines")
    )
    first_batch = [
        make_sale(1, "2024-03-02"),
        make_sale(2, "2024-03-03 23:59:59"),
        make_sale(4, "2024-03-02", txn_ts=None),
    ]
    arrive("sales_closed_days", SALES, first_batch)
    assert values(closed_table.read()) == to_multiset()
    arrive("sales_closed_days", SALES, [make_sale(8, "2024-03-04 00:00:00")])
    arrive("sales_closed_days", SALES, [make_sale(16, "2024-03-02")])
    assert values(closed_table.read()) == to_multiset(
        ("2024-03-01", "S1", "K1", 2, 3, None)
    )
    assert values(late_table.read(), "qty") == to_multiset((4,), (8,), (16,))


def test_late_return_retracts_anomaly_alert(warehouse, arrive):
    alerts_table = warehouse.table("ml", "anomaly_alerts")
    daily_quantities = enumerate([5, 6, 5, 6, 5, 60], start=1)
    arrive(
        "anomaly_alerts",
        SALES,
        [
            (f"2024-03-0{day_of_month}", "S1", "K1", qty, 0)
            for day_of_month, qty in daily_quantities
        ],
    )
    assert values(alerts_table.read(), "d", "qty") == to_multiset(("2024-03-06", 60))
    arrive("anomaly_alerts", SALES, [("2024-03-06", "S1", "K1", -54, 0)])
    assert values(alerts_table.read()) == to_multiset()


def test_order_line_update_moves_it_to_another_month(warehouse, arrive):
    arrive(
        "otif_monthly",
        ORDERS,
        [("P1", "S1", "K1", 5, "2024-03-31", None, None, None, "2024-03-20")],
    )
    arrive(
        "otif_monthly",
        ORDERS,
        [("P1", "S1", "K1", 5, "2024-04-02", 5, None, "2024-04-02", "2024-04-03")],
    )
    assert values(warehouse.table("gold", "otif_monthly").read()) == to_multiset(
        ("S1", "2024-04-01", 1, 1, 1, 1)
    )


def test_running_stream_ingests_new_files_regardless_of_modification_time(
    spark, warehouse, empty_source
):
    [query] = STREAMS["current_stock"].start(
        Inputs(spark, empty_source), warehouse, interval="1 second"
    )
    try:
        for name, snapshot in (
            ("newer", ("2024-03-02", "S1", "K1", 0, 6)),
            ("older", ("2024-03-01", "S1", "K1", 9, 0)),
        ):
            temp_file = Path(warehouse.area("landing").path) / SNAPSHOTS.name / "_draft"
            write_table(temp_file, SNAPSHOTS, [snapshot])
            if name == "older":
                os.utime(temp_file, (1_000_000_000, 1_000_000_000))
            temp_file.rename(temp_file.with_name(f"{name}.parquet"))
            query.processAllAvailable()
    finally:
        query.stop()
    assert values(warehouse.table("silver", "current_stock").read()) == to_multiset(
        ("S1", "K1", "2024-03-02", 0, 6, True)
    )


def test_stream_fails_if_output_table_was_written_by_another_job(
    spark, warehouse, arrive
):
    warehouse.table("silver", "sales_late_lines").replace(make_df(spark, SALES, []))
    with pytest.raises(Exception, match="written by another job"):
        arrive("sales_closed_days", SALES, [("2024-03-01", "S1", "K1", 1, 2)])
