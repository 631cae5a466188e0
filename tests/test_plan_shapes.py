"""Tests for the physical plan properties that jobs need in order to scale."""

from __future__ import annotations

import inspect
import re

import pytest
from pyspark.sql import functions as F

from shelfcast.functions.keys import anti_join_null_safe
from shelfcast.operators.features import demand_features
from shelfcast.operators.inventory import inventory_position, inventory_position_dedup
from shelfcast.plans.catalog import JOBS
from shelfcast.sources.schemas import CALENDAR, PROMOTIONS
from tests.building import make_calendar_rows, days, make_df

# Jobs that write no tables, so the result's query plan covers all of their fact table processing.
REPORT_JOBS = [
    name
    for name, job in JOBS.items()
    if {"output", "catalog_prefix"}.isdisjoint(inspect.signature(job).parameters)
]


@pytest.fixture(scope="module")
def at_scale(spark):
    """Return a session with automatic broadcast joins disabled and a 4 KB AQE skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "8")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    return session


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode: str = "simple") -> str:
        df.explain(mode=mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_report_avoids_cartesian_products_nested_loop_joins_and_python_udfs(
    at_scale, awkward_source, plan_of, name
):
    plan = plan_of(JOBS[name](at_scale, awkward_source))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


def test_ab_readout_prunes_columns_and_pushes_down_date_filters(
    at_scale, awkward_source, plan_of
):
    plan = plan_of(JOBS["ab_readout"](at_scale, awkward_source), "formatted")
    for column in ("txn_ts", "as_of_date", "promised_date"):
        assert f"GreaterThanOrEqual({column},2024-11-01" in plan
    assert not re.search("ReadSchema.*(loaded_at|on_order)", plan)


def test_stockout_risk_pushes_down_date_filters(at_scale, awkward_source, plan_of):
    plan = plan_of(JOBS["stockout_risk"](at_scale, awkward_source), "formatted")
    assert (
        "GreaterThanOrEqual(txn_ts,2024-12-21" in plan
        and "GreaterThanOrEqual(as_of_date,2024-12-21" in plan
    )
    assert (
        "LessThan(txn_ts,2025-02-01" in plan
        and "LessThanOrEqual(as_of_date,2025-01-31" in plan
    )


def test_anti_join_splits_skewed_key_across_partitions(at_scale):
    skewed_df = at_scale.range(0, 400_000, numPartitions=8).selectExpr(
        "id div 400000 AS k"
    )
    unmatched_df = anti_join_null_safe(
        skewed_df, at_scale.range(1, 50_000).toDF("k"), ["k"], max_broadcast=0
    )
    partition_counts = [
        row["count"]
        for row in unmatched_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_counts) == 400_000 and max(partition_counts) <= 150_000


def test_baseline_window_follows_one_partial_aggregation_and_two_shuffles(
    at_scale, awkward_source, plan_of
):
    plan = plan_of(JOBS["forecast_baseline"](at_scale, awkward_source))
    assert re.findall(r"Window \[|Exchange|partial_sum", plan) == [
        "Window [",
        "Exchange",
        "Exchange",
        "partial_sum",
    ]


@pytest.mark.parametrize("mark", [inventory_position, inventory_position_dedup])
def test_promotion_days_use_broadcast_join_when_small_and_skew_join_otherwise(
    at_scale, plan_of, mark
):
    snapshots_df = at_scale.range(0, 60_000, numPartitions=6).selectExpr(
        "DATE '2024-03-02' AS as_of_date",
        "'S1' AS store_id",
        "if(id % 3 = 0, string(id % 100), 'K1') AS sku_id",
        "CAST(id AS decimal(12,3)) AS on_hand",
        "on_hand AS on_order",
    )
    promotions_df = make_df(
        at_scale, PROMOTIONS, [("2024-03-01", "2024-03-03", "S1", "K1", None, 2)]
    )
    calendar_df = make_df(
        at_scale, CALENDAR, make_calendar_rows(days("2024-03-01", "2024-03-09"))
    )
    position_df = mark(snapshots_df, promotions_df, calendar_df, max_broadcast=2)
    assert position_df.toArrow()["promo_active"].to_pylist().count(True) == 40_000
    assert "skew=true" in plan_of(position_df)
    assert "SortMergeJoin" not in plan_of(
        mark(snapshots_df, promotions_df, calendar_df, max_broadcast=3)
    )


def test_demand_features_distribute_skewed_day_across_partitions(at_scale):
    skewed_day_df = at_scale.sql(
        """SELECT DATE '2024-03-02' AS d, 'S1' AS store_id, 'K1' AS sku_id, 1.5 AS qty,
                  6 AS dow, false AS is_holiday, false AS promo_active, 90000L AS copies"""
    )
    partition_counts = (
        demand_features(skewed_day_df, chunk=1000)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert sum(row["count"] for row in partition_counts) == 90_000
    assert max(row["count"] for row in partition_counts) < 30_000
