"""Backfills of the streaming jobs.

Each job replays the history in `source` through one stream, split into `n_batches` batches by arrival time,
and returns the stream's output table. The stream can then resume live from the same checkpoint; see
`shelfcast.streaming.catalog`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numbers import UNITS_TYPE, zero_if_null
from shelfcast.functions.rows import union_by_name
from shelfcast.sources.feeds import INVENTORY_FEED, ORDER_FEED, SALES_FEED
from shelfcast.sources.staging import get_quarantine_table, read_staged_rows
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming.catalog import STREAMS
from shelfcast.streaming.replay import replay

N_BATCHES = 3


def _run_replay(
    name: str, spark: SparkSession, source: str, output: str | None, n_batches: int
) -> Warehouse:
    warehouse = Warehouse(spark, output)
    replay(STREAMS[name], source, warehouse, n_batches)
    return warehouse


def stream_sales_daily(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Update daily sales from a stream of sales lines, including arbitrarily late data."""
    warehouse = _run_replay("sales_daily", spark, source, output, n_batches)
    return warehouse.table("silver", "sales_daily").read()


def stream_sales_closed_days(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Publish each day's final sales once after a grace period, and divert lines that arrive later."""
    warehouse = _run_replay("sales_closed_days", spark, source, output, n_batches)
    return warehouse.table("silver", "sales_closed_days").read()


def stream_otif_orderline(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Compute on-time, in-full (OTIF) flags for a stream of purchase order lines."""
    warehouse = _run_replay("otif_orderline", spark, source, output, n_batches)
    return warehouse.table("gold", "otif_orderline").read()


def stream_otif_kpis(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Update monthly delivery counts per store as order lines change state."""
    warehouse = _run_replay("otif_monthly", spark, source, output, n_batches)
    return warehouse.table("gold", "otif_monthly").read()


def stream_current_stock(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Maintain the latest stock level for each series from a stream of snapshots."""
    warehouse = _run_replay("current_stock", spark, source, output, n_batches)
    return warehouse.table("silver", "current_stock").read()


def stream_inventory_position(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Update the inventory position from the snapshot and promotion streams."""
    warehouse = _run_replay("inventory_position", spark, source, output, n_batches)
    return warehouse.table("silver", "inventory_position").read()


def stream_stockout_daily(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Update stockout flags from sales and snapshot streams that arrive out of sync."""
    warehouse = _run_replay("stockout_daily", spark, source, output, n_batches)
    return warehouse.table("gold", "stockout_daily").read()


def stream_demand_features(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Update the feature table from a sales stream, recomputing lag features that depend on a changed day."""
    warehouse = _run_replay("demand_features", spark, source, output, n_batches)
    return warehouse.table("features", "demand_features").read()


def stream_anomaly_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Raise demand anomaly alerts from a sales stream, and retract those invalidated by late data."""
    warehouse = _run_replay("anomaly_alerts", spark, source, output, n_batches)
    return warehouse.table("ml", "anomaly_alerts").read()


def stream_stage_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Route a stream of staged lines to bronze and quarantine, and report row counts and total quantity per feed."""
    warehouse = _run_replay("staged_lines", spark, source, output, n_batches)
    metrics = []
    for feed, qty_col in (
        (SALES_FEED, "qty"),
        (INVENTORY_FEED, "on_hand"),
        (ORDER_FEED, "ordered_qty"),
    ):
        feed_expr = f"'{feed.name}' AS feed"
        bronze = read_staged_rows(warehouse, feed)
        quarantine = get_quarantine_table(warehouse, feed)
        metrics.append(
            bronze.selectExpr(
                feed_expr, "count(*) AS bronze_rows", f"sum({qty_col}) AS qty_total"
            )
        )
        metrics.append(
            quarantine.read().selectExpr(feed_expr, "count(*) AS quarantined_lines")
        )
    per_feed = union_by_name(metrics).groupBy("feed")
    return per_feed.agg(
        F.sum("bronze_rows").alias("bronze_rows"),
        F.sum("quarantined_lines").alias("quarantined_lines"),
        zero_if_null(F.sum("qty_total")).cast(UNITS_TYPE).alias("qty_total"),
    )
