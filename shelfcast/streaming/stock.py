"""Stream inventory snapshots to maintain the latest stock level for each series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfcast.functions.keys import SERIES_KEY
from shelfcast.operators.inventory import current_stock
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming.runner import MicroBatch, start


def keep_current_stock(
    snapshots: DataFrame, warehouse: Warehouse, interval: str | None = "5 minutes"
) -> StreamingQuery:
    """Upsert each series' latest snapshot into `silver.current_stock`. Streaming state is one row per series."""
    stock_table = warehouse.table("silver", "current_stock")

    def on_batch(updates_df: DataFrame, batch: MicroBatch) -> None:
        # Don't skip retried batches: the upsert is idempotent, and Spark needs them consumed to rebuild its state.
        # Repartition to drop the batch's sort order, which would prevent Spark from caching it.
        stock_table.upsert(updates_df.repartition(*SERIES_KEY), SERIES_KEY, batch.marks)

    return start(
        current_stock(snapshots),
        warehouse,
        "current_stock",
        on_batch,
        interval,
        output_mode="update",
    )
