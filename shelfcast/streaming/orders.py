"""Streaming job that maintains monthly on-time in-full (OTIF) counts from purchase order line updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.functions.rows import union_by_name
from shelfcast.operators.orders import (
    OTIF_COUNTS,
    latest_order_lines,
    monthly_otif_counts,
)
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming.increments import merge_order_lines, read_matching_order_lines
from shelfcast.streaming.runner import MicroBatch, start


def keep_otif_counts(
    states: DataFrame, warehouse: Warehouse, interval: str | None = "15 minutes"
) -> StreamingQuery:
    """Maintain `gold.otif_monthly`, counting each order line once in its latest state.

    Each micro-batch retracts its order lines' previous counts and adds their new ones. The counts are
    committed before the lines, so a retried batch can still read the previous states they were based on.
    """
    monthly_table = warehouse.table("gold", "otif_monthly")

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        lines_table = batch.own_table("order_lines")
        if batch.is_due(monthly_table):
            previous_lines = read_matching_order_lines(lines_table, batch_df)
            count_dfs = [
                monthly_otif_counts(latest_order_lines(batch_df, previous_lines))
            ]
            if previous_lines is not None:
                retractions = monthly_otif_counts(previous_lines).withColumns(
                    {name: -F.col(name) for name in OTIF_COUNTS}
                )
                count_dfs += [retractions, monthly_table.read()]
            totals = (
                union_by_name(count_dfs)
                .groupBy("store_id", "month")
                .agg(*(F.sum(name).alias(name) for name in OTIF_COUNTS))
            )
            monthly_table.replace(totals.filter("n_lines > 0"), batch.marks)
        if batch.is_due(lines_table):
            merge_order_lines(lines_table, batch_df, batch.marks)

    return start(states, warehouse, "otif_monthly", process_batch, interval)
