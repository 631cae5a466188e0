"""Incrementally merge newly loaded rows into stored tables, recomputing only the affected keys.

The target table serves as the state, so late data is never dropped. Unlike a streaming aggregation
without a watermark, this keeps no state on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.functions.keys import ORDER_LINE_KEY
from shelfcast.operators.orders import latest_order_lines, lines_with_null_keys
from shelfcast.session import cached
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.schemas import ORDERS
from shelfcast.sources.tables import CommitMetadata, Table


def read_matching_order_lines(
    lines_table: Table, updates: DataFrame
) -> DataFrame | None:
    """Return the stored order lines whose keys appear in `updates`, or None before the first merge."""
    return (
        lines_table.read_matching(updates, ORDER_LINE_KEY)
        if lines_table.exists()
        else None
    )


def merge_order_lines(
    lines_table: Table, updates: DataFrame, metadata: CommitMetadata | None = None
) -> None:
    """Upsert `updates` into the table of current order lines. The merge is idempotent."""
    lines_table.upsert(
        latest_order_lines(updates, read_matching_order_lines(lines_table, updates)),
        ORDER_LINE_KEY,
        metadata,
    )


def refresh_order_lines(
    lines_table: Table, rejects_table: Table, inputs: Inputs
) -> None:
    """Merge new order updates from `inputs` into `lines_table`; append those with null keys to `rejects_table`."""
    metadata = {ORDERS.name: inputs.progress(ORDERS)}
    if rejects_table.marks() != metadata:
        updates = inputs.added_since(ORDERS, rejects_table.marks().get(ORDERS.name))
        if updates is None:
            rejects_table.replace(lines_with_null_keys(inputs.orders), metadata)
        else:
            rejects_table.put_slice(
                f"load-{rejects_table.version()}",
                lines_with_null_keys(updates),
                metadata,
            )
            rejects_table.merge_slices()
    if lines_table.marks() != metadata:
        updates = inputs.added_since(ORDERS, lines_table.marks().get(ORDERS.name))
        if updates is None:
            lines_table.replace(latest_order_lines(inputs.orders), metadata)
        else:
            merge_order_lines(lines_table, updates, metadata)


def sync_table(table: Table, source_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sync `table` to `source_df` (one row per key), rewriting only changed buckets, and return the stored rows."""
    if not table.exists():
        return table.replace(source_df)
    target_df = table.read()
    with cached(source_df), cached(target_df.subtract(source_df)) as stale_df:
        table.upsert(source_df.subtract(target_df), key, clear=stale_df)
    return table.read()
