"""Registry of streaming jobs. Each job reads Parquet files from the warehouse's `raw/landing/<table name>/`."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql.streaming import StreamingQuery

from shelfcast.session import run_in_parallel
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.schemas import (
    FACTS,
    ORDERS,
    PROMOTIONS,
    SALES,
    SNAPSHOTS,
    STAGED_LINES,
    TableSpec,
)
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming import orders, sales, staged, stock
from shelfcast.streaming.live import (
    LOAD_INTERVAL,
    start_periodic_refresh,
    load_arrivals,
)
from shelfcast.streaming.refresh import (
    ANOMALY_ALERTS,
    DAILY,
    DERIVED_TABLES,
    FEATURES,
    OTIF,
    POSITION,
    STOCKOUTS,
    DerivedTable,
    refresh,
)
from shelfcast.streaming.runner import finish, read_landing_stream


@dataclass(frozen=True)
class DirectStream:
    """A job that updates its tables directly from landing streams. `keep` takes the streams, then the warehouse."""

    keep: Callable[..., StreamingQuery]
    streamed: tuple[TableSpec, ...]

    def start(
        self, inputs: Inputs, warehouse: Warehouse, **options
    ) -> list[StreamingQuery]:
        """Start or resume the job."""
        source_streams = (
            read_landing_stream(warehouse.area("landing"), spec)
            for spec in self.streamed
        )
        return [self.keep(*source_streams, warehouse, **options)]

    def catch_up(self, inputs: Inputs, warehouse: Warehouse) -> None:
        """Process all available data, then stop."""
        finish(*self.start(inputs, warehouse, interval=None))


@dataclass(frozen=True)
class DerivedTableStream:
    """A job that ingests the `streamed` facts into bronze and refreshes the derived `tables` from there."""

    tables: tuple[DerivedTable, ...]
    streamed: tuple[TableSpec, ...]

    def start(
        self, inputs: Inputs, warehouse: Warehouse, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume the job. Jobs in the same session share one ingestion query per fact table."""
        ingest_queries = [
            load_arrivals(spec, warehouse, interval or LOAD_INTERVAL)
            for spec in self.streamed
        ]
        return ingest_queries + [
            start_periodic_refresh(table, inputs, warehouse, interval)
            for table in self.tables
        ]

    def catch_up(self, inputs: Inputs, warehouse: Warehouse) -> None:
        """Process all available data, then stop."""
        run_in_parallel(
            warehouse.spark,
            lambda spec: finish(load_arrivals(spec, warehouse, None)),
            self.streamed,
        )
        refresh(inputs, warehouse, self.tables)


STREAMS = {
    "derived_tables": DerivedTableStream(DERIVED_TABLES, FACTS),
    "sales_daily": DerivedTableStream((DAILY,), (SALES,)),
    "inventory_position": DerivedTableStream((POSITION,), (SNAPSHOTS, PROMOTIONS)),
    "otif_orderline": DerivedTableStream((OTIF,), (ORDERS,)),
    "stockout_daily": DerivedTableStream((STOCKOUTS,), (SALES, SNAPSHOTS)),
    "demand_features": DerivedTableStream((FEATURES,), (SALES,)),
    "anomaly_alerts": DerivedTableStream((ANOMALY_ALERTS,), (SALES,)),
    "sales_closed_days": DirectStream(sales.publish_closed_days, (SALES,)),
    "current_stock": DirectStream(stock.keep_current_stock, (SNAPSHOTS,)),
    "otif_monthly": DirectStream(orders.keep_otif_counts, (ORDERS,)),
    "staged_lines": DirectStream(staged.route_staged_lines, (STAGED_LINES,)),
}
