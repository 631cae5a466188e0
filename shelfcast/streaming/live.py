"""Ingest landing files into bronze with one stream per fact, and refresh each derived table on its own schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.sources.bronze import ARRIVAL, FROM_SOURCE, RELOADED, to_bronze
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.schemas import TableSpec
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming.refresh import DerivedTable, refresh
from shelfcast.streaming.runner import MicroBatch, read_landing_stream, start

LOAD_INTERVAL = "1 minute"
# Landing folders with this prefix contain historical source data written by a backfill.
HISTORY_PREFIX = "history-"


def load_arrivals(
    spec: TableSpec, warehouse: Warehouse, interval: str | None = LOAD_INTERVAL
) -> StreamingQuery:
    """Start a stream that appends each of a fact's landed Parquet files to its bronze table exactly once."""
    bronze = warehouse.declared(spec)
    # The regex is evaluated for every row, so match it against only the end of the path.
    is_backfill = F.substring_index("_metadata.file_path", "/", -2).rlike(
        f"^{HISTORY_PREFIX}\\d+-period=\\d+/"
    )
    source_stream = read_landing_stream(warehouse.area("landing"), spec).select(
        "*",
        "_metadata.file_name",
        F.when(is_backfill, FROM_SOURCE).otherwise(ARRIVAL).alias("load"),
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        if bronze.marks().get(RELOADED):
            batch_df = batch_df.filter(F.col("load") != FROM_SOURCE)
        batch.append(bronze, to_bronze(batch_df, spec, F.col("load")), shared=True)

    return start(source_stream, warehouse, spec.name, process_batch, interval)


def start_periodic_refresh(
    table: DerivedTable,
    inputs: Inputs,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Refresh a table every `interval` (default: its freshness target), regardless of which job wrote its inputs."""
    ticks = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )

    def refresh_on_tick(tick_df: DataFrame, batch: MicroBatch) -> None:
        refresh(inputs, warehouse, [table])

    return start(
        ticks,
        warehouse,
        table.name,
        refresh_on_tick,
        interval or f"{table.lag_minutes} minutes",
    )
