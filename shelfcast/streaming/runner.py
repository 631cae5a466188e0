"""Run streaming queries that write to tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfcast.sources.locations import Location
from shelfcast.sources.schemas import TableSpec
from shelfcast.sources.tables import CommitMetadata, Table
from shelfcast.sources.warehouse import Warehouse


def read_landing_stream(landing: Location, spec: TableSpec) -> DataFrame:
    """Stream Parquet files from `landing/<table name>` and its subfolders."""
    folder = landing / spec.name
    folder.make_folder()
    # By default, Spark skips files whose modification time is over a week older than the newest file's.
    reader = landing.spark.readStream.schema(spec.schema).option("maxFileAge", "36500d")
    return reader.parquet(folder.path, recursiveFileLookup=True)


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch of a stream.

    Spark redelivers the last batch after a restart. To keep writes idempotent, each table commits the batch
    ID atomically with its rows, so a retried batch only updates tables that haven't committed it yet.
    """

    stream_id: str
    number: int
    folder: Location

    @property
    def marks(self) -> CommitMetadata:
        return {self.folder.name: {"stream": self.stream_id, "batch": self.number}}

    def own_table(self, name: str) -> Table:
        """Return a private state table stored next to the stream's checkpoint."""
        return Table(self.folder / name)

    def is_due(self, table: Table, shared: bool = False) -> bool:
        """Return True if `table` hasn't committed this batch. Only `shared` tables may hold rows from other jobs."""
        last_commit = table.marks().get(self.folder.name)
        if (
            last_commit["stream"] != self.stream_id
            if last_commit
            else not shared and table.folders()
        ):
            raise RuntimeError(
                f"{table.location.path} was written by another job, so its rows could count twice"
            )
        return not last_commit or last_commit["batch"] < self.number

    def append(self, table: Table, df: DataFrame, shared: bool = False) -> None:
        if self.is_due(table, shared):
            table.put_slice(f"{self.folder.name}-{self.number}", df, self.marks)
            table.merge_slices()


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    on_batch: Callable[[DataFrame, MicroBatch], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume the stream `name`. Without an `interval`, process the available data and stop.

    If the query is already active in this session, return it, or raise if no `interval` is given.
    """
    folder = warehouse.root / "meta" / "streams" / name
    for query in warehouse.spark.streams.active:
        if query.name == folder.path:
            if not interval:
                raise RuntimeError(
                    f"the stream {name} is running, and catches up by itself"
                )
            return query

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        on_batch(batch_df, MicroBatch(stream_id, batch_id, folder))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return (
        writer.queryName(folder.path)
        .option("checkpointLocation", (folder / "checkpoint").path)
        .start()
    )


def finish(query: StreamingQuery) -> None:
    """Wait for a query started without an interval to terminate."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
