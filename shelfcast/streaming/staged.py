"""Stream staged lines into bronze and quarantine tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfcast.session import cached, run_in_parallel
from shelfcast.sources.bronze import ARRIVAL, to_bronze
from shelfcast.sources.feeds import FACT_FEEDS, Feed
from shelfcast.sources.staging import LAST_LOAD, LAST_STREAMED, get_quarantine_table
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming.runner import MicroBatch, start


def route_staged_lines(
    lines: DataFrame, warehouse: Warehouse, interval: str | None = "5 minutes"
) -> StreamingQuery:
    """Append each fact feed's accepted rows to its bronze table and its rejected lines to its quarantine table."""

    def on_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        def route_feed(feed: Feed) -> None:
            bronze = warehouse.declared(feed.target)
            if LAST_LOAD in bronze.marks():
                raise RuntimeError(
                    f"batch jobs load the staged files of {bronze.location.path}"
                )
            with cached(feed.classify(batch_df)) as classified_df:
                batch.append(
                    get_quarantine_table(warehouse, feed), feed.rejected(classified_df)
                )
                batch.append(
                    bronze,
                    to_bronze(feed.accepted(classified_df), feed.target, ARRIVAL),
                    shared=True,
                )

        run_in_parallel(warehouse.spark, route_feed, FACT_FEEDS)

    return start(lines, warehouse, LAST_STREAMED, on_batch, interval)
