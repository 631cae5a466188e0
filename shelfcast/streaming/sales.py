"""The stream of till lines that publishes each day's sales once and for good."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.functions.dates import timestamp_ntz_literal
from shelfcast.functions.keys import SERIES_DAY_KEY, all_not_null
from shelfcast.functions.rows import union_by_name
from shelfcast.operators.sales import (
    merge_daily_totals,
    aggregate_daily_sales_with_load_stats,
)
from shelfcast.session import cached
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming.runner import MicroBatch, start

GRACE_PERIOD = timedelta(hours=72)


def publish_closed_days(
    lines: DataFrame,
    warehouse: Warehouse,
    interval: str | None = "5 minutes",
    grace: timedelta = GRACE_PERIOD,
) -> StreamingQuery:
    """Append each day's sales to `silver.sales_closed_days` for good, `grace` after the day began.

    The clock is the greatest `loaded_at` seen, so lines should arrive in that order. A line without a
    time, loaded after its day closed, or arriving once the day is out, goes to `silver.sales_late_lines`.
    A watermark would drop such lines unseen, and which ones would depend on the batches.
    """
    closed_days, late_lines = (
        warehouse.table("silver", name)
        for name in ("sales_closed_days", "sales_late_lines")
    )

    def closed_by(day: Column, clock: Column) -> Column:
        return F.coalesce(
            day.cast("timestamp_ntz") + F.lit(grace) <= clock, F.lit(False)
        )

    def on_batch(new: DataFrame, batch: MicroBatch) -> None:
        open_days = batch.own_table("open_days")
        if not batch.is_due(open_days):
            return
        mark = open_days.marks().get("clock")
        before = mark and datetime.fromisoformat(mark)
        now = new.agg(
            F.greatest(F.max("loaded_at"), timestamp_ntz_literal(before))
        ).first()[0]
        late = ~all_not_null("txn_ts") | closed_by(
            F.to_date("txn_ts"), F.greatest("loaded_at", timestamp_ntz_literal(before))
        )
        batch.append(late_lines, new.filter(late))
        totals = aggregate_daily_sales_with_load_stats(new.filter(~late))
        if open_days.exists():
            totals = merge_daily_totals(union_by_name([totals, open_days.read()]))
        closes = closed_by(F.col("d"), timestamp_ntz_literal(now))
        with cached(totals):
            batch.append(
                closed_days,
                totals.filter(closes).select(
                    *SERIES_DAY_KEY, "n_lines", "qty", "revenue"
                ),
            )
            open_days.replace(
                totals.filter(~closes),
                {**batch.marks, "clock": now and now.isoformat()},
            )

    return start(lines, warehouse, "sales_closed_days", on_batch, interval)
