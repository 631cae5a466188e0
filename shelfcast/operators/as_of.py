"""Point-in-time (as-of) joins on the series key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import time_since_epoch, timestamp_ntz_literal
from shelfcast.functions.keys import SERIES_KEY, all_not_null, semi_join_null_safe
from shelfcast.functions.rows import union_by_name

_MINUTE_KEY = [*SERIES_KEY, "_minute"]
_TIMESTAMP_KEY = [*_MINUTE_KEY, "_at"]


def join_as_of(
    df: DataFrame, timestamp_col: str, facts: DataFrame, order_cols: Sequence[str]
) -> DataFrame:
    """Add `known`, the maximum `order_cols` struct among the series' facts loaded at or before `timestamp_col`.

    Rows are never joined to individual facts. The result is the greater of two running maxima: one over the
    series' earlier minute buckets, and one over the distinct timestamps within the row's own minute. Window
    sizes are therefore bounded by time span and timestamp resolution, however many facts a series has.
    """
    df = _with_time_keys(df, timestamp_col)
    lookups = df.filter(all_not_null(*SERIES_KEY, "_at")).selectExpr(
        *_TIMESTAMP_KEY, "true AS asked"
    )
    min_minute, min_ts, max_ts = lookups.agg(
        F.min("_minute"), F.min("_at"), F.max("_at")
    ).first()
    facts = semi_join_null_safe(
        facts.filter(F.col("loaded_at") <= timestamp_ntz_literal(max_ts)),
        lookups,
        SERIES_KEY,
    )
    states = _with_time_keys(facts, "loaded_at").select(
        *_TIMESTAMP_KEY, F.struct(*order_cols).alias("state")
    )
    # Collapse all facts loaded before the earliest lookup into one bucket, however long that history is.
    is_history = F.col("_at") < timestamp_ntz_literal(min_ts)
    bucketed = states.withColumn(
        "_minute", F.when(is_history, (min_minute or 0) - 1).otherwise(F.col("_minute"))
    )
    prior_max = _running_max(
        union_by_name([bucketed, lookups]),
        SERIES_KEY,
        "_minute",
        through=-1,
        name="_before",
    )
    same_minute = semi_join_null_safe(states.filter(~is_history), lookups, _MINUTE_KEY)
    same_minute_max = _running_max(
        union_by_name([same_minute, lookups]),
        _MINUTE_KEY,
        "_at",
        through=0,
        name="_within",
    )
    joined = df.join(prior_max, _MINUTE_KEY, "left").join(
        same_minute_max, _TIMESTAMP_KEY, "left"
    )
    return joined.withColumn("known", F.greatest("_before", "_within")).drop(
        "_minute", "_at", "_before", "_within"
    )


def _with_time_keys(df: DataFrame, timestamp_col: str) -> DataFrame:
    return df.withColumns(
        {
            "_minute": time_since_epoch("MINUTE", timestamp_col),
            "_at": F.col(timestamp_col),
        }
    )


def _running_max(
    timeline: DataFrame,
    partition_cols: Sequence[str],
    time_col: str,
    through: int,
    name: str,
) -> DataFrame:
    """Return the running maximum state for each time bucket with a lookup; the frame ends at row offset `through`."""
    buckets = timeline.groupBy(*partition_cols, time_col).agg(
        F.max("state").alias("state"), F.bool_or("asked").alias("asked")
    )
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, through)
    )
    return (
        buckets.withColumn(name, F.max("state").over(window))
        .filter("asked")
        .select(*partition_cols, time_col, name)
    )
