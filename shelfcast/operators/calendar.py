"""Build, extend and join to the calendar dimension."""

from __future__ import annotations

from datetime import date
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import day_literal, explode_date_range
from shelfcast.functions.rows import union_by_name


def build_calendar(
    spark: SparkSession, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Build one row per day in the inclusive date range, with ISO weekday and week and no holidays flagged."""
    n_days = max((end_date - start_date).days + 1, 0) if start_date and end_date else 0
    days = spark.range(n_days).select(
        F.date_add(day_literal(start_date), F.col("id").cast("int")).alias("d")
    )
    return days.selectExpr(
        "d",
        "weekday(d) + 1 AS dow",
        "day(d) AS dom",
        "month(d) AS month",
        "year(d) AS year",
        "weekday(d) >= 5 AS is_weekend",
        "weekofyear(d) AS week_of_year",
        "monthname(d) AS month_name",
        "false AS is_holiday",
    )


def calendar_days(calendar: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return every day in the inclusive date range, with `is_holiday` from `calendar` (false for days it lacks)."""
    days = build_calendar(calendar.sparkSession, start_date, end_date).drop(
        "is_holiday"
    )
    with_holidays = days.join(
        F.broadcast(calendar.select("d", "is_holiday")), "d", "left"
    )
    return with_holidays.fillna({"is_holiday": False})


@lru_cache(maxsize=8)
def day_span(days: DataFrame) -> tuple[date | None, date | None]:
    """Return the min and max `d`, both None if empty. Cached because jobs look up their calendar's range repeatedly."""
    return tuple(days.agg(F.min("d"), F.max("d")).first())


def missing_calendar_days(
    calendar: DataFrame, sales: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return the rows needed to fill gaps in `calendar` and extend it to cover all sales and snapshots."""
    date_dfs = [
        calendar.select("d"),
        sales.selectExpr("to_date(txn_ts) AS d"),
        snapshots.selectExpr("as_of_date AS d"),
    ]
    full_calendar = build_calendar(
        calendar.sparkSession, *day_span(union_by_name(date_dfs))
    )
    return full_calendar.join(F.broadcast(calendar.select("d")), "d", "left_anti")


def join_calendar(df: DataFrame, calendar: DataFrame, *columns: str) -> DataFrame:
    """Inner join `df` to the calendar on `d`, adding the given calendar columns.

    A calendar has one row per day, under four million even for the years 1 to 9999, so it is the one
    table that is always safe to broadcast.
    """
    return df.join(F.broadcast(calendar.select("d", *columns)), "d")


def expand_to_days(
    ranges: DataFrame, start_col: str, end_col: str, calendar: DataFrame
) -> DataFrame:
    """Explode each range into one row per calendar day `d` from `start_col` to `end_col`, inclusive.

    This implements a range join as an equi-join. Ranges are clipped to the calendar before they are
    exploded, so far-future end dates add no cost. Null bounds and reversed ranges produce no rows.
    """
    min_date, max_date = map(day_literal, day_span(calendar))
    overlapping = ranges.filter(
        (F.col(start_col) <= max_date) & (F.col(end_col) >= min_date)
    )
    days = overlapping.withColumn(
        "d",
        explode_date_range(F.greatest(start_col, min_date), F.least(end_col, max_date)),
    )
    return join_calendar(days, calendar)
