"""Date and time expressions. Timestamps are timezone-naive, so results don't depend on the session time zone."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days since the Unix epoch, or None for a null date. Unlike a Python date, this covers Spark's full date range.
DayNumber = int | None


def day_literal(day: date | None) -> Column:
    """Return a date literal that keeps its type when null."""
    return F.lit(day and day.isoformat()).cast("date")


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Return a TIMESTAMP_NTZ literal. Plain `F.lit` would shift it by the Python process's time zone."""
    return F.lit(timestamp and timestamp.isoformat(" ")).cast("timestamp_ntz")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def time_since_epoch(unit: str, ts_col: str) -> Column:
    """Return whole seconds, minutes or hours since the Unix epoch. `timestampdiff` would apply the time zone."""
    return F.expr(f"(`{ts_col}` - TIMESTAMP_NTZ '1970-01-01') div INTERVAL 1 {unit}")


def month_start(day: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(day), "month")


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def explode_date_range(start: Column, end: Column) -> Column:
    """Explode an inclusive range into one row per day. A null bound or a reversed range yields no rows."""
    return F.explode(F.when(start <= end, F.sequence(start, end)))


def in_trailing_days(day: str, end: date, n_days: int) -> Column:
    """Check whether a date column falls within the `n_days` days ending on `end`."""
    return F.col(day).between(
        day_literal(end - timedelta(n_days - 1)), day_literal(end)
    )


def day_number(day: date) -> int:
    return (day - date(1970, 1, 1)).days


def date_from_day_number(epoch_day: int) -> Column:
    return F.date_from_unix_date(F.lit(epoch_day))


def is_in_days(day: str, epoch_days: Collection[DayNumber]) -> Column:
    """Check whether a date column is in `epoch_days`. Supports Parquet predicate pushdown."""
    dates_sql = ", ".join(
        f"date_from_unix_date({epoch_day})"
        for epoch_day in epoch_days
        if epoch_day is not None
    )
    in_dates = F.expr(f"`{day}` IN ({dates_sql})" if dates_sql else "false")
    return in_dates | F.col(day).isNull() if None in epoch_days else in_dates


def is_on_or_before(ts_col: str, day: date) -> Column:
    """Check whether a timestamp column falls on or before `day`. Supports Parquet predicate pushdown."""
    return F.col(ts_col) < timestamp_ntz_literal(
        datetime.combine(day + timedelta(1), time.min)
    )


def in_date_range(ts_col: str, start: date, end: date) -> Column:
    """Check whether a timestamp column falls between the dates `start` and `end`, inclusive."""
    return (
        F.col(ts_col) >= timestamp_ntz_literal(datetime.combine(start, time.min))
    ) & is_on_or_before(ts_col, end)
