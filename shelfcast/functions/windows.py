"""Window specifications over a store-SKU series.

These are intended for rows already aggregated to daily grain, so a window partition is bounded by the number
of calendar days regardless of how many raw rows a series has.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.functions.numbers import zero_if_null, safe_divide


def series_window(*extra_keys: str) -> WindowSpec:
    """Return a window partitioned by series and any `extra_keys`.

    The SKU comes first because Spark sorts fastest when the leading key has high cardinality.
    """
    return Window.partitionBy("sku_id", "store_id", *extra_keys)


def ordered_series_window(*extra_keys: str) -> WindowSpec:
    """Return a series window ordered by date."""
    return series_window(*extra_keys).orderBy("d")


def series_range_window() -> WindowSpec:
    """Return a series window ordered by epoch day, for range frames measured in calendar days rather than rows."""
    return series_window().orderBy(F.unix_date("d"))


def consecutive_days_group() -> Column:
    """Return a group id for each run of consecutive days in a series (gaps and islands)."""
    return F.unix_date("d") - F.row_number().over(ordered_series_window())


@dataclass(frozen=True)
class TrailingWindow:
    """A window frame from `oldest` to `newest` preceding, measured in rows or, with `by_range`, in ordering values.

    Spark recomputes a sliding frame for every row. Subtracting two running totals costs the same for
    any frame width, and is exact for decimals and counts.
    """

    window: WindowSpec
    oldest: int
    newest: int
    by_range: bool = False

    def total(self, value: Column | str) -> Column:
        """Return the sum over the frame, or 0 if it has no values."""
        return self._difference(F.sum(value))

    def count(self, value: Column | str) -> Column:
        """Count the non-null values in the frame."""
        return self._difference(F.count(value))

    def mean(self, value: Column | str) -> Column:
        """Return the mean of the non-null values in the frame as a double, or null if there are none."""
        return safe_divide(self.total(value), self.count(value))

    def _difference(self, aggregate: Column) -> Column:
        between = self.window.rangeBetween if self.by_range else self.window.rowsBetween
        through_newest = aggregate.over(
            between(Window.unboundedPreceding, -self.newest)
        )
        before_oldest = aggregate.over(
            between(Window.unboundedPreceding, -self.oldest - 1)
        )
        return zero_if_null(through_newest) - zero_if_null(before_oldest)
