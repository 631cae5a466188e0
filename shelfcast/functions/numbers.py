"""Exact totals and safe division. Quantities and money stay decimal until a ratio needs a double."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNITS_TYPE = "decimal(22,3)"
MONEY_TYPE = "decimal(22,2)"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def round_to_cents(amount: Column) -> Column:
    """Round an exact amount to cents, half away from zero."""
    return F.round(amount, 2).cast(MONEY_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null unless `denominator` is positive."""
    denominator = _to_column(denominator)
    return F.when(
        denominator > 0,
        _to_column(numerator).cast("double") / denominator.cast("double"),
    )


def flag(condition: str) -> Column:
    """Return 1 where a SQL condition is true and 0 where it is false or null."""
    return F.expr(f"CASE WHEN {condition} THEN 1 ELSE 0 END")
