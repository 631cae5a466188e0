"""Promotions: daily coverage, expected demand and realised lift."""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import day_literal
from shelfcast.functions.keys import (
    SERIES_KEY,
    SERIES_DAY_KEY,
    all_not_null,
    join_null_safe,
)
from shelfcast.functions.numbers import UNITS_TYPE, round_to_cents, safe_divide
from shelfcast.functions.rows import repeat_rows, union_by_name, task_count
from shelfcast.functions.windows import consecutive_days_group
from shelfcast.operators.calendar import day_span, expand_to_days, join_calendar
from shelfcast.operators.ledger import keyed_series_days
from shelfcast.operators.sales import selling_days

PROMO_RANGE_KEY = [*SERIES_KEY, "start_date", "end_date"]

# Expected demand on Saturdays and Sundays, as a multiple of weekday demand.
SATURDAY_MULTIPLIER = Decimal("1.1")
SUNDAY_MULTIPLIER = Decimal("1.2")


def explode_promo_days(promotions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Explode each promotion row into one row per calendar day it covers, keeping overlaps and duplicates."""
    days = expand_to_days(promotions, "start_date", "end_date", calendar)
    return days.select(*SERIES_DAY_KEY, "promo_type", "lift_factor")


def get_distinct_promo_ranges(promotions: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate promotions with a non-null series key and dates, counting each one's rows in `n_promos`."""
    valid = promotions.filter(all_not_null(*PROMO_RANGE_KEY))
    return valid.groupBy(*PROMO_RANGE_KEY, *extra_keys).agg(
        F.count("*").alias("n_promos")
    )


class PromoCoverageSize(NamedTuple):
    """Upper bounds on the row count of `build_promo_coverage` and on the `n_promos` of any row."""

    n_rows: int
    most_repeats: int


def estimate_coverage_size(
    promotions: DataFrame, calendar: DataFrame
) -> PromoCoverageSize:
    """Estimate the size of the promotion coverage without exploding the date ranges."""
    first_day, last_day = map(day_literal, day_span(calendar))
    n_days = F.greatest(
        F.datediff(F.least("end_date", last_day), F.greatest("start_date", first_day))
        + 1,
        F.lit(0),
    )
    n_rows, max_repeats = (
        get_distinct_promo_ranges(promotions)
        .agg(F.sum(n_days), F.max("n_promos"))
        .first()
    )
    return PromoCoverageSize(n_rows or 0, max_repeats or 1)


def build_promo_coverage(
    promotions: DataFrame, calendar: DataFrame, *extra_keys: str
) -> DataFrame:
    """Explode distinct promotion ranges into calendar days. Duplicates are only counted; overlaps get a row each."""
    return expand_to_days(
        get_distinct_promo_ranges(promotions, *extra_keys),
        "start_date",
        "end_date",
        calendar,
    )


def merge_promo_periods(promotions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Merge each series' consecutive promoted days into periods, with their promotion count and maximum overlap."""
    days = (
        build_promo_coverage(promotions, calendar)
        .groupBy(*SERIES_DAY_KEY)
        .agg(
            F.sum("n_promos").alias("running"),
            F.expr("sum(if(d = start_date, n_promos, 0)) AS starting"),
        )
    )
    periods = days.withColumn("run", consecutive_days_group()).groupBy(
        *SERIES_KEY, "run"
    )
    return periods.agg(
        F.min("d").alias("first_day"),
        F.max("d").alias("last_day"),
        # A promotion either starts within the period or is already active at the calendar's start or after a gap in it.
        F.expr("sum(starting) + min_by(running - starting, d) AS n_promos"),
        F.max("running").alias("max_overlap"),
    ).drop("run")


def compute_realised_lift(
    promotions: DataFrame,
    sales: DataFrame,
    calendar: DataFrame,
    baseline_days: int = 28,
) -> DataFrame:
    """Compute each distinct promotion's lift: its mean daily units divided by those of the preceding unpromoted days."""
    valid = promotions.filter(all_not_null(*PROMO_RANGE_KEY))
    planned = valid.groupBy(*PROMO_RANGE_KEY).agg(
        F.max("lift_factor").alias("planned_lift")
    )
    analysis_days = expand_to_days(
        planned.withColumn("base_start", F.date_sub("start_date", baseline_days)),
        "base_start",
        "end_date",
        calendar,
    )
    observed = keyed_series_days(
        sales, promo_cover=build_promo_coverage(promotions, calendar)
    )
    units = analysis_days.join(observed, SERIES_DAY_KEY, "left").selectExpr(
        *PROMO_RANGE_KEY,
        "planned_lift",
        "CASE WHEN d >= start_date THEN coalesce(qty, 0) END AS during",
        "CASE WHEN d < start_date AND coalesce(n_promos, 0) = 0 THEN coalesce(qty, 0) END AS before",
    )
    means = units.groupBy(*PROMO_RANGE_KEY, "planned_lift").agg(
        safe_divide(F.sum("during"), F.count("during")).alias("promo_qty"),
        safe_divide(F.sum("before"), F.count("before")).alias("base_qty"),
    )
    return means.filter(all_not_null("promo_qty")).withColumn(
        "realised_lift", safe_divide("promo_qty", "base_qty")
    )


def compute_base_demand(
    daily_sales: DataFrame, stores: DataFrame, skus: DataFrame
) -> DataFrame:
    """Return `base` (mean units per selling day) and `unit_price` for each series with a known store and SKU."""
    base_qty = F.round(F.sum("qty") / F.count("*").cast("int"), 3).cast(UNITS_TYPE)
    means = selling_days(daily_sales).groupBy(*SERIES_KEY).agg(base_qty.alias("base"))
    return means.join(stores, "store_id", "left_semi").join(
        skus.select("sku_id", "unit_price"), "sku_id"
    )


def expected_demand(
    base_demand: DataFrame, promotions: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute expected whole units (base x weekend multiplier x lift) and revenue per series and calendar day.

    A promoted day appears once per promotion that covers it. Days with no expected units are dropped. Unpromoted
    days, which make up most of the result, are generated per series and never shuffled.
    """
    base_demand = base_demand.repartition(
        task_count(base_demand.sparkSession), *SERIES_KEY
    )
    coverage = build_promo_coverage(promotions, calendar, "lift_factor")
    promo_days = coverage.groupBy(*SERIES_KEY).agg(F.collect_set("d").alias("taken"))
    non_promo_days = F.array_except(
        F.sequence(*map(day_literal, day_span(calendar))),
        F.coalesce("taken", F.array()),
    )
    unpromoted = join_calendar(
        base_demand.join(promo_days, SERIES_KEY, "left").withColumn(
            "d", F.explode(non_promo_days)
        ),
        calendar,
    )
    expected = union_by_name(
        [
            unpromoted.drop("taken"),
            join_null_safe(coverage, base_demand, SERIES_KEY, "inner"),
        ]
    ).selectExpr(
        *SERIES_DAY_KEY,
        "coalesce(lift_factor, 1.000) AS lift",
        f"CASE weekday(d) WHEN 5 THEN {SATURDAY_MULTIPLIER} WHEN 6 THEN {SUNDAY_MULTIPLIER} ELSE 1.0 END AS boost",
        "bigint(floor(base * boost * lift)) AS qty",
        "unit_price",
        "coalesce(n_promos, 1) AS copies",
    )
    revenue = round_to_cents(F.expr("qty * unit_price")).alias("revenue")
    with_revenue = expected.filter("qty > 0").select(
        *SERIES_DAY_KEY, "lift", "qty", revenue, "copies"
    )
    return repeat_rows(
        with_revenue, at_most=estimate_coverage_size(promotions, calendar).most_repeats
    )
