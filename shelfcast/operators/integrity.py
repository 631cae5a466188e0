"""Built-in integrity checks implied by the data model, which need no stored test definitions."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame

from shelfcast.functions.keys import SERIES_DAY_KEY, all_not_null
from shelfcast.functions.rows import union_by_name
from shelfcast.operators.promotions import build_promo_coverage
from shelfcast.operators.quality import find_orphan_keys
from shelfcast.sources.schemas import (
    CALENDAR,
    DIMENSIONS,
    FACTS,
    ORDERS,
    PROMOTIONS,
    SALES,
    SKUS,
    SNAPSHOTS,
    STORES,
)

# Row-level rules per table, as (name, severity, violation predicate).
_ROW_RULES = {
    SKUS: [("price_covers_cost", "WARNING", "unit_price < unit_cost")],
    SALES: [
        ("time_filled", "ERROR", "txn_ts IS NULL"),
        ("quantity_not_negative", "WARNING", "qty < 0"),
    ],
    SNAPSHOTS: [
        ("day_filled", "ERROR", "as_of_date IS NULL"),
        ("quantity_not_negative", "WARNING", "on_hand < 0 OR on_order < 0"),
    ],
    ORDERS: [
        ("dates_in_order", "ERROR", "delivered_date < shipped_date"),
        ("quantity_not_negative", "WARNING", "ordered_qty < 0 OR shipped_qty < 0"),
    ],
    PROMOTIONS: [("dates_in_order", "ERROR", "end_date < start_date")],
}


def check_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the severity and number of failing rows (days, for the overlap rule) per table and rule."""
    return union_by_name(_build_checks(tables)).selectExpr(
        "*", "failed_rows = 0 AS passed"
    )


def _build_checks(tables: Mapping[str, DataFrame]) -> Iterator[DataFrame]:
    for spec, rules in _ROW_RULES.items():
        checks = [
            (spec.name, rule, severity, f"count_if({predicate})")
            for rule, severity, predicate in rules
        ]
        yield _count_violations(tables[spec.name], checks)
    for spec in DIMENSIONS:
        invalid_keys = (
            tables[spec.name]
            .groupBy(spec.key)
            .count()
            .filter(f"count > 1 OR {spec.key} IS NULL")
        )
        yield _count_violations(
            invalid_keys, [(spec.name, "key_unique", "ERROR", "sum(count)")]
        )
    orphans = find_orphan_keys(
        {spec.name: tables[spec.name] for spec in FACTS},
        tables[STORES.name],
        tables[SKUS.name],
    )
    orphan_count_sql = (
        "sum(n_rows) FILTER (WHERE table_name = '{}' AND column_name = '{}')"
    )
    foreign_keys = [
        (fact.name, dimension.key) for fact in FACTS for dimension in (STORES, SKUS)
    ]
    checks = [
        (table, f"{key}_known", "ERROR", orphan_count_sql.format(table, key))
        for table, key in foreign_keys
    ]
    yield _count_violations(orphans.filter(all_not_null("bad_id")), checks)
    promo_days = (
        build_promo_coverage(tables[PROMOTIONS.name], tables[CALENDAR.name])
        .groupBy(*SERIES_DAY_KEY)
        .sum("n_promos")
    )
    yield _count_violations(
        promo_days,
        [(PROMOTIONS.name, "no_overlap", "WARNING", "count_if(`sum(n_promos)` > 1)")],
    )


def _count_violations(
    df: DataFrame, checks: list[tuple[str, str, str, str]]
) -> DataFrame:
    """Return one row per (table, rule, severity, aggregate SQL) in `checks`, computed in a single pass over `df`."""
    results_sql = ", ".join(
        f"struct('{table}' AS table_name, '{rule}' AS rule, '{severity}' AS severity, nvl({agg_sql}, 0) AS failed_rows)"
        for table, rule, severity, agg_sql in checks
    )
    return df.selectExpr(f"array({results_sql}) AS results").selectExpr(
        "inline(results)"
    )
