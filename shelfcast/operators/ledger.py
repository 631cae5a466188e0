"""Sales, stock and promotions combined into one row per series and day.

Most measures need two or three of these facts for the same day. A union followed by a single aggregation takes
one shuffle instead of one per fact plus a join. That shuffle partitions by series, so per-series windows need
no further shuffle; skewed series are pre-aggregated before it. The result has at most one row per series and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.keys import SERIES_KEY, SERIES_DAY_KEY, all_not_null
from shelfcast.functions.numbers import MONEY_TYPE, UNITS_TYPE
from shelfcast.functions.rows import aggregate_balanced, union_by_name

# Total and out-of-stock row counts of the inventory position for a series and day.
POSITION_ROWS = "n_snapshots * greatest(n_promos, 1)"
EMPTY_POSITION_ROWS = "n_empty * greatest(n_promos, 1)"


def sale_day_sql(sales: DataFrame) -> str:
    """Return the SQL expression that selects the sale date `d` from transaction lines or daily totals."""
    return "d" if "d" in sales.columns else "to_date(txn_ts) AS d"


def series_days(
    sales: DataFrame | None = None,
    snapshots: DataFrame | None = None,
    promo_cover: DataFrame | None = None,
    n_expanded: int = 0,
) -> DataFrame:
    """Aggregate the given facts to one row per `d`, `store_id` and `sku_id` present in any of them.

    From sales (transaction lines or daily totals): `has_sales`, `qty` and `revenue`. Null keys form their own groups.
    From snapshots with non-null keys: `n_snapshots`, `n_empty` (out-of-stock snapshots), and the maximum
    `on_hand` and `on_order` among those with a non-null `on_hand`.
    From the promotion coverage: `n_promos`.

    If the result will be expanded downstream, pass that row count as `n_expanded` to size the partitions for it.
    """
    facts, measures = [], []
    if sales is not None:
        facts.append(
            sales.selectExpr(
                sale_day_sql(sales), *SERIES_KEY, "true AS is_sale", "qty", "revenue"
            )
        )
        measures += [
            "count(is_sale) > 0 AS has_sales",
            f"CAST(sum(qty) AS {UNITS_TYPE}) AS qty",
            f"CAST(sum(revenue) AS {MONEY_TYPE}) AS revenue",
        ]
    if snapshots is not None:
        stock_counts = snapshots.selectExpr(
            "as_of_date AS d", *SERIES_KEY, "true AS is_count", "on_hand", "on_order"
        )
        facts.append(stock_counts.filter(all_not_null(*SERIES_DAY_KEY)))
        measures += [
            "count(is_count) AS n_snapshots",
            "count_if(on_hand <= 0) AS n_empty",
            "max(on_hand) AS on_hand",
            "max(on_order) FILTER (WHERE on_hand IS NOT NULL) AS on_order",
        ]
    if promo_cover is not None:
        facts.append(promo_cover.select(*SERIES_DAY_KEY, "n_promos"))
        measures += ["coalesce(sum(n_promos), 0) AS n_promos"]
    return aggregate_balanced(
        union_by_name(facts),
        SERIES_KEY,
        SERIES_DAY_KEY,
        map(F.expr, measures),
        n_expanded,
    )


def keyed_series_days(
    sales: DataFrame | None = None,
    snapshots: DataFrame | None = None,
    promo_cover: DataFrame | None = None,
    n_expanded: int = 0,
) -> DataFrame:
    """Return `series_days`, excluding sales with a null timestamp or id."""
    return series_days(sales, snapshots, promo_cover, n_expanded).filter(
        all_not_null(*SERIES_DAY_KEY)
    )
