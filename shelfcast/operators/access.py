"""Role-based access control: row-level security by region and column masking for costs.

These are filtered and masked views for an app to serve. Access to the underlying tables must be
restricted separately through storage and catalog permissions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.keys import SERIES_DAY_KEY, all_not_null
from shelfcast.functions.numbers import round_to_cents, zero_if_null
from shelfcast.functions.rows import create_local_df
from shelfcast.operators.sales import aggregate_daily_sales
from shelfcast.session import checkpoint_reliably

COST_ROLE = "planner"


def resolve_permissions(grants: DataFrame, cost_role: str = COST_ROLE) -> DataFrame:
    """Return one row per `grantee` and permission, granted directly or through roles nested to any depth.

    A permission grants access to a `region`, or to costs if `region` is null. Each iteration propagates
    newly found permissions from roles to their members until a fixed point is reached, so role cycles
    terminate and the result size is bounded by grantees times regions.
    """
    valid_grants = grants.filter(all_not_null("grantee", "granted"))
    members = (
        valid_grants.filter("grant_kind = 'ROLE'")
        .selectExpr("grantee AS holder", "granted AS grantee")
        .distinct()
    )
    region_grants = valid_grants.filter("grant_kind = 'REGION'").selectExpr(
        "grantee", "granted AS region"
    )
    cost_grant = create_local_df(
        grants.sparkSession, [(cost_role, None)], "grantee string, region string"
    )
    permissions = (
        region_grants.unionByName(cost_grant)
        .distinct()
        .withColumn("is_new", F.lit(True))
    )
    while True:
        inherited = (
            permissions.filter("is_new")
            .join(members, "grantee")
            .selectExpr("holder AS grantee", "region", "is_new")
        )
        combined = permissions.withColumn("is_new", F.lit(False)).unionByName(inherited)
        permissions = checkpoint_reliably(
            combined.groupBy("grantee", "region").agg(
                F.bool_and("is_new").alias("is_new")
            )
        )
        if permissions.filter("is_new").isEmpty():
            return permissions.drop("is_new")


def visible_stores(permissions: DataFrame, stores: DataFrame) -> DataFrame:
    """Return one row per grantee and accessible store. Stores with a null region are never visible."""
    return permissions.join(stores, "region").select("grantee", "store_id", "region")


def visible_sales(
    permissions: DataFrame, stores: DataFrame, sales: DataFrame
) -> DataFrame:
    """Return the sales line count and revenue per grantee and accessible store."""
    totals = sales.groupBy("store_id").agg(
        F.count("*").alias("n_lines"), F.sum("revenue").alias("revenue")
    )
    joined = visible_stores(permissions, stores).join(totals, "store_id", "left")
    return joined.select(
        "grantee",
        "store_id",
        "region",
        *(zero_if_null(name).alias(name) for name in ("n_lines", "revenue")),
    )


def _with_masked_flag(
    df: DataFrame, permissions: DataFrame, readers: list[str]
) -> DataFrame:
    """Add a `masked` flag that is true when the row's `reader` lacks access to costs."""
    cost_permissions = permissions.filter(
        F.col("region").isNull() & F.col("grantee").isin(readers)
    )
    authorized_readers = cost_permissions.agg(F.collect_set("grantee")).scalar()
    return df.withColumn(
        "masked", ~F.array_contains(authorized_readers, F.col("reader"))
    )


def mask_sku_costs(
    skus: DataFrame, permissions: DataFrame, readers: list[str]
) -> DataFrame:
    """Return the product dimension once per reader, masking `unit_cost` for those without cost access."""
    reader_skus = skus.withColumn("reader", F.explode(F.lit(sorted(set(readers)))))
    return _with_masked_flag(reader_skus, permissions, readers).selectExpr(
        "reader",
        "sku_id",
        "sku_name",
        "category",
        "if(masked, NULL, unit_cost) AS unit_cost",
        "unit_price",
        "masked",
    )


def secure_daily_sales(
    sales: DataFrame,
    permissions: DataFrame,
    stores: DataFrame,
    skus: DataFrame,
    readers: list[str],
) -> DataFrame:
    """Return daily sales for each reader's accessible stores, masking `cost` for readers without cost access."""
    allowed = visible_stores(permissions.filter(F.col("grantee").isin(readers)), stores)
    daily = aggregate_daily_sales(sales).join(
        skus.select("sku_id", "unit_cost"), "sku_id", "left"
    )
    flagged = _with_masked_flag(
        daily.join(allowed.withColumnRenamed("grantee", "reader"), "store_id"),
        permissions,
        readers,
    )
    cost = F.when(~F.col("masked"), round_to_cents(F.expr("qty * unit_cost")))
    return flagged.select(
        "reader", *SERIES_DAY_KEY, "region", "qty", "revenue", cost.alias("cost")
    )
