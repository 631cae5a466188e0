"""Views with row-level security by region and column masking by role."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.rows import union_by_name
from shelfcast.operators import access
from shelfcast.session import cached
from shelfcast.sources.inputs import Inputs, open_workspace
from shelfcast.sources.locations import Location
from shelfcast.sources.tables import Table
from shelfcast.sources.warehouse import Warehouse

STANDARD_ROLES = ("viewer", "planner", "dataeng", "admin")
APP_READERS = ("user_02", "desk_a")


def row_access_by_region(spark: SparkSession, source: str) -> DataFrame:
    """Resolve nested roles and report which stores' sales each user and role can access."""
    inputs = Inputs(spark, source)
    return access.visible_sales(
        access.resolve_permissions(inputs.grants), inputs.stores, inputs.sales
    )


def masked_sku_costs(
    spark: SparkSession, source: str, readers: Sequence[str] = STANDARD_ROLES
) -> DataFrame:
    """Return the product dimension for each of `readers`, masking unit costs except for planners and higher roles."""
    inputs = Inputs(spark, source)
    return access.mask_sku_costs(
        inputs.skus, access.resolve_permissions(inputs.grants), list(readers)
    )


def secure_app_view(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    readers: Sequence[str] = APP_READERS,
) -> DataFrame:
    """Publish the daily sales each of `readers` can access to the app layer, including cost where permitted.

    Each reader gets a separate table whose files contain only authorised data. Data published under
    earlier grants is moved to `meta/withdrawn`.
    """
    inputs, warehouse = open_workspace(spark, source, output)
    readers, permissions = sorted(set(readers)), access.resolve_permissions(
        inputs.grants
    )
    with cached(
        access.secure_daily_sales(
            inputs.sales, permissions, inputs.stores, inputs.skus, readers
        )
    ) as secured_sales:
        return union_by_name(
            _publish(warehouse, reader, secured_sales.filter(F.col("reader") == reader))
            for reader in readers
        )


def _publish(warehouse: Warehouse, reader: str, df: DataFrame) -> DataFrame:
    table = get_reader_table(warehouse, reader)
    published = table.replace(df)
    archive = warehouse.area("withdrawn") / table.location.name
    for path in table.unused_folders():
        superseded = Location(warehouse.spark, path)
        archive.make_folder()
        superseded.move_to(archive / superseded.name)
    return published


def get_reader_table(warehouse: Warehouse, reader: str) -> Table:
    """Return the table to grant a reader access to. The hash suffix prevents collisions between similar names."""
    slug = re.sub("[^a-z0-9]+", "_", reader.lower())
    digest = hashlib.sha256(reader.encode()).hexdigest()
    return warehouse.table("app", f"sales_for_{slug}_{digest[:16]}")
