"""Exactly-once ingestion of Parquet deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.functions.dates import timestamp_ntz_literal, utc_now
from shelfcast.session import run_in_parallel
from shelfcast.sources.bronze import to_bronze
from shelfcast.sources.locations import Location
from shelfcast.sources.schemas import DATE, TableSpec, check_schema
from shelfcast.sources.warehouse import Warehouse

FOLDER_PREFIX = "delivery="


def load_deliveries(
    warehouse: Warehouse, spec: TableSpec, inbox: Location
) -> DataFrame:
    """Append the new `delivery=yyyy-MM-dd` folders in `inbox` to a bronze table, and return all delivered rows.

    Producers must move each delivery into place atomically. If any new delivery fails schema validation,
    nothing is loaded. Delivery names are recorded in the table metadata in the same commit as their rows.
    """
    spark = warehouse.spark
    bronze = warehouse.declared(spec)
    loaded = set(bronze.marks().get("deliveries", []))
    pending = [
        name
        for name in inbox.names()
        if name.startswith(FOLDER_PREFIX) and name not in loaded
    ]
    if pending or not bronze.exists():
        paths = [(inbox / name).path for name in pending]
        run_in_parallel(
            spark,
            lambda path: check_schema(
                path, spark.read.parquet(path).schema, spec.sent_schema
            ),
            paths,
        )
        df = (
            spark.read.schema(spec.sent_schema.add("delivery", DATE))
            .option("basePath", inbox.path)
            .parquet(*paths)
        )
        timestamped = df.select(
            "delivery",
            *spec.sent_schema.names,
            timestamp_ntz_literal(utc_now()).alias("loaded_at"),
        )
        load_id = f"deliveries-{len(loaded) + len(pending)}"
        bronze.put_slice(
            load_id,
            to_bronze(timestamped, spec, load_id),
            {"deliveries": sorted({*loaded, *pending})},
        )
    return (
        bronze.read()
        .filter("delivery IS NOT NULL")
        .select("delivery", *spec.schema.names)
    )
