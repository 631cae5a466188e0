"""One bronze table per fact, populated by reloads, staged files, deliveries and live arrivals.

Each row holds the fact's columns plus lineage columns, which are null where unknown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shelfcast.sources.schemas import DATE, STRING, TIMESTAMP, INTEGER, TableSpec

# `load` values for rows copied from a source table and for live arrivals.
FROM_SOURCE, ARRIVAL = "source", "arrival"
# Bronze table metadata keys: the source state that is fully ingested, and whether it came from a reload.
HOLDS, RELOADED = "holds", "reloaded"

LINEAGE_COLUMNS = {
    "load": STRING,
    "file_name": STRING,
    "line_no": LongType(),
    "item_no": INTEGER,
    "landed_at": TIMESTAMP,
    "delivery": DATE,
}


def bronze_schema(spec: TableSpec) -> StructType:
    return StructType(
        [*spec.fields, *map(StructField, LINEAGE_COLUMNS, LINEAGE_COLUMNS.values())]
    )


def to_bronze(df: DataFrame, spec: TableSpec, load_id: Column | str) -> DataFrame:
    """Conform fact rows to the bronze schema, setting `load` and filling missing lineage columns with nulls."""
    missing_cols = {
        name: F.lit(None).cast(data_type)
        for name, data_type in LINEAGE_COLUMNS.items()
        if name not in df.columns
    }
    return df.withColumns({**missing_cols, "load": F.lit(load_id)}).to(
        bronze_schema(spec)
    )
