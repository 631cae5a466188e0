"""Staged text feeds and the parsing and validation rules that skip, accept or reject each line."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.functions.dates import timestamp_ntz_literal, utc_now
from shelfcast.functions.keys import all_not_null, trim_to_null
from shelfcast.functions.parsing import (
    JSON_OBJECT,
    split_csv_line,
    unquote_csv_field,
    first_parse_error,
    json_parse_error,
    parse_json_record,
    parse_text,
    with_json_object,
)
from shelfcast.sources.schemas import (
    ORDERS,
    SALES,
    SKUS,
    SNAPSHOTS,
    STAGED_LINES,
    TableSpec,
)

# Order header fields; the remaining order line columns come from the line items.
ORDER_FIELDS = ["po_id", "store_id", "promised_date"]


@dataclass(frozen=True)
class Feed:
    """A staged file type with its parser and target table.

    `parse` adds two columns to each line: `records`, an array of structs with the columns of `target`,
    and `reason`, the rejection reason (null for a valid line).
    """

    name: str
    target: TableSpec
    parse: Callable[[DataFrame], DataFrame]
    has_header: bool = False
    has_items: bool = False

    def classify(self, lines: DataFrame) -> DataFrame:
        """Parse this feed's lines and label each with an `outcome`: 'skipped', 'accepted' or 'rejected'."""
        header_condition = "line_no = 1" if self.has_header else "false"
        outcome = f"""CASE WHEN {header_condition} OR trim(raw_line) = '' THEN 'skipped'
                           WHEN reason IS NULL THEN 'accepted'
                           ELSE 'rejected' END AS outcome"""
        parsed = self.parse(lines.filter(F.col("feed") == self.name))
        # The generator blocks predicate pushdown on `outcome`, which would parse each line again.
        return parsed.selectExpr(
            *STAGED_LINES.schema.names,
            f"inline_outer(array(struct({outcome}, reason, records)))",
        )

    @property
    def row_columns(self) -> list[str]:
        """Column names of an accepted row: lineage columns followed by data columns."""
        return [
            "file_name",
            "line_no",
            *(["item_no"] if self.has_items else []),
            *self.target.sent_schema.names,
        ]

    def accepted(self, classified: DataFrame) -> DataFrame:
        """Explode accepted lines into typed rows, keeping `landed_at` and setting `loaded_at` to the current time."""
        exploded = classified.filter("outcome = 'accepted'").selectExpr(
            "*", "posexplode(records) AS (place, record)"
        )
        flattened = exploded.selectExpr(
            "file_name", "line_no", "place + 1 AS item_no", "record.*", "landed_at"
        )
        return flattened.select(
            *self.row_columns,
            "landed_at",
            timestamp_ntz_literal(utc_now()).alias("loaded_at"),
        )

    def rejected(self, classified: DataFrame) -> DataFrame:
        """Return the raw rejected lines with their rejection reasons."""
        return classified.filter("outcome = 'rejected'").select(
            *STAGED_LINES.schema.names, "reason"
        )


def _parse_sales(lines: DataFrame) -> DataFrame:
    schema = SALES.sent_schema
    split = lines.withColumn("fields", split_csv_line("raw_line"))
    unquoted = split.withColumns(
        {
            name: unquote_csv_field(F.get("fields", index))
            for index, name in enumerate(schema.names)
        }
    )
    record = F.struct(
        *(
            parse_text(F.col(field.name), field.dataType).alias(field.name)
            for field in schema
        )
    )
    reason = (
        F.when(F.col("fields").isNull(), "bad_quoting")
        .when(F.size("fields") != len(schema), "field_count")
        .otherwise(
            first_parse_error(
                F.col("record"), {name: all_not_null(name) for name in schema.names}
            )
        )
    )
    return unquoted.withColumn("record", record).withColumns(
        {"records": F.array("record"), "reason": reason}
    )


def _with_json_record(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each JSON line into raw `fields` and a typed `record`, setting `reason` on failure."""
    fields = F.col("fields")
    parsed = with_json_object(lines, "raw_line", "fields").withColumn(
        "record", parse_json_record(fields, schema)
    )
    parse_error = json_parse_error(fields, F.col("record"), schema)
    return parsed.withColumn(
        "reason", F.when(fields.isNull(), "not_json").otherwise(parse_error)
    )


def _build_record_struct(spec: TableSpec, get_value: Callable[[str], Column]) -> Column:
    """Build a struct with the columns of `spec.sent_schema`. IDs are trimmed; other strings are unchanged."""
    names = spec.sent_schema.names
    values = (
        trim_to_null(get_value(name)) if name.endswith("_id") else get_value(name)
        for name in names
    )
    return F.struct(*(value.alias(name) for name, value in zip(names, values)))


def _parse_flat_json(lines: DataFrame, spec: TableSpec) -> DataFrame:
    parsed = _with_json_record(lines, spec.sent_schema)
    parsed = parsed.withColumn(
        "records", F.array(_build_record_struct(spec, F.col("record").getField))
    )
    if spec.key is None:
        return parsed
    missing_key_error = F.when(
        F.col("records")[0][spec.key].isNull(), f"missing_{spec.key}"
    )
    return parsed.withColumn("reason", F.coalesce("reason", missing_key_error))


def _parse_orders(lines: DataFrame) -> DataFrame:
    header_schema = StructType(
        [field for field in ORDERS.sent_schema if field.name in ORDER_FIELDS]
    )
    item_schema = StructType(
        [field for field in ORDERS.sent_schema if field.name not in ORDER_FIELDS]
    )

    def get_item_error(fields: Column, record: Column) -> Column:
        return F.when(fields.isNull(), "bad_lines").otherwise(
            json_parse_error(fields, record, item_schema)
        )

    def build_order_line(record: Column) -> Column:
        return _build_record_struct(
            ORDERS,
            lambda name: (F.col("record") if name in ORDER_FIELDS else record)[name],
        )

    parsed = (
        _with_json_record(lines, header_schema)
        .withColumn(
            "item_fields", F.col("fields")["lines"].try_cast(f"array<{JSON_OBJECT}>")
        )
        .withColumn(
            "items",
            F.transform(
                "item_fields", lambda fields: parse_json_record(fields, item_schema)
            ),
        )
    )
    item_errors = F.array_compact(F.zip_with("item_fields", "items", get_item_error))
    first_error = F.when(F.array_size("items") > 0, F.get(item_errors, 0)).otherwise(
        "bad_lines"
    )
    return parsed.withColumns(
        {
            "records": F.transform("items", build_order_line),
            "reason": F.coalesce("reason", first_error),
        }
    )


SALES_FEED = Feed("sales", SALES, _parse_sales, has_header=True)
INVENTORY_FEED = Feed(
    "inventory", SNAPSHOTS, lambda lines: _parse_flat_json(lines, SNAPSHOTS)
)
ORDER_FEED = Feed("po", ORDERS, _parse_orders, has_items=True)
SKU_FEED = Feed("sku", SKUS, lambda lines: _parse_flat_json(lines, SKUS))

FACT_FEEDS = (SALES_FEED, INVENTORY_FEED, ORDER_FEED)
