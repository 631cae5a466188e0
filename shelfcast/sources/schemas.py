"""Table schema definitions. Inputs are always read with these explicit schemas, never inferred."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
INTEGER = IntegerType()
BOOLEAN = BooleanType()
QUANTITY = DecimalType(12, 3)
AMOUNT = DecimalType(12, 2)
UNIT_AMOUNT = DecimalType(12, 4)


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from stored data or has a different type."""


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema, description and warehouse layer. Only dimension tables have a `key`."""

    name: str
    layer: str
    description: str
    fields: tuple[StructField, ...]
    key: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType(list(self.fields))

    @property
    def sent_schema(self) -> StructType:
        """The schema provided by the source system: every column except `loaded_at`."""
        return StructType([field for field in self.fields if field.name != "loaded_at"])


def check_schema(source_name: str, actual: StructType, expected: StructType) -> None:
    """Raise `SchemaMismatch` unless `actual` contains every column of `expected` with the same type."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.dataType.simpleString()}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch(f"{source_name}: {'; '.join(mismatches)}")


def _column(
    name: str, data_type: DataType, comment: str, nullable: bool = True
) -> StructField:
    return StructField(name, data_type, nullable, {"comment": comment})


_STORE_ID = _column("store_id", STRING, "The store; expected in dim_store")
_SKU_ID = _column("sku_id", STRING, "The product; expected in dim_sku")
_LOADED_AT = _column("loaded_at", TIMESTAMP, "When the row reached the warehouse")

STORES = TableSpec(
    "dim_store",
    "silver",
    "The chain's stores, one row each",
    (
        _column("store_id", STRING, "Key of the store", nullable=False),
        _column("store_name", STRING, "Name shown to people"),
        _column(
            "region", STRING, "Sales region; decides row access and possible transfers"
        ),
        _column("cluster", STRING, "Format of the store"),
        _column("opened_date", DATE, "First day of trading"),
    ),
    key="store_id",
)

SKUS = TableSpec(
    "dim_sku",
    "silver",
    "The products on sale, one row each",
    (
        _column("sku_id", STRING, "Key of the product", nullable=False),
        _column("sku_name", STRING, "Name shown to people"),
        _column("category", STRING, "Upper level of the assortment"),
        _column("subcategory", STRING, "Lower level of the assortment"),
        _column(
            "unit_cost",
            UNIT_AMOUNT,
            "What the chain pays per unit; sensitive, for planners only",
        ),
        _column("unit_price", UNIT_AMOUNT, "What a customer pays per unit"),
    ),
    key="sku_id",
)

CALENDAR = TableSpec(
    "dim_date",
    "silver",
    "The days that reports and features cover, one row each",
    (
        _column("d", DATE, "The day", nullable=False),
        _column("dow", INTEGER, "ISO weekday, Monday being 1"),
        _column("dom", INTEGER, "Number of the day within its month"),
        _column("month", INTEGER, "1 to 12"),
        _column("year", INTEGER, "Calendar year"),
        _column("is_weekend", BOOLEAN, "Saturday or Sunday"),
        _column("week_of_year", INTEGER, "ISO week"),
        _column("month_name", STRING, "English, three letters"),
        _column("is_holiday", BOOLEAN, "Public holiday"),
    ),
    key="d",
)

SALES = TableSpec(
    "fact_sales_raw",
    "bronze",
    "Till lines as they were sent",
    (
        _column("txn_ts", TIMESTAMP, "Time of the sale by the till's clock"),
        _STORE_ID,
        _SKU_ID,
        _column("qty", QUANTITY, "Units; negative for a return"),
        _column("revenue", AMOUNT, "Amount paid for the whole line"),
        _LOADED_AT,
    ),
)

SNAPSHOTS = TableSpec(
    "fact_inventory_raw",
    "bronze",
    "Stock counts as they were sent; a day can have several",
    (
        _column("as_of_date", DATE, "Day that the count describes"),
        _STORE_ID,
        _SKU_ID,
        _column("on_hand", QUANTITY, "Units in the store"),
        _column("on_order", QUANTITY, "Units still to come from open orders"),
        _LOADED_AT,
    ),
)

ORDERS = TableSpec(
    "fact_poshipments_raw",
    "bronze",
    "States of purchase order lines as they were sent",
    (
        _column("po_id", STRING, "The order that the line belongs to"),
        _STORE_ID,
        _SKU_ID,
        _column("ordered_qty", QUANTITY, "Units asked for"),
        _column("promised_date", DATE, "Last day on which a delivery is on time"),
        _column("shipped_qty", QUANTITY, "Units that the supplier sent"),
        _column("shipped_date", DATE, "Day the goods left the supplier"),
        _column(
            "delivered_date", DATE, "Day the goods reached the store; null while open"
        ),
        _LOADED_AT,
    ),
)

PROMOTIONS = TableSpec(
    "fact_promo_raw",
    "bronze",
    "Promotions of a product in a store; they may overlap",
    (
        _column("start_date", DATE, "First day, inclusive"),
        _column("end_date", DATE, "Last day, inclusive"),
        _STORE_ID,
        _SKU_ID,
        _column("promo_type", STRING, "Kind of offer"),
        _column(
            "lift_factor",
            DecimalType(6, 3),
            "Planned demand as a multiple of the usual",
        ),
        _LOADED_AT,
    ),
)

DATA_TESTS = TableSpec(
    "data_tests",
    "meta",
    "Quality tests, each a query for the rows that break a rule",
    (
        _column("test_name", STRING, "Name under which results are recorded"),
        _column("severity", STRING, "ERROR blocks, WARNING doesn't"),
        _column("sql_text", STRING, "Query that returns the offending rows"),
    ),
)

REGISTRY = TableSpec(
    "model_registry",
    "ml",
    "Where the demand model of each series is kept",
    (
        _STORE_ID,
        _SKU_ID,
        _column("model_uri", STRING, "Location of the model within the warehouse"),
        _column("created_at", TIMESTAMP, "When the series got its first model"),
        _column("updated_at", TIMESTAMP, "When it got its present one"),
    ),
)

STAGED_LINES = TableSpec(
    "stage_lines",
    "raw",
    "Text files waiting to be loaded, line by line",
    (
        _column("file_name", STRING, "Path of the file within the landing area"),
        _column("line_no", LongType(), "Place of the line in its file, from 1"),
        _column("feed", STRING, "Kind of file: sales, inventory, po or sku"),
        _column("landed_at", TIMESTAMP, "When the file arrived"),
        _column("raw_line", STRING, "The line, untouched"),
    ),
)

PLAN_ANSWERS = TableSpec(
    "action_plans_raw",
    "raw",
    "A text model's action plans before any check",
    (
        _column("plan_id", LongType(), "Key of the answer"),
        _STORE_ID,
        _SKU_ID,
        _column("created_at", TIMESTAMP, "When the answer was written"),
        _column("response", STRING, "The answer, meant to be one JSON object"),
    ),
)

GRANTS = TableSpec(
    "access_grants",
    "meta",
    "Who holds which role or region",
    (
        _column("grantee", STRING, "A user or a role"),
        _column("grant_kind", STRING, "ROLE or REGION"),
        _column("granted", STRING, "The role or region"),
    ),
)

EXECUTIONS = TableSpec(
    "action_executions",
    "raw",
    "Planners' reports on what became of an action plan",
    (
        _column("report_id", LongType(), "Key of the report"),
        _column("plan_id", LongType(), "The plan; expected in action_plans_raw"),
        _column("status", STRING, "accepted, done or cancelled"),
        _column("executed_on", DATE, "Day on which the action was carried out"),
        _column("qty", QUANTITY, "Units really handled"),
        _column(
            "cost", AMOUNT, "Money spent on carrying the action out, without the goods"
        ),
        _column("reported_at", TIMESTAMP, "When the report was made"),
    ),
)

REPLIES = TableSpec(
    "model_replies",
    "raw",
    "A text model's recorded replies to the facts of a series and day",
    (
        _column("reply_id", LongType(), "Key of the reply; rises with each attempt"),
        _column("as_of_date", DATE, "The day whose facts the model was shown"),
        _STORE_ID,
        _SKU_ID,
        _column("response", STRING, "The reply, meant to be one JSON object"),
    ),
)

DIMENSIONS = (STORES, SKUS, CALENDAR)
FACTS = (SALES, SNAPSHOTS, ORDERS, PROMOTIONS)
ALL_TABLES = (
    *DIMENSIONS,
    *FACTS,
    DATA_TESTS,
    REGISTRY,
    STAGED_LINES,
    PLAN_ANSWERS,
    GRANTS,
    EXECUTIONS,
    REPLIES,
)
