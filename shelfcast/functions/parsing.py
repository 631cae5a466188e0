"""Strict parsing of CSV and JSON text against a schema, using only built-in functions.

Spark's own readers are permissive: they parse "1,5" as 15, accept a number as an id, close an unterminated
quote on a truncated line and ignore trailing text after a JSON value. Ingestion must reject such lines.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StringType,
    StructType,
    TimestampNTZType,
)

from shelfcast.functions.keys import trim_to_null

JSON_OBJECT = "map<string,variant>"

# Required text format for each type. The subsequent cast rejects invalid dates and overflows.
_TYPE_PATTERNS = {
    DateType: r"\A(?!0000)\d{4}-\d\d-\d\d\z",
    TimestampNTZType: r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z",
    DecimalType: r"\A[+-]?\d++(\.\d++)?\z",
}

# One CSV field and its trailing comma. Possessive quantifiers keep matching linear on long malformed lines.
_CSV_FIELD = r' *+("(?:[^"]++|"")*+"|(?!")[^,]*+) *+,'


def split_csv_line(line_col: str) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if the quoting is malformed."""
    terminated = F.concat(line_col, F.lit(","))
    return F.when(
        terminated.rlike(rf"\A(?:{_CSV_FIELD})++\z"),
        F.regexp_extract_all(terminated, F.lit(_CSV_FIELD)),
    )


def unquote_csv_field(field: Column) -> Column:
    """Unquote and trim a CSV field, returning null if the result is empty."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return trim_to_null(F.when(field.startswith('"'), unquoted).otherwise(field))


def parse_text(text: Column, data_type: DataType) -> Column:
    """Parse text as `data_type`, returning null if it is invalid. Decimals are rounded half away from zero."""
    if isinstance(data_type, StringType):
        return text
    return F.when(text.rlike(_TYPE_PATTERNS[type(data_type)]), text.try_cast(data_type))


def with_json_object(df: DataFrame, text_col: str, output_col: str) -> DataFrame:
    """Parse `text_col` into a map column `output_col`, which is null unless the text is exactly one JSON object.

    The parser stops after the first value. To detect trailing content, the text is wrapped in an array with a
    sentinel, which is parsed as the second element only if nothing follows that value.

    For duplicate keys the last value is kept. Spark only exposes this as a session config, so it is set here.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = F.xxhash64(text_col)
    json_array = F.try_parse_json(
        F.concat(F.lit("["), text_col, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    is_single_value = F.try_variant_get("_listed", "$[1]", "long") == sentinel
    fields = F.when(is_single_value, F.try_variant_get("_listed", "$[0]", JSON_OBJECT))
    return (
        df.withColumn("_listed", json_array)
        .withColumn(output_col, fields)
        .drop("_listed")
    )


def parse_json_value(value: Column, data_type: DataType) -> Column:
    """Parse a JSON value as `data_type`, or return null. Decimals require a JSON number, other types a string."""
    variant_type = F.schema_of_variant(value)
    if isinstance(data_type, DecimalType):
        return F.when(
            variant_type.rlike(r"\A(BIGINT|DECIMAL|DOUBLE)"), value.try_cast(data_type)
        )
    return F.when(variant_type == "STRING", parse_text(value.cast("string"), data_type))


def parse_json_record(fields: Column, schema: StructType) -> Column:
    """Parse the fields of a JSON object into a struct matching `schema`."""
    return F.struct(
        *(
            parse_json_value(fields[field.name], field.dataType).alias(field.name)
            for field in schema
        )
    )


def json_parse_error(fields: Column, record: Column, schema: StructType) -> Column:
    """Apply `first_parse_error` to a `parse_json_record` result. Missing fields and JSON nulls are not errors."""
    has_value = {
        name: fields[name].isNotNull() & ~F.is_variant_null(fields[name])
        for name in schema.names
    }
    return first_parse_error(record, has_value)


def first_parse_error(record: Column, has_value: Mapping[str, Column]) -> Column:
    """Return 'bad_<field>' for the first field that had an input value but is null in `record`, otherwise null."""
    return F.coalesce(
        *(
            F.when(present & record[name].isNull(), f"bad_{name}")
            for name, present in has_value.items()
        )
    )
