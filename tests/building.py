"""Helpers for building small test tables. All IDs, names and text are synthetic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.sources.schemas import ALL_TABLES, TableSpec

LOADED_AT = "2025-01-01 00:00:00"


def day(text: str) -> date:
    return date.fromisoformat(text)


def days(first: str, last: str) -> list[date]:
    return [
        day(first) + timedelta(offset)
        for offset in range((day(last) - day(first)).days + 1)
    ]


def make_calendar_rows(
    dates: Iterable[date], holidays: Sequence[date] = ()
) -> list[tuple]:
    return [
        (
            d,
            d.isoweekday(),
            d.day,
            d.month,
            d.year,
            d.isoweekday() > 5,
            d.isocalendar().week,
            f"{d:%b}",
            d in holidays,
        )
        for d in dates
    ]


def make_staged_rows(
    feed: str, file_name: str, lines: Sequence[str], landed_at: str = LOADED_AT
) -> list[tuple]:
    return [
        (file_name, line_number, feed, landed_at, line)
        for line_number, line in enumerate(lines, start=1)
    ]


def make_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table, coercing dates, timestamps and decimals. A trailing `loaded_at` value is optional."""
    arrow_schema = to_arrow_schema(schema.toNullable())
    padded = [
        (*row, LOADED_AT) if len(row) < len(arrow_schema) else row for row in rows
    ]
    records = [
        dict(
            zip(
                arrow_schema.names,
                map(_coerce_value, row, arrow_schema.types),
                strict=True,
            )
        )
        for row in padded
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def _coerce_value(value, kind: pa.DataType):
    if value is not None and pa.types.is_decimal(kind):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_date(kind):
        return day(value)
    if isinstance(value, str) and pa.types.is_timestamp(kind):
        return datetime.fromisoformat(value)
    return value


def make_df(
    spark: SparkSession, spec_or_ddl: TableSpec | str, rows: Iterable[Sequence]
) -> DataFrame:
    schema = (
        StructType.fromDDL(spec_or_ddl)
        if isinstance(spec_or_ddl, str)
        else spec_or_ddl.schema
    )
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_table(path: Path, spec: TableSpec, rows: Iterable[Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(spec.schema, rows), path)


def write_source(
    folder: Path,
    tables: Mapping[TableSpec, Iterable[Sequence]],
    exclude: Sequence[TableSpec] = (),
) -> str:
    """Write the input tables to `folder` and return its path. Tables missing from `tables` are written empty."""
    for spec in ALL_TABLES:
        if spec not in exclude:
            write_table(folder / f"{spec.name}.parquet", spec, tables.get(spec, []))
    return str(folder)


def values(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, converting dates and timestamps to strings and decimals to floats."""

    def normalise(value):
        return (
            float(value)
            if isinstance(value, Decimal)
            else str(value) if isinstance(value, date) else value
        )

    return Counter(
        tuple(map(normalise, row))
        for row in df.select(*(columns or df.columns)).collect()
    )


def to_multiset(*rows: tuple) -> Counter:
    return Counter(rows)
