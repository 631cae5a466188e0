"""Full and incremental reads of a job's input tables."""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import timestamp_ntz_literal
from shelfcast.functions.rows import union_by_name
from shelfcast.session import run_in_parallel
from shelfcast.sources import schemas
from shelfcast.sources.bronze import FROM_SOURCE, HOLDS
from shelfcast.sources.locations import Location
from shelfcast.sources.schemas import TableSpec, check_schema
from shelfcast.sources.tables import Table
from shelfcast.sources.warehouse import Warehouse


def filter_by_load_time(
    df: DataFrame, since: datetime | None, until: datetime | None
) -> DataFrame:
    """Filter to `since <= loaded_at < until`. Either bound may be None; a null `loaded_at` counts as the latest."""
    if since:
        df = df.filter(
            (F.col("loaded_at") >= timestamp_ntz_literal(since))
            | F.col("loaded_at").isNull()
        )
    return df.filter(F.col("loaded_at") < timestamp_ntz_literal(until)) if until else df


class _ParquetSource:
    """Reads a table's Parquet files from a source folder. Its position hashes each file's path, size and mtime."""

    def __init__(self, location: Location, spec: TableSpec):
        self._location, self._spec = location, spec
        self._files: dict[str, str] | None = None

    def as_stored(self) -> DataFrame:
        return self._location.spark.read.parquet(self._location.path)

    def read(self) -> DataFrame:
        """Read the table. Once `position()` has been called, only the files it listed are read."""
        return self._scan(
            [self._location.path] if self._files is None else self._files.values()
        )

    def position(self) -> list[str]:
        if self._files is None:
            listing = self._location.files()
            self._files = {
                hashlib.sha256(repr(file).encode()).hexdigest()[:20]: file[0]
                for file in listing
            }
        return sorted(self._files)

    def added_since(self, position: Sequence[str]) -> DataFrame | None:
        new_digests = set(self.position()) - set(position)
        return (
            self._scan(self._files[digest] for digest in new_digests)
            if set(position) <= self._files.keys()
            else None
        )

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        paths = list(paths)
        root = self._location.absolute()
        read_options = (
            {"basePath": root} if paths and paths[0].startswith(f"{root}/") else {}
        )
        return (
            self._location.spark.read.schema(self._spec.schema)
            .options(**read_options)
            .parquet(*paths)
        )


class _WarehouseSource:
    """Reads a pinned version of a warehouse table, filtered by a condition."""

    def __init__(self, table: Table, spec: TableSpec, condition: str = "true"):
        self._table = table.pinned()
        self._spec = spec
        self._condition = condition

    def as_stored(self) -> DataFrame:
        return self._table.read()

    def read(self) -> DataFrame:
        return self._declared(self._table.read())

    def position(self) -> list:
        return self._table.position()

    def added_since(self, position: Sequence) -> DataFrame | None:
        df = self._table.added_since(position)
        return None if df is None else self._declared(df)

    def _declared(self, df: DataFrame) -> DataFrame:
        return df.filter(self._condition).select(self._spec.schema.names)


class Inputs:
    """Reads the declared tables from `source`: a folder of `NAME.parquet` entries, or a warehouse.

    If a `loaded_into` warehouse is given, reads also include its fact rows from staged files and live arrivals,
    its merged SKU changes and its added calendar days. A fact is read only from that warehouse if its history is
    stored there or it is listed in `backfilled`. Fact rows loaded at or after `loaded_before` are excluded.
    Each table's files are listed once, so all steps of a job see a consistent snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        loaded_into: Warehouse | None = None,
        loaded_before: datetime | None = None,
        backfilled: Collection[TableSpec] = (),
    ):
        self.spark = spark
        self._source = Warehouse(spark, source)
        is_separate_warehouse = (
            loaded_into and loaded_into.root.absolute() != self._source.root.absolute()
        )
        self._loaded_into = loaded_into if is_separate_warehouse else None
        self._loaded_before = loaded_before
        self._backfilled = backfilled
        self._found: dict[TableSpec, dict[str, _ParquetSource | _WarehouseSource]] = {}
        self._tables: dict[TableSpec, DataFrame] = {}
        self._progress: dict[TableSpec, dict] = {}

    def afresh(self, loaded_before: datetime | None = None) -> Inputs:
        """Return a new `Inputs` that sees the latest data, optionally overriding `loaded_before`."""
        cutoff = loaded_before or self._loaded_before
        return Inputs(
            self.spark,
            self._source.root.path,
            self._loaded_into,
            cutoff,
            self._backfilled,
        )

    def table(self, spec: TableSpec) -> DataFrame:
        if spec not in self._tables:
            primary_df, *other_dfs = (
                part.read() for part in self._parts(spec).values()
            )
            if spec.key:
                other_dfs = [
                    df.join(primary_df, spec.key, "left_anti") for df in other_dfs
                ]
            df = union_by_name([primary_df, *other_dfs])
            self._tables[spec] = (
                filter_by_load_time(df, None, self._loaded_before)
                if spec in schemas.FACTS
                else df
            )
        return self._tables[spec]

    def by_name(self, specs: Sequence[TableSpec]) -> dict[str, DataFrame]:
        return {spec.name: self.table(spec) for spec in specs}

    def check(self, specs: Sequence[TableSpec]) -> None:
        """Raise `SchemaMismatch` if a table's stored schema differs from its declared schema.

        Reading with a declared schema would silently fill a missing column with nulls.
        """

        def validate_table(spec: TableSpec) -> None:
            for part in self._parts(spec).values():
                check_schema(spec.name, part.as_stored().schema, spec.schema)

        run_in_parallel(self.spark, validate_table, specs)

    def progress(self, spec: TableSpec) -> dict:
        """Return a serialisable bookmark for a fact or the calendar, to store and later pass to `added_since`.

        For a fact it records files and loads without reading any rows. For the calendar it is a digest of its days.
        """
        if spec not in self._progress:
            if spec is schemas.CALENDAR:
                self._progress[spec] = _compute_calendar_digest(self.calendar)
            else:
                positions = {
                    name: part.position() for name, part in self._parts(spec).items()
                }
                cutoff = self._loaded_before and self._loaded_before.isoformat()
                self._progress[spec] = {"parts": positions, "before": cutoff}
                self._tables.pop(spec, None)
        return self._progress[spec]

    def added_since(self, spec: TableSpec, progress: dict | None) -> DataFrame | None:
        """Return the rows added to a table since `progress`, however old their `loaded_at`.

        Returns None if an incremental read is impossible: `progress` is None, or rows may have been updated or deleted.
        """
        if progress is None:
            return None
        if spec is schemas.CALENDAR:
            in_previous_range = F.unix_date("d").between(
                progress["first"], progress["last"]
            )
            is_range_unchanged = (
                progress["n_days"]
                and _compute_calendar_digest(self.calendar.filter(in_previous_range))
                == progress
            )
            return (
                self.calendar.filter(~in_previous_range) if is_range_unchanged else None
            )

        parts = self._parts(spec)
        positions = progress["parts"]
        until = self._loaded_before
        since = progress["before"] and datetime.fromisoformat(progress["before"])
        if not positions.keys() <= parts.keys() or (until or datetime.max) < (
            since or datetime.max
        ):
            return None
        increments = [
            part.added_since(positions[name]) if name in positions else part.read()
            for name, part in parts.items()
        ]
        if any(df is None for df in increments):
            return None
        deferred = (
            [filter_by_load_time(self.table(spec), since, until)]
            if since != until
            else []
        )
        return union_by_name(
            [filter_by_load_time(union_by_name(increments), None, since), *deferred]
        )

    def _parts(self, spec: TableSpec) -> dict[str, _ParquetSource | _WarehouseSource]:
        """Return the sources that make up a table. On duplicate keys, the earlier source takes precedence."""
        if spec not in self._found:
            self._found[spec] = self._find_parts(spec)
        return self._found[spec]

    def _find_parts(
        self, spec: TableSpec
    ) -> dict[str, _ParquetSource | _WarehouseSource]:
        export = self._source.root / f"{spec.name}.parquet"
        if export.exists():
            source_parts = {"export": _ParquetSource(export, spec)}
        else:
            source_parts = {
                "stored": _WarehouseSource(self._source.declared(spec), spec)
            }
        target_table = self._loaded_into and self._loaded_into.declared(spec).pinned()
        if not (target_table and target_table.exists()):
            return source_parts
        if spec in schemas.FACTS:
            source_state = {
                "parts": {name: part.position() for name, part in source_parts.items()},
                "before": None,
            }
            if (
                spec in self._backfilled
                or target_table.marks().get(HOLDS) == source_state
            ):
                return {"stored": _WarehouseSource(target_table, spec)}
            return {
                **source_parts,
                "added": _WarehouseSource(
                    target_table, spec, f"load <> '{FROM_SOURCE}'"
                ),
            }
        if spec is schemas.SKUS:
            return {"merged": _WarehouseSource(target_table, spec), **source_parts}
        return (
            {**source_parts, "added": _WarehouseSource(target_table, spec)}
            if spec is schemas.CALENDAR
            else source_parts
        )

    @property
    def stores(self) -> DataFrame:
        return self.table(schemas.STORES)

    @property
    def skus(self) -> DataFrame:
        return self.table(schemas.SKUS)

    @property
    def calendar(self) -> DataFrame:
        return self.table(schemas.CALENDAR)

    @property
    def sales(self) -> DataFrame:
        return self.table(schemas.SALES)

    @property
    def snapshots(self) -> DataFrame:
        return self.table(schemas.SNAPSHOTS)

    @property
    def orders(self) -> DataFrame:
        return self.table(schemas.ORDERS)

    @property
    def promotions(self) -> DataFrame:
        return self.table(schemas.PROMOTIONS)

    @property
    def registry(self) -> DataFrame:
        return self.table(schemas.REGISTRY)

    @property
    def staged_lines(self) -> DataFrame:
        return self.table(schemas.STAGED_LINES)

    @property
    def plan_answers(self) -> DataFrame:
        return self.table(schemas.PLAN_ANSWERS)

    @property
    def grants(self) -> DataFrame:
        return self.table(schemas.GRANTS)


def _compute_calendar_digest(calendar: DataFrame) -> dict:
    agg_exprs = (
        "min(unix_date(d)) AS first",
        "max(unix_date(d)) AS last",
        "count(*) AS n_days",
    )
    return (
        calendar.selectExpr(
            *agg_exprs, "bit_xor(xxhash64(to_json(struct(*)))) AS digest"
        )
        .first()
        .asDict()
    )


def open_workspace(
    spark: SparkSession, source: str, output: str | None
) -> tuple[Inputs, Warehouse]:
    """Return a job's inputs and output warehouse. The inputs include data already loaded into that warehouse."""
    warehouse = Warehouse(spark, output)
    return Inputs(spark, source, loaded_into=warehouse if output else None), warehouse
