"""The layered warehouse, stored as one folder per table at `<root>/<layer>/<table>`."""

from __future__ import annotations

import json
import threading
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast.session import new_scratch_folder
from shelfcast.sources.locations import Location
from shelfcast.sources.schemas import ALL_TABLES, TableSpec
from shelfcast.sources.tables import Table


class Layer(NamedTuple):
    description: str
    owner: str


LAYERS = {
    "raw": Layer("Files and answers exactly as they arrived", "Data Engineering"),
    "bronze": Layer(
        "Typed facts with all their flaws, and the lines that did not parse",
        "Data Engineering",
    ),
    "silver": Layer("Dimensions, cleansed facts and daily totals", "Data Engineering"),
    "gold": Layer("Delivery, stockout and cover measures", "Analytics/Planning"),
    "features": Layer("Inputs of the demand models", "DS/ML"),
    "ml": Layer("Models, their registry, forecasts and anomalies", "DS/ML"),
    "app": Layer("What the planning app shows", "App Team"),
    "meta": Layer("Quality results, alerts and the records of runs", "Governance"),
}

# Maps each folder of non-table files to its layer.
FILE_AREAS = {"landing": "raw", "models": "ml", "assets": "app", "withdrawn": "meta"}

_PUBLISH_LOCK = threading.Lock()


class Warehouse:
    """Resolves tables and file areas under `root`, which defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Location(spark, root or new_scratch_folder(spark))

    def table(self, layer: str, name: str) -> Table:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return Table(
            self.root / layer / name,
            on_commit=lambda: self._keep_published(layer, name),
        )

    def declared(self, spec: TableSpec) -> Table:
        """Return the table with the layer and name given by `spec`."""
        return self.table(spec.layer, spec.name)

    def seeded(self, spec: TableSpec, seed_df: DataFrame) -> Table:
        """Return the merge target table for `spec`, initializing it from `seed_df` on first use."""
        table = self.declared(spec)
        if not table.folders():
            table.replace(seed_df)
        return table

    def area(self, name: str) -> Location:
        """Return the location of one of the `FILE_AREAS`."""
        return self.root / FILE_AREAS[name] / name

    def create_layers(self) -> None:
        """Create the layers and file areas. Each layer gets a metadata file with its description and owner."""
        for name, layer in LAYERS.items():
            metadata_file = self.root / name / "_layer.json"
            if not metadata_file.exists():
                metadata_file.write_text(json.dumps(layer._asdict()))
        for name in FILE_AREAS:
            self.area(name).make_folder()

    def stored_tables(self) -> list[tuple[str, str]]:
        """Return the layer and name of every existing table."""
        entries = [
            (layer, name) for layer in LAYERS for name in (self.root / layer).names()
        ]
        return [entry for entry in entries if self.table(*entry).exists()]

    def register(self, prefix: str = "") -> None:
        """Register every table in the Spark catalog as `<prefix><layer>.<table>`. No data is read or written.

        The prefix is persisted, so every later commit updates the catalog entry to point at the new data.
        With a non-persistent catalog, call this again in each new session.
        """
        marker_file = self._prefixes / f"prefix={prefix}"
        if not marker_file.exists():
            marker_file.write_text("")
        for layer in LAYERS:
            self._publish_layer(prefix, layer)
        for layer, name in self.stored_tables():
            self._publish(prefix, layer, name)

    @property
    def _prefixes(self) -> Location:
        return self.root / "meta" / "_published"

    def _keep_published(self, layer: str, name: str) -> None:
        for marker_name in self._prefixes.names():
            self._publish(marker_name.removeprefix("prefix="), layer, name)

    def _publish_layer(self, prefix: str, layer: str) -> None:
        self.spark.sql(
            "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name) COMMENT :description LOCATION :path "
            "WITH DBPROPERTIES ('owning_team' = :owner)",
            {
                "name": prefix + layer,
                "path": (self.root / layer).absolute(),
                **LAYERS[layer]._asdict(),
            },
        )

    def _publish(self, prefix: str, layer: str, name: str) -> None:
        """Publish the table as a view, because sessions cache table file listings but resolve views on each query."""
        with _PUBLISH_LOCK:
            table = self.table(layer, name).pinned()
            view_name = f"`{prefix}{layer}`.`{name}`"
            spec = next(
                (
                    spec
                    for spec in ALL_TABLES
                    if (spec.layer, spec.name) == (layer, name)
                ),
                None,
            )
            schema, description = (
                (spec.schema, spec.description) if spec else (table.schema(), "")
            )
            query = _build_snapshot_query(table, schema)
            if self.spark.catalog.tableExists(view_name):
                self.spark.sql(f"ALTER VIEW {view_name} AS {query}")
            else:
                self._publish_layer(prefix, layer)
                column_defs = (
                    f"`{column.name}` COMMENT {column.metadata.get('comment', '')!r}"
                    for column in schema
                )
                self.spark.sql(
                    f"CREATE VIEW {view_name} ({', '.join(column_defs)}) COMMENT {description!r} AS {query}"
                )


def _build_snapshot_query(table: Table, schema: StructType) -> str:
    """Build a SQL query that selects the columns of `schema` from the table's current data folders."""
    if not table.folders():
        nulls = ", ".join(
            f"CAST(NULL AS {column.dataType.simpleString()}) AS `{column.name}`"
            for column in schema
        )
        return f"SELECT {nulls} WHERE false"
    columns = ", ".join(f"`{name}`" for name in schema.names)
    folders = ",".join(table.folders())
    return f"SELECT {columns} FROM parquet.`{table.location.absolute()}/{{{folders}}}`"
