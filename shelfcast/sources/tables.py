"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder deletes its contents first, so readers can see partial data and a failed job
loses the table. Here each write goes to a new folder and is then committed by a small version file listing
the table's folders. The version also stores commit metadata (*marks*), such as load progress, which is
therefore updated atomically with the data. Files are never deleted; `Table.unused_folders` lists the
folders that a retention job can remove.

A table is plain Parquet in one of two layouts: appended *slices*, or *partitions* by day or key hash, where
a change rewrites only the affected partitions. Reads are always plain scans, with no merge-on-read.
"""

from __future__ import annotations

import dataclasses
import json
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from contextlib import nullcontext, suppress
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.functions.dates import DayNumber, is_in_days
from shelfcast.functions.keys import anti_join_null_safe, semi_join_null_safe
from shelfcast.functions.rows import union_by_name
from shelfcast.session import cached, get_key_bucket_count, get_partition_days
from shelfcast.sources.locations import Location

CommitMetadata = Mapping[str, Any]

# Duplicate rows compress extremely well; without a cap, a single task could have to read billions of rows.
MAX_ROWS_PER_FILE = 10_000_000
MAX_SLICES = 32
# With at least this many days per partition, there are few enough partitions for every task to write a file to each.
WIDE_PARTITION_DAYS = 28
# The same applies to large writes into at most this many hash buckets.
LOCAL_KEY_BUCKETS = 8
_UNPARTITIONED = "whole"
_PARTITION_COLUMN = "table_partition"
_HIVE_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict | None = None
    # The folder of each slice or partition, and the version that added each slice.
    parts: dict[str, str] = field(default_factory=dict)
    added_in: dict[str, int] = field(default_factory=dict)
    # Unchanged as long as writes are append-only.
    epoch: str = field(default_factory=lambda: uuid.uuid4().hex)
    # A partition holds `width` days of the column `day`, or one of `width` hash buckets of `key`.
    day: str | None = None
    key: list[str] = field(default_factory=list)
    width: int = 0
    marks: dict[str, Any] = field(default_factory=dict)

    def partition(self) -> Column:
        """Return the partition expression. Writes sort by it, and a numeric sort key avoids full row comparisons."""
        if self.day:
            return F.unix_date(self.day) - F.pmod(
                F.unix_date(self.day), F.lit(self.width)
            )
        return F.pmod(F.xxhash64(*self.key), F.lit(self.width))

    def partitions_of(self, days: Iterable[DayNumber]) -> set[str]:
        return {str(day and day - day % self.width) for day in days}

    def days_in(self, partitions: Iterable[str]) -> list[DayNumber]:
        return [
            day
            for name in partitions
            for day in ([None] if name == "None" else self._days_from(int(name)))
        ]

    def _days_from(self, first: int) -> range:
        return range(first, first + self.width)


class Table:
    """A versioned table that can be overwritten in full, or by slice, day or key.

    Concurrent writers can append slices. Any other write fails if the table was modified concurrently.
    """

    def __init__(self, location: Location, on_commit: Callable[[], None] | None = None):
        self.location = location
        self.spark = location.spark
        self._on_commit = on_commit
        self._pinned: _Version | None = None

    def pinned(self, number: int | None = None) -> Table:
        """Return a snapshot pinned to version `number` (default: current), unaffected by later writes."""
        table = Table(self.location, self._on_commit)
        table._pinned = (
            self._current() if number is None else self._load(_version_file(number))
        )
        return table

    def version(self) -> int:
        return self._current().number

    def exists(self) -> bool:
        return self.version() > 0

    def marks(self) -> dict[str, Any]:
        """Return the commit metadata of the current version."""
        return self._current().marks

    def schema(self) -> StructType:
        return StructType.fromJson(self._existing().schema)

    def slice_names(self) -> list[str]:
        """Return the slice names, oldest first."""
        return list(self._current().parts)

    def folders(self) -> list[str]:
        """Return the current version's data folders, relative to the table location."""
        return list(self._current().parts.values())

    def unused_folders(self) -> list[str]:
        """Return the paths of superseded and uncommitted writes, safe to delete once no running job uses them."""
        used = set(self.folders())
        partly_used = {folder.partition("/")[0] for folder in used} - used
        candidates = [name for name in self.location.names() if name not in partly_used]
        candidates += [
            f"{name}/{child}"
            for name in sorted(partly_used)
            for child in (self.location / name).names()
        ]
        return [(self.location / name).path for name in candidates if name not in used]

    def read(self) -> DataFrame:
        """Read the current version. Later writes don't affect the returned DataFrame."""
        version = self._existing()
        return self._scan(version, version.parts)

    def create(self, schema: StructType) -> None:
        """Create an empty table if it doesn't exist."""
        version = self._current()
        if not version.number:
            self._commit(version, None, schema=schema.jsonValue())

    def replace(
        self,
        df: DataFrame,
        marks: CommitMetadata | None = None,
        by_day: str | None = None,
    ) -> DataFrame:
        """Overwrite the data and commit metadata, partitioning on `by_day` if given, and return the stored rows."""
        empty_version = _Version(
            self.version(),
            df.schema.jsonValue(),
            day=by_day,
            width=get_partition_days(self.spark),
        )
        parts = (
            self._write_partitions(empty_version, df)
            if by_day
            else {_UNPARTITIONED: self._write(df)}
        )
        return self._scan(self._commit(empty_version, marks, parts=parts), parts)

    def clear(self) -> None:
        """Truncate the table, if it exists, and reset its commit metadata."""
        version = self._current()
        if version.number:
            self._commit(_Version(version.number, version.schema), None)

    def mark(self, marks: CommitMetadata) -> None:
        """Commit metadata without changing any data."""
        self._commit(self._existing(), marks)

    def put_slice(
        self, name: str, df: DataFrame, marks: CommitMetadata | None = None
    ) -> DataFrame:
        """Append `df` as a named slice and return the stored rows.

        Reusing a name overwrites that slice, which makes retried loads idempotent.
        """
        if self._current().day or self._current().key:
            raise ValueError(f"{self.location.path} is partitioned and takes no slices")
        df = _conform_to_schema(df, self._current())
        folder = self._write(df)
        while True:
            version = self._latest()
            changes = {
                "schema": version.schema or df.schema.jsonValue(),
                "parts": {**version.parts, name: folder},
                "added_in": {**version.added_in, name: version.number + 1},
                "epoch": uuid.uuid4().hex if name in version.parts else version.epoch,
            }
            try:
                return self._scan(self._commit(version, marks, **changes), [name])
            except FileExistsError:
                if self._latest().number == version.number:
                    raise

    def read_slice(self, name: str) -> DataFrame:
        """Read the current contents of the slice `name`."""
        return self._scan(self._existing(), [name])

    def position(self) -> list:
        """Return the table's current append offset, for use with `added_since`."""
        version = self._existing()
        return [version.epoch, max(version.added_in.values(), default=0)]

    def added_since(self, position: Sequence) -> DataFrame | None:
        """Return the rows appended after `position`, or None if rows have since been overwritten or deleted."""
        version, (epoch, number) = self._existing(), position
        if epoch != version.epoch or number > version.number:
            return None
        appended_df = self._scan(
            version,
            [name for name, added_in in version.added_in.items() if added_in > number],
            True,
        )
        return appended_df.filter(f"_added_in IS NULL OR _added_in > {number}").drop(
            "_added_in"
        )

    def merge_slices(self) -> None:
        """Compact slices to limit an append-only table's folder count. The result takes the newest slice's name.

        A slice is merged only once the newer slices' total size reaches its own, so large ones are rarely rewritten.
        """
        version = self._current()
        names = list(version.parts)
        if len(names) <= MAX_SLICES:
            return
        sizes = [(self.location / folder).size() for folder in version.parts.values()]
        start = next(
            (
                index
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            ),
            0,
        )
        merged_df = union_by_name(
            self._scan(version, [name], True).fillna(
                {"_added_in": version.added_in.get(name, 0)}
            )
            for name in names[start:]
        )
        parts = {name: version.parts[name] for name in names[:start]}
        parts[names[-1]] = self._write(merged_df.hint("rebalance"))
        # On a commit conflict with another writer, leave compaction to a later call.
        with suppress(FileExistsError):
            self._commit(
                version,
                None,
                parts=parts,
                added_in={name: version.added_in.get(name, 0) for name in parts},
            )

    def days(self) -> list[DayNumber]:
        """Return the days covered by all stored partitions."""
        version = self._existing()
        return version.days_in(version.parts)

    def days_beside(self, df: DataFrame) -> list[DayNumber]:
        """Return the days in `df` and all other days in the same partitions."""
        version = self._existing()
        return version.days_in(_get_affected_partitions(version, df))

    def days_changed_since(self, number: int) -> list[DayNumber]:
        """Return the days whose partitions were written or dropped after version `number`."""
        current = self._existing()
        previous = self._load(_version_file(number))
        changed = [
            name
            for name in {*current.parts, *previous.parts}
            if current.parts.get(name) != previous.parts.get(name)
        ]
        return list({*current.days_in(changed), *previous.days_in(changed)})

    def read_days(self, days: Collection[DayNumber]) -> DataFrame:
        """Read the rows for `days`. Other partitions are pruned before file listing."""
        version = self._existing()
        return self._scan(version, version.partitions_of(days)).filter(
            is_in_days(version.day, days)
        )

    def rewrite_days(
        self,
        days: Collection[DayNumber],
        df: DataFrame,
        marks: CommitMetadata | None = None,
    ) -> None:
        """Overwrite the partitions for `days` with `df`, along with any other partitions that `df` has rows for."""
        version = self._existing()
        self._rewrite(version, version.partitions_of(days), df, marks)

    def read_matching(self, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Read the rows whose key appears in `keys_df`, pruning buckets if the table is bucketed by that key."""
        version = self._existing()
        buckets = (
            _get_affected_partitions(version, keys_df)
            if version.key == list(key)
            else version.parts
        )
        return semi_join_null_safe(self._scan(version, buckets), keys_df, key)

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        marks: CommitMetadata | None = None,
        clear: DataFrame | None = None,
        is_large: bool = False,
    ) -> None:
        """Upsert `df`, replacing all stored rows with the same key using null-safe equality.

        If `clear` is given, the stored rows matching its keys are deleted instead, whether or not `df` replaces
        them. The first upsert buckets the table by `key`; later ones rewrite only the affected buckets. With
        `is_large`, the write skips the shuffle if the table has few buckets.
        """
        version = self._current()
        if version.key and version.key != list(key):
            raise ValueError(
                f"{self.location.path} is keyed by {version.key}, not {list(key)}"
            )
        # The initial load reads its input only once, so caching would be wasted.
        maybe_cached = cached if version.key or version.parts else nullcontext
        with maybe_cached(_conform_to_schema(df, version).select("*")) as df:
            delete_keys = (df if clear is None else clear).select(*key)
            if version.key:
                affected = _get_affected_partitions(
                    version, union_by_name([df.select(*key), delete_keys])
                )
            else:
                affected, layout = set(version.parts), {
                    "day": None,
                    "key": list(key),
                    "width": get_key_bucket_count(self.spark),
                }
                version = dataclasses.replace(
                    version, schema=version.schema or df.schema.jsonValue(), **layout
                )
            retained_dfs = (
                [anti_join_null_safe(self._scan(version, affected), delete_keys, key)]
                if affected & version.parts.keys()
                else []
            )
            self._rewrite(
                version, affected, union_by_name([*retained_dfs, df]), marks, is_large
            )

    def _rewrite(
        self,
        version: _Version,
        dropped_parts: Collection[str],
        df: DataFrame,
        marks: CommitMetadata | None,
        is_large: bool = False,
    ) -> None:
        retained_parts = {
            name: folder
            for name, folder in version.parts.items()
            if name not in dropped_parts
        }
        new_parts = self._write_partitions(
            version, _conform_to_schema(df, version), is_large
        )
        self._commit(
            version,
            marks,
            parts={**retained_parts, **new_parts},
            epoch=uuid.uuid4().hex,
        )

    def _scan(
        self, version: _Version, names: Iterable[str], with_added_in: bool = False
    ) -> DataFrame:
        """Scan the named slices or partitions. In compacted slices, `_added_in` is the version that added each row."""
        schema = StructType.fromJson(version.schema)
        paths = [
            f"{self.location.path}/{version.parts[name]}"
            for name in names
            if name in version.parts
        ]
        return self.spark.read.schema(
            schema.add("_added_in", "long") if with_added_in else schema
        ).parquet(*paths)

    def _write(self, df: DataFrame, *partition_by: str) -> str:
        folder = uuid.uuid4().hex
        writer = df.write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
        writer.parquet(
            (self.location / folder).path, partitionBy=list(partition_by) or None
        )
        return folder

    def _write_partitions(
        self, version: _Version, df: DataFrame, is_large: bool = False
    ) -> dict[str, str]:
        """Write `df` by partition and return each partition's folder.

        Rebalancing produces one file per small partition and splits large ones across tasks. It requires adaptive
        query execution, which is disabled in stateful streaming micro-batches. Wide partitions don't justify the
        shuffle, so their rows are written directly by the upstream tasks.
        """
        df = df.withColumn(_PARTITION_COLUMN, version.partition())
        is_wide = (
            version.width >= WIDE_PARTITION_DAYS
            if version.day
            else is_large and version.width <= LOCAL_KEY_BUCKETS
        )
        if not is_wide:
            is_adaptive = (
                df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
            )
            df = (
                df.hint("rebalance", _PARTITION_COLUMN)
                if is_adaptive
                else df.repartition(_PARTITION_COLUMN)
            )
        folder = self._write(df, _PARTITION_COLUMN)
        names = (self.location / folder).names()
        return {
            name.partition("=")[2].replace(
                _HIVE_NULL_PARTITION, "None"
            ): f"{folder}/{name}"
            for name in names
        }

    def _load(self, name: str | None) -> _Version:
        return (
            _Version(**json.loads((self.location / "_versions" / name).read_text()))
            if name
            else _Version()
        )

    def _latest(self) -> _Version:
        return self._load((self.location / "_versions").last_name())

    def _current(self) -> _Version:
        return self._pinned or self._latest()

    def _existing(self) -> _Version:
        version = self._current()
        if not version.number:
            raise FileNotFoundError(f"no table at {self.location.path}")
        return version

    def _commit(
        self, base: _Version, marks: CommitMetadata | None, **changes
    ) -> _Version:
        marks = {**base.marks, **(marks or {})}
        version = dataclasses.replace(
            base, number=base.number + 1, marks=marks, **changes
        )
        file = self.location / "_versions" / _version_file(version.number)
        file.write_text(json.dumps(dataclasses.asdict(version)))
        if self._on_commit:
            self._on_commit()
        return version


def _version_file(number: int) -> str:
    return f"{number:012d}.json"


def _get_affected_partitions(version: _Version, df: DataFrame) -> set[str]:
    """Collect the distinct partitions that `df` has rows for: at most one per day or bucket."""
    return {
        str(partition)
        for (partition,) in df.select(version.partition()).distinct().collect()
    }


def _conform_to_schema(df: DataFrame, version: _Version) -> DataFrame:
    """Apply the table's column order, types and comments to `df`, if the table already has a schema."""
    return (
        df
        if version.schema is None
        else df.to(StructType.fromJson(version.schema).toNullable())
    )
