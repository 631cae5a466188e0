from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfcast.functions.dates import day_number
from shelfcast.sources import tables
from shelfcast.sources.schemas import REGISTRY
from shelfcast.streaming.increments import sync_table
from tests.building import to_multiset, day, make_df, values

KEY_VALUE_SCHEMA = "k string, v int"


@pytest.fixture
def table(warehouse):
    return warehouse.table("silver", "pairs")


def test_read_snapshot_is_isolated_from_replace(spark, table):
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("v", F.col("v") + 1))
    assert values(snapshot_df) == to_multiset(("a", 1))
    assert values(table.read()) == to_multiset(("a", 2))
    assert len(table.unused_folders()) == 1


def test_failed_write_leaves_rows_and_marks_unchanged(spark, table):
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]), {"load": 1})
    failing_df = spark.range(4).selectExpr(
        "'b' AS k", "int(if(id = 3, raise_error('lost'), id)) AS v"
    )
    with pytest.raises(Exception, match="lost"):
        table.upsert(failing_df, ["k"], {"load": 2})
    assert values(table.read()) == to_multiset(("a", 1))
    assert table.marks() == {"load": 1}


def test_put_slice_overwrites_only_the_named_slice(spark, table):
    table.put_slice(
        "monday",
        make_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("a", 1)]),
        {"first": True},
    )
    table.put_slice("tuesday", make_df(spark, KEY_VALUE_SCHEMA, [("b", 2)]))
    table.put_slice(
        "tuesday", make_df(spark, "v bigint, k string", [(3, "c")]), {"second": True}
    )
    assert values(table.read()) == to_multiset(("a", 1), ("a", 1), ("c", 3))
    assert table.marks() == {"first": True, "second": True}


def test_upsert_deletes_incoming_or_explicit_keys_and_inserts_rows(spark, table):
    rng, keys, expected = random.Random(1), [None, "", "a", "b", "c"], []
    for step in range(8):
        rows = [(rng.choice(keys), step) for _ in range(3)]
        keys_to_clear = [(rng.choice(keys),)] if step % 2 else None
        table.upsert(
            make_df(spark, KEY_VALUE_SCHEMA, rows),
            ["k"],
            clear=keys_to_clear and make_df(spark, "k string", keys_to_clear),
        )
        deleted_keys = {row[0] for row in keys_to_clear or rows}
        expected = [row for row in expected if row[0] not in deleted_keys] + rows
        assert values(table.read()) == Counter(expected)


def test_upsert_rewrites_only_affected_buckets(spark, table):
    table.upsert(
        make_df(spark, KEY_VALUE_SCHEMA, [(str(i), 1) for i in range(50)]), ["k"]
    )
    folders_before = set(table.folders())
    updates_df = make_df(spark, KEY_VALUE_SCHEMA, [("7", 2)])
    table.upsert(updates_df, ["k"])
    assert (
        len(folders_before) == 4
        and len(folders_before - set(table.folders()))
        == len(table.unused_folders())
        == 1
    )
    assert values(table.read_matching(updates_df, ["k"])) == to_multiset(("7", 2))
    assert len(table.read_matching(updates_df, ["k"]).inputFiles()) == 1


def test_day_partition_reads_and_rewrites_handle_null_and_extreme_dates(spark, table):
    def make_dated_df(value: int, *dates):
        return make_df(spark, "d date, v int", [(d, value) for d in dates])

    table.replace(
        make_dated_df(1, None, "1969-12-31", "1970-01-01", "2024-03-01", "9999-12-31"),
        by_day="d",
    )
    assert values(
        table.read_days([None, -1, day_number(day("2024-03-02"))])
    ) == to_multiset((None, 1), ("1969-12-31", 1))
    table.rewrite_days(
        table.days_beside(make_dated_df(0, None, "1970-01-01", "9999-12-31")),
        make_dated_df(2, None),
    )
    assert values(table.read()) == to_multiset(
        (None, 2), ("1969-12-31", 1), ("2024-03-01", 1)
    )


def test_write_from_stale_version_is_rejected(spark, table):
    df = make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)])
    table.upsert(df, ["k"])
    stale_table = table.pinned()
    table.upsert(df, ["k"])
    with pytest.raises(FileExistsError):
        stale_table.upsert(df, ["k"])


def test_merge_slices_preserves_rows_and_skips_large_slice(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "MAX_SLICES", 3)
    table.put_slice(
        "history", spark.range(20_000).selectExpr("string(id) AS k", "-1 AS v")
    )
    history_folder, positions = table.folders()[0], []
    for batch_id in range(6):
        positions.append(table.position())
        table.put_slice(
            str(batch_id),
            make_df(spark, KEY_VALUE_SCHEMA, [("new", batch_id)]),
            {"batch": batch_id},
        )
        table.merge_slices()
    assert len(table.folders()) <= 3 and table.folders()[0] == history_folder
    assert values(table.read(), "v") == {
        (-1,): 20_000,
        **{(batch_id,): 1 for batch_id in range(6)},
    }
    assert table.marks() == {"batch": 5}
    for first_batch_id, position in enumerate(positions):
        assert values(table.added_since(position), "v") == {
            (batch_id,): 1 for batch_id in range(first_batch_id, 6)
        }
    table.put_slice("history", make_df(spark, KEY_VALUE_SCHEMA, []))
    assert table.added_since(positions[-1]) is None


def test_upsert_with_different_key_is_rejected(spark, table):
    df = make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)])
    table.replace(df)
    table.upsert(df, ["k"])
    with pytest.raises(ValueError, match="keyed by"):
        table.upsert(df, ["v"])


def test_sync_table_writes_only_changes(spark, table):
    sync_table(
        table,
        make_df(spark, KEY_VALUE_SCHEMA, [("same", 1), ("changed", 1), ("gone", 1)]),
        ["k"],
    )
    synced_df = sync_table(
        table,
        make_df(spark, KEY_VALUE_SCHEMA, [("same", 1), ("changed", None), ("new", 1)]),
        ["k"],
    )
    assert values(synced_df) == to_multiset(("same", 1), ("changed", None), ("new", 1))
    folders = table.folders()
    sync_table(table, synced_df, ["k"])
    assert table.folders() == folders


def test_created_table_is_empty_and_preserves_column_comments(table):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create(REGISTRY.schema)
    assert table.read().schema == REGISTRY.schema
    assert table.read().count() == 0


def test_version_file_cannot_be_overwritten(warehouse):
    file = warehouse.root / "version"
    file.write_text("first é")
    with pytest.raises(FileExistsError):
        file.write_text("second")
    assert file.read_text() == "first é"


def test_listings_are_sorted_and_skip_hidden_entries(warehouse):
    for name in ["10", "_draft", "02", "11", ".crc", "09"]:
        (warehouse.root / name).make_folder()
    assert warehouse.root.names() == ["02", "09", "10", "11"]
    assert warehouse.root.last_name() == "11"
    assert (warehouse.root / "absent").last_name() is None


def test_first_upsert_does_not_cache_input(spark, table, monkeypatch):
    monkeypatch.setattr(
        tables, "cached", lambda df: pytest.fail("the rows were cached")
    )
    table.upsert(
        make_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("a", 1), (None, 2)]), ["k"]
    )
    assert values(table.read()) == to_multiset(("a", 1), ("a", 1), (None, 2))
