from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest
from shelfcast.sources import schemas
from shelfcast.sources.feeds import SALES_FEED
from shelfcast.sources.staging import load_feed, get_quarantine_table
from tests.building import to_multiset, make_df, make_staged_rows, values
from tests.stopping import INJECTED_FAILURE_MESSAGE, fail_first_commit_per_table

# A synthetic sales file with one valid line and one malformed line.
SALES_FILE = ["header", "2025-02-04 12:00:00,S1,K1,1,2", "broken"]


def test_registered_tables_reflect_later_writes_across_sessions(spark, warehouse):
    sliced_table = warehouse.table("gold", "sliced")
    keyed_table = warehouse.table("gold", "keyed")
    reader_session = spark.newSession()
    warehouse.register("shown_")
    for batch_id in (1, 2):
        df = make_df(spark, "k string, v int", [("a", batch_id)])
        sliced_table.put_slice(str(batch_id), df)
        keyed_table.upsert(df, ["k"])
        assert reader_session.table("shown_gold.sliced").count() == batch_id
        assert values(reader_session.table("shown_gold.keyed")) == to_multiset(
            ("a", batch_id)
        )


def test_files_are_loaded_exactly_once_across_failures_and_reruns(
    spark, warehouse, monkeypatch
):
    def load_files(*file_names: str):
        staged_rows = [
            row
            for name in file_names
            for row in make_staged_rows("sales", name, SALES_FILE)
        ]
        return load_feed(
            warehouse, SALES_FEED, make_df(spark, schemas.STAGED_LINES, staged_rows)
        )

    fail_first_commit_per_table(monkeypatch)
    for _ in range(3):
        with pytest.raises(RuntimeError, match=INJECTED_FAILURE_MESSAGE):
            load_files("a")
    load_files("a", "b")
    assert values(load_files("a", "b"), "file_name", "line_no") == to_multiset(
        ("a", 2), ("b", 2)
    )
    rejected = values(
        get_quarantine_table(warehouse, SALES_FEED).read(),
        "file_name",
        "line_no",
        "raw_line",
        "reason",
    )
    assert rejected == to_multiset(
        ("a", 3, "broken", "field_count"), ("b", 3, "broken", "field_count")
    )
