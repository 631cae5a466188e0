"""Tests for parsing and validating staged lines. All lines are synthetic, and most are deliberately malformed."""

from __future__ import annotations

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.sources.feeds import (
    INVENTORY_FEED,
    ORDER_FEED,
    SALES_FEED,
    SKU_FEED,
    Feed,
)
from shelfcast.sources.schemas import STAGED_LINES
from shelfcast.sources.staging import audit_files
from tests.building import make_df, make_staged_rows, values

NOON = "2025-02-04 12:00:00"


def parse_outcomes(spark, feed: Feed, lines: list[str]) -> dict:
    """Map each line to its parsed rows, its rejection reason, or 'skipped'."""
    file_lines = ["header", *lines] if feed.has_header else lines
    classified_df = feed.classify(
        make_df(spark, STAGED_LINES, make_staged_rows(feed.name, "file", file_lines))
    )
    outcomes = {
        line: "skipped"
        for (line,) in values(classified_df.filter("outcome = 'skipped'"), "raw_line")
    }
    outcomes.update(values(feed.rejected(classified_df), "raw_line", "reason").keys())
    for line_no, *row in values(
        feed.accepted(classified_df).orderBy(feed.row_columns), *feed.row_columns[1:]
    ):
        outcomes.setdefault(file_lines[line_no - 1], []).append(tuple(row))
    return {line: outcomes[line] for line in lines}


def test_sales_feed_parses_and_validates_lines(spark):
    expected = {
        f"{NOON},S1,K1,3,38.67": [(NOON, "S1", "K1", 3, 38.67)],
        f'"{NOON}", " s1 " ,"K,""1""",+1.0005,-0.005': [
            (NOON, "s1", 'K,"1"', 1.001, -0.01)
        ],
        f'{NOON},\tS1,12" pipe,999999999.9994,0': [
            (NOON, "\tS1", '12" pipe', 999999999.999, 0)
        ],
        ',"", ,,': [(None,) * 5],
        "": "skipped",
        "   ": "skipped",
        "\t": "field_count",
        f"{NOON},S1,K1,3": "field_count",
        f"{NOON},S1,K1,3,1,": "field_count",
        f'{NOON},S1,K1,3,"38.6': "bad_quoting",
        f'{NOON},"S1"x,K1,3,1': "bad_quoting",
        '"' + 'a""' * 20_000: "bad_quoting",
        "," * 50_000: "field_count",
        "txn_ts,store_id,sku_id,qty,revenue": "bad_txn_ts",
        "2025-02-29 12:00:00,S1,K1,3,1": "bad_txn_ts",
        "2025-02-04 24:00:00,S1,K1,3,1": "bad_txn_ts",
        "2025-02-04T12:00:00,S1,K1,3,1": "bad_txn_ts",
        f'{NOON},S1,K1,"1,5",1': "bad_qty",
        f"{NOON},S1,K1,1e2,1": "bad_qty",
        f"{NOON},S1,K1,.5,1": "bad_qty",
        f"{NOON},S1,K1,999999999.9995,1": "bad_qty",
        f"{NOON},S1,K1,3,5.": "bad_revenue",
        f"{NOON},S1,K1,3,{'9' * 60}": "bad_revenue",
    }
    assert parse_outcomes(spark, SALES_FEED, list(expected)) == expected


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(*[st.text("ab ,\"\\é'", max_size=6)] * 2),
        min_size=30,
        max_size=40,
        unique=True,
    )
)
def test_ids_round_trip_through_csv(spark, ids):
    buffer = io.StringIO()
    csv.writer(buffer).writerows((NOON, *pair, 1, 1) for pair in ids)
    lines = buffer.getvalue().splitlines()
    expected = [
        [(NOON, *(raw_id.strip(" ") or None for raw_id in pair), 1, 1)] for pair in ids
    ]
    assert list(parse_outcomes(spark, SALES_FEED, lines).values()) == expected


def test_inventory_feed_parses_and_validates_lines(spark):
    expected = {
        '{"store_id":" S1 ","as_of_date":"2024-02-29","x":{}}': [
            ("2024-02-29", "S1", None, None, None)
        ],
        '{"on_hand":-2.1255}': [(None, None, None, -2.126, None)],
        ' {"sku_id":"K-\\u00c9","store_id":" ","on_order":1e2,"ON_HAND":"x"} ': [
            (None, None, "K-É", None, 100)
        ],
        '{"on_hand":null}': [(None,) * 5],
        '{"store_id":"S","on_hand":1,"x":1,"x":2}': [(None, "S", None, 1, None)],
        '{"on_hand":1,"on_hand":2}': [(None, None, None, 2, None)],
        "  ": "skipped",
        "scanner restarted": "not_json",
        '{"on_hand":1': "not_json",
        '{"on_hand":1} {"on_hand":2}': "not_json",
        '{"on_hand":1},{"on_hand":2}': "not_json",
        '{"on_hand":1},0]': "not_json",
        "{'on_hand':1}": "not_json",
        '{"on_hand":NaN}': "not_json",
        '[{"on_hand":1}]': "not_json",
        '"{}"': "not_json",
        "null": "not_json",
        '{"store_id":7}': "bad_store_id",
        '{"sku_id":["K1"]}': "bad_sku_id",
        '{"as_of_date":"2025-02-29"}': "bad_as_of_date",
        '{"as_of_date":"2025-02-04 "}': "bad_as_of_date",
        '{"as_of_date":""}': "bad_as_of_date",
        '{"on_hand":"5"}': "bad_on_hand",
        '{"on_hand":true}': "bad_on_hand",
        '{"on_order":1e9}': "bad_on_order",
        '{"on_order":1e999}': "bad_on_order",
    }
    assert parse_outcomes(spark, INVENTORY_FEED, list(expected)) == expected


def test_orders_are_accepted_or_rejected_atomically(spark):
    item = '{"sku_id":"K1","ordered_qty":6,"delivered_date":"2025-02-05"}'
    row = ("P1", None, "K1", 6, "2025-02-04", None, None, "2025-02-05")
    expected = {
        f'{{"po_id":" P1","promised_date":"2025-02-04","sku_id":3,"lines":[{item},{item}]}}': [
            (1, *row),
            (2, *row),
        ],
        '{"po_id":"P1"}': "bad_lines",
        '{"lines":null}': "bad_lines",
        '{"lines":[]}': "bad_lines",
        '{"lines":"[{}]"}': "bad_lines",
        f'{{"lines":{item}}}': "bad_lines",
        f'{{"lines":[{item},7]}}': "bad_lines",
        f'{{"lines":[{item},null]}}': "bad_lines",
        f'{{"lines":[{item},{{"ordered_qty":"two cases"}}]}}': "bad_ordered_qty",
        f'{{"po_id":1,"lines":[{item}]}}': "bad_po_id",
    }
    assert parse_outcomes(spark, ORDER_FEED, list(expected)) == expected


def test_sku_feed_requires_sku_id_and_preserves_text_fields(spark):
    expected = {
        '{"sku_id":" K1 ","sku_name":" Tea ","category":""}': [
            ("K1", " Tea ", "", None, None, None)
        ],
        '{"sku_id":"K1","unit_cost":1.00005}': [("K1", None, None, None, 1.0001, None)],
        '{"sku_name":"Tea"}': "missing_sku_id",
        '{"sku_id":" "}': "missing_sku_id",
    }
    assert parse_outcomes(spark, SKU_FEED, list(expected)) == expected


def test_duplicate_files_match_on_content_and_order_ignoring_line_numbers(spark):
    lines = ["{}", "x", "", "y"]
    rows = [
        *make_staged_rows("po", "late", lines, "2025-02-05"),
        *make_staged_rows("po", "z_first", lines, "2025-02-04"),
        *(
            ("renumbered", 3 * line_no, "po", "2025-02-06", line)
            for line_no, line in enumerate(lines, start=1)
        ),
        *make_staged_rows("po", "reordered", lines[::-1], "2025-02-06"),
        *make_staged_rows("po", "shorter", lines[:-1], "2025-02-06"),
        *make_staged_rows("inventory", "other_feed", lines, "2025-02-06"),
    ]
    audit_df = audit_files(
        make_df(spark, STAGED_LINES, rows),
        [ORDER_FEED, INVENTORY_FEED],
        lines_per_block=2,
    )
    duplicates = {
        name: original
        for name, original in values(audit_df, "file_name", "copy_of")
        if original
    }
    assert duplicates == {"late": "z_first", "renumbered": "z_first"}
