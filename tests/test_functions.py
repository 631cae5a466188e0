from __future__ import annotations

import hashlib
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import time_since_epoch
from shelfcast.functions.hashing import hash_bucket, hash_label
from shelfcast.functions.keys import semi_join_null_safe
from shelfcast.functions.rows import max_per_key, repeat_rows, with_row_number
from shelfcast.functions.windows import TrailingWindow
from tests.building import to_multiset, make_df, values


def test_repeat_rows_gives_exact_counts_across_chunk_boundaries(spark):
    counts = [0, 1, 4, 5, 6, 10, 11, 23]
    df = make_df(spark, "n int, copies bigint", [(n, n) for n in counts])
    assert values(repeat_rows(df, chunk=5)) == Counter({(n,): n for n in counts})


def test_repeat_rows_distributes_skewed_row_across_partitions(spark):
    repeated_df = repeat_rows(
        make_df(spark, "n int, copies bigint", [(1, 10_000)]), chunk=100
    )
    partition_counts = [
        row["count"]
        for row in repeated_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_counts) == 10_000
    assert max(partition_counts) < 7_000


def test_row_numbers_are_consecutive_across_blocks_and_gaps(spark):
    df = make_df(
        spark,
        "g string, x int",
        [("a", 31), ("a", 2), ("b", 7), ("a", 30), ("a", 5), ("a", 99)],
    )
    numbered_df = with_row_number(df, ["g"], F.expr("x div 10"), "x", "place")
    expected = to_multiset(
        ("a", 2, 1), ("a", 5, 2), ("a", 30, 3), ("a", 31, 4), ("a", 99, 5), ("b", 7, 1)
    )
    assert values(numbered_df, "g", "x", "place") == expected


def test_max_per_key_returns_entire_row_and_ranks_nulls_lowest(spark):
    df = make_df(
        spark,
        "k int, a int, b int",
        [(1, 2, None), (1, 1, 9), (None, None, 9), (None, 0, 0)],
    )
    assert values(max_per_key(df, ["k"], ["a", "b"])) == to_multiset(
        (1, 2, None), (None, 0, 0)
    )


def test_null_safe_semi_join_distinguishes_null_from_empty_and_adds_no_duplicates(
    spark,
):
    df = make_df(spark, "k string", [(None,), ("",), ("a",), ("a",), ("b",)])
    keys_df = make_df(spark, "k string", [(None,), ("a",), ("a",)])
    assert values(semi_join_null_safe(df, keys_df, ["k"])) == to_multiset(
        (None,), ("a",), ("a",)
    )


def test_time_since_epoch_preserves_order_across_dst_gap(spark):
    # In the test session's time zone, DST moved the clocks from 00:00 to 01:00 on 2018-11-04.
    timestamps = ["2018-11-03 23:59:59", "2018-11-04 00:30:00", "2018-11-04 01:10:00"]
    minutes = (
        make_df(spark, "t timestamp_ntz", [(ts,) for ts in timestamps])
        .select(time_since_epoch("MINUTE", "t"))
        .collect()
    )
    assert [minute - minutes[0][0] for (minute,) in minutes] == [0, 31, 71]


def test_hash_buckets_are_reproducible_outside_spark(spark):
    hash_value = int(hashlib.md5("S1|K-É".encode()).hexdigest()[:8], 16)
    df = make_df(spark, "a string, b string", [("S1", "K-É"), ("S1", None)])
    labelled_df = df.select(
        hash_bucket(["a", "b"], 100).alias("bucket"),
        hash_label(["a", "b"], "xyz").alias("label"),
    )
    assert values(labelled_df) == to_multiset(
        (hash_value % 100, "xyz"[hash_value % 3]), (None, None)
    )


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(st.integers(0, 30), st.none() | st.integers(-50, 50), min_size=1),
    st.integers(0, 2),
    st.integers(2, 8),
    st.booleans(),
)
def test_trailing_window_matches_sum_and_count_over_frame(
    spark, series, min_lag, max_lag, by_range
):
    positions = {t: t if by_range else index for index, t in enumerate(sorted(series))}
    window = TrailingWindow(
        Window.partitionBy("g").orderBy("t"), max_lag, min_lag, by_range
    )
    df = make_df(
        spark, "g int, t int, x decimal(12,3)", [(1, *pair) for pair in series.items()]
    )
    for t, total, count in df.select(
        "t", window.total("x"), window.count("x")
    ).collect():
        frame_values = [
            x
            for other_t, x in series.items()
            if min_lag <= positions[t] - positions[other_t] <= max_lag and x is not None
        ]
        assert (total, count) == (sum(frame_values), len(frame_values))
