from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from shelfcast.operators import sketches
from shelfcast.plans import app, quality, stock
from shelfcast.plans.sql import load_statement
from shelfcast.sources.schemas import DATA_TESTS, FACTS, SALES
from tests.building import to_multiset, values, write_source
from tests.comparing import connect, data_folder


@pytest.fixture(params=["sample", "awkward"])
def source(request, awkward_source):
    return data_folder("sf0.01") if request.param == "sample" else awkward_source


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def assert_quantiles(
    estimates_df, reference_rows: list[tuple], tolerance: float
) -> None:
    """Check counts and quantile rank error. Each reference row holds a group's key followed by its list of values."""
    groups = {row[:-1]: row[-1] for row in reference_rows}
    estimates_by_key = {row[:-4]: row for row in estimates_df.collect()}
    assert estimates_by_key.keys() == groups.keys()
    for key, group_values in groups.items():
        assert estimates_by_key[key][-4] == len(group_values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates_by_key[key][-3:]):
            assert estimate in group_values
            assert (
                sum(value <= estimate for value in group_values) / len(group_values)
                >= quantile - tolerance
            )
            assert (
                sum(value < estimate for value in group_values) / len(group_values)
                <= quantile + tolerance
            )


def test_data_quality_results_match_duckdb(spark, source):
    connection, expected = connect(source), Counter()
    for name, severity, query in connection.table("data_tests").fetchall():
        try:
            [(n_rows,)] = connection.sql(f"SELECT count(*) FROM ({query})").fetchall()
        except duckdb.Error:
            n_rows = None
        status = "broken" if n_rows is None else "failed" if n_rows else "passed"
        expected[
            name, severity, n_rows, status, severity == "ERROR" and status != "passed"
        ] += 1
    assert values(quality.dq_run_tests(spark, source)) == expected


def test_only_single_read_only_queries_are_run(spark, tmp_path, warehouse):
    target = tmp_path / "must_not_appear"
    external_path = f"{write_source(tmp_path / 'outside', {})}/dim_sku.parquet"
    spark.catalog.createTable("elsewhere", external_path)
    spark.range(1).createOrReplaceTempView("private")
    # Synthetic malicious or invalid test queries; none of them may cause side effects.
    broken_queries = [
        f"insert overwrite directory '{target}' using parquet select 1",
        f"with a as (select 1) insert overwrite directory '{target}' using parquet select * from a",
        f"select transform(qty) using 'touch {target}' from fact_sales_raw",
        "select * from fact_sales_raw where java_method('java.lang.System', 'getProperty', 'user.name') = ''",
        f"select {'1, ' * 40} reflect('java.lang.System', 'getProperty', 'user.name')",
        "create temporary view leaked as select 1",
        "set spark.sql.shuffle.partitions = 3",
        f"select * from text.`{external_path}`",
        f"select * from fact_sales_raw where exists (select 1 from identifier('parquet.`{external_path}`'))",
        "with elsewhere as (table elsewhere) select (select count(*) from elsewhere)",
        "table private",
        "select 1; select 2",
        "select 1) union (select 2",
        "select * from fact_sales_raw where qty / 0 > 1",
        "select * from fact_sales_raw where no_such_column",
        "",
    ]
    failing_queries = [
        "select * from fact_sales_raw;\n",
        "select * from fact_sales_raw where store_id <> ';--'; -- it's a note\n/* another; */",
        "select qty, qty from fact_sales_raw where store_id rlike '^S\\\\d{1}$' -- {a note}",
        "with lines as (table fact_sales_raw) select * from lines order by qty",
    ]
    tests = [(query, "ERROR", query) for query in broken_queries] + [
        (query, "error", query) for query in failing_queries
    ]
    source = write_source(
        tmp_path / "source", {DATA_TESTS: tests, SALES: [(None, "S1", "K1", 1, 1)] * 2}
    )
    results_df = quality.dq_run_tests(spark, source, warehouse.root.path)
    assert values(
        results_df, "test_name", "failed_rows", "status", "blocking"
    ) == to_multiset(
        *((query, None, "broken", True) for query in broken_queries),
        *((query, 2, "failed", False) for query in failing_queries),
    )
    assert not target.exists() and not spark.catalog.tableExists("leaked")
    alerts_df = (
        warehouse.table("meta", "test_alerts").read().filter("message IS NOT NULL")
    )
    assert values(alerts_df, "test_name") == to_multiset(
        *((query,) for query in broken_queries)
    )


def test_column_profile_has_exact_null_counts_and_approximate_distinct_counts(
    spark, source
):
    profile = {row[:2]: row for row in quality.column_profile(spark, source).collect()}
    assert profile.keys() == {
        (spec.name, column) for spec in FACTS for column in spec.schema.names
    }
    connection = connect(source)
    for (table, column), row in profile.items():
        counts = connection.sql(
            f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) FROM {table}"
        )
        [(n_rows, n_null, n_distinct)] = counts.fetchall()
        assert (row.n_rows, row.n_null) == (n_rows, n_null)
        assert is_within_tolerance(row.approx_distinct, n_distinct)


def test_distinct_count_includes_empty_strings_and_excludes_nulls(spark):
    df = spark.sql("SELECT '' AS blank, string(NULL) AS absent")
    profile = values(
        sketches.profile_columns({"t": df}), "column_name", "n_null", "approx_distinct"
    )
    assert profile == to_multiset(("blank", 0, 1), ("absent", 1, 0))


def test_stockout_reach_is_within_tolerance_at_every_grouping_level(spark, source):
    exact_counts = connect(source).sql(
        """SELECT ['region_month', 'region', 'month', 'total'][1 + grouping(region, month)], region, month,
                  count(DISTINCT sku_id), count(DISTINCT (store_id, sku_id))
           FROM (SELECT *, date_trunc('month', as_of_date)::DATE AS month FROM fact_inventory_raw)
           JOIN dim_store USING (store_id)
           WHERE on_hand <= 0 AND month IS NOT NULL AND sku_id IS NOT NULL
           GROUP BY CUBE (region, month)"""
    )
    expected = {row[:3]: row[3:] for row in exact_counts.fetchall()}
    rows = stock.approx_stockout_reach(spark, source).collect()
    assert Counter(row[:3] for row in rows) == Counter(expected.keys())
    assert all(
        is_within_tolerance(*pair)
        for row in rows
        for pair in zip(row[3:], expected[row[:3]])
    )


def test_demand_quantiles_are_within_rank_error_tolerance(spark, source):
    groups = connect(source).sql(
        f"""SELECT category, isodow(d), list(qty)
            FROM ({load_statement("selling_days")}) JOIN dim_sku USING (sku_id) GROUP BY ALL"""
    )
    assert_quantiles(
        app.approx_demand_quantiles(spark, source), groups.fetchall(), 0.002
    )
